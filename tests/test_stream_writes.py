"""How the stream's records are checked and written: values parsed once, few files for each batch."""

from __future__ import annotations

import glob

from streamfit.operators import envelopes
from streamfit.plans import stream_tables
from streamfit.session import new_run_dir
from streamfit.sinks import tables


def test_values_of_a_record_are_parsed_once(spark, small_dir):
    valid = envelopes.valid_records(stream_tables.decoded(spark, small_dir)[1])
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(r"\d{4}-\d{2}-\d{2}") == 1


def test_a_batch_gets_one_file_however_many_tasks_hold_its_rows(spark):
    rows = spark.range(0, 400, 1, 4).selectExpr("id", "id % 5 as batch_id")
    folder = new_run_dir(spark, "writes")
    for _ in range(2):
        tables.replace_all({f"{folder}/a": rows, f"{folder}/b": rows.where("id < 0")}, ["batch_id"])
    assert len(glob.glob(f"{folder.removeprefix('file:')}/a/batch_id=*/*.parquet")) == 5
    assert sorted(r.id for r in spark.read.parquet(f"{folder}/a").collect()) == list(range(400))

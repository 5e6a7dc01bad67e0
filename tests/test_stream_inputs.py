"""The stream job on other forms of input: folder tables, late lines and replays, plain text, only good lines."""

from __future__ import annotations

import datetime as dt

import pytest

from streamfit.plans import labelled, streaming_jobs
from streamfit.session import new_run_dir
from streamfit.sources.tables import SCHEMAS, read_table
from streamfit.streaming.trainer import StreamTrainer, TrainerConfig, line_stream, start

# A made-up record in the form of a received line.
LINE = ('{"%d":{"f0":"2014-05-01 10:00:00","f1":"ASSAULT","f2":"d","f3":"Thursday","f4":"MISSION","f5":"NONE",'
        '"f6":"a","f7":-122.4,"f8":37.7}}')


@pytest.fixture(scope="module")
def folder(spark, small_dir):
    """Tables with the lines in a folder of files: one line is hours late, one is replayed hours later."""
    path, hour = new_run_dir(spark, "tables"), dt.timedelta(hours=1)
    for name in ("offense_codes", "district_codes"):
        read_table(spark, small_dir, name).write.parquet(f"{path}/{name}.parquet")
    at = dt.datetime(2021, 3, 1, 10)
    lines = [(1, 0, at, LINE % 1), (2, 1, at + 9 * hour, LINE % 2), (3, 2, at - 5 * hour, LINE % 3), (1, 0, at + 20 * hour, LINE % 1)]
    for line in lines:
        spark.createDataFrame([line], SCHEMAS["incident_lines"]).write.mode("append").parquet(f"{path}/incident_lines.parquet")
    return path


def test_folder_table_loses_no_late_line_and_repeats_none(spark, folder):
    assert sorted(r.line_id for r in streaming_jobs.read_line_stream(spark, folder).collect()) == [1, 2, 3]


def test_ingest_without_rejects(spark, folder):
    got = streaming_jobs.ingest_incident_stream(spark, folder)
    assert dict(got.dtypes)["batch_id"] == "bigint"
    assert sorted(map(tuple, got.collect())) == [(0, 1, 0), (1, 1, 0), (2, 1, 0)]


def test_text_lines_get_the_batch_of_their_trigger(spark, folder):
    base = new_run_dir(spark, "text")
    spark.createDataFrame([(LINE % i,) for i in range(20)], "value string").coalesce(1).write.text(f"{base}/in")
    cfg = TrainerConfig(run_id="t", run_dir=f"{base}/run", metrics_path=f"{base}/metrics", models=(), lines_have_ids=False)
    trainer = StreamTrainer(spark, read_table(spark, folder, "offense_codes"), read_table(spark, folder, "district_codes"), cfg)
    query = start(line_stream(spark, "text", f"{base}/in"), trainer, f"{base}/checkpoint")
    query.awaitTermination()
    assert [(r.batch_id, r["count"]) for r in spark.read.parquet(f"{base}/run/clean").groupBy("batch_id").count().collect()] == [(0, 20)]


def test_correlation_of_a_constant_feature_is_null(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "incidents").where("year(dates) = 2013")
    rows.write.parquet(f"{tmp_path}/incidents.parquet")
    for name in ("offense_codes", "district_codes"):
        read_table(spark, small_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.feature: r.correlation for r in labelled.feature_label_correlation(spark, str(tmp_path)).collect()}
    assert got["year"] is None and got["hour"] is not None

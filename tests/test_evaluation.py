"""Evaluation of saved classifiers against scoring them one by one."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamfit.operators import model_versions, models
from streamfit.operators.naive_bayes import NaiveBayesModel
from streamfit.plans import stream_tables, streaming_jobs
from streamfit.sources.tables import SCHEMAS


def test_classes_without_rows_and_no_incidents(spark):
    rows = [(1, "r", "nb", 1, 0, c, [1.0, 1.0, 1.0, float(c)], None, w, None) for c, w in ((3, 0.0), (4, 0.0))]
    rows += [(1, "r", "nb", 2, 0, c, [1.0, 1.0, 1.0, 1.0], None, w, None) for c, w in ((3, 2.0), (4, 0.0), (5, 2.0))]
    versions = model_versions.load_versions(spark.createDataFrame(rows, SCHEMAS["model_states"]))
    feats = spark.createDataFrame([(1, 0.5, 0.5, 3, 3), (1, 0.5, 0.5, 3, 5)], "pddis int, s0 double, s1 double, hour int, label int")
    got = sorted(tuple(r)[2:] for r in model_versions.count_correct(feats, versions).collect())
    assert got == [(1, 2, 0), (2, 2, 1)]
    assert sorted(tuple(r)[2:] for r in model_versions.count_correct(feats.limit(0), versions).collect()) == [(1, 0, 0), (2, 0, 0)]


def test_drift_compares_the_models_around_each_update(spark, small_dir):
    got = {(r.batch_id, r.model): r for r in streaming_jobs.model_drift_by_batch(spark, small_dir).collect()}
    held = stream_tables.split_records(spark, small_dir).where("holdout")
    states = stream_tables.naive_bayes_state_by_batch(spark, small_dir).cache()
    after = {r.batch_id: r for r in stream_tables.naive_bayes_stream_accuracy(spark, small_dir).collect()}
    assert {b for b, _ in got} == set(after) and len(got) == 3 * len(after)
    previous = None
    for b in sorted(after):
        row = got[b, "mnb"]
        assert (row.n_val, row.n_after, row.accuracy_after) == (after[b].n_val, after[b].n_correct, after[b].accuracy)
        if previous is None:
            assert row.n_before is None and row.change is None
        else:
            model = NaiveBayesModel.from_state(states.where(F.col("batch_id") == previous))
            assert row.n_before == held.where((F.col("batch_id") == b) & (model.predict() == F.col("label"))).count()
            assert row.n_val == 0 or row.change == row.accuracy_after - row.accuracy_before
        assert all(got[b, m].n_val == row.n_val and (got[b, m].n_before is None) == (previous is None) for m in ("sgd", "mlp"))
        previous = b

"""Saved-model scoring, model-state and accuracy-log jobs, compared with their DuckDB statements."""

from __future__ import annotations

import pytest

from streamfit.plans import scoring as S
from streamfit.plans import tuning as T
from tests.conftest import assert_same_rows, duck

CASES = [
    (S.load_latest_model_state, S.LOAD_LATEST_MODEL_STATE_SQL, 2),
    (S.consistent_checkpoint, S.CONSISTENT_CHECKPOINT_SQL, 1),
    (S.decode_label, S.DECODE_LABEL_SQL, 2),
    (S.validate_scoring_rows, S.VALIDATE_SCORING_ROWS_SQL, 1),
    (S.featurize_unlabelled, S.FEATURIZE_UNLABELLED_SQL, 1),
    (S.scale_with_saved_bounds, S.SCALE_WITH_SAVED_BOUNDS_SQL, 1),
    (S.dense_row_index, S.DENSE_ROW_INDEX_SQL, 1),
    (S.naive_bayes_predict, S.NAIVE_BAYES_PREDICT_SQL, 1),
    (S.svm_predict, S.SVM_PREDICT_SQL, 1),
    (S.mlp_predict, S.MLP_PREDICT_SQL, 1),
    (S.kmeans_assign, S.KMEANS_ASSIGN_SQL, 1),
    (S.kmeans_cluster_sizes, S.KMEANS_CLUSTER_SIZES_SQL, 1),
    (S.cluster_map, S.CLUSTER_MAP_SQL, 3),
    (T.parse_accuracy_logs, T.PARSE_ACCURACY_LOGS_SQL, 2),
]


@pytest.mark.parametrize("job,sql,key_len", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql, key_len):
    assert_same_rows(job(spark, small_dir).collect(), duck(sql, small_dir), key_len)


def test_written_predictions_round_trip(spark, small_dir):
    scored = {r["id"]: r for r in S.score_all(spark, small_dir).collect()}
    back = S.write_prediction_tsv(spark, small_dir).collect()
    assert len(back) == len(scored)
    for r in back:
        s = scored[r["id"]]
        assert (r["mlp_label"], r["sgd_label"], r["mnb_label"]) == (s["mlp_label"], s["sgd_label"], s["mnb_label"])
        assert abs(r["s0"] - s["s0"]) <= 1e-9 * max(1.0, abs(s["s0"]))


def test_batch_scoring_matches_single_models(spark, small_dir):
    got = {r["id"]: r for r in S.batch_score_saved_models(spark, small_dir).collect()}
    nb = {r["id"]: r["name"] for r in S.naive_bayes_predict(spark, small_dir).collect()}
    km = {r["id"]: r["cluster"] for r in S.kmeans_assign(spark, small_dir).collect()}
    assert set(got) == set(nb)
    assert all(got[i]["mnb_label"] == nb[i] and got[i]["cluster"] == km[i] for i in got)


def test_predicted_class_counts_sum_to_rows(spark, small_dir):
    n = S.featurize_unlabelled(spark, small_dir).count()
    per = {}
    for r in S.predicted_class_counts(spark, small_dir).collect():
        per[r["model"]] = per.get(r["model"], 0) + r["n"]
    assert per == {"mlp": n, "sgd": n, "mnb": n}


def test_learning_curves_grid(spark, small_dir):
    rows = T.tuning_learning_curves(spark, small_dir).collect()
    runs = {r["run_id"] for r in rows}
    steps = {r["step"] for r in rows}
    assert len(rows) == len(runs) * len(steps) and min(steps) == 1


def test_log_parsing_rules(spark):
    # A made-up log: value on the first line, CRLF, padding, a decimal comma, nan, no final newline.
    from streamfit.sources.accuracy_logs import log_lines
    df = spark.createDataFrame([(1, "0.5\r\n 0.25 \r\n0,3\nnan\n\n0.75")], "log_id BIGINT, content STRING")
    got = [(r["step"], r["accuracy"]) for r in log_lines(df).orderBy("step").collect()]
    assert got[0] == (1, 0.25) and got[1] == (2, None) and got[2][1] != got[2][1] and got[3] == (4, None)
    assert len(got) == 4

"""Learners: hand-computed updates, seeding laws and the quality floor on real tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamfit.operators import kmeans, models, naive_bayes, sgd


def test_svm_two_rows_by_hand():
    w, b = sgd.svm_rows_pass(np.zeros((1, 2)), np.zeros(1), np.array([[1.0, 2.0]]), np.array([1]), np.array([1]))
    assert np.allclose(w, [[0.01, 0.02]]) and np.allclose(b, [0.01])
    w, b = sgd.svm_rows_pass(w, b, np.array([[2.0, 0.0]]), np.array([2]), np.array([1]))
    assert np.allclose(w, [[-0.01001, 0.01998]]) and np.allclose(b, [0.0])


def test_naive_bayes_by_hand(spark):
    rows = spark.createDataFrame([(1, 1.0, 0.0), (1, 2.0, 1.0), (1, 2.0, 1.0), (3, 0.0, 3.0)], "label INT, a DOUBLE, b DOUBLE")
    m = naive_bayes.NaiveBayesModel.from_state(naive_bayes.fit_state(rows, ("a", "b")), ("a", "b"))
    params = {c: (lp, ll) for c, lp, ll in m.log_parameters()}
    assert np.isclose(np.exp(params[1][0]), 0.75) and np.isclose(np.exp(params[3][0]), 0.25)
    assert np.allclose(params[1][1], [-0.337327, -1.250628], atol=1e-6)
    assert np.allclose(params[3][1], [-5.710427, -0.003317], atol=1e-6)


def test_kmeans_update_by_hand(spark):
    start = models.CentresModel([0, 1], np.array([[0.0], [10.0]]), np.array([2.0, 1.0]), ("v",))
    rows = spark.createDataFrame([(1.0,), (3.0,), (5.0,), (12.0,)], "v DOUBLE")
    new, assigned = kmeans.update(rows, start)
    assert assigned == {0: 3, 1: 1}
    assert np.allclose(new.centres[:, 0], [1.8, 11.0]) and np.allclose(new.weights, [5.0, 2.0])


def test_kmeans_seeding_laws(spark):
    rows = spark.createDataFrame([(i, float(i % 13), float(i % 7)) for i in range(200)], "k BIGINT, a DOUBLE, b DOUBLE")
    m = kmeans.kmeans_plus_plus(rows, ["k"], k=8, features=("a", "b"))
    pts = {(float(i % 13), float(i % 7)) for i in range(200)}
    centres = [tuple(c) for c in m.centres]
    assert len(set(centres)) == 8 and set(centres) <= pts and m.clusters == list(range(8))
    with pytest.raises(ValueError):
        kmeans.kmeans_plus_plus(rows.where("k < 3"), ["k"], k=8, features=("a", "b"))


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    st = sgd.NetworkState.initial(3, 5, 4, seed=1)
    x = rng.normal(size=(6, 3))
    y = rng.integers(0, 4, 6)

    def loss(w1):
        a = np.tanh(x @ w1.T + st.b1)
        z = a @ st.w2.T + st.b2
        p = np.exp(z - z.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        return -np.mean(np.log(p[np.arange(6), y]))
    a = np.tanh(x @ st.w1.T + st.b1)
    z = a @ st.w2.T + st.b2
    p = np.exp(z - z.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    p[np.arange(6), y] -= 1
    g = (((p / 6) @ st.w2) * (1 - a * a)).T @ x
    e = np.zeros_like(st.w1)
    e[2, 1] = 1e-6
    assert np.isclose((loss(st.w1 + e) - loss(st.w1 - e)) / 2e-6, g[2, 1], rtol=1e-4)


def test_small_shards_share_tasks_and_average_by_rows(spark):
    rows = spark.range(3000).selectExpr("id", "cast(id % 7 as double) a", "cast(id % 3 as int) y").repartition(5)

    def step(start, x, y):
        return start + [len(x), x.sum()]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "170")
    try:
        got, n = sgd.sharded_pass(rows, ["a"], "y", ["id"], np.zeros(2), step, 3000, 25)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    shard = F.pmod(F.xxhash64(F.lit(20), "id"), F.lit(120))
    sizes = rows.groupBy(shard).agg(F.count("*").alias("n"), F.sum("a").alias("a")).collect()
    assert n == 3000 and np.allclose(got, [sum(r.n * r.n for r in sizes) / n, sum(r.n * r.a for r in sizes) / n])

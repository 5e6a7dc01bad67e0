"""Approximate nearest neighbours with learned partitions.

A neighbour graph of a bounded sample is cut into balanced parts; a softmax classifier learns the parts and
assigns every vector to one. A query is compared exactly with all vectors of its most probable parts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfit.llm.common import read_corpus, staged

SAMPLE_ROWS = 16_384
PART_ROWS = 400
MAX_PARTS = 32
RECALL = 0.93
BLOCK_ROWS = 8_192


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows of largest inner product for each row of ``x``, itself excluded."""
    out = []
    for start in range(0, len(x), 128):
        away = -(x[start:start + 128] @ x.T)
        away[np.arange(len(away)), start + np.arange(len(away))] = np.inf
        out.append(np.argpartition(away, k - 1, axis=1)[:, :k].copy())
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, passes: int = 15, slack: float = 1.1) -> np.ndarray:
    """Cut ``graph`` into ``parts``, each at most ``slack`` times the mean size, moving rows to their neighbours' part."""
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        group = groups.pop(int(np.argmax([len(g) for g in groups])))
        spread = x[group] - x[group].mean(axis=0)
        axis = np.linalg.eigh(spread.T @ spread)[1][:, -1]
        order = group[np.argsort(spread @ axis, kind="stable")]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    label = np.empty(len(x), np.int64)
    for p, group in enumerate(groups):
        label[group] = p
    room = int(slack * len(x) / parts) + 1
    for _ in range(passes):
        votes = np.zeros((len(x), parts), np.int32)
        np.add.at(votes, (np.repeat(np.arange(len(x)), graph.shape[1]), label[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(label, graph.shape[1])), 1)
        best = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(x)), label]
        sizes = np.bincount(label, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if sizes[best[i]] < room:
                sizes[label[i]] -= 1
                sizes[best[i]] += 1
                label[i] = best[i]
    return label


def fit_router(x: np.ndarray, label: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Softmax weights (with bias) that predict the part of a vector, by Adam steps over the sample."""
    inputs = np.c_[x, np.ones(len(x))]
    w, mean, square, rng = np.zeros((inputs.shape[1], parts)), 0.0, 0.0, np.random.default_rng(5)
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), 2048)
        p = inputs[rows] @ w
        p = np.exp(p - p.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(rows)), label[rows]] -= 1
        slope = inputs[rows].T @ p / len(rows)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return w


def learn_partitions(sample: np.ndarray, parts: int, recall: float = RECALL) -> tuple[np.ndarray, float, int]:
    """Router weights, the scale of its inputs, and how many parts a query must visit for ``recall`` on the sample."""
    scale = float(np.sqrt((sample ** 2).sum(axis=1).mean()))
    x = sample / scale
    graph = neighbour_graph(x, min(20, len(x) - 1))
    weights = fit_router(x, balanced_parts(x, graph, parts), parts)
    order = np.argsort(-(np.c_[x, np.ones(len(x))] @ weights), axis=1)
    place = np.argsort(order, axis=1)
    reached = np.sort(np.take_along_axis(place, order[:, 0][graph], axis=1).ravel())
    return weights, scale, int(reached[int(recall * (len(reached) - 1))]) + 1


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def nearest(vectors: DataFrame, k: int = 20, query_every: int = 20, recall: float = RECALL,
            max_parts: int = MAX_PARTS) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` largest inner products found for each query.

    Queries are the rows whose vec_id is divisible by ``query_every``. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do rows without an id; exactly repeated rows count once. Equal vectors
    are compared once: no query can need more than their ``k`` + 1 smallest ids. A query visits as many parts as reach
    ``recall`` of the neighbours in the sample. More than ``max_parts`` pay off where vectors form clear clusters.
    """
    spark = vectors.sparkSession
    v = F.col("embedding")
    usable = F.forall(v, lambda a: a.isNotNull() & ~F.isnan(a) & (F.abs(a) < float("inf"))) & F.exists(v, lambda a: a != 0)
    rows = staged(vectors.select("vec_id", "embedding").where(usable & F.col("vec_id").isNotNull()), "vectors")
    order = Window.partitionBy("embedding").orderBy("vec_id")
    smallest = (rows.withColumn("r", F.dense_rank().over(order)).where(F.col("r") <= k + 1)
                .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    classes = staged(smallest, "vector-classes")
    n = classes.count()
    parts = min(max_parts, n // PART_ROWS + 1)
    weights, scale, visits = None, 1.0, 1
    if parts > 1:
        sample = classes.orderBy(F.xxhash64("embedding")).limit(SAMPLE_ROWS).select("embedding").toPandas()
        weights, scale, visits = learn_partitions(_matrix(sample["embedding"]), parts, recall)

    def route(count: int):
        @F.pandas_udf("array<int>")
        def parts_of(x: pd.Series) -> pd.Series:
            if weights is None or not len(x):
                return pd.Series([[0]] * len(x))
            scores = np.c_[_matrix(x) / scale, np.ones(len(x))] @ weights
            return pd.Series(list(np.argsort(-scores, axis=1)[:, :count].astype(np.int32)))
        return parts_of
    columns = n // parts // BLOCK_ROWS + 1
    index = classes.select("ids", "embedding", route(1)("embedding")[0].alias("part"),
                           F.pmod(F.xxhash64("embedding"), F.lit(columns)).alias("block"))
    queries = rows.where(F.col("vec_id") % query_every == 0).distinct()
    asked = max(1, queries.count())
    lines = asked * visits // parts // BLOCK_ROWS + 1
    routed = queries.select("vec_id", "embedding", F.explode(route(visits)("embedding")).alias("part"),
                            F.pmod(F.xxhash64("vec_id"), F.lit(lines)).alias("line"))
    left = index.withColumn("line", F.explode(F.sequence(F.lit(0), F.lit(lines - 1)))).withColumn("line", F.col("line").cast("long"))
    right = routed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(columns - 1)))).withColumn("block", F.col("block").cast("long"))

    def compare(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(index) and len(asked):
            x, ids = _matrix(index["embedding"]), index["ids"].to_numpy()
            first = np.array([i[0] for i in ids])
            for start in range(0, len(asked), 512):
                some = asked.iloc[start:start + 512]
                for query, scores in zip(some["vec_id"], _matrix(some["embedding"]) @ x.T):
                    floor = np.partition(scores, -(k + 1))[-(k + 1)] if len(scores) > k + 1 else -np.inf
                    near = np.flatnonzero(scores >= floor)
                    near = near[np.lexsort((first[near], -scores[near]))]
                    pairs = [(-scores[i], vec_id) for i in near for vec_id in ids[i] if vec_id != query]
                    found += [(query, vec_id, -s) for s, vec_id in sorted(pairs)[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    key = ("part", "block", "line")
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    return nearest(read_corpus(spark, data_dir, "embeddings"))

"""k-means for several numbers of clusters at once, to compare how well each fits.

Rows are first summed up in cells: one per value of the whole-number features and per square of a grid over the scaled ones.
Their number depends on the grid and the value ranges, not on the number of rows. For every ``k``, several starts, spread
over tasks, move their centres over the cells until they rest. The best centres of each ``k`` are then measured, and moved
on where that still pays, over all rows; one pass serves all ``k``.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = 16
MAX_CELLS = 1_000_000
FEW_POINTS = 10_000
STARTS = 24
# Points drawn for each further starting centre; the one that lowers the sum of squares most is taken.
DRAWS = 5
STEPS = 60
# Centres rest when moving each to the mean of its rows would lower the sum of squares by less than this share.
REST = 0.002


def summarise(rows: DataFrame, whole: Sequence[str], scaled: Sequence[str], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean point and number of rows of each cell of ``rows``.

    When there are no more cells than ``most``, distinct points take their place.
    """
    names = [*whole, *scaled]
    cells = rows.groupBy(*whole, *[F.least(F.floor(F.col(c) * GRID), F.lit(GRID - 1)).alias(f"cell_{c}") for c in scaled]).agg(
        F.count("*").alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in scaled])
    found = cells.select(*whole, *[f"mean_{c}" for c in scaled], "n").limit(MAX_CELLS + 1).collect()
    if len(found) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} cells; the whole-number features have too many values")
    if len(found) <= most:
        found = rows.groupBy(*names).agg(F.count("*").alias("n")).limit(FEW_POINTS).collect()
    table = np.array(sorted(tuple(r) for r in found), float).reshape(-1, len(names) + 1)
    return table[:, :-1], table[:, -1]


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point, and the squared distance to it."""
    best, at = np.full(len(points), np.inf), np.zeros(len(points), np.int64)
    for i, centre in enumerate(centres):
        distance = ((points - centre) ** 2).sum(axis=1)
        closer = distance < best
        best[closer], at[closer] = distance[closer], i
    return at, best


def settle(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> tuple[float, np.ndarray]:
    """Centres from one k-means++ start, moved to the means of their points until they rest, and their sum of squares."""
    rng = np.random.default_rng([k, seed])
    centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
    while len(centres) < k:
        near = nearest(points, centres)[1]
        odds = near * weights
        drawn = points[rng.choice(len(points), DRAWS, p=odds / odds.sum())]
        left = [np.minimum(near, ((points - x) ** 2).sum(axis=1)) @ weights for x in drawn]
        centres = np.vstack([centres, drawn[np.argmin(left)]])
    before = np.inf
    for _ in range(STEPS):
        at, distance = nearest(points, centres)
        total = float(distance @ weights)
        if total >= before * (1 - REST / 100):
            break
        before = total
        mass = np.bincount(at, weights, k)
        sums = np.column_stack([np.bincount(at, weights * x, k) for x in points.T])
        centres = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1e-300)[:, None], centres)
    return float(nearest(points, centres)[1] @ weights), centres


def measure(rows: DataFrame, names: Sequence[str], centres: dict[int, np.ndarray]) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """For each ``k``, over all rows: the sum of squares, and the number and the sums of the rows nearest to each centre."""
    names = list(names)

    def partial(batches):
        sums = {k: np.zeros((len(c), len(names) + 2)) for k, c in centres.items()}
        for batch in batches:
            points = batch[names].to_numpy(float)
            for k, c in centres.items():
                at, distance = nearest(points, c)
                for j, values in enumerate([distance, np.ones(len(points)), *points.T]):
                    sums[k][:, j] += np.bincount(at, values, k)
        yield pd.DataFrame([(k, i, j, v) for k, s in sums.items() for (i, j), v in np.ndenumerate(s)], columns=["k", "i", "j", "v"])
    found = rows.select(*names).mapInPandas(partial, "k int, i int, j int, v double").groupBy("k", "i", "j").agg(F.sum("v").alias("v"))
    tables = {k: np.zeros((len(c), len(names) + 2)) for k, c in centres.items()}
    for r in found.collect():
        tables[r.k][r.i, r.j] = r.v
    return {k: (float(t[:, 0].sum()), t[:, 1], t[:, 2:]) for k, t in tables.items()}


def compare(rows: DataFrame, ks: Sequence[int], whole: Sequence[str], scaled: Sequence[str]) -> dict[int, tuple[np.ndarray, float]]:
    """For each of ``ks``: good centres for ``rows`` and their sum of squared distances; no entry for more centres than points.

    ``whole`` are features with few whole-number values, ``scaled`` lie between 0 and 1.
    """
    names, spark = [*whole, *scaled], rows.sparkSession
    points, weights = summarise(rows, whole, scaled, max(ks))
    ks = [k for k in sorted(ks) if k <= len(points)]
    if not ks:
        return {}

    def search(batches):
        for batch in batches:
            found = [(int(k), *settle(points, weights, int(k), int(seed))) for k, seed in zip(batch["k"], batch["seed"])]
            yield pd.DataFrame({"k": [x[0] for x in found], "sse": [x[1] for x in found], "centres": [x[2].tolist() for x in found]})
    starts = spark.createDataFrame([(k, s) for k in ks for s in range(STARTS)], "k int, seed int").repartition(4 * len(ks))
    best = starts.mapInPandas(search, "k int, sse double, centres array<array<double>>").groupBy("k").agg(
        F.min_by("centres", F.struct("sse", "centres")).alias("centres")).collect()
    moving, rested = {r.k: np.array(r.centres) for r in best}, {}
    while moving:
        for k, (sse, mass, sums) in measure(rows, names, moving).items():
            means = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1)[:, None], moving[k])
            if (mass * ((means - moving[k]) ** 2).sum(axis=1)).sum() <= REST * sse:
                rested[k] = moving.pop(k), sse
            else:
                moving[k] = means
    return rested


# Tasks get this module by value, so executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Mini-batch k-means: k-means++ seeding and weighted running-mean centre updates.

Seeding makes ``k`` passes over the rows, each one aggregation: the first picks a row uniformly
at random, each later one a row with probability proportional to its squared distance to the
nearest centre chosen so far. A weighted draw of one row is the row with the smallest
``-ln(u) / d2`` for a uniform ``u`` (exponential clocks), so ``min_by`` picks it with partial
aggregation on every partition and nothing but the winner reaches the driver. ``u`` comes from a
hash of the row key and a per-pass salt, so a rerun on the same rows draws the same centres.

An update assigns each row of a batch to its nearest current centre (ties to the smaller id),
sums rows per centre in every partition and moves each centre to the running mean:
``c = (w c + sum) / (w + m)``, ``w = w + m``. A centre without rows stays where it is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfit import presets
from streamfit.operators.models import CentresModel

_TWO_52 = float(2 ** 52)


def hash_uniform(keys: Sequence[str], salt: int) -> Column:
    """A value in (0, 1) from a hash of the key columns and ``salt``."""
    h = F.pmod(F.xxhash64(F.lit(salt), *[F.col(k) for k in keys]), F.lit(2 ** 52))
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def _vector(features: Sequence[str]) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])


def kmeans_plus_plus(rows: DataFrame, keys: Sequence[str], k: int = presets.KMEANS_K,
                     features: Sequence[str] = presets.KMEANS_FEATURES, seed: int = 0) -> CentresModel:
    """Choose ``k`` distinct starting centres from ``rows`` by k-means++ seeding (weights 0)."""
    feats = list(features)
    xs = [F.col(f).cast("double") for f in feats]
    pts = rows.select(*keys, *[c.alias(f) for c, f in zip(xs, feats)])
    centres: list[list[float]] = []
    for i in range(k):
        u = hash_uniform(keys, seed * 1000 + i)
        if not centres:
            pick = pts.agg(F.min_by(_vector(feats), u).alias("c")).first()["c"]
        else:
            d2 = None
            for c in centres:
                dist = sum(((F.col(f) - F.lit(v)) * (F.col(f) - F.lit(v)) for f, v in zip(feats, c)), F.lit(0.0))
                d2 = dist if d2 is None else F.least(d2, dist)
            pick = (pts.select(_vector(feats).alias("v"), d2.alias("d2"), u.alias("u")).where(F.col("d2") > 0)
                    .agg(F.min_by("v", -F.log(F.col("u")) / F.col("d2")).alias("c")).first()["c"])
        if pick is None:
            raise ValueError(f"fewer than {k} distinct points to seed k-means")
        centres.append([float(v) for v in pick])
    return CentresModel(list(range(k)), np.array(centres), np.zeros(k), tuple(feats))


def update(rows: DataFrame, model: CentresModel) -> tuple[CentresModel, dict[int, int]]:
    """One mini-batch update with all of ``rows``; returns the new model and the rows assigned to each centre."""
    feats, old = list(model.features), model.centres
    k = len(old)

    def add_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m, sums = np.zeros(k), np.zeros((k, len(feats)))
        for part in parts:
            x = part.to_numpy(dtype=float)
            at = sum((x[:, j, None] - old[:, j]) ** 2 for j in range(len(feats))).argmin(axis=1)
            m += np.bincount(at, minlength=k)
            sums += np.column_stack([np.bincount(at, x[:, j], k) for j in range(len(feats))])
        if m.any():
            yield pd.DataFrame({"m": [m.tolist()], "sums": [sums.ravel().tolist()]})
    got = rows.select(*[F.col(f).cast("double").alias(f) for f in feats]).mapInPandas(add_up, "m array<double>, sums array<double>").collect()
    m = sum((np.array(r.m) for r in got), np.zeros(k))
    sums = sum((np.array(r.sums) for r in got), np.zeros(old.size)).reshape(old.shape)
    weights, hit, centres = model.weights + m, m > 0, old.copy()
    centres[hit] = (model.weights[hit, None] * old[hit] + sums[hit]) / weights[hit, None]
    return CentresModel(list(model.clusters), centres, weights, model.features), dict(zip(model.clusters, m.astype(int).tolist()))

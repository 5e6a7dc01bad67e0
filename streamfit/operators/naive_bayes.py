"""Multinomial naive Bayes with additive, incrementally updated state.

State per class ``c``: the training row count ``n_c`` and the feature sums ``S_cj``. The state
is a sum, so batches can be fitted separately and added, in any order and on any partitioning:
fitting is one ``groupBy(label)`` with map-side partial aggregation, whose result has at most one
row per class. Prediction uses the fitted prior (not smoothed) and Laplace-smoothed likelihoods::

    score_c = ln(n_c / N) + sum_j x_j * ln((S_cj + alpha) / (sum_k S_ck + alpha * d))

over classes with ``n_c > 0``; the highest score wins and ties go to the smaller class code.
Features must be non-negative.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfit import presets
from streamfit.functions.ranking import argmax

# A model with more classes than this is not collected to the driver.
MAX_CLASSES = 10_000


def sum_columns(features: Sequence[str]) -> list[str]:
    return [f"sum_{f}" for f in features]


def fit_state(rows: DataFrame, features: Sequence[str] = presets.NB_FEATURES,
              label: str = "label", keys: Sequence[str] = ()) -> DataFrame:
    """Class counts and feature sums: one row per ``keys`` and class, ``n_c`` and ``sum_<f>``."""
    aggs = [F.count(F.lit(1)).alias("n_c")]
    aggs += [F.sum(F.col(f).cast("double")).alias(f"sum_{f}") for f in features]
    return rows.groupBy(*keys, label).agg(*aggs).withColumnRenamed(label, "label")


@dataclass
class NaiveBayesModel:
    """A fitted state small enough to hold on the driver (one entry per class)."""

    labels: list[int]
    counts: list[float]
    sums: list[list[float]]
    features: tuple[str, ...] = presets.NB_FEATURES
    alpha: float = presets.NB_ALPHA

    @classmethod
    def from_state(cls, state: DataFrame, features: Sequence[str] = presets.NB_FEATURES,
                   alpha: float = presets.NB_ALPHA, count_col: str = "n_c") -> NaiveBayesModel:
        rows = state.select("label", count_col, *sum_columns(features)).limit(MAX_CLASSES + 1).collect()
        if len(rows) > MAX_CLASSES:
            raise ValueError(f"naive Bayes state has more than {MAX_CLASSES} classes")
        rows.sort(key=lambda r: r["label"])
        return cls([int(r["label"]) for r in rows], [float(r[count_col] or 0) for r in rows],
                   [[float(r[s] or 0.0) for s in sum_columns(features)] for r in rows],
                   tuple(features), alpha)

    def log_parameters(self) -> list[tuple[int, float, list[float]]]:
        """``(class, log prior, log likelihoods)`` for every class with rows."""
        total = sum(n for n in self.counts if n > 0)
        d = len(self.features)
        out = []
        for c, n, s in zip(self.labels, self.counts, self.sums):
            if n <= 0:
                continue
            denom = sum(s) + self.alpha * d
            out.append((c, math.log(n / total), [math.log((v + self.alpha) / denom) for v in s]))
        return out

    def predict(self, features: Sequence[Column] | None = None) -> Column:
        """Predicted class code of each row, from the feature columns in model order."""
        xs = features if features is not None else [F.col(f).cast("double") for f in self.features]
        scored = []
        for c, lp, ll in self.log_parameters():
            s = F.lit(lp)
            for x, w in zip(xs, ll):
                s = s + x * F.lit(w)
            scored.append((s, c))
        return argmax(scored)


def model_table(state: DataFrame, keys: Sequence[str], features: Sequence[str] = presets.NB_FEATURES,
                alpha: float = presets.NB_ALPHA) -> DataFrame:
    """One row per ``keys`` holding that model's classes as ``array<struct<label, lp, w>>``.

    The state table has at most one row per key and class, so the window and the grouping run
    on a small table; the result is joined to rows to score many models in one pass.
    """
    sums = sum_columns(features)
    d = len(features)
    live = state.where(F.col("n_c") > 0)
    total = F.sum("n_c").over(Window.partitionBy(*keys)) if keys else F.sum("n_c").over(Window.partitionBy())
    denom = sum((F.col(s) for s in sums), F.lit(0.0)) + F.lit(alpha * d)
    lls = F.array(*[F.log((F.col(s) + F.lit(alpha)) / denom) for s in sums])
    per_class = live.select(*keys, F.struct(F.col("label").cast("int").alias("label"),
                                            F.log(F.col("n_c") / total).alias("lp"),
                                            lls.alias("w")).alias("cls"))
    return per_class.groupBy(*keys).agg(F.collect_list("cls").alias("classes"))


def predict_with_table(classes: Column, features: Sequence[Column]) -> Column:
    """Predicted class from a ``classes`` array built by :func:`model_table`."""
    def score(m):
        s = m["lp"]
        for j, x in enumerate(features):
            s = s + x * m["w"][j]
        return F.struct(s.alias("s"), (-m["label"]).alias("k"))
    return (-F.array_max(F.transform(classes, score))["k"]).cast("int")


def cumulative_state(entries: DataFrame, wanted_batches: DataFrame,
                     features: Sequence[str] = presets.NB_FEATURES, batch: str = "batch_id") -> DataFrame:
    """State after each wanted batch, accumulated over all entries of earlier or equal batches.

    ``entries`` holds per ``(batch, label)`` partial states (``n_c``, ``sum_<f>``); an entry at a
    batch id below every wanted batch acts as a starting state. ``wanted_batches`` lists the
    batch ids to report. A class missing from a batch keeps its earlier totals.

    Each class's running totals are spread over the batches up to its next entry with a
    ``sequence`` over batch ordinals, then matched to the wanted batches by an equi-join, so the
    work is linear in batches times classes; rows of the input are never touched here.
    """
    sums = sum_columns(features)
    ids = (entries.select(batch).unionByName(wanted_batches.select(batch)).distinct())
    ordinals = (ids.withColumn("ord", F.dense_rank().over(Window.orderBy(batch)))
                .withColumn("m", F.max("ord").over(Window.partitionBy())))
    e = entries.join(ordinals, batch)
    w = Window.partitionBy("label").orderBy("ord")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    e = e.select(
        "label", "ord",
        F.sum("n_c").over(running).alias("n_c"),
        *[F.sum(s).over(running).alias(s) for s in sums],
        (F.coalesce(F.lead("ord").over(w), F.col("m") + 1) - 1).alias("last_ord"))
    spread = e.withColumn("ord", F.explode(F.sequence(F.col("ord"), F.col("last_ord")))).drop("last_ord")
    return (spread.join(ordinals.drop("m"), "ord").join(wanted_batches.select(batch).distinct(), batch)
            .select(batch, "label", "n_c", *sums))

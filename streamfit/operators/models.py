"""Saved model parameters in the ``model_states`` layout, and scorers built from them.

One row per ``(run_id, model, version, layer, unit)``: ``weights`` is an array, ``bias`` and
``weight`` scalars. Naive Bayes keeps class sums in ``weights`` and the class row count in
``weight``; the SVM keeps per-class weights and intercept; the network keeps, in layer 1, the
input weights and bias of each hidden unit and, in layer 2, the hidden-unit weights and bias of
each class; k-means keeps each centre in ``weights`` and its weight in ``weight``.

A model is at most a few thousand numbers, so it is read to the driver (after a size check)
and applied as literals in column expressions, or, for the network's matrix products, inside an
Arrow-batched pandas UDF. Scoring is therefore a narrow projection: no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfit import presets
from streamfit.functions.ranking import argmax, argmin
from streamfit.operators.naive_bayes import NaiveBayesModel

# A saved model with more parameter rows than this is not read to the driver.
MAX_MODEL_ROWS = 100_000

def latest_versions(states: DataFrame) -> DataFrame:
    """Per ``(run_id, model)``: newest version, rows saved at it and the latest save time."""
    newest = states.groupBy("run_id", "model").agg(F.max("version").alias("version"))
    at = states.join(newest, ["run_id", "model", "version"])
    return at.groupBy("run_id", "model", "version").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("saved_at").alias("saved_at"))


def consistent_versions(states: DataFrame, models: Sequence[str] = ("nb", "svm", "mlp", "kmeans")) -> DataFrame:
    """Per run: newest version at which all ``models`` were saved, and whether none went further."""
    wanted = states.where(F.col("model").isin(*models))
    per = wanted.groupBy("run_id", "version").agg(F.countDistinct("model").alias("k"))
    full = per.where(F.col("k") == len(models)).groupBy("run_id").agg(F.max("version").alias("version"))
    own = wanted.groupBy("run_id", "model").agg(F.max("version").alias("own"))
    runs = states.select("run_id").distinct()
    out = runs.join(full, "run_id", "left").join(own, "run_id", "left")
    return out.groupBy("run_id").agg(
        F.first("version", ignorenulls=True).alias("version"),
        F.bool_and(F.col("own") == F.col("version")).alias("aligned"),
        F.count("own").alias("n_models"))


def chosen_rows(states: DataFrame, run_id: str, model: str, version: int | None = None) -> list:
    """Parameter rows of one saved model: the given version, else the newest one."""
    rows = states.where((F.col("run_id") == run_id) & (F.col("model") == model))
    if version is None:
        top = rows.agg(F.max("version").alias("v")).first()["v"]
        if top is None:
            raise ValueError(f"no saved {model} model for run {run_id}")
        version = int(top)
    got = (rows.where(F.col("version") == version)
           .select("layer", "unit", "weights", "bias", "weight").limit(MAX_MODEL_ROWS + 1).collect())
    if len(got) > MAX_MODEL_ROWS:
        raise ValueError(f"saved {model} model has more than {MAX_MODEL_ROWS} rows")
    return sorted(got, key=lambda r: (r["layer"], r["unit"]))


def naive_bayes_from_rows(rows, features=presets.NB_FEATURES, alpha=presets.NB_ALPHA) -> NaiveBayesModel:
    return NaiveBayesModel([int(r["unit"]) for r in rows], [float(r["weight"] or 0.0) for r in rows],
                           [[float(v) for v in r["weights"]] for r in rows], tuple(features), alpha)


@dataclass
class LinearModel:
    """One-vs-rest linear classifier: class ``c`` scores ``w_c . x + b_c``."""

    labels: list[int]
    weights: np.ndarray
    bias: np.ndarray
    features: tuple[str, ...] = presets.SVM_FEATURES

    @classmethod
    def from_rows(cls, rows, features=presets.SVM_FEATURES) -> LinearModel:
        return cls([int(r["unit"]) for r in rows], np.array([list(r["weights"]) for r in rows], dtype=float),
                   np.array([float(r["bias"] or 0.0) for r in rows]), tuple(features))

    @classmethod
    def from_naive_bayes(cls, model: NaiveBayesModel) -> LinearModel:
        """The same classifier: log priors as intercepts, log likelihoods as weights."""
        labels, priors, likelihoods = zip(*model.log_parameters())
        return cls(list(labels), np.array(likelihoods), np.array(priors), model.features)

    def scores(self, xs: Sequence[Column] | None = None) -> list[tuple[Column, int]]:
        xs = xs if xs is not None else [F.col(f).cast("double") for f in self.features]
        out = []
        for c, w, b in zip(self.labels, self.weights, self.bias):
            s = F.lit(float(b))
            for x, wj in zip(xs, w):
                s = s + x * F.lit(float(wj))
            out.append((s, c))
        return out

    def predict(self, xs: Sequence[Column] | None = None) -> Column:
        return argmax(self.scores(xs))

    def predict_numpy(self, x: np.ndarray) -> np.ndarray:
        """The same classes as ``predict``: the sums run in the same order, and ties go to the smaller code."""
        order = np.argsort(self.labels, kind="stable")
        scores = np.tile(np.asarray(self.bias, dtype=float)[order], (len(x), 1))
        for j in range(len(self.features)):
            scores += x[:, j, None] * np.asarray(self.weights)[order, j]
        return np.asarray(self.labels)[order][scores.argmax(axis=1)]

    def to_rows(self) -> list[tuple]:
        """``(layer, unit, weights, bias, weight)`` rows in the saved layout."""
        return [(0, int(c), [float(v) for v in w], float(b), None)
                for c, w, b in zip(self.labels, self.weights, self.bias)]


@dataclass
class NetworkModel:
    """One hidden tanh layer and a linear output per class: ``o = W2 tanh(W1 x + b1) + b2``."""

    labels: list[int]
    w1: np.ndarray  # hidden x inputs
    b1: np.ndarray
    w2: np.ndarray  # classes x hidden
    b2: np.ndarray
    features: tuple[str, ...] = presets.MLP_FEATURES
    activation: str = "tanh"

    @classmethod
    def from_rows(cls, rows, features=presets.MLP_FEATURES) -> NetworkModel:
        hidden = [r for r in rows if r["layer"] == 1]
        out = [r for r in rows if r["layer"] == 2]
        return cls([int(r["unit"]) for r in out],
                   np.array([list(r["weights"]) for r in hidden], dtype=float),
                   np.array([float(r["bias"] or 0.0) for r in hidden]),
                   np.array([list(r["weights"]) for r in out], dtype=float),
                   np.array([float(r["bias"] or 0.0) for r in out]), tuple(features))

    def outputs(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.w1.T + self.b1
        a = np.tanh(z) if self.activation == "tanh" else np.maximum(z, 0.0)
        return a @ self.w2.T + self.b2

    def predict_numpy(self, x: np.ndarray) -> np.ndarray:
        """Class with the largest output; ``argmax`` takes the first, so ties go to the smaller code."""
        order = np.argsort(self.labels, kind="stable")
        labels = np.asarray(self.labels)[order]
        return labels[np.argmax(self.outputs(x)[:, order], axis=1)]

    def predict(self, xs: Sequence[Column] | None = None) -> Column:
        """Predicted class per row, computed in Arrow batches with numpy."""
        cols = xs if xs is not None else [F.col(f).cast("double") for f in self.features]
        model = self

        @F.pandas_udf("int")
        def forward(*parts: pd.Series) -> pd.Series:
            x = np.column_stack([p.to_numpy(dtype=float) for p in parts])
            if len(x) == 0:
                return pd.Series([], dtype="int32")
            return pd.Series(model.predict_numpy(x).astype("int32"))
        return forward(*cols)

    def to_rows(self) -> list[tuple]:
        rows = [(1, j, [float(v) for v in self.w1[j]], float(self.b1[j]), None) for j in range(len(self.b1))]
        rows += [(2, int(c), [float(v) for v in self.w2[i]], float(self.b2[i]), None)
                 for i, c in enumerate(self.labels)]
        return rows


@dataclass
class CentresModel:
    """k-means centres with their weights (rows absorbed so far)."""

    clusters: list[int]
    centres: np.ndarray
    weights: np.ndarray
    features: tuple[str, ...] = presets.KMEANS_FEATURES

    @classmethod
    def from_rows(cls, rows, features=presets.KMEANS_FEATURES) -> CentresModel:
        return cls([int(r["unit"]) for r in rows], np.array([list(r["weights"]) for r in rows], dtype=float),
                   np.array([float(r["weight"] or 0.0) for r in rows]), tuple(features))

    def distances(self, xs: Sequence[Column] | None = None) -> list[tuple[Column, int]]:
        xs = xs if xs is not None else [F.col(f).cast("double") for f in self.features]
        out = []
        for k, c in zip(self.clusters, self.centres):
            d = F.lit(0.0)
            for x, cj in zip(xs, c):
                diff = x - F.lit(float(cj))
                d = d + diff * diff
            out.append((d, k))
        return out

    def assign(self, xs: Sequence[Column] | None = None) -> Column:
        """Nearest centre by squared distance; ties go to the smaller cluster id."""
        return argmin(self.distances(xs))

    def to_rows(self) -> list[tuple]:
        return [(0, int(k), [float(v) for v in c], None, float(w))
                for k, c, w in zip(self.clusters, self.centres, self.weights)]


# Scorers run numpy inside pandas UDFs; ship them by value so executors need not install them.
for module in (__name__, argmax.__module__):
    cloudpickle.register_pickle_by_value(sys.modules[module])

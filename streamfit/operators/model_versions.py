"""Scoring many saved classifier versions in one scan.

Naive Bayes and the linear SVM both score a class by a weighted sum, so the weights of all their versions are stacked into
one matrix and a block of rows is scored against every version by one product. Networks follow one after another on the
same block. Only counts leave a task, so the work on the rows' side stays one pass however many versions there are.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfit import presets
from streamfit.operators import models

CLASSIFIERS = ("nb", "svm", "mlp")
MAX_ROWS = 1_000_000
BLOCK_SCORES = 1 << 22


@dataclass
class Versions:
    """Saved classifiers by (run_id, model, version), ready to count correct predictions.

    Linear version ``linear[v]`` gives class ``labels[c]`` the score ``weights[v, c] . x + bias[v, c]``, or minus infinity
    where it lacks the class. ``networks`` are pairs of a place in ``keys`` and a model that reads the columns ``inputs``.
    """

    keys: list[tuple[str, str, int]]
    linear: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    networks: list[tuple[int, models.NetworkModel]]
    inputs: list[int]
    block_scores: int

    def correct(self, x: np.ndarray, label: np.ndarray) -> np.ndarray:
        """How many rows of ``x`` (in the order of the naive Bayes features) each version predicts as ``label``."""
        counts = np.zeros(len(self.keys), np.int64)
        flat = self.weights.reshape(-1, self.weights.shape[-1]).T
        step = max(1, self.block_scores // max(1, self.bias.size))
        for start in range(0, len(x) if self.bias.size else 0, step):
            scores = (x[start:start + step] @ flat).reshape(-1, *self.bias.shape) + self.bias
            best = scores.argmax(axis=2)
            hit = (self.labels[best] == label[start:start + step, None]) & np.isfinite(scores.max(axis=2))
            counts[self.linear] += hit.sum(axis=0)
        for i, network in self.networks:
            counts[i] = (network.predict_numpy(x[:, self.inputs]) == label).sum() if len(x) else 0
        return counts


def stack_versions(saved: dict[tuple[str, str, int], list]) -> Versions:
    """Stack the parameter rows of each saved classifier."""
    keys, linear, networks = sorted(saved), [], []
    for i, key in enumerate(keys):
        rows = sorted(saved[key], key=lambda r: (r["layer"], r["unit"]))
        if key[1] == "mlp":
            networks.append((i, models.NetworkModel.from_rows(rows)))
        elif key[1] == "svm":
            m = models.LinearModel.from_rows(rows)
            linear.append((i, list(zip(m.labels, m.bias, m.weights))))
        else:
            linear.append((i, models.naive_bayes_from_rows(rows).log_parameters()))
    return Versions(keys, np.array([i for i, _ in linear], np.int64), *stack_linear([c for _, c in linear], len(presets.NB_FEATURES)),
                    networks, [presets.NB_FEATURES.index(f) for f in presets.MLP_FEATURES], BLOCK_SCORES)


def stack_linear(models_classes: list[list[tuple]], n_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels, weights and biases, as ``Versions`` holds them, of models given as lists of (class, bias, weights)."""
    labels = np.array(sorted({c for classes in models_classes for c, _, _ in classes}), np.int64)
    weights = np.zeros((len(models_classes), len(labels), n_features))
    bias = np.full((len(models_classes), len(labels)), -np.inf)
    for v, classes in enumerate(models_classes):
        for label, b, w in classes:
            c = np.searchsorted(labels, label)
            bias[v, c], weights[v, c] = b, w
    return labels, weights, bias


def load_versions(states: DataFrame) -> Versions:
    """All classifier versions of a saved-model table, after a check of its size."""
    wanted = states.where(F.col("model").isin(*CLASSIFIERS))
    rows = wanted.select("run_id", "model", "version", "layer", "unit", "weights", "bias", "weight").limit(MAX_ROWS + 1).collect()
    if len(rows) > MAX_ROWS:
        raise ValueError(f"more than {MAX_ROWS} parameter rows; evaluate the runs one by one")
    saved = defaultdict(list)
    for r in rows:
        saved[r["run_id"], r["model"], int(r["version"])].append(r)
    return stack_versions(saved)


def count_hits(features: DataFrame, versions: Versions, columns: Sequence[str] = presets.NB_FEATURES) -> DataFrame:
    """``i, n, n_correct`` for the ``i``-th key of ``versions``, whose weights follow ``columns``; no row for an empty table."""
    columns = list(columns)

    def count(batches):
        n, correct = 0, np.zeros(len(versions.keys), np.int64)
        for batch in batches:
            n += len(batch)
            correct += versions.correct(batch[columns].to_numpy(float), batch["label"].to_numpy())
        yield pd.DataFrame({"i": np.arange(len(correct)), "n": n, "n_correct": correct})
    return (features.select(*columns, "label").mapInPandas(count, "i int, n long, n_correct long")
            .groupBy("i").agg(F.sum("n").alias("n"), F.sum("n_correct").alias("n_correct")))


def count_correct(features: DataFrame, versions: Versions) -> DataFrame:
    """``run_id, model, version, n, n_correct`` for every version over the rows of ``features``."""
    found = count_hits(features, versions)
    names = features.sparkSession.createDataFrame([(i, *key) for i, key in enumerate(versions.keys)],
                                                  "i int, run_id string, model string, version long")
    return names.join(found, "i", "left").select("run_id", "model", "version", F.coalesce("n", F.lit(0)).alias("n"),
                                                 F.coalesce("n_correct", F.lit(0)).alias("n_correct"))


# Tasks get this module by value, so executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Stochastic-gradient learners: one-vs-rest linear SVM and a one-hidden-layer tanh network.

Both update their parameters row after row (SVM) or mini-batch after mini-batch (network), so
one pass is sequential. To spread a pass over a cluster, rows are hashed into shards of at most
``rows_per_shard`` rows; every shard makes one ordered pass from the same starting parameters,
and the shard results are averaged weighted by their row counts (parameter averaging). A task
takes many shards and returns one sum, so small shards cost no more than their rows. With a single shard the result is exactly the sequential rule. A shard is
bounded by ``rows_per_shard`` whatever the key distribution, because shards come from a hash of
the row key, not from any data value.

Worker-side code uses only numpy and pandas and is shipped by value, so executors do not need
this package installed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfit import presets

DEFAULT_ROWS_PER_SHARD = 250_000


# ---------------------------------------------------------------------------------------------
# Linear SVM (hinge loss, L2 penalty, constant rate)


def svm_rows_pass(w: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, labels: np.ndarray,
                  alpha: float = presets.SVM_ALPHA, eta: float = presets.SVM_ETA) -> tuple[np.ndarray, np.ndarray]:
    """One ordered pass over rows ``x`` with classes ``y`` for every one-vs-rest class at once.

    Per row and class with ``t = +1`` for the row's class and ``-1`` otherwise: the margin
    ``m = t (w.x + b)`` is taken first, then ``w <- (1 - eta alpha) w`` and, when ``m <= 1``,
    ``w += eta t x`` and ``b += eta t``. The intercept is not shrunk. ``w`` is kept as
    ``scale * v`` so the shrink costs one multiplication per row.
    """
    v = w.astype(float).copy()
    b = b.astype(float).copy()
    scale = 1.0
    shrink = 1.0 - eta * alpha
    for xi, yi in zip(x, y):
        t = np.where(labels == yi, 1.0, -1.0)
        m = t * (scale * (v @ xi) + b)
        scale *= shrink
        hit = m <= 1.0
        if hit.any():
            v[hit] += (eta / scale) * np.outer(t[hit], xi)
            b[hit] += eta * t[hit]
        if scale < 1e-9:
            v *= scale
            scale = 1.0
    return v * scale, b


# ---------------------------------------------------------------------------------------------
# Network (tanh hidden layer, softmax output, cross-entropy, Adam)


@dataclass
class NetworkState:
    """Network parameters with their Adam moments and step count."""

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    m: list = field(default_factory=list)
    v: list = field(default_factory=list)
    t: int = 0

    def params(self) -> list[np.ndarray]:
        return [self.w1, self.b1, self.w2, self.b2]

    @classmethod
    def initial(cls, n_in: int, n_hidden: int, n_out: int, seed: int) -> NetworkState:
        """Weights and biases uniform in +-sqrt(6 / (fan_in + fan_out)) of their layer."""
        rng = np.random.default_rng(seed)
        b_in = math.sqrt(6.0 / (n_in + n_hidden))
        b_out = math.sqrt(6.0 / (n_hidden + n_out))
        st = cls(rng.uniform(-b_in, b_in, (n_hidden, n_in)), rng.uniform(-b_in, b_in, n_hidden),
                 rng.uniform(-b_out, b_out, (n_out, n_hidden)), rng.uniform(-b_out, b_out, n_out))
        st.m = [np.zeros_like(p) for p in st.params()]
        st.v = [np.zeros_like(p) for p in st.params()]
        return st

    def flat(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in self.params() + self.m + self.v] + [np.array([float(self.t)])])

    @classmethod
    def from_flat(cls, flat: np.ndarray, n_in: int, n_hidden: int, n_out: int) -> NetworkState:
        shapes = [(n_hidden, n_in), (n_hidden,), (n_out, n_hidden), (n_out,)]
        parts, i = [], 0
        for _ in range(3):
            for s in shapes:
                size = int(np.prod(s))
                parts.append(flat[i:i + size].reshape(s).copy())
                i += size
        st = cls(*parts[:4])
        st.m, st.v, st.t = parts[4:8], parts[8:12], int(round(flat[i]))
        return st


def hidden_activation(name: str):
    """The hidden-layer function and its derivative written in terms of the activation value."""
    if name == "tanh":
        return np.tanh, lambda a: 1.0 - a * a
    if name == "relu":
        return (lambda z: np.maximum(z, 0.0)), (lambda a: (a > 0).astype(float))
    raise ValueError(f"unknown activation {name}")


def network_pass(st: NetworkState, x: np.ndarray, y_index: np.ndarray, batch_size: int = presets.MLP_BATCH_SIZE,
                 alpha: float = presets.MLP_ALPHA, rate: float = presets.MLP_LEARNING_RATE,
                 beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8,
                 activation: str = "tanh") -> NetworkState:
    """One ordered pass in mini-batches of up to ``batch_size`` rows; ``y_index`` are 0-based classes.

    Gradient of a mini-batch of ``n`` rows: ``(a^T delta + alpha W) / n`` for weights, biases
    unpenalised. Adam keeps its moments and step count in ``st`` across calls.
    """
    act, slope = hidden_activation(activation)
    for start in range(0, len(x), batch_size):
        xb = x[start:start + batch_size]
        yb = y_index[start:start + batch_size]
        n = len(xb)
        a = act(xb @ st.w1.T + st.b1)
        z = a @ st.w2.T + st.b2
        z -= z.max(axis=1, keepdims=True)
        p = np.exp(z)
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(n), yb] -= 1.0
        dz = p / n
        g_w2 = dz.T @ a + alpha * st.w2 / n
        g_b2 = dz.sum(axis=0)
        da = (dz @ st.w2) * slope(a)
        g_w1 = da.T @ xb + alpha * st.w1 / n
        g_b1 = da.sum(axis=0)
        st.t += 1
        step = rate * math.sqrt(1.0 - beta2 ** st.t) / (1.0 - beta1 ** st.t)
        for i, (prm, g) in enumerate(zip(st.params(), [g_w1, g_b1, g_w2, g_b2])):
            st.m[i] = beta1 * st.m[i] + (1.0 - beta1) * g
            st.v[i] = beta2 * st.v[i] + (1.0 - beta2) * g * g
            prm -= step * st.m[i] / (np.sqrt(st.v[i]) + eps)
    return st


# ---------------------------------------------------------------------------------------------
# Sharded passes


def shard_count(n_rows: int, rows_per_shard: int) -> int:
    return max(1, math.ceil(n_rows / max(1, rows_per_shard)))


def whole_groups(parts: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of ``parts``, which are sorted by ``key``, cut only between different keys."""
    rest: list[pd.DataFrame] = []
    for part in parts:
        if not len(part):
            continue
        last = (part[key] == part[key].iloc[-1]).to_numpy()
        if rest and (not last.all() or rest[-1][key].iloc[-1] != part[key].iloc[-1]):
            yield pd.concat([*rest, part[~last]])
            rest = []
        elif not last.all():
            yield part[~last]
        rest.append(part[last])
    if rest:
        yield pd.concat(rest)


def sharded(rows: DataFrame, features: Sequence[str], label: str, order: Sequence[str], shards: Column,
            seed: int = 20, keep: Sequence[str] = ()) -> DataFrame:
    """What a pass needs of ``rows``, hashed on ``order`` into ``shards`` shards; columns in ``keep`` stay beside it."""
    return rows.select(*keep, F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in order]), shards).alias("__shard"),
                       *[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)],
                       *[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("int").alias("__y"))


def averaged_pass(dealt: DataFrame, features: Sequence[str], start: np.ndarray,
                  step: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, int]:
    """Run ``step`` on every shard of ``dealt`` and average the results by rows.

    ``dealt`` comes from :func:`sharded`; each shard lies whole in one partition, and partitions are sorted by shard.
    """
    feats = list(features)
    sort_cols = ["__shard", *[c for c in dealt.columns if c.startswith("__o")]]

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = 0, np.zeros(len(start))
        for pdf in whole_groups(parts, "__shard"):
            pdf = pdf.sort_values(sort_cols, kind="stable")
            x, y = pdf[feats].to_numpy(dtype=float), pdf["__y"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(pdf["__shard"])) + 1).tolist(), len(pdf)]
            for low, high in zip(cuts, cuts[1:]):
                total += step(start.copy(), x[low:high], y[low:high]) * (high - low)
            n += len(pdf)
        if n:
            yield pd.DataFrame({"n": [n], "total": [total.tolist()]})
    got = dealt.mapInPandas(run, "n long, total array<double>").collect()
    seen = sum(r["n"] for r in got)
    return (sum(np.asarray(r["total"]) for r in got) / seen if seen else start), int(seen)


def sharded_pass(rows: DataFrame, features: Sequence[str], label: str, order: Sequence[str],
                 start: np.ndarray, step: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
                 n_rows: int, rows_per_shard: int = DEFAULT_ROWS_PER_SHARD, seed: int = 20) -> tuple[np.ndarray, int]:
    """Run ``step(start, x, y) -> params`` on every shard of ``rows`` and average the results.

    Rows are hashed on ``order`` into shards; inside a shard they are processed in ascending
    ``order``. Returns the row-weighted mean of the shard results and the number of rows.
    """
    if n_rows == 0:
        return start, 0
    shards = shard_count(n_rows, rows_per_shard)
    keyed = sharded(rows, features, label, order, F.lit(shards), seed)
    dealt = keyed.repartition("__shard") if shards > 1 else keyed.coalesce(1)
    return averaged_pass(dealt.sortWithinPartitions("__shard"), features, start, step)


def svm_step(labels: Sequence[int], n_features: int, alpha: float = presets.SVM_ALPHA, eta: float = presets.SVM_ETA):
    """Shard step of the SVM on flat parameters ``[w (C x d), b (C)]``."""
    lab = np.asarray(labels)
    c = len(lab)

    def step(flat: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        w = flat[:c * n_features].reshape(c, n_features)
        b = flat[c * n_features:]
        w, b = svm_rows_pass(w, b, x, y, lab, alpha, eta)
        return np.concatenate([w.ravel(), b])
    return step


def network_step(labels: Sequence[int], n_in: int, n_hidden: int, batch_size: int = presets.MLP_BATCH_SIZE,
                 alpha: float = presets.MLP_ALPHA, activation: str = "tanh"):
    """Shard step of the network on its flat state (parameters, Adam moments, step count)."""
    lab = np.asarray(labels)
    index = {int(c): i for i, c in enumerate(lab)}
    n_out = len(lab)

    def step(flat: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        st = NetworkState.from_flat(flat, n_in, n_hidden, n_out)
        yi = np.array([index[int(v)] for v in y], dtype=int)
        return network_pass(st, x, yi, batch_size, alpha=alpha, activation=activation).flat()
    return step


cloudpickle.register_pickle_by_value(sys.modules[__name__])

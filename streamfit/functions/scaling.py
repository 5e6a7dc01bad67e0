"""Min-max scaling of numeric columns to [0, 1].

``fit_bounds`` is the scaler fit: one aggregation with partial (map-side) minimum and maximum,
returning a handful of numbers to the driver. ``scale`` applies them as literals, so the
transform stays inside whole-stage code generation. ``grouped_bounds`` and ``scale_by_group``
fit one scaler per group (such as a micro-batch) without collecting anything: the bounds stay
a small table joined back on the group key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each column of ``df``; ``(None, None)`` for an empty table."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in cols}


def scale_value(v: Column, lo: Column, hi: Column, clamp: bool = False) -> Column:
    """``(v - lo) / (hi - lo)``, 0.5 when the column is constant, optionally clamped to [0, 1]."""
    scaled = F.when(hi == lo, F.lit(0.5)).otherwise((v - lo) / (hi - lo))
    if clamp:
        scaled = F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))
    return scaled


def scale(df: DataFrame, bounds: dict[str, tuple[float | None, float | None]],
          outputs: dict[str, str], clamp: bool = False) -> DataFrame:
    """Add scaled columns: ``outputs`` maps an input column to its output name."""
    for c, out in outputs.items():
        lo, hi = bounds[c]
        df = df.withColumn(out, scale_value(F.col(c), F.lit(lo).cast("double"),
                                            F.lit(hi).cast("double"), clamp))
    return df


def grouped_bounds(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per-group bounds: one row per key with ``min_<c>``, ``max_<c>`` and the row count ``n``."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(*keys).agg(*aggs)


def scale_by_group(df: DataFrame, keys: Sequence[str], outputs: dict[str, str]) -> DataFrame:
    """Scale each group of ``df`` by its own bounds.

    The bounds table has one row per group, so adaptive execution broadcasts it when it is
    small; nothing is collected and no window shuffles the rows themselves.
    """
    b = grouped_bounds(df, keys, list(outputs)).drop("n")
    out = df.join(b, list(keys), "inner")
    for c, name in outputs.items():
        out = out.withColumn(name, scale_value(F.col(c), F.col(f"min_{c}"), F.col(f"max_{c}")))
    drop = [f"{p}_{c}" for c in outputs for p in ("min", "max")]
    return out.drop(*drop)

"""Validation and featurization of incident tables (labelled training file and scoring file).

Incident files repeat some rows (identical copies under one id), carry lower-case or padded
names, NULL times and NaN or missing coordinates. Each row is kept once; a row that cannot be
used gets the first failing check as its ``reason`` instead of being dropped silently, so a
clean table and a quarantine table can both be written from one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfit.functions import dates, scaling, vocab


def finite(c: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def once_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``; copies under one key are identical, so any one will do."""
    return df.dropDuplicates([key])


def check_labelled(incidents: DataFrame, offense_codes: DataFrame, district_codes: DataFrame,
                   key: str = "pd_id") -> DataFrame:
    """Labelled incidents once per ``key`` with ``label``, ``pddis`` and ``reason``.

    ``reason`` is NULL for a usable row, else the first failing check: ``null_date``,
    ``unknown_category``, ``unknown_district``, ``bad_coordinate``. A far but finite point is
    usable.
    """
    rows = once_per_key(incidents, key)
    rows = vocab.encode(rows, "category", offense_codes, "label")
    rows = vocab.encode(rows, "pd_district", district_codes, "pddis")
    reason = (F.when(F.col("dates").isNull(), F.lit("null_date"))
              .when(F.col("label").isNull(), F.lit("unknown_category"))
              .when(F.col("pddis").isNull(), F.lit("unknown_district"))
              .when(~(finite(F.col("x")) & finite(F.col("y"))), F.lit("bad_coordinate")))
    return rows.withColumn("reason", reason)


def featurize(valid: DataFrame, keep: Sequence[str], parts: Sequence[str] = ("hour", "minute", "year"),
              bounds: dict | None = None, clamp: bool = False) -> DataFrame:
    """Feature table: ``keep`` columns, ``pddis``, scaled ``s0``/``s1`` and date ``parts``.

    Coordinates are scaled with ``bounds`` when given (saved bounds, optionally clamped), else
    with bounds fitted on ``valid`` itself.
    """
    if bounds is None:
        bounds = scaling.fit_bounds(valid, ["x", "y"])
    scaled = scaling.scale(valid, bounds, {"x": "s0", "y": "s1"}, clamp=clamp)
    cols = [F.col(c) for c in keep] + [F.col("pddis"), F.col("s0"), F.col("s1")]
    cols += dates.date_parts("dates", parts)
    return scaled.select(*cols)


def featurize_labelled(valid: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Training features: ``pd_id, pddis, s0, s1, hour, minute, year, label``."""
    out = featurize(valid, ["pd_id", "label"], bounds=bounds)
    return out.select("pd_id", "pddis", "s0", "s1", "hour", "minute", "year", "label")


def featurize_unlabelled(valid: DataFrame, bounds: dict | None = None, clamp: bool = False) -> DataFrame:
    """Scoring features: ``id, pddis, s0, s1, hour``."""
    return featurize(valid, ["id"], parts=("hour",), bounds=bounds, clamp=clamp)

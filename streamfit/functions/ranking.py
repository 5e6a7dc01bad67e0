"""Arg-max and arg-min over a fixed set of scored candidates, with ties to the smaller id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(scored: Sequence[tuple[Column, int]]) -> Column:
    """Id of the candidate with the largest score; equal scores go to the smaller id.

    ``scored`` pairs a score column with an integer id. Structs compare field by field, so the
    maximum of ``(score, -id)`` is the best score with the smallest id among ties.
    """
    if not scored:
        return F.lit(None).cast("int")
    items = [F.struct(s.alias("s"), F.lit(-int(k)).alias("k")) for s, k in scored]
    return (-F.array_max(F.array(*items))["k"]).cast("int")


def argmin(scored: Sequence[tuple[Column, int]]) -> Column:
    """Id of the candidate with the smallest score; equal scores go to the smaller id."""
    if not scored:
        return F.lit(None).cast("int")
    items = [F.struct(s.alias("s"), F.lit(int(k)).alias("k")) for s, k in scored]
    return F.array_min(F.array(*items))["k"].cast("int")

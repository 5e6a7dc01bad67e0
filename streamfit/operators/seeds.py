"""Seed rows: one labelled example per class, appended to every training batch.

Appending one row of every class to each batch lets an incremental learner see all classes
from the first update on. The examples are picked from a feature table with one aggregation
per class (``min_by`` on the row key), so no window shuffles the rows and a very large class
costs no more than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED_COLUMNS = ("pddis", "s0", "s1", "hour", "minute", "year", "label")


def first_per_class(features: DataFrame, key: str = "pd_id", label: str = "label",
                    columns: Sequence[str] = SEED_COLUMNS) -> DataFrame:
    """For each class present, the feature row with the smallest ``key``."""
    other = [c for c in columns if c != label]
    best = F.min_by(F.struct(*[F.col(c) for c in other]), F.col(key)).alias("row")
    return features.groupBy(label).agg(best).select(*[F.col(f"row.{c}") if c != label else F.col(label)
                                                      for c in columns])


def seed_rows(examples: DataFrame, label: str = "label", columns: Sequence[str] = SEED_COLUMNS) -> DataFrame:
    """Seed table from per-class examples: ``row_id = -label`` and the feature columns."""
    return examples.select((-F.col(label).cast("long")).alias("row_id"), *columns)


def columns_as_lists(examples: DataFrame, label: str = "label",
                     columns: Sequence[str] = SEED_COLUMNS) -> DataFrame:
    """One row of aligned lists, one list per column, ordered by class.

    The examples hold at most one row per class, so the single group is bounded by the
    vocabulary size.
    """
    ordered = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in [label] + [c for c in columns if c != label]])))
    lists = examples.agg(ordered.alias("rows"))
    return lists.select(*[F.col(f"rows.{c}").alias(c) for c in columns])


MAX_SEED_ROWS = 10_000


def seed_literal(seed_table: DataFrame):
    """The seed rows as a literal array of structs; the table is bounded by the class count."""
    rows = seed_table.limit(MAX_SEED_ROWS + 1).collect()
    if len(rows) > MAX_SEED_ROWS:
        raise ValueError(f"more than {MAX_SEED_ROWS} seed rows")
    fields = seed_table.schema.fields
    items = [F.struct(*[F.lit(r[f.name]).cast(f.dataType).alias(f.name) for f in fields]) for r in rows]
    nothing = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    empty = F.filter(F.array(nothing), lambda _: F.lit(False))
    return F.array(*items) if items else empty


def union_seed_rows(batch_rows: DataFrame, seed_table: DataFrame, batches: DataFrame,
                    batch: str = "batch_id") -> DataFrame:
    """Each batch's rows followed by all seed rows, matched by column name, repeats kept.

    ``batches`` lists the batch ids that receive seeds. The seed table holds one row per class,
    so it travels as a literal array and is expanded per batch with ``inline``; no join is needed.
    """
    rows = batch_rows.withColumn("is_seed", F.lit(False))
    seeded = (batches.select(batch).distinct()
              .select(batch, F.inline(seed_literal(seed_table)))
              .withColumn("is_seed", F.lit(True)))
    return rows.unionByName(seeded, allowMissingColumns=True)

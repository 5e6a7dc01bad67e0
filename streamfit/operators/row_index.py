"""Dense 0-based row numbers by a key, without a global window.

A window with no partition moves every row into one task. Here the key range is cut into
buckets at approximate quantiles (a small list on the driver), each bucket counts its rows, the
bucket offsets are a running sum over that small count table, and rows are numbered inside their
bucket. Rows travel once, spread over many buckets, and the result is the exact rank by key
whatever the partitioning.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_index(df: DataFrame, key: str, output: str = "row_index", rows_per_bucket: int = 2_000_000,
                relative_error: float = 0.001) -> DataFrame:
    """Add ``output``: the 0-based rank of each row by ascending ``key`` (keys are unique)."""
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(float(c) for c in df.approxQuantile(key, probs, relative_error)))
        splits = [-math.inf, *cuts, math.inf]
        b = Bucketizer(splits=splits, inputCol="__key", outputCol="__bucket")
        staged = b.transform(df.withColumn("__key", F.col(key).cast("double"))).drop("__key")
    else:
        staged = df.withColumn("__bucket", F.lit(0.0))
    counts = staged.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__bucket", (F.sum("__n").over(Window.orderBy("__bucket")) - F.col("__n")).alias("__off"))
    inside = F.row_number().over(Window.partitionBy("__bucket").orderBy(key)) - 1
    return (staged.join(offsets, "__bucket").withColumn(output, (F.col("__off") + inside).cast("long"))
            .drop("__bucket", "__off"))

"""Idempotent Parquet tables: partitions are replaced, never appended twice.

Every write overwrites only the partitions present in the written rows (dynamic partition
overwrite), so writing a batch again replaces its rows and a replayed batch leaves the table as
it was. Spark stages each job's files and moves them into place when the job commits.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` to ``path``, replacing exactly the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def replace_all(parts: dict[str, DataFrame], partition_by: Sequence[str]) -> None:
    """``replace_partitions`` of several tables (path to rows) at the same time.

    The rows of a partition are brought together first, otherwise every task would leave a file in each of them. Large
    partitions still get several tasks and files.
    """
    def write(path: str) -> None:
        replace_partitions(parts[path].hint("rebalance", *partition_by), path, partition_by)
    with ThreadPoolExecutor(len(parts)) as pool:
        list(pool.map(write, parts))


def _located(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system."""
    fs, p = _located(spark, path)
    return bool(fs.exists(p))


def mark(spark: SparkSession, path: str) -> None:
    """Make the empty folder ``path``, as a sign that something is complete."""
    fs, p = _located(spark, path)
    fs.mkdirs(p)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when nothing was written yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows known to the driver in one partition, so writing them takes one task and leaves one file in each folder."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)


METRICS_SCHEMA = ("n_val BIGINT, n_correct BIGINT, accuracy DOUBLE, run_id STRING, model STRING, "
                  "batch_id BIGINT")
METRICS_KEYS = ("run_id", "model", "batch_id")


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Per-batch accuracy rows keyed by ``run_id, model, batch_id``; one partition per key."""
    cols = ["n_val", "n_correct", "accuracy", *METRICS_KEYS]
    replace_partitions(metrics.select(*cols), path, METRICS_KEYS)


def read_metrics(spark: SparkSession, path: str, run_id: str | None = None, model: str | None = None) -> DataFrame:
    m = read_or_empty(spark, path, METRICS_SCHEMA)
    if run_id is not None:
        m = m.where(F.col("run_id") == run_id)
    if model is not None:
        m = m.where(F.col("model") == model)
    return m.select("run_id", "model", "batch_id", "n_val", "n_correct", "accuracy")


CENTROID_SCHEMA = "cluster INT, centre ARRAY<DOUBLE>, weight DOUBLE, run_id STRING, batch_id BIGINT"
DRIFT_SCHEMA = "n_val BIGINT, n_before BIGINT, n_after BIGINT, run_id STRING, model STRING, batch_id BIGINT"


def write_centroids(centroids: DataFrame, metrics_path: str) -> None:
    """The k-means centres after a batch, in a table beside the metrics; one partition per run and batch."""
    replace_partitions(centroids, f"{metrics_path}-centroids", ("run_id", "batch_id"))


def read_centroids(spark: SparkSession, metrics_path: str, run_id: str) -> DataFrame:
    centroids = read_or_empty(spark, f"{metrics_path}-centroids", CENTROID_SCHEMA)
    return centroids.where(F.col("run_id") == run_id).select("batch_id", "cluster", "centre", "weight")


def write_drift(drift: DataFrame, metrics_path: str) -> None:
    """Correct predictions before and after a batch's update, in a table beside the metrics."""
    replace_partitions(drift, f"{metrics_path}-drift", METRICS_KEYS)


def read_drift(spark: SparkSession, metrics_path: str, run_id: str) -> DataFrame:
    drift = read_or_empty(spark, f"{metrics_path}-drift", DRIFT_SCHEMA)
    return drift.where(F.col("run_id") == run_id).select("batch_id", "model", "n_val", "n_before", "n_after")

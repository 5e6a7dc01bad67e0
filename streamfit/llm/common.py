"""Helpers shared by the corpus operators: reading tables, staging results, shared-store files."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfit.session import new_run_dir


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` (a file or a folder of files) below ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole_rows(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of ``docs`` beside ``row``, which holds the whole row, so no other column name can get in the way."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *columns)


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, so later steps start from files."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of ``uri`` (local path, file:, hdfs:, s3: or gs: address)."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)

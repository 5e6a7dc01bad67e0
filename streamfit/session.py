"""Session settings and the shared work folder that jobs write their state and checkpoints to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, model versions and written tables go below it, so every executor
    and a restarted driver see the same files. There is no local fallback: a machine-local
    folder would not survive the loss of the machine.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/streamfit/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write a small intermediate result to the checkpoint folder and cut its lineage.

    Used for tables bounded by the model size (per-batch class states, confusion counts) that
    later steps read several times: they are computed once, and a lost executor re-reads the
    files instead of recomputing the scan behind them.
    """
    return df.checkpoint(eager=True)

"""Jobs that run the incident line stream with Structured Streaming and return what it wrote.

Each job reads ``incident_lines`` as a file stream, runs until the table is consumed and reads
its written tables back. Runs go to a new folder below the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfit.plans import stream_tables
from streamfit.session import new_run_dir
from streamfit.sinks import tables
from streamfit.sinks.model_store import ModelStore
from streamfit.sources.tables import SCHEMAS, stream_path
from streamfit.streaming import runs
from streamfit.streaming.trainer import deduplicated, line_stream

RUN_LIMIT_SECONDS = 2000
QUARANTINE_SCHEMA = "line_id BIGINT, frame_no INT, pos INT, row_id BIGINT, reason STRING, raw STRING, batch_id BIGINT, epoch BIGINT"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(spark: SparkSession, data_dir: str, job: str, models, run_id: str | None = None, **kw) -> tuple[str, str]:
    base = new_run_dir(spark, job)
    run_id = run_id or f"{job}-{uuid.uuid4().hex[:8]}"
    runs.train_on_lines(spark, data_dir, base, run_id, models=models, **kw)
    return base, run_id


def read_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the received lines into a Parquet table, each line once, and read it back.

    The ids of all lines seen are kept on the executors' disks, so memory doesn't grow with their number.
    """
    base = new_run_dir(spark, "lines")
    src = line_stream(spark, "parquet", stream_path(data_dir, "incident_lines"))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STATE)
    try:
        q = (deduplicated(src).writeStream.format("parquet").option("path", f"{base}/lines")
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)
    try:
        q.awaitTermination()
    finally:
        q.stop()
    return spark.read.schema(SCHEMAS["incident_lines"]).parquet(f"{base}/lines")


def ingest_incident_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stream into clean and quarantine tables; per batch, records written to each."""
    base, run_id = _run(spark, data_dir, "ingest", models=())
    folder = runs.run_dir(base, run_id)
    received = spark.read.schema("batch_id BIGINT").parquet(f"{folder}/received").select("batch_id").distinct()
    clean = spark.read.schema("batch_id BIGINT").parquet(f"{folder}/clean").groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_valid"))
    bad = spark.read.schema("batch_id BIGINT").parquet(f"{folder}/quarantine").groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rejected"))
    out = received.join(clean, "batch_id", "left").join(bad, "batch_id", "left")
    return out.select("batch_id", F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
                      F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"))


def stream_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and reason: rejected frames or records in the stream's quarantine, and one of them as received."""
    base, run_id = _run(spark, data_dir, "rejects", models=())
    bad = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{runs.run_dir(base, run_id)}/quarantine")
    place = F.struct("line_id", "frame_no", "pos")
    return bad.groupBy("batch_id", "reason").agg(F.count("*").alias("n"), F.min_by("raw", place).alias("example"))


def stream_train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming naive Bayes: per batch hold-out accuracy right after the batch's update."""
    base, run_id = _run(spark, data_dir, "nb", models=("nb",))
    return runs.metrics(spark, base, run_id, "mnb")


def train_on_text(spark: SparkSession, data_dir: str, folder: str, base: str | None = None, run_id: str = "text",
                  files_per_batch: int | None = None) -> DataFrame:
    """Train naive Bayes on the text files that arrive in ``folder``; per micro-batch hold-out accuracy.

    Lines need no ids: micro-batches are numbered as they arrive and equal lines all count. With the same ``base`` and
    ``run_id`` the job goes on with the files that came since; vocabularies are read from ``data_dir``.
    """
    base = base or new_run_dir(spark, "text")
    lines = line_stream(spark, "text", folder, max_files_per_trigger=files_per_batch)
    runs.train_on_lines(spark, data_dir, base, run_id, models=("nb",), lines=lines, lines_have_ids=False)
    return runs.metrics(spark, base, run_id, "mnb").withColumnRenamed("batch_id", "batch_no")


def write_accuracy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming naive Bayes metrics table read back (keyed by run, model and batch)."""
    base, run_id = _run(spark, data_dir, "metrics", models=("nb",))
    return tables.read_metrics(spark, f"{base}/metrics", run_id)


def save_model_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versioned naive Bayes states written by the stream job, read back."""
    base, run_id = _run(spark, data_dir, "state", models=("nb",))
    state = ModelStore(spark, runs.run_dir(base, run_id), run_id).committed()
    return state.select("run_id", "model", "version", "layer", "unit", "weights", "bias", "weight")


def restart_stream_training(spark: SparkSession, data_dir: str, stop_after: int = 3) -> DataFrame:
    """Stop the naive Bayes stream after ``stop_after`` batches, restart it, return the final state."""
    base = new_run_dir(spark, "restart")
    run_id = f"restart-{uuid.uuid4().hex[:8]}"
    runs.train_on_lines(spark, data_dir, base, run_id, models=("nb",), stop_after_batches=stop_after)
    runs.train_on_lines(spark, data_dir, base, run_id, models=("nb",))
    return runs.final_naive_bayes_state(spark, base, run_id)


def fresh_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes under a new run id with its own state and checkpoint."""
    base, run_id = _run(spark, data_dir, "fresh", models=("nb",))
    return runs.metrics(spark, base, run_id, "mnb").select(F.lit(run_id).alias("run_id"), "*")


def micro_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes stream on a 2-second processing-time trigger, stopped at the run limit.

    The run ends when the table is consumed or the limit passes, whichever comes first, and
    returns the per-batch metrics of whatever was processed.
    """
    base = new_run_dir(spark, "micro")
    run_id = f"micro-{uuid.uuid4().hex[:8]}"
    runs.train_on_lines(spark, data_dir, base, run_id, models=("nb",), trigger={"processingTime": "2 seconds"},
                        timeout_s=RUN_LIMIT_SECONDS)
    return runs.metrics(spark, base, run_id, "mnb")


def stream_train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full job: seeds added to every batch, all four models updated, metrics and state saved."""
    seeds = stream_tables.seed_table(spark, data_dir)
    base, run_id = _run(spark, data_dir, "all", models=("nb", "svm", "mlp", "kmeans"), with_seeds=True,
                        seed_rows=seeds)
    return tables.read_metrics(spark, f"{base}/metrics", run_id)


def svm_train_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming SVM: per batch hold-out accuracy after the batch's update (metrics model 'sgd')."""
    base, run_id = _run(spark, data_dir, "svm", models=("svm",))
    return runs.metrics(spark, base, run_id, "sgd")


def mlp_train_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming network: per batch hold-out accuracy after the batch's update (metrics model 'mlp')."""
    base, run_id = _run(spark, data_dir, "mlp", models=("mlp",))
    return runs.metrics(spark, base, run_id, "mlp")


def kmeans_stream_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means centres and weights after each batch, read from the run's centroid table."""
    base, run_id = _run(spark, data_dir, "kmeans", models=("kmeans",))
    return tables.read_centroids(spark, f"{base}/metrics", run_id)


def model_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and model: hold-out accuracy by the model as earlier batches left it, and after the batch's update."""
    base, run_id = _run(spark, data_dir, "drift", models=("nb", "svm", "mlp"), compare_previous=True)
    drift = tables.read_drift(spark, f"{base}/metrics", run_id)
    share = {when: F.when(F.col("n_val") > 0, F.col(f"n_{when}") / F.col("n_val")) for when in ("before", "after")}
    return drift.select("*", *[c.alias(f"accuracy_{when}") for when, c in share.items()], (share["after"] - share["before"]).alias("change"))

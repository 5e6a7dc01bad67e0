"""Jobs over the accuracy logs of tuning runs: parsed series, learning curves, best run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfit.sources.accuracy_logs import log_lines
from streamfit.sources.tables import read_table


def parse_accuracy_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of ``log_id, run_id, model, step, accuracy`` from every log file."""
    logs = read_table(spark, data_dir, "accuracy_logs").select("log_id", "run_id", "model", "content")
    return log_lines(logs).select("log_id", "run_id", "model", "step", "accuracy")


PARSE_ACCURACY_LOGS_SQL = """
WITH p AS (
  SELECT log_id, run_id, model, unnest(string_split(content, chr(10))) AS piece,
         unnest(range(len(string_split(content, chr(10))))) AS pos, len(string_split(content, chr(10))) AS n
  FROM accuracy_logs),
k AS (SELECT log_id, run_id, model, CAST(pos AS INT) AS step,
             regexp_replace(piece, '^[\\s\\r]+|[\\s\\r]+$', '', 'g') AS t FROM p WHERE pos >= 1 AND pos < n - 1)
SELECT log_id, run_id, model, step,
       CASE WHEN regexp_full_match(t, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') THEN CAST(t AS DOUBLE)
            WHEN lower(t) IN ('nan', '+nan', '-nan') THEN CAST('nan' AS DOUBLE)
            WHEN lower(t) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)
            WHEN lower(t) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) END AS accuracy
FROM k
"""


def run_series(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Parsed steps of the newest log (largest ``log_id``) of each run and model."""
    parsed = parse_accuracy_logs(spark, data_dir)
    if model is not None:
        parsed = parsed.where(F.col("model") == model)
    newest = read_table(spark, data_dir, "accuracy_logs").groupBy("run_id", "model").agg(F.max("log_id").alias("log_id"))
    return parsed.join(newest, ["run_id", "model", "log_id"])


def tuning_learning_curves(spark: SparkSession, data_dir: str, model: str = "mlp") -> DataFrame:
    """Accuracy by step and run for one model; a run shorter than a step has NULL there.

    The step x run grid has one row per run and step up to the longest run, built per run with
    ``sequence`` over a small per-run table and matched to the parsed rows by an equi-join.
    """
    series = run_series(spark, data_dir, model)
    logs = read_table(spark, data_dir, "accuracy_logs").where(F.col("model") == model)
    runs = logs.groupBy("run_id").agg(F.max("log_id").alias("log_id"))
    lengths = series.groupBy("run_id").agg(F.max("step").alias("len"))
    runs = runs.join(lengths, "run_id", "left").withColumn(
        "top", F.max(F.coalesce("len", F.lit(0))).over(Window.partitionBy()))
    grid = runs.where(F.col("top") > 0).select("run_id", F.explode(F.sequence(F.lit(1), F.col("top"))).alias("step"))
    return (grid.join(series.select("run_id", "step", "accuracy"), ["run_id", "step"], "left")
            .select(F.col("step").cast("int").alias("step"), "run_id", "accuracy"))


def best_tuning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the run with the highest final accuracy (ties to the smaller run id)."""
    series = run_series(spark, data_dir)
    numeric = series.where(F.col("accuracy").isNotNull() & ~F.isnan("accuracy"))
    final = numeric.groupBy("model", "run_id").agg(F.max_by("accuracy", "step").alias("final_accuracy"))
    steps = series.groupBy("model", "run_id").agg(F.max("step").cast("int").alias("steps"))
    cand = final.join(steps, ["model", "run_id"])
    w = Window.partitionBy("model").orderBy(F.col("final_accuracy").desc(), F.col("run_id"))
    return (cand.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)
            .select("model", "run_id", "steps", "final_accuracy"))

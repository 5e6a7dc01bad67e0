"""Declared schemas of the incident tables and readers that never infer types.

Every table is read as Parquet with its schema declared up front, so a scan costs no inference
pass and Catalyst can prune columns and push filters into the reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "incidents": (
        "pd_id BIGINT, incident_number BIGINT, dates TIMESTAMP_NTZ, category STRING, "
        "descript STRING, day_of_week STRING, pd_district STRING, resolution STRING, "
        "address STRING, x DOUBLE, y DOUBLE"
    ),
    "incident_lines": "line_id BIGINT, batch_id BIGINT, received_at TIMESTAMP_NTZ, value STRING",
    "scoring_incidents": (
        "id BIGINT, dates TIMESTAMP_NTZ, day_of_week STRING, pd_district STRING, "
        "address STRING, x DOUBLE, y DOUBLE"
    ),
    "offense_codes": "code INT, name STRING",
    "district_codes": "code INT, name STRING",
    "model_states": (
        "state_id BIGINT, run_id STRING, model STRING, version BIGINT, layer INT, unit INT, "
        "weights ARRAY<DOUBLE>, bias DOUBLE, weight DOUBLE, saved_at TIMESTAMP_NTZ"
    ),
    "accuracy_logs": (
        "log_id BIGINT, run_id STRING, model STRING, file_name STRING, content STRING, "
        "written_at TIMESTAMP_NTZ"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` as a pattern, which a stream can read as one file or as a folder of files."""
    return os.path.join(data_dir, f"[{name[0]}]{name[1:]}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

"""Decoding of the incident line stream: frames, envelopes, records, typed and checked fields.

A received line holds one or more *frames* separated by a literal separator. A frame is a JSON
*envelope*: one object mapping record keys (row ids) to *records*, each an object of fields.
Frames are read by a strict JSON reader in small groups, which keeps values and records as they
were written; all further steps are JVM expressions. Each step is a narrow transformation: a line
never leaves its task.

Bad input is never dropped silently. A frame that is not exactly one JSON object whose values
are all objects is *rejected whole* (``malformed_frame``); a record that cannot be used gets the
first failing check as its reason (see :func:`check_records`). The whole records in front of the
fault of a rejected frame can still be recovered.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfit import presets
from streamfit.functions import vocab
from streamfit.functions.dates import parse_wall_time
from streamfit.operators.incidents import finite
from streamfit.operators.json_text import read_frames

# Text of a decimal number (optionally signed, with fraction and exponent), surrounding blanks allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def distinct_lines(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """Each received line once; a replayed line is an identical copy under the same id."""
    return lines.dropDuplicates([key])


def split_frames(lines: DataFrame, separator: str = presets.FRAME_SEPARATOR,
                 value: str = "value") -> DataFrame:
    """One row per frame: the line's other columns, ``frame_no`` from 0 and the ``frame`` text.

    The separator is literal text (escaped before it reaches the regular-expression split), and
    empty pieces are kept, so joining a line's frames with the separator gives the line back.
    """
    pieces = F.split(F.col(value), re.escape(separator), -1)
    others = [c for c in lines.columns if c != value]
    return lines.select(*others, F.posexplode(pieces).alias("frame_no", "frame"))


def parse_frames(frames: DataFrame, frame: str = "frame") -> DataFrame:
    """Add ``status`` (``empty``, ``accepted`` or ``malformed``) and ``records``.

    A frame is accepted when it is exactly one JSON object of objects; blank frames and ``{}`` are empty. ``records`` of a
    malformed frame are those that are whole in front of its first fault.
    """
    read = frames.withColumn("__read", read_frames(F.col(frame)))
    records, accepted = F.col("__read.records"), F.col("__read.accepted")
    blank = F.col(frame).isNull() | F.col(frame).rlike(r"^\s*$")
    status = (F.when(blank | (accepted & (F.size(records) == 0)), F.lit("empty"))
              .when(accepted, F.lit("accepted")).otherwise(F.lit("malformed")))
    return read.withColumn("status", status).withColumn("records", records).drop("__read")


def explode_records(parsed: DataFrame, status: str = "accepted") -> DataFrame:
    """One row per record of each frame with ``status``.

    ``pos`` is the record's 0-based position in its frame, ``row_id`` its key as BIGINT (NULL when the key is not an
    integer), ``fields`` its fields as text, ``n_fields`` their count and ``raw`` its text as received. A key repeated
    within an envelope gives separate records.
    """
    others = [c for c in parsed.columns if c not in ("frame", "status", "records")]
    rec = parsed.where(F.col("status") == status).select(*others, F.posexplode("records").alias("pos", "record"))
    return rec.select(*others, F.col("pos").cast("int").alias("pos"), F.col("record.key").try_cast("bigint").alias("row_id"),
                      F.size("record.names").cast("int").alias("n_fields"),
                      F.map_from_arrays("record.names", "record.values").alias("fields"), F.col("record.raw").alias("raw"))


def decimal_value(text: Column) -> Column:
    """``text`` as DOUBLE when it is a decimal number, else NULL (so ``NaN`` and ``n/a`` give NULL)."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def bind_records(records: DataFrame, keys: Sequence[str] = presets.RECORD_KEYS,
                 columns: Sequence[str] = presets.RECORD_COLUMNS) -> DataFrame:
    """Name each record's fields by sorted key and type them.

    ``bound`` is true when the record's keys are exactly ``keys``; the fields are then bound in
    sorted-key order to ``columns``. ``dates`` is read as 'yyyy-MM-dd HH:mm:ss' wall time and
    ``x``, ``y`` as decimal numbers; text fields are kept unchanged. Unbound records get NULLs.
    """
    # Through explode the sorted fields become a column of their own; otherwise each use would sort them again.
    records = records.withColumn("__sorted", F.explode(F.array(F.sort_array(F.map_entries("fields")))))
    bound = F.col("__sorted.key") == F.array(*[F.lit(k) for k in sorted(keys)])
    raw = {c: F.when(bound, F.col("__sorted")[i]["value"]) for i, c in enumerate(columns)}
    typed = []
    for c in columns:
        v = raw[c]
        if c == "dates":
            v = parse_wall_time(v)
        elif c in ("x", "y"):
            v = decimal_value(v)
        typed.append(v.alias(c))
    # So do the typed values, which every check and every output would parse again.
    return (records.withColumn("__typed", F.explode(F.array(F.struct(bound.alias("bound"), *typed))))
            .select(*[c for c in records.columns if c != "__sorted"], "__typed.*"))


def check_records(bound: DataFrame, offense_codes: DataFrame, district_codes: DataFrame) -> DataFrame:
    """Add ``label``, ``pddis`` and ``reason`` (NULL for a valid record).

    The first failing check names the reason: ``field_count`` (keys not exactly the expected
    ones), ``bad_date``, ``unknown_category``, ``unknown_district`` (exact, case-sensitive names)
    or ``bad_coordinate`` (not a finite number). Far but finite coordinates are valid.
    """
    coded = vocab.encode(bound, "category", offense_codes, "label")
    coded = vocab.encode(coded, "pd_district", district_codes, "pddis")
    reason = (F.when(~F.col("bound"), F.lit("field_count"))
              .when(F.col("dates").isNull(), F.lit("bad_date"))
              .when(F.col("label").isNull(), F.lit("unknown_category"))
              .when(F.col("pddis").isNull(), F.lit("unknown_district"))
              .when(~(finite(F.col("x")) & finite(F.col("y"))), F.lit("bad_coordinate")))
    return coded.withColumn("reason", reason)


def decode_lines(lines: DataFrame, offense_codes: DataFrame, district_codes: DataFrame,
                 separator: str = presets.FRAME_SEPARATOR) -> tuple[DataFrame, DataFrame]:
    """Frames with their status, and checked records, of already de-duplicated lines."""
    parsed = parse_frames(split_frames(lines, separator))
    checked = check_records(bind_records(explode_records(parsed)), offense_codes, district_codes)
    return parsed, checked


RECORD_OUTPUT = ("line_id", "batch_id", "frame_no", "pos", "row_id", *presets.RECORD_COLUMNS, "label", "pddis")


def valid_records(checked: DataFrame) -> DataFrame:
    """Valid records with their batch, fields and codes."""
    return checked.where(F.col("reason").isNull()).select(*RECORD_OUTPUT)


def rejects(parsed: DataFrame, checked: DataFrame, with_text: bool = False) -> DataFrame:
    """Rejected frames (``malformed_frame``) and invalid records, with their reason.

    With ``with_text`` the frame or record is kept in ``raw``, exactly as received.
    """
    frames = parsed.where(F.col("status") == "malformed").select(
        "line_id", "batch_id", F.col("frame_no").cast("int").alias("frame_no"),
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("bigint").alias("row_id"),
        F.lit("malformed_frame").alias("reason"), F.col("frame").alias("raw"))
    records = checked.where(F.col("reason").isNotNull()).select(
        "line_id", "batch_id", F.col("frame_no").cast("int").alias("frame_no"), "pos", "row_id", "reason",
        "raw")
    out = frames.unionByName(records)
    return out if with_text else out.drop("raw")


def recovered_records(parsed: DataFrame, offense_codes: DataFrame, district_codes: DataFrame) -> DataFrame:
    """Checked records that are whole in spite of a fault further on in their frame, which was rejected for it."""
    return check_records(bind_records(explode_records(parsed, "malformed")), offense_codes, district_codes)

"""Reading per-batch accuracy logs: one accuracy per line, in batch order.

The files were read by dropping the first and the last piece after splitting on line feeds, so
a file without a trailing newline loses its last value; the same rule applies here so that old
results line up. Pieces are stripped of blanks and carriage returns; a piece that is not a
decimal number with a point (a decimal comma, say) reads as NULL, and ``nan`` as NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfit.operators.envelopes import DECIMAL_PATTERN


def parse_number(piece: Column) -> Column:
    """A stripped log piece as DOUBLE: decimal text, ``nan`` or ``inf`` in any case; else NULL."""
    low = F.lower(piece)
    return (F.when(piece.rlike(DECIMAL_PATTERN), piece.try_cast("double"))
            .when(low.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
            .when(low.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
            .when(low.isin("-inf", "-infinity"), F.lit(float("-inf"))))


def log_lines(logs: DataFrame, content: str = "content", skip_first: int = 1) -> DataFrame:
    """One row per kept piece of each log: the log's other columns, ``step`` from 1 and ``accuracy``."""
    others = [c for c in logs.columns if c != content]
    pieces = logs.select(*others, F.posexplode(F.split(F.col(content), "\n", -1)).alias("pos", "piece"),
                         F.size(F.split(F.col(content), "\n", -1)).alias("n_pieces"))
    kept = pieces.where((F.col("pos") >= skip_first) & (F.col("pos") < F.col("n_pieces") - 1))
    stripped = F.regexp_replace(F.col("piece"), r"^[\s\r]+|[\s\r]+$", "")
    return kept.select(*others, (F.col("pos") - skip_first + 1).cast("int").alias("step"),
                       parse_number(stripped).alias("accuracy"))

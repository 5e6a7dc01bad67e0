"""Calendar features of a wall-clock timestamp.

Incident times are ``TIMESTAMP_NTZ``: the parts are those of the stored wall-clock time, so
results do not depend on the session time zone (``2015-03-08 02:30:00`` has hour 2 everywhere).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PARTS = ("day", "month", "year", "hour", "minute", "second")


def date_part(ts: Column | str, part: str) -> Column:
    """One calendar part of ``ts`` as INT."""
    c = F.col(ts) if isinstance(ts, str) else ts
    fn = {"day": F.dayofmonth, "month": F.month, "year": F.year,
          "hour": F.hour, "minute": F.minute, "second": F.second}[part]
    return fn(c).cast("int")


def date_parts(ts: Column | str, parts=DATE_PARTS) -> list[Column]:
    """Columns for ``parts`` of ``ts``, each aliased by its part name."""
    return [date_part(ts, p).alias(p) for p in parts]


# Exact text form accepted for a stream record's time: 'yyyy-MM-dd HH:mm:ss'.
WALL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_wall_time(text: Column) -> Column:
    """``text`` read as a 'yyyy-MM-dd HH:mm:ss' wall-clock time; NULL unless it matches and is real."""
    return F.when(text.rlike(WALL_TIME_PATTERN), text.try_cast("timestamp_ntz"))

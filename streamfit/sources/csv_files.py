"""CSV files with a header: columns found by name, declared or inferred types, unreadable rows set aside.

Fields follow the usual quoting rules: a quoted field may hold commas, line breaks, backslashes and doubled quotes, and
white space counts. A row with too many or too few fields, or a value that its column's type can't hold, stays in the
result with a ``problem``, so nothing is lost or shifted silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

#: Column of an unlabelled incident: its name in the file's header and its type.
SCORING_COLUMNS = {
    "id": ("Id", "bigint"), "dates": ("Dates", "timestamp_ntz"), "day_of_week": ("DayOfWeek", "string"),
    "pd_district": ("PdDistrict", "string"), "address": ("Address", "string"), "x": ("X", "double"), "y": ("Y", "double"),
}
RAW = "__row"


def _reader(spark: SparkSession, multi_line: bool):
    return (spark.read.option("header", True).option("multiLine", multi_line).option("quote", '"').option("escape", '"')
            .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("maxCharsPerColumn", -1).option("mode", "PERMISSIVE").option("lineSep", "\n"))


def read_csv(spark: SparkSession, path: str, columns: dict[str, tuple[str, str]] | None = None,
             multi_line: bool = True) -> DataFrame:
    """The file or folder ``path`` with the given ``columns`` (output name: header name and type), then ``problem``.

    Header names are matched without regard to case, in any order; further columns are left out. ``problem`` is null for
    a readable row, else ``field_count`` or ``bad_value``. Without ``columns`` all columns are read and their types are
    inferred from the data, which costs a pass of its own. Files whose fields hold no line breaks can be split among tasks
    when ``multi_line`` is off.
    """
    reader = _reader(spark, multi_line)
    header = reader.option("inferSchema", columns is None).csv(path).schema
    clean = [field.name.strip("\r\ufeff") for field in header]
    if columns is None:
        columns = {name: (name, field.dataType.simpleString()) for name, field in zip(clean, header)}
    places = {}
    for i, name in enumerate(clean):
        places.setdefault(name.lower(), i)
    missing = [name for name, _ in columns.values() if name.lower() not in places]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")

    schema = StructType()
    for i in range(len(header)):
        schema = schema.add(f"c{i}", StringType())
    rows = reader.schema(schema.add(RAW, StringType())).option("enforceSchema", True).option("inferSchema", False).option(
        "columnNameOfCorruptRecord", RAW).csv(path)
    last = f"c{len(header) - 1}"
    rows = rows.withColumn(last, F.when(~F.col(last).isin("", "\r"), F.regexp_replace(last, "\r$", "")))
    texts = {out: F.col(f"c{places[name.lower()]}") for out, (name, _) in columns.items()}
    typed = {out: texts[out].try_cast(kind) for out, (_, kind) in columns.items()}
    unread = [texts[out].isNotNull() & typed[out].isNull() for out in columns]
    any_unread = unread[0]
    for one in unread[1:]:
        any_unread = any_unread | one
    problem = F.when(F.col(RAW).isNotNull(), F.lit("field_count")).when(any_unread, F.lit("bad_value"))
    return rows.select(*[typed[out].alias(out) for out in columns], problem.alias("problem"))

"""Feature hashing: numeric features placed in a wide sparse vector by the hash of their name.

For numeric inputs ``pyspark.ml.feature.FeatureHasher`` picks the slot from the column *name*
and keeps the value, so the slot of each feature is a constant. ``feature_slots`` asks the
hasher for those constants once, on a one-row frame; ``hashed_entries`` then emits one
``(slot, value)`` row per feature with plain column expressions, never building a dense vector.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from streamfit import presets

# Name each feature is hashed under. The scaled coordinates keep the names of the scaler's
# array elements, s[0] and s[1], so their slots match vectors hashed before the rename.
HASHED_NAMES: dict[str, str] = {
    "pddis": "pddis", "s0": "s[0]", "s1": "s[1]", "hour": "hour", "minute": "minute", "year": "year",
}


def feature_slots(spark: SparkSession, names: Sequence[str], width: int = presets.HASH_WIDTH) -> dict[str, int]:
    """Slot of each hashed column name in a vector of ``width``."""
    schema = StructType([StructField(n, DoubleType()) for n in names])
    one = spark.createDataFrame([tuple(1.0 for _ in names)], schema)
    slots = {}
    for n in names:
        vec = FeatureHasher(inputCols=[n], outputCol="v", numFeatures=width).transform(one).first()["v"]
        slots[n] = int(vec.indices[0])
    return slots


def hashed_entries(df: DataFrame, keys: Sequence[str], slots: Mapping[str, int],
                   features: Sequence[str] = presets.HASHED_FEATURES,
                   names: Mapping[str, str] = HASHED_NAMES) -> DataFrame:
    """One ``(keys..., slot, value)`` row per feature of each row, zero values included."""
    pairs = F.array(*[F.struct(F.lit(slots[names.get(f, f)]).alias("slot"),
                               F.col(f).cast("double").alias("value")) for f in features])
    return df.select(*keys, F.inline(pairs))

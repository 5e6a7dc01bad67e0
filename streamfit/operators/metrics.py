"""Hold-out quality: confusion counts, accuracy and a per-class report.

Predictions are scanned once, into confusion counts (at most classes squared rows per group);
accuracy and the report derive from that small table. Every function takes extra grouping
``keys`` such as ``batch_id`` or ``model``. Truth comes first and prediction second; passing
them the other way round gives the transposed matrix, where precision and recall trade places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfit.session import materialize


def confusion_counts(pred: DataFrame, truth: str = "label", prediction: str = "prediction",
                     keys: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``, true class and predicted class that occur, with ``n`` rows."""
    return (pred.groupBy(*keys, F.col(truth).alias("label"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def accuracy(confusion: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``n_val``, ``n_correct`` and ``accuracy`` (NULL when there are no rows) per ``keys``."""
    agg = confusion.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("n_val"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).cast("long").alias("n_correct"))
    return agg.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_val")))


def _ratio(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))


def classification_report(confusion: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Precision, recall, F1 and support per class, then ``macro avg`` and ``weighted avg``.

    Classes are those occurring as truth or as prediction within each key. A zero denominator
    gives 0. The summary rows carry the number of rows as their support.
    """
    keys = list(keys)
    confusion = materialize(confusion)
    truth = confusion.groupBy(*keys, F.col("label").alias("cls")).agg(F.sum("n").alias("support"))
    predicted = confusion.groupBy(*keys, F.col("prediction").alias("cls")).agg(F.sum("n").alias("n_pred"))
    correct = (confusion.where(F.col("label") == F.col("prediction"))
               .groupBy(*keys, F.col("label").alias("cls")).agg(F.sum("n").alias("n_correct")))
    per = (truth.join(predicted, [*keys, "cls"], "full").join(correct, [*keys, "cls"], "left")
           .fillna(0, ["support", "n_pred", "n_correct"]))
    per = (per.withColumn("precision", _ratio("n_correct", "n_pred"))
           .withColumn("recall", _ratio("n_correct", "support")))
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                         .otherwise(F.lit(0.0)))
    total = per.groupBy(*keys).agg(
        F.sum("support").alias("support"),
        F.avg("precision").alias("m_p"), F.avg("recall").alias("m_r"), F.avg("f1").alias("m_f"),
        F.sum(F.col("precision") * F.col("support")).alias("w_p"),
        F.sum(F.col("recall") * F.col("support")).alias("w_r"),
        F.sum(F.col("f1") * F.col("support")).alias("w_f"))
    cols = [*keys, "cls", "precision", "recall", "f1", "support"]
    per_class = per.select(*keys, F.col("cls").cast("string").alias("cls"), "precision", "recall", "f1",
                           F.col("support").cast("long").alias("support"))
    macro = total.select(*keys, F.lit("macro avg").alias("cls"), F.col("m_p").alias("precision"),
                         F.col("m_r").alias("recall"), F.col("m_f").alias("f1"),
                         F.col("support").cast("long").alias("support"))
    weighted = total.select(*keys, F.lit("weighted avg").alias("cls"),
                            _w("w_p"), _w("w_r"), _w("w_f"),
                            F.col("support").cast("long").alias("support"))
    weighted = weighted.toDF(*cols)
    return per_class.unionByName(macro).unionByName(weighted)


def _w(col: str):
    return F.when(F.col("support") > 0, F.col(col) / F.col("support")).otherwise(F.lit(0.0)).alias(col)

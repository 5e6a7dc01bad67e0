"""Jobs over the labelled incident file: validation, features, naive Bayes fit and evaluation.

Every job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` with declared
schemas and returns a DataFrame. Each ``*_SQL`` constant states the same result in DuckDB SQL
over the tables registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfit import presets
from streamfit.functions import dates, scaling, vocab
from streamfit.functions.split import holdout_flag
from streamfit.operators import hashing, incidents, metrics, naive_bayes, seeds
from streamfit.session import new_run_dir
from streamfit.sources.tables import read_table

# ---------------------------------------------------------------------------------------------
# Shared inputs


def _tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "incidents"), read_table(spark, data_dir, "offense_codes"),
            read_table(spark, data_dir, "district_codes"))


def checked_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled incidents once per ``pd_id`` with codes and rejection reason."""
    return incidents.check_labelled(*_tables(spark, data_dir))


def valid_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable labelled incidents, once per ``pd_id``."""
    return checked_incidents(spark, data_dir).where(F.col("reason").isNull())


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features of all valid incidents, coordinates scaled over all of them."""
    return incidents.featurize_labelled(valid_incidents(spark, data_dir))


def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled features with the ``holdout`` flag of the single-table split (batch 0)."""
    return labelled_features(spark, data_dir).withColumn("holdout", holdout_flag(F.lit(0), F.col("pd_id")))


VALID_INCIDENTS_CTE = """
WITH inc AS (SELECT DISTINCT ON (pd_id) * FROM incidents),
valid AS (
  SELECT i.pd_id, i.dates, i.x, i.y, o.code AS label, d.code AS pddis
  FROM inc i JOIN offense_codes o ON i.category = o.name JOIN district_codes d ON i.pd_district = d.name
  WHERE i.dates IS NOT NULL AND i.x IS NOT NULL AND i.y IS NOT NULL AND isfinite(i.x) AND isfinite(i.y)),
b AS (SELECT min(x) lx, max(x) hx, min(y) ly, max(y) hy FROM valid),
feat AS (
  SELECT pd_id, pddis,
         CASE WHEN hx = lx THEN 0.5 ELSE (x - lx) / (hx - lx) END AS s0,
         CASE WHEN hy = ly THEN 0.5 ELSE (y - ly) / (hy - ly) END AS s1,
         CAST(hour(dates) AS INT) AS hour, CAST(minute(dates) AS INT) AS minute,
         CAST(year(dates) AS INT) AS year, label, dates
  FROM valid, b),
split AS (
  SELECT *, substr(md5('42:0:' || CAST(pd_id AS VARCHAR)), 1, 8) < '33333333' AS holdout FROM feat)
"""

# ---------------------------------------------------------------------------------------------
# Validation and vocabulary lookups


def ingest_labelled_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled file, write valid rows to a clean table and the rest to a quarantine.

    Both tables are partitions of one write (``status=clean`` and ``status=quarantine``), so the
    de-duplicating shuffle runs once. Returns the written rows read back: ``pd_id, label, pddis,
    reason``.
    """
    checked = checked_incidents(spark, data_dir)
    out = new_run_dir(spark, "ingest_labelled")
    (checked.withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
     .write.partitionBy("status").parquet(out))
    back = spark.read.parquet(out)
    return back.select("pd_id", "label", "pddis", "reason")


INGEST_LABELLED_INCIDENTS_SQL = """
WITH inc AS (SELECT DISTINCT ON (pd_id) * FROM incidents)
SELECT i.pd_id, o.code AS label, d.code AS pddis,
  CASE WHEN i.dates IS NULL THEN 'null_date'
       WHEN o.code IS NULL THEN 'unknown_category'
       WHEN d.code IS NULL THEN 'unknown_district'
       WHEN i.x IS NULL OR i.y IS NULL OR NOT isfinite(i.x) OR NOT isfinite(i.y) THEN 'bad_coordinate'
  END AS reason
FROM inc i LEFT JOIN offense_codes o ON i.category = o.name LEFT JOIN district_codes d ON i.pd_district = d.name
"""


def encode_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct category value (NULL included) with its class code and row count."""
    inc, offense, _ = _tables(spark, data_dir)
    rows = incidents.once_per_key(inc, "pd_id")
    counts = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n_rows"))
    return vocab.encode(counts, "category", offense, "label").select("category", "label", "n_rows")


ENCODE_CATEGORY_SQL = """
WITH inc AS (SELECT DISTINCT ON (pd_id) * FROM incidents)
SELECT i.category, o.code AS label, count(*) AS n_rows
FROM inc i LEFT JOIN offense_codes o ON i.category = o.name GROUP BY i.category, o.code
"""


def encode_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct district value (NULL included) with its district code and row count."""
    inc, _, district = _tables(spark, data_dir)
    rows = incidents.once_per_key(inc, "pd_id")
    counts = rows.groupBy("pd_district").agg(F.count(F.lit(1)).alias("n_rows"))
    return vocab.encode(counts, "pd_district", district, "pddis").select("pd_district", "pddis", "n_rows")


ENCODE_DISTRICT_SQL = """
WITH inc AS (SELECT DISTINCT ON (pd_id) * FROM incidents)
SELECT i.pd_district, d.code AS pddis, count(*) AS n_rows
FROM inc i LEFT JOIN district_codes d ON i.pd_district = d.name GROUP BY i.pd_district, d.code
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of valid labelled incidents per class, with the class name."""
    valid = valid_incidents(spark, data_dir)
    per = valid.groupBy("label", F.col("category").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy())).select("label", "name", "n", "share")


CLASS_DISTRIBUTION_SQL = VALID_INCIDENTS_CTE + """
SELECT v.label, o.name, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM valid v JOIN offense_codes o ON v.label = o.code GROUP BY v.label, o.name
"""

# ---------------------------------------------------------------------------------------------
# Scaling, dates and features


def coordinate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and coordinate bounds of the valid labelled incidents (the scaler fit)."""
    return valid_incidents(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"))


COORDINATE_BOUNDS_SQL = VALID_INCIDENTS_CTE + """
SELECT count(*) AS n, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y FROM valid
"""


def scale_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of the valid incidents rescaled to [0, 1] by bounds fitted on them."""
    valid = valid_incidents(spark, data_dir)
    b = scaling.fit_bounds(valid, ["x", "y"])
    return scaling.scale(valid, b, {"x": "s0", "y": "s1"}).select("pd_id", "s0", "s1")


SCALE_COORDINATES_SQL = VALID_INCIDENTS_CTE + "SELECT pd_id, s0, s1 FROM feat"


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every incident time, once per ``pd_id``."""
    inc = incidents.once_per_key(read_table(spark, data_dir, "incidents").select("pd_id", "dates"), "pd_id")
    return inc.where(F.col("dates").isNotNull()).select("pd_id", *dates.date_parts("dates"))


DATE_PARTS_SQL = """
WITH inc AS (SELECT DISTINCT ON (pd_id) pd_id, dates FROM incidents WHERE dates IS NOT NULL)
SELECT pd_id, CAST(day(dates) AS INT) AS day, CAST(month(dates) AS INT) AS month,
       CAST(year(dates) AS INT) AS year, CAST(hour(dates) AS INT) AS hour,
       CAST(minute(dates) AS INT) AS minute, CAST(floor(second(dates)) AS INT) AS second
FROM inc
"""


def featurize_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training feature table: district code, scaled coordinates, hour, minute, year, label."""
    return labelled_features(spark, data_dir)


FEATURIZE_LABELLED_SQL = VALID_INCIDENTS_CTE + "SELECT pd_id, pddis, s0, s1, hour, minute, year, label FROM feat"


def hash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six features of each valid incident as ``(pd_id, slot, value)`` entries of the hashed vector."""
    feats = labelled_features(spark, data_dir)
    slots = hashing.feature_slots(spark, [hashing.HASHED_NAMES[f] for f in presets.HASHED_FEATURES])
    return hashing.hashed_entries(feats, ["pd_id"], slots)


HASH_FEATURES_SQL = VALID_INCIDENTS_CTE + """
SELECT pd_id, slot, value FROM (
  SELECT pd_id, 92800 AS slot, CAST(pddis AS DOUBLE) AS value FROM feat UNION ALL
  SELECT pd_id, 195002, s0 FROM feat UNION ALL
  SELECT pd_id, 56761, s1 FROM feat UNION ALL
  SELECT pd_id, 98431, CAST(hour AS DOUBLE) FROM feat UNION ALL
  SELECT pd_id, 111229, CAST(minute AS DOUBLE) FROM feat UNION ALL
  SELECT pd_id, 221315, CAST(year AS DOUBLE) FROM feat)
"""


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each candidate feature with the class code over valid incidents.

    NULL when the feature or the class is constant.
    """
    feats = incidents.featurize(valid_incidents(spark, data_dir), ["label"],
                                parts=("day", "month", "year", "hour", "minute"))
    cands = ["pddis", "s0", "s1", "day", "month", "year", "hour", "minute"]
    row = feats.agg(F.count(F.lit(1)).alias("n"),
                    *[F.try_divide(F.covar_pop(F.col(c).cast("double"), F.col("label").cast("double")),
                                   F.stddev_pop(c) * F.stddev_pop("label")).alias(c) for c in cands])
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("correlation")) for c in cands])
    return row.select("n", F.inline(pairs)).select("feature", "n", "correlation")


FEATURE_LABEL_CORRELATION_SQL = VALID_INCIDENTS_CTE + """
, f AS (SELECT *, day(dates) AS day, month(dates) AS month FROM feat)
SELECT feature, n, correlation FROM (
  SELECT 'pddis' AS feature, count(*) AS n, corr(pddis, label) AS correlation FROM f UNION ALL
  SELECT 's0', count(*), corr(s0, label) FROM f UNION ALL
  SELECT 's1', count(*), corr(s1, label) FROM f UNION ALL
  SELECT 'day', count(*), corr(day, label) FROM f UNION ALL
  SELECT 'month', count(*), corr(month, label) FROM f UNION ALL
  SELECT 'year', count(*), corr(year, label) FROM f UNION ALL
  SELECT 'hour', count(*), corr(hour, label) FROM f UNION ALL
  SELECT 'minute', count(*), corr(minute, label) FROM f)
"""

# ---------------------------------------------------------------------------------------------
# Split, naive Bayes and evaluation


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or hold-out side of each valid incident by the seeded hash (table = batch 0)."""
    return valid_incidents(spark, data_dir).select("pd_id", holdout_flag(F.lit(0), F.col("pd_id")).alias("holdout"))


HOLDOUT_SPLIT_SQL = VALID_INCIDENTS_CTE + "SELECT pd_id, holdout FROM split"


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes state (class counts and feature sums) of the training side."""
    train = split_features(spark, data_dir).where(~F.col("holdout"))
    return naive_bayes.fit_state(train)


NAIVE_BAYES_FIT_SQL = VALID_INCIDENTS_CTE + """
SELECT label, count(*) AS n_c, sum(pddis)::DOUBLE AS sum_pddis, sum(s0) AS sum_s0, sum(s1) AS sum_s1,
       sum(hour)::DOUBLE AS sum_hour
FROM split WHERE NOT holdout GROUP BY label
"""


def naive_bayes_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training side and predict every hold-out row: ``pd_id, label, prediction``."""
    feats = split_features(spark, data_dir)
    model = naive_bayes.NaiveBayesModel.from_state(naive_bayes.fit_state(feats.where(~F.col("holdout"))))
    return feats.where(F.col("holdout")).select("pd_id", "label", model.predict().alias("prediction"))


NB_SCORES_CTE = VALID_INCIDENTS_CTE + """
, state AS (
  SELECT label AS c, count(*) AS n_c, sum(pddis) AS s_pddis, sum(s0) AS s_s0, sum(s1) AS s_s1, sum(hour) AS s_hour
  FROM split WHERE NOT holdout GROUP BY label),
params AS (
  SELECT c, ln(n_c / sum(n_c) OVER ()) AS lp,
         ln((s_pddis + 0.01) / (s_pddis + s_s0 + s_s1 + s_hour + 0.04)) AS w0,
         ln((s_s0 + 0.01) / (s_pddis + s_s0 + s_s1 + s_hour + 0.04)) AS w1,
         ln((s_s1 + 0.01) / (s_pddis + s_s0 + s_s1 + s_hour + 0.04)) AS w2,
         ln((s_hour + 0.01) / (s_pddis + s_s0 + s_s1 + s_hour + 0.04)) AS w3
  FROM state),
scored AS (
  SELECT h.pd_id, h.label, p.c, p.lp + h.pddis * p.w0 + h.s0 * p.w1 + h.s1 * p.w2 + h.hour * p.w3 AS score
  FROM split h, params p WHERE h.holdout),
pred AS (
  SELECT pd_id, label, c AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY pd_id ORDER BY score DESC, c) AS rn FROM scored) WHERE rn = 1)
"""

NAIVE_BAYES_HOLDOUT_PREDICTIONS_SQL = NB_SCORES_CTE + "SELECT pd_id, label, prediction FROM pred"


def _holdout_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(naive_bayes_holdout_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows per true and predicted class of the naive Bayes model."""
    return _holdout_confusion(spark, data_dir)


CONFUSION_MATRIX_SQL = NB_SCORES_CTE + "SELECT label, prediction, count(*) AS n FROM pred GROUP BY label, prediction"


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows, correct predictions and accuracy of the naive Bayes model."""
    return metrics.accuracy(_holdout_confusion(spark, data_dir))


HOLDOUT_ACCURACY_SQL = NB_SCORES_CTE + """
SELECT count(*) AS n_val, count(*) FILTER (WHERE label = prediction) AS n_correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = prediction) / count(*) END AS accuracy
FROM pred
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted means."""
    return metrics.classification_report(_holdout_confusion(spark, data_dir))


CLASSIFICATION_REPORT_SQL = NB_SCORES_CTE + """
, cls AS (SELECT label AS c FROM pred UNION SELECT prediction FROM pred),
per AS (
  SELECT c, count(*) FILTER (WHERE p.label = c AND p.prediction = c) AS tp,
         count(*) FILTER (WHERE p.prediction = c) AS np, count(*) FILTER (WHERE p.label = c) AS support
  FROM cls, pred p GROUP BY c),
pr AS (
  SELECT c, CASE WHEN np > 0 THEN tp / np ELSE 0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall, support FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM pr)
SELECT CAST(c AS VARCHAR) AS cls, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
"""

# ---------------------------------------------------------------------------------------------
# Seed rows


def first_incident_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example feature row per class (smallest ``pd_id``), ordered by class."""
    return seeds.first_per_class(labelled_features(spark, data_dir)).orderBy("label")


FIRST_INCIDENT_PER_CLASS_SQL = VALID_INCIDENTS_CTE + """
SELECT pddis, s0, s1, hour, minute, year, label FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY pd_id) AS rn FROM feat) WHERE rn = 1 ORDER BY label
"""


def seed_rows_from_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed table: the per-class examples with ``row_id = -label``."""
    return seeds.seed_rows(seeds.first_per_class(labelled_features(spark, data_dir)))


SEED_ROWS_FROM_EXAMPLES_SQL = VALID_INCIDENTS_CTE + """
SELECT -CAST(label AS BIGINT) AS row_id, pddis, s0, s1, hour, minute, year, label FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY pd_id) AS rn FROM feat) WHERE rn = 1
"""


def seed_columns_as_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-class examples as one list per column, aligned and ordered by class."""
    return seeds.columns_as_lists(seeds.first_per_class(labelled_features(spark, data_dir)))

"""Jobs over the unlabelled scoring file and the saved model states.

Scoring is one narrow pass: rows are validated, featurized with bounds fitted on the scoreable
rows (or saved bounds), and scored by expressions built from the chosen saved models. Outputs
are written as tab-separated text with a header, and rejected rows go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfit.functions import vocab
from streamfit.operators import incidents, models, probabilities
from streamfit.operators.row_index import dense_index
from streamfit.plans import labelled
from streamfit.session import new_run_dir
from streamfit.sinks import tsv
from streamfit.sources.csv_files import SCORING_COLUMNS, read_csv
from streamfit.sources.tables import read_table

DEFAULT_RUN = "run-a"
CELLS = 20

# ---------------------------------------------------------------------------------------------
# Saved model states


def load_latest_model_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and model: newest saved version, its row count and latest save time."""
    return models.latest_versions(read_table(spark, data_dir, "model_states"))


LOAD_LATEST_MODEL_STATE_SQL = """
WITH v AS (SELECT run_id, model, max(version) AS version FROM model_states GROUP BY run_id, model)
SELECT s.run_id, s.model, s.version, count(*) AS n_rows, max(s.saved_at) AS saved_at
FROM model_states s JOIN v USING (run_id, model, version) GROUP BY s.run_id, s.model, s.version
"""


def consistent_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: newest version saved by all four models, and whether no model went further."""
    return models.consistent_versions(read_table(spark, data_dir, "model_states")).select("run_id", "version", "aligned")


CONSISTENT_CHECKPOINT_SQL = """
WITH m AS (SELECT * FROM model_states WHERE model IN ('nb', 'svm', 'mlp', 'kmeans')),
full_v AS (SELECT run_id, max(version) AS version FROM (
    SELECT run_id, version FROM m GROUP BY run_id, version HAVING count(DISTINCT model) = 4) GROUP BY run_id),
own AS (SELECT run_id, model, max(version) AS own FROM m GROUP BY run_id, model),
runs AS (SELECT DISTINCT run_id FROM model_states)
SELECT r.run_id, f.version, bool_and(o.own = f.version) AS aligned
FROM runs r LEFT JOIN full_v f ON r.run_id = f.run_id LEFT JOIN own o ON r.run_id = o.run_id
GROUP BY r.run_id, f.version
"""


def decode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class units of the saved models with their offense names (NULL outside the vocabulary)."""
    states = read_table(spark, data_dir, "model_states")
    cls = (states.where((F.col("model").isin("nb", "svm") & (F.col("layer") == 0))
                        | ((F.col("model") == "mlp") & (F.col("layer") == 2)))
           .select("model", "unit").distinct())
    return vocab.decode(cls, "unit", read_table(spark, data_dir, "offense_codes"), "name")


DECODE_LABEL_SQL = """
SELECT DISTINCT s.model, s.unit, o.name FROM model_states s LEFT JOIN offense_codes o ON o.code = s.unit
WHERE (s.model IN ('nb', 'svm') AND s.layer = 0) OR (s.model = 'mlp' AND s.layer = 2)
"""

# ---------------------------------------------------------------------------------------------
# Scoring rows


def checked_scoring(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Scoring rows (by default the whole table) with ``pddis`` and the rejection ``reason``; ids are unique."""
    rows = read_table(spark, data_dir, "scoring_incidents") if rows is None else rows
    coded = vocab.encode(rows, "pd_district", read_table(spark, data_dir, "district_codes"), "pddis")
    reason = (F.when(F.col("dates").isNull(), F.lit("null_date"))
              .when(F.col("pddis").isNull(), F.lit("unknown_district"))
              .when(~(incidents.finite(F.col("x")) & incidents.finite(F.col("y"))), F.lit("bad_coordinate")))
    return coded.withColumn("reason", reason)


def validate_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring row with its district code and the reason it cannot be scored (NULL if it can)."""
    return checked_scoring(spark, data_dir).select("id", "pddis", "reason")


SCOREABLE_CTE = """
WITH sc AS (
  SELECT s.id, s.dates, s.x, s.y, d.code AS pddis FROM scoring_incidents s
  JOIN district_codes d ON s.pd_district = d.name
  WHERE s.dates IS NOT NULL AND s.x IS NOT NULL AND s.y IS NOT NULL AND isfinite(s.x) AND isfinite(s.y)),
b AS (SELECT min(x) lx, max(x) hx, min(y) ly, max(y) hy FROM sc),
feat AS (
  SELECT id, pddis, CASE WHEN hx = lx THEN 0.5 ELSE (x - lx) / (hx - lx) END AS s0,
         CASE WHEN hy = ly THEN 0.5 ELSE (y - ly) / (hy - ly) END AS s1, CAST(hour(dates) AS INT) AS hour
  FROM sc, b)
"""

VALIDATE_SCORING_ROWS_SQL = """
SELECT s.id, d.code AS pddis,
  CASE WHEN s.dates IS NULL THEN 'null_date' WHEN d.code IS NULL THEN 'unknown_district'
       WHEN s.x IS NULL OR s.y IS NULL OR NOT isfinite(s.x) OR NOT isfinite(s.y) THEN 'bad_coordinate' END AS reason
FROM scoring_incidents s LEFT JOIN district_codes d ON s.pd_district = d.name
"""


def scoreable(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked_scoring(spark, data_dir).where(F.col("reason").isNull())


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, pddis, s0, s1, hour`` of the scoreable rows, coordinates scaled over them."""
    return incidents.featurize_unlabelled(scoreable(spark, data_dir))


def featurize_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring feature table."""
    return scoring_features(spark, data_dir)


FEATURIZE_UNLABELLED_SQL = SCOREABLE_CTE + "SELECT id, pddis, s0, s1, hour FROM feat"


def scale_with_saved_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring coordinates scaled with the labelled incidents' bounds, clamped to [0, 1]."""
    b = labelled.coordinate_bounds(spark, data_dir).first()
    bounds = {"x": (b["min_x"], b["max_x"]), "y": (b["min_y"], b["max_y"])}
    feats = incidents.featurize_unlabelled(scoreable(spark, data_dir), bounds=bounds, clamp=True)
    return feats.select("id", "s0", "s1")


SCALE_WITH_SAVED_BOUNDS_SQL = labelled.VALID_INCIDENTS_CTE + """
, sc AS (
  SELECT s.id, s.x, s.y FROM scoring_incidents s JOIN district_codes d ON s.pd_district = d.name
  WHERE s.dates IS NOT NULL AND s.x IS NOT NULL AND s.y IS NOT NULL AND isfinite(s.x) AND isfinite(s.y))
SELECT id, least(greatest(CASE WHEN hx = lx THEN 0.5 ELSE (x - lx) / (hx - lx) END, 0.0), 1.0) AS s0,
       least(greatest(CASE WHEN hy = ly THEN 0.5 ELSE (y - ly) / (hy - ly) END, 0.0), 1.0) AS s1
FROM sc, b
"""


def dense_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoreable ids numbered densely from 0 in ascending id order."""
    return dense_index(scoreable(spark, data_dir).select("id"), "id")


DENSE_ROW_INDEX_SQL = SCOREABLE_CTE + "SELECT id, row_number() OVER (ORDER BY id) - 1 AS row_index FROM feat"

# ---------------------------------------------------------------------------------------------
# Saved-model scoring


def _states(spark, data_dir):
    return read_table(spark, data_dir, "model_states")


def newest_models(states: DataFrame, run_id: str) -> dict:
    """The newest naive Bayes, SVM, network and k-means models of ``run_id`` in a table of saved models."""
    return {
        "nb": models.naive_bayes_from_rows(models.chosen_rows(states, run_id, "nb")),
        "svm": models.LinearModel.from_rows(models.chosen_rows(states, run_id, "svm")),
        "mlp": models.NetworkModel.from_rows(models.chosen_rows(states, run_id, "mlp")),
        "kmeans": models.CentresModel.from_rows(models.chosen_rows(states, run_id, "kmeans")),
    }


def _with_names(df: DataFrame, spark, data_dir, code_col="label", name_col="name") -> DataFrame:
    return vocab.decode(df, code_col, read_table(spark, data_dir, "offense_codes"), name_col)


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and name predicted for every scoreable row by the saved naive Bayes model."""
    m = models.naive_bayes_from_rows(models.chosen_rows(_states(spark, data_dir), DEFAULT_RUN, "nb"))
    out = scoring_features(spark, data_dir).select("id", m.predict().alias("label"))
    return _with_names(out, spark, data_dir)


def svm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and name predicted for every scoreable row by the saved linear SVM."""
    m = models.LinearModel.from_rows(models.chosen_rows(_states(spark, data_dir), DEFAULT_RUN, "svm"))
    out = scoring_features(spark, data_dir).select("id", m.predict().alias("label"))
    return _with_names(out, spark, data_dir)


def mlp_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and name predicted for every scoreable row by the saved neural network."""
    m = models.NetworkModel.from_rows(models.chosen_rows(_states(spark, data_dir), DEFAULT_RUN, "mlp"))
    out = scoring_features(spark, data_dir).select("id", m.predict().alias("label"))
    return _with_names(out, spark, data_dir)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest saved k-means centre of every scoreable row."""
    m = models.CentresModel.from_rows(models.chosen_rows(_states(spark, data_dir), DEFAULT_RUN, "kmeans"))
    return scoring_features(spark, data_dir).select("id", m.assign().alias("cluster"))


def kmeans_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoreable rows per saved cluster, 0 for a cluster that gets none."""
    m = models.CentresModel.from_rows(models.chosen_rows(_states(spark, data_dir), DEFAULT_RUN, "kmeans"))
    counts = (scoring_features(spark, data_dir).select(m.assign().alias("cluster"))
              .groupBy("cluster").agg(F.count(F.lit(1)).alias("n")))
    all_clusters = spark.createDataFrame([(int(k),) for k in m.clusters], "cluster INT")
    return all_clusters.join(counts, "cluster", "left").select("cluster", F.coalesce("n", F.lit(0)).alias("n"))


def cluster_map(spark: SparkSession, data_dir: str, cells: int = CELLS) -> DataFrame:
    """Scoreable rows binned on scaled coordinates, counted per cluster."""
    m = models.CentresModel.from_rows(models.chosen_rows(_states(spark, data_dir), DEFAULT_RUN, "kmeans"))
    feats = scoring_features(spark, data_dir)
    binned = feats.select(F.floor(F.col("s0") * cells).cast("int").alias("cell_x"),
                          F.floor(F.col("s1") * cells).cast("int").alias("cell_y"), m.assign().alias("cluster"))
    return binned.groupBy("cell_x", "cell_y", "cluster").agg(F.count(F.lit(1)).alias("n"))


def score_all(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN, feats: DataFrame | None = None,
              chosen: dict | None = None) -> DataFrame:
    """Every scoreable row with features, the three predicted class names and the cluster.

    ``chosen`` takes the place of the saved models of ``run_id``; a model that is None there predicts NULL.
    """
    ms = newest_models(_states(spark, data_dir), run_id) if chosen is None else chosen
    feats = scoring_features(spark, data_dir) if feats is None else feats
    codes = {name: ms[m].predict() if ms[m] else F.lit(None).cast("int") for m, name in (("mlp", "mlp"), ("svm", "sgd"), ("nb", "mnb"))}
    cluster = ms["kmeans"].assign() if ms["kmeans"] else F.lit(None).cast("int")
    scored = feats.select("id", "pddis", "s0", "s1", "hour", *[c.alias(f"{name}_code") for name, c in codes.items()],
                          cluster.alias("cluster"))
    pairs = vocab.load_pairs(read_table(spark, data_dir, "offense_codes"))
    names = vocab.code_to_name(pairs)
    return scored.select("id", "pddis", "s0", "s1", "hour",
                         *[vocab.lookup(names, F.col(f"{m}_code")).alias(f"{m}_label") for m in ("mlp", "sgd", "mnb")],
                         "cluster")


PREDICTION_COLUMNS = ("id", "pddis", "s0", "s1", "hour", "mlp_label", "sgd_label", "mnb_label")
PREDICTION_SCHEMA = ("id BIGINT, pddis INT, s0 DOUBLE, s1 DOUBLE, hour INT, mlp_label STRING, "
                     "sgd_label STRING, mnb_label STRING")
CLUSTER_SCHEMA = "id BIGINT, cluster INT"


def write_scores(spark: SparkSession, data_dir: str, checked: DataFrame, job: str, chosen: dict | None = None) -> DataFrame:
    """Score ``checked`` rows with the ``chosen`` models, by default the saved ones of the default run, and write the outputs.

    Rejected rows with their reason, and predictions and clusters (both as tab-separated text with a header) go below a new
    run folder. The scored rows are written once; both texts and the result are read from there.
    """
    out = new_run_dir(spark, job)
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    feats = incidents.featurize_unlabelled(checked.where(F.col("reason").isNull()))
    scored = score_all(spark, data_dir, feats=feats, chosen=chosen)
    scored.write.parquet(f"{out}/scored")
    scored = spark.read.schema(scored.schema).parquet(f"{out}/scored")
    tsv.write(scored.select(*PREDICTION_COLUMNS), f"{out}/predictions")
    tsv.write(scored.select("id", "cluster"), f"{out}/clusters")
    return scored


def batch_score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the scoring table with the saved models and write rejects, predictions and clusters."""
    return write_scores(spark, data_dir, checked_scoring(spark, data_dir), "batch_score")


def score_csv(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Score the unlabelled incidents of a CSV file with the saved models below ``data_dir``.

    Rows that can't be read go to the quarantine with those that can't be scored, each with its reason.
    """
    rows = read_csv(spark, path, SCORING_COLUMNS)
    checked = checked_scoring(spark, data_dir, rows)
    reason = F.coalesce("problem", F.when(F.col("id").isNull(), F.lit("null_id")), "reason")
    return write_scores(spark, data_dir, checked.withColumn("reason", reason).drop("problem"), "csv_score")


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every scoreable row, the probability of each offense class by the saved naive Bayes model and the network.

    Both lists follow the class codes in ascending order. ``mnb`` is NULL when the model has seen no rows.
    """
    ms = newest_models(_states(spark, data_dir), DEFAULT_RUN)
    codes = sorted(c for c, _ in vocab.load_pairs(read_table(spark, data_dir, "offense_codes")))
    return probabilities.add(scoring_features(spark, data_dir), ms["nb"], ms["mlp"], codes).select("id", "mnb", "mlp")


def write_prediction_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the predictions as tab-separated text with a header and read them back."""
    out = new_run_dir(spark, "prediction_tsv")
    tsv.write(score_all(spark, data_dir).select(*PREDICTION_COLUMNS), out)
    return tsv.read(spark, out, PREDICTION_SCHEMA)


def write_cluster_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each scoreable row's cluster as tab-separated text with a header and read it back."""
    out = new_run_dir(spark, "cluster_tsv")
    tsv.write(kmeans_assign(spark, data_dir), out)
    return tsv.read(spark, out, CLUSTER_SCHEMA)


def predicted_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per predicted class for each saved model, with the share of scoreable rows."""
    scored = score_all(spark, data_dir)
    long = scored.select(F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(f"{m}_label").alias("name"))
                                            for m in ("mlp", "sgd", "mnb")])))
    per = long.groupBy("model", "name").agg(F.count(F.lit(1)).alias("n"))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("model")))


def _latest_model_cte(model: str) -> str:
    return f"""
, m AS (SELECT * FROM model_states WHERE run_id = 'run-a' AND model = '{model}' AND version =
        (SELECT max(version) FROM model_states WHERE run_id = 'run-a' AND model = '{model}'))
"""


NAIVE_BAYES_PREDICT_SQL = SCOREABLE_CTE + _latest_model_cte("nb") + """
, p AS (SELECT unit AS c, ln(weight / sum(weight) OVER ()) AS lp,
               weights[1] AS a, weights[2] AS b, weights[3] AS d, weights[4] AS e,
               weights[1] + weights[2] + weights[3] + weights[4] + 0.04 AS tot
        FROM m WHERE weight > 0),
s AS (SELECT f.id, p.c, p.lp + f.pddis * ln((p.a + 0.01) / p.tot) + f.s0 * ln((p.b + 0.01) / p.tot)
                    + f.s1 * ln((p.d + 0.01) / p.tot) + f.hour * ln((p.e + 0.01) / p.tot) AS score FROM feat f, p),
best AS (SELECT id, c FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, c) AS rn FROM s) WHERE rn = 1)
SELECT best.id, best.c AS label, o.name FROM best LEFT JOIN offense_codes o ON o.code = best.c
"""

SVM_PREDICT_SQL = SCOREABLE_CTE + _latest_model_cte("svm") + """
, s AS (SELECT f.id, m.unit AS c, m.bias + f.pddis * m.weights[1] + f.s0 * m.weights[2] + f.s1 * m.weights[3]
                    + f.hour * m.weights[4] AS score FROM feat f, m),
best AS (SELECT id, c FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, c) AS rn FROM s) WHERE rn = 1)
SELECT best.id, best.c AS label, o.name FROM best LEFT JOIN offense_codes o ON o.code = best.c
"""

KMEANS_ASSIGN_SQL = SCOREABLE_CTE + _latest_model_cte("kmeans") + """
, s AS (SELECT f.id, m.unit AS k, (f.pddis - m.weights[1]) ** 2 + (f.s0 - m.weights[2]) ** 2
                    + (f.s1 - m.weights[3]) ** 2 + (f.hour - m.weights[4]) ** 2 AS d FROM feat f, m)
SELECT id, k AS cluster FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY d, k) AS rn FROM s) WHERE rn = 1
"""

MLP_PREDICT_SQL = SCOREABLE_CTE + _latest_model_cte("mlp") + """
, h AS (SELECT f.id, m.unit AS j, tanh(m.bias + m.weights[1] * f.pddis + m.weights[2] * f.s0 + m.weights[3] * f.s1) AS a
        FROM feat f, m WHERE m.layer = 1),
o AS (SELECT h.id, m.unit AS c, m.bias + sum(m.weights[h.j + 1] * h.a) AS score
      FROM h, m WHERE m.layer = 2 GROUP BY h.id, m.unit, m.bias),
best AS (SELECT id, c FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, c) AS rn FROM o) WHERE rn = 1)
SELECT best.id, best.c AS label, o2.name FROM best LEFT JOIN offense_codes o2 ON o2.code = best.c
"""

KMEANS_CLUSTER_SIZES_SQL = KMEANS_ASSIGN_SQL.replace(
    "SELECT id, k AS cluster FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY d, k) AS rn FROM s) WHERE rn = 1",
    """, a AS (SELECT id, k AS cluster FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY d, k) AS rn FROM s) WHERE rn = 1)
SELECT m.unit AS cluster, count(a.id) AS n FROM m LEFT JOIN a ON a.cluster = m.unit GROUP BY m.unit""")

CLUSTER_MAP_SQL = KMEANS_ASSIGN_SQL.replace(
    "SELECT id, k AS cluster FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY d, k) AS rn FROM s) WHERE rn = 1",
    """, a AS (SELECT id, k AS cluster FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY d, k) AS rn FROM s) WHERE rn = 1)
SELECT CAST(floor(f.s0 * 20) AS INT) AS cell_x, CAST(floor(f.s1 * 20) AS INT) AS cell_y, a.cluster, count(*) AS n
FROM feat f JOIN a USING (id) GROUP BY 1, 2, 3""")

"""Jobs over the received incident lines as a table: decoding, batch statistics, naive Bayes replay.

These read ``incident_lines`` in one batch plan and give the same per-batch results the
streaming trainer produces batch by batch, which makes them the baseline the stream job is
checked against, and cheap to rerun. Each line is taken once even when it was received twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfit import presets
from streamfit.functions import scaling
from streamfit.operators import batches, envelopes, metrics, naive_bayes, seeds
from streamfit.llm.common import staged
from streamfit.plans import labelled
from streamfit.session import materialize, new_run_dir
from streamfit.sinks import tables
from streamfit.sources.tables import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received lines, each ``line_id`` once."""
    return envelopes.distinct_lines(read_table(spark, data_dir, "incident_lines"))


def _vocabs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "offense_codes"), read_table(spark, data_dir, "district_codes")


def decoded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parsed frames and checked records of all received lines."""
    return envelopes.decode_lines(lines(spark, data_dir), *_vocabs(spark, data_dir))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid decoded records."""
    return envelopes.valid_records(decoded(spark, data_dir)[1])


def record_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch features of the valid records.

    What they need of the records is written once to the shared folder: the bounds of the batches and every later step read
    it from there, which costs far less than decoding the received JSON for each of those reads.
    """
    decoded_once = records(spark, data_dir).select(*batches.KEY_COLUMNS, "dates", "x", "y", "pddis", "label")
    return batches.batch_features(staged(decoded_once, "records"))


def split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch features of the valid records with their hold-out flag."""
    return batches.with_holdout(record_features(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Decoding


def split_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line cut into frames at the literal separator: ``line_id, frame_no, frame``."""
    return envelopes.split_frames(lines(spark, data_dir).select("line_id", "value"))


def explode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of each accepted envelope frame, with its key, position and fields."""
    parsed = envelopes.parse_frames(envelopes.split_frames(lines(spark, data_dir).select("line_id", "value")))
    return envelopes.explode_records(parsed).select("line_id", "frame_no", "pos", "row_id", "n_fields", "fields")


def bind_incident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with exactly the expected keys, bound by sorted key to the incident columns."""
    parsed = envelopes.parse_frames(envelopes.split_frames(lines(spark, data_dir).select("line_id", "value")))
    bound = envelopes.bind_records(envelopes.explode_records(parsed))
    return bound.where("bound").select("line_id", "frame_no", "pos", "row_id", *presets.RECORD_COLUMNS)


def decode_incident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, typed and encoded incident records with their batch: the input of stream training."""
    return records(spark, data_dir)


def validate_incident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected frame and invalid record with the reason."""
    return envelopes.rejects(*decoded(spark, data_dir))


def recover_malformed_frames(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The whole records of rejected frames, with their codes or the reason why they aren't valid.

    Valid ones are written to the clean table ``out`` by batch; a repeated run replaces the batches it writes.
    """
    parsed = envelopes.parse_frames(envelopes.split_frames(lines(spark, data_dir)))
    found = materialize(envelopes.recovered_records(parsed, *_vocabs(spark, data_dir)))
    tables.replace_partitions(envelopes.valid_records(found), out or new_run_dir(spark, "recovered"), ["batch_id"])
    valid = F.col("reason").isNull()
    return found.select("line_id", F.col("frame_no").cast("int").alias("frame_no"), "pos", "batch_id", "row_id",
                        F.when(valid, F.col("label")).alias("label"), F.when(valid, F.col("pddis")).alias("pddis"), "reason")


def stream_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: distinct lines, accepted frames, records and valid records."""
    ln = lines(spark, data_dir)
    parsed, checked = envelopes.decode_lines(ln, *_vocabs(spark, data_dir))
    n_lines = ln.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_lines"))
    n_frames = (parsed.where(F.col("status") == "accepted").groupBy("batch_id")
                .agg(F.count(F.lit(1)).alias("n_frames")))
    n_rec = checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"))
    out = n_lines.join(n_frames, "batch_id", "left").join(n_rec, "batch_id", "left")
    return out.select("batch_id", "n_lines", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                               for c in ("n_frames", "n_records", "n_valid")])


def skip_empty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: whether it holds a valid record and so updates the models."""
    sizes = stream_batch_sizes(spark, data_dir)
    return sizes.select("batch_id", (F.col("n_valid") > 0).alias("has_update"))


def coordinate_bounds_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaler fit of each micro-batch: record count and coordinate bounds."""
    b = scaling.grouped_bounds(records(spark, data_dir), ["batch_id"], ["x", "y"])
    return b.select("batch_id", "n", "min_x", "max_x", "min_y", "max_y")


def stream_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or hold-out side of every valid record by the seeded hash of batch and row id."""
    rec = records(spark, data_dir)
    return batches.with_holdout(rec).select("line_id", "frame_no", "pos", "batch_id", "row_id", "holdout")


def class_counts_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per batch and class on the training and hold-out sides."""
    rec = batches.with_holdout(records(spark, data_dir))
    return rec.groupBy("batch_id", "label").agg(
        F.count(F.when(~F.col("holdout"), 1)).alias("n_train"),
        F.count(F.when(F.col("holdout"), 1)).alias("n_val"))


def preview_feature_batch(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` feature rows of each batch by ``(row_id, line_id, frame_no, pos)``.

    The rank filter lets Spark keep only ``n`` rows per batch and partition before the shuffle,
    so a large batch does not move whole into one task.
    """
    feats = record_features(spark, data_dir)
    w = Window.partitionBy("batch_id").orderBy("row_id", "line_id", "frame_no", "pos")
    top = feats.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n).drop("rn")
    return top.select("batch_id", "row_id", "line_id", "frame_no", "pos", "pddis", "s0", "s1",
                      "hour", "minute", "year", "label")


# ---------------------------------------------------------------------------------------------
# Naive Bayes over the stream, replayed as one plan


def naive_bayes_state_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes state after each batch, accumulated over all batches so far."""
    state, _ = batches.naive_bayes_replay(split_records(spark, data_dir))
    return state.select("batch_id", "label", F.col("n_c").cast("long").alias("n_c"),
                        *naive_bayes.sum_columns(presets.NB_FEATURES))


def stream_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's hold-out records with the prediction of the model updated through that batch."""
    return batches.naive_bayes_replay(split_records(spark, data_dir))[1]


def stream_accuracy_table(scored: DataFrame, all_batches: DataFrame) -> DataFrame:
    """``batch_id, n_val, n_correct, accuracy`` for every batch in ``all_batches``."""
    acc = metrics.accuracy(metrics.confusion_counts(scored, keys=["batch_id"]), ["batch_id"])
    out = all_batches.select("batch_id").distinct().join(acc, "batch_id", "left")
    return out.select("batch_id", F.coalesce("n_val", F.lit(0)).cast("long").alias("n_val"),
                      F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"), "accuracy")


def naive_bayes_stream_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch with a valid record: hold-out size, correct predictions and accuracy (one plan)."""
    split = split_records(spark, data_dir)
    _, scored = batches.naive_bayes_replay(split)
    return stream_accuracy_table(scored, split)


def stream_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch confusion counts of the streaming naive Bayes on that batch's hold-out records."""
    return metrics.confusion_counts(stream_holdout_predictions(spark, data_dir), keys=["batch_id"])


def stream_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch precision, recall, F1 and support with macro and weighted means."""
    conf = metrics.confusion_counts(stream_holdout_predictions(spark, data_dir), keys=["batch_id"])
    return metrics.classification_report(conf, ["batch_id"])


def seed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed rows built from the labelled incidents (one example per class, ``row_id = -label``)."""
    return seeds.seed_rows(seeds.first_per_class(labelled.labelled_features(spark, data_dir)))


def union_seed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's feature rows followed by all seed rows, repeats kept."""
    feats = record_features(spark, data_dir)
    out = seeds.union_seed_rows(feats.drop("line_id", "frame_no", "pos"), seed_table(spark, data_dir), feats)
    return out.select("batch_id", "row_id", "is_seed", *batches.FEATURE_COLUMNS)


def stream_train_naive_bayes_with_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming naive Bayes with the seed rows added to every batch before the split."""
    feats = record_features(spark, data_dir)
    rows = seeds.union_seed_rows(feats.drop("line_id", "frame_no", "pos"), seed_table(spark, data_dir), feats)
    split = batches.with_holdout(rows)
    _, scored = batches.naive_bayes_replay(split)
    return stream_accuracy_table(scored, feats)

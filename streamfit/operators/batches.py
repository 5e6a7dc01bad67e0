"""Per-micro-batch features, split and naive Bayes replay over decoded stream records.

The stream job fits its scaler on each micro-batch and learns batch after batch. These
functions do the same for any number of batches at once, in one plan: bounds per batch are a
small table joined back by batch id, and naive Bayes states accumulate over the batch x class
grid, never over rows. The streaming trainer applies them to each micro-batch it receives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfit import presets
from streamfit.functions import dates, scaling
from streamfit.functions.split import holdout_flag
from streamfit.operators import naive_bayes
from streamfit.session import materialize

KEY_COLUMNS = ("line_id", "batch_id", "frame_no", "pos", "row_id")
FEATURE_COLUMNS = ("pddis", "s0", "s1", "hour", "minute", "year", "label")


def batch_features(valid: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Key columns plus ``pddis, s0, s1, hour, minute, year, label``; coordinates scaled per batch."""
    scaled = scaling.scale_by_group(valid, [batch], {"x": "s0", "y": "s1"})
    keys = [c for c in KEY_COLUMNS if c in valid.columns]
    return scaled.select(*keys, "pddis", "s0", "s1", *dates.date_parts("dates", ("hour", "minute", "year")), "label")


def with_holdout(features: DataFrame, seed: int = presets.HOLDOUT_SEED,
                 share: float = presets.HOLDOUT_SHARE, batch: str = "batch_id") -> DataFrame:
    """Add the ``holdout`` flag of the seeded hash of batch and row id."""
    return features.withColumn("holdout", holdout_flag(F.col(batch), F.col("row_id"), seed, share))


def naive_bayes_replay(split: DataFrame, prior_state: DataFrame | None = None, prior_batch: int | None = None,
                       features=presets.NB_FEATURES, batch: str = "batch_id",
                       alpha: float = presets.NB_ALPHA) -> tuple[DataFrame, DataFrame]:
    """Learn batch after batch and score each batch's hold-out rows right after its update.

    ``split`` holds feature rows with ``batch_id`` and ``holdout``. ``prior_state`` (class
    counts and sums, as left by earlier batches) enters as an entry at ``prior_batch``, which
    must be below every batch of ``split``. Returns the state after each batch of ``split`` and
    the hold-out rows with their ``prediction`` (NULL while no class has been learned).
    """
    train = split.where(~F.col("holdout"))
    entries = naive_bayes.fit_state(train, features, keys=[batch])
    if prior_state is not None:
        prior = prior_state.select(F.lit(prior_batch).cast("long").alias(batch), "label", "n_c",
                                   *naive_bayes.sum_columns(features))
        entries = entries.unionByName(prior)
    wanted = split.select(batch).distinct()
    state = materialize(naive_bayes.cumulative_state(entries, wanted, features, batch))
    models = naive_bayes.model_table(state, [batch], features, alpha)
    xs = [F.col(f).cast("double") for f in features]
    scored = (split.where(F.col("holdout")).join(models, batch, "left")
              .withColumn("prediction", naive_bayes.predict_with_table(F.col("classes"), xs))
              .drop("classes"))
    return state, scored

"""The streaming training job: received lines in, models, metrics and quarantine out.

Plan per micro-batch (``foreachBatch``):

1. Drop lines already received for their batch id; decode frames and records in the JVM.
2. Write rejected frames and records with their reason to the run's quarantine table and the
   valid records to its clean table, both partitioned by batch id and micro-batch (partitions are
   replaced, so a repeated micro-batch writes nothing twice, and one batch id may arrive over
   several). The clean table is read back, which cuts lineage. Lines of a batch id that was learned
   before take the models back to the version before it; all later batches are learned again.
3. Per batch id in ascending order: features scaled over the batch, optional seed rows, the
   seeded hash split, then the model updates and hold-out evaluation.
4. Write the batch's metrics, then commit all model states of the batch as one version.

Naive Bayes alone is additive, so all new batches of a micro-batch are learned and evaluated in
one plan. With the SVM, the network or k-means the batches are taken one after another, each a
distributed pass over rows that were dealt into shards once; evaluation and writing wait until
many batches are learned and then take all of them at once. Everything of a run lives below its run folder: the stream checkpoint, the
state versions, the clean and quarantine tables; the metrics table is shared by runs and keyed
by run id. Restarting with the same run folder resumes after the newest committed version.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfit import presets
from streamfit.functions import vocab
from streamfit.operators import batches as batch_ops
from streamfit.operators import envelopes, kmeans, metrics, models, naive_bayes, seeds, sgd
from streamfit.sinks import tables
from streamfit.sinks.model_store import ModelStore
from streamfit.sources.tables import SCHEMAS

CLEAN_SCHEMA = ("line_id BIGINT, frame_no INT, pos INT, row_id BIGINT, dates TIMESTAMP_NTZ, category STRING, "
                "descript STRING, day_of_week STRING, pd_district STRING, resolution STRING, address STRING, "
                "x DOUBLE, y DOUBLE, label INT, pddis INT, batch_id BIGINT, epoch BIGINT")
RECEIVED_SCHEMA = "line_id BIGINT, batch_id BIGINT, epoch BIGINT"


# Batches learned in turn before they are evaluated and committed together: a run that is cut off repeats no more than these.
BATCHES_PER_COMMIT = 64
# Learners with an accuracy, and their names in the metrics table.
METRIC_NAMES = {"nb": "mnb", "svm": "sgd", "mlp": "mlp"}


class StopAfter(Exception):
    """Raised on purpose to stop a run after a given number of committed batches."""


@dataclass
class TrainerConfig:
    run_id: str
    run_dir: str
    metrics_path: str
    models: tuple[str, ...] = ("nb",)
    lines_have_ids: bool = True
    compare_previous: bool = False
    with_seeds: bool = False
    seed_rows: DataFrame | None = None
    svm_rows_per_shard: int = 25
    mlp_rows_per_shard: int = sgd.DEFAULT_ROWS_PER_SHARD
    network_seed: int = 7
    kmeans_seed: int = 1
    stop_after_batches: int | None = None
    separator: str = presets.FRAME_SEPARATOR
    state: dict = field(default_factory=dict)


class StreamTrainer:
    """``foreachBatch`` handler holding the vocabularies and the run's stores."""

    def __init__(self, spark: SparkSession, offense_codes: DataFrame, district_codes: DataFrame, cfg: TrainerConfig):
        self.spark = spark
        self.cfg = cfg
        self.offense, self.district = vocab.load_pairs(offense_codes), vocab.load_pairs(district_codes)
        self.labels = sorted(c for c, _ in self.offense)
        self.store = ModelStore(spark, cfg.run_dir, cfg.run_id)
        self.seed_literal_rows = cfg.seed_rows.collect() if cfg.seed_rows is not None else None
        self.committed_in_run = 0
        self.epoch = 0

    # -- per micro-batch ---------------------------------------------------------------------

    def __call__(self, lines: DataFrame, epoch_id: int) -> None:
        self.process(lines, epoch_id)

    def process(self, lines: DataFrame, epoch_id: int) -> None:
        first = self._decode(lines, epoch_id)
        if first is None or not self.cfg.models:
            return
        last = self.store.resume_after(epoch_id, first)
        self.epoch = epoch_id
        new, ids = self._to_learn(epoch_id, last)
        if not ids:
            return
        feats = batch_ops.batch_features(new)
        if self.cfg.with_seeds and self.seed_literal_rows is not None:
            seed_df = self.cfg.seed_rows
            feats = seeds.union_seed_rows(feats.drop("line_id", "frame_no", "pos"), seed_df, feats)
            feats = feats.withColumn("line_id", F.lit(None).cast("long")).withColumn(
                "frame_no", F.lit(None).cast("int")).withColumn("pos", F.lit(None).cast("int"))
        # Sorted by batch, the kept rows of one batch are found without reading the others.
        split = batch_ops.with_holdout(feats).sortWithinPartitions("batch_id").persist(StorageLevel.MEMORY_AND_DISK)
        stop = self.cfg.stop_after_batches
        try:
            if self.cfg.models == ("nb",) and stop is None and len(ids) > 1:
                self._naive_bayes_all(split, last, ids)
                return
            while ids:
                size = BATCHES_PER_COMMIT if stop is None else max(1, min(BATCHES_PER_COMMIT, stop - self.committed_in_run))
                part, ids = ids[:size], ids[size:]
                self._in_turn(split.where(F.col("batch_id").between(part[0], part[-1])), part, last)
                last = part[-1]
                self.committed_in_run += len(part)
                if stop is not None and self.committed_in_run >= stop:
                    raise StopAfter(f"stopped after batch {last}")
        finally:
            split.unpersist()

    def _decode(self, lines: DataFrame, epoch_id: int) -> int | None:
        """Write the clean, quarantine and received rows of a micro-batch; returns its smallest batch id, None without lines.

        A micro-batch that is repeated after a stop brings the same lines; when all of them were written, that is not done again.
        """
        folder, with_ids = self.cfg.run_dir, self.cfg.lines_have_ids
        done = f"{folder}/decoded/{epoch_id}"
        if tables.exists(self.spark, done):
            received = tables.read_or_empty(self.spark, f"{folder}/received", RECEIVED_SCHEMA).where(F.col("epoch") == epoch_id)
            return received.agg(F.min("batch_id")).first()[0] if with_ids else epoch_id
        lines = self._new_lines(lines, epoch_id)
        if with_ids:
            lines.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            first = lines.agg(F.min("batch_id")).first()[0] if with_ids else epoch_id
            if first is None:
                return None
            parsed, checked = envelopes.decode_lines(lines, self.offense, self.district, self.cfg.separator)
            parsed.persist(StorageLevel.MEMORY_AND_DISK)
            found = {"quarantine": envelopes.rejects(parsed, checked, with_text=True), "clean": envelopes.valid_records(checked)}
            if with_ids:
                found["received"] = lines.select("line_id", "batch_id")
            epoch = F.lit(epoch_id).cast("long").alias("epoch")
            tables.replace_all({f"{folder}/{name}": rows.select("*", epoch) for name, rows in found.items()}, ["batch_id", "epoch"])
            parsed.unpersist()
        finally:
            lines.unpersist()
        tables.mark(self.spark, done)
        return first

    def _to_learn(self, epoch_id: int, last: int | None) -> tuple[DataFrame, list[int]]:
        """The clean records of all batches after ``last``, and the ids of these batches in ascending order."""
        folder = f"{self.cfg.run_dir}/clean"
        if not self.cfg.lines_have_ids:
            # Such a micro-batch is a batch of its own, so the folders of earlier ones need no listing.
            own, columns = f"{folder}/batch_id={epoch_id}/epoch={epoch_id}", CLEAN_SCHEMA.rsplit(", ", 2)[0]
            ids = [epoch_id] if last != epoch_id and tables.exists(self.spark, own) else []
            return tables.read_or_empty(self.spark, own, columns).withColumn("batch_id", F.lit(epoch_id).cast("long")), ids
        clean = self.spark.read.schema(CLEAN_SCHEMA).parquet(folder).drop("epoch")
        new = clean if last is None else clean.where(F.col("batch_id") > last)
        return new, sorted(int(r["batch_id"]) for r in new.select("batch_id").distinct().collect())

    def _new_lines(self, lines: DataFrame, epoch_id: int) -> DataFrame:
        """The lines that no earlier micro-batch has brought, each once; lines without ids get their own."""
        if not self.cfg.lines_have_ids:
            numbered = lines.withColumn("batch_id", F.lit(epoch_id).cast("long")).withColumn("line_id", F.monotonically_increasing_id())
            # The lines may come in one file, which would leave all decoding to one task.
            return numbered.repartition(self.spark.sparkContext.defaultParallelism)
        arrived = [r.batch_id for r in lines.select("batch_id").distinct().collect()]
        seen = tables.read_or_empty(self.spark, f"{self.cfg.run_dir}/received", RECEIVED_SCHEMA).where(
            F.col("batch_id").isin(arrived) & (F.col("epoch") < epoch_id)).select("batch_id", "line_id")
        return lines.dropDuplicates(["line_id"]).join(seen, ["batch_id", "line_id"], "left_anti")

    # -- naive Bayes over all new batches at once --------------------------------------------

    def _prior_nb(self, last: int | None) -> DataFrame | None:
        if last is None:
            return None
        rows = self.store.rows(last).where(F.col("model") == "nb")
        return rows.select(F.col("unit").alias("label"), F.col("weight").alias("n_c"),
                           *[F.col("weights")[i].alias(s) for i, s in enumerate(naive_bayes.sum_columns(presets.NB_FEATURES))])

    def _naive_bayes_all(self, split: DataFrame, last: int | None, ids: list[int]) -> None:
        state, scored = batch_ops.naive_bayes_replay(split, self._prior_nb(last), -1 if last is None else last)
        acc = batch_ops_accuracy(scored, split)
        tables.write_metrics(acc.withColumn("run_id", F.lit(self.cfg.run_id)).withColumn("model", F.lit("mnb")),
                             self.cfg.metrics_path)
        sums = naive_bayes.sum_columns(presets.NB_FEATURES)
        rows = state.select(F.lit("nb").alias("model"), F.lit(0).alias("layer"), F.col("label").cast("int").alias("unit"),
                            F.array(*[F.col(s) for s in sums]).alias("weights"), F.lit(None).cast("double").alias("bias"),
                            F.col("n_c").cast("double").alias("weight"), F.col("batch_id").alias("version"))
        self.store.commit(rows, self.epoch, ids)

    # -- all models, one batch after another --------------------------------------------------

    def _load_learners(self, last: int | None) -> dict:
        st = self.cfg.state
        if st.get("version") == last and st:
            return st
        st.clear()
        st["version"] = last
        rows = self.store.load(last) if last is not None else []
        by_model: dict[str, list] = {}
        for r in rows:
            by_model.setdefault(r["model"], []).append(r)
        nb_rows = sorted(by_model.get("nb", []), key=lambda r: r["unit"])
        st["nb"] = {int(r["unit"]): (float(r["weight"]), [float(v) for v in r["weights"]]) for r in nb_rows}
        if by_model.get("svm"):
            m = models.LinearModel.from_rows(sorted(by_model["svm"], key=lambda r: r["unit"]))
            st["svm"] = np.concatenate([m.weights.ravel(), m.bias])
        else:
            st["svm"] = np.zeros(len(self.labels) * (len(presets.SVM_FEATURES) + 1))
        if by_model.get("mlp_adam"):
            flat = sorted(by_model["mlp_adam"], key=lambda r: r["unit"])
            st["mlp"] = sgd.NetworkState.from_flat(np.concatenate([np.asarray(r["weights"]) for r in flat]),
                                                   len(presets.MLP_FEATURES), presets.MLP_HIDDEN, len(self.labels))
        else:
            st["mlp"] = sgd.NetworkState.initial(len(presets.MLP_FEATURES), presets.MLP_HIDDEN, len(self.labels),
                                                 self.cfg.network_seed)
        st["kmeans"] = (models.CentresModel.from_rows(sorted(by_model["kmeans"], key=lambda r: r["unit"]))
                        if by_model.get("kmeans") else None)
        return st

    def _svm(self, st: dict) -> models.LinearModel:
        c, d = len(self.labels), len(presets.SVM_FEATURES)
        return models.LinearModel(self.labels, st["svm"][:c * d].reshape(c, d), st["svm"][c * d:])

    def _network(self, st: dict) -> models.NetworkModel:
        s = st["mlp"]
        return models.NetworkModel(self.labels, s.w1, s.b1, s.w2, s.b2)

    def _predictors(self, st: dict) -> dict[str, models.LinearModel | models.NetworkModel]:
        """The learners as they stand; one that has seen no training record is left out."""
        found = {}
        labels = sorted(c for c, (n, _) in st["nb"].items() if n > 0)
        if "nb" in self.cfg.models and labels:
            fitted = naive_bayes.NaiveBayesModel(labels, *([st["nb"][c][i] for c in labels] for i in (0, 1)))
            found["mnb"] = models.LinearModel.from_naive_bayes(fitted)
        if "svm" in self.cfg.models and st["svm"].any():
            found["sgd"] = self._svm(st)
        if "mlp" in self.cfg.models and st["mlp"].t > 0:
            found["mlp"] = self._network(st)
        return found

    def _evaluate(self, hold: DataFrame, ids: list[int], found: dict[int, dict]) -> None:
        """Write how many hold-out rows of each batch its models predict correctly.

        ``found`` has, for each batch, the models after its update under their names and, on request, those before it.
        """
        def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                right = []
                for b, rows in part.groupby("batch_id"):
                    label = rows["label"].to_numpy()
                    right.append((b, "", len(rows)))
                    right += [(b, name, int((m.predict_numpy(rows[list(m.features)].to_numpy(dtype=float)) == label).sum()))
                              for name, m in found[b].items()]
                yield pd.DataFrame(right, columns=["batch_id", "name", "n"])
        features = dict.fromkeys((*presets.NB_FEATURES, *presets.SVM_FEATURES, *presets.MLP_FEATURES))
        counts: Counter = Counter()
        scored = hold.select("batch_id", "label", *features).mapInPandas(count, "batch_id long, name string, n long")
        for r in scored.groupBy("batch_id", "name").agg(F.sum("n").alias("n")).collect():
            counts[r.batch_id, r.name] = r.n
        metrics, drift = [], []
        for b in ids:
            n = counts[b, ""]
            for model, name in METRIC_NAMES.items():
                if model in self.cfg.models:
                    right, key = counts[b, name], (self.cfg.run_id, name, b)
                    metrics.append((n, right, right / n if n else None, *key))
                    drift.append((n, counts[b, f"{name} before"] if f"{name} before" in found[b] else None, right, *key))
        tables.write_metrics(tables.small_table(self.spark, metrics, tables.METRICS_SCHEMA), self.cfg.metrics_path)
        if self.cfg.compare_previous:
            tables.write_drift(tables.small_table(self.spark, drift, tables.DRIFT_SCHEMA), self.cfg.metrics_path)

    def _dealt(self, train: DataFrame, features: tuple[str, ...], sizes: dict[int, int], rows_per_shard: int) -> DataFrame:
        """The training rows of all batches in shards, kept so that the pass of each batch only has to pick its own."""
        shards = self.spark.createDataFrame([(b, sgd.shard_count(n, rows_per_shard)) for b, n in sizes.items()],
                                            "batch_id BIGINT, shards BIGINT")
        rows = sgd.sharded(train.join(F.broadcast(shards), "batch_id"), features, "label", ("row_id", "line_id", "frame_no", "pos"),
                           F.col("shards"), keep=["batch_id"])
        # One partition for each core: every batch runs a task on each of them.
        return (rows.repartition(self.spark.sparkContext.defaultParallelism, "batch_id", "__shard")
                .sortWithinPartitions("batch_id", "__shard").persist(StorageLevel.MEMORY_AND_DISK))

    def _in_turn(self, rows: DataFrame, ids: list[int], last: int | None) -> None:
        """Update the models with one batch after another; then evaluate these batches and commit them together."""
        st = dict(self._load_learners(last))
        self.cfg.state.clear()
        train = rows.where(~F.col("holdout"))
        fitted: dict[int, list] = defaultdict(list)
        for r in naive_bayes.fit_state(train, keys=["batch_id"]).collect():
            fitted[r["batch_id"]].append(r)
        sizes = {b: sum(r["n_c"] for r in found) for b, found in fitted.items()}
        steps = {"svm": (presets.SVM_FEATURES, self.cfg.svm_rows_per_shard, sgd.svm_step(self.labels, len(presets.SVM_FEATURES))),
                 "mlp": (presets.MLP_FEATURES, self.cfg.mlp_rows_per_shard,
                         sgd.network_step(self.labels, len(presets.MLP_FEATURES), presets.MLP_HIDDEN))}
        dealt = {m: self._dealt(train, features, sizes, size) for m, (features, size, _) in steps.items() if m in self.cfg.models}
        params, centres, found = [], [], {}
        try:
            for b in ids:
                before = {f"{name} before": m for name, m in self._predictors(st).items()} if self.cfg.compare_previous else {}
                if sizes.get(b):
                    self._update(st, train.where(F.col("batch_id") == b), fitted[b],
                                 {m: (kept.where(F.col("batch_id") == b), *steps[m][::2]) for m, kept in dealt.items()})
                found[b] = self._predictors(st) | before
                params += [(*row, b) for row in self._parameters(st)]
                if st["kmeans"] is not None:
                    centres += [(cluster, centre, weight, self.cfg.run_id, b) for _, cluster, centre, _, weight in st["kmeans"].to_rows()]
        finally:
            for kept in dealt.values():
                kept.unpersist()
        if centres:
            tables.write_centroids(tables.small_table(self.spark, centres, tables.CENTROID_SCHEMA), self.cfg.metrics_path)
        if set(self.cfg.models) & set(METRIC_NAMES):
            self._evaluate(rows.where(F.col("holdout")), ids, found)
        self.store.commit(tables.small_table(
            self.spark, params, "model STRING, layer INT, unit INT, weights ARRAY<DOUBLE>, bias DOUBLE, weight DOUBLE, version BIGINT"),
            self.epoch, ids)
        self.cfg.state.update(st, version=ids[-1])

    def _update(self, st: dict, train: DataFrame, fitted: list, passes: dict) -> None:
        """Update every learner with the training rows of one batch, of which there is at least one."""
        if "nb" in self.cfg.models:
            for r in fitted:
                n0, s0 = st["nb"].get(int(r["label"]), (0.0, [0.0] * 4))
                add = [float(r[s]) for s in naive_bayes.sum_columns(presets.NB_FEATURES)]
                st["nb"][int(r["label"])] = (n0 + float(r["n_c"]), [a + c for a, c in zip(s0, add)])
        def centres() -> models.CentresModel:
            start = st["kmeans"] or kmeans.kmeans_plus_plus(train, ("line_id", "frame_no", "pos", "row_id"), seed=self.cfg.kmeans_seed)
            return kmeans.update(train.coalesce(self.spark.sparkContext.defaultParallelism), start)[0]
        # The learners don't depend on each other, so their passes run side by side.
        with ThreadPoolExecutor(3) as pool:
            flat = {"svm": st["svm"], "mlp": st["mlp"].flat()}
            waiting = {m: pool.submit(sgd.averaged_pass, rows, features, flat[m], step) for m, (rows, features, step) in passes.items()}
            if "kmeans" in self.cfg.models:
                st["kmeans"] = pool.submit(centres).result()
            if "svm" in waiting:
                st["svm"] = waiting["svm"].result()[0]
            if "mlp" in waiting:
                st["mlp"] = sgd.NetworkState.from_flat(waiting["mlp"].result()[0], len(presets.MLP_FEATURES), presets.MLP_HIDDEN, len(self.labels))

    def _parameters(self, st: dict) -> list[tuple]:
        """``model, layer, unit, weights, bias, weight`` of all learners as they stand."""
        out = []
        if "nb" in self.cfg.models:
            out += [("nb", 0, c, st["nb"][c][1], None, st["nb"][c][0]) for c in sorted(st["nb"])]
        if "svm" in self.cfg.models:
            out += [("svm", *r) for r in self._svm(st).to_rows()]
        if "mlp" in self.cfg.models:
            out += [("mlp", *r) for r in self._network(st).to_rows()]
            out.append(("mlp_adam", 0, 0, st["mlp"].flat().tolist(), None, float(st["mlp"].t)))
        if st["kmeans"] is not None:
            out += [("kmeans", *r) for r in st["kmeans"].to_rows()]
        return out


def batch_ops_accuracy(scored: DataFrame, split: DataFrame) -> DataFrame:
    """``batch_id, n_val, n_correct, accuracy`` for every batch of ``split``."""
    acc = metrics.accuracy(metrics.confusion_counts(scored, keys=["batch_id"]), ["batch_id"])
    out = split.select("batch_id").distinct().join(acc, "batch_id", "left")
    return out.select("batch_id", F.coalesce("n_val", F.lit(0)).cast("long").alias("n_val"),
                      F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"), "accuracy")


# ---------------------------------------------------------------------------------------------
# Sources and the query


def line_stream(spark: SparkSession, source: str, path: str | None = None, glob: str | None = None,
                host: str = "localhost", port: int = 6100, max_files_per_trigger: int | None = None) -> DataFrame:
    """Received lines as a streaming DataFrame with the declared line schema.

    ``parquet``: a folder of line files (``glob`` selects file names). ``text``: a folder of
    text files, one envelope line per row. Such lines have no ids: the trainer gives each the number of its micro-batch as
    ``batch_id`` and its place there as ``line_id``, so equal lines all count and a repeated micro-batch replaces its own
    lines. ``socket``: a TCP text source (no replay, so no recovery guarantee).
    """
    if source == "parquet":
        reader = spark.readStream.schema(SCHEMAS["incident_lines"])
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    if source == "text":
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        raw = reader.text(path)
    elif source == "socket":
        raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    else:
        raise ValueError(f"unknown line source {source}")
    return raw.select(F.lit(None).cast("long").alias("line_id"), F.lit(None).cast("long").alias("batch_id"),
                      F.current_timestamp().cast("timestamp_ntz").alias("received_at"), "value")


def deduplicated(lines: DataFrame) -> DataFrame:
    """Each line once by its id, however late it or its replay arrives; the state keeps every id."""
    return lines.dropDuplicates(["line_id"])


def start(lines: DataFrame, trainer: StreamTrainer, checkpoint: str, trigger: dict | None = None):
    """Start the training query; ``trigger`` defaults to processing everything available."""
    w = lines.writeStream.foreachBatch(trainer).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()

"""Importance resampling: pick documents that look like a target set.

Two bag-of-n-gram models over hashed unigrams and bigrams, one of the target texts and one of all texts, give each
document a log ratio. Adding Gumbel noise and taking the largest k samples without replacement by that ratio.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfit.llm.common import read_corpus, staged

BUCKETS = 1 << 14
PIECE = 1 << 18
SORTED_ROWS = 10_000
MAX_TARGET_DOCS = 50_000


def bucket_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of ``text`` and how often each occurs."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    total = np.zeros(BUCKETS, np.int64) if len(words) > PIECE else None
    found = np.empty(0, np.int64)
    for start in range(0, len(words), PIECE):
        part = words[start:start + PIECE + 1]
        hashes = [xxhash.xxh32_intdigest(w) for w in part[:PIECE]]
        hashes += [xxhash.xxh32_intdigest(a + b" " + b) for a, b in zip(part, part[1:])]
        found = np.array(hashes, np.int64) % BUCKETS
        if total is not None:
            total += np.bincount(found, minlength=BUCKETS)
    if total is not None:
        return np.flatnonzero(total), total[total > 0]
    return np.unique(found, return_counts=True)


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Log of target over raw probability per bucket; ``docs`` has text and target (boolean)."""
    def count(batches):
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, target in zip(batch["text"], batch["target"]):
                buckets, n = bucket_counts(text)
                counts[0, buckets] += n
                if target:
                    counts[1, buckets] += n
        used = np.flatnonzero(counts[0])
        yield pd.DataFrame({"bucket": used, "raw": counts[0, used], "target": counts[1, used]})
    sums = (docs.select("text", "target").mapInPandas(count, "bucket int, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[sums["bucket"]] += sums["raw"]
    target[sums["bucket"]] += sums["target"]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def largest(rows: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` rows of largest ``key`` (a double, never null).

    Ranges of keys are counted until the one that holds the k-th row is small or a single key; only that one is sorted.
    """
    low, high, n = rows.agg(F.min(key), F.max(key), F.count("*")).first()
    if k >= n or k <= 0:
        return rows if k > 0 else rows.limit(0)
    wanted, value = k, F.col(key)
    inside = value <= high
    while n > SORTED_ROWS and low < high:
        step = (high - low) / 1000
        counts = sorted(rows.where(inside & (value >= low)).groupBy(F.least(F.floor((value - low) / step), F.lit(999)).alias("bin"))
                        .agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).collect(), reverse=True)
        for _, n, low, high in counts:
            if n >= wanted:
                break
            wanted -= n
        inside = value <= high
    return rows.where(value > high).union(rows.where(inside & (value >= low)).orderBy(value.desc()).limit(wanted))


def resample(docs: DataFrame, share: float = 0.5, seed: int = 11) -> DataFrame:
    """The sampled ``share`` of ``docs`` (doc_id, text, target): doc_id, log_ratio and sample_key.

    Noise comes from a hash of id and text, so reruns agree. Texts without words have ratio 0. Repeated rows have
    equal keys and are sampled as separate rows.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs))

    @F.pandas_udf("double")
    def ratio(texts: pd.Series) -> pd.Series:
        return pd.Series([float(n @ ratios.value[b]) for b, n in map(bucket_counts, texts)], dtype="float64")
    uniform = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = staged(docs.select("doc_id", ratio("text").alias("log_ratio"), (-F.log(-F.log(uniform))).alias("noise"))
                   .select("doc_id", "log_ratio", (F.col("log_ratio") + F.col("noise")).alias("sample_key")), "resample-keys")
    return largest(keyed, "sample_key", int(share * keyed.count()))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of all documents, sampled to resemble those labelled as good.

    The target model is fitted on at most ``MAX_TARGET_DOCS`` of these, chosen by a hash of the id, so their ids fit into
    every task and no text is moved to find them.
    """
    good = (read_corpus(spark, data_dir, "labels").where("quality = 1 and doc_id is not null").select(F.col("doc_id").alias("good"))
            .distinct().orderBy(F.xxhash64("good"), "good").limit(MAX_TARGET_DOCS))
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return resample(docs.join(F.broadcast(good), F.col("doc_id") == F.col("good"), "left").select(
        "doc_id", "text", F.col("good").isNotNull().alias("target")))

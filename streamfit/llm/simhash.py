"""Near-duplicates by SimHash: 64-bit fingerprints of word shingles, linked at a small bit distance.

Documents are first grouped by fingerprint. Distinct fingerprints within the distance agree on some
combination of bit blocks, so they meet in a bucket of that combination; inside a bucket the
distances are counted on bit planes, many fingerprints per machine word.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfit.llm.common import read_corpus, staged, whole_rows
from streamfit.llm.components import components

BUCKET_ROWS = 4096
PIECE = 1 << 16
QUERY_ROWS = 256


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """Signed 64-bit SimHash of ``text``; zero without words.

    A-Z are lower-cased and words are split at ASCII white space. Shingles count as often as they
    occur; a bit is set when more than half of the shingle hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    count = max(1, len(words) - words_per_shingle + 1) if words else 0
    ones = np.zeros(64, np.int64)
    for start in range(0, count, PIECE):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + words_per_shingle]), 42)
                           for i in range(start, min(count, start + PIECE))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > count, bitorder="little")
    return int(bits.view("<i8")[0])


def bit_sliced_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all ``prints`` within ``max_bits`` of each other, at most one per print.

    Plane b holds bit b of every print. Differences to a block of queries are added to vertical
    counters that start so high that passing ``max_bits`` overflows them; queries whose counters
    have all overflowed are given up.
    """
    n = len(prints)
    bits = np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.packbits(bits.T, axis=1)
    width = (max_bits + 1).bit_length()
    first = (1 << width) - 1 - max_bits
    root = np.arange(n)
    for start in range(0, n, QUERY_ROWS):
        rows = np.arange(start, min(n, start + QUERY_ROWS))
        flips = (bits[rows] * np.uint8(255)).T[:, :, None]
        counters = [np.full((len(rows), planes.shape[1]), 255 * (first >> k & 1), np.uint8) for k in range(width)]
        over = np.zeros_like(counters[0])
        for b in range(64):
            carry = planes[b] ^ flips[b]
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over |= carry
            if b % 16 == 15 and b < 63:
                alive = np.flatnonzero((over != 255).any(axis=1))
                if len(alive) < len(rows) // 2:
                    rows, over, flips = rows[alive], over[alive], flips[:, alive]
                    counters = [c[alive] for c in counters]
        near = np.unpackbits(~over, axis=1, count=n)
        q, other = np.nonzero(near)
        pairs = np.stack([root[rows[q]], root[other]], axis=1)
        for a, b in np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0).tolist():
            a, b = root[a], root[b]
            if a != b:
                root[root == max(a, b)] = min(a, b)
    return [(i, int(r)) for i, r in enumerate(root) if i != r]


def _pair_masks() -> list[int]:
    """Signed masks of every two of the four 16-bit blocks."""
    return [_signed(0xFFFF << 16 * a | 0xFFFF << 16 * b) for a, b in combinations(range(4), 2)]


def _bucketed(prints: DataFrame, masks: list[int]) -> DataFrame:
    choices = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("key"))
                        for m in masks])
    return prints.select("fp", F.explode(choices).alias("c")).select("c.mask", "c.key", "fp")


def _compare(buckets: DataFrame, max_bits: int) -> DataFrame:
    """Links within the buckets (mask, key) of ``buckets``."""
    def compare(batches):
        held = None
        for batch in (*batches, None):
            rows = held if batch is None else batch if held is None else pd.concat([held, batch], ignore_index=True)
            if rows is None or not len(rows):
                continue
            mask, key, fp = (rows[c].to_numpy() for c in ("mask", "key", "fp"))
            cuts = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
            edges = [0, *cuts.tolist(), *([len(rows)] if batch is None else [])]
            links = [(fp[a + i], fp[a + j]) for a, b in zip(edges, edges[1:]) if b - a > 1
                     for i, j in bit_sliced_links(fp[a:b], max_bits)]
            held = None if batch is None else rows.iloc[edges[-1]:]
            yield pd.DataFrame(links, columns=["u", "v"], dtype="int64")
    return (buckets.repartition("mask", "key").sortWithinPartitions("mask", "key")
            .mapInPandas(compare, "u long, v long"))


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (u, v) connecting all distinct ``fp`` within ``max_bits`` (0 to 2) of each other.

    Two prints that differ in at most two bits agree on two of four 16-bit blocks. Buckets above
    ``BUCKET_ROWS`` are split by two of four 8-bit blocks of the other half in the same way, which
    leaves 16 free bits, so no bucket can outgrow a task.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    wide = _bucketed(prints, _pair_masks())
    sizes = wide.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = staged(wide.join(sizes, ["mask", "key"]), "simhash-buckets")
    small = met.where(F.col("n") <= BUCKET_ROWS).select("mask", "key", "fp")
    large = met.where(F.col("n") > BUCKET_ROWS)
    finer = F.lit(None)
    for mask in _pair_masks():
        free = [b for b in range(0, 64, 8) if not (mask >> b) & 1]
        masks = [mask | _signed(255 << a | 255 << b) for a, b in combinations(free, 2)]
        finer = F.when(F.col("mask") == mask, F.array(*[F.lit(m).cast("long") for m in masks])).otherwise(finer)
    split = large.select("fp", F.explode(finer).alias("mask")).select(
        "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "fp").distinct()
    return _compare(small.union(split), max_bits).distinct()


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _prints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``docs`` (doc_id, text and other columns without nulls) with fp, the fingerprint, in place of text."""
    def prints(batches):
        for batch in batches:
            yield batch.drop(columns="text").assign(fp=[fingerprint(t, words_per_shingle) for t in batch["text"]])
    rows = docs.withColumn("doc_id", F.col("doc_id").cast("string"))
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.drop("text").dtypes)
    return staged(rows.mapInPandas(prints, f"{schema}, fp long").withColumn("doc_id", F.col("doc_id").cast("long")), "simhash-prints")


def _rooted(groups: DataFrame, max_bits: int) -> DataFrame:
    """``groups``, one row for each fp, with the component of the fp."""
    roots = components(link_fingerprints(groups.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    return groups.join(roots, "fp", "left").withColumn("component", F.coalesce("component", "fp"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable by links.

    One row per input row. Null and empty texts have fingerprint zero and link like any other;
    null ids are never a component's smallest unless it has no other.
    """
    hashed = _prints(docs.select("doc_id", "text"), words_per_shingle)
    groups = staged(hashed.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-groups")
    rooted = _rooted(groups, max_bits)
    least = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = staged(rooted.join(least, "component").select("fp", "component_id"), "simhash-classes")
    return hashed.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the smallest doc_id, then hash of the text.

    Null ids come after all others. Different texts under one doc_id, or without one, are documents of their own.
    """
    versions = whole_rows(docs, "doc_id", "text", F.xxhash64("text").alias("version"))
    hashed = _prints(versions.select("doc_id", "version", "text"), words_per_shingle)
    place = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), "version")
    groups = staged(hashed.groupBy("fp").agg(F.min(place).alias("first")), "simhash-groups")
    kept = staged(_rooted(groups, max_bits).groupBy("component").agg(F.min("first").alias("first")).select(
        F.col("first.id").alias("kept_id"), F.col("first.version").alias("kept_version")), "simhash-kept")
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("version") == F.col("kept_version"))
    return versions.drop("text").join(kept, same, "left_semi").dropDuplicates(["doc_id", "version"]).select("row.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))

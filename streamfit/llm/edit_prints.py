"""Document fingerprints that survive edits, by a randomised embedding of edit distance into Hamming distance.

Every text is read by the same random walk: at each step its current character is written out, and a random bit that
depends on step and character decides whether the walk goes on to the next one. Walks through texts that differ by a few
edits fall back into step soon after each, so the texts written out differ in few places. A fingerprint samples these
places: those of least rank among all steps of the walk, so texts of different length share most of their places.
Fingerprints that agree on enough samples share a block of them; those that do are compared on all samples.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from streamfit.llm.common import staged
from streamfit.llm.components import components

PERIOD = 4096
SAMPLES = 128
PIECE = 1 << 20
SEED = 13
# Longest walk of each level of lengths.
LEVELS = sorted({int(1.5 ** n) for n in range(90)})
# Samples of a block.
BLOCK = 32
MIX = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15], np.uint64)


@cache
def _walk() -> list[list[int]]:
    """The step (modulo ``PERIOD``) at which a walk leaves a character that it met at a given step, by character class."""
    moves = np.random.default_rng(SEED).random((256, 2 * PERIOD)) < 0.5
    moves[:, PERIOD:] = moves[:, :PERIOD]
    leave = np.where(moves, np.arange(2 * PERIOD), 2 * PERIOD)
    leave = np.minimum.accumulate(leave[:, ::-1], axis=1)[:, ::-1][:, :PERIOD]
    steps = list(range(PERIOD))
    return [[steps[s] for s in row] for row in ((leave + 1) % PERIOD).tolist()]


@cache
def _ranked_steps(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Steps below ``size`` (a power of two) that are among the ``SAMPLES`` least of all steps up to them, and their ranks."""
    steps, ranks = np.empty(0, np.int64), np.empty(0, np.uint64)
    limit = np.uint64(2 ** 64 - 1)
    for start in range(0, size, PERIOD):
        every = np.arange(start, min(size, start + PERIOD))
        mixed = (every.astype(np.uint64) + np.uint64(SEED)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        low = mixed <= limit
        steps, ranks = np.r_[steps, every[low]], np.r_[ranks, mixed[low]]
        if len(ranks) > SAMPLES:
            limit = np.partition(ranks, SAMPLES - 1)[SAMPLES - 1]
    return steps, ranks


@lru_cache(4096)
def sampled_steps(length: int) -> np.ndarray:
    """The steps that the fingerprint of a walk of ``length`` steps samples, in ascending order."""
    steps, ranks = _ranked_steps(1 << max(0, length - 1).bit_length())
    steps, ranks = steps[:np.searchsorted(steps, length)], ranks[:np.searchsorted(steps, length)]
    return steps if len(steps) <= SAMPLES else np.sort(steps[np.argpartition(ranks, SAMPLES - 1)[:SAMPLES]])


def fingerprint(text: str | None) -> str:
    """Length of the walk through ``text`` and its sampled characters (one of 16 classes each), both hexadecimal."""
    text, table, at, length, ends = text or "", _walk(), 0, 0, []
    for start in range(0, len(text), PIECE):
        codes = np.frombuffer(text[start:start + PIECE].encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint8)
        before, steps = at, np.array([at := row[at] for row in map(table.__getitem__, codes.tobytes())], np.int64)
        ends.append(length + np.cumsum((np.diff(steps, prepend=before) - 1) % PERIOD + 1))
        length = int(ends[-1][-1])
    if not length:
        return "0:"
    letters = np.searchsorted(np.concatenate(ends), sampled_steps(length), "right")
    return f"{length:x}:" + "".join(f"{(ord(text[i]) * 0x9E3779B1 >> 13) & 15:x}" for i in letters.tolist())


def _parts(fingerprint: str) -> tuple[int, np.ndarray]:
    length, symbols = fingerprint.split(":")
    return int(length, 16), np.frombuffer(symbols.encode(), np.uint8)


def likeness(one: str | None, other: str | None) -> float | None:
    """Share of equal samples of two fingerprints, from 0 to 1, over the steps of the longer walk."""
    if one is None or other is None:
        return None
    (long, a), (short, b) = sorted((_parts(one), _parts(other)), key=lambda p: -p[0])
    if long == short:
        return float((a == b).mean()) if len(a) else 1.0
    steps = sampled_steps(long)
    shared = steps[steps < short]
    return float((a[:len(shared)] == b[np.searchsorted(sampled_steps(short), shared)]).sum() / len(steps))


@F.pandas_udf(StringType())
def edit_fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of each text; null counts as empty."""
    return texts.map(fingerprint, na_action=None).astype(object)


@F.pandas_udf(DoubleType())
def fingerprint_likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Likeness of two fingerprints, null when one is missing."""
    return pd.Series([likeness(a, b) for a, b in zip(one, other)], dtype="float64")


def _spare(samples: int, least: float) -> int:
    """How many of a fingerprint's ``samples`` may differ in a near copy."""
    return max(n for n in range(samples + 1) if (samples - n) / samples >= least)


def _levels(length: int, least: float) -> list[int]:
    """Levels at which a walk of ``length`` steps can meet near copies that aren't shorter; the first is its own."""
    found = [bisect_left(LEVELS, length)]
    while True:
        # Of the longer walks on the next level, the shortest one has most samples in common with this one.
        longer = sampled_steps(LEVELS[found[-1]] + 1)
        if np.searchsorted(longer, length) / len(longer) < least:
            return found
        found.append(found[-1] + 1)


def _blocks(symbols: list[np.ndarray], count: int) -> np.ndarray:
    """Deal each fingerprint's samples to ``count`` blocks of up to ``BLOCK``, held as 4 bits each in two numbers."""
    dealt = np.zeros((len(symbols), BLOCK * count), np.uint64)
    for row, found in zip(dealt, symbols):
        row[:len(found)] = (found & 15) + 9 * (found >> 6)
    shifts = np.arange(0, 64, 4, dtype=np.uint64)[:, None]
    return np.bitwise_or.reduce(dealt.reshape(-1, 2, 16, count) << shifts, axis=2)


def block_keys(prints: pd.DataFrame, least: float, whole: bool = False) -> pd.DataFrame:
    """Keys of which two fingerprints with a likeness of ``least`` or more share one at least, with the block each belongs to.

    Walks whose length lies on the same level all sample the steps that the longest walk of the level does. These samples are
    dealt to blocks. Near copies have a block in which they differ in no more samples than on average, and it is cut into one
    part more than that: they agree on one of these parts, the keys. With ``whole`` only equal blocks of a quarter of the size get equal
    keys, which finds most near copies with far fewer keys.
    """
    levels = defaultdict(lambda: ([], []))
    for first, group, fingerprint in zip(prints["first"], prints["group"], prints["fingerprint"]):
        length, symbols = _parts(fingerprint)
        if length:
            steps = sampled_steps(length)
            for level in _levels(length, least)[:1 if whole else None]:
                base = sampled_steps(LEVELS[level])
                levels[level][0].append((first, group))
                levels[level][1].append(symbols[np.searchsorted(steps, base[:np.searchsorted(base, length)])])
    out = [np.empty((0, 5), np.int64)]
    for level, (ids, symbols) in levels.items():
        samples = min(LEVELS[level], SAMPLES)
        count = -(-samples // (BLOCK // 4 if whole else BLOCK))
        parts = 1 if whole else _spare(samples, least) // count + 1
        blocks = _blocks(symbols, count)
        for part in range(parts):
            low, high = (np.uint64(sum(15 << 4 * (n % 16) for n in range(half, half + 16) if n % parts == part)) for half in (0, 16))
            place = np.arange(count, dtype=np.uint64) + np.uint64((level * BLOCK + part) * BLOCK)
            keys = (blocks[:, 0] & low) * MIX[0] ^ (blocks[:, 1] & high) * MIX[1] ^ place * MIX[2]
            keys = (keys ^ keys >> np.uint64(31)) * MIX[0]
            out.append(np.column_stack([np.repeat(np.array(ids, np.int64), count, axis=0),
                                        *(v.ravel().view(np.int64) for v in (keys, blocks[:, 0], blocks[:, 1]))]))
    return pd.DataFrame(np.concatenate(out), columns=["first", "group", "key", "low", "high"])


def _keyed(prints: DataFrame, least: float, whole: bool = False) -> DataFrame:
    def keys(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield block_keys(part, least, whole)
    return prints.select("first", "group", "fingerprint").mapInPandas(keys, "first long, group long, key long, low long, high long")


def _differing(one: str, other: str) -> Column:
    """In how many of their 16 samples two halves of blocks differ."""
    bits = F.col(one).bitwiseXOR(F.col(other))
    for shift in (1, 2):
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
    return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))


def _verified(pairs: DataFrame, distinct: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` (u, v) whose fingerprints have a likeness of ``least`` or more."""
    one, other = (distinct.select(F.col("first").alias(c), F.col("fingerprint").alias(f"print_{c}")) for c in "uv")
    return (pairs.distinct().join(one, "u").join(other, "v")
            .where(fingerprint_likeness("print_u", "print_v") >= least).select("u", "v"))


def _central_links(distinct: DataFrame, least: float) -> DataFrame:
    """Links between fingerprints and the one, among those that share a block with them, that shares most blocks with others."""
    shared = Window.partitionBy("key")
    members = (_keyed(distinct.withColumn("group", F.col("first")), least, whole=True).select("first", "key")
               .withColumn("size", F.count("*").over(shared)).where("size > 1").checkpoint())
    weights = members.groupBy("first").agg(F.sum("size").alias("weight"))
    centres = members.join(weights, "first").groupBy("key").agg(F.max_by("first", F.struct("weight", "first")).alias("v"))
    return _verified(members.join(centres, "key").select(F.col("first").alias("u"), "v").where("u != v"), distinct, least)


def near_copies(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """doc_id and copy_of, the smallest doc_id among the near copies of a document (itself, if it has none).

    ``prints`` has doc_id and fingerprint, both without nulls. A likeness of ``least`` or more links two fingerprints, and links
    join. First the members of large groups are linked to a central one. Then all pairs that share a key and aren't joined yet
    are compared, so no link between groups is missed, while a large group isn't compared with itself.
    """
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "edit-prints")
    central = _central_links(distinct, least).checkpoint()
    groups = components(central).withColumnsRenamed({"node": "first", "component": "group"})
    grouped = distinct.join(groups, "first", "left").withColumn("group", F.coalesce("group", "first"))
    # Each pair of groups has a member outside the largest group of its key.
    keyed = _keyed(grouped, least).withColumn("largest", F.mode("group").over(Window.partitionBy("key")))
    one = keyed.where("group != largest").select("key", *[F.col(c).alias(f"{c}_u") for c in ("first", "group", "low", "high")])
    near = _differing("low", "low_u") + _differing("high", "high_u") <= _spare(BLOCK, least)
    pairs = one.join(keyed, "key").where((F.col("group") != F.col("group_u")) & near)
    links = _verified(pairs.select(F.least("first", "first_u").alias("u"), F.greatest("first", "first_u").alias("v")), distinct, least)
    classes = components(central.union(links))
    return (prints.join(distinct, "fingerprint").join(classes, F.col("first") == F.col("node"), "left")
            .select("doc_id", F.coalesce("component", "first").alias("copy_of")))

"""Find benchmark passages in documents, also when they were lightly edited.

A window of m characters within k edits of a region shares at least m - q + 1 - q * k of its q-grams with it, and
all of them lie within k + 1 neighbouring diagonals. Shared q-grams are counted in overlapping diagonal bands;
bands that reach the bound within m characters of a passage are verified by alignment.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfit.llm.common import read_corpus, staged, whole_rows

Q = 8
EDIT_SHARE = 0.1
WINDOW = 100
PIECE = 1000
BLOCK_CHARS = 2_000_000
TEXT_PIECE = 1 << 20


def normalise(text: str | None) -> str:
    """Lower case, with white space runs as one space."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each q-gram."""
    n = len(codes) - Q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(Q):
        out = out * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
    return out ^ (out >> np.uint64(29))


def fewest_edits(window: np.ndarray, region: np.ndarray) -> int:
    """Fewest edits that turn ``window`` into a part of ``region``."""
    row, steps = np.zeros(len(region) + 1, np.int64), np.arange(len(region) + 1)
    for i, code in enumerate(window, 1):
        following = row + 1
        following[0] = i
        np.minimum(following[1:], row[:-1] + (region != code), out=following[1:])
        row = np.minimum.accumulate(following - steps) + steps
    return int(row.min())


class PassageIndex:
    """The q-grams of a bounded block of passages, cut into pieces that together hold every window."""

    def __init__(self, items: list[tuple[int, str]]):
        self.pieces: list[tuple[int, np.ndarray]] = []
        for item, text in items:
            codes = _codes(normalise(text))
            if len(codes) >= 2 * Q:
                self.pieces += [(item, codes[s:s + PIECE]) for s in range(0, max(1, len(codes) - WINDOW + 1), PIECE - WINDOW + 1)]
        grams = [_grams(p) for _, p in self.pieces]
        sizes = np.array([len(g) for g in grams], np.int64)
        every = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.piece = np.repeat(np.arange(len(grams)), sizes)[order]
        self.offset = (np.arange(len(every)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[order]
        self.window = np.array([min(WINDOW, len(p)) for _, p in self.pieces], np.int64)
        self.budget = (EDIT_SHARE * self.window).astype(np.int64)
        self.bound = np.maximum(1, self.window - Q + 1 - Q * self.budget)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[(self.grams >> np.uint64(42)).astype(np.int64)] = True

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """Passages in ``text`` as (item, position in the normalised text, edits), one for each item."""
        codes, found = _codes(normalise(text)), {}
        for start in range(0, max(1, len(codes)), TEXT_PIECE):
            self._find_in(codes[start:start + TEXT_PIECE + 2 * WINDOW], start, found)
        return [(item, at, edits) for item, (at, edits) in sorted(found.items())]

    def _find_in(self, codes: np.ndarray, start: int, found: dict) -> None:
        grams = _grams(codes)
        at = np.flatnonzero(self.seen[(grams >> np.uint64(42)).astype(np.int64)])
        low = np.searchsorted(self.grams, grams[at], "left")
        count = np.searchsorted(self.grams, grams[at], "right") - low
        total = int(count.sum())
        if not total:
            return
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(total)
        piece = self.piece[entry]
        diagonal = np.repeat(at, count) - self.offset[entry] + PIECE
        band = diagonal // (self.budget[piece] + 1)
        span = len(codes) + 2 * PIECE
        keys = np.concatenate([piece * span + band, piece * span + np.maximum(band - 1, 0)])
        places = np.unique(keys * PIECE + np.tile(self.offset[entry], 2))
        owner = places // PIECE // span
        far = np.arange(len(places)) + self.bound[owner] - 1
        reach = places[np.minimum(far, len(places) - 1)]
        dense = (far < len(places)) & (reach // PIECE == places // PIECE) & (reach - places <= self.window[owner] - Q)
        for key in np.unique(places[dense] // PIECE).tolist():
            p, b = divmod(key, span)
            item, passage = self.pieces[p]
            if item in found:
                continue
            budget = int(self.budget[p])
            first = b * (budget + 1) - PIECE
            region = codes[max(0, first - budget):max(0, first + 3 * budget + 2 + len(passage))]
            low, high = np.searchsorted(places, [key * PIECE, (key + 1) * PIECE])
            hit = self._best_window(p, places[low:high] - key * PIECE, region)
            if hit is not None:
                found[item] = (start + max(0, first + hit[0]), hit[1])

    def _best_window(self, p: int, shared: np.ndarray, region: np.ndarray) -> tuple[int, int] | None:
        """Start and edits of a window of piece ``p`` that is in ``region`` within its budget, if there is one.

        ``shared`` are the offsets of shared q-grams; windows with most of them are tried first. Moving a window by one
        character changes its edits by one at most, so a window far above the budget rules out its neighbours.
        """
        passage, size, budget = self.pieces[p][1], int(self.window[p]), int(self.budget[p])
        starts = np.arange(len(passage) - size + 1)
        counts = np.searchsorted(shared, starts + size - Q, "right") - np.searchsorted(shared, starts)
        counts[counts < self.bound[p]] = 0
        while counts.any():
            at = int(counts.argmax())
            edits = fewest_edits(passage[at:at + size], region)
            if edits <= budget:
                return at, edits
            counts[max(0, at - (edits - budget) + 1):at + edits - budget] = 0
        return None


def _blocks(benchmark: DataFrame):
    """The passages in blocks of about ``BLOCK_CHARS`` characters, one at a time."""
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    chars = rows.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for block in range(blocks):
        mine = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [(r.item_id, r.text) for r in mine.collect()]


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, version (hash of the text), item_id, position and edits for every passage found in ``docs``.

    A passage counts when any window of 100 characters of it (or all of it, if shorter) is in the text within
    a tenth of its length in edits. Passages under 16 characters, null ids of passages and null texts match nothing.
    """
    texts = docs.select(F.col("doc_id").cast("string"), F.xxhash64("text").alias("version"), "text").where("text is not null")
    result = None
    for items in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches, shared=shared):
            index = PassageIndex(shared.value)
            for batch in batches:
                rows = [(d, v, *hit) for d, v, t in zip(batch["doc_id"], batch["version"], batch["text"]) for hit in index.find(t)]
                yield pd.DataFrame(rows, columns=["doc_id", "version", "item_id", "position", "edits"])
        hits = texts.mapInPandas(search, "doc_id string, version long, item_id long, position long, edits int")
        result = hits if result is None else result.union(hits)
    return result.withColumn("doc_id", F.col("doc_id").cast("long"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``benchmark``."""
    hits = staged(find_passages(docs, benchmark).select(F.col("doc_id").alias("hit_id"), F.col("version").alias("hit_version")).distinct(),
                  "contaminated")
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version"))
    return whole_rows(docs, "doc_id", F.xxhash64("text").alias("version")).join(hits, same, "left_anti").select("row.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return find_passages(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark")).drop("version")

"""Repeated lines and passages: keep the first occurrence, cut the others.

``drop_repeated_lines`` decides in one pass over range-partitioned, sorted line digests and returns
compressed bitmaps per document. ``cut_repeated_paragraphs`` also finds passages that begin or end
inside a line. Every run of ``PASSAGE`` words is named by the smallest hash of the short word groups in
it, so equal runs get equal names wherever they stand. Neighbouring runs with one name make up a unit
of text, which is compared as a whole. Single runs are compared only between different units, which
gives the borders of a repeated passage to the word.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfit.llm.common import read_corpus, staged

SPACE = " \t\n\x0b\x0c\r"
PASSAGE = 25
GROUP = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id, text (null: empty) and ``version``, which tells texts under one doc_id apart."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))


def line_marks(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Positions of lines to drop, one compressed bitmap per doc_id and text version.

    Digests are range-partitioned with doc_id, so a frequent line spreads over tasks, and streamed in
    order of digest and doc_id: after the first doc_id of a digest, all others drop their lines.
    A task can't know whether its first digest began in an earlier one; those rows carry a mark and
    are settled against the last digest of the other tasks, one row per task.
    """
    lines = _texts(docs).select("doc_id", "version", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    trimmed = lines.withColumn("key", F.btrim("line", F.lit(SPACE))).where(F.char_length("key") >= min_chars)
    ascii_only = F.octet_length("key") == F.char_length("key")
    lowered = F.when(ascii_only, F.lower("key")).otherwise(F.translate("key", UPPER, LOWER))
    digests = staged(trimmed.select(F.unhex(F.md5(lowered)).alias("digest"), F.coalesce(
        "doc_id", F.lit((1 << 63) - 1)).alias("doc"), "version", "pos"), "line-digests")
    columns = ["doc", "version", "pos", "digest", "part", "kind"]

    def stream(batches):
        first = last = owner = None
        part = 0
        for batch in batches:
            if not len(batch):
                continue
            digest, doc = batch["digest"].to_numpy(), batch["doc"].to_numpy()
            part = int(batch["part"].iloc[0])
            begins = np.r_[digest[0] != last, digest[1:] != digest[:-1]]
            if first is None:
                first, owner = digest[0], doc[0]
            run = np.maximum.accumulate(np.where(begins, np.arange(len(doc)), -1))
            owners = np.where(run < 0, owner, doc[run])
            drop = doc != owners
            unsure = ~drop & (digest == first)
            out = batch[drop | unsure].copy()
            out["kind"] = np.where(unsure[drop | unsure], "unsure", "drop")
            last, owner = digest[-1], owners[-1]
            yield out[columns]
        if last is not None:
            yield pd.DataFrame([(0, 0, 0, last, part, "last")], columns=columns)
    ordered = (digests.repartitionByRange("digest", "doc").sortWithinPartitions("digest", "doc")
               .withColumn("part", F.spark_partition_id()))
    found = staged(ordered.mapInPandas(stream, "doc long, version long, pos int, digest binary, part int, kind string"),
                   "line-marks")
    earlier = found.where("kind = 'last'").groupBy("digest").agg(F.min("part").alias("from_part"))
    settled = found.where("kind = 'unsure'").join(earlier, "digest").where("part > from_part")
    drops = found.where("kind = 'drop'").select("doc", "version", "pos").union(settled.select("doc", "version", "pos"))

    def bitmaps(batches):
        for batch in batches:
            yield batch.assign(marks=[_bitmap(p) for p in batch["marks"]])
    grouped = drops.groupBy("doc", "version").agg(F.collect_set("pos").alias("marks"))
    return grouped.mapInPandas(bitmaps, "doc long, version long, marks binary")


def _bitmap(positions: np.ndarray) -> bytes:
    bits = np.zeros(int(max(positions)) + 1, np.uint8)
    bits[positions] = 1
    return zlib.compress(np.packbits(bits).tobytes(), 1)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """doc_id, text without lines that a smaller doc_id holds too, n_lines before and n_dropped.

    Lines are compared without outer ASCII white space and with A-Z lower-cased; keys shorter than
    ``min_chars`` always stay. Null text is one empty line. Null ids come after all others. Rows that
    share a doc_id count as one document.
    """
    def apply(batches):
        for batch in batches:
            rows = []
            for doc_id, text, marks in zip(batch["doc_id"], batch["text"], batch["marks"]):
                lines = text.split("\n")
                drop = np.zeros(len(lines), bool)
                if marks is not None:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(marks), np.uint8))[:len(lines)]
                    drop[:len(bits)] = bits
                rows.append((doc_id, "\n".join(x for x, d in zip(lines, drop) if not d), len(lines), int(drop.sum())))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "n_lines", "n_dropped"])
    texts = _texts(docs).withColumn("doc", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    marked = texts.join(line_marks(docs, min_chars), ["doc", "version"], "left")
    return (marked.select(F.col("doc_id").cast("string"), "text", "marks")
            .mapInPandas(apply, "doc_id string, text string, n_lines long, n_dropped long")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def line_digest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line de-duplication of all documents: counts and the SHA-256 of each kept text."""
    kept = drop_repeated_lines(read_corpus(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hash_pieces(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the pieces of ``sizes`` values that make up ``values``."""
    if not len(sizes):
        return np.empty(0, np.uint64)
    first = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(int(sizes.max()), 0x9E3779B97F4A7C15, np.uint64))
    return _mixed(np.add.reduceat(values * powers[np.arange(len(values)) - np.repeat(first, sizes)], first))


def _hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` neighbouring words."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    return _mixed(out)


_BLANK = np.array([chr(c).isspace() for c in range(0x3001)] + [False])


def _borders(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and which characters are white space."""
    blank = _BLANK[np.minimum(codes, len(_BLANK) - 1)]
    edges = np.flatnonzero(np.diff(np.r_[True, blank, True]))
    return edges[::2], edges[1::2], blank


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _word_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word in lower case, and the numbers of words that begin a line."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(x if len(x.lower()) > 1 else x.lower() for x in text)
    codes = _codes(lower)
    starts, ends, blank = _borders(codes)
    line = np.searchsorted(np.flatnonzero(codes == 10), starts)
    return _hash_pieces(codes[~blank].astype(np.uint64), ends - starts), np.flatnonzero(np.diff(line, prepend=-1))


def _names(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The name of every run of ``PASSAGE`` words, and the place of the word group that gives it."""
    groups = _hash_runs(words, GROUP)
    if len(words) < PASSAGE:
        return groups[:0], np.empty(0, np.int64)
    at = np.lib.stride_tricks.sliding_window_view(groups, PASSAGE - GROUP + 1).argmin(axis=1)
    at = at + np.arange(len(at))
    return groups[at], at


def _units(words: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The units with a name in ``shared``: digest, first word and number of runs of each, and the hashes of all their runs.

    A unit that overlaps an equal one before it gets a digest of its own, which also tells how far apart they are.
    """
    names, group = _names(words)
    begins = np.flatnonzero(np.diff(group, prepend=-1))
    sizes = np.diff(begins, append=len(group))
    wanted = np.isin(names[begins].view(np.int64), shared)
    runs = _hash_runs(words, PASSAGE)[np.repeat(wanted, sizes)]
    at, sizes = begins[wanted], sizes[wanted]
    digests = _hash_pieces(runs, sizes)
    _, first, same = np.unique(digests, return_index=True, return_inverse=True)
    apart = at - at[first][same]
    return np.where(apart < PASSAGE, _mixed(digests + apart.astype(np.uint64)), digests), at, sizes, runs


def _table(owners: dict[str, pd.Series], lists: dict[str, list[np.ndarray]]) -> pd.DataFrame:
    """One row for each entry of ``lists``, with the columns of the row of ``owners`` that it belongs to."""
    sizes = [len(x) for x in next(iter(lists.values()))]
    columns = {c: np.repeat(x.to_numpy(), sizes) for c, x in owners.items()}
    return pd.DataFrame(columns | {c: np.concatenate([np.empty(0, np.int64), *(x.astype(np.int64) for x in v)]) for c, v in lists.items()})


def repeated_runs(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """Words that occur earlier in the corpus: doc_id, version, at (number of the first word), n (words) and first_doc_id.

    Units are all runs of ``PASSAGE`` words, also across lines, and whole lines of at least ``min_words`` words,
    compared in lower case with white space runs as one space. The occurrence with the smallest doc_id, then text
    version and place, stays, and so do those that overlap it. Exact copies of a row count as one.
    """
    def names(batches):
        for batch in batches:
            found = []
            for text in batch["text"]:
                name, at = _names(_word_hashes(text)[0])
                found.append(np.unique(name[np.flatnonzero(np.diff(at, prepend=-1))], return_counts=True))
            yield _table({"key": batch["key"]}, {"name": [x for x, _ in found], "n": [n for _, n in found]})

    def units(batches):
        for batch in batches:
            digests, places, lengths, counts, hashes = [], [], [], [], [np.empty(0, np.uint64)]
            rows = batch.to_pandas()
            for text, shared in zip(rows["text"], rows["names"]):
                words, first = _word_hashes(text)
                sizes = np.diff(first, append=len(words))
                lines = (sizes >= min_words) & (sizes < PASSAGE)
                digest, at, n, runs = _units(words, () if shared is None else shared)
                digests.append(np.r_[_hash_pieces(words, sizes)[lines], digest])
                places.append(np.r_[first[lines], at])
                lengths.append(np.r_[sizes[lines], n + PASSAGE - 1])
                counts.append(np.r_[np.zeros(lines.sum(), np.int64), n])
                hashes.append(runs)
            table = _table({c: rows[c] for c in ("doc_id", "version")}, {"digest": digests, "at": places, "n": lengths})
            ends = np.cumsum(np.concatenate([[0], *counts])).astype(np.int32)
            runs = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(hashes).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(table[c].to_numpy(np.int64)) for c in ("digest", "doc_id", "version", "at", "n")), runs],
                ["digest", "doc_id", "version", "at", "n", "runs"])
    texts = _texts(docs).where("doc_id is not null").withColumn("key", F.xxhash64("doc_id", "version"))
    named = staged(texts.select("key", "text").mapInPandas(names, "name long, key long, n int"), "passage-names")
    often = named.groupBy("name").agg(F.sum("n").alias("total")).where("total > 1").select("name")
    shared = named.join(often, "name").groupBy("key").agg(F.collect_set("name").alias("names"))
    found = staged(texts.join(shared, "key", "left").select("doc_id", "version", "text", "names").mapInArrow(
        units, "digest long, doc_id long, version long, at long, n long, runs array<long>"), "passages")
    place = F.struct("doc_id", "version", "at")
    firsts = staged(found.groupBy("digest", "n").agg(F.min(place).alias("first"), F.count("*").alias("times"),
                                                     F.any_value("runs").alias("runs")), "first-passages")
    again = found.drop("runs").join(firsts.where("times > 1").select("digest", "n", "first"), ["digest", "n"]).where(place != F.col("first"))
    single = firsts.select("first.*", F.posexplode("runs").alias("i", "run")).select(
        "doc_id", "version", (F.col("at") + F.col("i")).alias("at"), "run")
    earliest = single.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    overlaps = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("version") == F.col("first.version")) & (
        F.col("at") < F.col("first.at") + PASSAGE)
    inside = single.join(earliest, "run").where(~overlaps).withColumn("n", F.lit(PASSAGE).cast("long"))
    columns = ["doc_id", "version", "at", "n", F.col("first.doc_id").alias("first_doc_id")]
    return again.select(*columns).unionByName(inside.select(*columns))


def _spans(text: str, at: np.ndarray, n: np.ndarray, firsts: np.ndarray) -> list[tuple[int, int, int]]:
    """Character ranges of the given runs of words, without overlaps, each with the first document that holds it.

    A range takes the white space after it along, or the one before it when it ends a line that it did not begin.
    """
    order = np.lexsort((firsts, at))
    at, ends, firsts = at[order], (at + n)[order], firsts[order]
    before = np.r_[0, np.maximum.accumulate(ends)[:-1]]
    new = ends > before
    alone = (at >= before)[new]
    at, ends, firsts = np.maximum(at, before)[new], ends[new], firsts[new]
    apart = np.r_[True, at[1:] != ends[:-1]]
    changes = alone | np.r_[True, firsts[1:] != firsts[:-1]]
    word_starts, word_ends, _ = _borders(_codes(text))
    out = []
    runs = np.flatnonzero(apart)
    for a, b in zip(runs, [*runs[1:], len(at)]):
        low, high = at[a], ends[b - 1]
        previous = int(word_ends[low - 1]) if low else 0
        following = int(word_starts[high]) if high < len(word_starts) else len(text)
        line = text.rfind("\n", previous, int(word_starts[low])) + 1
        stop = text.find("\n", int(word_ends[high - 1]), following)
        opens, closes = not low or line > 0, stop >= 0 or high == len(word_starts)
        start = line if opens else previous if closes else int(word_starts[low])
        end = following if not closes else len(text) if stop < 0 else stop + int(opens)
        pieces = a + np.flatnonzero(changes[a:b])
        edges = [start, *word_starts[at[pieces[1:]]].tolist(), end]
        out += zip(edges, edges[1:], firsts[pieces].tolist())
    return out


def cut_repeated_paragraphs(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """doc_id, text without repeated lines and passages, and removed: the ranges (starts, ends, firsts) cut from the original.

    ``ends`` is the first character after a range, ``firsts`` the document that holds it first. Documents with a
    null id are left whole.
    """
    runs = repeated_runs(docs, min_words).groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("at", "n", "first_doc_id")).alias("runs"))
    joined = _texts(docs).join(runs, ["doc_id", "version"], "left")

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text, at, n, firsts in zip(*(batch[c] for c in ("doc_id", "text", "at", "n", "firsts"))):
                spans = [] if at is None else _spans(text, at, n, firsts)
                edges = [0, *(x for span in spans for x in span[:2]), len(text)]
                kept = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id, kept, *([span[i] for span in spans] for i in range(3))))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "starts", "ends", "firsts"])
    arrays = joined.select(F.col("doc_id").cast("string"), "text", F.col("runs.at").alias("at"), F.col("runs.n").alias("n"),
                           F.col("runs.first_doc_id").alias("firsts"))
    out = arrays.mapInPandas(cut, "doc_id string, text string, starts array<long>, ends array<long>, firsts array<long>")
    return out.select(F.col("doc_id").cast("long"), "text", F.arrays_zip("starts", "ends", "firsts").alias("removed"))


def paragraph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines and passages that an earlier document or place already holds."""
    return cut_repeated_paragraphs(read_corpus(spark, data_dir, "documents"))

"""Token files: ids packed word-aligned into 64-bit words (Simple-8b) with block and document indexes.

A file holds blocks of packed words and a footer. The top four bits of a word select how many ids
it holds and their width; selector 15 points into the block's list of ids too wide to pack.
"""

from __future__ import annotations

import io
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamfit.llm.common import file_store, read_corpus, staged
from streamfit.session import new_run_dir

#: Ids per word and bits per id, by selector.
PACKINGS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12),
            (4, 15), (3, 20), (2, 30), (1, 60))
ESCAPE = 15
BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 26
SLICE_CHARS = 1 << 18
KNOWN_PIECES = 200_000


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and escaped ids of a block of unsigned 64-bit ``ids``; each word takes as many as fit."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    choice = np.full(n, ESCAPE, np.uint8)
    for selector in reversed(range(len(PACKINGS))):
        count, bits = PACKINGS[selector]
        if count <= n:
            wide = np.concatenate([[0], np.cumsum(ids >> np.uint64(bits) != 0)])
            choice[:n - count + 1][wide[count:] == wide[:n - count + 1]] = selector
    step = np.array([c for c, _ in PACKINGS] + [0, 1])[choice].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts, np.int64)
    used = choice[starts]
    words = used.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in enumerate(PACKINGS):
        here = np.flatnonzero(used == selector)
        for k in range(count if len(here) else 0):
            words[here] |= ids[starts[here] + k] << np.uint64(k * bits)
    escaped = np.flatnonzero(used == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, ids[starts[escaped]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids that :func:`pack` packed."""
    used = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(np.array([c for c, _ in PACKINGS] + [0, 1])[used])
    ids = np.empty(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector, (count, bits) in enumerate(PACKINGS):
        here = np.flatnonzero(used == selector)
        for k in range(count if len(here) else 0):
            ids[ends[here] - count + k] = (words[here] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    here = np.flatnonzero(used == ESCAPE)
    ids[ends[here] - 1] = escapes[(words[here] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return ids


class TokenFileWriter:
    """Writes documents' ids to one file, block by block."""

    def __init__(self, out):
        self.out, self.at, self.ids = out, 0, 0
        self.pending, self.waiting = [], 0
        self.blocks, self.docs = [], []

    def add(self, doc_id: int | None, pieces: Iterable[np.ndarray]) -> None:
        before = self.ids
        for ids in pieces:
            self.pending.append(ids)
            self.waiting += len(ids)
            self.ids += len(ids)
            if self.waiting >= BLOCK_IDS:
                self._flush(False)
        self.docs.append((doc_id is not None, doc_id or 0, self.ids - before))

    def _flush(self, last: bool) -> None:
        ids = np.concatenate(self.pending) if self.pending else np.empty(0, np.uint64)
        stop = len(ids) if last else len(ids) // BLOCK_IDS * BLOCK_IDS
        for start in range(0, stop, BLOCK_IDS):
            words, escapes = pack(ids[start:min(stop, start + BLOCK_IDS)])
            self.blocks.append((self.at, len(words), len(escapes)))
            self.out.write(words.astype("<u8").tobytes() + escapes.astype("<u8").tobytes())
            self.at += 8 * (len(words) + len(escapes))
        self.pending, self.waiting = [ids[stop:]], len(ids) - stop

    def close(self) -> None:
        self._flush(True)
        footer = io.BytesIO()
        np.savez(footer, blocks=np.array(self.blocks, "<i8").reshape(-1, 3), docs=np.array(self.docs, "<i8").reshape(-1, 3))
        self.out.write(footer.getvalue() + len(footer.getvalue()).to_bytes(8, "little"))
        self.out.close()


def read_token_file(source):
    """Yield (doc_id, pieces) in file order; ``pieces`` iterates over the document's ids block by block.

    Every document's pieces must be used up before the next document is taken.
    """
    size = source.size()
    source.seek(size - 8)
    length = int.from_bytes(source.read(8), "little")
    source.seek(size - 8 - length)
    footer = np.load(io.BytesIO(source.read(length)))

    def decoded():
        for at, words, escapes in footer["blocks"].tolist():
            source.seek(at)
            data = np.frombuffer(source.read(8 * (words + escapes)), "<u8")
            yield unpack(data[:words], data[words:])
    blocks, rest = decoded(), np.empty(0, np.uint64)

    def pieces(count):
        nonlocal rest
        while count:
            if not len(rest):
                rest = next(blocks)
            piece, rest = rest[:count], rest[count:]
            count -= len(piece)
            yield piece
    for known, doc_id, count in footer["docs"].tolist():
        yield (doc_id if known else None), pieces(count)


class TextEncoder:
    """Encodes texts piece by piece and remembers the ids of frequent pieces.

    Texts are cut before each space that stands between two other characters. Vocabularies that split texts into words,
    each with the space before it, never join across such a place, so the ids equal those of the whole text.
    """

    CUT = re.compile(r"(?<=\S)(?= \S)")

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already run side by side
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> Iterator[np.ndarray]:
        """The ids of ``text`` in arrays of bounded size, unless it has very long words."""
        start = 0
        while start < len(text):
            cut = self.CUT.search(text, start + SLICE_CHARS)
            stop = cut.start() if cut else len(text)
            pieces = self.CUT.split(text[start:stop])
            if len(self.known) > KNOWN_PIECES:
                self.known.clear()
            new = list(set(pieces).difference(self.known))
            for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self.known[piece] = np.array(found.ids, "<u4").tobytes()
            yield np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4")
            start = stop


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this process; its vocabulary is built once, not for every task."""
    return TextEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 2) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into files below ``folder`` in ascending doc_id order.

    Null text is empty; null ids come first. Returns the manifest: file, part, seq, ids, and start,
    the number of ids in all files before it. Files of failed task attempts are not in it.
    """
    end = np.array([end_id], "<u4")

    def write(batches):
        encoder = text_encoder(tokenizer_json)
        store, root = file_store(folder)
        store.create_dir(root, recursive=True)
        writer, name, seq = None, "", 0
        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if writer is None:
                    name = f"{uuid.uuid4().hex}.s8b"
                    writer = TokenFileWriter(store.open_output_stream(f"{root}/{name}"))
                writer.add(None if pd.isna(doc_id) else int(doc_id), chain(encoder.ids(text), [end]))
                if writer.ids >= FILE_IDS:
                    writer.close()
                    yield pd.DataFrame({"file": [name], "part": [part], "seq": [seq], "ids": [writer.ids]})
                    writer, seq = None, seq + 1
        if writer is not None:
            writer.close()
            yield pd.DataFrame({"file": [name], "part": [part], "seq": [seq], "ids": [writer.ids]})
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = (rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .select(F.col("doc_id").cast("string"), "text", F.spark_partition_id().alias("part")))
    manifest = staged(ordered.mapInPandas(write, "file string, part int, seq int, ids long"), "token-manifest")
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_index(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens and ids_crc32, all taken from decoded ids."""
    def read(batches):
        store, root = file_store(folder)
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"]):
                rows = []
                with store.open_input_file(f"{root}/{name}") as source:
                    for doc_id, pieces in read_token_file(source):
                        count = crc = 0
                        for piece in pieces:
                            count, crc = count + len(piece), zlib.crc32(piece.astype("<u4").tobytes(), crc)
                        rows.append((doc_id, start, count, crc))
                        start += count
                frame = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield frame.astype({"doc_id": "Int64"})
    files = manifest.select("file", "start").repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4, "file")
    return files.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write token files of ``docs`` in the shared folder and return the index read back from them."""
    folder = new_run_dir(docs.sparkSession, "tokens")
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = f.read()
    return read_token_index(write_token_files(docs, folder, vocabulary), folder)


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of every document with the byte-level vocabulary below ``TOKENIZER_DIR``."""
    return tokenize_documents(read_corpus(spark, data_dir, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

"""Mixing sources to target weights by balanced sampling with the cube method.

Every document of a source should be taken equally often, target / source size times. The whole part is
taken outright; the fraction is an inclusion probability. Probabilities move inside the null space of the
constraints, so each source's words and documents stay balanced until only a few are left to round.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfit.llm.common import read_corpus, staged

BLOCK_DOCS = 4096
WEIGHTS = (3.0, 1.0, 2.0)


def _step(chance: list[float], move: list[float], rng: random.Random) -> list[float]:
    """Move along ``move`` until a probability reaches 0 or 1; both ways are fair in expectation."""
    up = min((1 - c) / m if m > 0 else -c / m for c, m in zip(chance, move) if m)
    down = min(c / m if m > 0 else (c - 1) / m for c, m in zip(chance, move) if m)
    by = up if rng.random() * (up + down) < down else -down
    moved = [c + by * m for c, m in zip(chance, move)]
    return [0.0 if c < 1e-9 else 1.0 if c > 1 - 1e-9 else c for c in moved]


def flight(sizes: list[int], chances: list[float], seed: str, landing: bool) -> list[float]:
    """Round ``chances`` to 0 or 1, keeping their sum and the sum weighted by ``sizes``.

    At most two stay fractional; with ``landing`` these are settled too, keeping the weighted sum as near
    as they allow.
    """
    rng, out, active = random.Random(seed), list(chances), []
    for i in range(len(sizes)):
        if 0 < out[i] < 1:
            active.append(i)
        if len(active) == 3:
            a, b, c = (sizes[k] for k in active)
            move = [b - c, c - a, a - b] if not a == b == c else [1, -1, 0]
            scale = max(map(abs, move))
            for k, v in zip(active, _step([out[k] for k in active], [m / scale for m in move], rng)):
                out[k] = v
            active = [k for k in active if 0 < out[k] < 1]
    if landing and active:
        wanted = sum(out[k] * sizes[k] for k in active)
        picks = [[p >> j & 1 for j in range(len(active))] for p in range(1 << len(active))]
        best = min(picks, key=lambda p: abs(sum(x * sizes[k] for x, k in zip(p, active)) - wanted))
        for k, x in zip(active, best):
            out[k] = float(x)
    return out


def _block_flight(seed: int, landing: bool):
    """The flight of one block of documents, largest first, as a function of its rows."""
    def fly(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "tie", "doc_id"], ascending=[False, True, True])
        chances = flight(group["size"].tolist(), group["chance"].tolist(), f"{seed}-{group['tie'].iloc[0]}", landing)
        return group.assign(chance=chances)[["source", "doc_id", "tie", "size", "chance", "n"]]
    return fly


def source_targets(docs: DataFrame, share: float, most: float, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Per source: source_size, n_docs and target. ``docs`` has source and size.

    Sources in code point order, null last, weigh ``weights``, repeating. Together they get ``share`` of all
    words; no target passes ``most`` times its source, and the excess goes to the others by weight.
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    table = staged(sources.withColumn("weight", weight).withColumn("top", most * F.col("source_size")), "mix-sources")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = F.col("top") <= level * F.col("weight")
        capped, open_weight = table.agg(F.sum(F.when(full, F.col("top")).otherwise(0.0)),
                                        F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        higher = (share * total - (capped or 0.0)) / open_weight if open_weight else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return table.select("source", "source_size", "n_docs", F.least("top", level * F.col("weight")).alias("target"))


def mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """Add size, source_size, target and copies (how often the mix takes the row) to ``docs``.

    A document's size is its number of words split at ASCII white space; null text has none. Equal runs give equal
    copies. Rows need not have distinct doc_ids; ties are broken by a hash of the text.
    Exactly repeated rows are taken together and count with all their words.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    sized = docs.select(row, F.col("source").alias("source"), F.col("doc_id").alias("doc_id"),
                        F.xxhash64("text").alias("tie"),
                        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
    slim = staged(sized.select("source", "doc_id", "tie", "size"), "mix-sizes")
    targets = source_targets(slim, share, most)
    same = slim["source"].eqNullSafe(targets["source"])
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (slim.join(F.broadcast(targets) if targets.count() <= 100_000 else targets, same)
            .drop(targets["source"]).withColumn("expected", expected)
            .withColumn("whole", F.floor("expected")).withColumn("chance", F.col("expected") - F.col("whole")))
    left = rows.groupBy("source", "doc_id", "tie").agg(
        F.sum("size").alias("size"), F.max("chance").alias("chance"), F.max("n_docs").alias("n"))
    schema = "source string, doc_id long, tie long, size long, chance double, n long"
    settled = None
    while True:
        blocks = F.ceil(F.col("n") / BLOCK_DOCS)
        most_blocks = left.agg(F.max(blocks)).first()[0] or 0
        last = most_blocks <= 1
        block = F.pmod(F.xxhash64("doc_id", "tie", F.lit(seed)), blocks)
        moved = staged(left.withColumn("block", block).groupBy("source", "block").applyInPandas(_block_flight(seed, last), schema), "mix-flight")
        done = moved.where("chance in (0, 1)")
        settled = done if settled is None else settled.union(done)
        if last:
            break
        left = moved.where("chance > 0 and chance < 1")
        counts = left.groupBy("source").agg(F.count("*").alias("n")).withColumnRenamed("source", "s")
        left = left.drop("n").join(F.broadcast(counts), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    picks = settled.select(F.col("doc_id").alias("d"), F.col("tie").alias("t"), F.col("source").alias("s"), "chance")
    shares = targets.select(F.col("source").alias("s2"), "source_size", "target",
                            F.floor(expected).alias("whole"))
    small = F.broadcast(shares) if shares.count() <= 100_000 else shares
    return (sized.join(picks, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("tie") == F.col("t"))
                       & F.col("source").eqNullSafe(F.col("s")))
            .join(small, F.col("source").eqNullSafe(F.col("s2")))
            .select("row", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them."""
    return mix(docs).select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    mixed = mix(read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

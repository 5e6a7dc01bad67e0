"""Merkle manifest of a dataset: one root hash that vouches for every row, and proofs that single rows belong to it.

Rows are leaves. Within a group (such as a source) every ``FAN_OUT`` neighbouring nodes become one node, level by level,
until one is left; the groups' last nodes are joined the same way into the root. All nodes are stored as rows that
name their parent and hold their siblings' hashes. A recursive query climbs from the leaves along these links, folds
the hash of each row as found today with its siblings, and so arrives at the root only if the row is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfit.llm.common import staged

FAN_OUT = 16
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
CLIMB = """
WITH RECURSIVE climb (run, node, folded, path) AS (
    SELECT run, node, folded, '' FROM {starts}
    UNION ALL
    SELECT run, parent, transform(folded, h -> sha2(concat(before, h, after), 256)), concat(path, before, after)
    FROM climb JOIN {nodes} AS nodes ON climb.node = nodes.child)
SELECT run, folded, path FROM climb WHERE node = {top}
"""


def row_hash(*columns: Column | str) -> Column:
    """Hexadecimal SHA-256 of the values of a row.

    Each value is preceded by its length in bytes and a colon, so no value can pass for parts of two; null is ``-``.
    """
    parts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-"))
                             for p in parts]).cast("binary"), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``number``, the place of each row by ``order`` from 0 (nulls first).

    Ranges of rows are sorted in tasks of their own; only their sizes are added up in one place.
    """
    placed = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "merkle-order")
    sizes = placed.groupBy(F.shiftright("at", 33).alias("part")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.col("at") - F.shiftleft("part", 33)
    return (placed.withColumn("part", F.shiftright("at", 33)).join(F.broadcast(before), "part")
            .withColumn("number", F.col("before") + inside).drop("at", "part", "before"))


def _joined(level: DataFrame, height: int) -> tuple[DataFrame, DataFrame]:
    """The next level of all trees that still have several nodes, and the links from this level to it.

    A level has tree, place, node, hash and total, the number of nodes of its tree.
    """
    run = F.floor(F.col("place") / FAN_OUT).alias("run")
    families = staged(level.where("total > 1").groupBy("tree", run, "total").agg(
        F.sort_array(F.collect_list(F.struct("place", "node", "hash"))).alias("members")), "merkle-level")
    name = F.concat_ws(".", F.lit(height), "tree", "run")
    above = families.select("tree", F.col("run").alias("place"), name.alias("node"),
                            F.sha2(F.array_join("members.hash", "").cast("binary"), 256).alias("hash"),
                            F.ceil(F.col("total") / FAN_OUT).alias("total"))
    hashes = F.col("members.hash")
    links = families.select(name.alias("parent"), hashes.alias("hashes"), F.posexplode("members").alias("i", "member")).select(
        F.col("member.node").alias("child"), "parent",
        F.array_join(F.slice("hashes", 1, F.col("i")), "").alias("before"),
        F.array_join(F.slice("hashes", F.col("i") + 2, FAN_OUT), "").alias("after"))
    return above, links


def _raised(level: DataFrame, most: int, height: int) -> tuple[DataFrame, list[DataFrame], int]:
    """The last node of every tree of ``level``, all links below them, and the height reached."""
    tops, links = level.where("total = 1"), []
    while most > 1:
        height += 1
        level, found = _joined(level, height)
        tops, most = tops.union(level.where("total = 1")), -(-most // FAN_OUT)
        links.append(found)
    return tops, links, height


def verify(rows: DataFrame, group: str = "source") -> DataFrame:
    """Build the manifest of ``rows`` and check every row against it.

    ``rows`` has doc_id, ``group``, leaf (the recorded hash) and found (the hash of the row as it is now). Leaves stand in
    ascending doc_id order within their group, groups in ascending order; nulls come first and ties go by hash. Returns
    per row: doc_id, leaf, subroot (of its group), root, proof_sha256 (of its siblings' hashes on the way up),
    folded_root and verified. An empty table gives no row; a group of one row has its leaf as subroot.
    """
    spark = rows.sparkSession
    leaves = numbered(rows.select(F.col(group).alias("group"), "doc_id", "leaf", "found"), "group", "doc_id", "leaf", "found")
    groups = numbered(leaves.groupBy("group").agg(F.min("number").alias("start"), F.count("*").alias("n")), "start")
    groups = staged(groups.withColumnRenamed("number", "tree"), "merkle-groups")
    n_groups, most = groups.agg(F.count("*"), F.max("n")).first()
    inside = leaves.join(groups.withColumnRenamed("group", "g"), F.col("group").eqNullSafe(F.col("g"))).withColumn(
        "place", F.col("number") - F.col("start"))
    runs = staged(inside.groupBy("tree", "n", F.floor(F.col("place") / FAN_OUT).alias("place")).agg(
        F.sort_array(F.collect_list(F.struct("place", "doc_id", "leaf", "found"))).alias("leaves")), "merkle-runs")

    hashes, alone = F.col("leaves.leaf"), F.col("n") == 1
    runs = runs.withColumn("node", F.concat_ws(".", F.lit(0), "tree", "place"))
    level = runs.select("tree", "place", "node", F.when(alone, hashes[0]).otherwise(
        F.sha2(F.array_join(hashes, "").cast("binary"), 256)).alias("hash"), F.ceil(F.col("n") / FAN_OUT).alias("total"))
    tops, links, height = _raised(level, -(-(most or 0) // FAN_OUT), 0)
    tops = staged(tops.select("tree", "node", "hash"), "merkle-subroots")
    root, more, _ = _raised(tops.select(F.lit(-1).alias("tree"), F.col("tree").alias("place"), "node", "hash",
                                        F.lit(n_groups).alias("total")), n_groups, height)
    last = root.select("node", "hash").first() or (None, None)

    found = F.transform("leaves", lambda leaf, i: F.when(alone, leaf["found"]).otherwise(F.sha2(F.concat(
        F.array_join(F.slice(hashes, 1, i), ""), leaf["found"], F.array_join(F.slice(hashes, i + 2, FAN_OUT), "")
    ).cast("binary"), 256)))
    starts = runs.select(F.col("node").alias("run"), "node", found.alias("folded"))
    nodes = starts.sparkSession.createDataFrame([], "child string, parent string, before string, after string")
    for link in links + more:
        nodes = nodes.union(link)
    climbed = _climb(spark, starts, staged(nodes, "merkle-nodes"), last[0])
    proofs = (runs.join(climbed, runs["node"] == climbed["run"]).join(tops.select("tree", F.col("hash").alias("subroot")), "tree")
              .select("subroot", "path", "folded", hashes.alias("hashes"), F.posexplode("leaves").alias("i", "row")))
    siblings = F.concat(F.array_join(F.slice("hashes", 1, F.col("i")), ""),
                        F.array_join(F.slice("hashes", F.col("i") + 2, FAN_OUT), ""), "path")
    folded = F.col("folded")[F.col("i")]
    return proofs.select("row.doc_id", "row.leaf", "subroot", F.lit(last[1]).alias("root"),
                         F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), folded.alias("folded_root"),
                         (folded == F.lit(last[1])).alias("verified"))


def _climb(spark: SparkSession, starts: DataFrame, nodes: DataFrame, top: str | None) -> DataFrame:
    """Ascend from ``starts`` to the node ``top``: run, folded (one hash for each leaf of the run) and path.

    The leaves of a run share all siblings above it, so they ascend as one row. Spark's limit on the rows of a recursive
    query is lifted while this one runs; the height of the tree bounds it.
    """
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return staged(spark.sql(CLIMB, starts=starts, nodes=nodes, top=top or ""), "merkle-climb")
    finally:
        spark.conf.set(ROW_LIMIT, limit)

"""Merkle manifests against a plain construction on rows made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from streamfit.llm.merkle import ROW_LIMIT, row_hash, verify

COLUMNS = "doc_id, leaf, subroot, root, proof_sha256, folded_root, verified"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(hashes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The top of the tree over ``hashes`` and, for each, its siblings left and right on every level."""
    paths, level, below = [[] for _ in hashes], hashes, [[i] for i in range(len(hashes))]
    while len(level) > 1:
        runs = [range(s, min(len(level), s + 16)) for s in range(0, len(level), 16)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(([level[i] for i in run if i < k], [level[i] for i in run if i > k]))
        level, below = [sha(*(level[i] for i in run)) for run in runs], [[x for i in run for x in below[i]] for run in runs]
    return level[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    first = lambda value: (value is not None, value if value is not None else 0)
    ordered = [sorted(groups[g], key=lambda r: (first(r[0]), *r[2:])) for g in
               sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    trees = [tree([r[2] for r in group]) for group in ordered]
    root, above = tree([top for top, _ in trees])
    out = []
    for group, (top, paths), rest in zip(ordered, trees, above):
        for (doc_id, _, leaf, found), path in zip(group, paths):
            folded = found
            for left, right in path + rest:
                folded = sha(*left, folded, *right)
            proof = sha(*(h for left, right in path + rest for h in left + right))
            out.append((doc_id, leaf, top, root, proof, folded, folded == root))
    return out


def check(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, source string, leaf string, found string").repartition(3)
    got = [tuple(r) for r in verify(frame).selectExpr(*COLUMNS.split(", ")).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)
    return got


def test_proofs_of_groups_of_all_sizes(spark):
    rows = []
    for source, n in ((None, 1), ("", 16), ("a", 17), ("Z", 2), ("é", 290), *((f"s{i}", 1) for i in range(14))):
        rows += [(1000 * len(rows) - i, source, sha(str(source), str(i)), sha(str(source), str(i), "x" * (i % 7 == 3)))
                 for i in range(n)]
    limit = spark.conf.get(ROW_LIMIT)
    got = check(spark, rows)
    assert {r[-1] for r in got} == {True, False}
    assert spark.conf.get(ROW_LIMIT) == limit


def test_repeated_rows_null_ids_and_small_tables(spark):
    twice = (5, "a", sha("5"), sha("5"))
    check(spark, [twice, twice, (None, "a", sha("n"), sha("n")), (None, "a", sha("m"), sha("other"))])
    check(spark, [(1, "only", sha("1"), sha("1"))])
    assert verify(spark.createDataFrame([], "doc_id long, source string, leaf string, found string")).count() == 0


def test_row_hash_tells_values_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), ("1:a", None), (None, "a"), ("", None), (None, ""), ("é" * 100_000, "-")]
    frame = spark.createDataFrame(rows, "a string, b string")
    value = lambda v: "-" if v is None else f"{len(v.encode())}:{v}"
    got = [r.h for r in frame.select(row_hash("a", F.col("b")).alias("h")).collect()]
    assert got == [sha(value(a), value(b)) for a, b in rows] and len(set(got)) == len(rows)

"""Fixed vocabularies: exact, case-sensitive name-to-code lookups and their inverse.

A vocabulary is a small ``(code INT, name STRING)`` table, such as the 39 offense classes or the
10 districts. Its size is checked, then it is turned into a literal map, so a lookup is one
``try_element_at`` inside generated code: no join, no shuffle, nothing to broadcast per task.
Names must match exactly: case, inner and edge spaces all count, and an unknown or NULL name
gives a NULL code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A vocabulary larger than this is refused: it is a parameter table, not data.
MAX_VOCABULARY = 100_000


def load_pairs(vocab: DataFrame | list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The ``(code, name)`` pairs of a vocabulary table, after checking its size; pairs loaded before stay as they are."""
    if isinstance(vocab, list):
        return vocab
    rows = vocab.select("code", "name").limit(MAX_VOCABULARY + 1).collect()
    if len(rows) > MAX_VOCABULARY:
        raise ValueError(f"vocabulary has more than {MAX_VOCABULARY} entries")
    return [(int(r["code"]), r["name"]) for r in rows if r["code"] is not None and r["name"] is not None]


def name_to_code(pairs: Sequence[tuple[int, str]]) -> Column:
    """Literal map from name to code; a name listed twice keeps its smallest code."""
    best: dict[str, int] = {}
    for code, name in pairs:
        best[name] = min(code, best.get(name, code))
    if not best:
        return F.create_map().cast("map<string,int>")
    return F.create_map(*[x for n, c in sorted(best.items()) for x in (F.lit(n), F.lit(c))])


def code_to_name(pairs: Sequence[tuple[int, str]]) -> Column:
    """Literal map from code to name; a code listed twice keeps its smallest name."""
    best: dict[int, str] = {}
    for code, name in pairs:
        best[code] = min(name, best.get(code, name))
    if not best:
        return F.create_map().cast("map<int,string>")
    return F.create_map(*[x for c, n in sorted(best.items()) for x in (F.lit(c), F.lit(n))])


def lookup(mapping: Column, key: Column) -> Column:
    """``mapping[key]``, NULL for a NULL or missing key."""
    return F.when(key.isNotNull(), F.try_element_at(mapping, key))


def encode(df: DataFrame, name_col: str, vocab: DataFrame | list[tuple[int, str]], code_col: str) -> DataFrame:
    """Add ``code_col``: the code whose name equals ``name_col`` exactly, else NULL."""
    mapping = name_to_code(load_pairs(vocab))
    return df.withColumn(code_col, lookup(mapping, F.col(name_col)).cast("int"))


def decode(df: DataFrame, code_col: str, vocab: DataFrame, name_col: str) -> DataFrame:
    """Add ``name_col``: the vocabulary name of code ``code_col``, NULL for a code outside it."""
    mapping = code_to_name(load_pairs(vocab))
    return df.withColumn(name_col, lookup(mapping, F.col(code_col).cast("int")))

"""Toxicity scores from a learned lexicon that also catches misspelled terms.

A trie of the lexicon is intersected with a Levenshtein automaton: a token is read once, letter by letter,
through states that hold the reachable trie nodes and their edits. A window around each hit tells quotation
from abuse. A small logistic model turns the counts into a score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfit.llm.common import read_corpus

EDGES = ".,;:!?()[]{}*%&$#\"'“”„«»‘’…-_"
QUOTES = frozenset("\"“”„«»")
CACHE_TOKENS = 500_000


class FuzzyLexicon:
    """Terms and stems (ending in ``*``) matched with at most one edit when they have five letters or more.

    ``match`` returns 0 for no match, 1 for a match with an edit and 2 for an exact one.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, tuple[bool, int]] = {}
        for term in terms:
            stem, word, node = term.endswith("*"), term.rstrip("*"), 0
            for letter in word:
                if letter not in self.children[node]:
                    self.children.append({})
                    self.children[node][letter] = len(self.children) - 1
                node = self.children[node][letter]
            self.ends[node] = (stem or self.ends.get(node, (False, 0))[0], int(len(word) >= 5))
        self.start = self._close({0: 0})
        self.moves: dict[tuple[frozenset, str], frozenset] = {}
        self.known: dict[str, int] = {}

    def _close(self, nodes: dict[int, int]) -> frozenset:
        """Add the nodes reached by leaving out a letter of a term."""
        for node, edits in list(nodes.items()):
            if edits == 0:
                for child in self.children[node].values():
                    nodes.setdefault(child, 1)
        return frozenset(nodes.items())

    def _move(self, state: frozenset, letter: str) -> frozenset:
        nodes: dict[int, int] = {}
        for node, edits in state:
            if letter in self.children[node]:
                child = self.children[node][letter]
                nodes[child] = min(edits, nodes.get(child, 2))
            if edits == 0:
                for other in (node, *self.children[node].values()):
                    nodes.setdefault(other, 1)
        return self._close(nodes)

    def match(self, token: str) -> int:
        found = self.known.get(token)
        if found is None:
            found, state = 0, self.start
            for at, letter in enumerate(token, 1):
                following = self.moves.get((state, letter))
                if following is None:
                    following = self.moves[state, letter] = self._move(state, letter)
                state = following
                if not state:
                    break
                for node, edits in state:
                    stem, allowed = self.ends.get(node, (False, -1))
                    if edits <= allowed and (at == len(token) or stem and edits == 0):
                        found = max(found, 2 - edits)
            if len(self.known) >= CACHE_TOKENS:
                self.known.clear()
            self.known[token] = found
        return found


def hit_counts(text: str | None, lexicon: FuzzyLexicon, window: int = 10) -> tuple[int, int, int, int]:
    """Exact and misspelled hits outside quotations, hits inside them, and the number of tokens.

    A hit is quoted when quotation marks stand on both sides of it within ``window`` tokens.
    """
    tokens = (text or "").lower().split()
    hits = {t: m for t in set(tokens) if (m := lexicon.match(t.strip(EDGES)))}
    exact = fuzzy = quoted = 0
    for at, token in enumerate(tokens if hits else ()):
        if token in hits:
            before = "".join(tokens[max(0, at - window):at]) + token[:1]
            after = token[-1:] + "".join(tokens[at + 1:at + 1 + window])
            if QUOTES & set(before) and QUOTES & set(after):
                quoted += 1
            elif hits[token] == 2:
                exact += 1
            else:
                fuzzy += 1
    return exact, fuzzy, quoted, len(tokens)


def learn_lexicon(labelled: DataFrame, max_terms: int = 2000, min_docs: int = 3, min_ratio: float = 8.0) -> list[str]:
    """Words and stems of five letters or more that mark toxic texts, strongest first.

    ``labelled`` has text and toxic (0/1). A term must be in ``min_docs`` toxic texts and its smoothed share of
    them ``min_ratio`` times its share of the others.
    """
    totals = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = totals[0] or 0, (totals[1] or 0) - (totals[0] or 0)
    if not toxic or not clean:
        return []
    words = labelled.select("toxic", F.explode(F.array_distinct(F.transform(
        F.split(F.lower("text"), r"\s+"), lambda w: F.btrim(w, F.lit(EDGES))))).alias("word"))
    words = words.where(F.char_length("word").between(3, 40))
    stems = F.transform(F.sequence(F.lit(5), F.least(F.lit(8), F.char_length("word") - 1)),
                        lambda n: F.concat(F.substring("word", F.lit(1), n), F.lit("*")))
    terms = words.select("toxic", F.explode(F.concat(F.array("word"), F.when(
        F.char_length("word") > 5, stems).otherwise(F.array().cast("array<string>")))).alias("term"))
    ratio = (F.col("bad") + 0.5) / (toxic + 1) / ((F.col("good") + 0.5) / (clean + 1))
    chosen = (terms.groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
              .where(F.col("bad") >= F.greatest(F.lit(min_docs), F.lit(0.01 * toxic))).where(ratio >= min_ratio)
              .orderBy(F.desc(F.col("bad") * F.log(ratio)), "term").limit(max_terms))
    return [r.term for r in chosen.select("term").collect()]


def _inputs(counts: np.ndarray) -> np.ndarray:
    exact, fuzzy, quoted, tokens = counts.reshape(-1, 4).astype(float).T
    density = 100 * (exact + fuzzy) / np.maximum(tokens, 20)
    return np.stack([np.ones_like(exact), exact > 0, np.log1p(exact), np.log1p(fuzzy), np.log1p(quoted), np.log1p(density)], axis=1)


def fit_weights(counts: np.ndarray, toxic: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic weights by Newton steps with a ridge penalty."""
    x, w = _inputs(counts), np.zeros(6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(6)
        w = w + np.linalg.solve(curve, x.T @ (toxic - p) - ridge * w)
    return w


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of ids that labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_fit_rows: int = 50_000) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from 0.5 on) to ``docs``, learned from ``labels`` (doc_id, toxic).

    The model is fitted on at most ``max_fit_rows`` labelled documents outside the held-out fifth, chosen by a hash
    of the id. Without labels of both kinds every score is 0. Null and empty texts are scored like texts without hits.
    """
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = marks.where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_fit_rows)
    labelled = docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text").checkpoint()
    terms = learn_lexicon(labelled)

    def count(batches):
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            rows = [hit_counts(t, lexicon) for t in batch["text"]]
            yield pd.DataFrame(rows, columns=["a", "b", "c", "d"]).assign(toxic=batch["toxic"])
    weights = None
    if terms:
        sample = labelled.mapInPandas(count, "a long, b long, c long, d long, toxic int").toPandas()
        weights = fit_weights(sample[["a", "b", "c", "d"]].to_numpy(), sample["toxic"].to_numpy())
    lexicons: list[FuzzyLexicon] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if weights is None:
            return pd.Series(np.zeros(len(texts)))
        if not lexicons:
            lexicons.append(FuzzyLexicon(terms))
        counts = np.array([hit_counts(t, lexicons[0]) for t in texts]).reshape(-1, 4)
        return pd.Series(1 / (1 + np.exp(-np.clip(_inputs(counts) @ weights, -30, 30))))
    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document and whether its id is held out from learning."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read_corpus(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")

"""Edit fingerprints: the walk step by step, likeness after edits, and groups of near copies, on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from streamfit.llm import edit_prints
from streamfit.llm.edit_prints import edit_fingerprint, fingerprint, likeness, near_copies, sampled_steps


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(n))


def edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", "yz"]) + text[at + rng.randint(0, 1):]
    return text


def test_fingerprint_follows_the_walk(monkeypatch):
    moves = np.random.default_rng(edit_prints.SEED).random((256, 2 * edit_prints.PERIOD)) < 0.5
    monkeypatch.setattr(edit_prints, "PIECE", 1000)
    for text in ("a", "naïve 日本", words(random.Random(1), 900)):
        written, at = [], 0
        while at < len(text):
            written.append(text[at])
            at += int(moves[ord(text[at]) & 255, (len(written) - 1) % edit_prints.PERIOD])
        length, symbols = fingerprint(text).split(":")
        assert int(length, 16) == len(written)
        assert symbols == "".join(f"{(ord(written[s]) * 0x9E3779B1 >> 13) & 15:x}" for s in sampled_steps(len(written)))


def test_samples_of_a_longer_walk_hold_those_of_a_shorter_one():
    for short, long in ((1, 2), (100, 130), (500, 513), (9000, 70_000)):
        assert set(sampled_steps(long)[sampled_steps(long) < short]) <= set(sampled_steps(short))
        assert len(sampled_steps(long)) == min(long, edit_prints.SAMPLES)


def test_likeness_falls_with_edits():
    rng = random.Random(2)
    texts = [words(rng, 300) for _ in range(60)]
    means = [np.mean([likeness(fingerprint(t), fingerprint(edited(rng, t, n))) for t in texts]) for n in (0, 2, 20, 200)]
    assert means[0] == 1 and means == sorted(means, reverse=True) and means[1] > 0.9
    assert np.mean([likeness(fingerprint(a), fingerprint(b)) for a, b in zip(texts, texts[1:])]) < 0.2
    assert likeness("0:", "0:") == 1 and likeness("0:", fingerprint("a")) == 0 and likeness(None, "0:") is None


def test_near_copies_are_grouped(spark):
    rng, rows = random.Random(3), []
    for group in range(30):
        text = words(rng, rng.randint(150, 400))
        rows += [(10 * group + i, text if i < 2 else edited(rng, text, 1)) for i in range(5)]
    rows += [(1000 + i, t) for i, t in enumerate([None, "", "", "a", "a", "b", words(rng, 50_000)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    prints = docs.select("doc_id", edit_fingerprint("text").alias("fingerprint"))
    got = {r.doc_id: r.copy_of for r in near_copies(prints).collect()}
    assert len(got) == len(rows)
    inside = [got[10 * g + i] == 10 * g for g in range(30) for i in range(5)]
    assert all(inside[i] for i in range(0, 150, 5)) and all(inside[i] for i in range(1, 150, 5)) and np.mean(inside) > 0.9
    assert all(copy // 10 == doc_id // 10 for doc_id, copy in got.items() if doc_id < 1000)
    assert [got[1000 + i] for i in range(7)] == [1000, 1000, 1000, 1003, 1003, 1005, 1006]
    assert near_copies(prints.limit(0)).count() == 0


def test_no_link_between_near_copies_is_missed(spark):
    """Made-up fingerprints that differ from another one in as many samples as near copies may, or in one more."""
    rng, rows = random.Random(4), []
    for pair in range(400):
        length = int(2 ** rng.uniform(3, 14))
        samples = rng.choices("0123456789abcdef", k=min(length, edit_prints.SAMPLES))
        rows.append((2 * pair, f"{length:x}:" + "".join(samples)))
        for at in rng.sample(range(len(samples)), len(samples) // 5 + pair % 2):
            samples[at] = "0123456789abcdef"[int(samples[at], 16) - 1]
        rows.append((2 * pair + 1, f"{length:x}:" + "".join(samples)))
    got = {r.doc_id: r.copy_of for r in near_copies(spark.createDataFrame(rows, "doc_id long, fingerprint string")).collect()}
    assert got == {doc_id: doc_id - (doc_id % 4 == 1) for doc_id, _ in rows}

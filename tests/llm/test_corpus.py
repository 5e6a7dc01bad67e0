"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from streamfit.llm import decontaminate, mixing, neighbours, repeats, resampling, simhash, token_files, toxicity, warc
from streamfit.session import new_run_dir

DOCS = "doc_id long, text string, source string, doc string, digest string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with copies, shared lines, repeated rows, nulls and one long text."""
    rng = random.Random(1)
    shared = [words(rng, 12) for _ in range(5)]
    out = []
    for i in range(120):
        lines = [words(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 5))] + rng.sample(shared, rng.randint(0, 2))
        rng.shuffle(lines)
        out.append((i, "\n".join(lines), rng.choice(["a", "b", "é", None]), "x", "y"))
    base = out[7][1]
    out += [(200 + i, base if i % 3 else base + " " + words(rng, 1), "a", "x", "y") for i in range(30)]
    out += [(300, None, None, None, None), (301, "", "a", "x", "y"), (302, " \t\n\x0b ", "b", "x", "y"), out[3], out[3],
            (303, words(rng, 30_000), "b", "x", "y"), (304, "  Éa IDEM short\r\n" + shared[0].upper() + " \n", "b", "x", "y")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_lines_keep_only_the_first_document(docs, rows):
    fold = str.maketrans(repeats.UPPER, repeats.LOWER)
    keys = lambda text: [x.strip(repeats.SPACE).translate(fold) for x in (text or "").split("\n")]
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for key in keys(text):
            holders[key].add(doc_id)
    want = []
    for doc_id, text, *_ in rows:
        drop = [len(k) >= 10 and doc_id != min(holders[k]) for k in keys(text)]
        kept = "\n".join(x for x, d in zip((text or "").split("\n"), drop) if not d)
        want.append((doc_id, kept, len(drop), sum(drop)))
    assert Counter(map(tuple, repeats.drop_repeated_lines(docs).collect())) == Counter(want)


def repeated_words(rows):
    """Brute force: for each document, which of its words an earlier unit holds too."""
    texts, first, drop = dict((r[0], r[1] or "") for r in rows), {}, {}
    for doc_id in sorted(texts):
        lines = [x.lower().split() for x in texts[doc_id].split("\n")]
        flat, at = [w for x in lines for w in x], 0
        units = [(i, repeats.PASSAGE) for i in range(len(flat) - repeats.PASSAGE + 1)]
        for line in lines:
            units += [(at, len(line))] if len(line) >= 8 else []
            at += len(line)
        drop[doc_id] = [False] * len(flat)
        for i, n in sorted(units):
            place = first.setdefault(tuple(flat[i:i + n]), (doc_id, i))
            if place[0] != doc_id or i >= place[1] + n:
                drop[doc_id][i:i + n] = [True] * n
    return texts, drop


def test_paragraph_spans_restore_the_original(docs, rows):
    texts, drop = repeated_words(rows)
    got = repeats.cut_repeated_paragraphs(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    for row in got:
        text, at, kept = texts[row.doc_id], 0, ""
        for span in row.removed:
            assert at <= span.starts < span.ends and span.firsts <= row.doc_id
            assert " ".join(text[span.starts:span.ends].lower().split()) in " ".join(texts[span.firsts].lower().split())
            kept, at = kept + text[at:span.starts], span.ends
        assert row.text == kept + text[at:]
        assert row.text.split() == [w for w, d in zip(text.split(), drop[row.doc_id]) if not d]


def test_passages_inside_lines_are_cut_to_the_word(spark):
    rng = random.Random(8)
    passage, short = words(rng, 60), words(rng, 24)
    a, b = passage.split()[:35], passage.split()[35:]
    texts = [f"one two {passage} three", f"four {passage.upper()} five\nsix", f"seven {passage}\neight", f"{passage} nine",
             "ten " + " ".join(a) + "\n" + " ".join(b) + " eleven", f"x {short} y", f"z {short} w", "ha " * 100]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeats.cut_repeated_paragraphs(frame).collect()}
    assert got == {0: texts[0], 1: "four five\nsix", 2: "seven\neight", 3: "nine", 4: "ten eleven", 5: texts[5], 6: texts[6],
                   7: " ".join(["ha"] * 25)}


def test_simhash_groups_equal_brute_force(docs, rows):
    prints = {}
    for doc_id, text, *_ in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        shingles = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] > group[b]:
                    group[a], changed = group[b], True
    got = simhash.near_duplicates(docs).collect()
    assert Counter(map(tuple, got)) == Counter((r[0], f"{prints[r[0]]:016x}", group[r[0]]) for r in rows)


def test_one_document_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(9)
    a, b, c, d, e = (words(rng, 40) for _ in range(5))
    made = [(None, a), (None, b), (None, c), (1, c), (2, d), (2, e), (2, e), (3, d), (4, None), (None, "")]
    frame = spark.createDataFrame(made, "doc_id long, text string")
    kept = Counter(map(tuple, simhash.first_of_near_duplicates(frame).collect()))
    assert kept == Counter([(None, a), (None, b), (1, c), (2, d), (2, e), (4, None)])


@pytest.mark.parametrize("bucket_rows", [4096, 3])
def test_fingerprint_links_connect_what_brute_force_connects(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(200):
        prints.add(rng.choice(sorted(prints)) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    signed = [simhash._signed(p) for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fp long")
    parent = {p: p for p in signed}

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p
    for u, v in simhash.link_fingerprints(frame).collect():
        assert ((u ^ v) & (2 ** 64 - 1)).bit_count() > 0
        parent[top(u)] = top(v)
    near = [(a, b) for a in signed for b in signed if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2]
    assert all(top(a) == top(b) for a, b in near)
    assert len({top(p) for p in signed}) == 20


def test_packed_ids_round_trip():
    rng = np.random.default_rng(1)
    for top in (1, 2, 300, 50_000, 2 ** 40, 2 ** 63):
        ids = rng.integers(0, top, 1000).astype(np.uint64)
        ids[::97] = 2 ** 64 - 1
        assert (token_files.unpack(*token_files.pack(ids)) == ids).all()
    assert len(token_files.unpack(*token_files.pack(np.empty(0, np.uint64)))) == 0


def test_token_files_hold_every_id_in_order(docs, rows, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 1000)
    path = token_files.default_tokenizer()
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.tokenize_documents(docs, path).collect())) == want


def test_pieces_of_a_text_have_the_ids_of_the_whole(monkeypatch):
    monkeypatch.setattr(token_files, "SLICE_CHARS", 50)
    monkeypatch.setattr(token_files, "KNOWN_PIECES", 40)
    path, rng = token_files.default_tokenizer(), random.Random(8)
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = token_files.TextEncoder(f.read())
    signs = ["it's", "a", "Été", "日本", "12", "3.5", "!?", "\n", "\t", " ", "  ", "\xa0", "\x1c", "\u2028", "<|endoftext|>", "'ll", "_", "\r\n"]
    for _ in range(300):
        text = "".join(rng.choice(signs) + rng.choice(["", " ", " "]) for _ in range(rng.randint(0, 80)))
        got = [i for part in encoder.ids(text) for i in part.tolist()]
        assert got == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_archives_round_trip(spark):
    big = "<p>é</p>" * 300
    pages = [(1, "http://a/\r\nx", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u", big), (7, "u", "z" * 1000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = new_run_dir(spark, "archives")
    manifest = warc.write_archives(warc.mark_revisits(frame), folder, max_bytes=500)
    got = {r.page_id: r for r in warc.read_archives(manifest, folder).collect()}
    for page_id, _, html in pages:
        data, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 6) if page_id in (1, 2) else ("response", None))
    record = warc.encode_record(1, "u", b"abc", None)
    with pytest.raises(ValueError):
        list(warc.read_members(io.BytesIO(record[:-9])))


def test_mix_reaches_targets(docs, rows):
    got = mixing.mix(docs.where("doc_id != 303")).select("row.*", "size", "source_size", "target", "copies").collect()
    assert len(got) == len(rows) - 1
    taken, target, largest = Counter(), {}, Counter()
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
    total = sum(r.size for r in got)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - t) <= largest[s] for s, t in target.items())
    again = mixing.mix(docs.where("doc_id != 303").repartition(3)).select("row.doc_id", "copies").collect()
    assert Counter(map(tuple, again)) == Counter((r.doc_id, r.copies) for r in got)


def test_lexicon_matches_one_edit():
    lexicon = toxicity.FuzzyLexicon(["grumble", "oaf", "snork*"])
    assert [lexicon.match(t) for t in ("grumble", "grumbel", "grmble", "gru3ble", "grumbles", "grxxble", "oaf", "oat", "snorkish", "")] == \
        [2, 0, 1, 1, 1, 0, 2, 0, 2, 0]


def test_lexicon_matches_an_edited_first_letter():
    lexicon = toxicity.FuzzyLexicon(["grumble", "oaf"])
    assert [lexicon.match(t) for t in ("brumble", "rumble", "agrumble", "umble", "abgrumble", "af", "")] == [1, 1, 1, 0, 0, 0, 0]
    assert toxicity.hit_counts("you $rumble and *rumble", lexicon) == (0, 2, 0, 4)


def test_toxicity_on_held_out_ids(spark, docs):
    rng = random.Random(4)
    bad = ["grumblefoot", "snorkelhead", "wobblebrain"]
    made = [(i, words(rng, 60) + (" " + rng.choice(bad) + " " + words(rng, 5) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    frame = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    rows = scored.where(toxicity.held_out()).join(frame.select("doc_id", "toxic"), "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) > 0.97
    assert {r.score for r in toxicity.score_toxicity(docs, frame.select("doc_id", "toxic").limit(0)).collect()} == {0.0}


def test_edited_passages_are_found_and_clean_texts_left(spark):
    rng = random.Random(5)
    items = [(i, words(rng, 40)) for i in range(20)] + [(90, ""), (91, None), (None, words(rng, 40))]
    texts = []
    for i in range(60):
        passage = list(items[i % 20][1])
        for _ in range(6):
            passage[rng.randrange(len(passage))] = "q"
        texts.append((i, words(rng, 100) + ("\n" + "".join(passage).upper() + " " if i < 40 else "") + words(rng, 50), 1))
    texts += [(70, None, 1), (71, "", 1), (None, items[0][1], 1)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    hits = decontaminate.find_passages(docs, bench).collect()
    assert {(h.doc_id, h.item_id) for h in hits} == {(i, i % 20) for i in range(40)} | {(None, 0)}
    kept = decontaminate.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(40, 60), 70, 71}


def test_every_copied_window_of_a_passage_is_found():
    rng = random.Random(10)
    passage = words(rng, 400)
    index = decontaminate.PassageIndex([(1, passage)])
    for start in range(0, len(passage) - 100, 7):
        part = list(passage[start:start + 100].strip().ljust(100, "q"))
        for at in range(5, 100, 12):
            part[at] = "z"
        found = index.find(words(rng, 50) + " " + "".join(part) + " " + words(rng, 50))
        assert [item for item, *_ in found] == [1] and found[0][2] <= 10
    assert index.find(words(rng, 50) + passage[200:260] + words(rng, 50)) == []


def test_resampling_prefers_the_target(spark):
    rng = random.Random(6)
    good, other = words(rng, 50).split(), words(rng, 50).split()
    made = [(i, " ".join(rng.choices(good if i % 2 else other, k=40)), i % 10 == 1) for i in range(400)] + [(None, None, False), (900, "", False)]
    docs = spark.createDataFrame(made, "doc_id long, text string, target boolean")
    kept = [r.doc_id for r in resampling.resample(docs, 0.4).collect()]
    assert len(kept) == int(0.4 * len(made)) and sum(i % 2 for i in kept if i is not None) > 0.97 * len(kept)
    assert set(kept) == {r.doc_id for r in resampling.resample(docs.repartition(3), 0.4).collect()}


def test_largest_keys_equal_a_sort(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SORTED_ROWS", 5)
    rng = random.Random(9)
    keys = [rng.gauss(0, 1) for _ in range(700)] + [0.25] * 200 + [1e9, -1e9]
    frame = spark.createDataFrame([(k,) for k in keys], "key double").repartition(3)
    for k in (0, 1, 2, 50, 333, 450, len(keys) - 1, len(keys), 2000):
        assert sorted(r.key for r in resampling.largest(frame, "key", k).collect()) == sorted(sorted(keys, reverse=True)[:k])


@pytest.mark.parametrize("part_rows", [10_000, 300])
def test_nearest_against_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(neighbours, "PART_ROWS", part_rows)
    rng = np.random.default_rng(7)
    x = (rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    x[100:160] = x[100]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] + [1.0] * 15), (None, [1.0] * 16)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest(frame).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    wide, hits = x.astype(float), 0
    assert set(got) == set(range(0, 3000, 20))
    for q, found in got.items():
        scores = np.array([float(wide[q] @ v) for v in wide])
        best = [i for i in np.lexsort((np.arange(3000), -scores.round(9))) if i != q][:20]
        hits += len(set(best) & set(found))
        assert len(found) == 20 and (part_rows == 300 or found == best)
    assert hits / (20 * len(got)) >= 0.9


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert repeats.drop_repeated_lines(none).count() == repeats.cut_repeated_paragraphs(none).count() == 0
    assert simhash.near_duplicates(none).count() == mixing.mix(none).count() == 0
    assert token_files.tokenize_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert decontaminate.find_passages(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert resampling.resample(none.selectExpr("doc_id", "text", "true as target")).count() == 0

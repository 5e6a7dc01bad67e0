"""The corpus pipeline: each stage on documents with odd columns and rows, and the whole run. Documents are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from streamfit.llm.common import staged
from streamfit.session import new_run_dir

COLUMNS = "doc_id long, text string, source string, id long, version string, row int, `a.b` string, kept_id int, hit_id int, size int"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 9))) for _ in range(n))


def test_stages_keep_clean_documents_and_their_columns(spark):
    rng, folder = random.Random(3), new_run_dir(spark, "pipeline-tables")
    passage, base = words(rng, 60), words(rng, 80)
    texts = {i: words(rng, 60) + (" vilewort" if i % 3 == 0 else "") for i in range(90)}
    texts |= {100: base, 101: base, 102: words(rng, 20) + " " + passage, 103: None, 104: "", 105: words(rng, 20_000)}
    rows = [(i, t, "ab"[i % 2], 1, "v", 2, "x", 3, 4, 5) for i, t in texts.items()]
    rows += [rows[1], (None, words(rng, 30), None, None, None, None, None, None, None, None)]
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    clean = {i for i in range(90) if i % 3} | {100, 105, None}
    removed = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        before = {r.doc_id for r in docs.collect()}
        docs = staged(stage(spark, docs, folder), "stage")
        removed.append(before - {r.doc_id for r in docs.collect()})
        assert docs.columns == spark.createDataFrame([], COLUMNS).columns
    assert removed == [{i for i in range(90) if i % 3 == 0}, {101, 104}, {102}]
    assert {r.doc_id for r in docs.collect()} == clean | {103}
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= clean | {103}
    final = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.start for r in final)[0] == 0 and sum(r.n_tokens for r in final) == max(r.start + r.n_tokens for r in final)

"""Corpus pipeline: from raw documents to token files.

Each stage takes (spark, docs, data_dir) and works on all documents its predecessor kept. ``run`` writes every
stage's result as Parquet in the shared folder, so a lost executor only repeats its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamfit.llm.common import read_corpus, staged, whole_rows
from streamfit.llm.decontaminate import drop_contaminated
from streamfit.llm.mixing import mixed_documents
from streamfit.llm.simhash import first_of_near_duplicates
from streamfit.llm.token_files import default_tokenizer, tokenize_documents
from streamfit.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = score_toxicity(whole_rows(docs, "doc_id", "text"), read_corpus(spark, data_dir, "labels"))
    return scored.where("predicted = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return first_of_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the documents; returns the index read back from them."""
    return tokenize_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

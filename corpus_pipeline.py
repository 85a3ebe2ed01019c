"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept, and returns
documents with the same columns; the last one returns the places of their
tokens in training sequences. Between stages, documents are written as Parquet
to the cluster's shared folder and read again, so a stage never recomputes
earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journey_attribution.llm import decontamination, ngram_join, packing, repeated_spans, toxicity
from journey_attribution.llm.documents import without_ids
from journey_attribution.llm.jobs import corpus_table, tokenizer_json
from journey_attribution.session import send_package, shared_dir
from journey_attribution.sources.store import new_run_id


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model, fitted on the folder's labels, does not reject."""
    model = toxicity.fit_toxicity(docs, corpus_table(spark, sf_dir, "labels"))
    rows = docs.select("text", F.struct("*").alias("document"))
    return toxicity.with_severity(rows, model).where("NOT toxic").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of similar ones, and all others without a group."""
    send_package(spark)
    groups = ngram_join.similar_documents(docs)
    return without_ids(docs, groups.where("doc_id <> component_id").select("doc_id").distinct().checkpoint())


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those of which nothing is left go.

    A column n_chars is set to the length of what is left.
    """
    send_package(spark)
    found = repeated_spans.without_repeats(docs, as_text=True).where("size(removed) = 0 OR kept <> ''")
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return found.select(*(changed[c].alias(c) if c in changed else F.col("document")[c].alias(c) for c in docs.columns))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark, whole or edited."""
    copies = decontamination.benchmark_copies(docs, corpus_table(spark, sf_dir, "benchmark"))
    return without_ids(docs, copies.select("doc_id").distinct().checkpoint())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    send_package(spark)
    return packing.packed_documents(docs, tokenizer_json("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    folder = f"{shared_dir(spark)}/corpus_pipeline/{new_run_id()}"
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

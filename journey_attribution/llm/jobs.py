"""Ready-made jobs over a folder that holds the corpus tables as Parquet.

Each job takes a session and the folder, and applies one operator with its
production settings to the whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journey_attribution.llm import (
    byte_pairs, decontamination, line_dedup, ngram_join, packing, quality_model, quality_rules, repeated_spans,
    token_alignment, token_counts, toxicity, url_filter, vector_codes)
from journey_attribution.session import send_package, shared_dir
from journey_attribution.sources.store import TableStore


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table of the folder. Its readers may use this package in Python workers."""
    send_package(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(file: str) -> bytes:
    """Content of a file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file), "rb") as f:
        return f.read()


def tokenizer_json(file: str) -> str:
    return tokenizer_file(file).decode()


def unwanted_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judged_urls(corpus_table(spark, base_dir, "pages"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents or lines hold."""
    return line_dedup.without_repeated_lines(corpus_table(spark, base_dir, "documents"))


def word_piece_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of word pieces of every document, to size a token budget."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, tokenizer_json("word_bpe_49k.json")).select("doc_id", "n_tokens")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, corpus_table(spark, base_dir, "labels"))
    return toxicity.with_severity(docs, model).select("doc_id", "severity", "toxic")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document.

    A fifth of the ids, by their checksum, is held out: their labels serve to
    measure the model and never to fit it.
    """
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_model.fit_quality(docs, corpus_table(spark, base_dir, "labels"), ~held_out)
    return (quality_model.with_quality(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep or reject every document by fixed limits and by its distance from documents of its kind."""
    return quality_rules.judged_documents(corpus_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1,024 tokens."""
    return packing.packed_documents(corpus_table(spark, base_dir, "documents"), tokenizer_json("byte_bpe_50k.json"))


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word runs."""
    return ngram_join.similar_documents(corpus_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents hold, whole or edited."""
    return decontamination.benchmark_copies(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that stood in the corpus before."""
    found = repeated_spans.without_repeats(corpus_table(spark, base_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["length"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", byte_pairs.round_trip(F.col("text"), ranks).alias("found"))
    return docs.select(
        "doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("found.text", 256).alias("decoded_sha256"))


def token_translations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how common its pairs of linked tokens are."""
    found = token_alignment.aligned(corpus_table(spark, base_dir, "documents"), tokenizer_json("byte_bpe_50k.json"),
                                    tokenizer_file("piece_bpe_32k.model"), packed=True)
    digests = found.select("doc_id", "n_a", "n_b", "n_groups",
                           F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
                           "links", "pairs", "block")
    store = TableStore(spark, f"{shared_dir(spark)}/journey_attribution/corpus")
    linked = token_alignment.with_pair_counts(spark.read.parquet(store.write("token_links", digests)))
    return linked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, with what each vector and each label loses by them."""
    vectors = corpus_table(spark, base_dir, "embeddings")
    shared_dir(spark)
    books = vector_codes.fit_codebooks(vectors)
    coded = vector_codes.with_codes(vectors, books).checkpoint()
    lost = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digits = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    digest = hashlib.sha256(",".join(map(str, books.integers())).encode()).hexdigest()
    return (coded.join(lost, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", digits.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))

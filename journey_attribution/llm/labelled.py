"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    only: Column | None = None) -> DataFrame:
    """(doc_id, text, label) of at most ``max_rows`` labelled documents.

    The rows are those whose ids have the smallest hashes, so the choice does
    not depend on order or partitioning. Labels are null-free and meet ``only``,
    a condition on doc_id. The sample's bound makes it safe to broadcast, so the
    documents are read once and not shuffled.
    """
    chosen = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).dropna()
    if only is not None:
        chosen = chosen.where(only)
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(F.broadcast(chosen), "doc_id")

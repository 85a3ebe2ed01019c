"""Helpers for tables of documents: ids that repeat, and selections by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids up to this number are broadcast (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def has_repeated_ids(docs: DataFrame) -> bool:
    return bool(docs.select("doc_id").dropna().groupBy("doc_id").count().where("count > 1").head(1))


def one_text_per_id(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with the first text, in order, of every id; rows without an id stay as they are."""
    return (docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("text").alias("text"))
            .unionByName(docs.where("doc_id IS NULL").select("doc_id", "text")))


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in ``ids``, which are broadcast while they are few."""
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in ``ids``; rows without an id stay."""
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti")

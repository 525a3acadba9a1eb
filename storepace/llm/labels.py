"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept for testing: one in ``folds``, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``rows`` labelled documents.

    ``labels`` has a ``doc_id`` and a ``label``. Held-out ids and null ids or
    labels never train; of repeated ids one label is used. The sample is the
    ids with the smallest hashes, the same for any partitioning; being so
    few, it is broadcast to the documents.
    """
    known = (
        labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

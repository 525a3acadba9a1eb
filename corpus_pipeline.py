"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written before the next stage reads it. The first four return the columns
of ``documents``, whatever these are called.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepace.llm.decontaminate import find_benchmark
from storepace.llm.exact_dedup import DigestIndex, exact_duplicates, text_digest
from storepace.llm.jobs import is_contaminated, n_hit_words, row_digests, table
from storepace.llm.near_duplicates import near_duplicate_groups
from storepace.llm.packing import pack_documents
from storepace.llm.quality import fit_quality, score_quality
from storepace.llm.scratch import Scratch

# Least probability of good prose with which a document stays.
LEAST_QUALITY = 0.3


def _aside(docs: DataFrame) -> DataFrame:
    """Rename all columns but id and text, so that no added column can replace them."""
    return docs.withColumnsRenamed({c: f"own_{c}" for c in docs.columns if c not in ("doc_id", "text")})


def _back(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*(c if c in ("doc_id", "text") else F.col(f"`own_{c}`").alias(c) for c in docs.columns))


def keep_good_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality network does not reject."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(_aside(docs), fit_quality(docs, labels))
    return _back(scored.where(F.col("score") >= LEAST_QUALITY), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    scratch = Scratch(spark, "exact-dedup")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = DigestIndex(spark, f"digests_{uuid.uuid4().hex}", f"{scratch.folder}/index", buckets)
    verdicts = exact_duplicates(row_digests(docs, scratch), index, "documents")
    kept = verdicts.where("kept").select(F.col("doc_id").alias("keep_id"), F.col("digest").alias("keep_digest"))
    named = _aside(docs).withColumn("digest", text_digest(F.col("text")))
    # By id and digest, so that the copies of one text spread over all tasks.
    found = named.join(kept, named["doc_id"].eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("keep_digest")))
    return _back(found.dropDuplicates(["doc_id", "digest"]), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    groups = near_duplicate_groups(docs, words=5, similarity=(80, 100)).where("component_id < doc_id")
    dropped = groups.select(F.col("doc_id").alias("drop_id"), F.col("text_key").alias("drop_key"))
    named = _aside(docs)
    same = (named["doc_id"] == F.col("drop_id")) & (F.xxhash64(named["text"]) == F.col("drop_key"))
    return _back(named.join(dropped, same, "left_anti"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in a benchmark."""
    found = find_benchmark(_aside(docs), table(spark, data_dir, "benchmark")).withColumn("n_hit", n_hit_words())
    return _back(found.where(~is_contaminated()), docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_prose),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

"""Exact deduplication against a persistent digest index.

The index is a catalog table of text digests, bucketed and sorted by
digest. A new batch is reduced to one row per digest, anti-joined with the
index by sort-merge (the index side needs neither shuffle nor sort) and
what is new is appended. Only DataFrame operations are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_SCHEMA = "digest binary, keep_id bigint, keep_row bigint, group_size bigint, batch string"


def normalised(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(normalised(text).cast("binary"), 256))


class DigestIndex:
    """A table ``name`` of the digests seen so far, stored at ``path``.

    Opening a path that already holds an index continues it, also in a new
    session: the bucket of a file is part of its name.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 200):
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({INDEX_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def absorb(self, digests: DataFrame, batch: str) -> DataFrame:
        """Append the digests of a batch that the index lacks; return them.

        ``digests`` has ``digest``, ``doc_id`` and a ``row`` number unique in
        the batch. Of equal texts the row with the largest ``doc_id`` stays
        (a null id counts as the smallest). Absorbing a batch again, as after
        a failure, adds nothing.
        """
        order = F.coalesce("doc_id", F.lit(-(2**63)))
        groups = digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"),
            F.max_by("row", order).alias("keep_row"),
            F.count(F.lit(1)).alias("group_size"),
        )
        groups = groups.repartition(self.buckets, "digest")  # as the index lies
        new = groups.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        new.withColumn("batch", F.lit(batch)).select(*[c.split()[0] for c in INDEX_SCHEMA.split(", ")]).write.insertInto(
            self.name
        )
        # Read as plain files: a join can then shuffle this side too, which
        # lets Spark split a digest that many rows share.
        return self.spark.read.schema(INDEX_SCHEMA).parquet(self.path).where(F.col("batch") == batch)


def exact_duplicates(digests: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Verdict on every row of a batch: ``keep_id``, ``group_size``, ``kept``.

    Exactly one row of each group of equal texts that the index had not seen
    before is kept, also when ids repeat; texts known from earlier batches
    have no ``keep_id`` and are not kept. A digest shared by a large part of
    all rows is split over many tasks by the adaptive skew join; the rows are
    digests, not texts. ``digests`` must be a stored table, as its ``row``
    numbers are compared with those in the index.
    """
    groups = index.absorb(digests, batch).drop("batch")
    return (
        digests.join(groups, "digest", "left")
        .withColumn("kept", F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)))
        .withColumn("group_size", F.coalesce("group_size", F.lit(0).cast("bigint")))
        .drop("keep_row")
    )

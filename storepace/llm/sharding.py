"""A global shuffle of documents into shards, in two passes.

The first pass scatters the rows by a seeded hash into buckets that fit in
memory; Spark's exchange keeps them on disk. The second shuffles each
bucket by itself and writes it. Uniform buckets in a random inner order are
one uniform order of all rows, which is cut into shards of equal length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from storepace.llm.scratch import Scratch
from storepace.operators.positions import with_running_total

# What a row takes besides its text.
ROW_BYTES = 16


def row_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + ROW_BYTES


def shuffle_bucket(seed: int, key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """The rows of a bucket in random order, with their ``_place`` in the order of all rows.

    They are first put in the order of their hashes, as an exchange delivers
    them in any order. numpy's ``shuffle`` is the Fisher-Yates shuffle.
    """
    order = np.argsort(rows["_hash"].to_numpy(), kind="stable")
    np.random.default_rng([seed, key[0].as_py()]).shuffle(order)
    place = pa.array(np.arange(len(order)) + rows["_start"][0].as_py())
    return rows.take(pa.array(order)).drop_columns(["_hash", "_bucket", "_start"]).append_column("_place", place)


def write_shards(docs: DataFrame, path: str, shards: int = 40, seed: int = 1, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Shuffle all rows into ``path/shard=0`` to ``path/shard=<shards - 1>``; return them as stored.

    Shards differ by one row at most. ``slot`` numbers the rows of a shard
    from 0; its files hold ascending slots. The order hangs on the seed,
    ``bucket_bytes`` and the rows' ``doc_id`` and ``text``, never on how the
    input is partitioned, so a lost task is repeated exactly. Null ids and
    texts are hashed like any value. Rows with equal id and text share a
    bucket and are interchangeable. Input columns called ``shard`` or
    ``slot`` are replaced. An empty table gives no shards. ``path`` must not
    exist yet.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "sharding")
    docs = docs.drop("shard", "slot")
    spread = F.xxhash64(F.lit(seed), F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")
    sizes = scratch.save(docs.select(spread.alias("_hash"), row_bytes(F.col("text")).alias("size")), "sizes")
    n_rows, n_bytes = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    buckets = max(1, math.ceil(n_bytes / bucket_bytes))
    bucket = F.pmod("_hash", F.lit(buckets)).alias("_bucket")

    counts = sizes.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    ends = with_running_total(counts, ["_bucket"], "_n", "_end")
    starts = ends.select("_bucket", (F.col("_end") - F.col("_n")).alias("_start"))
    dealt = docs.withColumn("_hash", spread).select("*", bucket).join(starts, "_bucket")
    schema = StructType([*docs.schema.fields]).add("_place", LongType())
    shuffled = dealt.groupBy("_bucket").applyInArrow(lambda key, rows: shuffle_bucket(seed, key, rows), schema)

    # Shard s takes the places from ceil(s * n_rows / shards) on.
    shard = F.expr(f"cast(_place * {shards} div {max(1, n_rows)} as int)")
    first = F.expr(f"(shard * {n_rows}L + {shards - 1}) div {shards}")
    placed = shuffled.withColumn("shard", shard).withColumn("slot", F.col("_place") - first).drop("_place")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    scratch.drop("sizes")
    return spark.read.schema(placed.schema).parquet(path)

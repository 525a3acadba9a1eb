"""Keyed tables kept current by micro-batches.

Each batch writes its rows into its own ``_batch=<id>`` folder with
overwrite, so replaying a batch after a failure replaces its own output and
never duplicates it (exactly-once together with the stream checkpoint).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"
MONTH = "_month"


def _batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{BATCH}={int(batch_id):012d}")


class VersionedTable:
    """Whole rows by key: the newest batch that wrote a key holds its values."""

    def __init__(self, path: str, keys: Sequence[str], values: Sequence[str]):
        self.path = path
        self.keys = list(keys)
        self.values = list(values)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.keys, *self.values).write.mode("overwrite").parquet(_batch_folder(self.path, batch_id))

    def latest(self, spark: SparkSession) -> DataFrame:
        """Per key, the row of the newest batch that wrote it."""
        v = spark.read.parquet(self.path).withColumn(BATCH, F.col(BATCH).cast("long"))
        kept = v.groupBy(*self.keys).agg(F.max_by(F.struct(*self.values), F.col(BATCH)).alias("_v"))
        return kept.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in self.values])


class MonthlyTable:
    """Rows stored by the month of ``day``, in versions.

    A batch replaces whole months; only the newest version of each month is
    read, so reads do not grow with the number of batches. Without a
    ``schema`` the files' own is used. The table belongs to one sequence of
    batches, whose first is 0.
    """

    def __init__(self, path: str, schema: str | None, day: str):
        self.path = path
        self.schema = schema
        self.day = day

    def replace_months(self, rows: DataFrame, batch_id: int) -> None:
        """Store the months that ``rows`` holds in place of their earlier versions."""
        dealt = rows.withColumn(MONTH, F.trunc(self.day, "month")).hint("rebalance", MONTH)
        dealt.write.mode("overwrite").partitionBy(MONTH).parquet(_batch_folder(self.path, batch_id))

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table as it is, or as it was before a batch."""
        reader = spark.read.schema(f"{self.schema}, {MONTH} date, {BATCH} bigint") if self.schema else spark.read
        rows = reader.parquet(self.path).withColumns({MONTH: F.col(MONTH).cast("date"), BATCH: F.col(BATCH).cast("long")})
        if before is not None:
            rows = rows.filter(F.col(BATCH) < before)
        newest = rows.groupBy(F.col(MONTH).alias("_of")).agg(F.max(BATCH).alias("_newest"))
        same = F.col(MONTH).eqNullSafe(F.col("_of")) & (F.col(BATCH) == F.col("_newest"))
        return rows.join(F.broadcast(newest), same, "left_semi").drop(BATCH, MONTH)


class MergedTable(MonthlyTable):
    """Sums by key, one row per key, merged batch by batch.

    A batch rewrites the months of ``day`` that it touches: their rows before
    the batch plus its own. ``schema`` lists keys and values.
    """

    def __init__(self, path: str, schema: str, keys: Sequence[str], day: str):
        super().__init__(path, schema, day)
        self.keys = list(keys)

    def merge_batch(self, added: DataFrame, batch_id: int) -> None:
        """Add a batch's sums (NULL only where every sum is NULL)."""
        added = added.persist()
        rows = added
        if batch_id > 0:
            touched = added.select(F.trunc(self.day, "month").alias("_touched")).distinct()
            before = self.current(added.sparkSession, batch_id)
            same = F.trunc(self.day, "month").eqNullSafe(F.col("_touched"))
            rows = before.join(F.broadcast(touched), same, "left_semi").unionByName(added)
        types = {f.name: f.dataType for f in added.schema if f.name not in self.keys}
        merged = rows.groupBy(*self.keys).agg(*[F.sum(c).cast(t).alias(c) for c, t in types.items()])
        self.replace_months(merged, batch_id)
        added.unpersist()

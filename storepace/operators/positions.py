"""Exact global row positions without a single-partition window.

Rows are range-partitioned and sorted, numbered inside each partition with
``monotonically_increasing_id`` (partition id in the high bits, local index
in the low bits), and shifted by the running count of earlier partitions.
The per-partition count table has one row per partition, a bound known
before the job runs, so joining it back is a broadcast of checked size.
The sorted rows are checkpointed first so both passes see the same split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepace.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    Rows equal in ``order`` get consecutive positions in an arbitrary order;
    a row id is appended to the range key so that a value shared by a large
    share of the rows is still split across range partitions.
    """
    spark = SparkSession.getActiveSession() or df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    order = [*order, F.col("_tie")]
    ranged = keyed.repartitionByRange(n, *order).sortWithinPartitions(*order).drop("_tie")
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    ranged = ranged.withColumns(
        {
            "_pid": F.shiftright("_mid", _LOCAL_BITS),
            "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_pid", "_offset")
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_mid", "_pid", "_local", "_offset")
    )


def with_running_total(df: DataFrame, order: Sequence[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` up to and including each row in ``order``.

    Rows are summed inside range partitions, which then start from the total
    of those before them, so no task sees more than its own range. ``order``
    must tell the rows apart.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_part").agg(F.sum(amount).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumn(name, F.sum(amount).over(inside)).join(F.broadcast(before), "_part")
    return summed.withColumn(name, F.col(name) + F.col("_before")).drop("_part", "_before")


def contiguous_folds(position: Column, n: Column, k: int) -> Column:
    """Fold 1..k of a 1-based position when n rows are cut into k contiguous
    folds, the first ``n mod k`` of which hold one extra row."""
    big = F.floor(n / k) + 1
    extra = n % k
    edge = extra * big
    return F.when(position <= edge, F.floor((position - 1) / big) + 1).otherwise(
        extra + F.floor((position - edge - 1) / F.floor(n / k)) + 1
    ).cast("int")

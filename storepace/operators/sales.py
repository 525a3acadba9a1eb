"""Sales aggregates over point-of-sale lines.

All sums are taken on decimals so they are exact; gross sales count only
lines with credit code ``'1'`` (sales), other lines add 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepace import config
from storepace.functions.columns import hour_start

SALE_CODE = "1"


def _gross(amount: str = "net_amount") -> Column:
    return F.when(F.col("credit_code") == SALE_CODE, F.col(amount)).otherwise(F.lit(0))


def is_associate_sale(start: dt.datetime | None = None) -> Column:
    """Whether a line is of a real associate (not a house account) and rung on or after ``start``."""
    start = start or dt.datetime.combine(config.ANALYSIS_START, dt.time())
    return (
        F.col("associate_id").isNotNull()
        & (F.col("associate_id") < F.lit(config.HOUSE_ACCOUNT_FLOOR))
        & (F.col("txn_ts") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
    )


def valid_associate_sales(txn: DataFrame, start: dt.datetime | None = None) -> DataFrame:
    """Lines of real associates rung on or after ``start``."""
    return txn.filter(is_associate_sale(start))


def physical_store_sales(txn: DataFrame) -> DataFrame:
    """Lines of physical stores: not NULL, above '0' as text, not 'ECOM'."""
    s = F.col("store_id")
    return txn.filter(s.isNotNull() & (s > F.lit("0")) & (s != F.lit("ECOM")))


def associate_hourly_sales(txn: DataFrame, start: dt.datetime | None = None) -> DataFrame:
    """Net and gross sales per (business_date, sales_hour, store, associate)."""
    return (
        valid_associate_sales(txn, start)
        .withColumn("sales_hour", hour_start("txn_ts"))
        .groupBy("business_date", "sales_hour", "store_id", "associate_id")
        .agg(F.sum("net_amount").alias("net_sales"), F.sum(_gross()).alias("gross_sales"))
    )


def associate_daily_sales(txn: DataFrame, start: dt.datetime | None = None) -> DataFrame:
    """Net and gross sales per (business_date, store, associate), in one pass."""
    return (
        valid_associate_sales(txn, start)
        .groupBy("business_date", "store_id", "associate_id")
        .agg(F.sum("net_amount").alias("net_sales"), F.sum(_gross()).alias("gross_sales"))
    )


def associate_day_sums(txn: DataFrame) -> DataFrame:
    """Sums of every associate's lines by (business_date, store, associate), to be added up over batches.

    ``n_sales`` counts the lines that :func:`associate_daily_sales` takes,
    which alone enter the sums; keys without any still date first sales.
    """
    counts = is_associate_sale()
    return (
        txn.filter(F.col("associate_id").isNotNull())
        .groupBy("business_date", "store_id", "associate_id")
        .agg(
            F.sum(F.when(counts, F.col("net_amount"))).cast("decimal(28,2)").alias("net_sales"),
            F.sum(F.when(counts, _gross())).cast("decimal(28,2)").alias("gross_sales"),
            F.count(F.when(counts, 1)).alias("n_sales"),
        )
    )


def first_sale(txn: DataFrame, long_tenure_cutoff: dt.date | None = None) -> DataFrame:
    """Earliest business date per associate over all lines, with a tenure flag."""
    cutoff = long_tenure_cutoff or config.LONG_TENURE_CUTOFF
    return (
        txn.filter(F.col("associate_id").isNotNull())
        .groupBy("associate_id")
        .agg(F.min("business_date").alias("first_sale_date"))
        .withColumn(
            "is_long_tenure",
            F.when(F.col("first_sale_date") < F.lit(cutoff), 1).otherwise(0).cast("int"),
        )
    )


def store_hourly_sales(txn: DataFrame) -> DataFrame:
    """Net sales per (business_date, physical store, sales_hour)."""
    return (
        physical_store_sales(txn)
        .withColumn("sales_hour", hour_start("txn_ts"))
        .groupBy("business_date", "store_id", "sales_hour")
        .agg(F.sum("net_amount").alias("net_sales"))
    )


def store_daily_sales(txn: DataFrame) -> DataFrame:
    """Net and gross sales per exact (store_id, business_date), all lines."""
    return txn.groupBy("store_id", "business_date").agg(
        F.sum("net_amount").alias("net_sales"),
        F.sum(_gross()).alias("gross_sales"),
        F.lit(True).alias("_has_lines"),
    )

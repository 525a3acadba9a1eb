"""Streaming sales aggregates.

Both jobs take a streaming DataFrame of transaction lines (for example a
file source over a landing folder, read in arrival order) and keep a keyed
result current. Neither applies a watermark: a line posted days late still
updates its business day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from storepace.operators import sales
from storepace.streaming.versioned import MergedTable, VersionedTable

HOURLY_KEYS = ("business_date", "store_id", "sales_hour")
DAILY_KEYS = ("business_date", "store_id", "associate_id")
DAILY_SCHEMA = (
    "business_date date, store_id string, associate_id string, net_sales decimal(28,2), gross_sales decimal(28,2)"
)
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(query_builder, checkpoint: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def store_hourly_sales_stream(
    lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Hourly net sales per physical store, kept current from a line stream.

    A stateful aggregation in update mode (no watermark, so late lines are
    counted) emits every changed (date, store, hour) total; each micro-batch
    is written as its own version. State lives in RocksDB so it can exceed
    executor memory. Returns the current table.
    """
    spark = lines.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    table = VersionedTable(table_path, HOURLY_KEYS, ["net_sales"])
    agg = sales.store_hourly_sales(lines)
    builder = agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: table.write_batch(df, bid))
    _run(builder, checkpoint, available_now)
    return table.latest(spark).select(*HOURLY_KEYS, "net_sales")


def daily_sales_upsert_stream(
    lines: DataFrame,
    table_path: str,
    checkpoint: str,
    start: dt.datetime | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Associate daily sales maintained by merging each posted batch.

    Every micro-batch is reduced to per-key net and gross sums (one partial
    aggregation, no streaming state) and merged into the months it touches;
    the stream checkpoint records which source files each committed batch
    consumed, so a restart resumes after the last commit without reading a
    line twice or skipping one. The table has one row per key after each batch.
    """
    table = MergedTable(table_path, DAILY_SCHEMA, DAILY_KEYS, "business_date")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge_batch(sales.associate_daily_sales(batch, start), batch_id)

    builder = lines.writeStream.foreachBatch(merge)
    _run(builder, checkpoint, available_now)
    return table.current(lines.sparkSession).select(*DAILY_KEYS, "net_sales", "gross_sales")

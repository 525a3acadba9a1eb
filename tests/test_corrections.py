"""Rules that are easy to lose: zones, unmatched rows and column lists."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from storepace.operators.cleaning import latest_per_key
from storepace.operators.evaluation import r_squared
from storepace.operators.profiling import exact_quantiles
from storepace.plans import inputs, panel, sales
from storepace.streaming.versioned import MergedTable
from storepace.operators import sales as sales_operators
from storepace import config


@pytest.fixture()
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_latest_revision_ignores_the_session_zone(spark):
    """02:30 does not exist in Los Angeles on this day; 03:10 is still the later."""
    rows = spark.createDataFrame(
        [("a", dt.datetime(2026, 3, 8, 2, 30), "f", 0), ("a", dt.datetime(2026, 3, 8, 3, 10), "f", 1)],
        "k string, modified_at timestamp_ntz, _src_file string, _src_row bigint",
    )
    from storepace.operators.cleaning import SOURCE_ORDER

    rows = rows.withColumnsRenamed(dict(zip(("_src_file", "_src_row"), SOURCE_ORDER)))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        picked = latest_per_key(rows, ["k"], "modified_at").select(F.col("modified_at").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert picked == "2026-03-08 03:10:00"


def test_sales_days_without_schedule_or_goal_stay(spark, tables):
    txn = inputs.source(spark, tables, "txn_lines")
    first = sales_operators.first_sale(txn).where(F.col("first_sale_date") >= F.lit(config.ANALYSIS_START))
    keys = ["store_id", "business_date", "associate_id"]
    days = sales_operators.associate_daily_sales(txn).join(first, "associate_id").select(keys).distinct()
    built = panel.build_sales_panel(spark, tables).cache()
    assert days.exceptAll(built.select(keys).distinct()).count() == 0
    unscheduled = built.where("shift_start_hour is null and shift_end_hour is null and shift_type is null")
    assert unscheduled.count() > 0 and unscheduled.where("time_of_day is not null and open_hour is null").count() == 0
    assert "goal_hours_corrected" in built.columns


def test_approximate_counts_are_close_in_every_group(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    txn = spark.read.parquet(f"{folder}/txn_lines.parquet").where(
        "associate_id < '999900000' and store_id is not null and business_date is not null"
    )
    exact = txn.groupBy("store_id", F.trunc("business_date", "month").alias("month_start")).agg(
        F.countDistinct("associate_id").alias("exact")
    )
    both = exact.join(sales.approx_distinct_associates(spark, folder), ["store_id", "month_start"], "full")
    assert both.where("exact is null or n_associates is null or abs(n_associates - exact) > 0.05 * exact").count() == 0


def test_r_squared_of_equal_actuals_is_null(spark):
    rows = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "actual double, prediction double")
    assert r_squared(rows).first().asDict() == {"n": 2, "r2": None, "rmse": 1.0, "mae": 1.0}


def test_quantiles_equal_those_of_one_task(spark):
    rows = spark.range(1000).select(
        (F.col("id") % 7).cast("double").alias("ties"),
        F.when(F.col("id") % 3 > 0, F.sqrt("id")).alias("gaps"),
        F.lit(None).cast("double").alias("none"),
    )
    shares = [0.0, 0.25, 0.333, 0.5, 0.99999, 1.0]
    found = {r[0]: r[1] for r in exact_quantiles(rows, rows.columns, shares).collect()}
    whole = rows.agg(*[F.percentile(c, shares).alias(c) for c in ("ties", "gaps")]).first()
    assert found["none"] is None
    assert found["ties"] == pytest.approx(whole["ties"]) and found["gaps"] == pytest.approx(whole["gaps"])


def test_slice_reads_only_its_own_days(spark, tables):
    day = dt.date(2026, 1, 10)
    one = panel.panel_slice(spark, tables, day, day)
    every = panel.corrected_goal_hours(spark, tables).where(F.col("business_date") == F.lit(day))
    assert one.count() > 0 and one.exceptAll(every).count() == 0 and every.exceptAll(one).count() == 0


def test_merged_table_has_one_row_per_key_and_survives_replays(spark, tmp_path):
    schema = "day date, k string, amount decimal(28,2)"
    table = MergedTable(str(tmp_path / "sums"), schema, ["day", "k"], "day")
    jan, feb = dt.date(2026, 1, 5), dt.date(2026, 2, 5)
    batches = [[(jan, "a", 1), (feb, "a", 2), (None, "a", 3)], [], [(jan, "a", 10), (jan, "b", None), (None, "a", 4)]]
    for i, rows in [*enumerate(batches), (2, batches[2])]:  # the last batch comes again
        added = spark.createDataFrame(rows, "day date, k string, amount int")
        table.merge_batch(added.select("day", "k", F.col("amount").cast("decimal(28,2)")), i)
    found = {(r.day, r.k): r.amount for r in table.current(spark).collect()}
    assert table.current(spark).count() == 4
    assert found == {(jan, "a"): 11, (jan, "b"): None, (feb, "a"): 2, (None, "a"): 7}

"""Hand-built rows with known answers, including odd rows (NULLs, repeats,
ties, midnight hours). All ids and amounts are made up for the tests."""

import datetime as dt
import itertools
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepace.functions.columns import standin_prediction
from storepace.operators import curves, features, hours, profiling, rolling, sales
from storepace.operators.cleaning import first_per_key, latest_per_key
from storepace.operators.positions import contiguous_folds, with_global_position
from storepace.plans.encoding import expanding_folds

D = dt.date
T = dt.datetime


def test_corrected_hours_first_branch_and_spgh_rounding(spark):
    goal = ("store_id string, business_date date, associate_id string, finance_goal decimal(18,2), "
            "store_goal decimal(18,2), rostered_hours decimal(6,2), goal_hours decimal(6,2), goal decimal(18,2), "
            "gross_sales decimal(28,2)")
    days = spark.createDataFrame([
        ("1", D(2026, 1, 1), "a", Decimal(1), Decimal(1), Decimal(8), Decimal("12.00"), Decimal(1), Decimal("100.00")),
        ("1", D(2026, 1, 1), "b", Decimal(1), Decimal(1), Decimal(8), Decimal("2.00"), Decimal(1), Decimal("10.05")),
        ("1", D(2026, 1, 1), "c", Decimal(1), Decimal(1), Decimal(8), Decimal("2.00"), Decimal(1), Decimal("-10.05")),
        ("1", D(2026, 1, 1), "d", Decimal(1), Decimal(1), Decimal(8), Decimal("5.00"), Decimal(1), Decimal("10.00")),
    ], goal)
    shifts = spark.createDataFrame([
        ("1", D(2026, 1, 1), "a", 10, 8), ("1", D(2026, 1, 1), "b", 9, 11), ("1", D(2026, 1, 1), "c", 9, 11),
        ("1", D(2026, 1, 1), "d", 0, 11),
    ], "store_id string, business_date date, associate_id string, shift_duration int, max_possible_hours int")
    out = {r.associate_id: r for r in features.corrected_goal_hours(days, shifts).collect()}
    assert out["a"].goal_hours_corrected == Decimal("10.00")
    assert out["b"].spgh == Decimal("5.03")  # 5.025 exactly, half away from zero
    assert out["c"].spgh == Decimal("-5.03")
    assert out["d"].goal_hours_corrected == Decimal("0.00") and out["d"].spgh == Decimal("0.00")


def test_calendar_and_tenure_known_answers(spark):
    df = spark.createDataFrame([(D(2026, 1, 10), D(2021, 6, 15), 0), (D(2026, 1, 10), D(2020, 12, 27), 0)],
                               "business_date date, first_sale_date date, is_long_tenure int")
    rows = features.calendar_tenure_features(df).orderBy("first_sale_date").collect()
    late, early = rows[1], rows[0]
    assert late.tenure_months == 55 and late.log_tenure == pytest.approx(1.748188, abs=1e-6)
    assert early.tenure_months == 61 and early.log_tenure == pytest.approx(1.792392, abs=1e-6)
    assert late.day_of_week == 6 and late.week_of_year == 2 and late.is_weekend == 1
    assert early.seasonal_hire == 1 and late.seasonal_hire == 0
    assert late.tenure_bucket == "180d_plus"


def test_shift_features_wrap_and_defaults(spark):
    latest = spark.createDataFrame([
        ("1", D(2026, 1, 1), "a", T(2026, 1, 1, 22, 0), T(2026, 1, 2, 6, 0), "Inventory Overnight"),
        ("1", D(2026, 1, 1), "b", T(2026, 1, 1, 8, 45), T(2026, 1, 1, 16, 15), None),
        ("2", D(2026, 1, 1), "c", None, T(2026, 1, 1, 16, 0), "Regular"),
    ], "store_id string, business_date date, associate_id string, shift_start timestamp_ntz, "
       "shift_end timestamp_ntz, shift_type string")
    first = spark.createDataFrame([
        ("1", D(2026, 1, 1), T(2026, 1, 1, 0, 0), T(2026, 1, 1, 0, 0)),
        ("1", D(2026, 1, 2), T(2026, 1, 2, 0, 0), T(2026, 1, 2, 0, 0)),
    ], "store_id string, business_date date, open_time timestamp_ntz, close_time timestamp_ntz")
    typical = hours.typical_store_hours(first)
    assert [(r.open_hour, r.close_hour) for r in typical.collect()] == [(10, 20)]
    out = {r.associate_id: r for r in hours.shift_features(latest, typical).collect()}
    assert out["a"].shift_duration == 8 and out["a"].hours_since_open == 12
    assert out["b"].hours_since_open == 0 and out["b"].shift_duration == 8
    assert out["c"].hours_since_open == 0 and out["c"].open_hour is None and out["c"].shift_duration is None


def _ordered(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("_src_file", F.lit("f")).withColumn("_src_row", F.monotonically_increasing_id())


def test_latest_and_first_per_key_rules(spark):
    schema = "k string, v int, m timestamp_ntz"
    df = _ordered(spark, [
        ("x", 1, T(2026, 1, 1)), ("x", 2, T(2026, 1, 3)), ("x", 3, T(2026, 1, 3)), ("x", 4, None),
        (None, 5, None), (None, 6, T(2025, 1, 1)), ("y", 7, None), ("y", 8, None),
    ], schema).coalesce(1)
    latest = {r.k: r.v for r in latest_per_key(df, ["k"], "m").collect()}
    assert latest == {"x": 2, None: 6, "y": 7}
    first = {r.k: r.v for r in first_per_key(df, ["k"]).collect()}
    assert first == {"x": 1, None: 5, "y": 7}


def test_rolling_frame_bounds_and_exposure_weight(spark):
    d0 = D(2026, 3, 1)
    rows = [("s", d0 - dt.timedelta(days=back), "a", Decimal("100.00"), Decimal("50.00"), Decimal("10.00"), Decimal("20.00"))
            for back in (15, 14, 1, 0)]
    schema = ("store_id string, business_date date, associate_id string, gross_sales decimal(28,2), goal decimal(18,2), "
              "spgh decimal(18,2), goal_hours_corrected decimal(18,2)")
    out = rolling.rolling_history(spark.createDataFrame(rows, schema), weeks=(2,))
    today = [r for r in out.collect() if r.business_date == d0][0]
    assert today.exposure_hours_2w == pytest.approx(40.0)  # rows 14 and 1 days back only
    assert today.weight_2w == pytest.approx(0.5)
    assert today.attainment_2w == pytest.approx(1.0)
    first = [r for r in out.collect() if r.business_date == d0 - dt.timedelta(days=15)][0]
    assert first.spgh_2w is None and first.spgh_2w_smooth is None


def test_rolling_smoothing_takes_store_value_on_first_day(spark):
    rows = [("s", D(2026, 1, 1), "old", Decimal("300.00"), Decimal("100.00"), Decimal("30.00"), Decimal("8.00")),
            ("s", D(2026, 1, 2), "new", Decimal("0.00"), Decimal("100.00"), Decimal("0.00"), Decimal("8.00"))]
    schema = ("store_id string, business_date date, associate_id string, gross_sales decimal(28,2), goal decimal(18,2), "
              "spgh decimal(18,2), goal_hours_corrected decimal(18,2)")
    out = rolling.rolling_history(spark.createDataFrame(rows, schema), weeks=(2,))
    new = [r for r in out.collect() if r.associate_id == "new"][0]
    assert new.spgh_2w is None and new.spgh_2w_smooth == pytest.approx(30.0)


def test_store_curve_share_null_on_zero_day_and_index(spark):
    hourly = spark.createDataFrame([
        (D(2024, 1, 5), "7", T(2024, 1, 5, 9), Decimal("50.00")),
        (D(2024, 1, 5), "7", T(2024, 1, 5, 12), Decimal("-50.00")),
        (D(2024, 1, 6), "7", T(2024, 1, 6, 23), Decimal("10.00")),
    ], "business_date date, store_id string, sales_hour timestamp_ntz, net_sales decimal(28,2)")
    typical = spark.createDataFrame([("7", 10, 21)], "store_id string, open_hour int, close_hour int")
    stores = spark.createDataFrame([("7", "Retail", "R", "D")], "store_id string, channel string, region string, district string")
    rows = {(r.business_date, r.hour): r for r in curves.build_store_curve(hourly, typical, stores).collect()}
    assert rows[(D(2024, 1, 5), 9)].pct_daily_sales is None
    assert rows[(D(2024, 1, 5), 9)].hours_since_open_corrected == 1
    assert rows[(D(2024, 1, 6), 23)].hours_since_open_corrected == 11
    assert rows[(D(2024, 1, 6), 23)].pct_daily_sales == pytest.approx(1.0)


def test_redistributed_shares_add_to_curve_total(spark):
    by_hour = spark.createDataFrame([("7", 10 + k, 0.1 * (k + 1)) for k in range(8)] + [("7", None, 0.5)],
                                    "store_id string, hour int, pct_daily_sales double")
    typical = spark.createDataFrame([("7", 10, 18), ("8", 10, 10)], "store_id string, open_hour int, close_hour int")
    out = curves.redistribute_curve(by_hour, typical, 12).collect()
    assert {r.store_id for r in out} == {"7"} and len(out) == 12
    assert sum(r.share for r in out) == pytest.approx(sum(0.1 * (k + 1) for k in range(8)))
    assert max(r.cum_share for r in out) == pytest.approx(3.6)


def test_positions_and_folds(spark):
    df = spark.range(0, 10).select(F.col("id").alias("v")).repartition(3)
    pos = with_global_position(df, [F.col("v")], num_partitions=4)
    assert sorted((r.v, r.position) for r in pos.collect()) == [(i, i + 1) for i in range(10)]
    folds = expanding_folds(pos, 3).groupBy("fold", "role").count().collect()
    sizes = {(r.fold, r.role): r["count"] for r in folds}
    assert [(sizes[(i, "train")], sizes[(i, "test")]) for i in (1, 2, 3)] == [(4, 2), (6, 2), (8, 2)]
    cf = pos.withColumn("f", contiguous_folds(F.col("position"), F.lit(10), 3)).groupBy("f").count().collect()
    assert sorted((r.f, r["count"]) for r in cf) == [(1, 4), (2, 3), (3, 3)]


def test_histogram_and_bins(spark):
    df = spark.createDataFrame([(float(x),) for x in (0, 1, 2, 10, 10)] + [(None,)], "x double")
    hist = {r.bin: r.n for r in profiling.equal_width_histogram(spark, df, "x", 5).collect()}
    assert hist == {1: 2, 2: 1, 3: 0, 4: 0, 5: 2}
    bins = profiling.right_closed_bins(spark, spark.createDataFrame([(0.25,), (0.5,), (2.0,), (None,)], "x double"),
                                       "x", (0.25, 0.5, 0.75), ("a", "b", "c", "d"))
    assert [(r.bin_order, r.n) for r in bins.orderBy("bin_order").collect()] == [(1, 1), (2, 1), (3, 0), (4, 1)]


def test_standin_prediction_parsing(spark):
    df = spark.createDataFrame([("100000007",), ("0100000008",), ("12a",), ("12\n",), (None,)], "associate_id string")
    got = [r.prediction for r in df.select(standin_prediction("associate_id")).collect()]
    assert got[:2] == [100 + 10 * (100000007 % 7), 100 + 10 * (100000008 % 7)]
    assert got[2:] == [None, None, None]


def test_sales_rules_on_odd_lines(spark):
    schema = ("line_id bigint, txn_id bigint, business_date date, txn_ts timestamp_ntz, store_id string, "
              "associate_id string, credit_code string, net_amount decimal(18,2), posted_at timestamp_ntz")
    ts = T(2025, 6, 1, 14, 30)
    lines = spark.createDataFrame([
        (1, 1, D(2025, 6, 1), ts, "5", "100000001", "1", Decimal("10.00"), ts),
        (1, 1, D(2025, 6, 1), ts, "5", "100000001", "1", Decimal("10.00"), ts),  # loaded twice
        (2, 1, D(2025, 6, 1), ts, "5", "100000001", "2", Decimal("-4.00"), ts),
        (3, 2, D(2025, 6, 1), ts, "5", "999900001", "1", Decimal("99.00"), ts),  # house account
        (4, 3, D(2025, 6, 1), None, "5", "100000002", "1", Decimal("5.00"), ts),
        (5, 4, D(2025, 6, 1), ts, None, "100000003", None, None, ts),
        (6, 5, D(2025, 6, 1), ts, "ECOM", None, "1", Decimal("7.00"), ts),
    ], schema)
    daily = {(r.store_id, r.associate_id): (r.net_sales, r.gross_sales) for r in sales.associate_daily_sales(lines).collect()}
    assert daily == {("5", "100000001"): (Decimal("16.00"), Decimal("20.00")), (None, "100000003"): (None, Decimal("0.00"))}
    stores = {(r.store_id, r.sales_hour): r.net_sales for r in sales.store_hourly_sales(lines).collect()}
    assert stores == {("5", T(2025, 6, 1, 14)): Decimal("115.00"), ("5", None): Decimal("5.00")}
    first = {r.associate_id: r.is_long_tenure for r in sales.first_sale(lines).collect()}
    assert set(first) == {"100000001", "999900001", "100000002", "100000003"}


def test_shift_hours_wrap_past_midnight(spark):
    latest = spark.createDataFrame([
        ("1", D(2026, 1, 1), "a", T(2026, 1, 1, 22, 0), T(2026, 1, 2, 0, 0)),
        ("1", D(2026, 1, 1), "b", T(2026, 1, 1, 22, 30), T(2026, 1, 2, 2, 0)),
        ("1", D(2026, 1, 1), "c", T(2026, 1, 1, 8, 0), T(2026, 1, 1, 8, 45)),
        ("1", D(2026, 1, 1), "d", None, T(2026, 1, 1, 8, 45)),
    ], "store_id string, business_date date, associate_id string, shift_start timestamp_ntz, shift_end timestamp_ntz")
    got = {}
    for r in curves.shift_hours(latest).collect():
        got.setdefault(r.associate_id, []).append(r.hour)
    assert got == {"a": [22, 23], "b": [22, 23, 0, 1]}


def test_box_summary_whiskers(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 5, 6, 7, 8, 100)] + [(None,)], "x double")
    r = profiling.box_summary(df, "x").first()
    assert (r.q1, r.q3) == (3.0, 7.0)
    assert (r.whisker_low, r.whisker_high, r.n_outside) == (1.0, 8.0, 1)


def _panel_rows(spark, seed, n_days=40):
    rng = np.random.default_rng(seed)
    rows = []
    for day in range(n_days):
        for store in ("1", "2"):
            for a in range(3):
                rows.append((store, D(2025, 11, 1) + dt.timedelta(days=day), f"{store}{a}",
                             Decimal(f"{rng.uniform(0, 900):.2f}"), Decimal(f"{rng.uniform(100, 400):.2f}"),
                             Decimal(f"{rng.uniform(0, 120):.2f}"), Decimal(f"{rng.uniform(4, 9):.2f}")))
    schema = ("store_id string, business_date date, associate_id string, gross_sales decimal(28,2), goal decimal(18,2), "
              "spgh decimal(18,2), goal_hours_corrected decimal(18,2)")
    return spark.createDataFrame(rows, schema)


def _history_by_key(df):
    cols = [c for c in df.columns if c.startswith(("attainment_", "spgh_", "exposure_", "weight_")) and c != "spgh"]
    return {(r.store_id, r.business_date, r.associate_id): tuple(r[c] for c in cols) for r in df.collect()}


def test_rolling_history_ignores_later_days(spark):
    rows = _panel_rows(spark, 11)
    cut = D(2025, 11, 1) + dt.timedelta(days=25)
    base = _history_by_key(rolling.rolling_history(rows))
    changed = rows.withColumn(
        "gross_sales", F.when(F.col("business_date") >= F.lit(cut), F.col("gross_sales") * 3).otherwise(F.col("gross_sales"))
    )
    after = _history_by_key(rolling.rolling_history(changed))
    for k, v in base.items():
        if k[1] <= cut:
            assert after[k] == v


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_sums_do_not_add_up_each_frame_anew(spark):
    plan = _plan(rolling.rolling_history(_panel_rows(spark, 3), weeks=(2, 32)))
    assert "RangeFrame, unboundedpreceding$()" in plan
    assert "RangeFrame, -" not in plan


def test_goal_days_are_joined_without_broadcasts(spark):
    goals = spark.createDataFrame(
        [("1", dt.date(2025, 12, 1), "7", 1, 1, 1, 1, 1)],
        "store_id string, business_date date, associate_id string, finance_goal int, store_goal int, rostered_hours int, goal_hours int, goal int",
    )
    amounts = goals.select("store_id", "business_date", "associate_id", F.lit(2).alias("net_sales"), F.lit(3).alias("gross_sales"))
    first = goals.select("associate_id", F.lit(dt.date(2025, 1, 1)).alias("first_sale_date"), F.lit(True).alias("is_long_tenure"))
    days = features.goal_days_with_sales(goals, amounts, amounts, first)
    shifts = goals.select("store_id", "business_date", "associate_id", F.lit(8).alias("shift_duration"), F.lit(9).alias("max_possible_hours"))
    found = features.corrected_goal_hours(days, shifts)
    assert "Broadcast" not in _plan(found)
    assert [(r.gross_sales, r.goal_hours_corrected) for r in found.collect()] == [(3, 1)]

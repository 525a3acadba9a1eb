"""Training gates, time-of-day buckets and catalog scans on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storepace.functions.columns import safe_ratio
from storepace.operators import attrition, features
from storepace.sources.tables import scan_table

ROWS = [  # name, corrected hours, store goal, hours since open, channel
    ("least hours", 4.0, 1.0, 0, "mall"),
    ("most hours", 9.0, 1.0, 12, "mall"),
    ("too few hours", 3.99, 1.0, 0, "mall"),
    ("too many hours", 9.01, 1.0, 0, "mall"),
    ("no hours", None, 1.0, 0, "mall"),
    ("goal of 0", 5.0, 0.0, 0, "mall"),
    ("no goal", 5.0, None, 0, "mall"),
    ("no shift", 5.0, 1.0, None, "mall"),
    ("no channel", 5.0, 1.0, 0, None),
]
SCHEMA = "name string, goal_hours_corrected double, store_goal double, hours_since_open int, channel string"


def names(df):
    return {r["name"] for r in df.collect()}


def test_time_of_day_edges(spark):
    hours = spark.createDataFrame([(h,) for h in (0, 3, 4, 6, 7, 9, 10)], "hours_since_open int")
    got = [r.time_of_day for r in features.time_of_day(hours).orderBy("hours_since_open").collect()]
    assert got == ["Morning", "Morning", "Midday", "Midday", "Evening", "Evening", "Closing"]


def test_scan_table_filters_a_catalog_table(spark):
    spark.range(10).createOrReplaceTempView("ten_numbers")
    assert scan_table(spark, "ten_numbers").count() == 10
    assert [r.id for r in scan_table(spark, "ten_numbers", "id >= 8").orderBy("id").collect()] == [8, 9]


def test_first_outcome_ignores_unknown_cases(spark):
    rows = spark.createDataFrame([(1,), (5,), (None,)], "x int")
    outcome = attrition.first_outcome([("small", F.col("x") < 3), ("unset", F.col("x").isNull())], "large")
    assert {(r.x, r.o) for r in rows.select("x", outcome.alias("o")).collect()} == {(1, "small"), (5, "large"), (None, "unset")}
    assert [r.f for r in rows.select(attrition.fails(F.col("x") > 3).alias("f")).collect()] == [True, False, True]
    assert rows.select(safe_ratio("x", F.lit(0)).alias("r")).where("r is not null").isEmpty()


def test_every_goal_row_has_one_outcome(spark):
    day, old = dt.date(2025, 12, 1), dt.date(2025, 10, 1)
    goals = [("1", day, "a", 5.0, 100.0), ("1", day, "a", 5.0, 100.0), ("1", old, "a", 5.0, 100.0), ("1", day, "new", 5.0, 100.0),
             ("2", day, "a", 5.0, 100.0), ("1", day, "b", 12.0, 100.0), ("1", day, "b", None, 100.0)]
    goals = spark.createDataFrame(goals, "store_id string, business_date date, associate_id string, goal_hours double, store_goal double")
    first = spark.createDataFrame([("a", old), ("b", old)], "associate_id string, first_sale_date date")
    shifts = spark.createDataFrame([("1", day, "a", 8, 10)], "store_id string, business_date date, associate_id string, shift_duration int, max_possible_hours int")
    stores = spark.createDataFrame([("1", "mall")], "store_id string, channel string")
    got = attrition.training_row_attrition(goals, first, shifts, stores).collect()
    assert {(r.store_id, r.outcome): (r.n_rows, r.associates) for r in got} == {
        ("1", "kept"): (2, 1), ("1", "before_goal_start"): (1, 1), ("1", "no_prior_sale"): (1, 1),
        ("2", "no_shift"): (1, 1), ("1", "hours_out_of_range"): (1, 1), ("1", "no_goal_hours"): (1, 1)}

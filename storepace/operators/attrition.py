"""Why rows do not reach the associate panel or the model."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepace import config
from storepace.operators.features import capped_goal_hours

PANEL_KEY = ("store_id", "business_date", "associate_id")


def first_outcome(cases: Sequence[tuple[str, Column]], otherwise: str) -> Column:
    """Name of the first case that holds (NULL does not), else ``otherwise``."""
    outcome = F.lit(otherwise)
    for name, holds in reversed(cases):
        outcome = F.when(holds, name).otherwise(outcome)
    return outcome


def fails(gate: Column) -> Column:
    """Whether a gate is false or unknown."""
    return ~F.coalesce(gate, F.lit(False))


def training_row_attrition(goals: DataFrame, first_sales: DataFrame, shifts: DataFrame, stores: DataFrame) -> DataFrame:
    """Goal rows and associates per store by the first gate that drops them.

    Every joined table has one row per key, so each goal row counts once.
    """
    rows = (
        goals.select(*PANEL_KEY, "goal_hours", "store_goal")
        .join(first_sales.select("associate_id", "first_sale_date"), "associate_id", "left")
        .join(
            shifts.select(*PANEL_KEY, "shift_duration", "max_possible_hours", F.lit(True).alias("has_shift")),
            list(PANEL_KEY),
            "left",
        )
        .join(stores.select("store_id", "channel"), "store_id", "left")
    )
    date, hours = F.col("business_date"), capped_goal_hours()
    outcome = first_outcome(
        [
            ("before_goal_start", date < F.lit(config.GOAL_START)),
            ("no_goal_hours", fails(F.col("goal_hours") > 0)),
            ("no_prior_sale", fails(F.col("first_sale_date") <= date)),
            ("hours_out_of_range", fails(hours.between(config.MIN_TRAIN_HOURS, config.MAX_TRAIN_HOURS))),
            ("no_store_goal", fails(F.col("store_goal") > 0)),
            ("no_shift", fails(F.col("has_shift"))),
            ("no_channel", F.col("channel").isNull()),
        ],
        "kept",
    )
    return rows.groupBy("store_id", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("associate_id").alias("associates")
    )


def sales_missing_from_panel(txn: DataFrame, goals: DataFrame) -> DataFrame:
    """Sales lines since the goal start per store by why they miss the panel.

    Lines are summed by associate and day before they meet the goals, so a
    busy store or a house account joins as few rows.
    """
    start = dt.datetime.combine(config.ANALYSIS_START, dt.time()).isoformat(sep=" ")
    in_time = F.coalesce(F.col("txn_ts") >= F.lit(start).cast("timestamp_ntz"), F.lit(False))
    days = (
        txn.filter(F.col("business_date") >= F.lit(config.GOAL_START))
        .groupBy(*PANEL_KEY, in_time.alias("in_time"))
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("net_amount").alias("net_sales"))
    )
    has_hours = F.max(F.coalesce(F.col("goal_hours") > 0, F.lit(False)))
    planned = (
        goals.filter(F.col("business_date") >= F.lit(config.GOAL_START)).groupBy(*PANEL_KEY).agg(has_hours.alias("has_hours"))
    )
    outcome = first_outcome(
        [
            ("no_associate", F.col("associate_id").isNull()),
            ("house_account", F.col("associate_id") >= config.HOUSE_ACCOUNT_FLOOR),
            ("no_time", ~F.col("in_time")),
            ("no_goal_row", F.col("has_hours").isNull()),
            ("no_goal_hours", ~F.col("has_hours")),
        ],
        "in_panel",
    )
    return (
        days.join(planned, list(PANEL_KEY), "left")
        .groupBy("store_id", outcome.alias("outcome"))
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.countDistinct("associate_id").alias("associates"),
            F.sum("net_sales").cast("decimal(28,2)").alias("net_sales"),
        )
    )

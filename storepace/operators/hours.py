"""Store operating hours and shift features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepace import config
from storepace.functions.columns import is_midnight
from storepace.operators.cleaning import first_per_key, latest_per_key

PANEL_KEY = ("store_id", "business_date", "associate_id")
STORE_DAY = ("store_id", "business_date")


def first_store_hours(store_hours: DataFrame) -> DataFrame:
    """One row per (store, date): the first in source-file order."""
    return first_per_key(store_hours, STORE_DAY)


def latest_schedules(schedules: DataFrame) -> DataFrame:
    """Newest revision per panel key (NULL revision time ranks last)."""
    return latest_per_key(schedules, PANEL_KEY, "modified_at")


def typical_store_hours(first_hours: DataFrame) -> DataFrame:
    """Modal open hour and modal close hour per store, each on its own.

    Ties go to the smaller hour; a midnight mode becomes the default
    opening (10) or closing (20) hour. The mode keeps at most 24 counters
    per store, so hot stores cost no more than others.
    """
    def fix(c: str, default: int):
        return F.when(F.col(c) == 0, F.lit(default)).otherwise(F.col(c)).cast("int").alias(c)

    return (
        first_hours.filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.mode(F.hour("open_time"), True).alias("open_hour"),
            F.mode(F.hour("close_time"), True).alias("close_hour"),
        )
        .select(
            "store_id",
            fix("open_hour", config.DEFAULT_OPEN_HOUR),
            fix("close_hour", config.DEFAULT_CLOSE_HOUR),
        )
    )


def shift_features(latest: DataFrame, typical: DataFrame) -> DataFrame:
    """Whole-hour shift features of each latest schedule row.

    hours_since_open is 0 for shifts starting before the typical opening or
    with an unknown hour; shift_duration wraps past midnight; the open span
    max_possible_hours does not wrap.
    """
    ssh, seh = F.col("shift_start_hour"), F.col("shift_end_hour")
    oh, ch = F.col("open_hour"), F.col("close_hour")
    return (
        latest.join(typical, "store_id", "left")
        .withColumns({"shift_start_hour": F.hour("shift_start"), "shift_end_hour": F.hour("shift_end")})
        .select(
            *PANEL_KEY,
            "shift_type",
            "shift_start_hour",
            "shift_end_hour",
            "open_hour",
            "close_hour",
            F.when(ssh >= oh, ssh - oh).otherwise(F.lit(0)).cast("int").alias("hours_since_open"),
            F.when(seh < ssh, seh - ssh + 24).otherwise(seh - ssh).cast("int").alias("shift_duration"),
            (ch - oh).cast("int").alias("max_possible_hours"),
        )
    )


def store_hours_issues(store_hours: DataFrame) -> DataFrame:
    """Per store: rows, days, repeats, missing, midnight and inverted times."""
    o, c = F.col("open_time"), F.col("close_time")
    zero = is_midnight(o) | is_midnight(c)
    inverted = o.isNotNull() & c.isNotNull() & ~is_midnight(o) & ~is_midnight(c) & (c <= o)
    return (
        store_hours.filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("business_date").alias("n_days"),
            (F.count("business_date") - F.countDistinct("business_date")).alias("repeated_rows"),
            F.count(F.when(o.isNull() | c.isNull(), 1)).alias("missing_times"),
            F.count(F.when(zero, 1)).alias("zero_times"),
            F.count(F.when(inverted, 1)).alias("inverted"),
        )
    )

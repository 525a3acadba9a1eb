"""Intraday store sales curves and what is derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepace import config
from storepace.functions.columns import safe_ratio, weekday_sunday0

CURVE_LEVELS = {
    "store": ("store_id", "hour"),
    "week": ("store_id", "week_of_year", "hour"),
    "month": ("store_id", "month", "hour"),
}


def build_store_curve(
    hourly: DataFrame,
    typical: DataFrame,
    stores: DataFrame,
    start: dt.date | None = None,
) -> DataFrame:
    """Each store-hour's share of its day's net sales, with calendar fields.

    Only stores with typical hours and a master row are kept. The share is
    NULL when the day nets to 0; returns may push it outside [0, 1]. The
    share window is partitioned by store-day, so it holds at most 24 rows
    (plus a NULL-hour row) per partition.
    """
    start = start or config.ANALYSIS_START
    day = Window.partitionBy("store_id", "business_date")
    h, o, c = F.col("hour"), F.col("open_hour"), F.col("close_hour")
    idx = h - o + 1
    return (
        hourly.filter(F.col("business_date") > F.lit(start))
        .join(typical, "store_id")
        .join(stores.select("store_id", "channel"), "store_id")
        .withColumn("hour", F.hour("sales_hour"))
        .select(
            "store_id",
            "business_date",
            "sales_hour",
            "hour",
            F.month("business_date").alias("month"),
            weekday_sunday0("business_date").alias("day_of_week"),
            F.weekofyear("business_date").alias("week_of_year"),
            "net_sales",
            safe_ratio(F.col("net_sales"), F.sum("net_sales").over(day)).alias("pct_daily_sales"),
            F.when(idx <= 1, F.lit(1)).when(idx >= c - o, c - o).otherwise(idx).cast("int").alias(
                "hours_since_open_corrected"
            ),
            "channel",
        )
    )


def curve_rollup(curve: DataFrame, level: str = "store") -> DataFrame:
    """Mean share, sales and open-hour index per store and hour, optionally
    per ISO week or calendar month too. Absent hours are absent, not 0."""
    if level not in CURVE_LEVELS:
        raise ValueError(f"unknown curve level {level!r}; expected one of {sorted(CURVE_LEVELS)}")
    return curve.groupBy(*CURVE_LEVELS[level]).agg(
        F.avg("pct_daily_sales").alias("pct_daily_sales"),
        F.try_divide(F.sum("net_sales").cast("double"), F.count("net_sales").cast("double")).alias("net_sales"),
        F.avg(F.col("hours_since_open_corrected").cast("double")).alias("hours_since_open_corrected"),
    )


def cumulative_curves(by_hour: DataFrame, typical: DataFrame) -> DataFrame:
    """``store_id``, ``n_hours`` and ``pts``, the mean curve summed up over the typical hours."""
    spans = typical.select(
        "store_id", "open_hour", (F.col("close_hour") - F.col("open_hour")).alias("n_hours")
    ).filter(F.col("n_hours") >= 1)
    points = spans.select("store_id", "open_hour", "n_hours", F.explode(F.sequence(F.lit(1), F.col("n_hours"))).alias("k"))
    vals = (
        points.join(
            by_hour.select("store_id", "hour", F.col("pct_daily_sales").alias("v")),
            (points.store_id == by_hour.store_id) & (by_hour.hour == points.open_hour + points.k - 1),
            "left",
        )
        .select(points.store_id, "n_hours", "k", F.coalesce("v", F.lit(0.0)).alias("v"))
    )
    run = Window.partitionBy("store_id").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    # One row per store holding v_1..v_N and C(0)..C(N); N is at most 23.
    return vals.withColumn("c", F.sum("v").over(run)).groupBy("store_id", "n_hours").agg(
        F.sort_array(F.collect_list(F.struct("k", "v", "c"))).alias("pts")
    )


def cumulative_at(slot: Column, slots: Column) -> Column:
    """Cumulative curve after ``slot`` of ``slots`` equal parts of the open hours, linear between whole hours."""
    x = (slot * F.col("n_hours")).cast("double") / slots.cast("double")
    kf = F.floor(x).cast("int")
    frac = x - kf.cast("double")
    c_k = F.when(kf == 0, F.lit(0.0)).otherwise(F.element_at("pts", kf).getField("c"))
    v_next = F.when(kf >= F.col("n_hours"), F.lit(0.0)).otherwise(F.element_at("pts", kf + 1).getField("v"))
    return c_k + frac * v_next


def redistribute_curve(by_hour: DataFrame, typical: DataFrame, new_hours: int = 12) -> DataFrame:
    """Resample each store's N-hour curve to ``new_hours`` slots.

    The curve is read as cumulative from (0, 0), linear between whole hours,
    and sampled at j*N/M; each slot's share is the rise of the cumulative
    curve across it, so a store's shares add to its total.
    """
    m = int(new_hours)
    if m < 1:
        raise ValueError("new_hours must be at least 1")
    slot = F.col("slot")
    slots = cumulative_curves(by_hour, typical).select("*", F.explode(F.sequence(F.lit(1), F.lit(m))).alias("slot"))
    return slots.select(
        "store_id",
        slot.cast("int").alias("slot"),
        (cumulative_at(slot, F.lit(m)) - cumulative_at(slot - 1, F.lit(m))).alias("share"),
        cumulative_at(slot, F.lit(m)).alias("cum_share"),
    )


def hourly_store_goals(
    goals: DataFrame, first_hours: DataFrame, typical: DataFrame, by_hour: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Each store-day's goal spread over its opening hours by the store's curve.

    A day without usable hours of its own takes the typical ones; without
    those it is left out. The curve is resampled to the day's number of
    hours, so its hourly goals add to the store goal. They are NULL if the
    store has no curve or one that adds to 0.
    """
    keys = ["store_id", "business_date"]
    opens, closes = F.hour("open_time"), F.hour("close_time")
    own = F.coalesce((opens > 0) & (closes > opens), F.lit(False))
    days = (
        goals.select(*keys, "store_goal")
        .join(first_hours.select(*keys, "open_time", "close_time"), keys, "left")
        .join(typical, "store_id", "left")
        .select(
            *keys,
            "store_goal",
            F.when(own, opens).otherwise(F.col("open_hour")).alias("opens"),
            F.when(own, closes).otherwise(F.col("close_hour")).alias("closes"),
        )
        .filter(F.col("closes") > F.col("opens"))
        .join(cumulative_curves(by_hour, typical), "store_id", "left")
    )
    slot, slots, goal = F.col("slot"), F.col("closes") - F.col("opens"), F.col("store_goal").cast("double")
    total = F.element_at("pts", -1).getField("c")
    until = cumulative_at(slot, slots)
    actual = hourly.groupBy(*keys, F.hour("sales_hour").alias("hour")).agg(F.sum("net_sales").alias("net_sales"))
    return (
        days.withColumn("slot", F.explode(F.sequence(F.lit(1), slots)))
        .select(
            *keys,
            (F.col("opens") + slot - 1).cast("int").alias("hour"),
            "store_goal",
            F.try_divide(goal * (until - cumulative_at(slot - 1, slots)), total).alias("hourly_goal"),
            F.try_divide(goal * until, total).alias("cum_goal"),
        )
        .join(actual, [*keys, "hour"], "left")
        .withColumn("net_sales", F.coalesce("net_sales", F.lit(0)).cast("decimal(28,2)"))
        .select(*keys, "hour", "store_goal", "hourly_goal", "cum_goal", "net_sales")
    )


def seasonal_curve_backtest(curve: DataFrame, split: dt.date | None = None) -> DataFrame:
    """Errors of yearly, monthly and weekly curves on the days from ``split`` on.

    Each curve is a mean over the days before; a month or week without any
    takes the store's mean, and hours without that are left out.
    """
    rows = curve.filter(F.col("hour").isNotNull() & F.col("pct_daily_sales").isNotNull())
    later = F.col("business_date") >= F.lit(split or config.HOLDOUT_START)
    tested = rows.filter(later)
    for level, keys in CURVE_LEVELS.items():
        means = rows.filter(~later).groupBy(*keys).agg(F.avg("pct_daily_sales").alias(f"mean_{level}"))
        tested = tested.join(means, list(keys), "inner" if level == "store" else "left")
    levels = [
        F.struct(
            F.lit(level).alias("curve_level"),
            (F.col("pct_daily_sales") - F.coalesce(f"mean_{level}", "mean_store")).alias("error"),
        )
        for level in CURVE_LEVELS
    ]
    errors = tested.select("store_id", F.explode(F.array(*levels)).alias("e")).select("store_id", "e.*")
    return errors.groupBy("store_id", "curve_level").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
    )


def shift_sales_share(latest: DataFrame, by_hour: DataFrame) -> DataFrame:
    """Share of a store's day covered by each shift, from the mean curve.

    C(h) sums the mean hourly shares below hour h; a shift [s, e) gets
    C(e) - C(s), wrapping past midnight when e < s. Each store's C is one
    25-entry array, so the schedule side is joined once on store.
    """
    hours = by_hour.filter(F.col("hour").isNotNull()).select("store_id", "hour", F.coalesce("pct_daily_sales", F.lit(0.0)).alias("v"))
    below = lambda h: F.aggregate(F.filter("pts", lambda p: p["hour"] < h), F.lit(0.0), lambda c, p: c + p["v"])
    cum = (
        hours.groupBy("store_id")
        .agg(F.sort_array(F.collect_list(F.struct("hour", "v"))).alias("pts"))
        .select("store_id", F.transform(F.sequence(F.lit(0), F.lit(24)), below).alias("cum"))
    )
    s, e = F.hour("shift_start"), F.hour("shift_end")

    def c_at(hcol):
        return F.coalesce(F.element_at("cum", hcol + 1), F.lit(0.0))

    share = F.when(F.col("shift_start").isNull() | F.col("shift_end").isNull(), F.lit(None).cast("double")).when(
        e >= s, c_at(e) - c_at(s)
    ).otherwise(c_at(F.lit(24)) - c_at(s) + c_at(e))
    return latest.join(cum, "store_id", "left").select("store_id", "business_date", "associate_id", share.alias("shift_share"))


def shift_hours(latest: DataFrame) -> DataFrame:
    """One row per clock hour covered by each shift with known times: hours
    [s, e) of the shift's start and end hours, wrapping past midnight when
    e < s (at most 24 rows per shift)."""
    s, e = F.hour("shift_start"), F.hour("shift_end")
    empty = F.array().cast("array<int>")
    # sequence(a, a - 1) would count down, so empty ranges are spelled out.
    after_midnight = F.when(e > 0, F.sequence(F.lit(0), e - 1)).otherwise(empty)
    hours = (
        F.when(e == s, empty)
        .when(e > s, F.sequence(s, e - 1))
        .otherwise(F.concat(F.sequence(s, F.lit(23)), after_midnight))
    )
    timed = latest.filter(F.col("shift_start").isNotNull() & F.col("shift_end").isNotNull())
    return timed.select("store_id", "business_date", "associate_id", F.explode(hours).alias("hour"))


def shift_coverage_by_hour(latest: DataFrame, by_hour: DataFrame) -> DataFrame:
    """Scheduled associates per store, date and clock hour next to the
    store's mean share of daily sales in that hour."""
    counts = shift_hours(latest).groupBy("store_id", "business_date", "hour").agg(
        F.count(F.lit(1)).alias("scheduled_associates")
    )
    curve = by_hour.filter(F.col("hour").isNotNull()).select(
        "store_id", "hour", F.col("pct_daily_sales").alias("mean_sales_share")
    )
    return counts.join(curve, ["store_id", "hour"], "left").select(
        "store_id", "business_date", F.col("hour").cast("int").alias("hour"), "scheduled_associates", "mean_sales_share"
    )

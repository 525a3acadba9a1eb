"""Associate-day panel jobs: goal days, shift features, corrected hours,
calendar and tenure features, trailing history and the full panel."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepace import config
from storepace.functions.columns import safe_ratio
from storepace.operators import features, profiling
from storepace.plans import inputs
from storepace.plans.stored_panel import stored_panel_rows
from storepace.session import work_dir

BASE = inputs.PANEL_BASE_CTES

GOAL_DAYS_WITH_SALES_SQL = inputs.with_ctes(
    (inputs.DAILY_SALES_CTE, inputs.FIRST_SALE_CTE, inputs.GOAL_DAYS_CTE), "SELECT * FROM goal_days"
)

SHIFT_FEATURES_SQL = inputs.with_ctes(
    (inputs.LATEST_SCHEDULES_CTE, inputs.TYPICAL_STORE_HOURS_CTE, inputs.SHIFT_FEATURES_CTE),
    "SELECT * FROM shift_features",
)

CORRECTED_GOAL_HOURS_SQL = inputs.with_ctes(BASE, f"SELECT {inputs.CORRECTED_SELECT} FROM corrected")

PANEL_SLICE_SQL = CORRECTED_GOAL_HOURS_SQL

CALENDAR_CTE = """calendar AS (
  SELECT store_id, business_date, associate_id,
         CAST(month(business_date) AS INTEGER) AS month,
         CAST(year(business_date) AS INTEGER) AS year,
         CAST(dayofweek(business_date) AS INTEGER) AS day_of_week,
         CAST(weekofyear(business_date) AS INTEGER) AS week_of_year,
         tenure_months,
         log10(CAST(tenure_months AS DOUBLE) + 1.0) AS log_tenure,
         CAST(least(tenure_months, 24) AS INTEGER) AS tenure_months_capped,
         log10(CAST(least(tenure_months, 24) AS DOUBLE) + 1.0) AS log_tenure_capped,
         CAST(is_long_tenure AS DOUBLE) * log10(CAST(tenure_months AS DOUBLE) + 1.0) AS long_tenure_x_log_tenure,
         CASE WHEN tenure_months <= 1 THEN '0_30d' WHEN tenure_months <= 3 THEN '31_90d'
              WHEN tenure_months <= 6 THEN '91_180d' ELSE '180d_plus' END AS tenure_bucket,
         CAST(CASE WHEN month(first_sale_date) IN (11, 12) THEN 1 ELSE 0 END AS INTEGER) AS seasonal_hire,
         CAST(CASE WHEN month(business_date) IN (11, 12) THEN 1 ELSE 0 END AS INTEGER) AS is_holiday_season,
         CAST(CASE WHEN dayofweek(business_date) IN (5, 6, 0) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
  FROM (SELECT *, CAST(12 * (year(business_date) - year(first_sale_date))
                       + month(business_date) - month(first_sale_date) AS INTEGER) AS tenure_months
        FROM goal_days) t)"""

PANEL_CALENDAR_TENURE_SQL = inputs.with_ctes(
    (inputs.DAILY_SALES_CTE, inputs.FIRST_SALE_CTE, inputs.GOAL_DAYS_CTE, CALENDAR_CTE), "SELECT * FROM calendar"
)

CYCLICAL_CALENDAR_FEATURES_SQL = inputs.with_ctes(
    (inputs.DAILY_SALES_CTE, inputs.FIRST_SALE_CTE, inputs.GOAL_DAYS_CTE),
    """SELECT store_id, business_date, associate_id,
       sin(2 * pi() * CAST(dayofweek(business_date) AS DOUBLE) / 7) AS dow_sin,
       cos(2 * pi() * CAST(dayofweek(business_date) AS DOUBLE) / 7) AS dow_cos,
       sin(2 * pi() * CAST(month(business_date) AS DOUBLE) / 12) AS month_sin,
       cos(2 * pi() * CAST(month(business_date) AS DOUBLE) / 12) AS month_cos,
       sin(2 * pi() * CAST(weekofyear(business_date) AS DOUBLE) / 52) AS week_sin,
       cos(2 * pi() * CAST(weekofyear(business_date) AS DOUBLE) / 52) AS week_cos,
       ln(1.0 + CAST(date_diff('day', first_sale_date, business_date) AS DOUBLE)) AS log_tenure_days
FROM goal_days""",
)

COUNT_ENCODE_CATEGORIES_SQL = inputs.with_ctes(
    BASE,
    """SELECT store_id, business_date, associate_id,
       CASE WHEN store_id IS NULL THEN NULL ELSE COUNT(*) OVER (PARTITION BY store_id) END AS store_id_count,
       CASE WHEN associate_id IS NULL THEN NULL ELSE COUNT(*) OVER (PARTITION BY associate_id) END AS associate_id_count
FROM corrected""",
)


def _frame(w: int) -> str:
    return f"ORDER BY business_date RANGE BETWEEN INTERVAL {7 * w} DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING"


def _attainment_sql(w: int, key: str, suffix: str) -> str:
    f = f"(PARTITION BY {key} {_frame(w)})"
    return (
        f"CASE WHEN COUNT(*) OVER {f} = 0 OR SUM(goal) OVER {f} IS NULL THEN NULL "
        f"WHEN SUM(goal) OVER {f} = 0 THEN -1.0 "
        f"ELSE CAST(SUM(gross_sales) OVER {f} AS DOUBLE) / CAST(SUM(goal) OVER {f} AS DOUBLE) - 1.0 END "
        f"AS attainment_{w}w{suffix}"
    )


def _spgh_sql(w: int, key: str, suffix: str) -> str:
    f = f"(PARTITION BY {key} {_frame(w)})"
    return (
        f"CASE WHEN COUNT(spgh) OVER {f} = 0 THEN NULL "
        f"ELSE CAST(SUM(spgh) OVER {f} AS DOUBLE) / CAST(COUNT(spgh) OVER {f} AS DOUBLE) END AS spgh_{w}w{suffix}"
    )


ROLLING_ATTAINMENT_SQL = inputs.with_ctes(
    BASE,
    "SELECT store_id, business_date, associate_id, "
    + ", ".join(
        _attainment_sql(w, k, s) for w in (2, 4, 8, 16, 32) for k, s in (("associate_id", ""), ("store_id", "_store"))
    )
    + " FROM corrected",
)


def _smooth_sql(w: int) -> str:
    a, s, wt = f"spgh_{w}w", f"spgh_{w}w_store", f"weight_{w}w"
    return (
        f"{a}, {s}, exposure_hours_{w}w, {wt}, "
        f"CASE WHEN {a} IS NOT NULL AND {s} IS NOT NULL THEN {wt} * {a} + (1.0 - {wt}) * {s} "
        f"ELSE COALESCE({a}, {s}) END AS spgh_{w}w_smooth"
    )


ROLLING_SPGH_SMOOTHED_SQL = inputs.with_ctes(
    BASE
    + (
        "spgh_windows AS (SELECT store_id, business_date, associate_id, "
        + ", ".join(
            _spgh_sql(w, "associate_id", "")
            + ", "
            + _spgh_sql(w, "store_id", "_store")
            + f", CAST(SUM(goal_hours_corrected) OVER (PARTITION BY associate_id {_frame(w)}) AS DOUBLE)"
            f" AS exposure_hours_{w}w"
            for w in (2, 4, 8, 16, 32)
        )
        + " FROM corrected)",
        "spgh_weights AS (SELECT *, "
        + ", ".join(f"exposure_hours_{w}w / (exposure_hours_{w}w + 40.0) AS weight_{w}w" for w in (2, 4, 8, 16, 32))
        + " FROM spgh_windows)",
    ),
    "SELECT store_id, business_date, associate_id, "
    + ", ".join(_smooth_sql(w) for w in (2, 4, 8, 16, 32))
    + " FROM spgh_weights",
)

TRIM_UPPER_QUANTILE_SQL = inputs.with_ctes(
    BASE,
    f"""SELECT {inputs.CORRECTED_SELECT} FROM corrected
WHERE CAST(spgh AS DOUBLE) < (SELECT quantile_cont(CAST(spgh AS DOUBLE), 0.99999) FROM corrected WHERE spgh IS NOT NULL)""",
)

ROLLING_ATTAINMENT_COLUMNS = ["store_id", "business_date", "associate_id"] + [
    f"attainment_{w}w{s}" for w in (2, 4, 8, 16, 32) for s in ("", "_store")
]
ROLLING_SPGH_COLUMNS = ["store_id", "business_date", "associate_id"] + [
    f"{m}_{w}w{s}"
    for w in (2, 4, 8, 16, 32)
    for m, s in (("spgh", ""), ("spgh", "_store"), ("exposure_hours", ""), ("weight", ""), ("spgh", "_smooth"))
]

# The 19 model inputs, by how they are encoded.
TARGET_ENCODED = ("associate_id", "store_id", "channel", "region", "tenure_bucket")
ONE_HOT = ("day_of_week",)
NUMERIC = (
    "tenure_months_capped",
    "long_tenure_x_log_tenure",
    "log_tenure_capped",
    "hours_since_open",
    "store_goal",
    "is_holiday_season",
    "is_weekend",
    "is_long_tenure",
    "spgh_2w_smooth",
    "spgh_4w_smooth",
    "spgh_8w_smooth",
    "spgh_16w_smooth",
    "spgh_32w_smooth",
)
MODEL_INPUTS = TARGET_ENCODED + ONE_HOT + NUMERIC


def goal_days_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal days of selling associates with both sales feeds and tenure attached."""
    return inputs.goal_days(spark, data_dir)


def shift_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-hour shift features of each latest schedule against typical store hours."""
    return inputs.shift_rows(spark, data_dir)


def corrected_goal_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal hours capped by shift and open span, with gross sales per corrected hour."""
    return inputs.corrected_rows(spark, data_dir).select(*inputs.CORRECTED_COLUMNS)


def panel_calendar_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, tenure and season features of each goal day."""
    return features.calendar_tenure_features(inputs.goal_days(spark, data_dir)).select(
        "store_id",
        "business_date",
        "associate_id",
        "month",
        "year",
        "day_of_week",
        "week_of_year",
        "tenure_months",
        "log_tenure",
        "tenure_months_capped",
        "log_tenure_capped",
        "long_tenure_x_log_tenure",
        "tenure_bucket",
        "seasonal_hire",
        "is_holiday_season",
        "is_weekend",
    )


def cyclical_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine/cosine calendar encodings and log tenure days of each goal day."""
    return features.cyclical_calendar_features(inputs.goal_days(spark, data_dir)).select(
        "store_id", "business_date", "associate_id", "dow_sin", "dow_cos", "month_sin", "month_cos",
        "week_sin", "week_cos", "log_tenure_days",
    )


def count_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and associate ids of panel rows replaced by their frequencies."""
    rows = inputs.corrected_rows(spark, data_dir).select("store_id", "business_date", "associate_id")
    return features.count_encode(rows).select(
        "store_id", "business_date", "associate_id", "store_id_count", "associate_id_count"
    )


def rolling_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 2-32 week goal attainment by associate and by store."""
    from storepace.operators.rolling import rolling_history

    return rolling_history(inputs.corrected_rows(spark, data_dir)).select(*ROLLING_ATTAINMENT_COLUMNS)


def rolling_spgh_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing sales per goal hour by associate and store, blended by exposure."""
    from storepace.operators.rolling import rolling_history

    return rolling_history(inputs.corrected_rows(spark, data_dir)).select(*ROLLING_SPGH_COLUMNS)


def in_slice(
    start: dt.date | None = None,
    end: dt.date | None = None,
    stores: Sequence[str] | None = None,
    associates: Sequence[str] | None = None,
) -> Column:
    """Whether a row is in an inclusive date range and optional id lists (absent = all)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("business_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("business_date") <= F.lit(end))
    if stores is not None:
        cond = cond & F.col("store_id").isin(list(stores))
    if associates is not None:
        cond = cond & F.col("associate_id").isin(list(associates))
    return cond


def panel_slice(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    stores: Sequence[str] | None = None,
    associates: Sequence[str] | None = None,
) -> DataFrame:
    """Corrected panel rows for a date range and optional store and associate lists.

    The slice is taken from the goal rows as they are read, so only its own
    days are joined and computed.
    """
    days = inputs.goal_days(spark, data_dir, where=in_slice(start, end, stores, associates))
    return features.corrected_goal_hours(days, inputs.shift_rows(spark, data_dir)).select(*inputs.CORRECTED_COLUMNS)


def trim_upper_quantile(spark: SparkSession, data_dir: str, q: float = 0.99999) -> DataFrame:
    """Panel rows whose spgh is below its q quantile over all rows."""
    return profiling.trim_upper_quantile(corrected_goal_hours(spark, data_dir), "spgh", q)


def training_frame(panel: DataFrame) -> DataFrame:
    """Gate panel rows for training and project date, target and the 19 inputs."""
    ghc = F.col("goal_hours_corrected")
    gated = panel.filter(
        (ghc >= config.MIN_TRAIN_HOURS)
        & (ghc <= config.MAX_TRAIN_HOURS)
        & (F.col("store_goal") > 0)
        & F.col("hours_since_open").isNotNull()
        & F.col("channel").isNotNull()
    )
    keep = ["business_date", "spgh", *MODEL_INPUTS]
    extra = [c for c in ("gross_sales", "goal", "goal_hours_corrected") if c in panel.columns]
    return gated.select(*keep, *extra)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows that pass the training gates, with date, target and inputs."""
    return training_frame(inputs.panel_rows(spark, data_dir)).select("business_date", "spgh", *MODEL_INPUTS)


def build_associate_panel(spark: SparkSession, data_dir: str, table: str = "ASSOCIATE_PANEL") -> DataFrame:
    """Build the associate-day panel and overwrite it as a catalog table."""
    from storepace.sources.files import save_table

    save_table(stored_panel_rows(spark, data_dir), table)
    return spark.table(table)


def build_sales_panel(spark: SparkSession, data_dir: str, start: dt.date = config.ANALYSIS_START) -> DataFrame:
    """Panel driven by sales days of complete-tenure associates.

    Daily sales of associates whose first sale is on or after ``start``,
    LEFT-joined to goals, the second feed and schedules from the first goal
    day on, with shift features, time-of-day buckets and corrected goal hours;
    nothing is zero-filled, so a sales day without a goal or a schedule stays
    and has NULL goal or shift columns.
    """
    from storepace.operators import hours, sales

    txn = inputs.source(spark, data_dir, "txn_lines")
    first = sales.first_sale(txn).filter(F.col("first_sale_date") >= F.lit(start))
    daily = sales.associate_daily_sales(txn).join(first, "associate_id")
    goals = inputs.source(spark, data_dir, "associate_goals").select(*features.GOAL_COLUMNS)
    sec = inputs.source(spark, data_dir, "secondary_sales").withColumnRenamed("net_sales", "net_sales_secondary")
    latest = inputs.latest_schedule_rows(spark, data_dir).filter(
        F.col("business_date") >= F.lit(config.GOAL_START)
    )
    shifts = features.time_of_day(hours.shift_features(latest, inputs.typical_hours(spark, data_dir)))
    keys = ["store_id", "business_date", "associate_id"]
    days = daily.join(goals, keys, "left").join(sec, keys, "left")
    out = features.corrected_goal_hours(days, shifts).join(inputs.store_attributes(spark, data_dir), "store_id", "left")
    return features.calendar_tenure_features(out)


TENURE_PRODUCTIVITY_CURVE_SQL = inputs.with_ctes(
    (
        inputs.DAILY_SALES_CTE,
        inputs.FIRST_SALE_CTE,
        inputs.LATEST_SCHEDULES_CTE,
        inputs.TYPICAL_STORE_HOURS_CTE,
        inputs.SHIFT_FEATURES_CTE,
        """selling_days AS (
  SELECT d.*, 12 * (year(d.business_date) - year(f.first_sale_date)) + month(d.business_date) - month(f.first_sale_date)
              AS tenure_months,
         CASE WHEN s.store_id IS NULL THEN NULL WHEN s.hours_since_open <= 3 THEN 'Morning'
              WHEN s.hours_since_open <= 6 THEN 'Midday' WHEN s.hours_since_open <= 9 THEN 'Evening'
              ELSE 'Closing' END AS time_of_day,
         CASE WHEN g.goal_hours > s.shift_duration THEN s.shift_duration
              WHEN g.goal_hours > s.max_possible_hours THEN s.max_possible_hours ELSE g.goal_hours END AS hours
  FROM daily_sales d
  JOIN first_sale f ON f.associate_id = d.associate_id AND f.first_sale_date >= DATE '2020-01-01'
  LEFT JOIN associate_goals g ON g.business_date = d.business_date AND g.store_id = d.store_id
                             AND g.associate_id = d.associate_id AND g.business_date >= DATE '2025-11-01'
  LEFT JOIN shift_features s ON s.business_date = d.business_date AND s.store_id = d.store_id
                            AND s.associate_id = d.associate_id AND s.business_date > DATE '2025-11-01')""",
    ),
    """SELECT CAST(tenure_months AS INTEGER) AS tenure_months, time_of_day, COUNT(*) AS n_rows,
       COUNT(DISTINCT associate_id) AS associates, CAST(SUM(gross_sales) AS DECIMAL(38,2)) AS gross_sales,
       CAST(SUM(CASE WHEN hours > 0 THEN hours END) AS DECIMAL(28,2)) AS goal_hours,
       CAST(SUM(CASE WHEN hours > 0 THEN COALESCE(gross_sales, 0) END) AS DOUBLE)
         / CAST(SUM(CASE WHEN hours > 0 THEN hours END) AS DOUBLE) AS sales_per_goal_hour
FROM selling_days GROUP BY tenure_months, time_of_day""",
)


def tenure_productivity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per goal hour by months since the first sale and time of day.

    Covers all selling days of associates whose whole history is known; days
    without a goal or a shift count as such, with NULL hours or time of day.
    """
    from storepace.operators import sales

    txn = inputs.source(spark, data_dir, "txn_lines")
    first = sales.first_sale(txn).filter(F.col("first_sale_date") >= F.lit(config.LONG_TENURE_CUTOFF))
    date, keys = F.col("business_date"), ["store_id", "business_date", "associate_id"]
    goals = inputs.source(spark, data_dir, "associate_goals").filter(date >= F.lit(config.GOAL_START))
    shifts = features.time_of_day(inputs.shift_rows(spark, data_dir).filter(date > F.lit(config.GOAL_START)))
    days = sales.associate_daily_sales(txn).join(first, "associate_id").join(goals.select(*keys, "goal_hours"), keys, "left")
    days = features.calendar_tenure_features(features.corrected_goal_hours(days, shifts))
    hours = F.when(F.col("goal_hours_corrected") > 0, F.col("goal_hours_corrected"))
    planned = F.when(hours.isNotNull(), F.coalesce("gross_sales", F.lit(0)))
    return days.groupBy("tenure_months", "time_of_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("associate_id").alias("associates"),
        F.sum("gross_sales").cast("decimal(38,2)").alias("gross_sales"),
        F.sum(hours).cast("decimal(28,2)").alias("goal_hours"),
        safe_ratio(F.sum(planned), F.sum(hours)).alias("sales_per_goal_hour"),
    )


def export_panel_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the panel as Parquet, CSV and Arrow IPC files and as a catalog table.

    Returns one row per written output with its location and row count.
    """
    from storepace.sources.files import save_table, write_arrow, write_csv

    panel = stored_panel_rows(spark, data_dir).persist()
    base = out_dir or work_dir(spark, "exports", "panel")
    panel.write.mode("overwrite").partitionBy("year", "month").parquet(f"{base}/parquet")
    write_csv(panel, f"{base}/csv")
    write_arrow(panel, f"{base}/arrow")
    save_table(panel, "ASSOCIATE_PANEL_EXPORT")
    n = panel.count()
    panel.unpersist()
    rows = [(f"{base}/parquet", "parquet", n), (f"{base}/csv", "csv", n), (f"{base}/arrow", "arrow", n),
            ("ASSOCIATE_PANEL_EXPORT", "table", n)]
    return spark.createDataFrame(rows, "location string, format string, row_count bigint")

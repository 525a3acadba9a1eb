"""Goal-day rows and their scalar features.

The goal day (one ``associate_goals`` row with goal hours) is the grain of
the panel. Repeated goal rows are kept as they occur.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepace import config
from storepace.functions.columns import weekday_sunday0
from storepace.operators.hours import PANEL_KEY

GOAL_COLUMNS = (
    "store_id",
    "business_date",
    "associate_id",
    "finance_goal",
    "store_goal",
    "rostered_hours",
    "goal_hours",
    "goal",
)


def scheduled_goal_days(goals: DataFrame, goal_start: dt.date | None = None) -> DataFrame:
    """Goal rows on or after the goal start with positive goal hours."""
    start = goal_start or config.GOAL_START
    return goals.filter((F.col("business_date") >= F.lit(start)) & (F.col("goal_hours") > 0))


def goal_days_with_sales(
    goals: DataFrame,
    daily_sales: DataFrame,
    secondary: DataFrame,
    first_sales: DataFrame,
    goal_start: dt.date | None = None,
) -> DataFrame:
    """Goal days of associates who have sold, with both sales feeds attached.

    Missing primary sales become 0; the second feed stays NULL when absent
    and a repeated key there repeats the goal row once per match. All sides
    grow with the number of stores and are far larger in memory than their
    files suggest, so none of them is broadcast.
    """
    days = scheduled_goal_days(goals, goal_start).select(*GOAL_COLUMNS)
    sec = secondary.select(*PANEL_KEY, F.col("net_sales").alias("net_sales_secondary"))
    return (
        days.join(first_sales.hint("merge"), "associate_id")
        .filter(F.col("first_sale_date") <= F.col("business_date"))
        .join(daily_sales.hint("merge"), list(PANEL_KEY), "left")
        .join(sec.hint("merge"), list(PANEL_KEY), "left")
        .select(
            *GOAL_COLUMNS,
            F.coalesce("net_sales", F.lit(0)).cast("decimal(28,2)").alias("net_sales"),
            F.coalesce("gross_sales", F.lit(0)).cast("decimal(28,2)").alias("gross_sales"),
            "net_sales_secondary",
            "first_sale_date",
            "is_long_tenure",
        )
    )


def capped_goal_hours() -> Column:
    """Goal hours cut to the shift's length, else to the open span (the first that is shorter)."""
    gh, sd, mp = F.col("goal_hours"), F.col("shift_duration"), F.col("max_possible_hours")
    return F.when(gh > sd, sd).when(gh > mp, mp).otherwise(gh).cast("decimal(18,2)")


def corrected_goal_hours(goal_days: DataFrame, shifts: DataFrame) -> DataFrame:
    """Cap goal hours by shift length, then by the open span; add spgh.

    The first true branch wins (goal 12, shift 10, span 8 gives 10). spgh is
    gross sales per corrected hour rounded half away from zero in exact
    decimal arithmetic, 0 when the corrected hours are 0.
    """
    ghc = F.col("goal_hours_corrected")
    spgh = F.when(ghc == 0, F.lit(0)).otherwise(
        F.round(F.col("gross_sales") / F.nullif(ghc, F.lit(0)), 2)
    ).cast("decimal(18,2)")
    return (
        goal_days.join(shifts.hint("merge"), list(PANEL_KEY), "left")
        .withColumn("goal_hours_corrected", capped_goal_hours())
        .withColumn("spgh", spgh)
    )


def calendar_tenure_features(df: DataFrame) -> DataFrame:
    """Calendar, tenure and season features of goal days."""
    d, f = F.col("business_date"), F.col("first_sale_date")
    tm = F.col("tenure_months")
    def log10p(c):
        return F.log10(c.cast("double") + F.lit(1.0))

    return df.withColumns(
        {
            "month": F.month(d),
            "year": F.year(d),
            "day_of_week": weekday_sunday0(d),
            "week_of_year": F.weekofyear(d),
            "tenure_months": (12 * (F.year(d) - F.year(f)) + F.month(d) - F.month(f)).cast("int"),
        }
    ).withColumns(
        {
            "log_tenure": log10p(tm),
            "tenure_months_capped": F.least(tm, F.lit(24)).cast("int"),
        }
    ).withColumns(
        {
            "log_tenure_capped": log10p(F.col("tenure_months_capped")),
            "long_tenure_x_log_tenure": F.col("is_long_tenure").cast("double") * F.col("log_tenure"),
            "tenure_bucket": F.when(tm <= 1, "0_30d")
            .when(tm <= 3, "31_90d")
            .when(tm <= 6, "91_180d")
            .otherwise("180d_plus"),
            "seasonal_hire": F.when(F.month(f).isin(11, 12), 1).otherwise(0).cast("int"),
            "is_holiday_season": F.when(F.month(d).isin(11, 12), 1).otherwise(0).cast("int"),
            "is_weekend": F.when(weekday_sunday0(d).isin(5, 6, 0), 1).otherwise(0).cast("int"),
        }
    )


def cyclical_calendar_features(df: DataFrame) -> DataFrame:
    """Sine/cosine of weekday, month and ISO week; log of tenure days."""
    d = F.col("business_date")
    two_pi = 2 * math.pi
    dow = weekday_sunday0(d).cast("double")
    m = F.month(d).cast("double")
    w = F.weekofyear(d).cast("double")
    return df.withColumns(
        {
            "dow_sin": F.sin(F.lit(two_pi) * dow / 7),
            "dow_cos": F.cos(F.lit(two_pi) * dow / 7),
            "month_sin": F.sin(F.lit(two_pi) * m / 12),
            "month_cos": F.cos(F.lit(two_pi) * m / 12),
            "week_sin": F.sin(F.lit(two_pi) * w / 52),
            "week_cos": F.cos(F.lit(two_pi) * w / 52),
            "log_tenure_days": F.log(F.lit(1.0) + F.datediff(d, F.col("first_sale_date")).cast("double")),
        }
    )


def count_encode(df: DataFrame, cols: tuple[str, ...] = ("store_id", "associate_id")) -> DataFrame:
    """Add ``<col>_count``: how many rows share the value (NULL stays NULL).

    Counts come from a partial aggregation joined back, so a hot value costs
    one counter rather than one huge window partition.
    """
    out = df
    for c in cols:
        counts = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias(f"{c}_count"))
        out = out.join(counts, c, "left")
    return out


def time_of_day(df: DataFrame) -> DataFrame:
    """Bucket hours since open: <=3 Morning, <=6 Midday, <=9 Evening, else Closing."""
    h = F.col("hours_since_open")
    return df.withColumn(
        "time_of_day",
        F.when(h <= 3, "Morning").when(h <= 6, "Midday").when(h <= 9, "Evening").otherwise("Closing"),
    )

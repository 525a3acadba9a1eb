"""Shared derivations of the jobs: cleaned sources and the panel chain.

Each function reads only what it needs; Spark prunes columns and pushes the
filters down to the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepace.functions.columns import standin_prediction
from storepace.operators import features, hours, sales, stores
from storepace.operators.rolling import rolling_history
from storepace.session import ensure_checkpoint_dir
from storepace.sources.tables import read_source

CORRECTED_COLUMNS = (
    "store_id",
    "business_date",
    "associate_id",
    "store_goal",
    "goal",
    "goal_hours",
    "gross_sales",
    "hours_since_open",
    "shift_duration",
    "max_possible_hours",
    "goal_hours_corrected",
    "spgh",
)


def source(spark: SparkSession, data_dir: str, name: str, ordered: bool = False) -> DataFrame:
    return read_source(spark, data_dir, name, with_source_order=ordered)


def latest_schedule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return hours.latest_schedules(source(spark, data_dir, "schedules", ordered=True))


def first_store_hour_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return hours.first_store_hours(source(spark, data_dir, "store_hours", ordered=True))


def typical_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return hours.typical_store_hours(first_store_hour_rows(spark, data_dir))


def store_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.store_master(source(spark, data_dir, "staff_roster", ordered=True))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.associate_daily_sales(source(spark, data_dir, "txn_lines"))


def first_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.first_sale(source(spark, data_dir, "txn_lines"))


def goal_days(
    spark: SparkSession, data_dir: str, goal_start: dt.date | None = None, where: Column | None = None
) -> DataFrame:
    """Goal days with sales; ``where`` picks goal rows before anything is joined."""
    goals = source(spark, data_dir, "associate_goals")
    return features.goal_days_with_sales(
        goals if where is None else goals.filter(where),
        daily_sales(spark, data_dir),
        source(spark, data_dir, "secondary_sales"),
        first_sales(spark, data_dir),
        goal_start,
    )


def shift_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return hours.shift_features(latest_schedule_rows(spark, data_dir), typical_hours(spark, data_dir))


def corrected_rows(
    spark: SparkSession, data_dir: str, goal_start: dt.date | None = None, where: Column | None = None
) -> DataFrame:
    """Goal days with shift features, corrected hours and spgh: the panel base.

    The base feeds several branches of every downstream plan (row windows,
    per-key history sums, joins back), so it is computed once and cut with a
    reliable checkpoint in the shared checkpoint folder; the scans and
    shuffles of the transaction lines then run once per job, and a lost
    executor recovers from the checkpoint rather than from the raw lines.
    """
    ensure_checkpoint_dir(spark)
    base = features.corrected_goal_hours(goal_days(spark, data_dir, goal_start, where), shift_rows(spark, data_dir))
    return base.checkpoint(eager=True)


def with_standin(df: DataFrame) -> DataFrame:
    """Add ``actual`` (spgh as double) and the model-free stand-in prediction."""
    return df.withColumns(
        {"actual": F.col("spgh").cast("double"), "prediction": standin_prediction("associate_id")}
    )


def panel_rows(
    spark: SparkSession, data_dir: str, goal_start: dt.date | None = None, where: Column | None = None
) -> DataFrame:
    """The full associate-day panel: base, calendar/tenure, rolling history
    and store attributes (LEFT join, so stores without a roster stay).

    History only covers goal rows that ``where`` picks."""
    base = features.calendar_tenure_features(corrected_rows(spark, data_dir, goal_start, where))
    hist = rolling_history(base)
    return hist.join(store_attributes(spark, data_dir), "store_id", "left")


# Reference SQL (DuckDB dialect) of the shared derivations above, as named
# WITH-clause entries over the source tables. Job modules compose them into
# the reference SQL of each job; tests run both and compare.

DAILY_SALES_CTE = """daily_sales AS (
  SELECT business_date, store_id, associate_id,
         CAST(SUM(net_amount) AS DECIMAL(28,2)) AS net_sales,
         CAST(SUM(CASE WHEN credit_code = '1' THEN net_amount ELSE 0 END) AS DECIMAL(28,2)) AS gross_sales
  FROM txn_lines
  WHERE associate_id IS NOT NULL AND associate_id < '999900000'
    AND txn_ts >= TIMESTAMP '2023-01-01 00:00:00'
  GROUP BY business_date, store_id, associate_id)"""

FIRST_SALE_CTE = """first_sale AS (
  SELECT associate_id, MIN(business_date) AS first_sale_date,
         CAST(CASE WHEN MIN(business_date) < DATE '2020-01-01' THEN 1 ELSE 0 END AS INTEGER) AS is_long_tenure
  FROM txn_lines WHERE associate_id IS NOT NULL GROUP BY associate_id)"""

GOAL_DAYS_CTE = """goal_days AS (
  SELECT g.store_id, g.business_date, g.associate_id, g.finance_goal, g.store_goal,
         g.rostered_hours, g.goal_hours, g.goal,
         CAST(COALESCE(d.net_sales, 0) AS DECIMAL(28,2)) AS net_sales,
         CAST(COALESCE(d.gross_sales, 0) AS DECIMAL(28,2)) AS gross_sales,
         s.net_sales AS net_sales_secondary, f.first_sale_date, f.is_long_tenure
  FROM associate_goals g
  JOIN first_sale f ON f.associate_id = g.associate_id
  LEFT JOIN daily_sales d ON d.business_date = g.business_date AND d.store_id = g.store_id
                         AND d.associate_id = g.associate_id
  LEFT JOIN secondary_sales s ON s.store_id = g.store_id AND s.business_date = g.business_date
                             AND s.associate_id = g.associate_id
  WHERE g.business_date >= DATE '2025-11-01' AND g.goal_hours > 0
    AND f.first_sale_date <= g.business_date)"""

LATEST_SCHEDULES_CTE = """schedule_rows AS (SELECT *, row_number() OVER () AS src_pos FROM schedules),
latest_schedules AS (
  SELECT store_id, business_date, associate_id, shift_start, shift_end, shift_type, modified_at
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id, business_date, associate_id
                                     ORDER BY modified_at DESC NULLS LAST, src_pos) AS rn
        FROM schedule_rows) t
  WHERE rn = 1)"""

FIRST_STORE_HOURS_CTE = """store_hour_rows AS (SELECT *, row_number() OVER () AS src_pos FROM store_hours),
first_store_hours AS (
  SELECT store_id, business_date, open_time, close_time
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id, business_date ORDER BY src_pos) AS rn
        FROM store_hour_rows) t
  WHERE rn = 1)"""

TYPICAL_STORE_HOURS_CTE = FIRST_STORE_HOURS_CTE + """,
open_modes AS (
  SELECT store_id, h FROM (
    SELECT store_id, CAST(hour(open_time) AS INTEGER) AS h,
           row_number() OVER (PARTITION BY store_id ORDER BY COUNT(*) DESC, CAST(hour(open_time) AS INTEGER)) AS rn
    FROM first_store_hours WHERE store_id IS NOT NULL AND open_time IS NOT NULL
    GROUP BY store_id, CAST(hour(open_time) AS INTEGER)) t
  WHERE rn = 1),
close_modes AS (
  SELECT store_id, h FROM (
    SELECT store_id, CAST(hour(close_time) AS INTEGER) AS h,
           row_number() OVER (PARTITION BY store_id ORDER BY COUNT(*) DESC, CAST(hour(close_time) AS INTEGER)) AS rn
    FROM first_store_hours WHERE store_id IS NOT NULL AND close_time IS NOT NULL
    GROUP BY store_id, CAST(hour(close_time) AS INTEGER)) t
  WHERE rn = 1),
typical_store_hours AS (
  SELECT s.store_id,
         CAST(CASE WHEN o.h = 0 THEN 10 ELSE o.h END AS INTEGER) AS open_hour,
         CAST(CASE WHEN c.h = 0 THEN 20 ELSE c.h END AS INTEGER) AS close_hour
  FROM (SELECT DISTINCT store_id FROM first_store_hours WHERE store_id IS NOT NULL) s
  LEFT JOIN open_modes o ON o.store_id = s.store_id
  LEFT JOIN close_modes c ON c.store_id = s.store_id)"""

STORE_MASTER_CTE = """roster_rows AS (SELECT *, row_number() OVER () AS src_pos FROM staff_roster),
store_master AS (
  SELECT store_id, channel, region, district
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY src_pos) AS rn FROM roster_rows) t
  WHERE rn = 1)"""

SHIFT_FEATURES_CTE = """shift_features AS (
  SELECT l.store_id, l.business_date, l.associate_id, l.shift_type,
         CAST(hour(l.shift_start) AS INTEGER) AS shift_start_hour,
         CAST(hour(l.shift_end) AS INTEGER) AS shift_end_hour,
         t.open_hour, t.close_hour,
         CAST(CASE WHEN hour(l.shift_start) >= t.open_hour THEN hour(l.shift_start) - t.open_hour ELSE 0 END
              AS INTEGER) AS hours_since_open,
         CAST(CASE WHEN hour(l.shift_end) < hour(l.shift_start) THEN hour(l.shift_end) - hour(l.shift_start) + 24
                   ELSE hour(l.shift_end) - hour(l.shift_start) END AS INTEGER) AS shift_duration,
         CAST(t.close_hour - t.open_hour AS INTEGER) AS max_possible_hours
  FROM latest_schedules l LEFT JOIN typical_store_hours t ON t.store_id = l.store_id)"""

CORRECTED_CTE = """corrected_base AS (
  SELECT g.*, sf.shift_type, sf.shift_start_hour, sf.shift_end_hour, sf.open_hour, sf.close_hour,
         sf.hours_since_open, sf.shift_duration, sf.max_possible_hours,
         CAST(CASE WHEN g.goal_hours > sf.shift_duration THEN sf.shift_duration
                   WHEN g.goal_hours > sf.max_possible_hours THEN sf.max_possible_hours
                   ELSE g.goal_hours END AS DECIMAL(18,2)) AS goal_hours_corrected
  FROM goal_days g LEFT JOIN shift_features sf
    ON sf.store_id = g.store_id AND sf.business_date = g.business_date AND sf.associate_id = g.associate_id),
corrected AS (
  SELECT *,
         CAST(CASE WHEN goal_hours_corrected = 0 THEN 0 ELSE
              CAST(sign(gross_sales) * sign(goal_hours_corrected)
                   * ((2 * abs(CAST(gross_sales * 100 AS HUGEINT)) * 100 + abs(CAST(goal_hours_corrected * 100 AS HUGEINT)))
                      // (2 * abs(CAST(goal_hours_corrected * 100 AS HUGEINT)))) AS DECIMAL(20,0))
              * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(18,2)) AS spgh
  FROM corrected_base)"""

# Stand-in prediction: 100 + 10 * (associate id as a whole number mod 7).
STANDIN_PREDICTION_SQL = (
    "CASE WHEN regexp_full_match(associate_id, '[0-9]+') "
    "THEN 100.0 + 10.0 * CAST(CAST(associate_id AS HUGEINT) % 7 AS DOUBLE) END"
)

SCORED_CTE = f"""scored AS (
  SELECT *, CAST(spgh AS DOUBLE) AS actual, {STANDIN_PREDICTION_SQL} AS prediction FROM corrected)"""

PANEL_BASE_CTES = (
    DAILY_SALES_CTE,
    FIRST_SALE_CTE,
    GOAL_DAYS_CTE,
    LATEST_SCHEDULES_CTE,
    TYPICAL_STORE_HOURS_CTE,
    SHIFT_FEATURES_CTE,
    CORRECTED_CTE,
)

CORRECTED_SELECT = ", ".join(CORRECTED_COLUMNS)


def with_ctes(ctes: tuple[str, ...], select: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + select

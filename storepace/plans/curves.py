"""Hourly store sales curve jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storepace.operators import curves, sales
from storepace.operators.cleaning import first_per_key
from storepace.plans import inputs
from storepace.plans.sales import STORE_HOURLY_SALES_CTE
from storepace.session import ensure_checkpoint_dir

STORE_CURVE_CTE = """store_curve AS (
  SELECT h.store_id, h.business_date, h.sales_hour,
         CAST(hour(h.sales_hour) AS INTEGER) AS hour,
         CAST(month(h.business_date) AS INTEGER) AS month,
         CAST(dayofweek(h.business_date) AS INTEGER) AS day_of_week,
         CAST(weekofyear(h.business_date) AS INTEGER) AS week_of_year,
         h.net_sales,
         CASE WHEN SUM(h.net_sales) OVER (PARTITION BY h.store_id, h.business_date) = 0 THEN NULL
              ELSE CAST(h.net_sales AS DOUBLE)
                   / CAST(SUM(h.net_sales) OVER (PARTITION BY h.store_id, h.business_date) AS DOUBLE) END
           AS pct_daily_sales,
         CAST(CASE WHEN hour(h.sales_hour) - t.open_hour + 1 <= 1 THEN 1
                   WHEN hour(h.sales_hour) - t.open_hour + 1 >= t.close_hour - t.open_hour
                     THEN t.close_hour - t.open_hour
                   ELSE hour(h.sales_hour) - t.open_hour + 1 END AS INTEGER) AS hours_since_open_corrected,
         m.channel
  FROM store_hourly h
  JOIN typical_store_hours t ON t.store_id = h.store_id
  JOIN store_master m ON m.store_id = h.store_id
  WHERE h.business_date > DATE '2023-01-01')"""

CURVE_CTES = (STORE_HOURLY_SALES_CTE, inputs.TYPICAL_STORE_HOURS_CTE, inputs.STORE_MASTER_CTE, STORE_CURVE_CTE)


def _rollup_sql(keys: str) -> str:
    return f"""SELECT {keys},
       AVG(pct_daily_sales) AS pct_daily_sales,
       CASE WHEN COUNT(net_sales) = 0 THEN NULL ELSE CAST(SUM(net_sales) AS DOUBLE) / COUNT(net_sales) END AS net_sales,
       AVG(CAST(hours_since_open_corrected AS DOUBLE)) AS hours_since_open_corrected
FROM store_curve GROUP BY {keys}"""


BUILD_STORE_CURVE_SQL = inputs.with_ctes(CURVE_CTES, "SELECT * FROM store_curve")
STORE_CURVE_BY_STORE_HOUR_SQL = inputs.with_ctes(CURVE_CTES, _rollup_sql("store_id, hour"))
STORE_CURVE_BY_WEEK_HOUR_SQL = inputs.with_ctes(CURVE_CTES, _rollup_sql("store_id, week_of_year, hour"))
STORE_CURVE_BY_MONTH_HOUR_SQL = inputs.with_ctes(CURVE_CTES, _rollup_sql("store_id, month, hour"))

BY_HOUR_CTE = "by_hour AS (" + _rollup_sql("store_id, hour") + ")"

CUMULATIVE_CTES = (
    BY_HOUR_CTE,
    """spans AS (
  SELECT store_id, open_hour, close_hour - open_hour AS n FROM typical_store_hours
  WHERE close_hour - open_hour >= 1)""",
    """pts AS (
  SELECT s.store_id, s.n, k.k, COALESCE(c.pct_daily_sales, 0.0) AS v
  FROM spans s
  JOIN (SELECT unnest(range(1, 25)) AS k) k ON k.k <= s.n
  LEFT JOIN by_hour c ON c.store_id = s.store_id AND c.hour = s.open_hour + k.k - 1)""",
    """cum AS (
  SELECT *, SUM(v) OVER (PARTITION BY store_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM pts)""",
)

REDISTRIBUTE_STORE_CURVE_SQL = inputs.with_ctes(
    CURVE_CTES
    + CUMULATIVE_CTES
    + (
        """evals AS (
  SELECT s.store_id, s.n, j.slot, e.which,
         CAST((j.slot - e.which) * s.n AS DOUBLE) / 12.0 AS x
  FROM spans s
  JOIN (SELECT unnest(range(1, 13)) AS slot) j ON TRUE
  JOIN (SELECT unnest([0, 1]) AS which) e ON TRUE)""",
        """cvals AS (
  SELECT e.store_id, e.slot, e.which,
         COALESCE(ck.c, 0.0) + (e.x - floor(e.x)) * COALESCE(vn.v, 0.0) AS cx
  FROM evals e
  LEFT JOIN cum ck ON ck.store_id = e.store_id AND ck.k = CAST(floor(e.x) AS INTEGER)
  LEFT JOIN cum vn ON vn.store_id = e.store_id AND vn.k = CAST(floor(e.x) AS INTEGER) + 1)""",
    ),
    """SELECT a.store_id, CAST(a.slot AS INTEGER) AS slot, a.cx - b.cx AS share, a.cx AS cum_share
FROM cvals a JOIN cvals b ON b.store_id = a.store_id AND b.slot = a.slot AND b.which = 1
WHERE a.which = 0""",
)

SHIFT_SALES_SHARE_SQL = inputs.with_ctes(
    CURVE_CTES
    + (
        BY_HOUR_CTE,
        inputs.LATEST_SCHEDULES_CTE,
        """curve_hours AS (
  SELECT store_id, hour, COALESCE(pct_daily_sales, 0.0) AS v FROM by_hour WHERE hour IS NOT NULL)""",
        """cum AS (
  SELECT g.store_id, g.h, COALESCE(SUM(ch.v), 0.0) AS c
  FROM (SELECT s.store_id, h.h FROM (SELECT DISTINCT store_id FROM curve_hours) s
        JOIN (SELECT unnest(range(0, 25)) AS h) h ON TRUE) g
  LEFT JOIN curve_hours ch ON ch.store_id = g.store_id AND ch.hour < g.h
  GROUP BY g.store_id, g.h)""",
    ),
    """SELECT l.store_id, l.business_date, l.associate_id,
       CASE WHEN l.shift_start IS NULL OR l.shift_end IS NULL THEN NULL
            WHEN hour(l.shift_end) >= hour(l.shift_start) THEN COALESCE(ce.c, 0.0) - COALESCE(cs.c, 0.0)
            ELSE COALESCE(c24.c, 0.0) - COALESCE(cs.c, 0.0) + COALESCE(ce.c, 0.0) END AS shift_share
FROM latest_schedules l
LEFT JOIN cum cs ON cs.store_id = l.store_id AND cs.h = hour(l.shift_start)
LEFT JOIN cum ce ON ce.store_id = l.store_id AND ce.h = hour(l.shift_end)
LEFT JOIN cum c24 ON c24.store_id = l.store_id AND c24.h = 24""",
)


def store_curve_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = sales.store_hourly_sales(inputs.source(spark, data_dir, "txn_lines"))
    return curves.build_store_curve(hourly, inputs.typical_hours(spark, data_dir), inputs.store_attributes(spark, data_dir))


def build_store_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each physical store's hourly share of daily net sales, with calendar fields."""
    return store_curve_rows(spark, data_dir)


def store_curve_by_store_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly curve per store and hour over all dates."""
    return curves.curve_rollup(store_curve_rows(spark, data_dir), "store")


def store_curve_by_week_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly curve per store, ISO week and hour."""
    return curves.curve_rollup(store_curve_rows(spark, data_dir), "week")


def store_curve_by_month_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly curve per store, calendar month and hour."""
    return curves.curve_rollup(store_curve_rows(spark, data_dir), "month")


def redistribute_store_curve(spark: SparkSession, data_dir: str, new_hours: int = 12) -> DataFrame:
    """Each store's mean curve resampled from its open hours to ``new_hours`` slots."""
    by_hour = curves.curve_rollup(store_curve_rows(spark, data_dir), "store")
    return curves.redistribute_curve(by_hour, inputs.typical_hours(spark, data_dir), new_hours)


def shift_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the store's daily sales falling inside each scheduled shift."""
    by_hour = curves.curve_rollup(store_curve_rows(spark, data_dir), "store")
    return curves.shift_sales_share(inputs.latest_schedule_rows(spark, data_dir), by_hour)


SHIFT_COVERAGE_BY_HOUR_SQL = inputs.with_ctes(
    CURVE_CTES
    + (
        BY_HOUR_CTE,
        inputs.LATEST_SCHEDULES_CTE,
        """covered AS (
  SELECT l.store_id, l.business_date, h.hour
  FROM latest_schedules l
  JOIN (SELECT unnest(range(0, 24)) AS hour) h
    ON l.shift_start IS NOT NULL AND l.shift_end IS NOT NULL
   AND ((hour(l.shift_end) > hour(l.shift_start) AND h.hour >= hour(l.shift_start) AND h.hour < hour(l.shift_end))
     OR (hour(l.shift_end) < hour(l.shift_start) AND (h.hour >= hour(l.shift_start) OR h.hour < hour(l.shift_end)))))""",
    ),
    """SELECT c.store_id, c.business_date, CAST(c.hour AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS scheduled_associates,
       b.pct_daily_sales AS mean_sales_share
FROM covered c LEFT JOIN by_hour b ON b.store_id = c.store_id AND b.hour = c.hour
GROUP BY c.store_id, c.business_date, c.hour, b.pct_daily_sales""",
)


def shift_coverage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled associates per store-day and hour against the store's mean hourly sales share."""
    by_hour = curves.curve_rollup(store_curve_rows(spark, data_dir), "store")
    return curves.shift_coverage_by_hour(inputs.latest_schedule_rows(spark, data_dir), by_hour)


HOURLY_STORE_GOALS_SQL = inputs.with_ctes(
    CURVE_CTES
    + CUMULATIVE_CTES
    + (
        "goal_rows AS (SELECT *, row_number() OVER () AS src_pos FROM store_goals)",
        """first_goals AS (
  SELECT store_id, business_date, store_goal
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id, business_date ORDER BY src_pos) AS rn FROM goal_rows) t
  WHERE rn = 1)""",
        """open_days AS (
  SELECT g.*, CASE WHEN hour(f.open_time) > 0 AND hour(f.close_time) > hour(f.open_time)
                   THEN hour(f.open_time) ELSE t.open_hour END AS a,
         CASE WHEN hour(f.open_time) > 0 AND hour(f.close_time) > hour(f.open_time)
              THEN hour(f.close_time) ELSE t.close_hour END AS b
  FROM first_goals g
  LEFT JOIN first_store_hours f ON f.store_id = g.store_id AND f.business_date = g.business_date
  LEFT JOIN typical_store_hours t ON t.store_id = g.store_id)""",
        """slots AS (
  SELECT o.*, j.j, s.n FROM open_days o JOIN (SELECT unnest(range(1, 25)) AS j) j ON j.j <= o.b - o.a
  LEFT JOIN spans s ON s.store_id = o.store_id)""",
        """edges AS (
  SELECT s.*, e.which, CAST((s.j - e.which) * s.n AS DOUBLE) / (s.b - s.a) AS x
  FROM slots s JOIN (SELECT unnest([0, 1]) AS which) e ON TRUE)""",
        """shares AS (
  SELECT e.store_id, e.business_date, e.a, e.j, e.store_goal,
         SUM((1 - 2 * e.which) * (COALESCE(c.c, 0) + (e.x - floor(e.x)) * COALESCE(v.v, 0))) AS share
  FROM edges e
  LEFT JOIN cum c ON c.store_id = e.store_id AND c.k = CAST(floor(e.x) AS INTEGER)
  LEFT JOIN cum v ON v.store_id = e.store_id AND v.k = CAST(floor(e.x) AS INTEGER) + 1
  GROUP BY e.store_id, e.business_date, e.a, e.j, e.store_goal)""",
        """split AS (
  SELECT *, a + j - 1 AS hour,
         store_goal * share / nullif(SUM(share) OVER (PARTITION BY store_id, business_date), 0) AS hourly_goal
  FROM shares)""",
        """hour_net AS (
  SELECT store_id, business_date, hour(sales_hour) AS hour, SUM(net_sales) AS net_sales
  FROM store_hourly GROUP BY store_id, business_date, hour(sales_hour))""",
    ),
    """SELECT s.store_id, s.business_date, CAST(s.hour AS INTEGER) AS hour, s.store_goal, s.hourly_goal,
       SUM(s.hourly_goal) OVER (PARTITION BY s.store_id, s.business_date ORDER BY s.j) AS cum_goal,
       CAST(COALESCE(h.net_sales, 0) AS DECIMAL(28,2)) AS net_sales
FROM split s
LEFT JOIN hour_net h ON h.store_id = s.store_id AND h.business_date = s.business_date AND h.hour = s.hour""",
)

SEASONAL_CURVE_BACKTEST_SQL = inputs.with_ctes(
    CURVE_CTES
    + (
        "rated AS (SELECT * FROM store_curve WHERE hour IS NOT NULL AND pct_daily_sales IS NOT NULL)",
        "earlier AS (SELECT * FROM rated WHERE business_date < DATE '2026-01-01')",
        "by_store AS (SELECT store_id, hour, AVG(pct_daily_sales) AS p FROM earlier GROUP BY ALL)",
        "by_month AS (SELECT store_id, month, hour, AVG(pct_daily_sales) AS p FROM earlier GROUP BY ALL)",
        "by_week AS (SELECT store_id, week_of_year, hour, AVG(pct_daily_sales) AS p FROM earlier GROUP BY ALL)",
        """tested AS (
  SELECT r.store_id, r.pct_daily_sales - s.p AS e_store, r.pct_daily_sales - COALESCE(m.p, s.p) AS e_month,
         r.pct_daily_sales - COALESCE(w.p, s.p) AS e_week
  FROM rated r JOIN by_store s USING (store_id, hour)
  LEFT JOIN by_month m USING (store_id, month, hour)
  LEFT JOIN by_week w USING (store_id, week_of_year, hour)
  WHERE r.business_date >= DATE '2026-01-01')""",
    ),
    "\nUNION ALL\n".join(
        f"""SELECT store_id, '{level}' AS curve_level, COUNT(*) AS n_rows, AVG(abs(e_{level})) AS mae,
       sqrt(AVG(e_{level} * e_{level})) AS rmse FROM tested GROUP BY store_id"""
        for level in curves.CURVE_LEVELS
    ),
)


def hourly_store_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals for each opening hour of each store-day, beside the hour's actual sales."""
    ensure_checkpoint_dir(spark)
    # Hourly sales shape the curve and stand beside the goals: the lines are scanned once.
    hourly = sales.store_hourly_sales(inputs.source(spark, data_dir, "txn_lines")).checkpoint()
    typical = inputs.typical_hours(spark, data_dir)
    curve = curves.build_store_curve(hourly, typical, inputs.store_attributes(spark, data_dir))
    goals = first_per_key(inputs.source(spark, data_dir, "store_goals", ordered=True), ["store_id", "business_date"])
    first_hours = inputs.first_store_hour_rows(spark, data_dir)
    return curves.hourly_store_goals(goals, first_hours, typical, curves.curve_rollup(curve, "store"), hourly)


def seasonal_curve_backtest(spark: SparkSession, data_dir: str, split: dt.date | None = None) -> DataFrame:
    """Whether monthly or weekly curves predict later hourly shares better than one curve a year."""
    ensure_checkpoint_dir(spark)
    return curves.seasonal_curve_backtest(store_curve_rows(spark, data_dir).checkpoint(), split)

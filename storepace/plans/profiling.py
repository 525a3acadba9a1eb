"""Data-quality and distribution reports over the sources and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepace import config
from storepace.models.spec import gate
from storepace.operators import features, hours, profiling
from storepace.operators.ordering import top_k
from storepace.plans import inputs

PANEL_KEY = ["store_id", "business_date", "associate_id"]
STORE_DAY = ["store_id", "business_date"]
KEYED_TABLES = (
    ("associate_goals", PANEL_KEY),
    ("secondary_sales", PANEL_KEY),
    ("schedules", PANEL_KEY),
    ("store_hours", STORE_DAY),
    ("store_goals", STORE_DAY),
)
GOAL_VALUE_COLUMNS = ("finance_goal", "store_goal", "rostered_hours", "goal_hours", "goal")
GOAL_ALL_COLUMNS = (
    "store_id", "business_date", "associate_id", "finance_goal", "store_goal", "rostered_hours", "goal_hours", "goal",
)
# Right-closed bins of log10 tenure: upper edges and labels in bin order.
TENURE_LOG_EDGES = (0.25, 0.5, 0.75, 1.0, 1.25)
TENURE_LOG_LABELS = ("<0.25", "0.25-0.50", "0.50-0.75", "0.75-1.00", "1.00-1.25", ">1.25")


def _dup_sql(table: str, keys: list[str]) -> str:
    nn = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""SELECT '{table}' AS table_name, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS surplus_rows, CAST(MAX(n) AS BIGINT) AS max_rows_per_key
FROM (SELECT COUNT(*) AS n FROM {table} WHERE {nn} GROUP BY {', '.join(keys)}) t"""


DUPLICATE_KEY_SUMMARY_SQL = "\nUNION ALL\n".join(_dup_sql(t, k) for t, k in KEYED_TABLES)

DUPLICATE_KEY_ROWS_SQL = """
SELECT g.*, k.n_for_key
FROM associate_goals g
JOIN (SELECT store_id, business_date, associate_id, CAST(COUNT(*) AS BIGINT) AS n_for_key
      FROM associate_goals GROUP BY store_id, business_date, associate_id HAVING COUNT(*) > 1) k
  ON g.store_id IS NOT DISTINCT FROM k.store_id AND g.business_date IS NOT DISTINCT FROM k.business_date
 AND g.associate_id IS NOT DISTINCT FROM k.associate_id
ORDER BY g.store_id NULLS FIRST, g.business_date NULLS FIRST, g.associate_id NULLS FIRST
"""

DESCRIBE_GOAL_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(COUNT(x) AS BIGINT) AS count, AVG(x) AS mean, stddev_samp(x) AS stddev,
       MIN(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       MAX(x) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS x FROM associate_goals) t"""
    for c in GOAL_VALUE_COLUMNS
)

IQR_CTE = """iqr AS (
  SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
  FROM (SELECT quantile_cont(CAST(goal_hours AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(goal_hours AS DOUBLE), 0.75) AS q3
        FROM associate_goals WHERE goal_hours IS NOT NULL) t)"""

GOAL_HOURS_IQR_BOUNDS_SQL = inputs.with_ctes((IQR_CTE,), "SELECT * FROM iqr")

GOAL_HOURS_OUTLIERS_SQL = inputs.with_ctes(
    (IQR_CTE,),
    """SELECT g.* FROM associate_goals g, iqr
WHERE CAST(g.goal_hours AS DOUBLE) < iqr.lower_fence OR CAST(g.goal_hours AS DOUBLE) > iqr.upper_fence""",
)

LARGEST_GOAL_HOURS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, store_id, business_date, associate_id, finance_goal, store_goal,
       rostered_hours, goal_hours, goal
FROM (SELECT *, row_number() OVER (ORDER BY goal_hours DESC, store_id ASC NULLS LAST, business_date ASC NULLS LAST,
                                            associate_id ASC NULLS LAST) AS rank
      FROM associate_goals WHERE goal_hours IS NOT NULL) t
WHERE rank <= 20
"""

STORE_HOURS_ISSUES_SQL = """
SELECT store_id, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(DISTINCT business_date) AS BIGINT) AS n_days,
       CAST(COUNT(business_date) - COUNT(DISTINCT business_date) AS BIGINT) AS repeated_rows,
       CAST(COUNT(*) FILTER (WHERE open_time IS NULL OR close_time IS NULL) AS BIGINT) AS missing_times,
       CAST(COUNT(*) FILTER (WHERE open_time = date_trunc('day', open_time) OR close_time = date_trunc('day', close_time))
            AS BIGINT) AS zero_times,
       CAST(COUNT(*) FILTER (WHERE open_time IS NOT NULL AND close_time IS NOT NULL
                               AND open_time <> date_trunc('day', open_time) AND close_time <> date_trunc('day', close_time)
                               AND close_time <= open_time) AS BIGINT) AS inverted
FROM store_hours WHERE store_id IS NOT NULL GROUP BY store_id
"""


SPGH_HISTOGRAM_SQL = inputs.with_ctes(
    inputs.PANEL_BASE_CTES
    + (
        """rng AS (SELECT MIN(spgh) AS lo, MAX(spgh) AS hi, CAST(MAX(spgh) - MIN(spgh) AS DOUBLE) / 50.0 AS w
        FROM corrected WHERE spgh IS NOT NULL)""",
        """binned AS (
  SELECT CASE WHEN rng.w = 0 THEN 1
              ELSE least(50, CAST(floor(CAST(c.spgh - rng.lo AS DOUBLE) / rng.w) AS INTEGER) + 1) END AS bin
  FROM corrected c, rng WHERE c.spgh IS NOT NULL)""",
        "counts AS (SELECT bin, COUNT(*) AS n FROM binned GROUP BY bin)",
    ),
    """SELECT CAST(b.bin AS INTEGER) AS bin, CAST(rng.lo AS DOUBLE) + CAST(b.bin - 1 AS DOUBLE) * rng.w AS lower,
       CAST(rng.lo AS DOUBLE) + CAST(b.bin AS DOUBLE) * rng.w AS upper, CAST(COALESCE(counts.n, 0) AS BIGINT) AS n
FROM (SELECT unnest(range(1, 51)) AS bin) b CROSS JOIN rng LEFT JOIN counts ON counts.bin = b.bin""",
)

GOAL_HOURS_OVER_CAPACITY_SQL = inputs.with_ctes(
    inputs.PANEL_BASE_CTES,
    """SELECT store_id, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE goal_hours > shift_duration) AS BIGINT) AS over_shift,
       CAST(COUNT(*) FILTER (WHERE goal_hours > max_possible_hours) AS BIGINT) AS over_span,
       CAST(COUNT(*) FILTER (WHERE goal_hours_corrected <> goal_hours) AS BIGINT) AS corrected,
       CAST(COUNT(*) FILTER (WHERE hours_since_open IS NULL) AS BIGINT) AS no_schedule
FROM corrected GROUP BY store_id""",
)


def _goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.source(spark, data_dir, "associate_goals")


def duplicate_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated natural keys and surplus rows in each keyed source table."""
    parts = [profiling.duplicate_summary(inputs.source(spark, data_dir, t), k, t) for t, k in KEYED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Associate goal rows whose key occurs more than once, ordered by key."""
    rows = profiling.duplicate_rows(_goals(spark, data_dir), PANEL_KEY)
    return rows.orderBy(*[F.asc_nulls_first(k) for k in PANEL_KEY])


def describe_goal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sd, min, quartiles and max of the goal and hours columns."""
    return profiling.describe_columns(_goals(spark, data_dir), GOAL_VALUE_COLUMNS)


def goal_hours_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, IQR and 1.5-IQR fences of associate goal hours."""
    return profiling.iqr_bounds(_goals(spark, data_dir).filter(F.col("goal_hours").isNotNull()), "goal_hours")


def goal_hours_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Associate goal rows with goal hours outside the 1.5-IQR fences."""
    goals = _goals(spark, data_dir)
    bounds = profiling.iqr_bounds(goals.filter(F.col("goal_hours").isNotNull()), "goal_hours")
    return profiling.outside_fences(goals, "goal_hours", bounds).select(*GOAL_ALL_COLUMNS)


def largest_goal_hours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k goal rows with the most goal hours (a top-k, not a full sort)."""
    order = [F.desc("goal_hours"), F.asc_nulls_last("store_id"), F.asc_nulls_last("business_date"),
             F.asc_nulls_last("associate_id")]
    rows = _goals(spark, data_dir).filter(F.col("goal_hours").isNotNull()).select(*GOAL_ALL_COLUMNS)
    return top_k(rows, order, k)


def store_hours_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: missing, midnight, repeated and inverted operating hours."""
    return hours.store_hours_issues(inputs.source(spark, data_dir, "store_hours"))


def tenure_log_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal days per right-closed bin of log10 tenure months, empty bins included."""
    cal = features.calendar_tenure_features(inputs.goal_days(spark, data_dir))
    return profiling.right_closed_bins(spark, cal, "log_tenure", TENURE_LOG_EDGES, TENURE_LOG_LABELS)


def spgh_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of panel spgh between its min and max."""
    return profiling.equal_width_histogram(spark, inputs.corrected_rows(spark, data_dir), "spgh", bins)


def goal_hours_over_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, goal days whose goal hours exceed the shift or the open span."""
    rows = inputs.corrected_rows(spark, data_dir)
    gh = F.col("goal_hours")
    return rows.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(gh > F.col("shift_duration"), 1)).alias("over_shift"),
        F.count(F.when(gh > F.col("max_possible_hours"), 1)).alias("over_span"),
        F.count(F.when(F.col("goal_hours_corrected") != gh, 1)).alias("corrected"),
        F.count(F.when(F.col("hours_since_open").isNull(), 1)).alias("no_schedule"),
    )


def stratified_store_sample(spark: SparkSession, data_dir: str, n: int = 50, seed: int = 42) -> DataFrame:
    """Up to n panel stores per channel, chosen reproducibly from the seed."""
    stores = inputs.corrected_rows(spark, data_dir).select("store_id").distinct()
    master = inputs.store_attributes(spark, data_dir).select("store_id", "channel")
    return profiling.stratified_sample(stores.join(master, "store_id"), "channel", "store_id", n, seed).select(
        "channel", "store_id"
    )


def _tenure_bins_sql() -> str:
    from storepace.plans.panel import CALENDAR_CTE

    cases = " ".join(f"WHEN log_tenure <= {e!r} THEN {i + 1}" for i, e in enumerate(TENURE_LOG_EDGES))
    labels = ", ".join(f"({i + 1}, '{lab}')" for i, lab in enumerate(TENURE_LOG_LABELS))
    return inputs.with_ctes(
        (inputs.DAILY_SALES_CTE, inputs.FIRST_SALE_CTE, inputs.GOAL_DAYS_CTE, CALENDAR_CTE),
        f"""SELECT CAST(b.bin_order AS INTEGER) AS bin_order, b.bin_label, CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM (VALUES {labels}) b(bin_order, bin_label)
LEFT JOIN (SELECT CASE {cases} ELSE {len(TENURE_LOG_EDGES) + 1} END AS bin, COUNT(*) AS n
           FROM calendar WHERE log_tenure IS NOT NULL GROUP BY 1) c ON c.bin = b.bin_order""",
    )


TENURE_LOG_BINS_SQL = _tenure_bins_sql()

# Category columns of the panel and how reference SQL derives them from the goal rows.
CATEGORY_COLUMNS = {
    "store_id": "store_id",
    "associate_id": "associate_id",
    "channel": "channel",
    "region": "region",
    "district": "district",
    "tenure_bucket": "CASE WHEN tm <= 1 THEN '0_30d' WHEN tm <= 3 THEN '31_90d' WHEN tm <= 6 THEN '91_180d' ELSE '180d_plus' END",
    "month": "month(business_date)",
    "year": "year(business_date)",
    "week_of_year": "weekofyear(business_date)",
    "day_of_week": "dayofweek(business_date)",
    "seasonal_hire": "CAST(month(first_sale_date) IN (11, 12) AS INTEGER)",
    "is_holiday_season": "CAST(month(business_date) IN (11, 12) AS INTEGER)",
    "is_weekend": "CAST(dayofweek(business_date) IN (5, 6, 0) AS INTEGER)",
}

CATEGORY_LEVEL_PROFILE_SQL = inputs.with_ctes(
    inputs.PANEL_BASE_CTES
    + (
        inputs.STORE_MASTER_CTE,
        """gated AS (
  SELECT c.*, m.channel, m.region, m.district, c.business_date < DATE '2026-01-01' AS train,
         12 * (year(c.business_date) - year(c.first_sale_date)) + month(c.business_date) - month(c.first_sale_date) AS tm
  FROM corrected c JOIN store_master m ON m.store_id = c.store_id
  WHERE c.goal_hours_corrected BETWEEN 4 AND 9 AND c.store_goal > 0 AND c.hours_since_open IS NOT NULL
    AND m.channel IS NOT NULL)""",
    ),
    "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS column_name, CAST({value} AS VARCHAR) AS level, COUNT(CASE WHEN train THEN 1 END) AS train_rows,
       COUNT(CASE WHEN NOT train THEN 1 END) AS holdout_rows,
       CAST(SUM(CASE WHEN train THEN spgh END) AS DOUBLE) / COUNT(CASE WHEN train THEN spgh END) AS train_mean_spgh
FROM gated GROUP BY 2"""
        for name, value in CATEGORY_COLUMNS.items()
    ),
)


def category_level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean target of every category level, with levels only the holdout has."""
    days = features.corrected_goal_hours(inputs.goal_days(spark, data_dir), inputs.shift_rows(spark, data_dir))
    panel = features.calendar_tenure_features(days).join(inputs.store_attributes(spark, data_dir), "store_id", "left")
    is_training = F.col("business_date") < F.lit(config.HOLDOUT_START)
    return profiling.level_profile(gate(panel), list(CATEGORY_COLUMNS), "spgh", is_training)

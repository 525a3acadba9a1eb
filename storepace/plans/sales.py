"""Sales aggregation, reconciliation and store-level sales jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepace import config
from storepace.operators import sales
from storepace.operators.cleaning import first_per_key
from storepace.operators.ordering import top_k
from storepace.operators.profiling import sample_rows
from storepace.plans import inputs

ASSOCIATE_DAILY_SALES_SQL = inputs.with_ctes((inputs.DAILY_SALES_CTE,), "SELECT * FROM daily_sales")

ASSOCIATE_HOURLY_SALES_SQL = """
SELECT business_date, date_trunc('hour', txn_ts) AS sales_hour, store_id, associate_id,
       CAST(SUM(net_amount) AS DECIMAL(28,2)) AS net_sales,
       CAST(SUM(CASE WHEN credit_code = '1' THEN net_amount ELSE 0 END) AS DECIMAL(28,2)) AS gross_sales
FROM txn_lines
WHERE associate_id IS NOT NULL AND associate_id < '999900000'
  AND txn_ts >= TIMESTAMP '2023-01-01 00:00:00'
GROUP BY business_date, date_trunc('hour', txn_ts), store_id, associate_id
"""

ASSOCIATE_FIRST_SALE_SQL = inputs.with_ctes((inputs.FIRST_SALE_CTE,), "SELECT * FROM first_sale")

COMPLETE_TENURE_ASSOCIATES_SQL = inputs.with_ctes(
    (inputs.FIRST_SALE_CTE,),
    "SELECT associate_id, first_sale_date FROM first_sale WHERE first_sale_date >= DATE '2023-01-01'",
)

EARLIEST_FIRST_SALES_SQL = inputs.with_ctes(
    (inputs.FIRST_SALE_CTE,),
    """SELECT CAST(rank AS INTEGER) AS rank, associate_id, first_sale_date FROM (
  SELECT row_number() OVER (ORDER BY first_sale_date, associate_id) AS rank, associate_id, first_sale_date
  FROM first_sale) t WHERE rank <= 10""",
)

STORE_HOURLY_SALES_CTE = """store_hourly AS (
  SELECT business_date, store_id, date_trunc('hour', txn_ts) AS sales_hour,
         CAST(SUM(net_amount) AS DECIMAL(28,2)) AS net_sales
  FROM txn_lines
  WHERE store_id IS NOT NULL AND store_id > '0' AND store_id <> 'ECOM'
  GROUP BY business_date, store_id, date_trunc('hour', txn_ts))"""

STORE_HOURLY_SALES_SQL = inputs.with_ctes((STORE_HOURLY_SALES_CTE,), "SELECT * FROM store_hourly")

SALES_FEED_DIFFERENCES_CTE = """feed_differences AS (
  SELECT s.store_id, s.business_date, s.associate_id, d.net_sales AS primary_net, s.net_sales AS secondary_net,
         CAST(s.net_sales - d.net_sales AS DECIMAL(28,2)) AS difference
  FROM daily_sales d JOIN secondary_sales s
    ON s.business_date = d.business_date AND s.store_id = d.store_id AND s.associate_id = d.associate_id
  WHERE d.net_sales IS NOT NULL AND s.net_sales IS NOT NULL)"""

SALES_FEED_DIFFERENCES_SQL = inputs.with_ctes(
    (inputs.DAILY_SALES_CTE, SALES_FEED_DIFFERENCES_CTE), "SELECT * FROM feed_differences"
)

SALES_FEED_DIFFERENCE_BY_DATE_SQL = inputs.with_ctes(
    (inputs.DAILY_SALES_CTE, SALES_FEED_DIFFERENCES_CTE),
    """SELECT business_date, CAST(COUNT(*) AS BIGINT) AS n_pairs,
       CAST(SUM(difference) AS DOUBLE) / COUNT(*) AS mean_difference,
       CAST(MAX(abs(difference)) AS DECIMAL(28,2)) AS max_abs_difference
FROM feed_differences GROUP BY business_date""",
)

STORE_GOAL_ATTAINMENT_CTES = (
    "goal_rows AS (SELECT *, row_number() OVER () AS src_pos FROM store_goals)",
    """first_goals AS (
  SELECT store_id, business_date, finance_goal, store_goal
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id, business_date ORDER BY src_pos) AS rn FROM goal_rows) t
  WHERE rn = 1)""",
    """day_sales AS (
  SELECT store_id, business_date, SUM(net_amount) AS net,
         SUM(CASE WHEN credit_code = '1' THEN net_amount ELSE 0 END) AS gross
  FROM txn_lines GROUP BY store_id, business_date)""",
    """attainment AS (
  SELECT g.*, CAST(CASE WHEN s.store_id IS NULL THEN 0 ELSE s.net END AS DECIMAL(28,2)) AS net_sales,
         CAST(CASE WHEN s.store_id IS NULL THEN 0 ELSE s.gross END AS DECIMAL(28,2)) AS gross_sales
  FROM first_goals g LEFT JOIN day_sales s ON s.store_id = g.store_id AND s.business_date = g.business_date)""",
)

STORE_GOAL_ATTAINMENT_SQL = inputs.with_ctes(
    STORE_GOAL_ATTAINMENT_CTES,
    """SELECT store_id, business_date, finance_goal, store_goal, net_sales, gross_sales,
       CASE WHEN store_goal IS NULL OR store_goal = 0 THEN NULL
            ELSE CAST(net_sales AS DOUBLE) / CAST(store_goal AS DOUBLE) - 1.0 END AS manager_attainment,
       CASE WHEN finance_goal IS NULL OR finance_goal = 0 THEN NULL
            ELSE CAST(net_sales AS DOUBLE) / CAST(finance_goal AS DOUBLE) - 1.0 END AS finance_attainment
FROM attainment""",
)

DISTRICT_GOAL_ATTAINMENT_SQL = inputs.with_ctes(
    STORE_GOAL_ATTAINMENT_CTES + (inputs.STORE_MASTER_CTE,),
    """SELECT m.region, m.district, a.business_date, CAST(COUNT(*) AS BIGINT) AS n_stores,
       CAST(SUM(a.store_goal) AS DECIMAL(28,2)) AS store_goal, CAST(SUM(a.finance_goal) AS DECIMAL(28,2)) AS finance_goal,
       CAST(SUM(a.net_sales) AS DECIMAL(28,2)) AS net_sales, CAST(SUM(a.gross_sales) AS DECIMAL(28,2)) AS gross_sales,
       CASE WHEN SUM(a.store_goal) IS NULL OR SUM(a.store_goal) = 0 THEN NULL
            ELSE CAST(SUM(a.net_sales) AS DOUBLE) / CAST(SUM(a.store_goal) AS DOUBLE) - 1.0 END AS manager_attainment,
       CASE WHEN SUM(a.finance_goal) IS NULL OR SUM(a.finance_goal) = 0 THEN NULL
            ELSE CAST(SUM(a.net_sales) AS DOUBLE) / CAST(SUM(a.finance_goal) AS DOUBLE) - 1.0 END AS finance_attainment
FROM attainment a LEFT JOIN store_master m ON m.store_id = a.store_id
GROUP BY m.region, m.district, a.business_date""",
)

FEED_COVERAGE_GAPS_SQL = inputs.with_ctes(
    (
        inputs.DAILY_SALES_CTE,
        "feed_start AS (SELECT MIN(business_date) AS d0 FROM secondary_sales)",
        """p AS (SELECT DISTINCT business_date, store_id, associate_id FROM daily_sales
       WHERE business_date >= (SELECT d0 FROM feed_start))""",
        "s AS (SELECT DISTINCT business_date, store_id, associate_id FROM secondary_sales)",
    ),
    """SELECT COALESCE(p.store_id, s.store_id) AS store_id, COALESCE(p.business_date, s.business_date) AS business_date,
       CAST(COUNT(*) FILTER (WHERE p.associate_id IS NOT NULL AND s.associate_id IS NOT NULL) AS BIGINT) AS both_feeds,
       CAST(COUNT(*) FILTER (WHERE s.associate_id IS NULL) AS BIGINT) AS primary_only,
       CAST(COUNT(*) FILTER (WHERE p.associate_id IS NULL) AS BIGINT) AS secondary_only
FROM p FULL OUTER JOIN s
  ON p.business_date = s.business_date AND p.store_id = s.store_id AND p.associate_id = s.associate_id
GROUP BY 1, 2""",
)

STORE_COVERAGE_GAPS_SQL = """
WITH days AS (
  SELECT DISTINCT store_id, business_date FROM associate_goals
  WHERE business_date >= DATE '2025-11-01' AND store_id IS NOT NULL),
sold AS (SELECT DISTINCT store_id, business_date FROM txn_lines WHERE store_id IS NOT NULL)
SELECT d.store_id, CAST(COUNT(*) AS BIGINT) AS goal_days,
       CAST(COUNT(*) FILTER (WHERE s.store_id IS NULL) AS BIGINT) AS days_without_sales,
       MIN(d.business_date) AS first_goal_day, MAX(d.business_date) AS last_goal_day
FROM days d LEFT JOIN sold s ON s.store_id = d.store_id AND s.business_date = d.business_date
GROUP BY d.store_id
"""


def _txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.source(spark, data_dir, "txn_lines")


def associate_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net and gross sales per associate, store and business date."""
    return sales.associate_daily_sales(_txn(spark, data_dir))


def associate_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net and gross sales per associate, store, business date and clock hour."""
    return sales.associate_hourly_sales(_txn(spark, data_dir))


def associate_first_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each associate's first selling date over all history, with a tenure flag."""
    return sales.first_sale(_txn(spark, data_dir))


def complete_tenure_associates(
    spark: SparkSession, data_dir: str, cutoff: dt.date = config.ANALYSIS_START
) -> DataFrame:
    """Associates whose first sale is on or after the cutoff."""
    return sales.first_sale(_txn(spark, data_dir)).filter(F.col("first_sale_date") >= F.lit(cutoff)).select(
        "associate_id", "first_sale_date"
    )


def earliest_first_sales(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k associates with the earliest first sale (top-k, not a full sort)."""
    firsts = sales.first_sale(_txn(spark, data_dir)).select("associate_id", "first_sale_date")
    return top_k(firsts, [F.col("first_sale_date"), F.col("associate_id")], k)


def store_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales per physical store, business date and clock hour."""
    return sales.store_hourly_sales(_txn(spark, data_dir))


def sales_feed_difference_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = inputs.daily_sales(spark, data_dir)
    sec = inputs.source(spark, data_dir, "secondary_sales")
    return (
        daily.join(sec.withColumnRenamed("net_sales", "secondary_net"), ["business_date", "store_id", "associate_id"])
        .filter(F.col("net_sales").isNotNull() & F.col("secondary_net").isNotNull())
        .select(
            "store_id",
            "business_date",
            "associate_id",
            F.col("net_sales").alias("primary_net"),
            "secondary_net",
            (F.col("secondary_net") - F.col("net_sales")).cast("decimal(28,2)").alias("difference"),
        )
    )


def sales_feed_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second feed minus transaction-derived net sales where both exist."""
    return sales_feed_difference_rows(spark, data_dir)


def sales_feed_difference_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and largest feed difference per business date."""
    return sales_feed_difference_rows(spark, data_dir).groupBy("business_date").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        (F.sum("difference").cast("double") / F.count(F.lit(1)).cast("double")).alias("mean_difference"),
        F.max(F.abs("difference")).cast("decimal(28,2)").alias("max_abs_difference"),
    )


def store_goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily store goals (first row per store-day) against actual net and gross sales."""
    goals = first_per_key(inputs.source(spark, data_dir, "store_goals", ordered=True), ["store_id", "business_date"])
    day = sales.store_daily_sales(_txn(spark, data_dir))
    has = F.col("_has_lines").isNotNull()
    net = F.when(has, F.col("net_sales")).otherwise(F.lit(0)).cast("decimal(28,2)")
    gross = F.when(has, F.col("gross_sales")).otherwise(F.lit(0)).cast("decimal(28,2)")

    def attain(goal: str):
        g = F.col(goal)
        return F.when(g.isNull() | (g == 0), F.lit(None).cast("double")).otherwise(
            F.col("net_sales").cast("double") / g.cast("double") - F.lit(1.0)
        )

    return (
        goals.join(day, ["store_id", "business_date"], "left")
        .select("store_id", "business_date", "finance_goal", "store_goal", net.alias("net_sales"), gross.alias("gross_sales"))
        .withColumns({"manager_attainment": attain("store_goal"), "finance_attainment": attain("finance_goal")})
    )


def store_coverage_gaps(
    spark: SparkSession, data_dir: str, goal_start: dt.date = config.GOAL_START
) -> DataFrame:
    """Per store, goal days without any transaction line."""
    days = (
        inputs.source(spark, data_dir, "associate_goals")
        .filter((F.col("business_date") >= F.lit(goal_start)) & F.col("store_id").isNotNull())
        .select("store_id", "business_date")
        .distinct()
    )
    sold = (
        _txn(spark, data_dir)
        .filter(F.col("store_id").isNotNull())
        .select("store_id", "business_date")
        .distinct()
        .withColumn("_sold", F.lit(True))
    )
    return (
        days.join(sold, ["store_id", "business_date"], "left")
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("goal_days"),
            F.count(F.when(F.col("_sold").isNull(), 1)).alias("days_without_sales"),
            F.min("business_date").alias("first_goal_day"),
            F.max("business_date").alias("last_goal_day"),
        )
    )


def read_filtered_sample(
    spark: SparkSession,
    data_dir: str,
    predicate: str = "business_date >= DATE'2025-01-01'",
    fraction: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Transaction lines matching a SQL predicate, sampled reproducibly."""
    return sample_rows(_txn(spark, data_dir).filter(F.expr(predicate)), fraction, seed)


def approx_daily_sales_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of associate daily gross sales per store.

    percentile_approx keeps a bounded sketch per store (rank error about
    1/accuracy of n), so a hot store costs no more memory than others.
    """
    daily = inputs.daily_sales(spark, data_dir).filter(F.col("gross_sales").isNotNull() & F.col("store_id").isNotNull())
    q = F.percentile_approx(F.col("gross_sales").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return daily.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "store_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_associates(spark: SparkSession, data_dir: str, log_buckets: int = 14) -> DataFrame:
    """Approximate distinct selling associates per store and month.

    The sketch holds small sets exactly and estimates large ones within 1%.
    """
    txn = _txn(spark, data_dir).filter(
        F.col("associate_id").isNotNull()
        & (F.col("associate_id") < F.lit(config.HOUSE_ACCOUNT_FLOOR))
        & F.col("store_id").isNotNull()
        & F.col("business_date").isNotNull()
    )
    return txn.groupBy("store_id", F.trunc("business_date", "month").alias("month_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("associate_id", F.lit(log_buckets))).alias("n_associates")
    )



def district_goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily store goals and actual sales rolled up by region and district
    (district of each store's first roster row; stores without one form a
    NULL district), with attainment from the summed goals."""
    stores = store_goal_attainment(spark, data_dir)
    master = inputs.store_attributes(spark, data_dir).select("store_id", "region", "district")

    def attain(goal: str):
        g = F.col(goal)
        return F.when(g.isNull() | (g == 0), F.lit(None).cast("double")).otherwise(
            F.col("net_sales").cast("double") / g.cast("double") - F.lit(1.0)
        )

    return (
        stores.join(master, "store_id", "left")
        .groupBy("region", "district", "business_date")
        .agg(
            F.count(F.lit(1)).alias("n_stores"),
            F.sum("store_goal").cast("decimal(28,2)").alias("store_goal"),
            F.sum("finance_goal").cast("decimal(28,2)").alias("finance_goal"),
            F.sum("net_sales").cast("decimal(28,2)").alias("net_sales"),
            F.sum("gross_sales").cast("decimal(28,2)").alias("gross_sales"),
        )
        .withColumns({"manager_attainment": attain("store_goal"), "finance_attainment": attain("finance_goal")})
    )


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and date from the second feed's first day: associate-days in
    both feeds, only in the transaction lines, or only in the second feed."""
    daily = inputs.daily_sales(spark, data_dir)
    sec = inputs.source(spark, data_dir, "secondary_sales")
    start = sec.agg(F.min("business_date").alias("_d0"))
    keys = ["business_date", "store_id", "associate_id"]
    primary = (
        daily.crossJoin(F.broadcast(start))
        .filter(F.col("business_date") >= F.col("_d0"))
        .select(*keys)
        .distinct()
        .withColumn("_p", F.lit(True))
    )
    second = sec.select(*keys).distinct().withColumn("_s", F.lit(True))
    return (
        primary.join(second, keys, "full")
        .groupBy("store_id", "business_date")
        .agg(
            F.count(F.when(F.col("_p") & F.col("_s"), 1)).alias("both_feeds"),
            F.count(F.when(F.col("_s").isNull(), 1)).alias("primary_only"),
            F.count(F.when(F.col("_p").isNull(), 1)).alias("secondary_only"),
        )
    )

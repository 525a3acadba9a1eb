"""Reports on what never reaches the associate panel or the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepace.operators import attrition
from storepace.plans import inputs

TRAINING_ROW_ATTRITION_SQL = inputs.with_ctes(
    (
        inputs.FIRST_SALE_CTE,
        inputs.LATEST_SCHEDULES_CTE,
        inputs.TYPICAL_STORE_HOURS_CTE,
        inputs.SHIFT_FEATURES_CTE,
        inputs.STORE_MASTER_CTE,
        """goal_rows AS (
  SELECT g.*, f.first_sale_date, s.store_id IS NOT NULL AS has_shift, m.channel,
         CASE WHEN g.goal_hours > s.shift_duration THEN s.shift_duration
              WHEN g.goal_hours > s.max_possible_hours THEN s.max_possible_hours ELSE g.goal_hours END AS hours
  FROM associate_goals g
  LEFT JOIN first_sale f ON f.associate_id = g.associate_id
  LEFT JOIN shift_features s ON s.store_id = g.store_id AND s.business_date = g.business_date
                            AND s.associate_id = g.associate_id
  LEFT JOIN store_master m ON m.store_id = g.store_id)""",
        """outcomes AS (
  SELECT store_id, associate_id,
         CASE WHEN business_date < DATE '2025-11-01' THEN 'before_goal_start'
              WHEN goal_hours IS NULL OR goal_hours <= 0 THEN 'no_goal_hours'
              WHEN first_sale_date IS NULL OR first_sale_date > business_date THEN 'no_prior_sale'
              WHEN hours IS NULL OR hours < 4 OR hours > 9 THEN 'hours_out_of_range'
              WHEN store_goal IS NULL OR store_goal <= 0 THEN 'no_store_goal'
              WHEN NOT has_shift THEN 'no_shift'
              WHEN channel IS NULL THEN 'no_channel' ELSE 'kept' END AS outcome
  FROM goal_rows)""",
    ),
    """SELECT store_id, outcome, COUNT(*) AS n_rows, COUNT(DISTINCT associate_id) AS associates
FROM outcomes GROUP BY store_id, outcome""",
)

SALES_MISSING_FROM_PANEL_SQL = """
WITH planned AS (
  SELECT store_id, business_date, associate_id, COUNT(CASE WHEN goal_hours > 0 THEN 1 END) AS with_hours
  FROM associate_goals GROUP BY store_id, business_date, associate_id),
outcomes AS (
  SELECT t.store_id, t.associate_id, t.net_amount,
         CASE WHEN t.associate_id IS NULL THEN 'no_associate'
              WHEN t.associate_id >= '999900000' THEN 'house_account'
              WHEN t.txn_ts IS NULL OR t.txn_ts < TIMESTAMP '2023-01-01 00:00:00' THEN 'no_time'
              WHEN p.with_hours IS NULL THEN 'no_goal_row'
              WHEN p.with_hours = 0 THEN 'no_goal_hours' ELSE 'in_panel' END AS outcome
  FROM txn_lines t
  LEFT JOIN planned p ON p.store_id = t.store_id AND p.business_date = t.business_date
                     AND p.associate_id = t.associate_id
  WHERE t.business_date >= DATE '2025-11-01')
SELECT store_id, outcome, COUNT(*) AS n_lines, COUNT(DISTINCT associate_id) AS associates,
       CAST(SUM(net_amount) AS DECIMAL(28,2)) AS net_sales
FROM outcomes GROUP BY store_id, outcome"""


def training_row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many goal rows and associates of each store each training gate drops."""
    return attrition.training_row_attrition(
        inputs.source(spark, data_dir, "associate_goals"),
        inputs.first_sales(spark, data_dir),
        inputs.shift_rows(spark, data_dir),
        inputs.store_attributes(spark, data_dir),
    )


def sales_missing_from_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each store's sales never reaches the panel, and why."""
    return attrition.sales_missing_from_panel(
        inputs.source(spark, data_dir, "txn_lines"), inputs.source(spark, data_dir, "associate_goals")
    )

"""Error metrics and diagnostic tables on panel rows scored with the
model-free stand-in prediction (100 + 10 * (associate id mod 7))."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepace.operators import evaluation
from storepace.operators.evaluation import ACKLAM_A, ACKLAM_B, ACKLAM_C, ACKLAM_D, ACKLAM_LOW
from storepace.plans import inputs

SCORED = inputs.PANEL_BASE_CTES + (inputs.SCORED_CTE,)

PREDICTION_ERRORS_SQL = inputs.with_ctes(
    SCORED,
    """SELECT store_id, business_date, associate_id, actual, prediction,
       actual - prediction AS residual, abs(actual - prediction) AS abs_error,
       CASE WHEN actual = 0 THEN NULL ELSE (actual - prediction) / actual * 100.0 END AS pct_error
FROM scored""",
)

REGRESSION_METRICS_SQL = inputs.with_ctes(
    SCORED,
    """SELECT CAST(COUNT(d) AS BIGINT) AS n, AVG(abs(d)) AS mae, sqrt(AVG(d * d)) AS rmse,
       AVG(actual) AS mean_actual, AVG(prediction) AS mean_predicted
FROM (SELECT *, CASE WHEN actual IS NOT NULL AND prediction IS NOT NULL THEN actual - prediction END AS d FROM scored) t""",
)

MAPE_OVERALL_SQL = inputs.with_ctes(
    SCORED,
    """SELECT CAST(COUNT(*) AS BIGINT) AS n, AVG(abs(actual - prediction) / actual) * 100.0 AS mape
FROM scored WHERE actual > 0 AND prediction IS NOT NULL""",
)

GOAL_BACKTEST_SQL = inputs.with_ctes(
    SCORED,
    """SELECT CAST(COUNT(*) AS BIGINT) AS n_keys,
       sqrt(AVG((CAST(actual_sum AS DOUBLE) - CAST(old_goal AS DOUBLE)) * (CAST(actual_sum AS DOUBLE) - CAST(old_goal AS DOUBLE)))) AS rmse_old,
       sqrt(AVG((CAST(actual_sum AS DOUBLE) - new_goal) * (CAST(actual_sum AS DOUBLE) - new_goal))) AS rmse_new
FROM (SELECT business_date, store_id, associate_id, SUM(goal) AS old_goal,
             SUM(prediction * CAST(goal_hours_corrected AS DOUBLE)) AS new_goal, SUM(gross_sales) AS actual_sum
      FROM scored GROUP BY business_date, store_id, associate_id) t""",
)

RESIDUAL_DIAGNOSTICS_SQL = inputs.with_ctes(
    SCORED,
    """SELECT store_id, business_date, associate_id, prediction AS fitted, actual, residual,
       CASE WHEN sd = 0 OR sd IS NULL THEN NULL ELSE sqrt(abs(residual / sd)) END AS scale_location,
       actual_min, actual_max
FROM (SELECT *, actual - prediction AS residual,
             stddev_samp(actual - prediction) OVER () AS sd,
             MIN(actual) OVER () AS actual_min, MAX(actual) OVER () AS actual_max
      FROM scored WHERE actual IS NOT NULL AND prediction IS NOT NULL) t""",
)


def _poly_sql(coefs, x: str) -> str:
    out = repr(coefs[0])
    for k in coefs[1:]:
        out = f"({out}) * {x} + {k!r}"
    return out


def _inv_norm_sql(p: str) -> str:
    q, r = f"({p} - 0.5)", f"(({p} - 0.5) * ({p} - 0.5))"
    ql, qu = f"sqrt(-2.0 * ln({p}))", f"sqrt(-2.0 * ln(1.0 - {p}))"
    central = f"({_poly_sql(ACKLAM_A, r)}) * {q} / (({_poly_sql(ACKLAM_B, r)}) * {r} + 1.0)"
    low = f"({_poly_sql(ACKLAM_C, ql)}) / (({_poly_sql(ACKLAM_D, ql)}) * {ql} + 1.0)"
    high = f"-({_poly_sql(ACKLAM_C, qu)}) / (({_poly_sql(ACKLAM_D, qu)}) * {qu} + 1.0)"
    return f"CASE WHEN {p} < {ACKLAM_LOW!r} THEN {low} WHEN {p} > {1 - ACKLAM_LOW!r} THEN {high} ELSE {central} END"


RESIDUAL_QQ_TABLE_SQL = inputs.with_ctes(
    SCORED
    + (
        """qq_ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY actual - prediction) AS BIGINT) AS rank,
         actual - prediction AS residual, COUNT(*) OVER () AS n
  FROM scored WHERE actual IS NOT NULL AND prediction IS NOT NULL)""",
        """qq_pos AS (
  SELECT rank, residual,
         CASE WHEN rank = n THEN pow(0.5, 1.0 / CAST(n AS DOUBLE))
              WHEN rank = 1 THEN 1.0 - pow(0.5, 1.0 / CAST(n AS DOUBLE))
              ELSE (CAST(rank AS DOUBLE) - 0.3175) / (CAST(n AS DOUBLE) + 0.365) END AS m
  FROM qq_ranked)""",
        f"""qq AS (SELECT rank, residual, {_inv_norm_sql('m')} AS theoretical FROM qq_pos)""",
    ),
    """SELECT rank, theoretical, residual,
       regr_slope(residual, theoretical) OVER () AS slope,
       regr_intercept(residual, theoretical) OVER () AS intercept
FROM qq""",
)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.with_standin(inputs.corrected_rows(spark, data_dir))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level residual, absolute and percent error of predicted spgh."""
    return evaluation.prediction_errors(_scored(spark, data_dir)).select(
        "store_id", "business_date", "associate_id", "actual", "prediction", "residual", "abs_error", "pct_error"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and means of actual and predicted spgh."""
    return evaluation.regression_metrics(_scored(spark, data_dir))


def mape_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute percent error over rows with positive actual."""
    return evaluation.mape(_scored(spark, data_dir))


def goal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of assigned and of prediction-implied goals against actual sales."""
    return evaluation.goal_backtest(_scored(spark, data_dir))


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted, actual, residual and scale-location per row with the actual range."""
    return evaluation.residual_diagnostics(_scored(spark, data_dir)).select(
        "store_id", "business_date", "associate_id", "fitted", "actual", "residual", "scale_location",
        "actual_min", "actual_max",
    )


def residual_qq_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal Q-Q table of residuals with a least-squares line."""
    scored = _scored(spark, data_dir).withColumn("residual", F.col("actual") - F.col("prediction"))
    return evaluation.qq_table(scored)

"""Prediction errors, metrics and diagnostic tables.

Everything is an aggregate or a row-wise expression; the only ordered
operation (the normal Q-Q table) numbers rows through range partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepace.operators.positions import with_global_position


def prediction_errors(df: DataFrame, actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """Residual, absolute error and signed percent of actual per row."""
    r = F.col(actual) - F.col(prediction)
    return df.withColumns(
        {
            "residual": r,
            "abs_error": F.abs(r),
            "pct_error": F.try_divide(r, F.col(actual)) * F.lit(100.0),
        }
    )


def regression_metrics(df: DataFrame, actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """n, MAE, RMSE over rows with both values; means over non-NULL values."""
    a, p = F.col(actual), F.col(prediction)
    both = a.isNotNull() & p.isNotNull()
    d = F.when(both, a - p)
    return df.agg(
        F.count(d).alias("n"),
        F.avg(F.abs(d)).alias("mae"),
        F.sqrt(F.avg(d * d)).alias("rmse"),
        F.avg(a).alias("mean_actual"),
        F.avg(p).alias("mean_predicted"),
    )


def r_squared(df: DataFrame, actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """n, R² (NULL if all actuals are equal), RMSE and MAE over rows with both values."""
    kept = df.filter(F.col(actual).isNotNull() & F.col(prediction).isNotNull())
    d = F.col(actual) - F.col(prediction)
    return kept.agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(1.0) - F.try_divide(F.sum(d * d), F.count(F.lit(1)) * F.var_pop(actual))).alias("r2"),
        F.sqrt(F.avg(d * d)).alias("rmse"),
        F.avg(F.abs(d)).alias("mae"),
    )


def mape(df: DataFrame, actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """Mean absolute percent error over rows with positive actual."""
    kept = df.filter((F.col(actual) > 0) & F.col(prediction).isNotNull())
    return kept.agg(
        F.count(F.lit(1)).alias("n"),
        (F.avg(F.abs(F.col(actual) - F.col(prediction)) / F.col(actual)) * F.lit(100.0)).alias("mape"),
    )


def goal_backtest(df: DataFrame, prediction: str = "prediction") -> DataFrame:
    """RMSE of assigned and of model-implied goals against actual sales per key."""
    keys = df.groupBy("business_date", "store_id", "associate_id").agg(
        F.sum("goal").alias("old_goal"),
        F.sum(F.col(prediction) * F.col("goal_hours_corrected").cast("double")).alias("new_goal"),
        F.sum("gross_sales").alias("actual"),
    )
    a = F.col("actual").cast("double")
    d_old = a - F.col("old_goal").cast("double")
    d_new = a - F.col("new_goal")
    return keys.agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sqrt(F.avg(d_old * d_old)).alias("rmse_old"),
        F.sqrt(F.avg(d_new * d_new)).alias("rmse_new"),
    )


def residual_diagnostics(df: DataFrame, actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """Fitted, actual, residual, scale-location and the actual range per row.

    The scale (sample sd of residuals) and range are one global aggregate
    row, cross-joined as a broadcast of exactly one row.
    """
    kept = df.filter(F.col(actual).isNotNull() & F.col(prediction).isNotNull()).withColumn(
        "residual", F.col(actual) - F.col(prediction)
    )
    stats = kept.agg(
        F.stddev_samp("residual").alias("_sd"),
        F.min(actual).alias("actual_min"),
        F.max(actual).alias("actual_max"),
    )
    return kept.crossJoin(F.broadcast(stats)).withColumns(
        {
            "fitted": F.col(prediction),
            "scale_location": F.when(F.col("_sd") != 0, F.sqrt(F.abs(F.col("residual") / F.col("_sd")))),
        }
    ).drop("_sd")


def qq_table(df: DataFrame, residual: str = "residual") -> DataFrame:
    """Sorted residuals against normal quantiles at Filliben positions,
    with the least-squares line of residual on theoretical quantile."""
    kept = df.filter(F.col(residual).isNotNull()).select(F.col(residual).alias("residual"))
    ranked = with_global_position(kept, [F.col("residual")], name="rank")
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    mn = F.pow(F.lit(0.5), F.lit(1.0) / F.col("_n").cast("double"))
    pos = (
        F.when(F.col("rank") == F.col("_n"), mn)
        .when(F.col("rank") == 1, F.lit(1.0) - mn)
        .otherwise((F.col("rank").cast("double") - F.lit(0.3175)) / (F.col("_n").cast("double") + F.lit(0.365)))
    )
    with_q = ranked.crossJoin(F.broadcast(n)).withColumn("theoretical", _inv_norm(pos))
    line = with_q.agg(
        F.regr_slope("residual", "theoretical").alias("slope"),
        F.regr_intercept("residual", "theoretical").alias("intercept"),
    )
    return with_q.crossJoin(F.broadcast(line)).select("rank", "theoretical", "residual", "slope", "intercept")


# Coefficients of Acklam's rational approximation to the inverse normal CDF.
ACKLAM_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
            1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
ACKLAM_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
            6.680131188771972e01, -1.328068155288572e01)
ACKLAM_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
            -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
ACKLAM_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
            3.754408661907416e00)
ACKLAM_LOW = 0.02425


def _poly(coefs, x):
    out = F.lit(coefs[0])
    for k in coefs[1:]:
        out = out * x + F.lit(k)
    return out


def _inv_norm(p):
    """Inverse standard normal CDF as a column expression (Acklam's rational
    approximation, relative error below 1.2e-9)."""
    q = p - F.lit(0.5)
    r = q * q
    central = _poly(ACKLAM_A, r) * q / (_poly(ACKLAM_B, r) * r + F.lit(1.0))
    ql = F.sqrt(F.lit(-2.0) * F.log(p))
    low = _poly(ACKLAM_C, ql) / (_poly(ACKLAM_D, ql) * ql + F.lit(1.0))
    qu = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    high = -_poly(ACKLAM_C, qu) / (_poly(ACKLAM_D, qu) * qu + F.lit(1.0))
    return F.when(p < ACKLAM_LOW, low).when(p > 1 - ACKLAM_LOW, high).otherwise(central)

"""Trailing history of goal attainment and sales per goal hour.

For a row dated d and a window of w weeks the frame is the dates
[d - 7w, d - 1]: the row's own day never counts. Frames are evaluated on
per-(key, day) partial sums instead of on rows, so a window partition holds
at most one row per calendar day of a key however many rows a hot store or
associate has; the results are joined back to the rows on (key, date). A
frame's sum is the difference of two running totals, so its cost does not
grow with the number of weeks. The amounts are decimals, which keeps it exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepace import config

_DAY = "_day"
_SUMS = ("n_rows", "s_gross", "s_goal", "s_spgh", "n_spgh", "s_hours")


def _daily_sums(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key, "business_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("gross_sales").alias("s_gross"),
        F.sum("goal").alias("s_goal"),
        F.sum("spgh").alias("s_spgh"),
        F.count("spgh").alias("n_spgh"),
        F.sum("goal_hours_corrected").alias("s_hours"),
    ).withColumn(_DAY, F.unix_date("business_date"))


def _attainment(n_rows: Column, s_gross: Column, s_goal: Column) -> Column:
    return (
        F.when((n_rows == 0) | n_rows.isNull() | s_goal.isNull(), F.lit(None).cast("double"))
        .when(s_goal == 0, F.lit(-1.0))
        .otherwise(s_gross.cast("double") / s_goal.cast("double") - F.lit(1.0))
    )


def _history(rows: DataFrame, key: str, suffix: str, weeks: Sequence[int]) -> DataFrame:
    daily = _daily_sums(rows, key)
    base = Window.partitionBy(key).orderBy(_DAY)
    sums = {f.name: f.dataType for f in daily.schema if f.name in _SUMS}

    def before(column: Column, day: int) -> Column:
        """Total of all days up to ``day``, counted from the row's own."""
        return F.coalesce(column.over(base.rangeBetween(Window.unboundedPreceding, day)), F.lit(0))

    def within(name: str, w: int) -> Column:
        """Sum over the frame, as the difference of two running totals."""
        found = before(F.count(name), -1) - before(F.count(name), -7 * w - 1)
        total = before(F.sum(name), -1) - before(F.sum(name), -7 * w - 1)
        return F.when(found > 0, total.cast(sums[name]))

    cols: list[Column] = []
    for w in weeks:
        cols.append(_attainment(within("n_rows", w), within("s_gross", w), within("s_goal", w)).alias(f"attainment_{w}w{suffix}"))
        cols.append(
            F.try_divide(within("s_spgh", w).cast("double"), within("n_spgh", w).cast("double")).alias(f"spgh_{w}w{suffix}")
        )
        if not suffix:
            cols.append(within("s_hours", w).cast("double").alias(f"exposure_hours_{w}w"))
    return daily.select(key, "business_date", *cols)


def _blend(weight: Column, own: Column, store: Column) -> Column:
    return F.when(own.isNotNull() & store.isNotNull(), weight * own + (F.lit(1.0) - weight) * store).otherwise(
        F.coalesce(own, store)
    )


def rolling_history(
    rows: DataFrame,
    weeks: Sequence[int] = config.ROLLING_WEEKS,
    prior_hours: float = config.EXPOSURE_PRIOR_HOURS,
) -> DataFrame:
    """Add the 8 trailing measures for each window to every row.

    attainment_{w}w[_store]: sum(gross) / sum(goal) - 1 (-1 when goals sum
    to 0); spgh_{w}w[_store]: mean row spgh; exposure_hours_{w}w and
    weight_{w}w = exposure / (exposure + prior); *_smooth blends associate
    and store values by that weight, or takes whichever exists.
    """
    own = _history(rows, "associate_id", "", weeks)
    store = _history(rows, "store_id", "_store", weeks)
    out = rows.join(own, ["associate_id", "business_date"], "left").join(store, ["store_id", "business_date"], "left")
    extra = {}
    for w in weeks:
        e = F.col(f"exposure_hours_{w}w")
        weight = e / (e + F.lit(prior_hours))
        extra[f"weight_{w}w"] = weight
    out = out.withColumns(extra)
    smooth = {}
    for w in weeks:
        wt = F.col(f"weight_{w}w")
        smooth[f"spgh_{w}w_smooth"] = _blend(wt, F.col(f"spgh_{w}w"), F.col(f"spgh_{w}w_store"))
        smooth[f"attainment_{w}w_smooth"] = _blend(wt, F.col(f"attainment_{w}w"), F.col(f"attainment_{w}w_store"))
    return out.withColumns(smooth)

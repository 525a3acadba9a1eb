"""Column-level helpers that keep all work inside Spark's codegen.

Every helper returns a ``Column``; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL (never raises)."""
    return F.try_divide(as_double(num), as_double(den))


def hour_start(ts: str | Column) -> Column:
    """Truncate a wall-clock timestamp to the hour, staying zone free."""
    t = col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def is_midnight(ts: str | Column) -> Column:
    """True when a wall-clock timestamp is exactly 00:00:00.000000."""
    t = col(ts)
    return t == t.cast("date").cast("timestamp_ntz")


def weekday_sunday0(d: str | Column) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return (F.dayofweek(col(d)) - 1).cast("int")


def plain_whole_number(s: str | Column) -> Column:
    """The text as a whole number, NULL unless it is only ASCII digits."""
    c = col(s)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("decimal(38,0)"))


def standin_prediction(associate_id: str | Column) -> Column:
    """A fixed, model-free predicted sales per goal hour: 100 + 10 * (id mod 7).

    Used to exercise allocation and error metrics without a fitted model.
    """
    n = plain_whole_number(associate_id)
    return (F.lit(100.0) + F.lit(10.0) * (n % 7).cast("double")).alias("prediction")


def round_half_away(c: str | Column, scale: int = 2) -> Column:
    """Decimal rounding with halves away from zero (Spark's ``round``)."""
    return F.round(col(c), scale)

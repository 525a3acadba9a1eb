"""Output ordering and top-k selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_panel(df: DataFrame, keys: Sequence[str] = ("store_id", "business_date", "associate_id")) -> DataFrame:
    """Ascending multi-key order with NULLs last (a global sort for output)."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so no
    full sort or shuffle of the input happens; the rank window then runs on
    at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns)

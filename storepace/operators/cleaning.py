"""Deduplication of keyed source rows.

Both rules run as one partial aggregation (``min_by`` over a struct), so a
key with many copies is combined map-side before the shuffle instead of
being gathered into one task as a ranking window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepace.sources.tables import SOURCE_ORDER


def _pick_one(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    values = [c for c in df.columns if c not in keys and c not in SOURCE_ORDER]
    picked = (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*values), order).alias("_kept"))
        .select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in values])
    )
    return picked.select(*[c for c in df.columns if c not in SOURCE_ORDER])


def first_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row of each key in source-file order.

    ``df`` must carry the source-order columns (read with
    ``with_source_order=True``). NULL key values form a group of their own.
    """
    return _pick_one(df, keys, F.struct(*[F.col(c) for c in SOURCE_ORDER]))


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Keep the newest row of each key by ``version`` (a timestamp).

    A NULL version ranks last; among rows tied on the version the first in
    source-file order wins. NULL key values form a group of their own.
    """
    v = F.col(version)
    newest_first = F.struct(
        v.isNull(),
        # An interval between two zone-free times, so the session's zone has no say.
        F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' - CAST(`{version}` AS TIMESTAMP_NTZ)"),
        *[F.col(c) for c in SOURCE_ORDER],
    )
    return _pick_one(df, keys, newest_first)

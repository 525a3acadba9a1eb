"""Store attributes from the staff roster extract."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storepace.operators.cleaning import first_per_key


def store_master(roster: DataFrame) -> DataFrame:
    """One row per store: channel, region and district of its first roster row.

    ``roster`` must carry the source-order columns. Values are kept exactly
    as written; disagreeing later rows do not change the choice.
    """
    return first_per_key(roster.select("store_id", "channel", "region", "district", *_order(roster)), ["store_id"])


def _order(df: DataFrame) -> list[str]:
    return [c for c in ("_src_file", "_src_row") if c in df.columns]

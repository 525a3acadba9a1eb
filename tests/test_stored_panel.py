"""The stored panel equals one computed from all source tables, whatever was refreshed when."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from storepace.plans import inputs
from storepace.plans.stored_panel import PanelStore, refresh_associate_panel

KEYS = ["store_id", "business_date", "associate_id"]


@pytest.fixture()
def folder(data_root, tmp_path):
    copy = tmp_path / "tables"
    shutil.copytree(os.path.join(data_root, "odd"), copy, copy_function=shutil.copyfile)
    copy.chmod(0o755)
    return str(copy)


def rewrite(spark, folder, name, condition):
    """Keep only some rows of a source table."""
    path = f"{folder}/{name}.parquet"
    spark.read.parquet(path).where(condition).coalesce(1).write.parquet(f"{folder}/{name}-new")
    os.rename(path, f"{folder}/{name}-old")
    os.rename(f"{folder}/{name}-new", path)


def assert_same(spark, store, folder):
    full = inputs.panel_rows(spark, folder)
    kept = store.rows().select(*full.columns)
    assert kept.exceptAll(full).count() == full.exceptAll(kept).count() == 0
    return kept.count()


def test_refreshes_add_up_to_a_full_build(spark, folder, tmp_path):
    store = PanelStore(spark, str(tmp_path / "store"))
    with pytest.raises(ValueError, match="no panel"):
        store.rows()
    assert store.refresh(folder, until=dt.datetime(2025, 12, 20)) == 0
    few = store.rows().count()
    assert store.refresh(folder, until=dt.datetime(2026, 2, 10)) == 1
    assert store.refresh(folder) == 2
    assert assert_same(spark, store, folder) >= few
    versions = sorted(os.listdir(tmp_path / "store"))
    assert store.refresh(folder) == 2 and sorted(os.listdir(tmp_path / "store")) == versions

    # Goals that change without new lines, then lines that vanish.
    rewrite(spark, folder, "associate_goals", "crc32(cast(associate_id as binary)) % 5 > 0")
    assert store.refresh(folder) == 3
    assert_same(spark, store, folder)
    rewrite(spark, folder, "txn_lines", "line_id % 7 > 0")
    assert store.refresh(folder) == 0
    assert_same(spark, store, folder)


def test_restated_rows_are_those_that_late_lines_change(spark, data_root):
    path, cut = os.path.join(data_root, "sf0.01"), dt.datetime(2026, 1, 20)
    got = refresh_associate_panel(spark, path, cut)
    lines = inputs.source(spark, path, "txn_lines")
    early = lines.filter(F.col("posted_at") < F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz"))
    from storepace.operators import features, sales

    before = features.goal_days_with_sales(
        inputs.source(spark, path, "associate_goals"),
        sales.associate_daily_sales(early),
        inputs.source(spark, path, "secondary_sales"),
        sales.first_sale(early),
    )
    known = {(*[r[k] for k in KEYS], r.gross_sales) for r in before.select(*KEYS, "gross_sales").collect()}
    rows = got.collect()
    assert all(r.restated == ((*[r[k] for k in KEYS], r.gross_sales) not in known) for r in rows)
    assert 0 < sum(r.restated for r in rows) < len(rows)

"""Properties of the approximate, sampled and writing jobs."""

import math
import os

import pytest
from pyspark.sql import functions as F

from compare import duck
from storepace.plans import panel, profiling, sales, sources


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_quantiles_within_rank_error(spark, sf):
    got = {r.store_id: r for r in sales.approx_daily_sales_quantiles(spark, sf).collect()}
    exact = sales.associate_daily_sales(spark, sf).filter(F.col("gross_sales").isNotNull() & F.col("store_id").isNotNull())
    for store, rows in exact.groupBy("store_id").agg(F.sort_array(F.collect_list(F.col("gross_sales").cast("double"))).alias("v")).collect():
        n = len(rows)
        assert got[store].n == n
        for q, val in ((0.5, got[store].p50), (0.9, got[store].p90), (0.99, got[store].p99)):
            ranks = [i + 1 for i, v in enumerate(rows) if v == val]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_approx_distinct_within_five_percent(spark, sf):
    con = duck(sf)
    exact = dict(
        ((s, d), n)
        for s, d, n in con.execute(
            "SELECT store_id, date_trunc('month', business_date)::DATE, COUNT(DISTINCT associate_id) FROM txn_lines "
            "WHERE associate_id IS NOT NULL AND associate_id < '999900000' AND store_id IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r.store_id, r.month_start): r.n_associates for r in sales.approx_distinct_associates(spark, sf).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_filtered_sample_is_reproducible_and_sized(spark, sf):
    a = sales.read_filtered_sample(spark, sf)
    b = sales.read_filtered_sample(spark, sf)
    n = sales._txn(spark, sf).filter("business_date >= DATE'2025-01-01'").count()
    k = a.count()
    assert abs(k - 0.5 * n) <= 5 * math.sqrt(n * 0.25)
    assert a.exceptAll(b).count() == 0
    assert sales.read_filtered_sample(spark, sf, fraction=1.0).count() == n


def test_stratified_sample_bounds(spark, sf):
    s1 = profiling.stratified_store_sample(spark, sf, n=1, seed=3)
    s2 = profiling.stratified_store_sample(spark, sf, n=1, seed=3)
    assert sorted(s1.collect()) == sorted(s2.collect())
    assert all(c <= 1 for c in [r["count"] for r in s1.groupBy("channel").count().collect()])
    whole = profiling.stratified_store_sample(spark, sf, n=1000, seed=3).count()
    assert whole == panel.corrected_goal_hours(spark, sf).select("store_id").distinct().join(
        sources.store_master(spark, sf).filter(F.col("channel").isNotNull()), "store_id").count()


def test_ingest_modes(spark, sf):
    names = ("store_goals",)
    dry = sources.ingest_tables(spark, sf, prefix="t dry-", dry_run=True, names=names).collect()
    assert dry[0].table_name == "T_DRY_STORE_GOALS" and not spark.catalog.tableExists("T_DRY_STORE_GOALS")
    n = dry[0].row_count
    sources.ingest_tables(spark, sf, prefix="t_", names=names)
    sources.ingest_tables(spark, sf, prefix="t_", names=names)
    assert spark.table("T_STORE_GOALS").count() == n
    sources.ingest_tables(spark, sf, prefix="t_", mode="append", names=names)
    assert spark.table("T_STORE_GOALS").count() == 2 * n


def test_csv_sources_round_trip(spark, sf, tmp_path):
    from storepace.plans.sources import ingest_csv_dir
    from storepace.sources.tables import read_csv_source, read_source

    goals = read_source(spark, sf, "associate_goals")
    # Raw extracts carry other header spellings; these are made up for the test.
    raw = goals.withColumnRenamed("store_id", "Store_Num").withColumnRenamed("associate_id", " Associate_ID ")
    raw.write.option("header", True).csv(str(tmp_path / "associate_goals.csv"))
    back = read_csv_source(spark, str(tmp_path / "associate_goals.csv"), "associate_goals", {"STORE_NUM": "store_id"})
    assert back.schema == goals.schema
    assert back.exceptAll(goals).count() == 0 and goals.exceptAll(back).count() == 0
    out = ingest_csv_dir(
        spark, str(tmp_path), prefix="csv ", dry_run=True, renames={"associate_goals": {"STORE_NUM": "store_id"}}
    ).collect()
    assert out[0].table_name == "CSV_ASSOCIATE_GOALS" and out[0].row_count == goals.count()

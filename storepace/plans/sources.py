"""Jobs that clean and load the source tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storepace.plans import inputs
from storepace.sources.files import save_table
from storepace.sources.tables import SOURCE_SCHEMAS, read_source

LATEST_SCHEDULES_SQL = inputs.with_ctes((inputs.LATEST_SCHEDULES_CTE,), "SELECT * FROM latest_schedules")
FIRST_STORE_HOURS_SQL = inputs.with_ctes((inputs.FIRST_STORE_HOURS_CTE,), "SELECT * FROM first_store_hours")
STORE_MASTER_SQL = inputs.with_ctes((inputs.STORE_MASTER_CTE,), "SELECT * FROM store_master")
TYPICAL_STORE_HOURS_SQL = inputs.with_ctes((inputs.TYPICAL_STORE_HOURS_CTE,), "SELECT * FROM typical_store_hours")
INGEST_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name.upper()}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {name}" for name in SOURCE_SCHEMAS
)


def latest_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest revision of each scheduled shift per store, date and associate."""
    return inputs.latest_schedule_rows(spark, data_dir)


def first_store_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily store hours reduced to the first row of each store and date."""
    return inputs.first_store_hour_rows(spark, data_dir)


def store_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store with the channel, region and district of its first roster row."""
    return inputs.store_attributes(spark, data_dir)


def typical_store_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's modal opening and closing hour."""
    return inputs.typical_hours(spark, data_dir)


def catalog_name(name: str, prefix: str = "") -> str:
    """Upper-case catalog name with characters outside [A-Z0-9_] replaced by '_'."""
    return re.sub(r"[^A-Z0-9_]", "_", (prefix + name).upper())


def ingest_tables(
    spark: SparkSession,
    data_dir: str,
    mode: str = "overwrite",
    prefix: str = "",
    dry_run: bool = False,
    names: tuple[str, ...] = tuple(SOURCE_SCHEMAS),
) -> DataFrame:
    """Load each source table with its declared schema into a catalog table.

    Fails on a table whose stored column types disagree with the declared
    ones, naming it. Returns (table_name, row_count) per source.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    rows = []
    for name in names:
        df = read_source(spark, data_dir, name, check_schema=True)
        target = catalog_name(name, prefix)
        if dry_run:
            count = df.count()
        else:
            save_table(df, target, mode)
            count = df.count()
        rows.append((target, int(count)))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, schema)


def ingest_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite one catalog table per source table and report row counts."""
    return ingest_tables(spark, data_dir)




def ingest_csv_dir(
    spark: SparkSession,
    csv_dir: str,
    mode: str = "overwrite",
    prefix: str = "",
    dry_run: bool = False,
    renames: dict[str, dict[str, str]] | None = None,
) -> DataFrame:
    """Load every ``*.csv`` file (or folder of CSV parts) in ``csv_dir`` into
    a catalog table named by its sanitised upper-case file stem.

    Tables that are declared sources get their declared schema; any other
    extract keeps its header names (sanitised) and is read as text, so that
    ids keep their leading zeros.
    ``renames`` maps a source table to its header renames (see
    ``read_csv_source``).
    """
    import os

    from storepace.sources.tables import read_csv_source

    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    rows = []
    for entry in sorted(os.listdir(csv_dir)):
        if not entry.lower().endswith(".csv"):
            continue
        stem = entry[: -len(".csv")]
        path = os.path.join(csv_dir, entry)
        if stem.lower() in SOURCE_SCHEMAS:
            df = read_csv_source(spark, path, stem.lower(), (renames or {}).get(stem.lower()))
        else:
            raw = spark.read.option("header", True).csv(path)
            df = raw.toDF(*[catalog_name(c) for c in raw.columns])
        target = catalog_name(stem, prefix)
        if not dry_run:
            save_table(df, target, mode)
        rows.append((target, int(df.count())))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, schema)

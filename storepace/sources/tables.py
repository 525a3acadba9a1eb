"""Declared schemas of the seven source tables and their typed readers.

Every table is read with an explicit ``StructType``; nothing is inferred.
Readers can also expose each row's position in the source files
(``_src_file``, ``_src_row``) so that "first row in file order" rules are
exact and independent of how Spark splits the files into tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
HOURS = T.DecimalType(6, 2)
NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TXN_LINES = _schema(
    ("line_id", T.LongType()),
    ("txn_id", T.LongType()),
    ("business_date", T.DateType()),
    ("txn_ts", NTZ),
    ("store_id", T.StringType()),
    ("associate_id", T.StringType()),
    ("credit_code", T.StringType()),
    ("net_amount", MONEY),
    ("posted_at", NTZ),
)

ASSOCIATE_GOALS = _schema(
    ("store_id", T.StringType()),
    ("business_date", T.DateType()),
    ("associate_id", T.StringType()),
    ("finance_goal", MONEY),
    ("store_goal", MONEY),
    ("rostered_hours", HOURS),
    ("goal_hours", HOURS),
    ("goal", MONEY),
)

STORE_GOALS = _schema(
    ("store_id", T.StringType()),
    ("business_date", T.DateType()),
    ("finance_goal", MONEY),
    ("store_goal", MONEY),
)

SECONDARY_SALES = _schema(
    ("store_id", T.StringType()),
    ("business_date", T.DateType()),
    ("associate_id", T.StringType()),
    ("net_sales", MONEY),
)

SCHEDULES = _schema(
    ("store_id", T.StringType()),
    ("business_date", T.DateType()),
    ("associate_id", T.StringType()),
    ("shift_start", NTZ),
    ("shift_end", NTZ),
    ("shift_type", T.StringType()),
    ("modified_at", NTZ),
)

STORE_HOURS = _schema(
    ("store_id", T.StringType()),
    ("business_date", T.DateType()),
    ("open_time", NTZ),
    ("close_time", NTZ),
)

STAFF_ROSTER = _schema(
    ("associate_id", T.StringType()),
    ("store_id", T.StringType()),
    ("extract_date", T.DateType()),
    ("channel", T.StringType()),
    ("region", T.StringType()),
    ("district", T.StringType()),
    ("job_title", T.StringType()),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "txn_lines": TXN_LINES,
    "associate_goals": ASSOCIATE_GOALS,
    "store_goals": STORE_GOALS,
    "secondary_sales": SECONDARY_SALES,
    "schedules": SCHEDULES,
    "store_hours": STORE_HOURS,
    "staff_roster": STAFF_ROSTER,
}

# Hidden columns that carry a row's position in the source files.
SRC_FILE = "_src_file"
SRC_ROW = "_src_row"
SOURCE_ORDER = (SRC_FILE, SRC_ROW)


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_stored_schema(spark: SparkSession, path: str, name: str) -> None:
    """Compare the stored Parquet schema (footer only) with the declared one."""
    declared = SOURCE_SCHEMAS[name]
    stored = spark.read.parquet(path).schema
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    have = {f.name: f.dataType.simpleString() for f in stored.fields}
    bad = [f"{n}: declared {t}, stored {have.get(n, 'missing')}" for n, t in want if have.get(n) != t]
    if bad:
        raise SchemaMismatch(f"table {name} does not match its declared schema: " + "; ".join(bad))


def read_source(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    with_source_order: bool = False,
    check_schema: bool = False,
) -> DataFrame:
    """Read one source table with its declared schema.

    ``with_source_order`` adds ``_src_file`` and ``_src_row``: the file path and
    the row index inside that file, which order rows exactly as they are
    stored (files in name order).
    """
    path = table_path(data_dir, name)
    if check_schema:
        check_stored_schema(spark, path, name)
    df = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)
    if with_source_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(SRC_FILE),
            F.col("_metadata.row_index").alias(SRC_ROW),
        )
    return df


def drop_source_order(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in SOURCE_ORDER if c in df.columns])


def scan_table(spark: SparkSession, name: str, predicate: str | None = None) -> DataFrame:
    """Read a catalog table, optionally filtered by a SQL predicate (pushed down)."""
    df = spark.table(name)
    return df.filter(predicate) if predicate else df


def normalise_header(name: str) -> str:
    """Header normalisation of raw extracts: trimmed and upper-cased."""
    return name.strip().upper()


def read_csv_source(
    spark: SparkSession,
    path: str,
    name: str,
    renames: dict[str, str] | None = None,
) -> DataFrame:
    """Read a raw CSV extract of a source table into its declared schema.

    Headers are normalised (trimmed, upper-cased) and mapped to the declared
    column names through ``renames`` (normalised header -> column); columns
    not named there match their declared name case-insensitively. Every
    value is read as text and cast to its declared type, so IDs keep their
    leading zeros and never pass through a number. Missing declared columns
    are an error naming them.
    """
    declared = SOURCE_SCHEMAS[name]
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    mapping = {normalise_header(k): v for k, v in (renames or {}).items()}
    by_target = {}
    for c in raw.columns:
        h = normalise_header(c)
        target = mapping.get(h, h.lower())
        by_target[target] = c
    missing = [f.name for f in declared.fields if f.name not in by_target]
    if missing:
        raise SchemaMismatch(f"CSV for {name} lacks columns: " + ", ".join(missing))
    return raw.select(*[F.col(f"`{by_target[f.name]}`").cast(f.dataType).alias(f.name) for f in declared.fields])

"""Target encodings and time-ordered validation folds of the training panel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepace import config
from storepace.models import encoding
from storepace.operators.positions import contiguous_folds, with_global_position
from storepace.plans import inputs

KEY_ORDER = ("business_date", "store_id", "associate_id")


def training_panel_rows(spark: SparkSession, data_dir: str, holdout: dt.date = config.HOLDOUT_START) -> DataFrame:
    """Corrected panel rows dated before the holdout start."""
    rows = inputs.corrected_rows(spark, data_dir).select(*inputs.CORRECTED_COLUMNS)
    return rows.filter(F.col("business_date") < F.lit(holdout))


def positioned(rows: DataFrame) -> DataFrame:
    """Number rows 1..n by (date, store, associate), then all other columns
    ascending with NULLs first, so equal positions mean identical rows."""
    rest = [c for c in rows.columns if c not in KEY_ORDER]
    order = [F.asc_nulls_first(c) for c in (*KEY_ORDER, *rest)]
    return with_global_position(rows, order)


def expanding_folds(rows: DataFrame, k: int = 3) -> DataFrame:
    """Expanding-window folds by position: t = n div (k+1), r = n - k t;
    fold i trains on 1..r+(i-1)t and tests on the next t positions."""
    n = rows.agg(F.count(F.lit(1)).alias("_n"))
    t = F.floor(F.col("_n") / (k + 1))
    r = F.col("_n") - k * t
    out = rows.crossJoin(F.broadcast(n)).withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    train_end = r + (F.col("fold") - 1) * t
    return (
        out.filter(F.col("position") <= r + F.col("fold") * t)
        .withColumn("role", F.when(F.col("position") <= train_end, "train").otherwise("test"))
        .withColumn("fold", F.col("fold").cast("int"))
        .drop("_n")
    )


def time_series_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Training rows assigned to expanding-window folds by position in date order."""
    rows = positioned(training_panel_rows(spark, data_dir))
    return expanding_folds(rows, k).select("store_id", "business_date", "associate_id", "position", "fold", "role")


def target_encoding_fit(spark: SparkSession, data_dir: str, column: str = "store_id") -> DataFrame:
    """Shrunken spgh means per category of the training panel."""
    return encoding.fit_target_encoding(training_panel_rows(spark, data_dir), column, "spgh")


def cross_fit_target_encoding(spark: SparkSession, data_dir: str, column: str = "store_id", k: int = 3) -> DataFrame:
    """Store encoding of each training row fitted on the other two of three folds."""
    rows = positioned(training_panel_rows(spark, data_dir))
    n = rows.agg(F.count(F.lit(1)).alias("_n"))
    rows = rows.crossJoin(F.broadcast(n)).withColumn("fold", contiguous_folds(F.col("position"), F.col("_n"), k)).drop("_n")
    out = encoding.cross_fit_target_encoding(rows, column, "spgh", "fold", f"{column}_encoded")
    return out.select("store_id", "business_date", "associate_id", "position", "fold", f"{column}_encoded")


TRAIN_ROWS_CTE = f"""train_rows AS (
  SELECT {inputs.CORRECTED_SELECT} FROM corrected WHERE business_date < DATE '2026-01-01')"""

POSITIONED_CTE = """positioned AS (
  SELECT *, CAST(row_number() OVER (ORDER BY business_date NULLS FIRST, store_id NULLS FIRST, associate_id NULLS FIRST,
      store_goal NULLS FIRST, goal NULLS FIRST, goal_hours NULLS FIRST, gross_sales NULLS FIRST,
      hours_since_open NULLS FIRST, shift_duration NULLS FIRST, max_possible_hours NULLS FIRST,
      goal_hours_corrected NULLS FIRST, spgh NULLS FIRST) AS BIGINT) AS position,
    COUNT(*) OVER () AS n
  FROM train_rows)"""

TIME_SERIES_FOLDS_SQL = inputs.with_ctes(
    inputs.PANEL_BASE_CTES + (TRAIN_ROWS_CTE, POSITIONED_CTE),
    """SELECT store_id, business_date, associate_id, position, CAST(f.fold AS INTEGER) AS fold,
       CASE WHEN position <= (n - 3 * (n // 4)) + (f.fold - 1) * (n // 4) THEN 'train' ELSE 'test' END AS role
FROM positioned CROSS JOIN (VALUES (1), (2), (3)) f(fold)
WHERE position <= (n - 3 * (n // 4)) + f.fold * (n // 4)""",
)

_ENCODE_SQL = """CASE WHEN {n} > 0 AND CAST({n} AS DOUBLE) * {s2} + {v} <> 0
     THEN (CAST({n} AS DOUBLE) * {s2}) / (CAST({n} AS DOUBLE) * {s2} + {v}) * {m}
          + (1.0 - (CAST({n} AS DOUBLE) * {s2}) / (CAST({n} AS DOUBLE) * {s2} + {v})) * {g}
     ELSE {g} END"""

TARGET_ENCODING_FIT_SQL = inputs.with_ctes(
    inputs.PANEL_BASE_CTES
    + (
        TRAIN_ROWS_CTE,
        """te_tot AS (
  SELECT g, greatest(CAST(syy AS DOUBLE) / CAST(n AS DOUBLE) - g * g, 0.0) AS s2
  FROM (SELECT COUNT(spgh) AS n, SUM(spgh * spgh) AS syy, CAST(SUM(spgh) AS DOUBLE) / CAST(COUNT(spgh) AS DOUBLE) AS g
        FROM train_rows) t)""",
        """te_cat AS (
  SELECT category, n, m, greatest(CAST(syy AS DOUBLE) / CAST(n AS DOUBLE) - m * m, 0.0) AS v
  FROM (SELECT store_id AS category, COUNT(spgh) AS n, SUM(spgh * spgh) AS syy,
               CAST(SUM(spgh) AS DOUBLE) / CAST(COUNT(spgh) AS DOUBLE) AS m
        FROM train_rows GROUP BY store_id) t)""",
    ),
    "SELECT category, CAST(n AS BIGINT) AS n, m AS category_mean, "
    + _ENCODE_SQL.format(n="n", m="m", v="v", g="g", s2="s2")
    + " AS encoded, g AS global_mean FROM te_cat CROSS JOIN te_tot",
)

CROSS_FIT_TARGET_ENCODING_SQL = inputs.with_ctes(
    inputs.PANEL_BASE_CTES
    + (
        TRAIN_ROWS_CTE,
        POSITIONED_CTE,
        """folded AS (
  SELECT *, CAST(CASE WHEN position <= (n % 3) * (n // 3 + 1) THEN (position - 1) // (n // 3 + 1) + 1
                      ELSE (n % 3) + (position - (n % 3) * (n // 3 + 1) - 1) // (n // 3) + 1 END AS INTEGER) AS fold
  FROM positioned)""",
        """cf_fc AS (SELECT fold, store_id AS category, COUNT(spgh) AS n, SUM(spgh) AS sy, SUM(spgh * spgh) AS syy
          FROM folded GROUP BY fold, store_id)""",
        """cf_c AS (SELECT store_id AS category, COUNT(spgh) AS n, SUM(spgh) AS sy, SUM(spgh * spgh) AS syy
         FROM folded GROUP BY store_id)""",
        """cf_f AS (SELECT fold, COUNT(spgh) AS n, SUM(spgh) AS sy, SUM(spgh * spgh) AS syy FROM folded GROUP BY fold)""",
        """cf_t AS (SELECT COUNT(spgh) AS n, SUM(spgh) AS sy, SUM(spgh * spgh) AS syy FROM folded)""",
        """cf_g AS (
  SELECT fold, g, greatest(CAST(osyy AS DOUBLE) / CAST(on_ AS DOUBLE) - g * g, 0.0) AS s2
  FROM (SELECT f.fold, t.n - f.n AS on_, t.syy - f.syy AS osyy,
               CAST(t.sy - f.sy AS DOUBLE) / CAST(t.n - f.n AS DOUBLE) AS g
        FROM cf_f f CROSS JOIN cf_t t) x)""",
        """cf_o AS (
  SELECT f.fold, c.category, c.n - COALESCE(fc.n, 0) AS n_o, c.sy - COALESCE(fc.sy, 0) AS sy_o,
         c.syy - COALESCE(fc.syy, 0) AS syy_o
  FROM cf_f f CROSS JOIN cf_c c
  LEFT JOIN cf_fc fc ON fc.fold = f.fold AND fc.category IS NOT DISTINCT FROM c.category)""",
        """cf_m AS (
  SELECT fold, category, n_o, m, greatest(CAST(syy_o AS DOUBLE) / CAST(n_o AS DOUBLE) - m * m, 0.0) AS v
  FROM (SELECT *, CASE WHEN n_o = 0 THEN NULL ELSE CAST(sy_o AS DOUBLE) / CAST(n_o AS DOUBLE) END AS m FROM cf_o) x)""",
        """cf_enc AS (
  SELECT o.fold, o.category, """
        + _ENCODE_SQL.format(n="o.n_o", m="o.m", v="o.v", g="g.g", s2="g.s2")
        + """ AS enc
  FROM cf_m o JOIN cf_g g ON g.fold = o.fold)""",
    ),
    """SELECT r.store_id, r.business_date, r.associate_id, r.position, r.fold, COALESCE(e.enc, g.g) AS store_id_encoded
FROM folded r
LEFT JOIN cf_enc e ON e.fold = r.fold AND e.category IS NOT DISTINCT FROM r.store_id
LEFT JOIN cf_g g ON g.fold = r.fold""",
)

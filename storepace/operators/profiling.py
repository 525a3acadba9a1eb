"""Data-quality profiles, distribution summaries and samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepace.operators.positions import with_running_total


def duplicate_summary(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Repeated keys, surplus rows and the largest key group; NULL keys ignored."""
    kept = df.filter(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)) if keys else F.lit(True))
    per_key = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
        F.max("_n").cast("long").alias("max_rows_per_key"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key occurs more than once (NULLs match each other),
    with ``n_for_key``. Counts are a partial aggregation joined back."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_for_key")).filter(F.col("n_for_key") > 1)
    cond = [df[k].eqNullSafe(counts[k]) for k in keys]
    return df.join(counts, cond, "inner").select(df["*"], counts["n_for_key"])


def exact_quantiles(df: DataFrame, cols: Sequence[str], shares: Sequence[float]) -> DataFrame:
    """``column_name`` and its linearly interpolated ``quantiles``, one row per column.

    Rows are counted per distinct value first and the values ranked across
    range partitions, so no task holds a whole column. NULLs are left out;
    a column without values has NULL quantiles.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
    values = df.select(F.explode(entries).alias("v")).select("v.*").filter(F.col("value").isNotNull())
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = with_running_total(counts, ["column_name", "value"], "n", "upto")
    spans = ranked.groupBy("column_name").agg(F.min(F.col("upto") - F.col("n")).alias("start"), F.max("upto").alias("stop"))
    ranked = ranked.join(F.broadcast(spans), "column_name")

    def value_at(rank: Column) -> Column:
        upto = F.col("upto") - F.col("start")
        return F.max(F.when((upto - F.col("n") <= rank) & (rank < upto), F.col("value")))

    found = []
    for share in shares:
        at = F.lit(float(share)) * (F.col("stop") - F.col("start") - 1)
        low, high = value_at(F.floor(at)), value_at(F.ceil(at))
        found.append(F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high))
    quantiles = ranked.groupBy("column_name", "start", "stop").agg(F.array(*found).alias("quantiles"))
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    return names.join(quantiles.select("column_name", "quantiles"), "column_name", "left")


def level_profile(df: DataFrame, cols: Sequence[str], target: str, is_training: Column) -> DataFrame:
    """Rows per level of each column in training and holdout, and the target's training mean.

    Levels are counted as text in one pass with partial sums, so a frequent
    level costs no more than a rare one. NULL is a level.
    """
    levels = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols]
    rows = df.select(F.explode(F.array(*levels)).alias("v"), F.col(target).alias("y"), is_training.alias("train"))
    known = F.when(F.col("train"), F.col("y"))
    return rows.groupBy("v.column_name", "v.level").agg(
        F.count(F.when(F.col("train"), 1)).alias("train_rows"),
        F.count(F.when(~F.col("train"), 1)).alias("holdout_rows"),
        # Summed in its own type: the mean of decimals does not depend on the order of rows.
        (F.sum(known).cast("double") / F.nullif(F.count(known), F.lit(0))).alias(f"train_mean_{target}"),
    )


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample sd, min, exact interpolated quartiles and max, one
    output row per column."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    quartiles = [F.col("quantiles")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))]
    return (
        wide.select(F.inline(rows))
        .join(exact_quantiles(df, cols, [0.25, 0.5, 0.75]), "column_name")
        .select("column_name", "count", "mean", "stddev", "min", *quartiles, "max")
    )


def iqr_bounds(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Interpolated quartiles, IQR and the k-IQR fences, one row."""
    return (
        exact_quantiles(df, [col], [0.25, 0.75])
        .select(F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("q3"))
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("lower_fence", F.col("q1") - F.lit(k) * F.col("iqr"))
        .withColumn("upper_fence", F.col("q3") + F.lit(k) * F.col("iqr"))
    )


def outside_fences(df: DataFrame, col: str, bounds: DataFrame) -> DataFrame:
    """Rows strictly below the lower or above the upper fence (one-row bounds)."""
    b = F.broadcast(bounds.select("lower_fence", "upper_fence"))
    x = F.col(col).cast("double")
    return (
        df.crossJoin(b)
        .filter((x < F.col("lower_fence")) | (x > F.col("upper_fence")))
        .drop("lower_fence", "upper_fence")
    )


def box_summary(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Box-plot numbers of a column: quartiles, fences, the whiskers (the
    most extreme values inside the fences) and the count beyond them."""
    bounds = F.broadcast(iqr_bounds(df.filter(F.col(col).isNotNull()), col, k))
    x = F.col(col).cast("double")
    inside = (x >= F.col("lower_fence")) & (x <= F.col("upper_fence"))
    return (
        df.filter(F.col(col).isNotNull())
        .crossJoin(bounds)
        .groupBy("q1", "q3", "iqr", "lower_fence", "upper_fence")
        .agg(
            F.min(F.when(inside, x)).alias("whisker_low"),
            F.max(F.when(inside, x)).alias("whisker_high"),
            F.count(F.when(~inside, 1)).alias("n_outside"),
        )
    )


def right_closed_bins(
    spark: SparkSession, df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str]
) -> DataFrame:
    """Count values in right-closed bins (-inf, e1], (e1, e2], ... (en, inf),
    every bin listed in order, empty bins included."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    x = F.col(col)
    expr = None
    for i, e in enumerate(edges):
        expr = (F.when(x <= F.lit(e), i + 1) if expr is None else expr.when(x <= F.lit(e), i + 1))
    expr = expr.otherwise(len(edges) + 1)
    counts = df.filter(x.isNotNull()).groupBy(expr.alias("bin_order")).agg(F.count(F.lit(1)).alias("n"))
    schema = T.StructType([T.StructField("bin_order", T.IntegerType()), T.StructField("bin_label", T.StringType())])
    bins = spark.createDataFrame([(i + 1, lab) for i, lab in enumerate(labels)], schema)
    return (
        bins.join(counts, "bin_order", "left")
        .select("bin_order", "bin_label", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )


def equal_width_histogram(spark: SparkSession, df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """``bins`` equal-width bins between the column's min and max.

    Bin b covers [lo + (b-1)w, lo + bw); the maximum goes to the last bin
    and a constant column puts everything in bin 1.
    """
    vals = df.filter(F.col(col).isNotNull()).select(F.col(col).alias("v"))
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).select(
        "lo", "hi", ((F.col("hi") - F.col("lo")).cast("double") / F.lit(float(bins))).alias("w")
    )
    binned = vals.crossJoin(F.broadcast(rng)).select(
        F.when(F.col("w") == 0, F.lit(1))
        .otherwise(F.least(F.lit(bins), (F.floor((F.col("v") - F.col("lo")).cast("double") / F.col("w")) + 1).cast("int")))
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    lo = F.col("lo").cast("double")
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1).cast("double") * F.col("w")).alias("lower"),
        (lo + F.col("bin").cast("double") * F.col("w")).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def exact_quantile_threshold(df: DataFrame, col: str, q: float) -> DataFrame:
    """One row holding the exact, linearly interpolated q quantile of ``col``."""
    return exact_quantiles(df, [col], [q]).select(F.col("quantiles")[0].alias("threshold"))


def trim_upper_quantile(df: DataFrame, col: str, q: float = 0.99999) -> DataFrame:
    """Keep rows strictly below the q quantile taken over all rows."""
    t = F.broadcast(exact_quantile_threshold(df, col, q))
    return df.crossJoin(t).filter(F.col(col).cast("double") < F.col("threshold")).drop("threshold")


def seeded_uniform(seed: int, cols: Sequence[str | Column]) -> Column:
    """A reproducible pseudo-random number in [0, 1) from the seed and row values."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision hashes the seed with the row's values, so it is repeatable
    and independent of partitioning; identical rows are decided together.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be in [0, 1]")
    if fraction >= 1.0:
        return df
    return df.filter(seeded_uniform(seed, df.columns) < F.lit(float(fraction)))


def stratified_sample(df: DataFrame, stratum: str, key: str, n: int, seed: int) -> DataFrame:
    """Up to n distinct keys per non-NULL stratum, chosen by a seeded hash.

    Smaller strata are kept whole. The ranking window runs over distinct
    (stratum, key) pairs, not rows.
    """
    pairs = df.filter(F.col(stratum).isNotNull() & F.col(key).isNotNull()).select(stratum, key).distinct()
    w = Window.partitionBy(stratum).orderBy(F.xxhash64(F.lit(int(seed)), F.col(key)), F.col(key))
    return pairs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")

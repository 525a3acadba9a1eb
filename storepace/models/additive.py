"""Additive Tweedie model of sales per goal hour.

log E[y] = intercept + s(log tenure) + s(hours since open) + weekday
           + store goal + holiday + store intercept + associate intercept

Smooth terms use a size-4 cubic basis (z, z², z³, (z - median)₊³ on the
standardised variable) with a fixed ridge penalty, fitted by MLlib's
``GeneralizedLinearRegression`` (Tweedie family, log link). The store and
associate intercepts, far too many for one design matrix, are fitted by
backfitting: each pass refits the fixed part with the intercepts as an
offset, then updates every group's intercept in closed form from grouped
sums (the Tweedie score equation for a shared multiplier, shrunk towards 0
by a weight of ``kappa``), until the deviance settles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepace import config
from storepace.functions.columns import weekday_sunday0
from storepace.operators.profiling import exact_quantiles, trim_upper_quantile
from storepace.session import materialize

SMOOTH_TERMS = ("log_tenure_ln", "hours_since_open")
WEEKDAYS = ("1", "2", "3", "4", "5", "6")  # weekday levels besides Sunday (0), the reference


def additive_frame(panel: DataFrame, q: float = 0.99999) -> DataFrame:
    """Rows for the additive model.

    Gates of the training rows except the channel test; rows at or above
    the q quantile of spgh (over all rows) dropped; spgh unrounded; natural
    logs of tenure + 1 and gross sales + 1; weekday, store and associate
    as factors (strings).
    """
    ghc = F.col("goal_hours_corrected")
    trimmed = trim_upper_quantile(panel, "spgh", q)
    gated = trimmed.filter(
        (ghc >= config.MIN_TRAIN_HOURS)
        & (ghc <= config.MAX_TRAIN_HOURS)
        & (F.col("store_goal") > 0)
        & F.col("hours_since_open").isNotNull()
    )
    return gated.select(
        "store_id",
        "business_date",
        "associate_id",
        (F.col("gross_sales").cast("double") / ghc.cast("double")).alias("spgh_raw"),
        F.log1p(F.col("tenure_months").cast("double")).alias("log_tenure_ln"),
        F.log1p(F.col("gross_sales").cast("double")).alias("log_sales"),
        F.col("hours_since_open").cast("double").alias("hours_since_open"),
        weekday_sunday0("business_date").cast("string").alias("day_of_week"),
        F.col("store_goal").cast("double").alias("store_goal"),
        F.col("is_holiday_season").cast("double").alias("is_holiday_season"),
        F.col("store_id").cast("string").alias("store_factor"),
        F.col("associate_id").cast("string").alias("associate_factor"),
    )


@dataclass
class SplineBasis:
    mean: float
    sd: float
    knot: float

    def columns(self, x: Column, name: str) -> dict[str, Column]:
        z = (x - F.lit(self.mean)) / F.lit(self.sd)
        return {
            f"{name}_b1": z,
            f"{name}_b2": z * z,
            f"{name}_b3": z * z * z,
            f"{name}_b4": F.pow(F.greatest(z - F.lit(self.knot), F.lit(0.0)), 3),
        }

    def values(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) / self.sd
        return np.column_stack([z, z**2, z**3, np.maximum(z - self.knot, 0.0) ** 3])


@dataclass
class AdditiveModel:
    glm: GeneralizedLinearRegressionModel
    bases: dict[str, SplineBasis]
    store_re: DataFrame
    associate_re: DataFrame
    power: float
    feature_names: list[str]
    covariance: np.ndarray | None = None
    dispersion: float = float("nan")
    extra: dict = field(default_factory=dict)

    def design(self, df: DataFrame) -> DataFrame:
        return _design(df, self.bases)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add eta_fixed, store_re, associate_re and the fitted mean ``fitted``."""
        d = self.design(df).withColumn("offset", F.lit(0.0))
        d = self.glm.setLinkPredictionCol("eta_fixed").setPredictionCol("_mu_fixed").transform(d).drop("_mu_fixed")
        d = d.join(self.store_re, "store_factor", "left").join(self.associate_re, "associate_factor", "left")
        d = d.fillna({"store_re": 0.0, "associate_re": 0.0})
        return d.withColumn("fitted", F.exp(F.col("eta_fixed") + F.col("store_re") + F.col("associate_re")))


def _feature_columns(bases: dict[str, SplineBasis]) -> list[str]:
    cols = [f"{t}_b{i}" for t in bases for i in range(1, 5)]
    cols += [f"dow_{d}" for d in WEEKDAYS]
    return cols + ["store_goal_k", "is_holiday_season"]


def _design(df: DataFrame, bases: dict[str, SplineBasis]) -> DataFrame:
    cols = {}
    for t, b in bases.items():
        cols.update(b.columns(F.col(t), t))
    for d in WEEKDAYS:
        cols[f"dow_{d}"] = (F.col("day_of_week") == F.lit(d)).cast("double")
    cols["store_goal_k"] = F.col("store_goal") / F.lit(1000.0)
    out = df.withColumns(cols)
    return VectorAssembler(inputCols=_feature_columns(bases), outputCol="features").transform(out)


def _fit_bases(frame: DataFrame) -> dict[str, SplineBasis]:
    aggs = []
    for t in SMOOTH_TERMS:
        aggs += [F.avg(t).alias(f"{t}_m"), F.stddev_samp(t).alias(f"{t}_s")]
    row = frame.agg(*aggs).first()
    median = {r["column_name"]: r["quantiles"][0] for r in exact_quantiles(frame, SMOOTH_TERMS, [0.5]).collect()}
    out = {}
    for t in SMOOTH_TERMS:
        sd = row[f"{t}_s"] or 1.0
        out[t] = SplineBasis(float(row[f"{t}_m"]), float(sd) if sd > 0 else 1.0, (median[t] - row[f"{t}_m"]) / (sd or 1.0))
    return out


def _group_update(df: DataFrame, group: str, mu0: Column, power: float, kappa: float, name: str) -> DataFrame:
    y = F.greatest(F.col("spgh_raw"), F.lit(0.0))
    num = F.sum(y * F.pow(mu0, F.lit(1.0 - power)))
    den = F.sum(F.pow(mu0, F.lit(2.0 - power)))
    return df.groupBy(group).agg(F.log((num + F.lit(kappa)) / (den + F.lit(kappa))).alias(name))


def fit_additive(
    frame: DataFrame,
    power: float = 1.5,
    reg: float = 1e-3,
    kappa: float = 5.0,
    tolerance: float = 1e-4,
    max_passes: int = 20,
) -> AdditiveModel:
    """Fit the additive model by backfitting (see the module docstring).

    Passes end when the deviance changes by less than ``tolerance``
    (relative); ``extra`` tells how many there were and whether it did.
    """
    spark = frame.sparkSession
    bases = _fit_bases(frame)
    data = _design(frame, bases).withColumn("label", F.greatest(F.col("spgh_raw"), F.lit(0.0))).persist()
    store_re = spark.createDataFrame([], "store_factor string, store_re double")
    assoc_re = spark.createDataFrame([], "associate_factor string, associate_re double")
    deviance, settled, done = math.inf, False, 0
    while not settled and done < max_passes:
        cur = (
            data.join(store_re, "store_factor", "left")
            .join(assoc_re, "associate_factor", "left")
            .fillna({"store_re": 0.0, "associate_re": 0.0})
            .withColumn("offset", F.col("store_re") + F.col("associate_re"))
            .persist()
        )
        glm = GeneralizedLinearRegression(
            family="tweedie", variancePower=power, linkPower=0.0, regParam=reg, maxIter=50,
            offsetCol="offset", labelCol="label", featuresCol="features",
        ).fit(cur)
        fixed = glm.setLinkPredictionCol("_eta").setPredictionCol("_p").transform(cur.withColumn("offset", F.lit(0.0)))
        # Stored, so that the plan of a pass does not contain those of all passes before it.
        updated = _group_update(fixed, "store_factor", F.exp(F.col("_eta") + F.col("associate_re")), power, kappa, "store_re")
        store_re = materialize(updated, spark, "store-intercepts")
        with_store = fixed.drop("store_re").join(store_re, "store_factor", "left")
        updated = _group_update(with_store, "associate_factor", F.exp(F.col("_eta") + F.col("store_re")), power, kappa, "associate_re")
        assoc_re = materialize(updated, spark, "associate-intercepts")
        before, deviance, done = deviance, glm.summary.deviance, done + 1
        settled = abs(before - deviance) <= tolerance * abs(deviance)
        cur.unpersist()
    model = AdditiveModel(glm, bases, store_re, assoc_re, power, _feature_columns(bases))
    model.extra |= {"passes": done, "settled": settled, "kappa": kappa}
    _attach_covariance(model, frame)
    data.unpersist()
    return model


def _attach_covariance(model: AdditiveModel, frame: DataFrame) -> None:
    """Cov(beta) = dispersion x (X'WX)^-1 with working weights mu^(2-p),
    from one distributed aggregation of the k x k cross products."""
    scored = model.predict(frame)
    k = len(model.feature_names)
    names = ["_one", *model.feature_names]
    w = F.pow(F.col("fitted"), F.lit(2.0 - model.power))
    x = {n: (F.lit(1.0) if n == "_one" else F.col(n)) for n in names}
    aggs = [F.sum(w * x[a] * x[b]).alias(f"{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names) if j >= i]
    y = F.greatest(F.col("spgh_raw"), F.lit(0.0))
    aggs.append(F.sum((y - F.col("fitted")) ** 2 / F.pow(F.col("fitted"), F.lit(model.power))).alias("pearson"))
    aggs.append(F.count(F.lit(1)).alias("n"))
    row = scored.agg(*aggs).first()
    m = np.zeros((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            m[i, j] = m[j, i] = row[f"{i}_{j}"]
    phi = row["pearson"] / max(row["n"] - (k + 1), 1)
    model.dispersion = float(phi)
    model.covariance = phi * np.linalg.pinv(m)
    model.extra["n"] = int(row["n"])


def group_parameters(weights: DataFrame, kappa: float) -> float:
    """Effective number of store and associate intercepts that are shrunk by ``kappa``.

    ``weights`` has the working weight ``m`` of each ``store_factor`` and
    ``associate_factor`` that occur together. Associates are eliminated
    first, which leaves a diagonal system of stores, as far as no associate
    works at two of them. An intercept counts in full if the data alone fix
    it; stores whose associates explain them count for little.
    """
    associates = weights.groupBy("associate_factor").agg((F.sum("m") + F.lit(kappa)).alias("d"))
    cells = weights.join(associates, "associate_factor").withColumn("through", F.col("m") * F.col("m") / F.col("d"))
    stores = cells.groupBy("store_factor").agg((F.sum("m") - F.sum("through") + F.lit(kappa)).alias("left"))
    # Variances are those of the inverse system; each takes kappa times its own from one.
    own = associates.agg(F.sum(1 - F.lit(kappa) / F.col("d"))).first()[0] or 0.0
    store = stores.agg(F.sum(1 - F.lit(kappa) / F.col("left"))).first()[0] or 0.0
    shared = cells.join(stores, "store_factor").agg(F.sum(F.lit(kappa) * F.col("through") / (F.col("d") * F.col("left"))))
    return float(own + store - (shared.first()[0] or 0.0))


def coefficient_table(model: AdditiveModel) -> list[tuple[str, float, float]]:
    coefs = [model.glm.intercept, *model.glm.coefficients.toArray()]
    names = ["(Intercept)", *model.feature_names]
    se = np.sqrt(np.clip(np.diag(model.covariance), 0, None)) if model.covariance is not None else [math.nan] * len(names)
    return [(n, float(c), float(s)) for n, c, s in zip(names, coefs, se)]


def fit_statistics(model: AdditiveModel, frame: DataFrame) -> DataFrame:
    """Deviance, null deviance, adjusted R², saddlepoint AIC and the coefficient table."""
    spark = frame.sparkSession
    p = model.power
    scored = model.predict(frame)
    y = F.greatest(F.col("spgh_raw"), F.lit(0.0))
    mu = F.col("fitted")

    def unit_dev(yc, m):
        t1 = F.when(yc > 0, F.pow(yc, F.lit(2.0 - p)) / F.lit((1.0 - p) * (2.0 - p))).otherwise(F.lit(0.0))
        return F.lit(2.0) * (t1 - yc * F.pow(m, F.lit(1.0 - p)) / F.lit(1.0 - p) + F.pow(m, F.lit(2.0 - p)) / F.lit(2.0 - p))

    ybar = scored.agg(F.avg(y)).first()[0]
    phi = model.dispersion
    # Saddlepoint log-density for y > 0; the exact point mass at y = 0.
    logf = F.when(
        y > 0,
        F.lit(-0.5) * F.log(F.lit(2 * math.pi * phi) * F.pow(y, F.lit(p))) - unit_dev(y, mu) / F.lit(2 * phi),
    ).otherwise(-F.pow(mu, F.lit(2.0 - p)) / F.lit(phi * (2.0 - p)))
    row = scored.agg(
        F.sum(unit_dev(y, mu)).alias("deviance"),
        F.sum(unit_dev(y, F.lit(ybar))).alias("null_deviance"),
        F.sum(logf).alias("loglik"),
        F.sum((y - mu) ** 2).alias("rss"),
        F.sum((y - F.lit(ybar)) ** 2).alias("tss"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    weights = scored.groupBy("store_factor", "associate_factor").agg(F.sum(F.pow(mu, F.lit(2.0 - p))).alias("m"))
    edf = len(model.feature_names) + 1 + group_parameters(weights, model.extra["kappa"])
    n = row["n"]
    adj_r2 = 1.0 - (row["rss"] / max(n - edf, 1)) / (row["tss"] / max(n - 1, 1)) if row["tss"] else float("nan")
    stats = [
        ("stat", "deviance", float(row["deviance"]), None),
        ("stat", "null_deviance", float(row["null_deviance"]), None),
        ("stat", "deviance_explained", 1.0 - float(row["deviance"]) / float(row["null_deviance"]), None),
        ("stat", "adjusted_r2", float(adj_r2), None),
        ("stat", "aic", float(-2.0 * row["loglik"] + 2.0 * edf), None),
        ("stat", "effective_parameters", float(edf), None),
        ("stat", "dispersion", float(phi), None),
        ("stat", "n", float(n), None),
    ]
    coefs = [("coefficient", name, est, se) for name, est, se in coefficient_table(model)]
    return spark.createDataFrame(stats + coefs, "kind string, name string, value double, std_error double")


def partial_effects(spark: SparkSession, model: AdditiveModel, frame: DataFrame, points: int = 100) -> DataFrame:
    """Each smooth term on an even grid over its observed range.

    ``effect`` is the term on the log scale with its 95% band. ``fitted`` is
    the response per weekday with the other smooth at the middle of its
    range, the rest at their means and no group intercept; its band carries
    the error of all these terms.
    """
    rng = frame.agg(*[F.min(t).alias(f"{t}_lo") for t in SMOOTH_TERMS], *[F.max(t).alias(f"{t}_hi") for t in SMOOTH_TERMS],
                    F.avg("store_goal").alias("sg"), F.avg("is_holiday_season").alias("hol")).first()
    names = ["(Intercept)", *model.feature_names]
    beta = np.array([model.glm.intercept, *model.glm.coefficients.toArray()])
    error = lambda design: np.sqrt(np.clip(np.einsum("ij,jk,ik->i", design, model.covariance, design), 0, None))
    columns = {t: [names.index(f"{t}_b{i}") for i in range(1, 5)] for t in SMOOTH_TERMS}
    rows = []
    for t in SMOOTH_TERMS:
        grid = np.linspace(rng[f"{t}_lo"], rng[f"{t}_hi"], points)
        alone = np.zeros((points, len(names)))
        alone[:, columns[t]] = model.bases[t].values(grid)
        whole = alone.copy()
        whole[:, 0] = 1.0
        whole[:, names.index("store_goal_k")] = rng["sg"] / 1000.0
        whole[:, names.index("is_holiday_season")] = rng["hol"]
        for other in set(SMOOTH_TERMS) - {t}:
            middle = np.array([(rng[f"{other}_lo"] + rng[f"{other}_hi"]) / 2.0])
            whole[:, columns[other]] = model.bases[other].values(middle)
        effect, se = alone @ beta, error(alone)
        for dow in ("0", *WEEKDAYS):
            given = whole.copy()
            if dow != "0":
                given[:, names.index(f"dow_{dow}")] = 1.0
            eta, width = given @ beta, 1.96 * error(given)
            shown = (grid, effect, se, effect - 1.96 * se, effect + 1.96 * se, np.exp(eta), np.exp(eta - width), np.exp(eta + width))
            rows += [(t, g + 1, x, int(dow), *rest) for g, (x, *rest) in enumerate(zip(*(v.tolist() for v in shown)))]
    return spark.createDataFrame(
        rows,
        "term string, grid_index int, x double, day_of_week int, effect double, se double, lower double, upper double, "
        "fitted double, fitted_lower double, fitted_upper double",
    )


def term_contributions(model: AdditiveModel, frame: DataFrame) -> DataFrame:
    """Per-row contribution of each smooth and random term on the log scale."""
    names = ["(Intercept)", *model.feature_names]
    beta = [model.glm.intercept, *model.glm.coefficients.toArray()]
    d = model.predict(frame)
    cols = {}
    for t in SMOOTH_TERMS:
        expr = F.lit(0.0)
        for i in range(1, 5):
            expr = expr + F.col(f"{t}_b{i}") * F.lit(float(beta[names.index(f"{t}_b{i}")]))
        cols[f"s_{t}"] = expr
    return d.withColumns(cols)


def concurvity(spark: SparkSession, model: AdditiveModel, frame: DataFrame) -> DataFrame:
    """R² between every pair of term contributions (smooths and intercepts)."""
    d = term_contributions(model, frame)
    terms = [f"s_{t}" for t in SMOOTH_TERMS] + ["store_re", "associate_re"]
    aggs = [F.regr_r2(a, b).alias(f"{a}|{b}") for i, a in enumerate(terms) for b in terms[i + 1:]]
    row = d.agg(*aggs).first()
    out = [(k.split("|")[0], k.split("|")[1], float(row[k]) if row[k] is not None else None) for k in row.asDict()]
    return spark.createDataFrame(out, "term_a string, term_b string, r2 double")

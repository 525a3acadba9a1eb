"""Additive-model jobs: frame, fit, statistics, partial effects and concurvity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepace.models import additive
from storepace.plans.stored_panel import stored_panel_rows
from storepace.session import materialize

_FITS: dict[tuple[str, str], tuple[additive.AdditiveModel, DataFrame]] = {}


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return additive.additive_frame(stored_panel_rows(spark, data_dir))


def _fit(spark: SparkSession, data_dir: str):
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _FITS:
        frame = materialize(_frame(spark, data_dir), spark, "additive-frame")
        _FITS[key] = (additive.fit_additive(frame), frame)
    return _FITS[key]


def additive_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows prepared for the additive model."""
    return _frame(spark, data_dir)


def fit_additive_spgh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the additive Tweedie model; per-row actual, fitted mean and term parts."""
    model, frame = _fit(spark, data_dir)
    return additive.term_contributions(model, frame).select(
        "store_id", "business_date", "associate_id", "spgh_raw", "fitted", "eta_fixed",
        "s_log_tenure_ln", "s_hours_since_open", "store_re", "associate_re",
    )


def additive_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviance, adjusted R², AIC and coefficient table of the additive model."""
    model, frame = _fit(spark, data_dir)
    return additive.fit_statistics(model, frame)


def additive_partial_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth-term effects and fitted responses on an even grid, by weekday."""
    model, frame = _fit(spark, data_dir)
    return additive.partial_effects(spark, model, frame)


def additive_concurvity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise R² between the additive model's term contributions."""
    model, frame = _fit(spark, data_dir)
    return additive.concurvity(spark, model, frame)

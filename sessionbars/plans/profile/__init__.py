"""Profiling and analytics jobs over stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionbars.operators.profile import (
    adjustment_factor_changes as factor_operator,
    approx_unique_bars as approx_operator,
    dataset_summary as summary_operator,
    feed_reconciliation as reconciliation_operator,
    stage_row_counts as stage_operator,
    symbol_profile as profile_operator,
)
from sessionbars.operators.resample import session_vwap
from sessionbars.plans.inputs import HALFHOUR_BARS, MINUTE_BARS, bar_keys, landing, latest, latest_days, sessions


def symbol_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each stored thirty-minute series."""
    return profile_operator(bar_keys(spark, data_dir, HALFHOUR_BARS))


def profile_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each stored one-minute series."""
    return profile_operator(bar_keys(spark, data_dir, MINUTE_BARS))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the one-minute series profiles."""
    return summary_operator(profile_report_job(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series and rows into and out of the regular-session filter, per price type."""
    return stage_operator(latest(spark, data_dir, MINUTE_BARS), sessions(spark, data_dir))


def approx_unique_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct bar times per landing series."""
    return approx_operator(landing(spark, data_dir, MINUTE_BARS))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-minute feed bars against bars rebuilt from one-minute bars."""
    return reconciliation_operator(
        latest_days(spark, data_dir, MINUTE_BARS), latest_days(spark, data_dir, HALFHOUR_BARS), sessions(spark, data_dir)
    )


def adjustment_factor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions where the raw-to-adjusted price factor of a symbol changes."""
    return factor_operator(latest(spark, data_dir, MINUTE_BARS), sessions(spark, data_dir))


__all__ = [
    "adjustment_factor_changes", "approx_unique_bars", "dataset_summary", "feed_reconciliation",
    "profile_report_job", "session_vwap", "stage_row_counts", "symbol_profile",
]

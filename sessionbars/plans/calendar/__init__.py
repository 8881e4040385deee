"""Calendar jobs: the session table and lookups against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.operators.calendar import (
    last_completed_session as last_completed_operator,
    refresh_start as refresh_start_operator,
    regular_hours_flag as regular_hours_operator,
    retention_windows,
    session_lookup as session_lookup_operator,
)
from sessionbars.plans.inputs import MINUTE_BARS, bar_keys, sessions
from sessionbars.session import read_table


def trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trading day with its UTC open and close."""
    return sessions(spark, data_dir).select("calendar", "session_date", "market_open", "market_close")


def refresh_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every session, the open of the tenth most recent session (itself counting as one)."""
    return refresh_start_operator(sessions(spark, data_dir))


def _run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_outcomes").select(F.col("updated_at_utc").alias("as_of")).distinct()


def retention_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention windows of the collectors for every recorded run time."""
    return retention_windows(_run_times(spark, data_dir))


def last_completed_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every recorded run time, the latest complete session and the window it ends."""
    return last_completed_operator(_run_times(spark, data_dir), sessions(spark, data_dir))


def session_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored minute bar with its New York date and that date's session open."""
    return session_lookup_operator(bar_keys(spark, data_dir, MINUTE_BARS), sessions(spark, data_dir))


def regular_hours_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored minute bar flagged as inside plain weekday market hours."""
    return regular_hours_operator(bar_keys(spark, data_dir, MINUTE_BARS))

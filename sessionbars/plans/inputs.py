"""Typed inputs shared by the jobs: landing bars, latest copies, sessions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.functions.time import DEFAULT_CALENDAR, DEFAULT_TZ
from sessionbars.operators.calendar import trading_sessions
from sessionbars.operators.landing import conform_bars, latest_by_day, latest_copies, sorting_tasks, split_at_cut
from sessionbars.session import read_table

MINUTE_BARS = "minute_bars"
HALFHOUR_BARS = "halfhour_bars"


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def ts_lit(value: datetime) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(value).cast("timestamp")


def landing(spark: SparkSession, data_dir: str, table: str = MINUTE_BARS) -> DataFrame:
    """Every stored copy of every bar, typed, NaN as NULL."""
    return conform_bars(read_table(spark, data_dir, table))


def latest(spark: SparkSession, data_dir: str, table: str = MINUTE_BARS, keep_order_columns: bool = False) -> DataFrame:
    """Latest copy per bar key by arrival order."""
    rows = landing(spark, data_dir, table)
    return latest_copies(rows, keep_order_columns=keep_order_columns, partitions=sorting_tasks(rows))


def bar_keys(spark: SparkSession, data_dir: str, table: str = MINUTE_BARS) -> DataFrame:
    """Distinct bar keys: one row per latest copy, without its values.

    For jobs that only look at which bars exist (profiles, grids, lookups),
    a distinct over three columns -- made distinct in each task before the
    shuffle -- replaces a full-row dedup.
    """
    return read_table(spark, data_dir, table).select("symbol", "data_type", "timestamp").distinct()


def latest_days(spark: SparkSession, data_dir: str, table: str = MINUTE_BARS) -> DataFrame:
    """Latest copies laid out by series and New York day (adds ``session_date``)."""
    rows = landing(spark, data_dir, table)
    return latest_by_day(rows, DEFAULT_TZ, partitions=sorting_tasks(rows))


def stored_and_new(spark: SparkSession, data_dir: str, cut: datetime, table: str = MINUTE_BARS):
    """Latest copies received before ``cut`` and at or after it."""
    return split_at_cut(read_table(spark, data_dir, table), ts_lit(cut))


def sessions(spark: SparkSession, data_dir: str, calendar: str = DEFAULT_CALENDAR) -> DataFrame:
    """The calendar's sessions, cached: one row per trading day, used by many joins of a plan."""
    return trading_sessions(read_table(spark, data_dir, "calendar_exceptions"), calendar).cache()

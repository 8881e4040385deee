"""Bar-building jobs: session filter, resampling, VWAP and the long-term widths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionbars.operators.calendar import regular_bars
from sessionbars.operators.landing import bar_columns
from sessionbars.operators.resample import (
    resample_ohlcv as resample_operator,
    resample_tagged,
    session_vwap,
    unscheduled_bars,
)
from sessionbars.plans.inputs import HALFHOUR_BARS, MINUTE_BARS, latest, latest_days, sessions

LONG_TERM_WIDTHS = ("1hour", "4hour", "1day")
MINUTE_WIDTHS = ("5min", "15min", "1hour", "4hour", "1day")


def resample_ohlcv(spark: SparkSession, data_dir: str, width: str = "15min") -> DataFrame:
    """Fifteen-minute bars from latest one-minute copies of trading days, any hour.

    No session filter: pre-open bars fall into buckets before the open.
    """
    return resample_operator(latest_days(spark, data_dir, MINUTE_BARS), sessions(spark, data_dir), [width], 1)


def unscheduled_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest minute bars on dates without a session; reported, not resampled."""
    return unscheduled_bars(latest(spark, data_dir, MINUTE_BARS), sessions(spark, data_dir))


def weighted_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price per symbol, price type and session of regular minute bars."""
    regular = regular_bars(latest_days(spark, data_dir, MINUTE_BARS), sessions(spark, data_dir), keep_bounds=True)
    return session_vwap(regular)


def multi_interval_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly, four-hour and daily bars from regular thirty-minute bars, whole history."""
    regular = regular_bars(latest_days(spark, data_dir, HALFHOUR_BARS), sessions(spark, data_dir), keep_bounds=True)
    return resample_tagged(regular, LONG_TERM_WIDTHS, 30)


def filter_regular_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-minute bars inside regular sessions that carry volume."""
    return bar_columns(regular_bars(latest_days(spark, data_dir, HALFHOUR_BARS), sessions(spark, data_dir)))


def filter_regular_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-session one-minute bars (latest copies), values unchanged."""
    return bar_columns(regular_bars(latest_days(spark, data_dir, MINUTE_BARS), sessions(spark, data_dir)))


def resample_minute_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular one-minute bars rolled up into 5-minute to daily session-aligned bars."""
    regular = regular_bars(latest_days(spark, data_dir, MINUTE_BARS), sessions(spark, data_dir), keep_bounds=True)
    return resample_tagged(regular, MINUTE_WIDTHS, 1)


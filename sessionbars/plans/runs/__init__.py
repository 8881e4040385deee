"""Run-state jobs: pending work, inactive symbols, run summaries and report upkeep."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.operators.state import (
    failure_episodes,
    inactive_symbols as inactive_operator,
    pending_symbols as pending_operator,
    replace_report_rows as replace_operator,
    report_retention as retention_operator,
    run_summary as summary_operator,
)
from sessionbars.plans.inputs import MINUTE_BARS, landing, ts_lit, utc
from sessionbars.session import read_table

TARGET_SESSION = utc(2025, 7, 31, 20, 0)
AS_OF = utc(2025, 8, 1)
REPORT_DAY = date(2025, 7, 31)
PREVIOUS_REPORT_DAY = date(2025, 7, 30)


def pending_symbols(spark: SparkSession, data_dir: str, target: datetime = TARGET_SESSION) -> DataFrame:
    """Series not yet complete for the target session (Parquet outputs)."""
    return pending_operator(read_table(spark, data_dir, "run_outcomes"), ts_lit(target))


def run_summary(spark: SparkSession, data_dir: str, target: datetime = TARGET_SESSION) -> DataFrame:
    """Per price type: successes, failures, added rows and the run status."""
    return summary_operator(read_table(spark, data_dir, "run_outcomes"), ts_lit(target))


def inactive_symbols(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Which symbols to skip because they are stale and confirmed inactive."""
    bars = landing(spark, data_dir, MINUTE_BARS).select("symbol", "timestamp")
    return inactive_operator(bars, read_table(spark, data_dir, "asset_status_checks"), ts_lit(as_of))


def _report(spark: SparkSession, data_dir: str, name: str, folder: str) -> DataFrame:
    rows = read_table(spark, data_dir, "report_history")
    return rows.where((F.col("report_name") == name) & (F.col("report_folder") == folder))


def replace_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous validation report with the symbols the latest run recomputed replaced."""
    previous = _report(spark, data_dir, "validation_summary", PREVIOUS_REPORT_DAY.isoformat())
    current = _report(spark, data_dir, "validation_summary", REPORT_DAY.isoformat())
    return replace_operator(previous, current)


def report_retention(spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY) -> DataFrame:
    """Stored report rows still within retention."""
    return retention_operator(read_table(spark, data_dir, "report_history"), F.lit(as_of))


def validation_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each output failed validation, for how many reports in a row, and when it recovered."""
    return failure_episodes(read_table(spark, data_dir, "report_history"))

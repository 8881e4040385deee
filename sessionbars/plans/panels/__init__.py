"""Backtest panels: daily bars of the index as it was on each day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.functions.time import DEFAULT_TZ, local_date
from sessionbars.operators.calendar import regular_bars
from sessionbars.operators.landing import latest_by_day, sorting_tasks
from sessionbars.operators.members import index_levels, member_bars, membership_runs, page_audit, run_coverage
from sessionbars.operators.resample import resample_tagged
from sessionbars.operators.universe import latest_page
from sessionbars.plans.inputs import HALFHOUR_BARS, landing, sessions
from sessionbars.session import read_table, scratch_dir
from sessionbars.sources.membership import extract_member_changes, extract_members

PANEL_DAYS = (date(2015, 8, 1), date(2025, 7, 31))


def adjusted_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars of adjusted prices with their session date; the price type is filtered in the scan."""
    rows = landing(spark, data_dir, HALFHOUR_BARS).where(F.col("data_type") == "adjusted")
    regular = regular_bars(latest_by_day(rows, DEFAULT_TZ, partitions=sorting_tasks(rows)), sessions(spark, data_dir), keep_bounds=True)
    return resample_tagged(regular, ["1day"], 30).withColumn("session_date", local_date("timestamp"))


def index_membership(spark: SparkSession, data_dir: str, days: tuple[date, date] = PANEL_DAYS) -> DataFrame:
    """Membership runs from the latest stored page."""
    page = latest_page(read_table(spark, data_dir, "membership_pages"))
    return membership_runs(extract_members(page), extract_member_changes(page), F.lit(days[0]), F.lit(days[1]))


def run_member_panel(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the panel, partitioned by year, and return the coverage of each membership run."""
    runs = index_membership(spark, data_dir)
    panel = member_bars(adjusted_daily_bars(spark, data_dir), runs).withColumn("year", F.year("session_date"))
    panel.repartition("year").sortWithinPartitions("symbol", "session_date").write.mode("overwrite").partitionBy("year").parquet(out)
    return run_coverage(runs, spark.read.schema(panel.schema).parquet(out))


def member_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars of index members only while they were members: what each membership run has."""
    return run_member_panel(spark, data_dir, scratch_dir(spark, "member-panel"))


def member_index_backtest(spark: SparkSession, data_dir: str, days: tuple[date, date] = PANEL_DAYS) -> DataFrame:
    """An index of each day's members beside one of today's, to show what survivorship bias does to results."""
    bars = adjusted_daily_bars(spark, data_dir).where(F.col("session_date").between(*days))
    return index_levels(bars, index_membership(spark, data_dir, days), F.lit(days[1]))


def membership_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits of the member lists that the dated changes don't explain, and the other way round."""
    pages = read_table(spark, data_dir, "membership_pages")
    return page_audit(pages, extract_members(pages), extract_member_changes(pages))

"""Stored-bar maintenance jobs: dedup, upsert, revisions, resume points and fetches.

A daily run splits the landing table at a cut time: copies received before it
are what the store already held, copies received after it are the refresh.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.functions.columns import spelling_file, spelling_provider, spelling_universe
from sessionbars.functions.guards import attach_row
from sessionbars.operators.calendar import latest_completed_before, refresh_start as refresh_start_operator
from sessionbars.operators.landing import BAR_KEY, SERIES, bar_columns, latest_copies, sorting_tasks
from sessionbars.operators.maintenance import (
    added_keys,
    append_bars as append_operator,
    fetch_bars as fetch_operator,
    incremental_filter as incremental_filter_operator,
    incremental_resample as incremental_resample_operator,
    impact_of,
    outcomes_of,
    pair_at_cut,
    request_chunks as chunks_operator,
    revisions_of,
    upsert_paired,
)
from sessionbars.operators.profile import ordered_preview as preview_operator
from sessionbars.plans.inputs import HALFHOUR_BARS, MINUTE_BARS, landing, latest, sessions, stored_and_new, ts_lit, utc

# The cut that separates stored copies from a refresh's copies.
REFRESH_CUT = utc(2025, 7, 24)
AS_OF = utc(2025, 8, 1)
UPSERT_WINDOW = (utc(2022, 8, 1), utc(2025, 7, 31, 23, 45))
SLICE = (utc(2025, 3, 7), utc(2025, 3, 11))
FETCH_RANGE = (utc(2025, 7, 1), utc(2025, 8, 1))


def conform_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing bars with a fixed typed schema, NaN as NULL, every row kept."""
    return landing(spark, data_dir, MINUTE_BARS)


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bar key: the last arrival, with its request id and row number."""
    rows = latest(spark, data_dir, MINUTE_BARS, keep_order_columns=True)
    return bar_columns(rows, ["request_id", "row_no"])


def slice_time_range(spark: SparkSession, data_dir: str, start: datetime = SLICE[0], end: datetime = SLICE[1]) -> DataFrame:
    """Latest bars with ``start <= timestamp < end``; the filter reaches the Parquet scan."""
    rows = landing(spark, data_dir, MINUTE_BARS).where(
        (F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") < ts_lit(end))
    )
    return bar_columns(latest_copies(rows, partitions=sorting_tasks(rows)).drop("request_id", "row_no", "received_at"))


def collect_minute_bars(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The stored one-minute table: last arrival per key, all hours, last three years."""
    start = ts_lit(as_of) - F.expr("INTERVAL 3 YEARS")
    end = ts_lit(as_of) - F.expr("INTERVAL 15 MINUTES")
    rows = landing(spark, data_dir, MINUTE_BARS).where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    return bar_columns(latest_copies(rows, partitions=sorting_tasks(rows)).drop("request_id", "row_no", "received_at"))


def _paired(spark: SparkSession, data_dir: str, cut: datetime) -> DataFrame:
    return pair_at_cut(landing(spark, data_dir, MINUTE_BARS), ts_lit(cut))


def upsert_bars(spark: SparkSession, data_dir: str, cut: datetime = REFRESH_CUT) -> DataFrame:
    """Merge the refresh batch into the stored bars, new rows winning, trimmed to the window.

    Both sides come from one aggregate over the landing table, so the merge
    needs no join; the window filter reaches the scan.
    """
    rows = landing(spark, data_dir, MINUTE_BARS).where(
        (F.col("timestamp") >= ts_lit(UPSERT_WINDOW[0])) & (F.col("timestamp") < ts_lit(UPSERT_WINDOW[1]))
    )
    return upsert_paired(pair_at_cut(rows, ts_lit(cut)))


def append_bars(spark: SparkSession, data_dir: str, cut: datetime = REFRESH_CUT) -> DataFrame:
    """Legacy update: append only bars after each series' last stored bar."""
    return append_operator(*stored_and_new(spark, data_dir, cut))


def detect_revisions(spark: SparkSession, data_dir: str, cut: datetime = REFRESH_CUT) -> DataFrame:
    """Earliest re-fetched bar per series whose values differ from the stored ones."""
    return revisions_of(_paired(spark, data_dir, cut))


def added_bars(spark: SparkSession, data_dir: str, cut: datetime = REFRESH_CUT) -> DataFrame:
    """Bar keys the refresh added per series and the earliest of them."""
    rows = landing(spark, data_dir, MINUTE_BARS).select(*BAR_KEY, "received_at")
    return added_keys(rows, ts_lit(cut))


def refresh_with_revisions(spark: SparkSession, data_dir: str, cut: datetime = REFRESH_CUT) -> DataFrame:
    """Outcome per refreshed series: revision flag, added rows and where changes start."""
    return outcomes_of(_paired(spark, data_dir, cut))


def revision_impact(spark: SparkSession, data_dir: str, cut: datetime = REFRESH_CUT) -> DataFrame:
    """Changed adjusted bars per series and the largest relative close change."""
    return impact_of(_paired(spark, data_dir, cut))


def _refresh_start_for(spark: SparkSession, data_dir: str, as_of: datetime):
    """One-row frame: refresh start of the latest session completed by ``as_of``."""
    cal = sessions(spark, data_dir)
    last = latest_completed_before(cal, ts_lit(as_of)).select("session_date")
    return refresh_start_operator(cal).join(last, "session_date").select("refresh_start")


def high_water_marks(spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_CUT) -> DataFrame:
    """Where each series' next fetch resumes; adjusted series go back to the revision overlap.

    One aggregate over the landing table gives every series and its last
    stored bar (received before ``as_of``).
    """
    rows = landing(spark, data_dir, MINUTE_BARS)
    per_series = rows.groupBy(*SERIES).agg(
        F.max(F.when(F.col("received_at") < ts_lit(as_of), F.col("timestamp"))).alias("last_stored")
    )
    window_start = ts_lit(as_of) - F.expr("INTERVAL 3 YEARS")
    overlap = _refresh_start_for(spark, data_dir, as_of)
    joined = attach_row(per_series, overlap)
    resume = F.coalesce(F.col("last_stored") + F.expr("INTERVAL 1 MINUTE"), window_start)
    adjusted = F.greatest(window_start, F.least(resume, F.col("refresh_start")))
    return joined.select(
        *SERIES, "last_stored",
        F.when(F.col("data_type") == "adjusted", adjusted).otherwise(resume).alias("resume_from"),
    )


def request_chunks(spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_CUT) -> DataFrame:
    """Seven-day request chunks from each series' resume point to the last completed close."""
    marks = high_water_marks(spark, data_dir, as_of)
    end = latest_completed_before(sessions(spark, data_dir), ts_lit(as_of)).select(F.col("market_close").alias("_end"))
    return chunks_operator(attach_row(marks, end), F.col("_end"))


def fetch_bars(spark: SparkSession, data_dir: str, start: datetime = FETCH_RANGE[0], end: datetime = FETCH_RANGE[1]) -> DataFrame:
    """Answer seven-day requests over a month from the stored feed (boundary bars in both chunks)."""
    rows = landing(spark, data_dir, MINUTE_BARS)
    series = rows.select(*SERIES).distinct().select(*SERIES, ts_lit(start).alias("resume_from"))
    wanted = rows.where((F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") <= ts_lit(end)))
    bars = latest_copies(wanted, partitions=sorting_tasks(wanted))
    requests = chunks_operator(series, ts_lit(end))
    return fetch_operator(bars, requests)


def incremental_filter(spark: SparkSession, data_dir: str, cut: datetime = REFRESH_CUT) -> DataFrame:
    """Regular-session output updated from each series' last output session onwards."""
    return incremental_filter_operator(_paired(spark, data_dir, cut), sessions(spark, data_dir))[0]


def incremental_resample(spark: SparkSession, data_dir: str, cut: datetime = REFRESH_CUT) -> DataFrame:
    """Hourly bars updated from each series' last output session onwards."""
    return incremental_resample_operator(_paired(spark, data_dir, cut), sessions(spark, data_dir))[0]


def incremental_update_counts(spark: SparkSession, data_dir: str, cut: datetime = REFRESH_CUT) -> DataFrame:
    """For each incremental stage: rows looked at again, output rows made from them, all output rows."""
    paired, cal = _paired(spark, data_dir, cut), sessions(spark, data_dir)
    stages = {"filter": incremental_filter_operator(paired, cal)[1], "resample": incremental_resample_operator(paired, cal)[1]}
    rows = [counts.select(F.lit(stage).alias("stage"), "*") for stage, counts in stages.items()]
    return rows[0].unionByName(rows[1])


def ordered_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first twenty stored bars in key order.

    The first ``n`` bars are the latest copies of the first ``n`` distinct bar
    keys, so only those keys' copies are deduplicated: a distributed top-k over
    distinct keys (made distinct map-side first) picks them, and the ``n`` keys
    -- a bound known in advance -- are broadcast to select their copies.
    """
    rows = landing(spark, data_dir, MINUTE_BARS)
    first_keys = rows.select(*BAR_KEY).distinct().orderBy(*BAR_KEY).limit(n)
    copies = rows.join(F.broadcast(first_keys), list(BAR_KEY), "left_semi")
    return preview_operator(bar_columns(latest_copies(copies).drop("request_id", "row_no", "received_at")), n)


def symbol_notation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe, provider and file spellings of every symbol in the bar tables."""
    symbols = (
        landing(spark, data_dir, MINUTE_BARS).select("symbol")
        .unionByName(landing(spark, data_dir, HALFHOUR_BARS).select("symbol"))
        .distinct()
    )
    return symbols.select(
        "symbol",
        spelling_universe("symbol").alias("universe"),
        spelling_provider("symbol").alias("provider"),
        spelling_file("symbol").alias("file"),
    )

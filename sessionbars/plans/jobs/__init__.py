"""Jobs that write their results: stored tables, reports and symbol lists.

Query functions elsewhere state what a job computes; the ``run_*`` functions
here also perform the job's writes under an output folder, and the
``(spark, data_dir)`` entries write to a fresh folder under the cluster's
checkpoint root and read the result back.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionbars.functions.columns import BAR_VALUES
from sessionbars.functions.guards import EmptyInputError
from sessionbars.operators.calendar import latest_completed_before, regular_bars
from sessionbars.operators.landing import BAR_KEY, SERIES, latest_copies, sorting_tasks
from sessionbars.operators.maintenance import (
    apply_refresh,
    changed_part,
    fetch_bars,
    fetch_from_provider,
    high_water_marks,
    keep_complete_fetches,
    outcomes_of,
    pair_stored_new,
    request_chunks,
    request_status,
    upsert_bars,
)
from sessionbars.operators.calendar import refresh_start as refresh_start_operator
from sessionbars.operators.profile import dataset_summary, stage_row_counts
from sessionbars.operators.state import inactive_records, inactive_symbols
from sessionbars.operators.universe import catalog_violations, stale_reviews
from sessionbars.plans import bars as bar_plans
from sessionbars.plans import profile as profile_plans
from sessionbars.plans import refresh as refresh_plans
from sessionbars.plans import universe as universe_plans
from sessionbars.plans.inputs import MINUTE_BARS, landing, latest, sessions, stored_and_new, ts_lit, utc
from sessionbars.session import checkpoint_root, read_table, scratch_dir
from sessionbars.sources.catalog import read_fund_catalog
from sessionbars.sources.csv_files import (
    FILE_COLUMNS,
    bar_file_path,
    read_csv_files,
    read_line_files,
    regular_session_lines,
    write_csv_files,
    write_line_files,
)
from sessionbars.sources.sinks import (
    bars_schema,
    publish_report as publish_report_sink,
    read_bars,
    read_report,
    replace_ranges,
    write_bars as write_bars_sink,
    write_symbol_list,
)

REPORT_DATE = date(2025, 7, 31)
REFRESH_CUT = utc(2025, 7, 24)
REPAIR_LIMIT = utc(2025, 7, 1)
MINUTE_KEY = ("symbol", "data_type", "timestamp")


# --- bar tables -------------------------------------------------------------

def write_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resampled minute bars written as a partitioned table and read back (with ``month``)."""
    out = bar_plans.resample_minute_bars_job(spark, data_dir)
    path = scratch_dir(spark, "bars")
    write_bars_sink(spark, out, path)
    return read_bars(spark, path, bars_schema(out))


def run_filter_regular_session(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write regular-session minute bars per price type; return files, rows in and rows out."""
    filtered = bar_plans.filter_regular_session_job(spark, data_dir)
    (filtered.withColumn("month", F.trunc("timestamp", "month"))
     .repartition("data_type", "month", "symbol").sortWithinPartitions(*MINUTE_KEY)
     .write.mode("overwrite").partitionBy("data_type", "month").parquet(out))
    return stage_row_counts(latest(spark, data_dir, MINUTE_BARS), sessions(spark, data_dir))


def run_resample_minute_bars(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write 5-minute to daily bars per price type and width."""
    write_bars_sink(spark, bar_plans.resample_minute_bars_job(spark, data_dir), out)


def run_csv_export(spark: SparkSession, bars: DataFrame, out: str) -> DataFrame:
    """Write ``bars`` as one CSV file for each symbol, price type and width; return the manifest of the files.

    The files are read back and compared with the bars, values included; a
    difference fails the job.
    """
    write_csv_files(spark, bars, out)

    def contents(rows: DataFrame) -> DataFrame:
        row = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in FILE_COLUMNS])
        return rows.groupBy("file_path").agg(
            F.count("*").alias("row_count"), F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"), F.sum(row.cast("decimal(38,0)")).alias("contents"),
        )

    exported = contents(bars.withColumn("file_path", bar_file_path()))
    found = contents(read_csv_files(spark, out, bars.schema)).select("file_path", F.struct("row_count", "contents").alias("found"))
    names = bars.select(bar_file_path().alias("file_path"), "data_type", "bar_interval").distinct()
    checked = exported.join(names, "file_path").join(found, "file_path", "left").checkpoint(eager=True)
    wrong = checked.where(~F.col("found").eqNullSafe(F.struct("row_count", "contents"))).select("file_path").first()
    if wrong is not None:
        raise ValueError(f"exported file differs from its bars: {wrong.file_path}")
    return checked.select("file_path", "data_type", "bar_interval", "row_count", "first_timestamp", "last_timestamp")


def csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refreshed long-term bars as CSV files, one for each series and width, with their manifest."""
    checkpoint_root(spark)
    bars = refresh_plans.daily_refresh(spark, data_dir).checkpoint(eager=True)
    return run_csv_export(spark, bars, scratch_dir(spark, "csv-files"))


# --- reports ----------------------------------------------------------------

def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series profiles published as latest and under 2025-07-31, read back as history."""
    report = profile_plans.profile_report_job(spark, data_dir)
    root = scratch_dir(spark, "reports")
    publish_report_sink(report, root, "profile_report", REPORT_DATE.isoformat())
    return read_report(spark, root, "profile_report", report.schema)


def run_profile_report(spark: SparkSession, data_dir: str, reports: str) -> DataFrame:
    """Publish the series profiles and their dataset summary; return the summary."""
    profiles = profile_plans.profile_report_job(spark, data_dir)
    publish_report_sink(profiles, reports, "profile_report", REPORT_DATE.isoformat())
    summary = dataset_summary(read_report(spark, reports, "profile_report", profiles.schema)
                              .where(F.col("report_folder") == "latest").drop("report_folder"))
    publish_report_sink(summary, reports, "dataset_summary", REPORT_DATE.isoformat())
    return summary


def run_build_universe(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the universe symbol list, quarantine catalog violations and report stale reviews."""
    universe = universe_plans.build_universe_job(spark, data_dir)
    write_symbol_list(universe, f"{out}/symbols")
    catalog = read_fund_catalog(read_table(spark, data_dir, "fund_catalog"))
    violations = catalog_violations(catalog)
    catalog.join(violations, "ticker").write.mode("overwrite").parquet(f"{out}/catalog_quarantine")
    publish_report_sink(stale_reviews(catalog, F.lit(universe_plans.AS_OF)), f"{out}/reports", "stale_fund_reviews",
                   universe_plans.AS_OF.isoformat())
    return universe


# --- repair -----------------------------------------------------------------


# --- minute-bar collection --------------------------------------------------

def run_minute_collection(spark: SparkSession, data_dir: str, store: str, as_of: datetime = REFRESH_CUT,
                          provider=None) -> DataFrame:
    """Collect one-minute bars into ``store``; return this run's outcomes.

    Requests are answered from the stored provider feed, or by calling
    ``provider(symbol, data_type, start, end)`` when given (a series with a
    failed request, also in its backfill, keeps its stored bars and has the
    outcome ``failed``).

    Symbols with stored bars that are inactive by now are skipped; each series
    resumes after its last stored bar (adjusted series re-fetch the ten-session
    overlap); the window ends 15 minutes before the run and is fetched in
    seven-day chunks; an adjusted price revision backfills the series' whole
    history.  Only months with changed bars are rewritten; months before the
    three-year window go, and series that were skipped, failed or had no new bars
    keep all they have.  Every series gets one outcome.
    """
    checkpoint_root(spark)
    cal = sessions(spark, data_dir)
    rows = landing(spark, data_dir, MINUTE_BARS)
    feed = latest_copies(rows.where(F.col("received_at") < ts_lit(as_of) + F.expr("INTERVAL 1 DAY")), partitions=sorting_tasks(rows))
    window_start = ts_lit(as_of) - F.expr("INTERVAL 3 YEARS")
    last = latest_completed_before(cal, ts_lit(as_of))
    end_row = last.join(refresh_start_operator(cal), "session_date").select("refresh_start").first()
    if end_row is None:
        raise EmptyInputError("no completed session before the run time")
    end = ts_lit(as_of) - F.expr("INTERVAL 15 MINUTES")

    schema = T.StructType([f for f in feed.select(*BAR_KEY, *BAR_VALUES).schema.fields]
                          + [T.StructField("month", T.DateType())])
    stored = read_bars(spark, f"{store}/bars", schema).drop("month")
    checks = read_table(spark, data_dir, "asset_status_checks")
    decisions = inactive_symbols(stored.select("symbol", "timestamp"), checks, ts_lit(as_of))
    inactive_records(decisions, checks, ts_lit(as_of)).write.mode("overwrite").parquet(f"{store}/inactive")
    skip = decisions.where("skip").select("symbol").checkpoint(eager=True)  # the bars it comes from are replaced below
    every = rows.select(*SERIES).distinct()
    series = every.join(skip, "symbol", "left_anti")
    marks = high_water_marks(series, stored, window_start, ts_lit(end_row.refresh_start))
    requests = request_chunks(marks, end)
    failed = every.limit(0)
    if provider is None:
        answered = fetch_bars(feed, requests)
        request_status(requests, answered).write.mode("append").parquet(f"{store}/requests")
    else:
        calls = fetch_from_provider(requests, provider).checkpoint(eager=True)  # call the provider once
        calls.groupBy(*SERIES, "chunk_no").agg(
            F.count("timestamp").cast("long").alias("bars"), F.max("status").alias("status"), F.max("error").alias("error")
        ).write.mode("append").parquet(f"{store}/requests")
        answered = keep_complete_fetches(calls)
        failed = calls.where(F.col("status") == "failed").select(*SERIES).distinct()
    fetched = latest_copies(
        answered.select(*BAR_KEY, *BAR_VALUES, F.col("chunk_no").alias("_chunk")), BAR_KEY, ["_chunk"],
    )
    outcomes = outcomes_of(pair_stored_new(stored, fetched)).checkpoint(eager=True)
    history = feed.where(F.col("timestamp") < end)
    if provider is not None:
        # The backfill of revised series is a second provider pass over the whole window.
        revised = outcomes.where(F.col("adjustment_revision")).select(*SERIES, window_start.alias("resume_from"))
        backfill = fetch_from_provider(request_chunks(revised, end), provider).checkpoint(eager=True)
        history = latest_copies(
            keep_complete_fetches(backfill).select(*BAR_KEY, *BAR_VALUES, F.col("chunk_no").alias("_chunk")),
            BAR_KEY, ["_chunk"],
        )
        # Without its backfill a revised series would be half adjusted: save nothing of it.
        incomplete = backfill.where(F.col("status") == "failed").select(*SERIES).distinct()
        failed = failed.unionByName(incomplete).distinct()
        fetched = fetched.join(incomplete, list(SERIES), "left_anti")
        outcomes = outcomes.join(incomplete, list(SERIES), "left_anti")
    merged = apply_refresh(stored.join(F.broadcast(outcomes), list(SERIES), "left_semi"), fetched, history, outcomes, window_start, end)
    replace_ranges(spark, *changed_part(merged, outcomes, window_start), f"{store}/bars")
    flags = every.join(skip.withColumn("inactive", F.lit(True)), "symbol", "left").join(
        failed.withColumn("_failed", F.lit(True)), list(SERIES), "left"
    )
    result = flags.join(outcomes.drop("status"), list(SERIES), "left").select(
        *SERIES, F.when(F.col("_failed"), "failed").otherwise("success").alias("status"),
        F.coalesce("adjustment_revision", F.lit(False)).alias("adjustment_revision"),
        F.coalesce("added_rows", F.lit(0)).cast("long").alias("added_rows"), "changed_from_utc",
        F.coalesce("inactive", F.lit(False)).alias("inactive"),
    ).checkpoint(eager=True)
    result.withColumn("updated_at_utc", ts_lit(as_of)).write.mode("append").parquet(f"{store}/outcomes")
    return result


def collect_minute_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes of a minute-bar collection run into a fresh store at the cut time."""
    return run_minute_collection(spark, data_dir, scratch_dir(spark, "minute-store"))

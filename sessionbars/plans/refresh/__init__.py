"""The daily refresh of long-term bars, its audit, and the jobs around it.

``daily_refresh`` states what the store holds after a run; ``run_daily_refresh``
is the job that gets it there incrementally and records outcomes and reports.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionbars.functions.columns import spelling_provider
from sessionbars.functions.guards import attach_row
from sessionbars.functions.time import DEFAULT_TZ
from sessionbars.operators.calendar import latest_completed_before, refresh_start
from sessionbars.operators.landing import BAR_KEY, SERIES, latest_by_day, latest_copies, sorting_tasks
from sessionbars.operators.refresh import (
    LONG_TERM_WIDTHS,
    OUT_KEY,
    build_bars,
    long_term_resume,
    refresh_multi_interval as refresh_operator,
    validation_summary as validation_operator,
    validation_totals,
)
from sessionbars.operators.state import inactive_symbols, latest_attempt, latest_outcome, pending_symbols, run_failures, run_summary
from sessionbars.operators.maintenance import (
    changed_part,
    fetch_from_provider,
    keep_complete_fetches,
    pair_at_cut,
    request_chunks,
    side,
    upsert_paired,
)
from sessionbars.plans.inputs import HALFHOUR_BARS, landing, latest_days, sessions, ts_lit, utc
from sessionbars.session import checkpoint_root, ensure_utc, read_table, scratch_dir
from sessionbars.sources.sinks import bars_schema, publish_report, read_bars, read_or_empty, read_report, replace_ranges

AS_OF = utc(2025, 8, 1)
REFRESH_CUT = utc(2025, 7, 24)
OVERLAP_SESSIONS = 10
HISTORY_YEARS = 10
#: Days of thirty-minute bars that one provider request covers.
REQUEST_DAYS = 180
BAR_PARTITIONS = ("data_type", "bar_interval")

OUTCOME_SCHEMA = T.StructType([
    T.StructField("outcome_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("data_type", T.StringType()), T.StructField("storage_format", T.StringType()),
    T.StructField("stage", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("target_session_utc", T.TimestampType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("updated_at_utc", T.TimestampType()), T.StructField("error", T.StringType()),
    T.StructField("changed_from_utc", T.TimestampType()), T.StructField("adjustment_revision", T.BooleanType()),
    T.StructField("added_rows", T.LongType()), T.StructField("inactive", T.BooleanType()),
])


def _target(spark: SparkSession, data_dir: str, as_of: datetime):
    """The run's target session (one row) with its ten-year window and overlap start."""
    cal = sessions(spark, data_dir)
    target = latest_completed_before(cal, ts_lit(as_of))
    overlap = refresh_start(cal, OVERLAP_SESSIONS)
    row = target.join(overlap, "session_date", "left").select(
        "session_date", "market_close",
        F.date_trunc("day", F.col("market_close") - F.expr(f"INTERVAL {HISTORY_YEARS} YEARS")).alias("window_start"),
        "refresh_start",
    ).first()
    if row is None:
        raise ValueError("no completed session before the run time")
    return row


def daily_refresh(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Hourly, four-hour and daily bars of both price types over the ten-year window.

    What the store holds after a run: regular-session bars of the latest
    thirty-minute copies inside ``[target close - 10 years, target close)``.
    The window bounds are literals, so the time filter reaches the scan.
    """
    t = _target(spark, data_dir, as_of)
    return build_bars(
        latest_days(spark, data_dir, HALFHOUR_BARS), sessions(spark, data_dir), LONG_TERM_WIDTHS, 30,
        ts_lit(t.window_start), ts_lit(t.market_close),
    )


def validation_summary(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Status per symbol, price type and width of the refreshed outputs."""
    outputs = daily_refresh(spark, data_dir, as_of)
    universe = landing(spark, data_dir, HALFHOUR_BARS).select(*SERIES)
    return validation_operator(outputs, universe, sessions(spark, data_dir))


def refresh_multi_interval(spark: SparkSession, data_dir: str, cut: datetime = REFRESH_CUT,
                           as_of: datetime = AS_OF) -> DataFrame:
    """Outcomes of refreshing stored long-term bars from the re-fetched thirty-minute tail.

    The store holds what a run at ``cut`` built from the copies received until
    then.  The run at ``as_of`` rebuilds every bar from each series' resume
    point on, from the latest copy of each thirty-minute bar whenever it
    arrived, so a single late copy never stands for a whole day.
    """
    cal = sessions(spark, data_dir)
    before, now = _target(spark, data_dir, cut), _target(spark, data_dir, as_of)
    start, end = ts_lit(now.window_start), ts_lit(now.market_close)
    paired = pair_at_cut(landing(spark, data_dir, HALFHOUR_BARS), ts_lit(cut))
    stored = build_bars(side(paired, "s_"), cal, LONG_TERM_WIDTHS, 30, ts_lit(before.window_start), ts_lit(before.market_close))
    source = upsert_paired(paired)
    resume = long_term_resume(stored, source.select(*SERIES).distinct(), cal, start, ts_lit(now.refresh_start))
    tail = source.join(resume, list(SERIES)).where(F.col("timestamp") >= F.col("resume_from")).drop("resume_from")
    fetched = build_bars(tail, cal, LONG_TERM_WIDTHS, 30, start, end)
    _, outcomes = refresh_operator(stored, fetched, build_bars(source, cal, LONG_TERM_WIDTHS, 30, start, end), start, end)
    return outcomes


def _answers(spark: SparkSession, data_dir: str, resume: DataFrame, end, provider) -> tuple[DataFrame, DataFrame]:
    """Thirty-minute bars of each series from its ``resume_from`` on, and the series whose requests failed.

    Without a provider they come from the stored feed, of which only the days
    from the earliest resume point on are read.
    """
    if provider is None:
        earliest = resume.agg(F.min("resume_from")).first()[0]
        rows = landing(spark, data_dir, HALFHOUR_BARS).where(F.col("timestamp") >= (end if earliest is None else F.lit(earliest)))
        wanted = rows.join(resume, list(SERIES)).where(F.col("timestamp") >= F.col("resume_from")).drop("resume_from")
        return latest_by_day(wanted, DEFAULT_TZ, partitions=sorting_tasks(rows)), resume.select(*SERIES, F.lit(None).cast("string").alias("error")).limit(0)
    calls = fetch_from_provider(request_chunks(resume, end, REQUEST_DAYS), provider).checkpoint(eager=True)  # each request is sent once
    bars = latest_copies(keep_complete_fetches(calls), BAR_KEY, ["chunk_no"])
    return bars, calls.where(F.col("status") == "failed").groupBy(*SERIES).agg(F.min("error").alias("error"))


def run_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    store: str,
    as_of: datetime = AS_OF,
    storage_format: str = "parquet",
    attempt: int = 1,
    provider=None,
    series: DataFrame | None = None,
    unanswered: DataFrame | None = None,
) -> DataFrame:
    """Run the daily refresh against ``store`` and return the run summary.

    1. Target session and window; series already successful for it are skipped,
       and so are symbols with stored bars that are inactive by now: they count
       as successful and keep their bars.
    2. Per remaining series, resume at the earliest last stored bar's session
       (adjusted series: back to the ten-session overlap) and rebuild the
       widths from the fetched tail.
    3. A price change in adjusted data rebuilds the series over the window.
    4. Only months with changed bars are rewritten (partitioned by price type and
       width); one outcome per series is appended; validation and run summaries
       are published as ``latest`` and under the session date.  The run fails if
       any series or audit fails.

    Bars come from the stored feed or from ``provider(symbol, data_type, start,
    end)``; a series with a failed request keeps its stored bars.  ``series``
    limits the run to some (symbol, data_type), and ``unanswered`` (with
    ``error``) names those whose requests are known to have failed.
    """
    ensure_utc(spark)
    checkpoint_root(spark)
    cal = sessions(spark, data_dir)
    t = _target(spark, data_dir, as_of)
    start, end, target = ts_lit(t.window_start), ts_lit(t.market_close), ts_lit(t.market_close)
    report_date = t.session_date.isoformat()
    bars_path, outcomes_path, reports = f"{store}/bars", f"{store}/outcomes", f"{store}/reports"

    universe = landing(spark, data_dir, HALFHOUR_BARS).select(*SERIES).distinct()
    if series is not None:
        universe = universe.join(series, list(SERIES), "left_semi")
    universe = universe.checkpoint(eager=True)
    history = read_or_empty(spark, outcomes_path, OUTCOME_SCHEMA)
    bar_schema = bars_schema(build_bars(landing(spark, data_dir, HALFHOUR_BARS).limit(0), cal, LONG_TERM_WIDTHS, 30))
    stored_all = read_bars(spark, bars_path, bar_schema).drop("month")
    # Done: the latest outcome is a success for this target and every width has stored bars.
    complete = stored_all.groupBy(*SERIES).agg(F.count_distinct("bar_interval").alias("_widths")).where(
        F.col("_widths") == len(LONG_TERM_WIDTHS)
    ).select(*SERIES)
    done = latest_outcome(history.where(F.col("storage_format") == storage_format)).where(
        (F.col("status") == "success") & (F.col("target_session_utc") == target)
    ).select(*SERIES).join(complete, list(SERIES), "left_semi")
    decisions = inactive_symbols(stored_all.select("symbol", "timestamp"), _status_checks(spark, data_dir), ts_lit(as_of))
    todo = universe.join(done, list(SERIES), "left_anti").join(
        decisions.where("skip").select("symbol", F.lit(True).alias("inactive")), "symbol", "left"
    ).select(*SERIES, F.coalesce("inactive", F.lit(False)).alias("inactive")).checkpoint(eager=True)
    pending = todo.where("not inactive").select(*SERIES)
    if unanswered is not None:
        pending = pending.join(unanswered, list(SERIES), "left_anti")

    stored = stored_all.join(pending, list(SERIES), "left_semi")
    resume = long_term_resume(stored, pending, cal, start, ts_lit(t.refresh_start)).checkpoint(eager=True)
    tail, errors = _answers(spark, data_dir, resume, end, provider)
    fetched = build_bars(tail, cal, LONG_TERM_WIDTHS, 30, start, end).checkpoint(eager=True)
    recent = stored.join(resume, list(SERIES)).where(F.col("timestamp") >= F.col("resume_from")).drop("resume_from")
    _, first_look = refresh_operator(recent, fetched, fetched, start, end)
    revised = first_look.where("adjustment_revision").select(*SERIES, start.alias("resume_from")).checkpoint(eager=True)
    whole, more_errors = _answers(spark, data_dir, revised, end, provider)
    errors = errors.unionByName(more_errors)
    needed = recent.join(revised, list(SERIES), "left_anti").unionByName(stored.join(revised, list(SERIES), "left_semi"))
    new_bars, outcomes = refresh_operator(
        *(x.join(errors, list(SERIES), "left_anti") for x in (needed, fetched, build_bars(whole, cal, LONG_TERM_WIDTHS, 30, start, end))), start, end
    )
    # Both read the stored table that the write below replaces: materialise first.
    outcomes = outcomes.checkpoint(eager=True)
    replace_ranges(spark, *changed_part(new_bars, outcomes, start), bars_path, (*BAR_PARTITIONS, "month"), OUT_KEY)

    if unanswered is not None:
        errors = errors.unionByName(unanswered.select(*SERIES, "error"))
    next_id = spark.createDataFrame(
        [(history.agg(F.coalesce(F.max("outcome_id"), F.lit(0))).first()[0],)], "_base long"
    )
    rows = todo.join(outcomes.withColumn("_ok", F.lit(True)), list(SERIES), "left").join(errors, list(SERIES), "left").select(
        *SERIES, F.when(F.col("_ok") | F.col("inactive"), "success").otherwise("failed").alias("status"),
        F.when(F.col("_ok").isNull() & ~F.col("inactive"), F.coalesce("error", F.lit("no bars fetched"))).alias("error"),
        "changed_from_utc", F.coalesce("adjustment_revision", F.lit(False)).alias("adjustment_revision"),
        F.coalesce("added_rows", F.lit(0)).cast("long").alias("added_rows"), "inactive",
    )
    appended = attach_row(rows, next_id).select(
        (F.col("_base") + F.monotonically_increasing_id() + 1).cast("long").alias("outcome_id"),
        *SERIES, F.lit(storage_format).alias("storage_format"), F.lit("long_term_bars").alias("stage"),
        "status", target.alias("target_session_utc"), F.lit(attempt).alias("attempt"),
        ts_lit(as_of).alias("updated_at_utc"), "error", "changed_from_utc", "adjustment_revision",
        "added_rows", "inactive",
    )
    appended.write.mode("append").parquet(outcomes_path)

    written = read_bars(spark, bars_path, bar_schema).drop("month").where(
        (F.col("timestamp") >= start) & (F.col("timestamp") < end)
    )
    validation = validation_operator(written, universe, cal)
    publish_report(validation, reports, "validation_summary", report_date)
    all_outcomes = read_or_empty(spark, outcomes_path, OUTCOME_SCHEMA)
    summary = run_summary(all_outcomes, target)
    audit_errors = validation_totals(read_report(spark, reports, "validation_summary", validation.schema)
                                     .where(F.col("report_folder") == report_date).drop("report_folder"))
    summary = attach_row(summary, audit_errors).select(
        "data_type", "successful_symbols", "failed_symbols", "added_rows", "outputs_audited",
        F.col("errors").alias("audit_errors"),
        F.when((F.col("run_status") == "failed") | (F.col("errors") > 0), "failed").otherwise("success").alias("run_status"),
    )
    publish_report(summary, reports, "run_summary", report_date, fmt="json")
    publish_report(run_failures(all_outcomes, target), reports, "run_failures", report_date, fmt="json")
    return read_report(spark, reports, "run_summary", summary.schema, fmt="json").where(F.col("report_folder") == "latest")


def _status_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "asset_status_checks").withColumn("symbol", spelling_provider("symbol"))


def run_retries(spark: SparkSession, data_dir: str, store: str, rounds: int = 3, as_of: datetime = AS_OF) -> DataFrame:
    """Refresh the series that an evening's run left open, in up to ``rounds`` rounds; return the outcomes of each.

    The stored outcomes of earlier runs say which series aren't complete for the
    target session.  Each round refreshes those that the provider answers in it,
    and the next round takes only those that failed.
    """
    target = ts_lit(_target(spark, data_dir, as_of).market_close)
    provider_series = lambda rows: rows.select(spelling_provider("symbol").alias("symbol"), "data_type", *[c for c in rows.columns if c not in SERIES])
    open_series = provider_series(pending_symbols(read_table(spark, data_dir, "run_outcomes"), target).where("pending").select(*SERIES)).checkpoint(eager=True)
    replies = provider_series(read_table(spark, data_dir, "fetch_replies"))
    for number in range(1, rounds + 1):
        if open_series.isEmpty():
            break
        last = replies.where(F.col("round_no") == number).groupBy(*SERIES).agg(F.max_by(F.struct("status", "error"), F.struct("replied_at", "reply_id")).alias("reply"))
        answers = open_series.join(last, list(SERIES), "left")
        unanswered = answers.where(~F.col("reply.status").eqNullSafe("ok")).select(*SERIES, F.coalesce("reply.error", F.lit("no reply")).alias("error"))
        run_daily_refresh(spark, data_dir, store, as_of, attempt=number, series=open_series, unanswered=unanswered.checkpoint(eager=True))
        outcomes = read_or_empty(spark, f"{store}/outcomes", OUTCOME_SCHEMA)
        failed = latest_attempt(outcomes).where(F.col("status") != "success").select(*SERIES)
        open_series = open_series.join(failed, list(SERIES), "left_semi").checkpoint(eager=True)
    return read_or_empty(spark, f"{store}/outcomes", OUTCOME_SCHEMA)


def retry_until_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes of the rounds that complete the series left open for the latest session."""
    return run_retries(spark, data_dir, scratch_dir(spark, "daily-refresh"))

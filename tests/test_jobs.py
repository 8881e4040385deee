"""The writing jobs run end to end over the smallest tables and leave consistent outputs."""

import os
import tempfile

from pyspark.sql import functions as F

from sessionbars.plans import bars, jobs, refresh


def test_filter_and_resample_jobs_write_their_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="jobs-test-")
    counts = {r.data_type: (r.rows_in, r.rows_out) for r in jobs.run_filter_regular_session(spark, data_dir, f"{out}/f").collect()}
    written = spark.read.parquet(f"{out}/f")
    assert sum(v[1] for v in counts.values()) == written.count()
    jobs.run_resample_minute_bars(spark, data_dir, f"{out}/r")
    assert spark.read.parquet(f"{out}/r").count() == bars.resample_minute_bars_job(spark, data_dir).count()


def _bar_key(r):
    return (r.symbol, r.data_type, r.bar_interval, r.timestamp)


def test_daily_refresh_twice_changes_no_bars(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    store = tempfile.mkdtemp(prefix="refresh-test-")
    refresh.run_daily_refresh(spark, data_dir, store)
    first = sorted(spark.read.parquet(f"{store}/bars").drop("month").collect(), key=_bar_key)
    summary = refresh.run_daily_refresh(spark, data_dir, store).collect()
    second = sorted(spark.read.parquet(f"{store}/bars").drop("month").collect(), key=_bar_key)
    assert first == second
    assert {r.data_type for r in summary} == {"raw", "adjusted"}
    expected = refresh.daily_refresh(spark, data_dir)
    assert len(first) == expected.count()


def test_collection_with_a_failing_provider(spark, data_root):
    import pandas as pd

    from sessionbars.operators.maintenance import fetch_from_provider, keep_complete_fetches, request_chunks

    # A made-up provider: two bars per request, and a failure for one chunk of series B.
    def provider(symbol, data_type, start, end):
        if symbol == "B" and start.day == 8:
            raise RuntimeError("made-up provider failure")
        return pd.DataFrame({"timestamp": [start, start + pd.Timedelta(minutes=1)], "close": [1.0, 2.0]})

    marks = spark.createDataFrame(
        [("A", "raw", pd.Timestamp("2025-07-01").to_pydatetime()), ("B", "raw", pd.Timestamp("2025-07-01").to_pydatetime())],
        "symbol string, data_type string, resume_from timestamp",
    )
    requests = request_chunks(marks, F.lit("2025-07-20 00:00:00").cast("timestamp"))
    calls = fetch_from_provider(requests, provider, partitions=4)
    status = {(r.symbol, r.chunk_no): r.status for r in calls.select("symbol", "chunk_no", "status").distinct().collect()}
    assert status[("B", 1)] == "failed" and status[("A", 1)] == "success"
    kept = keep_complete_fetches(calls)
    assert {r.symbol for r in kept.select("symbol").distinct().collect()} == {"A"}
    assert kept.count() == 6

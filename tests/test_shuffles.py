"""How often bars are shuffled and sorted, read from the plans: costs have to grow with the input only."""

from __future__ import annotations

import os
import re
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from sessionbars import streaming
from sessionbars.operators import landing, maintenance, propagation, versions
from sessionbars.operators.calendar import trading_sessions
from sessionbars.plans import inputs, store

BARS = ("request_id long, row_no int, symbol string, data_type string, timestamp timestamp, open double, high double, low double, "
        "close double, volume double, trade_count double, vwap double, received_at timestamp")


def arrivals(spark):
    """40 bars made up for the test, every fourth of them received again a day later with another price."""
    rows = [(again, i, "AB"[i % 2], "raw", datetime(2025, 1, 6, 15, i), *[10.0 + again] * 7, datetime(2025, 1, 8 + again))
            for i in range(40) for again in (0, 1) if not again or i % 4 == 0]
    return spark.createDataFrame(rows, BARS)


def plan_of(frame) -> list[str]:
    return frame._jdf.queryExecution().executedPlan().toString().splitlines()


def shuffles(frame) -> int:
    return sum("Exchange hashpartitioning" in line for line in plan_of(frame))


def sorting_tasks(frame) -> set[int]:
    """Into how many tasks the plan deals the bars that it sorts."""
    return {int(n) for line in plan_of(frame) for n in re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", line)}


def sorts_before_shuffle(frame) -> bool:
    lines = plan_of(frame)
    first = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    return any("Sort" in line for line in lines[first:])


def stream_writes(spark, data_root, monkeypatch, run) -> dict:
    """For each table that a stream writes first: shuffles of its rows, and of those that tell the touched partitions."""
    seen, write = {}, streaming.overwrite_partitions

    def record(session, rows, touched, path, partitions, layout=(), *rest):
        seen[os.path.basename(path)] = (shuffles(rows) + (layout is not None), 0 if touched is None else shuffles(touched))
        write(session, rows, touched, path, partitions, layout, *rest)

    monkeypatch.setattr(streaming, "overwrite_partitions", record)
    base = tempfile.mkdtemp(prefix="stream-test-")
    arrivals(spark).write.parquet(f"{base}/in")
    cal = trading_sessions(spark.read.parquet(os.path.join(data_root, "sf0.001", "calendar_exceptions.parquet")))
    args = [cal] if run is not streaming.stream_landing_dedup else []
    seen["rows"] = run(spark, f"{base}/in", f"{base}/out", spark.read.parquet(f"{base}/in").schema, *args).collect()
    return seen


def test_coverage_stream_works_out_its_results_once(spark, data_root, monkeypatch):
    seen = stream_writes(spark, data_root, monkeypatch, streaming.stream_coverage_monitor)
    assert seen["coverage"][1] == 0 and sorted((r.symbol, r.observed) for r in seen["rows"]) == [("A", 20), ("B", 20)]


def test_hourly_stream_works_out_its_results_once(spark, data_root, monkeypatch):
    seen = stream_writes(spark, data_root, monkeypatch, streaming.stream_hourly_bars)
    assert seen["hourly"][1] == 0 and sum(r.source_minutes for r in seen["rows"]) == 40


def test_stored_bars_are_not_shuffled_to_cut_them_at_a_start(spark):
    starts = spark.createDataFrame([("A", "raw", datetime(2025, 1, 6, 15, 20))], "symbol string, data_type string, range_start timestamp")
    rest = propagation.since(arrivals(spark), starts.checkpoint())
    assert shuffles(rest) == 0 and rest.select("timestamp").distinct().count() == 10


def test_refresh_merges_all_its_sources_at_once(spark):
    bars = landing.latest_copies(arrivals(spark)).checkpoint()
    outcomes = spark.createDataFrame([("A", "raw", True)], "symbol string, data_type string, adjustment_revision boolean").checkpoint()
    merged = maintenance.apply_refresh(bars, bars.withColumn("close", F.lit(1.0)), bars.withColumn("close", F.lit(2.0)), outcomes)
    assert shuffles(merged) == 1 and sorted(r.close for r in merged.collect()) == [1.0] * 20 + [2.0] * 20


def test_version_history_shuffles_once_and_sorts_after_it(spark):
    history = versions.version_history(arrivals(spark))
    assert shuffles(history) == 1 and not sorts_before_shuffle(history)
    assert history.count() == 50 and history.where("known_until is null").count() == 40


def test_landing_stream_shuffles_a_batch_once(spark, data_root, monkeypatch):
    seen = stream_writes(spark, data_root, monkeypatch, streaming.stream_landing_dedup)
    assert seen["bars"] == (1, 0) and sorted(r.close for r in seen["rows"]) == [10.0] * 30 + [11.0] * 10


def test_pairs_at_a_cut_are_sorted_after_the_shuffle_only(spark):
    pairs = maintenance.pair_at_cut(arrivals(spark), F.lit("2025-01-09").cast("timestamp"))
    assert not sorts_before_shuffle(pairs)
    assert pairs.where("in_stored and s_close = 10").count() == 40 and pairs.where("in_new and n_close = 11").count() == 10


def test_collected_bars_are_sorted_after_the_shuffle_only(spark, data_root):
    assert not sorts_before_shuffle(store.collect_minute_bars(spark, os.path.join(data_root, "sf0.001")))


def test_latest_copies_are_sorted_after_the_shuffle_only(spark):
    latest = landing.latest_copies(arrivals(spark))
    assert not sorts_before_shuffle(latest) and latest.count() == 40 and latest.where("close = 11").count() == 10


def test_latest_copies_by_day_take_one_shuffle(spark):
    latest = landing.latest_by_day(arrivals(spark), "America/New_York")
    assert shuffles(latest) == 1 and not sorts_before_shuffle(latest) and latest.where("close = 11").count() == 10


def test_streamed_bars_are_folded_in_more_tasks_the_more_there_are(spark, monkeypatch):
    monkeypatch.setattr(landing, "BARS_PER_TASK", 1)
    rows = arrivals(spark).withColumn("month", F.trunc("timestamp", "month"))
    folded = streaming._keep_last(rows.where("symbol = 'A'"), rows)
    assert sorting_tasks(folded) == {rows.count() + rows.where("symbol = 'A'").count()} and folded.count() == 40


def test_bars_are_dealt_without_gathering_them_in_memory_while_tasks_stay_small(spark, monkeypatch):
    monkeypatch.setattr(landing, "BARS_PER_TASK", 1)
    assert [landing.sorting_tasks(spark.range(n)) for n in (199, 201, 600, 601)] == [199, 200, 200, 601]


def test_landing_stream_gives_the_same_bars_from_many_tasks(spark, data_root, monkeypatch):
    monkeypatch.setattr(landing, "BARS_PER_TASK", 1)
    dealt, write = [], streaming.overwrite_partitions
    monkeypatch.setattr(streaming, "overwrite_partitions", lambda s, rows, *rest: (dealt.append(sorting_tasks(rows)), write(s, rows, *rest)))
    seen = stream_writes(spark, data_root, monkeypatch, streaming.stream_landing_dedup)
    assert dealt == [{50}] and sorted(r.close for r in seen["rows"]) == [10.0] * 30 + [11.0] * 10


def over_few_bars(spark, monkeypatch, query):
    """``query`` over the 50 arrivals as a stored table, when a task shall sort one bar."""
    monkeypatch.setattr(landing, "BARS_PER_TASK", 1)
    base = tempfile.mkdtemp(prefix="tasks-test-")
    arrivals(spark).write.parquet(f"{base}/minute_bars.parquet")
    return query(spark, base)


def test_collected_bars_are_sorted_in_more_tasks_the_more_there_are(spark, monkeypatch):
    bars = over_few_bars(spark, monkeypatch, store.collect_minute_bars)
    assert sorting_tasks(bars) == {50} and bars.count() == 40


def test_last_arrivals_are_sorted_in_more_tasks_the_more_there_are(spark, monkeypatch):
    bars = over_few_bars(spark, monkeypatch, store.dedup_keep_last)
    assert sorting_tasks(bars) == {50} and bars.count() == 40


def test_bars_by_day_are_sorted_in_more_tasks_the_more_there_are(spark, monkeypatch):
    days = over_few_bars(spark, monkeypatch, inputs.latest_days)
    assert sorting_tasks(days) == {50} and days.count() == 40

"""Stored tables after runs that shrink, fail or revise.  All bars are made up for the tests."""

import os
import tempfile
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sessionbars.operators.calendar import trading_sessions
from sessionbars.operators.maintenance import added_keys, impact_of, incremental_filter, outcomes_of, pair_at_cut, revisions_of, side, upsert_paired
from sessionbars.operators.refresh import refresh_multi_interval
from sessionbars.plans import jobs, store
from sessionbars.sources.sinks import overwrite_partitions, publish_report, read_report, write_bars

CUT = datetime(2025, 2, 10)
BAR = "symbol string, data_type string, timestamp timestamp, open double, high double, low double, close double, volume double, trade_count double, vwap double"


def wide(spark, rows):
    """Hourly bars from (symbol, time, close)."""
    return spark.createDataFrame(
        [(s, "raw", "1hour", datetime.fromisoformat(t), c, c, c, c, 1.0, 1.0, c, 60) for s, t, c in rows],
        BAR.replace("timestamp timestamp", "bar_interval string, timestamp timestamp") + ", source_minutes long",
    )


def test_rewritten_series_loses_months_it_no_longer_has(spark):
    path = tempfile.mkdtemp(prefix="rewrite-test-") + "/bars"
    write_bars(spark, wide(spark, [("A", "2025-01-06 15:00", 1.0), ("A", "2025-02-03 15:00", 1.0), ("B", "2025-02-03 15:00", 2.0)]), path)
    write_bars(spark, wide(spark, [("A", "2025-02-03 15:00", 3.0)]), path)
    assert sorted((r.symbol, r.close, r.month.month) for r in spark.read.parquet(path).collect()) == [("A", 3.0, 2), ("B", 2.0, 2)]


def test_empty_report_replaces_a_full_one(spark):
    root = tempfile.mkdtemp(prefix="report-test-")
    failures = spark.createDataFrame([("A", "failed")], "symbol string, status string")
    for fmt in ("parquet", "json"):
        publish_report(failures, root, f"failures_{fmt}", "2025-07-31", fmt)
        assert read_report(spark, root, f"failures_{fmt}", failures.schema, fmt).count() == 2
        publish_report(failures.limit(0), root, f"failures_{fmt}", "2025-07-31", fmt)
        assert read_report(spark, root, f"failures_{fmt}", failures.schema, fmt).count() == 0


def test_touched_partition_without_rows_is_emptied(spark):
    path = tempfile.mkdtemp(prefix="partition-test-") + "/t"
    rows = spark.createDataFrame([("a b/c", 1), (None, 2), ("d", 3)], "k string, v int")
    overwrite_partitions(spark, rows, rows, path, ["k"])
    overwrite_partitions(spark, rows.limit(0), rows.filter("v < 3"), path, ["k"])
    assert [tuple(r) for r in spark.read.parquet(path).select("k", "v").collect()] == [("d", 3)]


@pytest.fixture(scope="module")
def landing(spark):
    """One adjusted series: an unchanged bar, one revised after the cut, and a new one."""
    copies = [("2025-02-03 14:30", "2025-02-04", 10.0), ("2025-02-03 14:31", "2025-02-04", 10.0), ("2025-02-03 14:31", "2025-02-11", 5.0), ("2025-02-04 14:30", "2025-02-11", 6.0)]
    rows = [("A", "adjusted", datetime.fromisoformat(t), c, c, c, c, 1.0, 1.0, c, datetime.fromisoformat(at), k, 0) for k, (t, at, c) in enumerate(copies)]
    return spark.createDataFrame(rows, BAR + ", received_at timestamp, request_id long, row_no int")


def test_copies_on_both_sides_of_the_cut(spark, landing):
    cut = F.lit(CUT)
    paired = pair_at_cut(landing, cut)
    revised, new = datetime(2025, 2, 3, 14, 31), datetime(2025, 2, 4, 14, 30)
    assert revisions_of(paired).first()[2:] == (1, revised, revised)
    assert impact_of(paired).first()[2:] == (1, revised, revised, 0.5)
    assert outcomes_of(paired).first()[2:] == ("success", True, 1, datetime(2025, 2, 3, 14, 30))
    assert sorted(r.close for r in upsert_paired(paired).collect()) == [5.0, 6.0, 10.0]
    assert added_keys(landing, cut).first()[2:] == (1, new)
    assert sorted(r.close for r in store.append_operator(side(paired, "s_"), side(paired, "n_")).collect()) == [6.0, 10.0, 10.0]


def test_revision_reaches_output_before_the_last_session(spark, data_root, landing):
    sessions = trading_sessions(spark.read.parquet(os.path.join(data_root, "sf0.001", "calendar_exceptions.parquet")))
    more = landing.filter("request_id = 0").withColumn("timestamp", F.lit(datetime(2025, 2, 5, 14, 30)))
    paired = pair_at_cut(landing.unionByName(more), F.lit(CUT))
    close = lambda out: {r.timestamp.isoformat()[5:16]: r.close for r in out.collect()}
    out, _ = incremental_filter(paired, sessions)
    assert close(out) == {"02-03T14:30": 10.0, "02-03T14:31": 10.0, "02-05T14:30": 10.0}
    changed = revisions_of(paired).select("symbol", "data_type", F.col("changed_from_all").alias("changed_from_utc"))
    out, counts = incremental_filter(paired, sessions, changed)
    assert close(out) == {"02-03T14:30": 10.0, "02-03T14:31": 5.0, "02-04T14:30": 6.0, "02-05T14:30": 10.0}
    assert tuple(counts.first()) == (4, 4, 4)


def test_long_term_refresh_keeps_stored_keys(spark):
    stored = wide(spark, [("A", "2025-02-03 15:00", 1.0), ("A", "2025-02-04 15:00", 1.0)]).withColumn("data_type", F.lit("adjusted"))
    newer = wide(spark, [("A", "2025-02-04 15:00", 2.0), ("A", "2025-02-05 15:00", 2.0)]).withColumn("data_type", F.lit("adjusted"))
    bars, outcomes = refresh_multi_interval(stored, newer, newer, F.lit(datetime(2025, 1, 1)), F.lit(datetime(2026, 1, 1)))
    assert sorted(r.close for r in bars.collect()) == [1.0, 2.0, 2.0]
    assert (outcomes.first().adjustment_revision, outcomes.first().added_rows) == (True, 1)


def test_collection_into_an_empty_store_keeps_every_bar(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="collect-all-test-")
    outcomes = jobs.run_minute_collection(spark, data_dir, folder, as_of=store.AS_OF)
    expected = store.collect_minute_bars(spark, data_dir)
    found = spark.read.parquet(f"{folder}/bars").select(*expected.columns)
    assert expected.exceptAll(found).count() == 0 and found.count() == expected.count()
    assert outcomes.count() == expected.select("symbol", "data_type").distinct().count()


def test_failed_request_leaves_the_series_alone(spark, data_root):
    def provider(symbol, data_type, start, end):
        if data_type == "adjusted":
            raise RuntimeError("made-up provider failure")
        return pd.DataFrame({"timestamp": [start], "close": [1.0], "volume": [1.0]})

    folder = tempfile.mkdtemp(prefix="collect-fail-test-")
    outcomes = jobs.run_minute_collection(spark, os.path.join(data_root, "sf0.001"), folder, provider=provider).collect()
    assert {(r.data_type, r.status) for r in outcomes} == {("raw", "success"), ("adjusted", "failed")}
    assert {r.data_type for r in spark.read.parquet(f"{folder}/bars").select("data_type").distinct().collect()} == {"raw"}

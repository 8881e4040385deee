"""Stored tables that are updated in part, on small made-up bars."""

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from sessionbars.operators.calendar import trading_sessions
from sessionbars.operators.members import index_levels, member_bars, membership_runs, run_coverage
from sessionbars.operators.state import failure_episodes
from sessionbars.plans import jobs, propagation, refresh
from sessionbars.plans.inputs import sessions
from sessionbars.sources.csv_files import read_line_files
from sessionbars.sources.sinks import replace_ranges

BARS = "symbol string, data_type string, timestamp timestamp, open double, high double, low double, close double, volume double, trade_count double, vwap double"


def bar(symbol, day, hhmm, close=10.0, volume=5.0):
    hour, minute = map(int, hhmm.split(":"))
    return (symbol, "raw", datetime(2025, *day, hour, minute), close, close, close, close, volume, 1.0, close)


def test_replaced_ranges_leave_other_files_alone(spark):
    path = tempfile.mkdtemp(prefix="ranges-") + "/bars"
    none = spark.createDataFrame([], "symbol string, data_type string, range_start timestamp, range_end timestamp")
    replace_ranges(spark, spark.createDataFrame([bar("A", (5, 2), "14:00"), bar("A", (6, 3), "14:00"), bar("A", (6, 4), "14:00"), bar("B", (6, 3), "14:00")], BARS), none, path)
    before = {f: os.path.getmtime(os.path.join(path, "data_type=raw", f)) for f in os.listdir(f"{path}/data_type=raw")}
    cut = spark.createDataFrame([("A", "raw", datetime(2025, 6, 4), None)], none.schema)
    replace_ranges(spark, spark.createDataFrame([bar("A", (6, 5), "14:00", 11.0)], BARS), cut, path)
    rows = {(r.symbol, r.timestamp.month, r.timestamp.day, r.close) for r in spark.read.parquet(path).collect()}
    assert rows == {("A", 5, 2, 10.0), ("A", 6, 3, 10.0), ("A", 6, 5, 11.0), ("B", 6, 3, 10.0)}
    assert os.path.getmtime(f"{path}/data_type=raw/month=2025-05-01") == before["month=2025-05-01"]


def test_refetched_minutes_reach_the_five_minute_bars(spark, data_root):
    cal = sessions(spark, os.path.join(data_root, "sf0.001"))
    store = tempfile.mkdtemp(prefix="propagation-")
    stored = [bar("A", (6, 3), "14:00"), bar("A", (6, 3), "14:07"), bar("A", (6, 4), "14:00"), bar("A", (6, 5), "14:00"), bar("B", (6, 3), "14:00")]
    again = [
        bar("A", (6, 4), "14:00", 12.0),  # changed
        bar("A", (6, 3), "14:07", volume=0.0),  # cancelled: its five-minute bar goes
        bar("A", (6, 3), "14:20"), bar("A", (6, 3), "20:00"),  # added, and one at the close, outside the session
        bar("C", (6, 3), "14:00"),  # a new series
    ]
    propagation.build_store(spark, spark.createDataFrame(stored, BARS), cal, store)
    changes = propagation.propagate_refetch(spark, spark.createDataFrame(again, BARS), cal, store).collect()
    found = {(r.symbol, r.timestamp.day, r.timestamp.strftime("%H:%M"), r.change, r.close) for r in changes}
    assert found == {("A", 4, "14:00", "changed", 12.0), ("A", 3, "14:05", "removed", None), ("A", 3, "14:20", "added", 10.0), ("C", 3, "14:00", "added", 10.0)}
    assert propagation.propagate_refetch(spark, spark.createDataFrame(again, BARS), cal, store).count() == 0
    assert propagation.propagate_refetch(spark, spark.createDataFrame([], BARS), cal, store).count() == 0
    assert spark.read.parquet(f"{store}/minutes").count() == 8 and spark.read.parquet(f"{store}/five_minutes").count() == 6
    assert spark.read.parquet(f"{store}/counts").where("stage = 'minutes'").agg(F.max("total_rows")).first()[0] == 8


def test_membership_is_worked_out_backwards(spark):
    d = date
    members = spark.createDataFrame([("IN",), ("BACK",), ("BRK.B",), ("LATE",), ("SAME",)], "symbol string")
    changes = [
        (d(2020, 5, 1), "BACK", None), (d(2018, 5, 1), None, "BACK"),  # left and came back
        (d(2019, 3, 1), "LATE", "GONE"),
        (d(2021, 1, 4), "SAME", "SAME"),  # only the removal counts
        (d(2016, 1, 4), "TWICE", None), (d(2017, 1, 4), None, "TWICE"), (d(2018, 1, 4), None, " twice "),  # an unbroken run
        (d(2017, 1, 4), None, "X1"), (None, "IN", None),
    ]
    runs = membership_runs(members, spark.createDataFrame(changes, "change_date date, added_ticker string, removed_ticker string"), F.lit(d(2015, 8, 1)), F.lit(d(2025, 7, 31)))
    first, last = d(2015, 8, 1), d(2025, 7, 31)
    assert {tuple(r) for r in runs.collect()} == {
        ("IN", first, last), ("BRK/B", first, last), ("BACK", first, d(2018, 4, 30)), ("BACK", d(2020, 5, 1), last),
        ("LATE", d(2019, 3, 1), last), ("GONE", first, d(2019, 2, 28)), ("SAME", first, last), ("TWICE", d(2016, 1, 4), d(2018, 1, 3)),
    }
    bars = spark.createDataFrame([("BACK", d(2018, 4, 30)), ("BACK", d(2019, 1, 2)), ("BRK.B", d(2019, 1, 2)), ("LATE", d(2019, 2, 28))], "symbol string, session_date date")
    covered = {(r.symbol, r.member_from): (r.bar_sessions, r.last_bar_date) for r in run_coverage(runs, member_bars(bars, runs)).collect()}
    assert {k: v for k, v in covered.items() if v[0]} == {("BACK", first): (1, d(2018, 4, 30)), ("BRK/B", first): (1, d(2019, 1, 2))}
    assert len(covered) == 8


def test_failure_episodes_follow_report_dates(spark):
    schema = "report_folder string, report_name string, detailed boolean, symbol string, data_type string, bar_interval string, status string"
    row = lambda day, status, symbol="A", name="validation_summary", detailed=False: (day, name, detailed, symbol, "raw", "1day", status)
    rows = [
        row("2025-07-01", "gaps"), row("2025-07-01", "ok"), row("2025-07-08", "error"), row("2025-07-08", "error"),  # no reports in between
        row("2025-07-09", "ok"), row("2025-07-10", "gaps"), row("latest", "gaps"), row("2025-07-11", "gaps", name="other"), row("2025-07-11", "gaps", detailed=True),
        row("2025-07-02", "ok", "B"),
    ]
    found = [tuple(r)[3:] for r in failure_episodes(spark.createDataFrame(rows, schema)).orderBy("first_failed").collect()]
    assert found == [(date(2025, 7, 1), date(2025, 7, 8), 2, date(2025, 7, 9)), (date(2025, 7, 10), date(2025, 7, 10), 1, None)]


def test_csv_export_shares_and_replaces_files(spark):
    out = tempfile.mkdtemp(prefix="csv-test-")
    bars = spark.createDataFrame([bar("A.B", (6, 3), "14:00"), bar("A/B", (6, 3), "14:00", 0.1 + 0.2), bar("A/B", (6, 2), "14:00", None), bar("C", (6, 2), "14:00")], BARS)
    bars = bars.withColumn("bar_interval", F.lit("1hour")).withColumn("source_minutes", F.lit(30).cast("long"))
    assert {(r.file_path, r.row_count) for r in jobs.run_csv_export(spark, bars, out).collect()} == {("raw/csv/A-B_1hour_sip_historical.csv", 3), ("raw/csv/C_1hour_sip_historical.csv", 1)}
    with open(f"{out}/raw/csv/A-B_1hour_sip_historical.csv") as file:
        lines = file.read().splitlines()
    assert lines[0] == "symbol,timestamp,open,high,low,close,volume,trade_count,vwap,source_minutes"
    assert lines[1].startswith("A/B,2025-06-02 14:00:00") and "+00:00,,,,,5.0,1.0,,30" in lines[1]
    assert [line.split(",")[0] for line in lines[1:]] == ["A/B", "A.B", "A/B"]
    jobs.run_csv_export(spark, bars.where("symbol = 'A.B'"), out)
    with open(f"{out}/raw/csv/A-B_1hour_sip_historical.csv") as file:
        assert len(file.read().splitlines()) == 2
    assert os.path.exists(f"{out}/raw/csv/C_1hour_sip_historical.csv")
    assert jobs.run_csv_export(spark, bars.limit(0), tempfile.mkdtemp(prefix="csv-test-")).count() == 0


def test_versions_are_the_last_values_at_any_instant(spark):
    at = lambda hour: datetime(2025, 6, 4, hour)
    rows = [(hour, n, close) for hour, n, close in [(1, 1, 10.0), (2, 2, 10.0), (3, 3, 11.0), (3, 4, None), (5, 5, None), (6, 6, 10.0), (7, 7, 12.0), (7, 7, 12.0)]]
    arrivals = spark.createDataFrame([(*bar("A", (6, 3), "14:00", close), at(hour), n) for hour, n, close in rows], BARS + ", received_at timestamp, arrival int")
    expected = [(at(1), at(3), 10.0), (at(3), at(6), None), (at(6), at(7), 10.0), (at(7), None, 12.0)]
    store = tempfile.mkdtemp(prefix="versions-")
    for first_hour, last_hour in ((1, 3), (4, 7), (7, 7)):  # in parts, and the last part twice
        history = propagation.add_to_history(spark, arrivals.where(F.hour("received_at").between(first_hour, last_hour)), store)
    assert sorted(((r.known_from, r.known_until, r.close) for r in history.collect()), key=lambda r: r[0]) == expected


def test_index_levels(spark):
    runs = spark.createDataFrame([("A", date(2025, 1, 1), date(2025, 1, 3)), ("B", date(2025, 1, 1), date(2025, 1, 9)), ("C", date(2025, 1, 4), date(2025, 1, 9))], "symbol string, member_from date, member_to date")
    closes = {"A": [10, 20, 10, 5], "B": [10, 11, 0, 11], "C": [1, 2, 2, 3], "D": [1, 9, 9, 9]}
    bars = spark.createDataFrame([(s, date(2025, 1, 2 + k), float(c)) for s, row in closes.items() for k, c in enumerate(row)], "symbol string, session_date date, close double")
    found = [tuple(r)[1:] for r in index_levels(bars, runs, F.lit(date(2025, 1, 9))).orderBy("session_date").collect()]
    assert [r[0] for r in found] == [2, 1, 1]
    # A doubles and B gains a tenth; then only C has a return, of nothing, as B closes at 0; then C gains a half.
    assert found[0][1:] == pytest.approx((0.55, 0.55, 1.55, 1.55))
    assert found[1][1:] == pytest.approx((0.0, 0.0, 1.55, 1.55)) and found[2][1:] == pytest.approx((0.5, 0.5, 2.325, 2.325))


@pytest.fixture
def calendar(data_root):
    return os.path.join(data_root, "sf0.001", "calendar_exceptions.parquet")


def feed(spark, folder, table, rows, calendar, checks=()):
    """Tables of one made-up data folder."""
    frame = spark.createDataFrame([(k, 0, *row, row[2]) for k, row in enumerate(rows)], f"request_id long, row_no int, {BARS}, received_at timestamp")
    frame.write.parquet(f"{folder}/{table}.parquet")
    spark.read.parquet(calendar).write.parquet(f"{folder}/calendar_exceptions.parquet")
    spark.createDataFrame(list(checks), "check_id long, symbol string, checked_at_utc timestamp, status string, last_bar_utc timestamp").write.parquet(f"{folder}/asset_status_checks.parquet")
    return folder


def test_collection_leaves_skipped_and_failed_series_alone(spark, calendar):
    import pandas as pd

    old = lambda s: (s, "raw", datetime(2022, 6, 15, 14), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)
    rows = [old("OK"), old("FAIL"), old("IDLE"), bar("OK", (6, 5), "14:00"), bar("FAIL", (6, 5), "14:00"), bar("IDLE", (5, 1), "14:00")]
    folder = feed(spark, tempfile.mkdtemp(prefix="collect-"), "minute_bars", rows, calendar, [(1, "IDLE", datetime(2025, 7, 1), "inactive", None)])
    store = tempfile.mkdtemp(prefix="collect-store-")
    jobs.run_minute_collection(spark, folder, store, datetime(2025, 6, 10))
    assert spark.read.parquet(f"{store}/bars").count() == 6

    def provider(symbol, data_type, start, end):  # made up: FAIL has no answer
        if symbol != "OK":
            raise RuntimeError("no answer")
        return pd.DataFrame({"timestamp": [end], "close": [2.0]})

    outcomes = {r.symbol: (r.status, r.inactive) for r in jobs.run_minute_collection(spark, folder, store, datetime(2025, 7, 24), provider).collect()}
    assert outcomes == {"OK": ("success", False), "FAIL": ("failed", False), "IDLE": ("success", True)}
    kept = {(r.symbol, r.timestamp.year) for r in spark.read.parquet(f"{store}/bars").collect()}
    assert kept == {("OK", 2025), ("FAIL", 2022), ("FAIL", 2025), ("IDLE", 2022), ("IDLE", 2025)}


def test_a_new_day_rewrites_one_month_of_long_term_bars(spark, calendar):
    rows = [bar(s, day, hhmm) for s in ("A", "B") for day in ((5, 6), (6, 10), (7, 29), (7, 30)) for hhmm in ("14:00", "18:00")] + [bar("IDLE", (5, 6), "14:00")]
    checks = [(1, "IDLE", datetime(2025, 7, 1), "inactive", None)]
    store = tempfile.mkdtemp(prefix="daily-store-")
    files = lambda: {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{store}/bars") for f in names if f.endswith(".parquet")}
    refresh.run_daily_refresh(spark, feed(spark, tempfile.mkdtemp(prefix="daily-"), "halfhour_bars", rows, calendar, checks), store, datetime(2025, 7, 31))
    before = files()
    folder = feed(spark, tempfile.mkdtemp(prefix="daily-"), "halfhour_bars", [*rows, bar("A", (7, 31), "14:00")], calendar, checks)
    refresh.run_daily_refresh(spark, folder, store, datetime(2025, 8, 1))
    after = files()
    assert {f for f in before if "month=2025-07" not in f} == {f for f in after if before.get(f) == after[f] and "month=2025-07" not in f} == {f for f in after if "month=2025-07" not in f}
    last = {r.symbol: (r.status, r.inactive, r.added_rows) for r in spark.read.parquet(f"{store}/outcomes").where("target_session_utc = '2025-07-31 20:00:00'").collect()}
    assert last == {"A": ("success", False, 3), "B": ("success", False, 0), "IDLE": ("success", True, 0)}
    assert spark.read.parquet(f"{store}/bars").where("symbol = 'A' and bar_interval = '1day'").count() == 5


def test_lines_are_numbered_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    with open(f"{folder}/long.csv", "w") as fh:
        fh.writelines(f"line {n}\n" for n in range(1, 20001))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = read_line_files(spark, folder)
        assert lines.where("line = concat('line ', line_no)").count() == lines.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

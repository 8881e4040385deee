"""Operator semantics on small hand-built rows.

All bars below are made up for the tests.  Times are UTC; 2025-02-03 is an
ordinary winter session (14:30-21:00 UTC).
"""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from sessionbars.functions.columns import invalid_reasons
from sessionbars.operators.calendar import (
    last_completed_session,
    refresh_start,
    regular_bars,
    trading_sessions,
)
from sessionbars.operators.landing import latest_copies
from sessionbars.operators.maintenance import outcomes_of, pair_stored_new, request_chunks, revisions_of, upsert_bars
from sessionbars.operators.profile import adjustment_factor_changes, approx_unique_bars
from sessionbars.operators.resample import resample_ohlcv, resample_tagged
from sessionbars.operators.state import replace_report_rows, report_retention

BAR = "symbol string, data_type string, timestamp timestamp, open double, high double, low double, close double, volume double, trade_count double, vwap double"
EXC = "calendar string, tz string, exception_date date, kind string, early_close_local string, description string"


def ts(text):
    return datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def sessions(spark):
    rows = [
        ("XNYS", "America/New_York", date(2025, 1, 1), "closed", None, "New year"),
        ("XNYS", "America/New_York", date(2025, 7, 3), "early_close", "13:00", "Eve"),
        ("XNYS", "America/New_York", date(2025, 7, 4), "closed", None, "Holiday"),
        ("XNYS", "America/New_York", date(2025, 7, 4), "closed", None, "Holiday"),  # repeated row
    ]
    return trading_sessions(spark.createDataFrame(rows, EXC)).cache()


def bars(spark, rows, symbol="AAP", data_type="raw"):
    full = []
    for r in rows:
        t, o, h, lo, c, v = r[:6]
        tc = r[6] if len(r) > 6 else 1.0
        vw = r[7] if len(r) > 7 else c
        full.append((symbol, data_type, ts(t), o, h, lo, c, v, tc, vw))
    return spark.createDataFrame(full, BAR)


def close_only(spark, times, symbol="AAP", volume=100.0):
    return bars(spark, [(t, 10.0, 10.0, 10.0, 10.0, volume) for t in times], symbol)


def test_calendar_facts(sessions):
    got = {r.session_date: (r.market_open, r.market_close) for r in sessions.collect()}
    assert got[date(2025, 2, 3)] == (ts("2025-02-03 14:30"), ts("2025-02-03 21:00"))
    assert got[date(2025, 3, 7)][0] == ts("2025-03-07 14:30")
    assert got[date(2025, 3, 10)][0] == ts("2025-03-10 13:30")
    assert got[date(2025, 7, 2)][1] == ts("2025-07-02 20:00")
    assert got[date(2025, 7, 3)][1] == ts("2025-07-03 17:00")
    assert date(2025, 7, 4) not in got and date(2025, 1, 1) not in got and date(2025, 2, 1) not in got


def test_session_filter_edges(spark, sessions):
    times = ["2025-02-03 14:25", "2025-02-03 14:30", "2025-02-03 20:55", "2025-02-03 21:00",
             "2025-07-04 15:00", "2025-07-03 16:55", "2025-07-03 17:00", "2025-07-03 18:00"]
    kept = regular_bars(close_only(spark, times), sessions).select("timestamp").collect()
    assert sorted(r.timestamp for r in kept) == [ts("2025-02-03 14:30"), ts("2025-02-03 20:55"), ts("2025-07-03 16:55")]


def test_session_filter_needs_volume(spark, sessions):
    rows = bars(spark, [("2025-02-03 14:30", 1.0, 1.0, 1.0, 1.0, 0.0), ("2025-02-03 14:31", 1.0, 1.0, 1.0, 1.0, 100.0),
                        ("2025-02-03 14:32", 1.0, 1.0, 1.0, 1.0, None)])
    assert [r.timestamp for r in regular_bars(rows, sessions).collect()] == [ts("2025-02-03 14:31")]


FIVE = [
    ("2025-02-03 14:30", 10.0, 11.0, 9.0, 10.5, 100.0, 1.0, 10.0),
    ("2025-02-03 14:31", 11.0, 13.0, 10.0, 12.0, 200.0, 2.0, 11.0),
    ("2025-02-03 14:32", 12.0, 13.0, 11.0, 12.5, 300.0, 3.0, 12.0),
    ("2025-02-03 14:33", 13.0, 15.0, 12.0, 14.0, 400.0, 4.0, 13.0),
    ("2025-02-03 14:34", 14.0, 15.0, 13.0, 14.5, 500.0, 5.0, 14.0),
]


def test_five_bar_frame_to_five_minutes(spark, sessions):
    rows = bars(spark, FIVE).orderBy(F.rand(7))
    out = resample_ohlcv(rows, sessions, ["5min"]).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.open, r.high, r.low, r.close, r.volume, r.trade_count) == (10.0, 15.0, 9.0, 14.5, 1500.0, 15.0)
    assert r.vwap == pytest.approx(12.6666666667)
    assert r.source_minutes == 5 and r.timestamp == ts("2025-02-03 14:30")


def test_missing_minute_lowers_source_minutes(spark, sessions):
    rows = bars(spark, [FIVE[0], FIVE[1], FIVE[3], FIVE[4]])
    r = resample_ohlcv(rows, sessions, ["5min"]).first()
    assert (r.volume, r.source_minutes) == (1200.0, 4)


def test_null_values_in_bucket(spark, sessions):
    rows = bars(spark, [
        ("2025-02-03 14:30", None, 11.0, 9.0, 10.5, None, None, None),
        ("2025-02-03 14:31", 11.0, 13.0, 10.0, None, 200.0, None, 11.0),
        ("2025-02-03 14:35", 1.0, 1.0, 1.0, None, 50.0, None, None),
    ])
    out = {r.timestamp: r for r in resample_ohlcv(rows, sessions, ["5min"]).collect()}
    r = out[ts("2025-02-03 14:30")]
    assert r.open == 11.0 and r.close == 10.5 and r.volume == 200.0 and r.trade_count == 0.0
    assert r.vwap == 11.0 and r.source_minutes == 1
    assert ts("2025-02-03 14:35") not in out  # no close: dropped


def test_full_session_widths(spark, sessions):
    times = [f"2025-02-03 {14 + (30 + i) // 60:02d}:{(30 + i) % 60:02d}" for i in range(390)]
    rows = close_only(spark, times)
    tagged = regular_bars(rows, sessions, keep_bounds=True)
    out = resample_tagged(tagged, ["5min", "15min", "1hour", "4hour", "1day"], 1)
    by = {}
    for r in out.collect():
        by.setdefault(r.bar_interval, []).append((r.timestamp, r.source_minutes))
    assert len(by["5min"]) == 78 and len(by["15min"]) == 26
    assert [m for _, m in sorted(by["1hour"])] == [60] * 6 + [30]
    assert [m for _, m in sorted(by["4hour"])] == [240, 150]
    assert by["1day"] == [(ts("2025-02-03 14:30"), 390)]


def test_pre_open_bar_falls_before_open(spark, sessions):
    out = resample_ohlcv(close_only(spark, ["2025-02-03 14:20", "2025-02-03 14:31"]), sessions, ["15min"]).collect()
    assert sorted(r.timestamp for r in out) == [ts("2025-02-03 14:15"), ts("2025-02-03 14:30")]


def test_four_hour_on_early_close_and_dst(spark, sessions):
    times = ["2025-07-03 13:30", "2025-07-03 16:59", "2025-03-10 13:30", "2025-03-10 17:30"]
    tagged = regular_bars(close_only(spark, times), sessions, keep_bounds=True)
    out = sorted((r.timestamp, r.source_minutes) for r in resample_tagged(tagged, ["4hour"], 1).collect())
    assert out == [(ts("2025-03-10 13:30"), 1), (ts("2025-03-10 17:30"), 1), (ts("2025-07-03 13:30"), 2)]


def test_invalid_reasons_order(spark):
    rows = bars(spark, [("2025-02-03 14:30", 100.0, 99.0, 99.0, 100.0, -1.0),
                        ("2025-02-03 14:31", None, 5.0, 0.0, 5.0, 0.0)])
    got = [r.reasons for r in rows.orderBy("timestamp").select(invalid_reasons().alias("reasons")).collect()]
    assert got == ["high_below_ohlc,negative_or_invalid_volume", "missing_or_non_numeric_price,non_positive_price"]


def test_latest_copy_wins_regardless_of_order(spark):
    rows = spark.createDataFrame(
        [("A", "raw", ts("2025-01-02 14:31"), 1.0, ts("2025-01-03 00:00"), 1, 0),
         ("A", "raw", ts("2025-01-02 14:31"), 2.0, ts("2025-01-04 00:00"), 1, 0),
         ("A", "raw", ts("2025-01-02 14:31"), 3.0, ts("2025-01-04 00:00"), 2, 0),
         ("A", "raw", ts("2025-01-02 14:31"), 3.0, ts("2025-01-04 00:00"), 2, 0)],
        "symbol string, data_type string, timestamp timestamp, close double, received_at timestamp, request_id long, row_no int",
    ).orderBy(F.rand(3))
    assert [r.close for r in latest_copies(rows).collect()] == [3.0]


def _stored_new(spark):
    stored = bars(spark, [("2025-01-02 14:30", 100.0, 100.0, 100.0, 100.0, 1.0),
                          ("2025-01-02 14:31", 101.0, 101.0, 101.0, 101.0, 1.0)], data_type="adjusted")
    new = bars(spark, [("2025-01-02 14:31", 201.0, 201.0, 201.0, 201.0, 1.0),
                       ("2025-01-02 14:32", 202.0, 202.0, 202.0, 202.0, 1.0)], data_type="adjusted")
    return stored, new


def test_upsert_new_wins_and_is_idempotent(spark):
    stored, new = _stored_new(spark)
    once = upsert_bars(stored, new)
    got = {r.timestamp: r.close for r in once.collect()}
    assert got == {ts("2025-01-02 14:30"): 100.0, ts("2025-01-02 14:31"): 201.0, ts("2025-01-02 14:32"): 202.0}
    assert sorted(upsert_bars(once, new).collect()) == sorted(once.collect())


def test_revision_detection_and_tolerance(spark):
    stored, _ = _stored_new(spark)
    refreshed = stored.withColumn("close", F.lit(50.0))
    r = revisions_of(pair_stored_new(stored, refreshed)).first()
    assert r.changed_from_all == ts("2025-01-02 14:30") and r.shared_keys == 2
    tiny = stored.withColumn("close", F.col("close") * (1 + 1e-12))
    assert revisions_of(pair_stored_new(stored, tiny)).first().changed_from_all is None
    big = stored.withColumn("close", F.col("close") * (1 + 1e-8))
    assert revisions_of(pair_stored_new(stored, big)).first().changed_from_prices == ts("2025-01-02 14:30")
    vol = stored.withColumn("volume", F.lit(5.0))
    v = revisions_of(pair_stored_new(stored, vol)).first()
    assert v.changed_from_all == ts("2025-01-02 14:30") and v.changed_from_prices is None
    one_null = stored.withColumn("vwap", F.lit(None).cast("double"))
    assert revisions_of(pair_stored_new(stored, one_null)).first().changed_from_prices == ts("2025-01-02 14:30")


def test_refresh_outcome_revision_and_added(spark):
    stored, new = _stored_new(spark)
    out = outcomes_of(pair_stored_new(stored, new)).first()
    assert out.adjustment_revision and out.changed_from_utc == ts("2025-01-02 14:30") and out.added_rows == 1
    raw_out = outcomes_of(pair_stored_new(stored.withColumn("data_type", F.lit("raw")), new.withColumn("data_type", F.lit("raw")))).first()
    assert not raw_out.adjustment_revision and raw_out.changed_from_utc == ts("2025-01-02 14:31")


def test_request_chunks_abut_and_clip(spark):
    marks = spark.createDataFrame([("A", "raw", ts("2025-07-01 00:00"))], "symbol string, data_type string, resume_from timestamp")
    chunks = request_chunks(marks, F.lit(ts("2025-07-20 00:00")).cast("timestamp")).orderBy("chunk_no").collect()
    assert [(c.chunk_start, c.chunk_end) for c in chunks] == [
        (ts("2025-07-01"), ts("2025-07-08")), (ts("2025-07-08"), ts("2025-07-15")), (ts("2025-07-15"), ts("2025-07-20"))]


def test_last_completed_session_and_refresh_start(spark, sessions):
    as_of = spark.createDataFrame([(ts("2025-07-03 16:30"),), (ts("2025-07-03 17:20"),)], "as_of timestamp")
    got = {r.as_of: (r.session_date, r.market_close, r.window_start) for r in last_completed_session(as_of, sessions).collect()}
    assert got[ts("2025-07-03 16:30")] == (date(2025, 7, 2), ts("2025-07-02 20:00"), ts("2015-07-02 00:00"))
    assert got[ts("2025-07-03 17:20")] == (date(2025, 7, 3), ts("2025-07-03 17:00"), ts("2015-07-03 00:00"))
    starts = {r.session_date: r.refresh_start for r in refresh_start(sessions).collect()}
    assert starts[date(2025, 1, 2)] is None
    assert starts[date(2025, 1, 15)] == ts("2025-01-02 14:30")


def test_adjustment_factor_change_at_split(spark, sessions):
    raw = bars(spark, [("2025-02-03 14:30", 1.0, 1.0, 1.0, 100.0, 10.0), ("2025-02-04 14:30", 1.0, 1.0, 1.0, 50.0, 10.0)])
    adj = bars(spark, [("2025-02-03 14:30", 1.0, 1.0, 1.0, 50.0, 10.0), ("2025-02-04 14:30", 1.0, 1.0, 1.0, 50.0, 10.0)],
               data_type="adjusted")
    out = adjustment_factor_changes(raw.unionByName(adj), sessions).collect()
    assert [(r.session_date, r.previous_factor, r.factor) for r in out] == [(date(2025, 2, 4), 2.0, 1.0)]


def test_approx_unique_within_five_percent(spark):
    rows = spark.range(0, 50000).select(
        F.lit("A").alias("symbol"), F.lit("raw").alias("data_type"),
        F.timestamp_seconds((F.col("id") % 20000) * 60).alias("timestamp"),
    )
    r = approx_unique_bars(rows).first()
    assert r.rows == 50000 and abs(r.unique_estimate - 20000) / 20000 < 0.05


def test_report_row_replacement_and_retention(spark):
    schema = "report_folder string, detailed boolean, symbol string, status string"
    previous = spark.createDataFrame([("2025-07-30", False, "AAPL", "old"), ("2025-07-30", False, "MSFT", "ok")], schema)
    current = spark.createDataFrame([("2025-07-31", False, "AAPL", "ok")], schema)
    merged = {(r.symbol, r.status) for r in replace_report_rows(previous, current).collect()}
    assert merged == {("AAPL", "ok"), ("MSFT", "ok")}
    reports = spark.createDataFrame(
        [("2025-06-01", False, "A", "ok"), ("2025-06-01", True, "A", "ok"), ("2024-06-01", False, "A", "ok"),
         ("latest", True, "A", "ok"), ("2024-07-31", False, "B", "ok")], schema)
    kept = {(r.report_folder, r.detailed, r.symbol) for r in report_retention(reports, F.lit(date(2025, 7, 31))).collect()}
    assert kept == {("2025-06-01", False, "A"), ("latest", True, "A"), ("2024-07-31", False, "B")}


def test_incremental_filter_counts(spark, sessions):
    from sessionbars.operators.maintenance import incremental_filter

    stored = close_only(spark, ["2025-02-03 14:30", "2025-02-03 14:31"])
    # the source adds a pre-open bar and the first bar of the next day
    current = close_only(spark, ["2025-02-03 14:30", "2025-02-03 14:31", "2025-02-04 14:29", "2025-02-04 14:30"])
    out, counts = incremental_filter(pair_stored_new(stored, current), sessions)
    c = counts.first()
    assert (c.candidate_rows, c.new_rows, c.total_rows) == (4, 3, 3)
    assert sorted(r.timestamp for r in out.collect()) == [
        ts("2025-02-03 14:30"), ts("2025-02-03 14:31"), ts("2025-02-04 14:30")]


def test_incremental_resample_counts(spark, sessions):
    from sessionbars.operators.maintenance import incremental_resample

    day1 = bars(spark, FIVE)
    day2 = bars(spark, [(t.replace("2025-02-03", "2025-02-04"), *rest) for t, *rest in FIVE])
    out, counts = incremental_resample(pair_stored_new(day1, day1.unionByName(day2)), sessions, width="5min")
    c = counts.first()
    assert (c.candidate_rows, c.new_rows, c.total_rows) == (10, 2, 2)
    assert sorted(r.timestamp for r in out.collect()) == [ts("2025-02-03 14:30"), ts("2025-02-04 14:30")]


def test_inactive_symbols_skip_rule(spark):
    from sessionbars.operators.state import inactive_symbols

    last = spark.createDataFrame(
        [("OLD", ts("2023-10-12 19:59")), ("QUIET", ts("2026-05-01 19:59")), ("LIVE", ts("2026-07-19 19:59"))],
        "symbol string, timestamp timestamp",
    )
    checks = spark.createDataFrame(
        [(1, "OLD", ts("2026-07-01 00:00"), " Inactive ", None),
         (2, "QUIET", ts("2026-07-01 00:00"), "active", None),
         (3, "LIVE", ts("2026-07-01 00:00"), "inactive", None)],
        "check_id long, symbol string, checked_at_utc timestamp, status string, last_bar_utc timestamp",
    )
    got = {r.symbol: r.skip for r in inactive_symbols(last, checks, F.lit(ts("2026-07-20 00:00")).cast("timestamp")).collect()}
    assert got == {"OLD": True, "QUIET": False, "LIVE": False}


def test_index_list_falls_back_to_saved(spark):
    from sessionbars.functions.guards import EmptyInputError
    from sessionbars.operators.universe import choose_index_list, combined_universe

    fresh = spark.createDataFrame([("MSFT",)], "symbol string")
    saved = spark.createDataFrame([("MSFT",), ("AAPL",)], "symbol string")
    chosen = choose_index_list(fresh, saved, minimum=2)
    assert {r.index_source for r in chosen.collect()} == {"saved"}
    funds = spark.createDataFrame([("SPY",)], "ticker string")
    assert sorted(r.symbol for r in combined_universe(chosen, funds).collect()) == ["AAPL", "MSFT", "SPY"]
    with pytest.raises(EmptyInputError):
        choose_index_list(fresh, fresh, minimum=2)


def test_strict_session_lookup_fails_on_a_weekend(spark, sessions):
    from sessionbars.operators.calendar import session_lookup

    weekday = close_only(spark, ["2025-02-03 13:00"])
    assert session_lookup(weekday, sessions, strict=True).first().market_open == ts("2025-02-03 14:30")
    weekend = close_only(spark, ["2025-02-01 15:00"])
    assert session_lookup(weekend, sessions).first().market_open is None
    with pytest.raises(Exception, match="no session on 2025-02-01"):
        session_lookup(weekend, sessions, strict=True).collect()

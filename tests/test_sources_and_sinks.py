"""Sources, sinks and streaming folds on hand-built inputs.

Files, pages and catalog rows below are made up for the tests.
"""

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from sessionbars.functions.guards import EmptyInputError
from sessionbars.operators.landing import latest_copies, conform_bars
from sessionbars.operators.universe import catalog_violations, eligible_funds, strict_catalog_check
from sessionbars.sources.catalog import read_fund_catalog, symbol_list
from sessionbars.sources.membership import extract_member_changes, extract_members
from sessionbars.sources.sinks import bars_schema, publish_report, read_bars, read_report, write_bars
from sessionbars import streaming

LINES = "file_name string, line_no int, line string"


def ts(text):
    return datetime.fromisoformat(text)


def test_write_bars_replaces_series_and_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="bars-test-") + "/table"
    schema = "symbol string, data_type string, bar_interval string, timestamp timestamp, close double"
    first = spark.createDataFrame([("A", "raw", "1day", ts("2025-01-02 14:30"), 1.0),
                                   ("B", "raw", "1day", ts("2025-01-02 14:30"), 2.0)], schema)
    write_bars(spark, first, path)
    again = spark.createDataFrame([("A", "raw", "1day", ts("2025-01-03 14:30"), 3.0)], schema)
    write_bars(spark, again, path)
    write_bars(spark, again, path)
    got = sorted((r.symbol, r.timestamp, r.close, r.month) for r in read_bars(spark, path, bars_schema(first)).collect())
    assert got == [("A", ts("2025-01-03 14:30"), 3.0, date(2025, 1, 1)), ("B", ts("2025-01-02 14:30"), 2.0, date(2025, 1, 1))]


def test_publish_report_twice_and_absent(spark):
    root = tempfile.mkdtemp(prefix="reports-test-")
    report = spark.createDataFrame([("A", "ok")], "symbol string, status string")
    publish_report(report, root, "r", "2025-07-31")
    publish_report(report, root, "r", "2025-07-31")
    got = sorted((r.report_folder, r.symbol) for r in read_report(spark, root, "r", report.schema).collect())
    assert got == [("2025-07-31", "A"), ("latest", "A")]
    assert read_report(spark, root, "never", report.schema).count() == 0


def _landing_files(spark, folder, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "minute_bars.parquet"))
    for i, day in enumerate(sorted(r[0] for r in rows.select(F.to_date("received_at")).distinct().collect())[:6]):
        rows.where(F.to_date("received_at") == F.lit(day)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")
    rows.where(F.to_date("received_at") > F.lit(day)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part999")
    return rows


def test_stream_landing_dedup_many_batches_and_restart(spark, data_root):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src = f"{base}/landing"
    rows = _landing_files(spark, src, data_root)
    schema = rows.schema
    root = f"{base}/out"
    streaming.stream_landing_dedup(spark, f"{src}/*", root, schema, files_per_batch=2)
    # a restart with nothing new neither loses nor double-applies rows
    out = streaming.stream_landing_dedup(spark, f"{src}/*", root, schema, files_per_batch=2)
    expected = latest_copies(conform_bars(rows), keep_order_columns=True)
    cols = ["symbol", "data_type", "timestamp", "close", "received_at", "request_id", "row_no"]
    assert sorted(out.select(*cols).collect()) == sorted(expected.select(*cols).collect())


def test_stream_hourly_matches_batch(spark, data_root):
    from sessionbars.operators.calendar import regular_bars, trading_sessions
    from sessionbars.operators.resample import resample_tagged

    base = tempfile.mkdtemp(prefix="stream-test-")
    src = f"{base}/landing"
    rows = _landing_files(spark, src, data_root)
    cal = trading_sessions(spark.read.parquet(os.path.join(data_root, "sf0.001", "calendar_exceptions.parquet")))
    out = streaming.stream_hourly_bars(spark, f"{src}/*", f"{base}/out", rows.schema, cal, files_per_batch=3)
    batch = resample_tagged(regular_bars(latest_copies(conform_bars(rows)), cal, keep_bounds=True), ["1hour"], 1)
    cols = ["symbol", "data_type", "timestamp", "close", "volume", "source_minutes"]
    assert sorted(out.select(*cols).collect()) == sorted(batch.select(*cols).collect())


CATALOG = ["ticker", "name", "asset_class", "category", "benchmark", "issuer", "structure", "inception_date",
           "leveraged", "inverse", "enabled", "reviewed_at", "source_url"]


def fund(ticker, structure="open_end", inception="2010-01-01", leveraged="false", inverse="no", enabled="true",
         reviewed="2025-07-01", url="https://x.example/f", name="Fund"):
    return (ticker, name, "equity", "cat", "bench", "issuer", structure, inception, leveraged, inverse, enabled, reviewed, url)


def test_catalog_rules_each_have_a_failing_row(spark):
    rows = [fund(" plain "), fund("BAD1X", name="  "), fund("1BAD"), fund("DUP"), fund("DUP", structure="etn"),
            fund("FLAG", leveraged="Y"), fund("ETN", structure="etn"), fund("DATE", inception="2019-02-30"),
            fund("REV", reviewed="NA"), fund("HTTP", url="http://x.example")]
    cat = read_fund_catalog(spark.createDataFrame(rows, CATALOG))
    got = {(r.ticker, r.rule_no) for r in catalog_violations(cat).collect()}
    assert got == {("BAD1X", 1), ("1BAD", 2), ("DUP", 3), ("DUP", 5), ("FLAG", 4), ("ETN", 5), ("DATE", 6),
                   ("REV", 7), ("HTTP", 8)}
    with pytest.raises(Exception, match="rule 1"):
        strict_catalog_check(catalog_violations(cat)).collect()


def test_eligibility(spark):
    rows = [fund("PLAIN"), fund("LEV", leveraged="1"), fund("INV", inverse="yes"), fund("YOUNG", inception="2025-01-01"),
            fund("OFF", enabled="no")]
    cat = read_fund_catalog(spark.createDataFrame(rows, CATALOG))
    out = eligible_funds(cat, catalog_violations(cat), F.lit(date(2026, 7, 22)))
    assert [r.ticker for r in out.collect()] == ["PLAIN"]
    with pytest.raises(EmptyInputError):
        eligible_funds(cat.where("ticker = 'OFF'"), catalog_violations(cat), F.lit(date(2026, 7, 22)))


def test_symbol_list_cleaning(spark):
    rows = [("l.txt", 1, " aapl, msft\t"), ("l.txt", 2, ""), ("l.txt", 3, "BRK/B,AAPL"), ("x.txt", 1, "ZZZ")]
    got = sorted(r.symbol for r in symbol_list(spark.createDataFrame(rows, LINES), "l.txt").collect())
    assert got == ["AAPL", "BRK/B", "MSFT"]


PAGE = """<html><body>
<table><thead><tr><th>Security</th><th>Symbol</th></tr></thead><tbody>
<tr><td>Alpha &amp; Co</td><td><a href="/q/A">A</a></td></tr>
<tr><td>Beta</td><td><a href="/q/BRK.B">BRK.B</a></td></tr>
<tr><td>Beta again</td><td> BRK.B </td></tr>
</tbody></table>
<table><thead><tr><th rowspan="2">Effective Date</th><th colspan="2">Added</th><th colspan="2">Removed</th><th rowspan="2">Reason</th></tr>
<tr><th>Ticker</th><th>Security</th><th>Ticker</th><th>Security</th></tr></thead><tbody>
<tr><td>March 24, 2025</td><td>NEW</td><td>New Co</td><td> OLD </td><td>Old Co</td><td>Rebalance<sup>[12]</sup></td></tr>
<tr><td>TBD</td><td>X</td><td>X Co</td><td>Y</td><td>Y Co</td><td></td></tr>
<tr><td>June 08, 2024</td><td></td><td></td><td>GONE2</td><td>Gone</td><td>Acquired</td></tr>
</tbody></table></body></html>"""


def test_membership_page_tables(spark):
    pages = spark.createDataFrame([(1, ts("2025-07-01 00:00"), "u", PAGE)], "page_id long, fetched_at timestamp, url string, html string")
    assert sorted(r.symbol for r in extract_members(pages).collect()) == ["A", "BRK.B"]
    changes = sorted(extract_member_changes(pages).collect(), key=lambda r: r.row_index)
    assert [(r.row_index, r.change_date, r.added_ticker, r.removed_ticker, r.reason) for r in changes] == [
        (0, date(2025, 3, 24), "NEW", "OLD", "Rebalance"), (2, date(2024, 6, 8), None, "GONE2", "Acquired")]


def test_strict_catalog_check_passes_a_clean_catalog(spark):
    cat = read_fund_catalog(spark.createDataFrame([fund("PLAIN"), fund("OTHER")], CATALOG))
    assert strict_catalog_check(catalog_violations(cat)).count() == 0

"""Universe jobs: index membership pages, the fund catalog and saved symbol lists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.functions.columns import parse_flag
from sessionbars.operators.universe import (
    FLAG_COLUMNS,
    catalog_violations,
    choose_index_list,
    clean_tickers as clean_operator,
    combined_universe as combine_operator,
    eligible_funds as eligible_operator,
    historical_universe as historical_operator,
    latest_page,
    stale_reviews,
    universe_sizes,
)
from sessionbars.plans.inputs import MINUTE_BARS, landing
from sessionbars.session import read_table
from sessionbars.sources.catalog import read_fund_catalog as read_catalog, symbol_list as symbol_list_source
from sessionbars.sources.membership import extract_member_changes as changes_source, extract_members as members_source

AS_OF = date(2025, 8, 1)
SAVED_INDEX_FILE = "index_tickers_10years.txt"
HISTORY_YEARS = 10


def _pages(spark, data_dir):
    return read_table(spark, data_dir, "membership_pages")


def _catalog(spark, data_dir):
    return read_catalog(read_table(spark, data_dir, "fund_catalog"))


def extract_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members listed on every stored membership page."""
    return members_source(_pages(spark, data_dir))


def extract_member_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated index additions and removals listed on every stored page."""
    return changes_source(_pages(spark, data_dir))


def clean_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned universe symbols per page, as member or removed."""
    pages = _pages(spark, data_dir)
    return clean_operator(members_source(pages), changes_source(pages, keep_undated=True))


def historical_universe(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Current members plus tickers removed within ten years, from the latest page."""
    page = latest_page(_pages(spark, data_dir))
    since = F.add_months(F.lit(as_of), -12 * HISTORY_YEARS)
    return historical_operator(members_source(page), changes_source(page), since).select("symbol", "role")


def read_fund_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fund catalog as text with a normalised ticker."""
    return _catalog(spark, data_dir)


def parse_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog boolean flag parsed strictly, with unparseable values marked invalid."""
    cat = _catalog(spark, data_dir)
    flags = F.array(*[F.struct(F.lit(c).alias("flag"), F.col(c).alias("value")) for c in FLAG_COLUMNS])
    rows = cat.select("ticker", F.explode(flags).alias("f")).select("ticker", "f.flag", "f.value")
    parsed = parse_flag(F.col("value"))
    return rows.select("ticker", "flag", "value", parsed.alias("parsed"), parsed.isNotNull().alias("valid"))


def fund_catalog_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog rule each ticker violates, numbered."""
    return catalog_violations(_catalog(spark, data_dir))


def eligible_funds(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Catalog funds eligible for collection."""
    cat = _catalog(spark, data_dir)
    return eligible_operator(cat, catalog_violations(cat), F.lit(as_of))


def stale_fund_reviews(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Enabled funds whose review is more than 120 days old."""
    return stale_reviews(_catalog(spark, data_dir), F.lit(as_of))


def symbol_list(spark: SparkSession, data_dir: str, file_name: str = SAVED_INDEX_FILE) -> DataFrame:
    """The saved index symbol list, cleaned, distinct."""
    return symbol_list_source(read_table(spark, data_dir, "ticker_file_lines"), file_name)


def _index_list(spark, data_dir, as_of):
    fresh = historical_universe(spark, data_dir, as_of).select("symbol")
    return choose_index_list(fresh, symbol_list(spark, data_dir))


def combined_universe(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Universe sizes from the fresh (or saved) index list and the eligible funds."""
    return universe_sizes(_index_list(spark, data_dir, as_of), eligible_funds(spark, data_dir, as_of))


def build_universe_job(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """The collection universe: distinct symbols, flagged when they come from the catalog."""
    index_list = _index_list(spark, data_dir, as_of)
    return combine_operator(index_list.select("symbol"), eligible_funds(spark, data_dir, as_of))


def universe_without_bars(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Universe symbols with no stored one-minute bars (compared in slash spelling)."""
    universe = build_universe_job(spark, data_dir, as_of)
    have = landing(spark, data_dir, MINUTE_BARS).select(F.translate("symbol", ".", "/").alias("symbol")).distinct()
    return universe.join(have, "symbol", "left_anti")


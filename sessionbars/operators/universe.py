"""The collection universe: index members, recent removals and eligible funds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionbars.functions.columns import parse_flag
from sessionbars.functions.guards import EmptyInputError, fail_if_empty

# Fund structures allowed for collection.
ALLOWED_STRUCTURES = ("open_end", "uit", "grantor_trust", "commodity_pool")
# Valid catalog ticker.
TICKER_PATTERN = r"^[A-Z][A-Z0-9.-]{0,9}$"
# Catalog metadata that may not be blank.
METADATA_COLUMNS = ("name", "asset_class", "category", "benchmark", "issuer", "reviewed_at", "source_url")
FLAG_COLUMNS = ("leveraged", "inverse", "enabled")
# Catalog rules, numbered in the order they are checked.
CATALOG_RULES = (
    (1, "blank_metadata"),
    (2, "invalid_ticker"),
    (3, "duplicate_ticker"),
    (4, "invalid_flag"),
    (5, "disallowed_structure"),
    (6, "invalid_inception_date"),
    (7, "invalid_review_date"),
    (8, "insecure_source_url"),
)
MINIMUM_INDEX_SYMBOLS = 400


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def universe_spelling(c: Column) -> Column:
    """``.`` to ``/`` and upper case."""
    return F.upper(F.translate(c, ".", "/"))


def valid_universe_symbol(c: Column) -> Column:
    """1-6 characters, and all letters or containing ``/``."""
    return (F.length(c) >= 1) & (F.length(c) <= 6) & (c.rlike(r"^\p{L}+$") | c.contains("/"))


def clean_removed(c: Column) -> Column:
    """A removed ticker: trimmed, 1-6 characters without digits, else NULL."""
    t = _strip(c)
    return F.when((F.length(t) >= 1) & (F.length(t) <= 6) & ~t.rlike(r"\d"), t)


def clean_tickers(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Cleaned universe symbols per page with their role; a symbol in both is a member."""
    m = members.select("page_id", F.col("symbol").alias("raw"), F.lit(1).alias("rank"))
    r = changes.select("page_id", clean_removed(F.col("removed_ticker")).alias("raw"), F.lit(2).alias("rank"))
    both = m.unionByName(r.where(F.col("raw").isNotNull()))
    cleaned = both.select("page_id", universe_spelling(F.col("raw")).alias("symbol"), "rank").where(
        valid_universe_symbol(F.col("symbol"))
    )
    best = cleaned.groupBy("page_id", "symbol").agg(F.min("rank").alias("rank"))
    return best.select(
        "page_id", "symbol", F.when(F.col("rank") == 1, "member").otherwise("removed").alias("role")
    )


def latest_page(pages: DataFrame) -> DataFrame:
    """The most recently fetched page (ties: larger page id)."""
    last = pages.agg(F.max(F.struct("fetched_at", "page_id")).alias("m")).select(F.col("m.page_id").alias("page_id"))
    return pages.join(F.broadcast(last), "page_id", "left_semi")


def historical_universe(members: DataFrame, changes: DataFrame, since: Column) -> DataFrame:
    """Members plus tickers removed on or after ``since``, cleaned; one row per symbol with its role."""
    recent = changes.where(F.col("change_date") >= since)
    per_page = clean_tickers(members, recent)
    return per_page.groupBy("symbol").agg(F.min("role").alias("role"))


def catalog_violations(catalog: DataFrame) -> DataFrame:
    """Every ``(ticker, rule_no)`` violated by any catalog row with that ticker.

    Input is :func:`read_fund_catalog` output (ticker already normalised).
    """
    enabled = F.coalesce(parse_flag("enabled"), F.lit(False))
    blank = F.lit(False)
    for c in METADATA_COLUMNS:
        blank = blank | F.coalesce(_strip(F.col(c)) == "", F.lit(True))
    bad_flag = F.lit(False)
    for c in FLAG_COLUMNS:
        bad_flag = bad_flag | parse_flag(c).isNull()
    structure = F.lower(_strip(F.col("structure")))
    catalog = catalog.withColumn("_dup", F.count(F.lit(1)).over(Window.partitionBy("ticker")) > 1)
    dup = F.col("_dup")
    checks = [
        blank,
        ~F.coalesce(F.col("ticker").rlike(TICKER_PATTERN), F.lit(False)),
        dup,
        bad_flag,
        enabled & ~F.coalesce(structure.isin(*ALLOWED_STRUCTURES), F.lit(False)),
        real_date(F.col("inception_date")).isNull(),
        real_date(F.col("reviewed_at")).isNull(),
        enabled & ~F.coalesce(_strip(F.col("source_url")).startswith("https://"), F.lit(False)),
    ]
    rules = F.array(*[
        F.when(chk, F.struct(F.lit(no).alias("rule_no"), F.lit(name).alias("rule")))
        for chk, (no, name) in zip(checks, CATALOG_RULES)
    ])
    hits = catalog.select("ticker", F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("v"))
    return hits.select("ticker", F.col("v.rule_no").cast("int").alias("rule_no"), F.col("v.rule").alias("rule")).distinct()


def strict_catalog_check(violations: DataFrame) -> DataFrame:
    """Fails naming the lowest violated rule and its tickers; empty when the catalog is clean."""
    lowest = violations.agg(F.min("rule_no").alias("rule_no"))
    named = violations.join(lowest, "rule_no").groupBy("rule_no", "rule").agg(
        F.array_join(F.array_sort(F.collect_set("ticker")), ", ").alias("tickers")
    )
    return named.select(
        F.raise_error(F.concat(F.lit("fund catalog rule "), F.col("rule_no").cast("string"), F.lit(" "),
                               F.col("rule"), F.lit(": "), F.col("tickers"))).cast("string").alias("error")
    )


def real_date(c: Column) -> Column:
    """A real calendar date written ``YYYY-MM-DD``; NULL otherwise."""
    t = _strip(c)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def eligible_funds(catalog: DataFrame, violations: DataFrame, as_of: Column, minimum_years: int = 3) -> DataFrame:
    """Distinct eligible tickers: clean rows that are enabled, plain, allowed and old enough.

    Fails when none qualify.
    """
    clean = catalog.join(violations.select("ticker").distinct(), "ticker", "left_anti")
    cutoff = F.add_months(as_of, -12 * minimum_years)
    ok = (
        F.coalesce(parse_flag("enabled"), F.lit(False))
        & ~F.coalesce(parse_flag("leveraged"), F.lit(True))
        & ~F.coalesce(parse_flag("inverse"), F.lit(True))
        & F.lower(_strip(F.col("structure"))).isin(*ALLOWED_STRUCTURES)
        & (real_date(F.col("inception_date")) <= cutoff)
    )
    return fail_if_empty(clean.where(ok).select("ticker").distinct(), "no eligible funds in the catalog")


def stale_reviews(catalog: DataFrame, as_of: Column, max_age_days: int = 120) -> DataFrame:
    """Enabled funds reviewed more than ``max_age_days`` before ``as_of``; they stay eligible."""
    reviewed = real_date(F.col("reviewed_at"))
    enabled = F.coalesce(parse_flag("enabled"), F.lit(False))
    rows = catalog.where(enabled & (reviewed < F.date_sub(as_of, max_age_days)))
    return rows.select(
        "ticker", reviewed.alias("reviewed_at"), F.datediff(as_of, reviewed).cast("int").alias("days_since")
    )


def choose_index_list(fresh: DataFrame, saved: DataFrame, minimum: int = MINIMUM_INDEX_SYMBOLS) -> DataFrame:
    """The fresh index list if it has ``minimum`` symbols, else the saved one if it does, else fail.

    Each side is probed with ``limit(minimum)`` -- at most ``minimum`` rows reach
    the driver as a count, whatever the list's size.
    """
    for name, rows in (("fresh", fresh), ("saved", saved)):
        if rows.limit(minimum).count() >= minimum:
            return rows.select("symbol", F.lit(name).alias("index_source"))
    raise EmptyInputError(f"neither the fresh nor the saved index list has {minimum} symbols")


def combined_universe(index_list: DataFrame, funds: DataFrame) -> DataFrame:
    """Distinct union of index symbols and fund tickers, with ``is_fund``."""
    idx = index_list.select("symbol", F.lit(False).alias("is_fund"))
    fnd = funds.select(F.col("ticker").alias("symbol"), F.lit(True).alias("is_fund"))
    return idx.unionByName(fnd).groupBy("symbol").agg(F.max("is_fund").alias("is_fund"))


def universe_sizes(index_list: DataFrame, funds: DataFrame) -> DataFrame:
    """One row: index source, universe size, fund count and index-only count."""
    universe = combined_universe(index_list.select("symbol"), funds)
    k = F.lit(1)
    u = universe.agg(
        F.count(F.lit(1)).cast("long").alias("universe_size"),
        F.count_if(F.col("is_fund")).cast("long").alias("_funds_in_universe"),
    ).withColumn("_k", k)
    f = funds.agg(F.count(F.lit(1)).cast("long").alias("fund_count")).withColumn("_k", k)
    src = index_list.agg(F.first("index_source").alias("index_source")).withColumn("_k", k)
    return src.join(u, "_k").join(f, "_k").select(
        "index_source", "universe_size", "fund_count",
        (F.col("universe_size") - F.col("_funds_in_universe")).cast("long").alias("index_only_count"),
    )

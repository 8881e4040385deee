"""Index membership over time, and bars seen only while their symbol was a member."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionbars.operators.universe import clean_removed, universe_spelling, valid_universe_symbol


def _symbols(rows: DataFrame, ticker: str, *others: Column) -> DataFrame:
    """Distinct rows with the ticker cleaned to a universe ``symbol``; invalid tickers go."""
    symbol = universe_spelling(clean_removed(F.col(ticker)))
    return rows.select(symbol.alias("symbol"), *others).where(valid_universe_symbol(F.col("symbol"))).distinct()


def membership_runs(members: DataFrame, changes: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """(symbol, member_from, member_to): unbroken runs of dates on which a symbol was a member.

    Worked out backwards from today's ``members`` and the dated ``changes`` of
    the same page.  The next change after a date decides it: before a removal the
    symbol was in, before an addition it was out.  After the last change it is in
    if it is a member today.  Of an addition and a removal on one date only the
    removal counts.  Runs are cut to ``first_day`` .. ``last_day``.
    """
    day = F.col("change_date").alias("day")
    events = _symbols(changes, "added_ticker", day, F.lit(False).alias("removal")).unionByName(
        _symbols(changes, "removed_ticker", day, F.lit(True).alias("removal"))
    ).groupBy("symbol", "day").agg(F.max("removal").alias("was_in"))
    today = _symbols(members, "symbol").select("symbol", F.lit(None).cast("date").alias("day"), F.lit(True).alias("was_in"))
    # One stretch ends before each change, and one (without a day) is still open; who isn't listed today has no such row.
    stretches = events.unionByName(today)
    in_order = Window.partitionBy("symbol").orderBy(F.col("day").asc_nulls_last())
    start = F.greatest(F.coalesce(F.lag("day").over(in_order), first_day), first_day)
    end = F.least(F.coalesce(F.date_sub("day", 1), last_day), last_day)
    spans = stretches.select("symbol", "was_in", start.alias("from"), end.alias("to")).where("was_in and from <= to")
    by_start = Window.partitionBy("symbol").orderBy("from")
    breaks = F.coalesce(F.col("from") > F.date_add(F.lag("to").over(by_start), 1), F.lit(True)).cast("int")
    runs = spans.withColumn("break", breaks).withColumn("run", F.sum("break").over(by_start))
    return runs.groupBy("symbol", "run").agg(F.min("from").alias("member_from"), F.max("to").alias("member_to")).drop("run")


def member_bars(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """The bars (with ``session_date``) whose symbol was a member on that date, with the run's first date.

    The dates of a run are a few for each symbol, so the join is on the symbol alone.
    """
    own = runs.withColumnRenamed("symbol", "_member")
    inside = (universe_spelling(F.col("symbol")) == F.col("_member")) & F.col("session_date").between(F.col("member_from"), F.col("member_to"))
    return bars.join(own, inside).select(F.col("_member").alias("member"), "member_from", *[bars[c] for c in bars.columns])


def run_coverage(runs: DataFrame, panel: DataFrame) -> DataFrame:
    """Each membership run with its number of panel bars and their first and last date."""
    seen = panel.groupBy(F.col("member").alias("symbol"), "member_from").agg(
        F.count("*").alias("_bars"), F.min("session_date").alias("first_bar_date"), F.max("session_date").alias("last_bar_date")
    )
    return runs.join(seen, ["symbol", "member_from"], "left").select(
        "symbol", "member_from", "member_to", F.coalesce("_bars", F.lit(0)).cast("long").alias("bar_sessions"), "first_bar_date", "last_bar_date"
    )


def page_audit(pages: DataFrame, members: DataFrame, changes: DataFrame) -> DataFrame:
    """What each page's member list shows against the page before, beside what its dated changes record.

    One row for each symbol that joined or left by the lists, by the changes
    between the two pages' dates, or by both.
    """
    clean = lambda c: F.translate(F.upper(F.regexp_replace(c, r"^\s+|\s+$", "")), ".", "/")
    in_order = Window.orderBy("fetched_at", "page_id")  # one short row for each stored page
    steps = pages.select("page_id", "fetched_at").select(
        "page_id", F.to_date("fetched_at").alias("until"), F.lag("page_id").over(in_order).alias("before_id"), F.to_date(F.lag("fetched_at").over(in_order)).alias("since")
    ).where("before_id is not null")
    listed = members.select(F.col("page_id").alias("listed_on"), clean(F.col("symbol")).alias("symbol")).where("symbol <> ''").distinct()
    sides = steps.select("page_id", F.explode(F.array(F.struct(F.col("page_id").alias("listed_on"), F.lit(1).alias("sign")), F.struct(F.col("before_id").alias("listed_on"), F.lit(-1).alias("sign")))).alias("s"))
    moves = sides.select("page_id", "s.*").join(listed, "listed_on").groupBy("page_id", "symbol").agg(F.sum("sign").alias("sign")).where("sign <> 0")
    observed = moves.select("page_id", "symbol", F.when(F.col("sign") > 0, "joined").otherwise("left").alias("change"), F.lit(True).alias("_seen"))
    events = F.array(F.struct(F.lit("joined").alias("change"), F.col("added_ticker").alias("t")), F.struct(F.lit("left").alias("change"), F.col("removed_ticker").alias("t")))
    dated = changes.select("page_id", "change_date", F.explode(events).alias("e")).select("page_id", "change_date", "e.change", clean(F.col("e.t")).alias("symbol"))
    recorded = dated.where("symbol <> ''").join(steps, "page_id").where("change_date > since and change_date <= until").groupBy("page_id", "symbol", "change").agg(F.max("change_date").alias("recorded_on"))
    both = observed.join(recorded, ["page_id", "symbol", "change"], "full_outer")
    return both.select("page_id", "symbol", "change", F.coalesce("_seen", F.lit(False)).alias("observed"), "recorded_on")


def index_levels(bars: DataFrame, runs: DataFrame, today: Column) -> DataFrame:
    """Equal-weight index of each day's members beside one of the members of ``today``.

    ``bars`` are daily bars with ``session_date``.  A return needs the symbol's
    bar before and two positive closes.  A level is the product of 1 + the mean
    return of all dates so far; dates without returns leave it as it is.
    """
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("session_date"))
    returns = bars.select(universe_spelling(F.col("symbol")).alias("symbol"), "session_date", F.when((F.col("close") > 0) & (before > 0), F.col("close") / before - 1).alias("r")).where("r is not null")
    survivors = runs.where(today.between(F.col("member_from"), F.col("member_to"))).select("symbol", F.lit(True).alias("survivor"))
    spans = runs.groupBy("symbol").agg(F.collect_list(F.struct("member_from", "member_to")).alias("spans"))  # a few for each symbol
    tagged = returns.join(spans, "symbol").join(survivors, "symbol", "left")
    member = F.exists("spans", lambda s: F.col("session_date").between(s["member_from"], s["member_to"]))
    daily = tagged.groupBy("session_date").agg(
        F.count_if(member).alias("members"), F.avg(F.when(member, F.col("r"))).alias("member_return"), F.avg(F.when(F.col("survivor"), F.col("r"))).alias("survivor_return")
    ).where("members > 0 or survivor_return is not null")
    so_far = Window.orderBy("session_date")  # one row for each trading day
    level = lambda c: F.exp(F.coalesce(F.sum(F.log1p(c)).over(so_far), F.lit(0.0)))
    return daily.select("*", level("member_return").alias("member_level"), level("survivor_return").alias("survivor_level"))

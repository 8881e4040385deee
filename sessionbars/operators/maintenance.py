"""Incremental maintenance of stored bar tables.

Stored and newly fetched bars are both "latest copy per key" aggregates, so
they come out hash-partitioned on the bar key; the key joins below reuse that
partitioning instead of shuffling again.  Per-series results are aggregates
over those joins, never loops over symbols.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionbars.functions.columns import BAR_VALUES
from sessionbars.functions.guards import attach_row
from sessionbars.functions.time import DEFAULT_TZ
from sessionbars.operators.calendar import regular_bars, tag_sessions
from sessionbars.operators.landing import BAR_KEY, SERIES, deal, latest_copies, sorting_tasks
from sessionbars.operators.resample import resample_tagged

# Values compared when looking for revisions: all of them, or prices only.
ALL_VALUES = BAR_VALUES
PRICE_VALUES = ("open", "high", "low", "close", "vwap")
# Relative tolerance under which two stored values are the same.
TOLERANCE = 1e-10
DAY_US = 86_400_000_000


def differs(old: Column, new: Column, tolerance: float = TOLERANCE) -> Column:
    """True unless equal, both NULL, or ``|old - new| <= tol * max(|old|, 1)``."""
    same = (old.isNull() & new.isNull()) | (
        old.isNotNull() & new.isNotNull()
        & (F.abs(old - new) <= F.lit(tolerance) * F.greatest(F.abs(old), F.lit(1.0)))
    )
    return ~same


def any_differs(columns: Sequence[str], old: str = "s_", new: str = "n_") -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | differs(F.col(old + c), F.col(new + c))
    return out


def _prefixed(df: DataFrame, prefix: str, key: Sequence[str] = BAR_KEY) -> DataFrame:
    return df.select(*key, *[F.col(c).alias(prefix + c) for c in BAR_VALUES], F.lit(True).alias(prefix + "present"))


def pair_stored_new(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored and new latest bars side by side per key (``s_*``/``n_*``, ``in_stored``/``in_new``).

    A full outer join of two keyed frames; :func:`pair_at_cut` builds the
    same frame from a landing table in one aggregate.
    """
    return _prefixed(stored, "s_").join(_prefixed(new, "n_"), list(BAR_KEY), "full_outer").select(
        *BAR_KEY, *[F.col(p + c) for p in ("s_", "n_") for c in BAR_VALUES],
        F.coalesce(F.col("s_present"), F.lit(False)).alias("in_stored"),
        F.coalesce(F.col("n_present"), F.lit(False)).alias("in_new"),
    )


def pair_at_cut(landing: DataFrame, cut: Column, order: Sequence[str] = ("received_at", "request_id", "row_no")) -> DataFrame:
    """Latest copy received before ``cut`` and latest at or after it, per bar key, in one pass.

    The landing table is scanned, shuffled by key and sorted in ``order`` once.
    A bar's last row takes the last values seen on each side of the cut, so the
    comparison needs no join.
    """
    by_key = Window.partitionBy(*BAR_KEY)
    so_far = by_key.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = F.struct(*[F.col(c) for c in BAR_VALUES])
    before = F.col("received_at") < cut
    rows = deal(landing, BAR_KEY, sorting_tasks(landing)).select(
        *BAR_KEY,
        F.last(F.when(before, values), ignorenulls=True).over(so_far).alias("_s"),
        F.last(F.when(~before, values), ignorenulls=True).over(so_far).alias("_n"),
        F.lead(F.lit(True)).over(by_key.orderBy(*order)).alias("_more"),
    )
    return rows.where(F.col("_more").isNull()).select(
        *BAR_KEY,
        *[F.col("_s." + c).alias("s_" + c) for c in BAR_VALUES],
        *[F.col("_n." + c).alias("n_" + c) for c in BAR_VALUES],
        F.col("_s").isNotNull().alias("in_stored"), F.col("_n").isNotNull().alias("in_new"),
    )


def side(paired: DataFrame, prefix: str) -> DataFrame:
    """One side (``s_`` stored or ``n_`` new) of a paired frame as plain bars."""
    flag = "in_stored" if prefix == "s_" else "in_new"
    return paired.where(F.col(flag)).select(*BAR_KEY, *[F.col(prefix + c).alias(c) for c in BAR_VALUES])


def revisions_of(paired: DataFrame) -> DataFrame:
    """Per series with a shared key: the earliest key whose values changed, all values and prices only."""
    shared = paired.where(F.col("in_stored") & F.col("in_new"))
    ts = F.col("timestamp")
    return shared.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("long").alias("shared_keys"),
        F.min(F.when(any_differs(ALL_VALUES), ts)).alias("changed_from_all"),
        F.min(F.when(any_differs(PRICE_VALUES), ts)).alias("changed_from_prices"),
    )


def added_keys(rows: DataFrame, cut: Column) -> DataFrame:
    """Per series: bar keys first received at or after ``cut`` and the earliest of them.

    A key is "stored" when any copy arrived before the cut; one aggregation per
    key (merged map-side) decides it, with no join.
    """
    first = rows.groupBy(*BAR_KEY).agg(F.min("received_at").alias("first_rx"))
    added = F.col("first_rx") >= cut
    return first.groupBy(*SERIES).agg(
        F.count_if(added).cast("long").alias("added_rows"),
        F.min(F.when(added, F.col("timestamp"))).alias("first_added"),
    )


def upsert_bars(stored: DataFrame, new: DataFrame, start: Column | None = None, end: Column | None = None) -> DataFrame:
    """New rows replace stored rows by key; stored keys absent from new are kept.

    Trimmed to ``[start, end)`` when given.  Idempotent: upserting the same
    batch again gives the same table.
    """
    return _last_source([stored, new], start, end)


def _last_source(sources: Sequence[DataFrame], start: Column | None, end: Column | None) -> DataFrame:
    """One row per bar key, from the last of the ``sources`` that has it."""
    cols = [*BAR_KEY, *BAR_VALUES]
    rows = [bars.select(*cols, F.lit(i).alias("_src")) for i, bars in enumerate(sources)]
    out = latest_copies(reduce(DataFrame.unionByName, rows), BAR_KEY, ["_src"])
    if start is not None:
        out = out.where(F.col("timestamp") >= start)
    if end is not None:
        out = out.where(F.col("timestamp") < end)
    return out.select(*cols)


def upsert_paired(paired: DataFrame, start: Column | None = None, end: Column | None = None) -> DataFrame:
    """Upsert from a paired frame: the new values where a new copy exists, else the stored ones."""
    newer = F.col("in_new")
    out = paired.select(*BAR_KEY, *[F.when(newer, F.col("n_" + c)).otherwise(F.col("s_" + c)).alias(c) for c in BAR_VALUES])
    if start is not None:
        out = out.where(F.col("timestamp") >= start)
    if end is not None:
        out = out.where(F.col("timestamp") < end)
    return out


def append_bars(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Legacy append: new bars after each series' last stored bar; stored rows never change."""
    cols = [*BAR_KEY, *BAR_VALUES]
    last = stored.groupBy(*SERIES).agg(F.max("timestamp").alias("_last"))
    fresh = new.join(last, list(SERIES), "left").where(
        F.col("_last").isNull() | (F.col("timestamp") > F.col("_last"))
    )
    return stored.select(*cols).unionByName(fresh.select(*cols))


def high_water_marks(
    series: DataFrame,
    stored: DataFrame,
    window_start: Column,
    refresh_start: Column,
    resume_step_minutes: int = 1,
) -> DataFrame:
    """Where each series' next fetch resumes.

    ``resume`` is one step after the last stored bar, or the window start for a
    series with none.  Adjusted series are pulled back to the revision overlap
    (but not before the window start).
    """
    last = stored.groupBy(*SERIES).agg(F.max("timestamp").alias("last_stored"))
    step = F.expr(f"INTERVAL {resume_step_minutes} MINUTES")
    resume = F.coalesce(F.col("last_stored") + step, window_start)
    adjusted = F.greatest(window_start, F.least(resume, refresh_start))
    return series.join(last, list(SERIES), "left").select(
        *SERIES, "last_stored",
        F.when(F.col("data_type") == "adjusted", adjusted).otherwise(resume).alias("resume_from"),
    )


def request_chunks(marks: DataFrame, end: Column, chunk_days: int = 7) -> DataFrame:
    """Split ``[resume_from, end)`` per series into abutting chunks; the last is clipped."""
    span = F.lit(chunk_days * DAY_US)
    todo = marks.where(F.col("resume_from") < end).select(
        *SERIES, F.unix_micros(F.col("resume_from")).alias("_s0"), F.unix_micros(end).alias("_e")
    )
    n = F.ceil((F.col("_e") - F.col("_s0")) / span).cast("int")
    chunks = todo.select("*", F.explode(F.sequence(F.lit(0), n - 1)).alias("chunk_no"))
    s = F.col("_s0") + F.col("chunk_no").cast("long") * span
    return chunks.select(
        *SERIES,
        F.col("chunk_no").cast("int").alias("chunk_no"),
        F.timestamp_micros(s).alias("chunk_start"),
        F.timestamp_micros(F.least(s + span, F.col("_e"))).alias("chunk_end"),
    )


def fetch_bars(feed: DataFrame, requests: DataFrame, chunk_days: int = 7) -> DataFrame:
    """Answer bar requests from a stored feed: bars with ``chunk_start <= ts <= chunk_end``.

    A range join done as an equi-join: each bar computes the (at most two)
    chunk numbers it can fall in from its series' first chunk start, then
    joins ``requests`` on ``(series, chunk_no)`` and checks the real bounds.
    Bars on a shared boundary land in both chunks.
    """
    span = chunk_days * DAY_US
    base = requests.groupBy(*SERIES).agg(F.min("chunk_start").alias("_base"))
    off = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("_base"))
    k = F.floor(off / F.lit(span)).cast("int")
    cands = feed.join(base, list(SERIES)).select(
        "*", F.explode(F.array(k, k - 1)).alias("chunk_no")
    ).where(F.col("chunk_no") >= 0)
    hit = cands.join(requests, [*SERIES, "chunk_no"]).where(
        (F.col("chunk_start") <= F.col("timestamp")) & (F.col("timestamp") <= F.col("chunk_end"))
    )
    return hit.select(*SERIES, "chunk_no", "timestamp", *BAR_VALUES)


PROVIDER_SCHEMA = (
    "symbol string, data_type string, chunk_no int, timestamp timestamp, open double, high double, low double, "
    "close double, volume double, trade_count double, vwap double, status string, error string"
)


def fetch_from_provider(requests: DataFrame, provider, partitions: int | None = None) -> DataFrame:
    """Call an external bar provider once per request chunk, spread over tasks.

    ``provider(symbol, data_type, start, end)`` returns a pandas frame of bars
    (``timestamp`` plus any of the value columns) or raises.  Each request
    yields its bars with status ``success`` -- an empty answer is a success
    with no bars but one status row -- or a single ``failed`` row carrying
    the error.  This is the one place the engine runs per-request Python: a
    network call Spark cannot express.  Arrow batches go through
    ``mapInPandas``; requests are spread by series and chunk first.
    """
    import pandas as pd

    value_cols = ["open", "high", "low", "close", "volume", "trade_count", "vwap"]
    columns = ["symbol", "data_type", "chunk_no", "timestamp", *value_cols, "status", "error"]

    def answer(batches):
        for req in batches:
            parts = []
            for r in req.itertuples(index=False):
                head = {"symbol": r.symbol, "data_type": r.data_type, "chunk_no": int(r.chunk_no)}
                try:
                    bars = provider(r.symbol, r.data_type, r.chunk_start, r.chunk_end)
                except Exception as err:  # a failed request is reported, never treated as empty
                    parts.append(pd.DataFrame([{**head, "status": "failed", "error": str(err)}]))
                    continue
                marker = pd.DataFrame([{**head, "status": "success"}])
                if bars is not None and len(bars):
                    got = bars.copy()
                    for k, v in head.items():
                        got[k] = v
                    got["status"] = "success"
                    parts.append(got)
                else:
                    parts.append(marker)
            out = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=columns)
            out = out.reindex(columns=columns)
            stamps = pd.to_datetime(out["timestamp"], utc=True)
            out["timestamp"] = stamps.dt.tz_convert("UTC").dt.tz_localize(None)
            out["chunk_no"] = out["chunk_no"].astype("int32")
            for c in value_cols:
                out[c] = pd.to_numeric(out[c], errors="coerce").astype("float64")
            for c in ("symbol", "data_type", "status", "error"):
                out[c] = out[c].astype(object).where(out[c].notna(), None)
            yield out

    spread = requests.repartition(partitions, *SERIES, "chunk_no") if partitions else requests.repartition(*SERIES, "chunk_no")
    return spread.select(*SERIES, "chunk_no", "chunk_start", "chunk_end").mapInPandas(answer, PROVIDER_SCHEMA)


def keep_complete_fetches(answered: DataFrame) -> DataFrame:
    """Bars of series whose every request succeeded: one failed chunk discards the series' fetch."""
    failed = answered.where(F.col("status") == "failed").select(*SERIES).distinct()
    return (
        answered.where(F.col("timestamp").isNotNull())
        .join(failed, list(SERIES), "left_anti")
        .select(*SERIES, "chunk_no", "timestamp", *BAR_VALUES)
    )


def request_status(requests: DataFrame, answered: DataFrame) -> DataFrame:
    """One status row per request: bar count; an empty answer is still a success."""
    counts = answered.groupBy(*SERIES, "chunk_no").agg(F.count(F.lit(1)).cast("long").alias("bars"))
    return requests.join(counts, [*SERIES, "chunk_no"], "left").select(
        *SERIES, "chunk_no", "chunk_start", "chunk_end",
        F.coalesce(F.col("bars"), F.lit(0)).cast("long").alias("bars"),
        F.lit("success").alias("status"),
    )


def outcomes_of(cmp: DataFrame) -> DataFrame:
    """Outcome per series with new rows after an overlap re-fetch, from a paired frame.

    A revision is an adjusted series whose shared keys differ in price.  It
    triggers a backfill, so ``changed_from_utc`` is the series' first stored
    bar; otherwise it is the earlier of the first changed shared key (any
    value) and the first added key.
    """
    shared = F.col("in_stored") & F.col("in_new")
    added = F.col("in_new") & ~F.col("in_stored")
    ts = F.col("timestamp")
    per = cmp.groupBy(*SERIES).agg(
        F.count_if(F.col("in_new")).alias("_new_rows"),
        F.bool_or(shared & any_differs(PRICE_VALUES)).alias("_price_change"),
        F.min(F.when(shared & any_differs(ALL_VALUES), ts)).alias("_first_diff"),
        F.count_if(added).cast("long").alias("added_rows"),
        F.min(F.when(added, ts)).alias("_first_added"),
        F.min(F.when(F.col("in_stored"), ts)).alias("_first_stored"),
    ).where(F.col("_new_rows") > 0)
    revision = (F.col("data_type") == "adjusted") & F.coalesce(F.col("_price_change"), F.lit(False))
    return per.select(
        *SERIES,
        F.lit("success").alias("status"),
        revision.alias("adjustment_revision"),
        "added_rows",
        F.when(revision, F.col("_first_stored"))
        .otherwise(F.least(F.col("_first_diff"), F.col("_first_added")))
        .alias("changed_from_utc"),
    )


def apply_refresh(stored: DataFrame, new: DataFrame, feed: DataFrame, outcomes: DataFrame,
                  start: Column | None = None, end: Column | None = None) -> DataFrame:
    """Upsert the re-fetched batch, plus a full backfill of every revised series from ``feed``."""
    revised = F.broadcast(outcomes.where(F.col("adjustment_revision")).select(*SERIES))  # one row for each series
    backfill = feed.join(revised, list(SERIES), "left_semi")
    return _last_source([stored, new, backfill], start, end)


def changed_part(bars: DataFrame, outcomes: DataFrame, window_start: Column) -> tuple[DataFrame, DataFrame]:
    """What a refresh has to store: bars from each series' first change on, and the ranges that they replace.

    ``bars`` are the refreshed series' bars after the refresh.  A revised series
    is replaced from the window's start on.  Of the refreshed series, months that
    end before the window go too.
    """
    start = F.when(F.col("adjustment_revision"), F.least(F.col("changed_from_utc"), window_start)).otherwise(F.col("changed_from_utc"))
    changed = outcomes.where(F.col("changed_from_utc").isNotNull()).select(*SERIES, start.alias("range_start"), F.lit(None).cast("timestamp").alias("range_end"))
    expired = outcomes.select(*SERIES, F.lit(None).cast("timestamp").alias("range_start"), F.date_trunc("month", window_start).alias("range_end"))
    rows = bars.join(F.broadcast(changed), list(SERIES)).where(F.col("timestamp") >= F.col("range_start")).select(*bars.columns)
    return rows, changed.unionByName(expired)


def impact_of(paired: DataFrame) -> DataFrame:
    """Changed adjusted bars per series and the largest relative close change, from a paired frame."""
    shared = paired.where(F.col("in_stored") & F.col("in_new") & (F.col("data_type") == "adjusted"))
    changed = shared.where(any_differs(PRICE_VALUES))
    rel = F.when(
        F.col("s_close").isNotNull() & F.col("n_close").isNotNull() & (F.col("s_close") != 0),
        F.abs(F.col("n_close") / F.col("s_close") - 1),
    )
    return changed.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("long").alias("changed_bars"),
        F.min("timestamp").alias("first_changed"),
        F.max("timestamp").alias("last_changed"),
        F.max(rel).alias("max_close_change"),
    )


def _session_cuts(previous: DataFrame, sessions: DataFrame, tz: str) -> DataFrame:
    """Per series: the session open of its last previous output row."""
    last = previous.groupBy(*SERIES).agg(F.max("timestamp").alias("timestamp"))
    return tag_sessions(last, sessions, tz).select(*SERIES, F.col("market_open").alias("_cut"))


def _updated_rows(paired: DataFrame, previous: DataFrame, sessions: DataFrame, recompute_from: DataFrame | None, tz: str) -> DataFrame:
    """Stored values before each series' cut, the latest ones from there on; ``_kept`` tells which.

    The cut is the open of the session of the last ``previous`` row, or of an
    earlier ``changed_from_utc`` in ``recompute_from``.  Series without output
    are redone in full.
    """
    cuts = _session_cuts(previous, sessions, tz)
    if recompute_from is not None:
        changed = tag_sessions(recompute_from.select(*SERIES, F.col("changed_from_utc").alias("timestamp")), sessions, tz)
        changed = changed.groupBy(*SERIES).agg(F.min(F.coalesce("market_open", "timestamp")).alias("_from"))
        cuts = cuts.join(changed, list(SERIES), "left").select(*SERIES, F.least("_cut", "_from").alias("_cut"))
    rows = paired.join(cuts, list(SERIES), "left").withColumn("_kept", F.coalesce(F.col("timestamp") < F.col("_cut"), F.lit(False)))
    newer = F.col("in_new") & ~F.col("_kept")
    values = [F.when(newer, F.col("n_" + c)).otherwise(F.col("s_" + c)).alias(c) for c in BAR_VALUES]
    return rows.where(~F.col("_kept") | F.col("in_stored")).select(*BAR_KEY, *values, "_kept")


def _update_counts(rows: DataFrame, out: DataFrame) -> DataFrame:
    """Rows looked at again, output rows made from them, and all output rows."""
    looked_at = rows.agg(F.count_if(~F.col("_kept")).alias("candidate_rows"))
    made = out.agg(F.count_if(~F.col("_kept")).alias("new_rows"), F.count(F.lit(1)).alias("total_rows"))
    return attach_row(made, looked_at).select("candidate_rows", "new_rows", "total_rows")


def incremental_filter(paired: DataFrame, sessions: DataFrame, recompute_from: DataFrame | None = None,
                       tz: str = DEFAULT_TZ) -> tuple[DataFrame, DataFrame]:
    """Keep regular output before each series' last output session; redo the rest.

    ``paired`` has stored and new copies side by side (:func:`pair_at_cut`).
    ``recompute_from`` (symbol, data_type, changed_from_utc) moves a series'
    start back to a revision.  Returns ``(output, counts)``.
    """
    rows = _updated_rows(paired, regular_bars(side(paired, "s_"), sessions, tz), sessions, recompute_from, tz)
    out = regular_bars(rows, sessions, tz)
    return out.drop("_kept"), _update_counts(rows, out)


def incremental_resample(paired: DataFrame, sessions: DataFrame, width: str = "1hour", input_minutes: int = 1,
                         recompute_from: DataFrame | None = None, tz: str = DEFAULT_TZ) -> tuple[DataFrame, DataFrame]:
    """Keep resampled bars before each series' last output session; re-aggregate from its open.

    Cuts are session opens, so no bucket holds rows from both sides and one
    aggregate makes them all.  Otherwise like :func:`incremental_filter`.
    """
    previous = regular_bars(side(paired, "s_"), sessions, tz).where(F.col("close").isNotNull())  # those that make a bucket
    rows = _updated_rows(paired, previous, sessions, recompute_from, tz)
    out = resample_tagged(regular_bars(rows, sessions, tz, keep_bounds=True), [width], input_minutes, (*SERIES, "_kept"))
    return out.drop("_kept"), _update_counts(rows, out)

"""Series profiles, stage counts and feed analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionbars.functions.time import DEFAULT_TZ, local_time
from sessionbars.operators.calendar import regular_bars, regular_mask, tag_sessions
from sessionbars.operators.landing import BAR_KEY, SERIES
from sessionbars.operators.resample import bucket_start


def plain_market_hours(tz: str = DEFAULT_TZ):
    """Monday-Friday with local minute of day in [570, 960); holidays ignored."""
    lt = local_time("timestamp", tz)
    minute = F.hour(lt) * 60 + F.minute(lt)
    return (F.weekday(lt) < 5) & (minute >= 570) & (minute < 960)


def symbol_profile(bars: DataFrame, tz: str = DEFAULT_TZ, series: Sequence[str] = SERIES) -> DataFrame:
    """Status, rows, first/last minute as UTC text, and the share of plain market-hours rows."""
    agg = bars.groupBy(*series).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.count_if(plain_market_hours(tz)).alias("_regular"),
    )
    return agg.select(
        *series,
        F.lit("OK").alias("status"),
        "rows",
        F.date_format("_first", "yyyy-MM-dd HH:mm").alias("start"),
        F.date_format("_last", "yyyy-MM-dd HH:mm").alias("end"),
        F.bround(F.col("_regular") / F.col("rows") * 100.0, 2).alias("regular_market_pct"),
    )


def dataset_summary(profiles: DataFrame) -> DataFrame:
    """Series counts, truncated mean rows and the unweighted mean share over OK series."""
    ok = F.col("status") == "OK"
    return profiles.agg(
        F.count(F.lit(1)).cast("long").alias("total_series"),
        F.count_if(ok).cast("long").alias("ok_series"),
        F.count_if(~ok).cast("long").alias("other_series"),
        F.avg(F.when(ok, F.col("rows"))).alias("_mean_rows"),
        F.avg(F.when(ok, F.col("regular_market_pct"))).alias("mean_regular_pct"),
    ).select(
        "total_series", "ok_series", "other_series",
        F.col("_mean_rows").cast("long").alias("mean_rows"),
        "mean_regular_pct",
    )


def stage_row_counts(bars: DataFrame, sessions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per price type: stored files (one per symbol), rows into and out of the session filter."""
    tagged = tag_sessions(bars, sessions, tz, how="left")
    return tagged.groupBy("data_type").agg(
        F.count_distinct("symbol").cast("long").alias("files"),
        F.count(F.lit(1)).cast("long").alias("rows_in"),
        F.count_if(F.coalesce(regular_mask(), F.lit(False))).cast("long").alias("rows_out"),
    )


def approx_unique_bars(bars: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct timestamps per series.

    Sketches merge map-side, so a hot series costs one small sketch per task;
    1% standard error keeps every series well inside 5%.
    """
    agg = bars.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.approx_count_distinct("timestamp", relative_error).cast("double").alias("unique_estimate"),
    )
    return agg.select(*SERIES, "rows", "unique_estimate", (F.col("rows") / F.col("unique_estimate")).alias("duplication"))


def feed_reconciliation(minute: DataFrame, halfhour: DataFrame, sessions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Compare thirty-minute feed bars with thirty-minute bars rebuilt from one-minute bars."""
    regular_min = regular_bars(minute, sessions, tz, keep_bounds=True)
    ts = F.col("timestamp")
    rebuilt = regular_min.select(
        *SERIES, "session_date", bucket_start(30 * 60_000_000).alias("bucket"), "timestamp", "close", "volume"
    ).groupBy(*SERIES, "session_date", "bucket").agg(
        F.max_by("close", F.when(F.col("close").isNotNull(), ts)).alias("rebuilt_close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("rebuilt_volume"),
        F.count("close").alias("_closes"),
    ).where(F.col("_closes") > 0).select(*SERIES, F.col("bucket").alias("timestamp"), "rebuilt_close", "rebuilt_volume")
    feed = regular_bars(halfhour, sessions, tz).select(
        *BAR_KEY, F.col("close").alias("feed_close"), F.col("volume").alias("feed_volume")
    )
    joined = rebuilt.join(feed, list(BAR_KEY))
    return joined.select(
        *BAR_KEY, "rebuilt_close", "feed_close",
        (F.col("feed_close") - F.col("rebuilt_close")).alias("close_diff"),
        "rebuilt_volume", "feed_volume",
        (F.col("feed_volume") - F.col("rebuilt_volume")).alias("volume_diff"),
    )


def adjustment_factor_changes(bars: DataFrame, sessions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Sessions where a symbol's raw/adjusted close ratio (median, 3 places) changes.

    Raw and adjusted copies of each instant are pivoted side by side with one
    conditional aggregate (no self-join); regular-session raw bars with both
    closes positive give a ratio.  The per-session median holds at most one
    session of ratios per group; the previous factor comes from a per-symbol
    window over session rows.
    """
    raw, adj = F.col("data_type") == "raw", F.col("data_type") == "adjusted"
    pivot = bars.groupBy("symbol", "timestamp").agg(
        F.max(F.when(raw, F.col("close"))).alias("raw_close"),
        F.max(F.when(raw, F.col("volume"))).alias("volume"),
        F.max(raw).alias("has_raw"),
        F.max(F.when(adj, F.col("close"))).alias("adj_close"),
    ).where(F.col("has_raw"))
    regular = regular_bars(pivot, sessions, tz, keep_bounds=True)
    pairs = regular.where((F.col("raw_close") > 0) & (F.col("adj_close") > 0))
    factors = pairs.groupBy("symbol", "session_date").agg(
        F.bround(F.median(F.col("raw_close") / F.col("adj_close")), 3).alias("factor")
    )
    w = Window.partitionBy("symbol").orderBy("session_date")
    with_prev = factors.withColumn("previous_factor", F.lag("factor").over(w))
    return with_prev.where(
        F.col("previous_factor").isNotNull() & (F.col("factor") != F.col("previous_factor"))
    ).select("symbol", "session_date", "previous_factor", "factor")


def ordered_preview(bars: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` bars in key order (binary string order), numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its
    best ``n`` and only those reach the final merge.  The merged top-k is a
    single partition of ``n`` rows, so numbering it with an unpartitioned
    window moves no data.
    """
    top = bars.orderBy(*BAR_KEY).limit(n)
    w = Window.orderBy(*BAR_KEY)
    return top.select(F.row_number().over(w).cast("int").alias("position"), *[c for c in top.columns])

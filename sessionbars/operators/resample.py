"""Session-aligned OHLCV resampling.

A bucket is ``open + floor((timestamp - open) / width) * width`` where ``open``
is the bar's session open, so buckets follow the exchange clock through
daylight saving and early closes (a fixed-offset ``window()`` would not).
All widths are produced by one ``groupBy`` over the widths exploded per bar:
every aggregate below merges partially, so each executor combines its bars
before the shuffle, and the input is scanned once for all widths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionbars.functions.time import DEFAULT_TZ
from sessionbars.operators.calendar import tag_sessions

# Output bar widths and their length in minutes.
WIDTH_MINUTES = {"5min": 5, "15min": 15, "30min": 30, "1hour": 60, "4hour": 240, "1day": 1440}

OUTPUT_COLUMNS = (
    "symbol", "data_type", "bar_interval", "timestamp",
    "open", "high", "low", "close", "volume", "trade_count", "vwap", "source_minutes",
)


def bucket_start(width_micros, open_col: str = "market_open", ts_col: str = "timestamp"):
    """``open + floor((ts - open) / width) * width`` in microseconds (floor, so pre-open bars go earlier)."""
    o = F.unix_micros(F.col(open_col))
    t = F.unix_micros(F.col(ts_col))
    w = width_micros if not isinstance(width_micros, int) else F.lit(width_micros)
    return F.timestamp_micros(o + F.floor((t - o) / w).cast("long") * w)


def ohlcv_aggregates(input_minutes: int) -> list:
    """First non-null open, max high, min low, last non-null close, sums and VWAP.

    ``min_by``/``max_by`` get a NULL ordering for NULL values so they skip
    them, matching "first/last non-null" per column.  VWAP weighs only rows
    where both vwap and volume are present; a zero or absent weight gives NULL.
    """
    ts = F.col("timestamp")
    both = F.col("vwap").isNotNull() & F.col("volume").isNotNull()
    return [
        F.min_by("open", F.when(F.col("open").isNotNull(), ts)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), ts)).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        F.coalesce(F.sum("trade_count"), F.lit(0.0)).alias("trade_count"),
        F.try_divide(
            F.sum(F.when(both, F.col("vwap") * F.col("volume"))),
            F.sum(F.when(both, F.col("volume"))),
        ).alias("vwap"),
        (F.count("close") * F.lit(input_minutes)).cast("long").alias("source_minutes"),
    ]


def resample_tagged(
    tagged: DataFrame,
    widths: Sequence[str],
    input_minutes: int,
    series: Sequence[str] = ("symbol", "data_type"),
) -> DataFrame:
    """Resample bars that already carry ``market_open`` into every width at once.

    Buckets with no non-null close are dropped.
    """
    specs = F.array(*[
        F.struct(F.lit(w).alias("bar_interval"), F.lit(WIDTH_MINUTES[w] * 60_000_000).alias("width_us"))
        for w in widths
    ])
    exploded = tagged.select(
        *series, "session_date", "timestamp", "market_open", "open", "high", "low", "close", "volume", "trade_count", "vwap",
        F.explode(specs).alias("w"),
    )
    keyed = exploded.select(
        "*", F.col("w.bar_interval").alias("bar_interval"),
        bucket_start(F.col("w.width_us")).alias("bucket"),
    )
    # The session date is implied by the bucket; grouping by it as well lets
    # input laid out by series and day aggregate without another shuffle.
    agg = keyed.groupBy(*series, "session_date", "bar_interval", "bucket").agg(*ohlcv_aggregates(input_minutes))
    return agg.where(F.col("source_minutes") > 0).select(
        *series, "bar_interval", F.col("bucket").alias("timestamp"),
        "open", "high", "low", "close", "volume", "trade_count", "vwap", "source_minutes",
    )


def resample_ohlcv(
    bars: DataFrame,
    sessions: DataFrame,
    widths: Sequence[str],
    input_minutes: int = 1,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Resample bars of trading days (any hour, no filtering) into session-aligned buckets.

    Bars whose local date has no session cannot be anchored and are left out;
    :func:`unscheduled_bars` reports them.
    """
    tagged = tag_sessions(bars, sessions, tz, how="inner")
    return resample_tagged(tagged, widths, input_minutes)


def unscheduled_bars(bars: DataFrame, sessions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Bars whose exchange-local date has no session (weekends, holidays)."""
    tagged = tag_sessions(bars, sessions, tz, how="left")
    return tagged.where(F.col("market_open").isNull()).select("symbol", "data_type", "timestamp", "session_date")


def session_vwap(regular: DataFrame, series: Sequence[str] = ("symbol", "data_type")) -> DataFrame:
    """Volume-weighted average price per series and session of regular bars.

    ``weight`` is the volume of rows where vwap and volume are both present;
    the VWAP is NULL when there are none or the weight is zero.
    """
    both = F.col("vwap").isNotNull() & F.col("volume").isNotNull()
    return regular.groupBy(*series, "session_date").agg(
        F.sum(F.when(both, F.col("volume"))).alias("weight"),
        F.sum(F.when(both, F.col("vwap") * F.col("volume"))).alias("_pv"),
    ).select(
        *series, "session_date", "weight", F.try_divide(F.col("_pv"), F.col("weight")).alias("vwap")
    )

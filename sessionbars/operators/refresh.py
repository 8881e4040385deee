"""Refreshing stored long-term bars from re-fetched thirty-minute input.

Source bars are not stored: the stored table holds the aggregated widths.  A
refresh rebuilds the widths from the fetched tail, compares them with the
stored bars on shared keys, and -- when adjusted prices changed anywhere in a
series -- rebuilds that series over the whole window instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionbars.functions.columns import BAR_VALUES, invalid_reasons
from sessionbars.functions.time import DEFAULT_TZ
from sessionbars.operators.audit import off_grid
from sessionbars.operators.calendar import regular_bars, tag_sessions
from sessionbars.operators.landing import SERIES
from sessionbars.operators.maintenance import PRICE_VALUES, any_differs
from sessionbars.operators.resample import WIDTH_MINUTES, resample_tagged

LONG_TERM_WIDTHS = ("1hour", "4hour", "1day")
OUT_KEY = ("symbol", "data_type", "bar_interval", "timestamp")
OUT_VALUES = (*BAR_VALUES, "source_minutes")


def build_bars(source: DataFrame, sessions: DataFrame, widths: Sequence[str], input_minutes: int,
               start: Column | None = None, end: Column | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Regular-session bars of ``source`` in ``[start, end)`` resampled into every width."""
    rows = source
    if start is not None:
        rows = rows.where(F.col("timestamp") >= start)
    if end is not None:
        rows = rows.where(F.col("timestamp") < end)
    return resample_tagged(regular_bars(rows, sessions, tz, keep_bounds=True), widths, input_minutes)


def long_term_resume(stored: DataFrame, series: DataFrame, sessions: DataFrame, window_start: Column,
                     refresh_start: Column, widths: Sequence[str] = LONG_TERM_WIDTHS, tz: str = DEFAULT_TZ) -> DataFrame:
    """Where each series' re-fetch starts.

    The session open of the earliest last bar among the widths, or the window
    start when a width has no bars; adjusted series go back to the overlap.
    """
    last = stored.groupBy(*SERIES, "bar_interval").agg(F.max("timestamp").alias("timestamp"))
    opens = tag_sessions(last, sessions, tz).select(*SERIES, "bar_interval", F.col("market_open").alias("_open"))
    per = opens.groupBy(*SERIES).agg(
        F.min("_open").alias("_earliest"), F.count_distinct("bar_interval").alias("_widths")
    )
    joined = series.join(per, list(SERIES), "left")
    resume = F.when(F.col("_widths") == len(widths), F.col("_earliest")).otherwise(window_start)
    adjusted = F.greatest(window_start, F.least(resume, refresh_start))
    return joined.select(
        *SERIES, F.when(F.col("data_type") == "adjusted", adjusted).otherwise(resume).alias("resume_from")
    )


def _prefixed(df: DataFrame, p: str) -> DataFrame:
    return df.select(*OUT_KEY, *[F.col(c).alias(p + c) for c in OUT_VALUES])


def refresh_multi_interval(
    stored: DataFrame,
    fetched: DataFrame,
    rebuilt: DataFrame,
    window_start: Column,
    end: Column,
) -> tuple[DataFrame, DataFrame]:
    """New stored bars and one outcome per fetched series.

    ``fetched`` are the widths rebuilt from the re-fetched tail, ``rebuilt``
    the widths over the whole window (only used for revised series; Spark
    evaluates it only for them through the semi join).  New keys and changed
    values from the tail replace stored ones; stored keys inside the window
    are never deleted.  ``changed_from_utc`` is the window start after a
    rebuild, else the earlier of the first changed and first new bar;
    ``added_rows`` counts keys added after trimming, over all widths.
    """
    cmp = _prefixed(stored, "s_").join(_prefixed(fetched, "n_"), list(OUT_KEY), "full_outer")
    has_new = F.col("n_source_minutes").isNotNull()
    has_old = F.col("s_source_minutes").isNotNull()
    price_change = has_new & has_old & any_differs(PRICE_VALUES)
    any_change = has_new & has_old & any_differs(OUT_VALUES)
    ts = F.col("timestamp")
    per = cmp.groupBy(*SERIES).agg(
        F.count_if(has_new).alias("_fetched"),
        F.bool_or(price_change).alias("_price_change"),
        F.min(F.when(any_change, ts)).alias("_first_change"),
        F.min(F.when(has_new & ~has_old & (ts >= window_start) & (ts < end), ts)).alias("_first_new"),
        F.count_if(has_new & ~has_old & (ts >= window_start) & (ts < end)).cast("long").alias("_added"),
    ).where(F.col("_fetched") > 0)
    revision = (F.col("data_type") == "adjusted") & F.coalesce(F.col("_price_change"), F.lit(False))
    outcomes = per.select(
        *SERIES,
        revision.alias("adjustment_revision"),
        F.when(revision, window_start).otherwise(F.least("_first_change", "_first_new")).alias("changed_from_utc"),
        "_added",
    )
    revised = outcomes.where(F.col("adjustment_revision")).select(*SERIES)
    newer = fetched.join(revised, list(SERIES), "left_anti").unionByName(rebuilt.join(revised, list(SERIES), "left_semi"))
    kept = stored.join(newer.select(*OUT_KEY), list(OUT_KEY), "left_anti")
    new_bars = kept.unionByName(newer).where((ts >= window_start) & (ts < end))
    added = new_bars.join(stored.select(*OUT_KEY), list(OUT_KEY), "left_anti").groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("long").alias("added_rows")
    )
    outcomes = outcomes.join(added, list(SERIES), "left").select(
        *SERIES, "adjustment_revision", "changed_from_utc",
        F.coalesce(F.col("added_rows"), F.lit(0)).cast("long").alias("added_rows"),
    )
    return new_bars, outcomes


def width_micros(bar_interval: Column) -> Column:
    out = F.lit(None).cast("long")
    for name, minutes in WIDTH_MINUTES.items():
        out = F.when(bar_interval == name, F.lit(minutes * 60_000_000)).otherwise(out)
    return out


def validation_summary(outputs: DataFrame, universe: DataFrame, sessions: DataFrame,
                       widths: Sequence[str] = LONG_TERM_WIDTHS, tz: str = DEFAULT_TZ) -> DataFrame:
    """One status line per universe series and width of the stored outputs.

    ``error: output file missing`` when a width has no rows; otherwise ``ok``
    or ``error: `` followed by duplicate timestamps, unexpected (off-grid)
    timestamps and the invalid row count, in that order.  Missing bars are
    not errors.
    """
    tagged = tag_sessions(outputs, sessions, tz)
    off = off_grid(width_micros(F.col("bar_interval")))
    per = tagged.groupBy(*SERIES, "bar_interval").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("timestamp").alias("_unique"),
        F.count_if(off).alias("_off"),
        F.count_if(invalid_reasons() != "").alias("_invalid"),
    )
    expected = universe.select(*SERIES).distinct().select(
        *SERIES, F.explode(F.array(*[F.lit(w) for w in widths])).alias("bar_interval")
    )
    joined = expected.join(per, [*SERIES, "bar_interval"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    problems = F.concat_ws(
        "; ",
        F.when(F.col("rows") > F.col("_unique"), F.lit("duplicate timestamps")),
        F.when(F.col("_off") > 0, F.lit("unexpected timestamps")),
        F.when(F.col("_invalid") > 0, F.concat(F.lit("invalid OHLCV rows: "), F.col("_invalid").cast("string"))),
    )
    status = (
        F.when(rows == 0, F.lit("error: output file missing"))
        .when(problems == "", F.lit("ok"))
        .otherwise(F.concat(F.lit("error: "), problems))
    )
    return joined.select(*SERIES, "bar_interval", rows.alias("rows"), status.alias("status"))


def validation_totals(summary: DataFrame) -> DataFrame:
    """Outputs audited and errors reported."""
    return summary.agg(
        F.count(F.lit(1)).cast("long").alias("outputs_audited"),
        F.count_if(F.col("status") != "ok").cast("long").alias("errors"),
    )

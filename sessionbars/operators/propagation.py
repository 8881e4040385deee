"""Carry re-fetched minute bars through the tables built from them, and tell what changed at the end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionbars.functions.columns import BAR_VALUES
from sessionbars.functions.time import DEFAULT_TZ
from sessionbars.operators.calendar import tag_sessions
from sessionbars.operators.landing import BAR_KEY, SERIES
from sessionbars.operators.maintenance import any_differs

#: Values of a five-minute bar.
OUT_VALUES = (*BAR_VALUES, "source_minutes")


def redo_from(stored: DataFrame, refetched: DataFrame, last_output: DataFrame, sessions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """(symbol, data_type, range_start): from where each re-fetched series has to be built again.

    That is the open of the session of its first new or changed minute, or of its
    last stored output (``last_output``: symbol, data_type, timestamp), whichever
    is earlier.  Every difference counts, however small.
    """
    months = [*SERIES, F.trunc("timestamp", "month").alias("_month")]
    fetched_months = F.broadcast(refetched.select(*months).distinct())  # so that only these are shuffled
    old = stored.select(*BAR_KEY, F.struct(*BAR_VALUES).alias("_old"), months[-1]).join(fetched_months, [*SERIES, "_month"], "left_semi").drop("_month")
    changed = refetched.join(old, list(BAR_KEY), "left").where(~F.col("_old").eqNullSafe(F.struct(*BAR_VALUES)))
    first = changed.groupBy(*SERIES).agg(F.min("timestamp").alias("timestamp"))
    last = last_output.join(refetched.select(*SERIES).distinct(), list(SERIES), "left_semi").select(*BAR_KEY)
    opens = tag_sessions(first.unionByName(last), sessions, tz)
    return opens.groupBy(*SERIES).agg(F.min(F.coalesce(F.least("market_open", "timestamp"), "timestamp")).alias("range_start"))


def since(bars: DataFrame, starts: DataFrame) -> DataFrame:
    """The bars of each series in ``starts`` (one small row each) from its ``range_start`` on."""
    return bars.join(F.broadcast(starts.select(*SERIES, "range_start")), list(SERIES)).where(F.col("timestamp") >= F.col("range_start")).select(*bars.columns)


def changed_bars(old: DataFrame, new: DataFrame) -> DataFrame:
    """Bars that were added, removed or changed, with their new values (null for removed ones)."""
    side = lambda bars, p: bars.select(*BAR_KEY, *[F.col(c).alias(p + c) for c in OUT_VALUES], F.lit(True).alias(p + "present"))
    both = side(old, "s_").join(side(new, "n_"), list(BAR_KEY), "full_outer")
    change = F.when(F.col("s_present").isNull(), "added").when(F.col("n_present").isNull(), "removed").when(any_differs(OUT_VALUES), "changed")
    return both.select(*BAR_KEY, change.alias("change"), *[F.col("n_" + c).alias(c) for c in OUT_VALUES]).where("change is not null")

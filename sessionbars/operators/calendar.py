"""Exchange calendar: the ``sessions`` dimension and joins against it.

``sessions`` has one row per trading day of a calendar (about 252 a year), so
it is small by construction and is always broadcast: joins with bar tables are
equi-joins on the exchange-local date, never range scans over the bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionbars.functions.time import DEFAULT_CALENDAR, DEFAULT_TZ, local_date, local_time

# Regular session hours, exchange-local.
REGULAR_OPEN = "09:30"
REGULAR_CLOSE = "16:00"


def _local_instant(day: Column, hhmm: Column | str, tz: Column) -> Column:
    """UTC instant of wall-clock ``hhmm`` on ``day`` in zone ``tz``."""
    hhmm_col = F.lit(hhmm) if isinstance(hhmm, str) else hhmm
    wall = F.to_timestamp(F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), hhmm_col), "yyyy-MM-dd HH:mm")
    return F.to_utc_timestamp(wall, tz)


def trading_sessions(exceptions: DataFrame, calendar: str = DEFAULT_CALENDAR) -> DataFrame:
    """One row per trading day: ``calendar, tz, session_date, market_open, market_close``.

    Weekdays of the years the exceptions table covers, minus ``closed`` dates;
    ``early_close`` dates close at ``early_close_local``.  Open and close are
    09:30 and 16:00 local time converted to UTC, so daylight saving follows the
    zone's rules.
    """
    exc = (
        exceptions.where(F.col("calendar") == calendar)
        .select("calendar", "tz", "exception_date", "kind", "early_close_local")
        .dropDuplicates(["calendar", "exception_date"])
    )
    days = exc.groupBy("calendar", "tz").agg(
        F.make_date(F.year(F.min("exception_date")), F.lit(1), F.lit(1)).alias("d0"),
        F.make_date(F.year(F.max("exception_date")), F.lit(12), F.lit(31)).alias("d1"),
    ).select("calendar", "tz", F.explode(F.sequence("d0", "d1")).alias("session_date"))
    weekdays = days.where(F.weekday("session_date") < 5)
    closed = exc.where(F.col("kind") == "closed").select("calendar", F.col("exception_date").alias("session_date"))
    early = exc.where(F.col("kind") == "early_close").select(
        "calendar", F.col("exception_date").alias("session_date"), "early_close_local"
    )
    sessions = weekdays.join(closed, ["calendar", "session_date"], "left_anti").join(
        early, ["calendar", "session_date"], "left"
    )
    tz = F.col("tz")
    return sessions.select(
        "calendar",
        "tz",
        "session_date",
        _local_instant(F.col("session_date"), REGULAR_OPEN, tz).alias("market_open"),
        _local_instant(
            F.col("session_date"), F.coalesce(F.col("early_close_local"), F.lit(REGULAR_CLOSE)), tz
        ).alias("market_close"),
    )


def session_bounds(sessions: DataFrame) -> DataFrame:
    """The broadcast side of every bar/session join."""
    return F.broadcast(sessions.select("session_date", "market_open", "market_close"))


def tag_sessions(bars: DataFrame, sessions: DataFrame, tz: str = DEFAULT_TZ, how: str = "left") -> DataFrame:
    """Add ``session_date`` (exchange-local date) and that date's open and close.

    The hour is not checked; a date without a session gets NULL bounds (or is
    dropped with ``how="inner"``).  An existing ``session_date`` column (from
    :func:`latest_by_day`) is reused, keeping the rows' partitioning.
    """
    tagged = bars if "session_date" in bars.columns else bars.withColumn("session_date", local_date("timestamp", tz))
    return tagged.join(session_bounds(sessions), "session_date", how)


def in_session(ts: Column | str = "timestamp") -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return (F.col("market_open") <= t) & (t < F.col("market_close"))


def regular_mask() -> Column:
    """Inside the session on its local date, and carrying volume (NULL fails)."""
    return in_session() & F.coalesce(F.col("volume") > 0, F.lit(False))


def regular_bars(bars: DataFrame, sessions: DataFrame, tz: str = DEFAULT_TZ, keep_bounds: bool = False) -> DataFrame:
    """Bars with ``open <= timestamp < close`` of their local date's session and volume > 0."""
    out = tag_sessions(bars, sessions, tz, how="inner").where(regular_mask())
    if not keep_bounds:
        out = out.drop("session_date", "market_open", "market_close")
    return out


def session_lookup(bars: DataFrame, sessions: DataFrame, tz: str = DEFAULT_TZ, strict: bool = False) -> DataFrame:
    """Each bar with its local date and that date's session open (NULL if none).

    ``strict`` fails the job on a bar whose local date has no session.
    """
    out = tag_sessions(bars, sessions, tz).select("symbol", "data_type", "timestamp", "session_date", "market_open")
    if strict:
        fail = F.raise_error(F.concat(F.lit("no session on "), F.col("session_date").cast("string")))
        out = out.withColumn("market_open", F.when(F.col("market_open").isNull(), fail.cast("timestamp")).otherwise(F.col("market_open")))
    return out


def regular_hours_flag(bars: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Plain weekday market hours: Monday-Friday, local minute of day in [570, 960).

    Holidays, early closes and volume are deliberately ignored.
    """
    lt = local_time("timestamp", tz)
    minute = F.hour(lt) * 60 + F.minute(lt)
    flag = (F.weekday(lt) < 5) & (minute >= 570) & (minute < 960)
    return bars.select("symbol", "data_type", "timestamp", flag.alias("regular_hours"))


def last_completed_session(
    as_of: DataFrame,
    sessions: DataFrame,
    delay_minutes: int = 15,
    lookback_days: int = 45,
) -> DataFrame:
    """As-of join: for each ``as_of``, the latest session closing by ``as_of - delay``.

    Only sessions dated within ``lookback_days`` of ``as_of`` are considered,
    so each as-of row meets a bounded set of candidate dates (an equi-join on
    the broadcast calendar, not a nested loop).  ``window_start`` is ten
    calendar years before that close, floored to UTC midnight.
    """
    ready = F.col("as_of") - F.expr(f"INTERVAL {delay_minutes} MINUTES")
    cand = as_of.select(
        "as_of",
        F.explode(
            F.sequence(F.date_sub(F.to_date("as_of"), lookback_days), F.date_add(F.to_date("as_of"), 1))
        ).alias("session_date"),
    )
    hit = cand.join(session_bounds(sessions), "session_date").where(F.col("market_close") <= ready)
    best = hit.groupBy("as_of").agg(
        F.max_by(F.struct("session_date", "market_close"), F.col("market_close")).alias("s")
    )
    out = as_of.select("as_of").distinct().join(best, "as_of", "left")
    close = F.col("s.market_close")
    return out.select(
        "as_of",
        F.col("s.session_date").alias("session_date"),
        close.alias("market_close"),
        F.date_trunc("day", close - F.expr("INTERVAL 10 YEARS")).alias("window_start"),
    )


def refresh_start(sessions: DataFrame, overlap_sessions: int = 10) -> DataFrame:
    """For every session D, the open of the session ``overlap_sessions - 1`` before it.

    D counts as the first of the overlap; NULL until enough sessions exist.
    The window is per calendar, over one row per trading day (small, bounded).
    """
    w = Window.partitionBy("calendar").orderBy("session_date")
    return sessions.select(
        "session_date", F.lag("market_open", overlap_sessions - 1).over(w).alias("refresh_start")
    )


def retention_windows(as_of: DataFrame) -> DataFrame:
    """Retention bounds the collectors keep, for a table of ``as_of`` instants.

    Long-term bars: ten calendar years back, floored to UTC midnight.  Minute
    bars: three calendar years back to 15 minutes ago.  Legacy: 1095 days back
    to 30 minutes ago.
    """
    a = F.col("as_of")
    return as_of.select(
        a,
        F.date_trunc("day", a - F.expr("INTERVAL 10 YEARS")).alias("long_start"),
        (a - F.expr("INTERVAL 3 YEARS")).alias("minute_start"),
        (a - F.expr("INTERVAL 15 MINUTES")).alias("minute_end"),
        (a - F.expr("INTERVAL 1095 DAYS")).alias("legacy_start"),
        (a - F.expr("INTERVAL 30 MINUTES")).alias("legacy_end"),
    )


def latest_completed_before(sessions: DataFrame, as_of: Column, delay_minutes: int = 15) -> DataFrame:
    """One-row frame: the latest session closing by ``as_of - delay`` (close and date)."""
    ready = as_of - F.expr(f"INTERVAL {delay_minutes} MINUTES")
    return (
        sessions.where(F.col("market_close") <= ready)
        .agg(F.max_by(F.struct("session_date", "market_open", "market_close"), "market_close").alias("s"))
        .select("s.*")
    )

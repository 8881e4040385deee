"""Time helpers.  Jobs run with a UTC session time zone (see ``ensure_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange the bars trade on, and its local zone.
DEFAULT_CALENDAR = "XNYS"
DEFAULT_TZ = "America/New_York"

# Epoch magnitude thresholds that decide the unit of a file of integers:
# below 1e11 seconds, below 1e14 milliseconds, below 1e17 microseconds, else ns.
EPOCH_UNIT_BOUNDS = ((1e11, "s"), (1e14, "ms"), (1e17, "us"))
EPOCH_UNITS = ("s", "ms", "us", "ns")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts: Column | str, tz: str | Column = DEFAULT_TZ) -> Column:
    """Wall-clock time in ``tz`` as a timestamp rendered in the UTC session."""
    return F.from_utc_timestamp(_col(ts), tz)


def local_date(ts: Column | str, tz: str | Column = DEFAULT_TZ) -> Column:
    """Exchange-local calendar date of a UTC instant."""
    return F.to_date(local_time(ts, tz))


def minute_of_day(ts: Column | str, tz: str | Column = DEFAULT_TZ) -> Column:
    lt = local_time(ts, tz)
    return F.hour(lt) * 60 + F.minute(lt)


def epoch_to_timestamp(value: Column, unit: Column) -> Column:
    """Integer epoch value in ``unit`` (s/ms/us/ns) to a UTC timestamp."""
    return (
        F.when(unit == "s", F.timestamp_seconds(value))
        .when(unit == "ms", F.timestamp_millis(value))
        .when(unit == "us", F.timestamp_micros(value))
        .when(unit == "ns", F.timestamp_micros(F.floor(value / F.lit(1000)).cast("long")))
    )


def iso_to_timestamp(text: Column) -> Column:
    """ISO-8601 text to a UTC instant; an explicit offset wins, none means UTC."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    has_zone = t.rlike(r"\d[T ]\d.*(Z|z|[+-]\d{2}(:?\d{2})?)$")
    return F.when(has_zone, t.try_cast("timestamp")).otherwise(
        F.concat(t, F.lit("Z")).try_cast("timestamp")
    )

"""Value rules for bar columns, symbols and catalog flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price columns of a bar, and all numeric value columns in their stored order.
PRICES = ("open", "high", "low", "close")
BAR_VALUES = ("open", "high", "low", "close", "volume", "trade_count", "vwap")

# Reasons a bar is invalid, in the order they are reported.
INVALID_REASONS = (
    "missing_or_non_numeric_price",
    "non_positive_price",
    "high_below_ohlc",
    "low_above_ohlc",
    "negative_or_invalid_volume",
)

# Accepted spellings of boolean catalog flags (compared trimmed, any case).
TRUE_WORDS = ("true", "1", "yes")
FALSE_WORDS = ("false", "0", "no")


def nan_to_null(c: Column | str) -> Column:
    """Double value with NaN turned into NULL (``NaN > 0`` is true in Spark)."""
    col = F.col(c) if isinstance(c, str) else c
    col = col.cast("double")
    return F.nanvl(col, F.lit(None).cast("double"))


def invalid_reasons(prefix: str = "") -> Column:
    """Comma-joined reasons a bar is invalid; empty string when it is valid.

    Missing price: any of OHLC null.  Non-positive: a non-null price <= 0.
    High below OHLC: high under the max of the other non-null prices; low above
    OHLC likewise.  Volume null or negative is invalid; zero volume is fine.
    ``greatest``/``least`` skip nulls, which is exactly the rule.
    """
    o, h, lo, c, v = (F.col(prefix + n) for n in ("open", "high", "low", "close", "volume"))
    missing = o.isNull() | h.isNull() | lo.isNull() | c.isNull()
    non_positive = (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)
    high_below = h < F.greatest(o, lo, c)
    low_above = lo > F.least(o, h, c)
    bad_volume = v.isNull() | (v < 0)
    checks = [missing, non_positive, high_below, low_above, bad_volume]
    return F.concat_ws(
        ",",
        *[F.when(F.coalesce(chk, F.lit(False)), F.lit(name)) for chk, name in zip(checks, INVALID_REASONS)],
    )


def _squeeze(c: Column) -> Column:
    """Trim all white space (spaces, tabs, newlines) from both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_flag(c: Column | str) -> Column:
    """Strict boolean: true/1/yes or false/0/no, trimmed, any case; else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    norm = F.lower(_squeeze(col))
    return (
        F.when(norm.isin(*TRUE_WORDS), F.lit(True))
        .when(norm.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def spelling_universe(c: Column | str) -> Column:
    """Universe spelling ``ABC/B`` from provider ``ABC.B`` or file ``ABC-B``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, ".-", "//")


def spelling_provider(c: Column | str) -> Column:
    """Provider spelling ``ABC.B``."""
    return F.translate(spelling_universe(c), "/", ".")


def spelling_file(c: Column | str) -> Column:
    """File-name spelling ``ABC-B``."""
    return F.translate(spelling_universe(c), "/", "-")

"""Spark-native market bar engine.

Builds a symbol universe, keeps the bars that fall inside an exchange's regular
sessions, rolls them up into session-aligned OHLCV/VWAP bars, maintains those
tables incrementally as data arrives or past prices are revised, and audits
them for gaps, duplicates and invalid values -- for all symbols at once, as
Spark DataFrame plans.
"""

from sessionbars.session import ensure_utc, scratch_dir

__all__ = ["ensure_utc", "scratch_dir"]

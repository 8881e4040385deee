"""Audit jobs: coverage against the session grid, gap runs and bar quality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from pyspark.sql import DataFrame, SparkSession
from sessionbars.operators.calendar import regular_bars, tag_sessions
from sessionbars.plans.inputs import HALFHOUR_BARS, MINUTE_BARS, bar_keys, landing, latest, latest_days, sessions, ts_lit, utc

# Gaps ending before this instant are not re-fetched by the repair job.
REPAIR_LIMIT = utc(2025, 7, 1)


def _regular(spark, data_dir, table):
    return regular_bars(latest_days(spark, data_dir, table), sessions(spark, data_dir), keep_bounds=True)


__all__ = [
    
    
    
]

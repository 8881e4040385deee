"""Streaming jobs run over the stored landing table as a stream source.

Each call streams into a new folder under the cluster's checkpoint root and
returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionbars import streaming
from sessionbars.operators.landing import BAR_KEY
from sessionbars.functions.columns import BAR_VALUES
from sessionbars.plans.inputs import MINUTE_BARS, sessions
from sessionbars.session import read_table, scratch_dir, table_path


def _source(spark, data_dir):
    path = table_path(data_dir, MINUTE_BARS)
    return path, read_table(spark, data_dir, MINUTE_BARS).schema


def stream_landing_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bar table folded from the streamed landing rows, last arrival winning."""
    source, schema = _source(spark, data_dir)
    out = streaming.stream_landing_dedup(spark, source, scratch_dir(spark, "landing-stream"), schema)
    return out.select(*BAR_KEY, *BAR_VALUES)


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly regular-session bars maintained from the streamed landing rows."""
    source, schema = _source(spark, data_dir)
    return streaming.stream_hourly_bars(spark, source, scratch_dir(spark, "hourly-stream"), schema, sessions(spark, data_dir))


def stream_coverage_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular one-minute bars per series and session against the session length, from the stream."""
    source, schema = _source(spark, data_dir)
    return streaming.stream_coverage_monitor(
        spark, source, scratch_dir(spark, "coverage-stream"), schema, sessions(spark, data_dir)
    )

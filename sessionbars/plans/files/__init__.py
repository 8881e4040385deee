"""File jobs: exported CSV bar files and stored Parquet bar tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionbars.session import read_table


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "bar_file_lines")

"""The hand-maintained fund catalog and saved symbol-list files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionbars.functions.guards import fail_if_empty

# Columns of the fund catalog, all stored as text.
CATALOG_COLUMNS = (
    "ticker", "name", "asset_class", "category", "benchmark", "issuer", "structure",
    "inception_date", "leveraged", "inverse", "enabled", "reviewed_at", "source_url",
)


def _strip(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def read_fund_catalog(catalog: DataFrame, require_rows: bool = True) -> DataFrame:
    """All catalog columns as stored text (blanks and ``NA`` kept); only the ticker is normalised.

    ``require_rows`` fails the job on an empty catalog with a one-row probe.
    """
    missing = [c for c in CATALOG_COLUMNS if c not in catalog.columns]
    if missing:
        raise ValueError("fund catalog lacks columns: " + ", ".join(missing))
    out = catalog.select(
        F.upper(_strip(F.col("ticker"))).alias("ticker"), *[F.col(c) for c in CATALOG_COLUMNS[1:]]
    )
    if require_rows:
        out = fail_if_empty(out, "fund catalog is empty")
    return out


def symbol_list(lines: DataFrame, file_name: str | None = None) -> DataFrame:
    """Distinct symbols of a saved list: comma-split, white space stripped, upper-cased, blanks dropped."""
    if file_name is not None:
        lines = lines.where(F.col("file_name") == file_name)
    pieces = lines.select(F.explode(F.split(F.col("line"), ",")).alias("piece"))
    syms = pieces.select(F.upper(_strip(F.col("piece"))).alias("symbol"))
    return syms.where(F.col("symbol") != "").distinct()

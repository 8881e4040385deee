"""Checks that stop a job early when an input it depends on is empty."""

from __future__ import annotations

from pyspark.sql import DataFrame


class EmptyInputError(ValueError):
    """Raised when a required input has no rows."""


def fail_if_empty(rows: DataFrame, message: str) -> DataFrame:
    """Return ``rows`` unchanged, raising ``message`` when it has no rows.

    ``isEmpty`` runs a one-row probe (a ``limit 1`` job), so the check costs one
    small task regardless of the input's size.
    """
    if rows.isEmpty():
        raise EmptyInputError(message)
    return rows


def attach_row(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (run parameters, totals) to every row.

    An equi-join on a constant key against the broadcast single row: no
    shuffle of ``rows`` and no pairing beyond that one row.
    """
    from pyspark.sql import functions as F

    key = "_one_row_key"
    return rows.withColumn(key, F.lit(1)).join(F.broadcast(one_row.withColumn(key, F.lit(1))), key).drop(key)

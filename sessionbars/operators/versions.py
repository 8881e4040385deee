"""Every version of a bar with the time it was valid, so that prices can be read as they were known on any day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionbars.functions.columns import BAR_VALUES
from sessionbars.operators.landing import BAR_KEY, latest_copies, sorting_tasks

VERSION_COLUMNS = (*BAR_KEY, "known_from", "known_until", *BAR_VALUES)


def version_history(arrivals: DataFrame, order: tuple[str, ...] = ("request_id", "row_no")) -> DataFrame:
    """One row for each run of equal values among a bar's arrivals, in order of ``received_at``.

    Of arrivals at one instant the last in ``order`` counts.  ``known_until`` is
    null for the latest version.  The values are compared with those of the arrival
    before, two nulls being equal.  All steps share one shuffle by bar.
    """
    once = latest_copies(arrivals, (*BAR_KEY, "received_at"), order, layout=BAR_KEY, partitions=sorting_tasks(arrivals))
    by_arrival = Window.partitionBy(*BAR_KEY).orderBy("received_at")
    values = F.struct(*BAR_VALUES)
    starts = once.withColumn("_same", values.eqNullSafe(F.lag(values).over(by_arrival))).where("not _same")
    return starts.withColumn("known_until", F.lead("received_at").over(by_arrival)).withColumnRenamed("received_at", "known_from").select(*VERSION_COLUMNS)


def with_later_arrivals(history: DataFrame, arrivals: DataFrame, order: tuple[str, ...] = ("request_id", "row_no")) -> DataFrame:
    """The history after more arrivals, none of them received before those that it holds."""
    known = history.drop("known_until").withColumnRenamed("known_from", "received_at").withColumn("_later", F.lit(0))
    both = known.unionByName(arrivals.withColumn("_later", F.lit(1)), allowMissingColumns=True)
    return version_history(both, ("_later", *order))

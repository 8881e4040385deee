"""Landing-table operators: typing, latest-copy selection and cut splits.

The landing table holds every bar of every provider response, so a bar key
``(symbol, data_type, timestamp)`` repeats many times.  Its arrival order is
``(received_at, request_id, row_no)``; the last arrival wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionbars.functions.columns import BAR_VALUES, nan_to_null

BAR_KEY = ("symbol", "data_type", "timestamp")
SERIES = ("symbol", "data_type")
ARRIVAL = ("received_at", "request_id", "row_no")
# Bars that one task sorts, on average: they take about 200 MB of its memory.
BARS_PER_TASK = 1_000_000
# How many times as many it may sort where that saves the tasks before the shuffle from spilling.
FULLER_TASKS = 3


def sorting_tasks(stored: DataFrame) -> int | None:
    """How many tasks shall sort the ``stored`` bars, so that the memory of one doesn't grow with the table.

    None leaves the number to Spark where there are few bars.  For rows read
    from Parquet files the count takes little more than the files' footers.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` tasks, a shuffle writes each
    row straight to its task's file.  For more, it gathers a whole part of the
    input in memory and spills what doesn't fit, so somewhat larger tasks are
    preferred to that.
    """
    spark = stored.sparkSession
    needed = -(-stored.count() // BARS_PER_TASK)
    direct = int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    if direct < needed <= FULLER_TASKS * direct:
        needed = direct
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return needed if needed > usual else None


def deal(rows: DataFrame, layout: Sequence[str], partitions: int | None) -> DataFrame:
    """``rows`` dealt by ``layout`` to as many tasks as ``partitions`` says, or as Spark chooses."""
    return rows.repartition(partitions, *layout) if partitions else rows.repartition(*layout)


def conform_bars(landing: DataFrame) -> DataFrame:
    """Fixed typed schema: value columns as doubles, NaN as NULL, all rows kept.

    Optional value columns absent from the input come back as NULL.
    """
    present = set(landing.columns)
    values = [
        (nan_to_null(c) if c in present else F.lit(None).cast("double")).alias(c) for c in BAR_VALUES
    ]
    keep = [c for c in ("request_id", "row_no", "symbol", "data_type", "timestamp") if c in present]
    tail = [F.col("received_at")] if "received_at" in present else []
    return landing.select(*[F.col(c) for c in keep], *values, *tail)


def latest_copies(
    landing: DataFrame,
    key: Sequence[str] = BAR_KEY,
    order: Sequence[str] = ARRIVAL,
    keep_order_columns: bool = False,
    layout: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """One row per ``key``: the whole row that is last in ``order``.

    Rows are dealt to tasks by ``layout`` (columns that the key determines; the
    key itself by default) and sorted there once, so a task never has to sort a
    whole part of the input before the shuffle.  The key includes the timestamp,
    so a hot symbol still spreads over every task.  The result does not depend
    on storage order, keeps the layout, and counts identical redelivered rows
    once.  ``partitions`` is the number of tasks (see :func:`sorting_tasks`).
    """
    layout = list(layout or key)
    return _last_in_order(deal(landing, layout, partitions), [*layout, *key], order, [] if keep_order_columns else [c for c in order if c not in key])


def _last_in_order(dealt: DataFrame, key: Sequence[str], order: Sequence[str], drop: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*dict.fromkeys(key)).orderBy(*[F.col(c).desc() for c in order])
    return dealt.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank", *drop)


def latest_by_day(
    landing: DataFrame,
    tz: str,
    order: Sequence[str] = ARRIVAL,
    keep_order_columns: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Latest copy per bar key, laid out by series and exchange-local day.

    One shuffle on ``(symbol, data_type, session_date)`` (``session_date`` is
    the bar's local date; a group is at most one day of bars with their copies)
    serves both the choice of the latest copies and every later step that works
    per series and day -- the session join, resampling, gap windows, per-session
    counts.
    """
    from sessionbars.functions.time import local_date

    keys = [*SERIES, "session_date"]
    tagged = landing.withColumn("session_date", local_date("timestamp", tz))
    return _last_in_order(deal(tagged, keys, partitions), [*keys, "timestamp"], order, [] if keep_order_columns else order)


def split_at_cut(landing: DataFrame, cut: Column) -> tuple[DataFrame, DataFrame]:
    """Stored (received before ``cut``) and new (received at or after) latest copies."""
    conformed = conform_bars(landing)
    tasks = sorting_tasks(landing)
    stored = latest_copies(conformed.where(F.col("received_at") < cut), partitions=tasks)
    new = latest_copies(conformed.where(F.col("received_at") >= cut), partitions=tasks)
    return stored, new


def bar_columns(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Project the canonical bar layout (plus any ``extra`` columns)."""
    return df.select(*BAR_KEY, *BAR_VALUES, *extra)

"""Structured Streaming jobs over arriving bar responses.

Each job reads landing files as a stream and folds every micro-batch into a
stored table with ``foreachBatch``:

* the batch is reduced to its latest copy per bar key;
* only the table partitions the batch touches are read, merged and rewritten
  (dynamic partition overwrite), so a re-fetch of a years-old bar rewrites
  one old partition instead of the table;
* merging keeps the last arrival per key, which makes replaying a batch
  after a failure harmless: the stream's checkpoint plus an idempotent fold
  give exactly-once results without dropping late rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionbars.functions.time import DEFAULT_TZ, local_date
from sessionbars.operators.calendar import regular_bars
from sessionbars.operators.landing import ARRIVAL, BAR_KEY, SERIES, conform_bars, latest_copies, sorting_tasks
from sessionbars.operators.resample import resample_tagged
from sessionbars.session import checkpoint_root, ensure_utc
from sessionbars.sources.sinks import overwrite_partitions, read_or_empty

LANDING_PARTITIONS = ("data_type", "month")


def stream_path(path: str) -> str:
    """A streaming source path: folders as they are, a single file as a one-file glob."""
    if os.path.isfile(path):
        head, tail = path[:-1], path[-1]
        return f"{head}[{tail}]"
    return path


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def merge_partitions(
    spark: SparkSession,
    rows: DataFrame,
    touched: Sequence[tuple],
    path: str,
    partitions: Sequence[str],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    may_empty: bool = True,
) -> None:
    """Rewrite the ``touched`` partitions, those that ``rows`` fall in, with ``merge(stored_in_those, rows)``.

    ``merge`` also lays its rows out for the write.  Where the table exists, they
    are checkpointed before the overwrite, so the write does not read the
    partitions it replaces.  ``may_empty`` tells that ``merge`` can remove all
    rows of a partition.
    """
    schema = rows.schema
    stored = rows.limit(0)
    if exists := _exists(spark, path):
        stored = _in_partitions(read_or_empty(spark, path, schema).select(*schema.fieldNames()), touched, partitions)
    out = merge(stored, rows).select(*schema.fieldNames())
    if exists:
        checkpoint_root(spark)
        out = out.checkpoint(eager=True)
    overwrite_partitions(spark, out, rows if may_empty else None, path, partitions, None)


def _in_partitions(stored: DataFrame, touched: Sequence[tuple], partitions: Sequence[str]) -> DataFrame:
    """Stored rows restricted to the ``touched`` partitions, by a literal filter that prunes the scan to their folders."""
    cond = F.lit(False)
    for v in touched:
        term = F.lit(True)
        for c, x in zip(partitions, v):
            term = term & (F.col(c).isNull() if x is None else (F.col(c) == F.lit(x)))
        cond = cond | term
    return stored.where(cond)


def _distinct_values(rows: DataFrame, columns: Sequence[str]) -> list[tuple]:
    """The (price type, month) partitions of a micro-batch: a short list, bounded by its time span."""
    return [tuple(r) for r in rows.select(*columns).distinct().collect()]


def _keep_last(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Latest copies, a month of one price type being spread over tasks by symbol and day."""
    both = stored.unionByName(rows).withColumn("_day", F.to_date("timestamp"))
    layout = [*LANDING_PARTITIONS, "symbol", "_day"]
    return latest_copies(both, BAR_KEY, ARRIVAL, keep_order_columns=True, layout=layout, partitions=sorting_tasks(both))


def fold_landing(spark: SparkSession, batch: DataFrame, table: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Fold one micro-batch into the keyed landing table.

    Returns the series, exchange-local days and (UTC) months that the batch
    touched: ``symbol, data_type, session_date, month``.
    """
    checkpoint_root(spark)
    rows = conform_bars(batch).withColumn("month", F.trunc("timestamp", "month"))
    days = rows.select(*SERIES, local_date("timestamp", tz).alias("session_date"), "month").distinct().checkpoint(eager=True)
    merge_partitions(spark, rows, _distinct_values(days, LANDING_PARTITIONS), table, LANDING_PARTITIONS, _keep_last, may_empty=False)
    return days


def run_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    files_per_batch: int | None = None,
) -> None:
    """Process every landing file available now, micro-batch by micro-batch, then stop.

    Restarting with the same ``checkpoint`` resumes after the last committed
    batch.
    """
    ensure_utc(spark)

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(stream_path(source))
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landing_table(spark: SparkSession, root: str) -> str:
    return f"{root.rstrip('/')}/bars"


def stream_landing_dedup(spark: SparkSession, source: str, root: str, schema: T.StructType,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep ``{root}/bars`` equal to the latest arrival per bar key of everything streamed."""
    table = landing_table(spark, root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fold_landing(spark, batch, table)

    run_stream(spark, source, schema, f"{root.rstrip('/')}/_checkpoint", on_batch, files_per_batch)
    return spark.read.parquet(table)


def _landing_of_days(spark: SparkSession, table: str, days: DataFrame, tz: str) -> DataFrame:
    """Stored latest copies of the months and price types that hold the touched days, with ``session_date``.

    A local day can reach into the next UTC day, so its month and the next day's
    are read.  They are a short list per micro-batch and become literal partition
    filters.  Other days of these months come along: results are cut to the
    touched days after counting or resampling, when they are small.
    """
    pairs = _distinct_values(days.select(
        "data_type", F.trunc("session_date", "month").alias("a"), F.trunc(F.date_add("session_date", 1), "month").alias("b")
    ), ["data_type", "a", "b"])
    touched = sorted({(kind, month) for kind, *months in pairs for month in months}, key=str)
    stored = _in_partitions(spark.read.parquet(table), touched, LANDING_PARTITIONS)
    return stored.drop("month").withColumn("session_date", local_date("timestamp", tz))


def _replace_days(stored: DataFrame, rows: DataFrame) -> DataFrame:
    days = rows.select(*SERIES, "session_date").distinct()
    return stored.join(days, [*SERIES, "session_date"], "left_anti").unionByName(rows)


def _store_days(spark: SparkSession, results: DataFrame, days: DataFrame, path: str, value: str) -> None:
    """Replace the stored results of the touched series-days; days without a result lose their old rows.

    ``value`` is a column that every result has.
    """
    keys = [*SERIES, "session_date"]
    touched = days.select(*keys).distinct()
    incoming = touched.join(results, keys, "left").select(*results.columns, F.trunc("session_date", "month").alias("month"))
    incoming = incoming.checkpoint(eager=True)

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        return _replace_days(stored, new).where(F.col(value).isNotNull()).repartition("data_type", "month", "symbol")

    merge_partitions(spark, incoming, _distinct_values(incoming, LANDING_PARTITIONS), path, LANDING_PARTITIONS, merge)


def stream_hourly_bars(spark: SparkSession, source: str, root: str, schema: T.StructType, sessions: DataFrame,
                       tz: str = DEFAULT_TZ, files_per_batch: int | None = None) -> DataFrame:
    """Keep ``{root}/hourly`` equal to hourly bars of the latest copies streamed so far.

    Each batch is folded into the keyed landing table first; the hourly bars
    of every (series, session) the batch touched are then recomputed from the
    stored latest copies and replace that series-day in the hourly table, so
    revisions and late bars update their buckets and buckets that lose their
    last close disappear.
    """
    table = landing_table(spark, root)
    hourly = f"{root.rstrip('/')}/hourly"
    sessions = F.broadcast(sessions.select("calendar", "tz", "session_date", "market_open", "market_close"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        days = fold_landing(spark, batch, table, tz)
        current = _landing_of_days(spark, table, days, tz)
        bars = resample_tagged(regular_bars(current, sessions, tz, keep_bounds=True), ["1hour"], 1)
        _store_days(spark, bars.withColumn("session_date", local_date("timestamp", tz)), days, hourly, "bar_interval")

    run_stream(spark, source, schema, f"{root.rstrip('/')}/_checkpoint", on_batch, files_per_batch)
    columns = [f.name for f in _hourly_schema().fields if f.name not in ("session_date", "month")]
    return read_or_empty(spark, hourly, _hourly_schema()).select(*columns)


def _hourly_schema() -> T.StructType:
    return T.StructType([
        T.StructField("symbol", T.StringType()), T.StructField("data_type", T.StringType()),
        T.StructField("bar_interval", T.StringType()), T.StructField("timestamp", T.TimestampType()),
        *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "volume", "trade_count", "vwap")],
        T.StructField("source_minutes", T.LongType()), T.StructField("session_date", T.DateType()),
        T.StructField("month", T.DateType()),
    ])


def stream_coverage_monitor(spark: SparkSession, source: str, root: str, schema: T.StructType, sessions: DataFrame,
                            tz: str = DEFAULT_TZ, files_per_batch: int | None = None) -> DataFrame:
    """Keep ``{root}/coverage``: regular bars per series and session against the session length."""
    table = landing_table(spark, root)
    coverage = f"{root.rstrip('/')}/coverage"
    bounds = F.broadcast(sessions.select("session_date", "market_open", "market_close"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        days = fold_landing(spark, batch, table, tz)
        regular = regular_bars(_landing_of_days(spark, table, days, tz), bounds, tz, keep_bounds=True)
        # the landing table holds each bar once
        counts = regular.groupBy(*SERIES, "session_date", "market_open", "market_close").agg(F.count("timestamp").alias("observed"))
        expected = ((F.unix_micros("market_close") - F.unix_micros("market_open")) / 60_000_000).cast("long")
        out = counts.select(
            *SERIES, "session_date", "observed", expected.alias("expected"),
            (expected - F.col("observed")).alias("missing"),
        )
        _store_days(spark, out, days, coverage, "observed")

    run_stream(spark, source, schema, f"{root.rstrip('/')}/_checkpoint", on_batch, files_per_batch)
    cov_schema = T.StructType([
        T.StructField("symbol", T.StringType()), T.StructField("data_type", T.StringType()),
        T.StructField("session_date", T.DateType()), T.StructField("observed", T.LongType()),
        T.StructField("expected", T.LongType()), T.StructField("missing", T.LongType()),
        T.StructField("month", T.DateType()),
    ])
    columns = [f.name for f in cov_schema.fields if f.name != "month"]
    return read_or_empty(spark, coverage, cov_schema).select(*columns)


__all__ = [
    "fold_landing", "merge_partitions", "run_stream", "stream_coverage_monitor", "stream_hourly_bars",
    "stream_landing_dedup", "stream_path",
]

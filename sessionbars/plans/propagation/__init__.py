"""Three stored tables, each built from the one before: minute bars, regular minute bars, five-minute bars.

A re-fetch is merged into the first and carried through the others from each
series' first changed session on; what it changed in the last is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.operators.calendar import regular_bars
from sessionbars.operators.landing import SERIES, bar_columns
from sessionbars.operators.maintenance import upsert_bars
from sessionbars.operators.propagation import changed_bars, redo_from, since
from sessionbars.operators.resample import resample_tagged
from sessionbars.operators.versions import version_history, with_later_arrivals
from sessionbars.plans.inputs import MINUTE_BARS, landing, latest, sessions
from sessionbars.session import checkpoint_root, scratch_dir
from sessionbars.sources.sinks import bars_schema, overwrite_partitions, read_bars, replace_ranges, write_bars

MINUTE_REFETCHES = "minute_refetches"
STAGES = ("minutes", "regular", "five_minutes")


def _five_minutes(regular: DataFrame, cal: DataFrame) -> DataFrame:
    return resample_tagged(regular_bars(regular, cal, keep_bounds=True), ["5min"], 1).drop("bar_interval")


def build_store(spark: SparkSession, minutes: DataFrame, cal: DataFrame, store: str) -> None:
    """Store minute bars and the two tables built from them."""
    for stage, build in zip(STAGES, (lambda x: x, lambda x: bar_columns(regular_bars(x, cal)), lambda x: _five_minutes(x, cal))):
        rows = build(minutes)
        write_bars(spark, rows, f"{store}/{stage}", ("data_type", "month"), SERIES, ("symbol", "data_type", "timestamp"))
        minutes = read_bars(spark, f"{store}/{stage}", bars_schema(rows)).drop("month")


def propagate_refetch(spark: SparkSession, refetched: DataFrame, cal: DataFrame, store: str) -> DataFrame:
    """Merge re-fetched minute bars into the store and return the five-minute bars that this changed.

    Series without re-fetched bars, and what comes before a series' first changed
    session, stay as stored.  ``{store}/counts`` gets, for each stage, the rows
    looked at again, the rows made from them and all rows.  The last table is
    written first and the minutes last: a job that fails half-way finds the same
    changed minutes when it runs again, and the published changes of the failed
    run are in ``{store}/changes``.
    """
    checkpoint_root(spark)
    refetched = bar_columns(refetched).checkpoint(eager=True)
    minute_schema = bars_schema(refetched)
    five_schema = bars_schema(_five_minutes(refetched.limit(0), cal))
    minutes, regular, five = (read_bars(spark, f"{store}/{stage}", schema).drop("month") for stage, schema in zip(STAGES, (minute_schema, minute_schema, five_schema)))
    last = regular.groupBy(*SERIES).agg(F.max("timestamp").alias("timestamp"))
    starts = redo_from(minutes, refetched, last, cal).withColumn("range_end", F.lit(None).cast("timestamp")).checkpoint(eager=True)
    merged = upsert_bars(since(minutes, starts), since(refetched, starts)).checkpoint(eager=True)
    kept = bar_columns(regular_bars(merged, cal)).checkpoint(eager=True)
    built = _five_minutes(kept, cal).checkpoint(eager=True)
    changes = changed_bars(since(five, starts), built).checkpoint(eager=True)
    changes.write.mode("append").parquet(f"{store}/changes")
    for stage, rows in reversed(list(zip(STAGES, (merged, kept, built)))):
        replace_ranges(spark, rows, starts, f"{store}/{stage}")
    counts = [
        spark.createDataFrame([(stage, looked_at.count(), made.count(), spark.read.parquet(f"{store}/{stage}").count())],
                              "stage string, candidate_rows long, new_rows long, total_rows long")
        for stage, looked_at, made in zip(STAGES, (refetched, merged, kept), (merged, kept, built))
    ]
    counts[0].unionByName(counts[1]).unionByName(counts[2]).coalesce(1).write.mode("append").parquet(f"{store}/counts")
    return changes


def refetch_propagation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute bars that change when the re-fetched minute bars are merged into the stored ones."""
    cal, store = sessions(spark, data_dir), scratch_dir(spark, "propagation")
    build_store(spark, bar_columns(latest(spark, data_dir, MINUTE_BARS)), cal, store)
    return propagate_refetch(spark, latest(spark, data_dir, MINUTE_REFETCHES), cal, store)


def add_to_history(spark: SparkSession, arrivals: DataFrame, store: str) -> DataFrame:
    """Add bar arrivals to the stored version history and return it; only months with arrivals are rewritten.

    ``arrivals`` have an ``arrival`` column that orders those received at one instant.
    """
    checkpoint_root(spark)
    order = ("arrival",)
    schema = bars_schema(version_history(arrivals, order))
    stored = read_bars(spark, store, schema)
    months = arrivals.select("data_type", F.trunc("timestamp", "month").alias("month")).distinct().checkpoint(eager=True)
    touched = stored.join(months, ["data_type", "month"], "left_semi").drop("month")
    rows = with_later_arrivals(touched, arrivals, order).withColumn("month", F.trunc("timestamp", "month")).checkpoint(eager=True)
    overwrite_partitions(spark, rows, months, store, ("data_type", "month"), ["symbol"], ("symbol", "timestamp", "known_from"))
    return read_bars(spark, store, schema).drop("month")


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of the one-minute bars, from the first answers and the later re-fetches."""
    sources = [landing(spark, data_dir, table).withColumn("source", F.lit(k)) for k, table in enumerate((MINUTE_BARS, MINUTE_REFETCHES))]
    arrivals = sources[0].unionByName(sources[1])
    arrivals = arrivals.withColumn("arrival", F.struct("request_id", "row_no", "source")).drop("request_id", "row_no", "source")
    return add_to_history(spark, arrivals, scratch_dir(spark, "bar-versions"))

"""Writers for stored bars and reports.

Stored tables are plain Parquet folders partitioned by their natural keys.
Rewrites use dynamic partition overwrite, so a write touches only the
partitions its rows belong to.  When a write merges with rows already in the
table, the merged rows are first checkpointed (to the cluster's checkpoint
folder) so the plan no longer reads the folder it is about to replace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionbars.session import checkpoint_root

BAR_PARTITIONS = ("data_type", "bar_interval", "month")
BAR_KEY = ("symbol", "data_type", "bar_interval", "timestamp")
LATEST = "latest"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stored table, or an empty frame with ``schema`` when nothing was stored yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("parquet").load(path).schema
        return True
    except AnalysisException:
        return False


def bars_schema(bars: DataFrame) -> T.StructType:
    fields = [f for f in bars.schema.fields if f.name != "month"]
    return T.StructType(fields + [T.StructField("month", T.DateType())])


def overwrite_partitions(spark: SparkSession, rows: DataFrame, touched: DataFrame | None, path: str, partitions: Sequence[str],
                         layout: Sequence | None = (), order: Sequence[str] = ()) -> None:
    """Write ``rows`` over the partitions they fall in, and empty those of ``touched`` (if given) that get none.

    Rows are dealt to tasks by partition and ``layout``; with None they come laid out already.

    Spark's dynamic overwrite leaves a partition alone when no row falls in it,
    so each of these is overwritten by its own path.  There is one for each
    price type, width and month at most.
    """
    partitions = list(partitions)
    emptied = [] if touched is None else touched.select(*partitions).distinct().subtract(rows.select(*partitions).distinct()).collect()
    out = rows if layout is None else rows.repartition(*partitions, *layout)
    (
        (out.sortWithinPartitions(*order) if order else out)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )
    names = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    nothing = spark.createDataFrame([], rows.drop(*partitions).schema)
    for row in emptied:
        folder = "/".join(names.getPartitionPathString(c, None if row[c] is None else str(row[c])) for c in partitions)
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")


def write_bars(
    spark: SparkSession,
    bars: DataFrame,
    path: str,
    partitions: Sequence[str] = BAR_PARTITIONS,
    series: Sequence[str] = ("symbol", "data_type", "bar_interval"),
    key: Sequence[str] = BAR_KEY,
) -> None:
    """Store bars partitioned by price type, width and UTC month, sorted by key in each file.

    All stored rows of the written series are replaced; other series keep
    their rows.  Only partitions holding rows of the written series are
    rewritten, and emptied if no row is left.  Writing the same input twice
    leaves the same table.
    """
    out = bars.withColumn("month", F.trunc("timestamp", "month"))
    schema = bars_schema(bars)
    series = list(series)
    touched = None
    if _exists(spark, path):
        checkpoint_root(spark)
        stored = spark.read.schema(schema).parquet(path)
        written = out.select(*series).distinct()
        previous = stored.join(written, series, "left_semi")
        touched = out.select(*partitions).unionByName(previous.select(*partitions)).distinct().checkpoint(eager=True)
        keep = stored.join(touched, list(partitions), "left_semi").join(written, series, "left_anti")
        out = keep.unionByName(out.select(*schema.fieldNames())).checkpoint(eager=True)
    overwrite_partitions(spark, out, touched, path, partitions, ["symbol"], key)


def replace_ranges(spark: SparkSession, rows: DataFrame, ranges: DataFrame, path: str,
                   partitions: Sequence[str] = ("data_type", "month"), key: Sequence[str] = ("symbol", "data_type", "timestamp")) -> None:
    """Replace the stored bars of each ``(symbol, data_type)`` from ``range_start`` up to ``range_end`` by ``rows``.

    A null bound is open.  Bars outside the ranges stay, and only partitions
    that hold replaced or new bars are rewritten: a day's update touches one
    month.  The rows are checkpointed before anything is written, so a job that
    fails can be run again.  The ranges, a few for each series, are sent to every
    task, so stored bars are not shuffled to find those that stay.
    """
    checkpoint_root(spark)
    new = rows.withColumn("month", F.trunc("timestamp", "month"))
    schema = bars_schema(rows)
    stored = read_or_empty(spark, path, schema)
    spans = F.broadcast(ranges.select(F.col("symbol").alias("_symbol"), F.col("data_type").alias("_type"), "range_start", "range_end"))
    ts = F.col("timestamp")
    in_range = (
        (F.col("symbol") == F.col("_symbol")) & (F.col("data_type") == F.col("_type"))
        & F.coalesce(ts >= F.col("range_start"), F.lit(True)) & F.coalesce(ts < F.col("range_end"), F.lit(True))
    )
    replaced = stored.join(spans, in_range, "left_semi")
    touched = replaced.select(*partitions).unionByName(new.select(*partitions)).distinct().checkpoint(eager=True)
    keep = stored.join(F.broadcast(touched), list(partitions), "left_semi").join(spans, in_range, "left_anti")
    out = keep.select(*schema.fieldNames()).unionByName(new.select(*schema.fieldNames())).checkpoint(eager=True)
    overwrite_partitions(spark, out, touched, path, partitions, ["symbol"], key)


def read_bars(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stored bars in their written column order."""
    return read_or_empty(spark, path, schema).select(*schema.fieldNames())


def publish_report(report: DataFrame, root: str, name: str, report_date: str, fmt: str = "parquet") -> None:
    """Publish a report as ``latest`` and under its session date; republishing replaces both copies."""
    report = report.persist()
    for folder in (report_date, LATEST):  # by its own path, so that an empty report replaces a full one
        report.write.mode("overwrite").format(fmt).save(f"{root.rstrip('/')}/{name}/report_folder={folder}")
    report.unpersist()


def read_report(spark: SparkSession, root: str, name: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """All published copies of a report with their ``report_folder``; none published gives no rows."""
    full = T.StructType([T.StructField("report_folder", T.StringType())] + list(schema.fields))
    rows = read_or_empty(spark, f"{root.rstrip('/')}/{name}", full, fmt)
    return rows.select("report_folder", *schema.fieldNames())


def write_symbol_list(symbols: DataFrame, path: str) -> None:
    """A symbol list file: one symbol per line, sorted (one output file)."""
    symbols.select("symbol").orderBy("symbol").coalesce(1).write.mode("overwrite").text(path)

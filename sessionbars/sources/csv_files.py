"""Named CSV files, for users who read files and not tables: one for each series, or one for each file filtered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionbars.functions.columns import BAR_VALUES, spelling_file
from sessionbars.operators.calendar import in_session, tag_sessions
from sessionbars.session import scratch_dir
from sessionbars.sources.bar_files import REQUIRED_COLUMNS, field, header_names, number, split_fields, with_timestamps

#: Columns of an exported file, in their order.
FILE_COLUMNS = ("symbol", "timestamp", "open", "high", "low", "close", "volume", "trade_count", "vwap", "source_minutes")
TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]xxx"}


def bar_file_path() -> Column:
    """Where a bar's file lies in the export folder; symbols that differ only by ``.`` and ``/`` share it."""
    name = F.concat(spelling_file("symbol"), F.lit("_"), F.col("bar_interval"), F.lit("_sip_historical.csv"))
    return F.concat(F.col("data_type"), F.lit("/csv/"), name)


def write_csv_files(spark: SparkSession, bars: DataFrame, root: str) -> None:
    """Write each series to its own file, in time order, replacing the file of an earlier export.

    Tasks write the files to a folder of their own beside the checkpoints; each
    is then renamed into place, so a reader sees the old file or the new one and
    a lost executor leaves no half file.  The driver handles names only, one for
    each series.
    """
    staging = scratch_dir(spark, "csv-export")
    rows = bars.withColumn("file_path", bar_file_path()).select("file_path", *FILE_COLUMNS)
    (rows.repartition("file_path").sortWithinPartitions("file_path", "timestamp", "symbol")
     .write.partitionBy("file_path").options(header=True, nullValue="", emptyValue="", **TIMESTAMPS).csv(staging))
    _put_in_place(spark, staging, root)


def _put_in_place(spark: SparkSession, staging: str, root: str) -> None:
    """Rename the one file of each ``file_path=`` folder to that path below ``root``."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    staged, target = (hadoop.Path(p).getFileSystem(conf) for p in (staging, root))
    names = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    for folder in staged.listStatus(hadoop.Path(staging)):
        if folder.isDirectory():
            name = names.unescapePathName(folder.getPath().getName().split("=", 1)[1])
            if ".." in name.split("/"):
                raise ValueError(f"file name leads out of the folder: {name}")
            path = hadoop.Path(f"{root.rstrip('/')}/{name}")
            target.mkdirs(path.getParent())
            part = next(f.getPath() for f in staged.listStatus(folder.getPath()) if f.getPath().getName().startswith("part-"))
            _move(spark, part, path)
    staged.deleteOnExit(hadoop.Path(staging))


def _move(spark: SparkSession, source, target) -> None:
    """Rename a file over another; where the two lie in different stores, copy it."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    old, new = source.getFileSystem(conf), target.getFileSystem(conf)
    if old.getUri().equals(new.getUri()):
        overwrite = spark.sparkContext._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Options.Rename, 1)
        overwrite[0] = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename").OVERWRITE
        hadoop.FileContext.getFileContext(new.getUri(), conf).rename(old.makeQualified(source), new.makeQualified(target), overwrite)
    else:
        hadoop.FileUtil.copy(old, source, new, target, False, True, conf)


def read_csv_files(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All exported files with the path of each row's file; ``schema`` types the columns."""
    typed = T.StructType([schema[c] for c in FILE_COLUMNS])
    rows = spark.read.schema(typed).options(header=True, nullValue="", recursiveFileLookup=True, enforceSchema=False, **TIMESTAMPS).csv(root)
    found = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/csv/[^/]+)$", 1)
    return rows.select("*", F.url_decode(F.replace(found, F.lit("+"), F.lit("%2B"))).alias("file_path"))


def regular_session_lines(lines: DataFrame, sessions: DataFrame) -> DataFrame:
    """The lines of CSV bar files after filtering each file's bars to regular sessions.

    ``lines`` holds ``file_name, line_no, line``, the header being line 1.  Bars
    keep their old order and repeats; a bar of a file with a volume column must
    carry volume.  Symbol and timestamp come first in the result, then the
    file's other columns in their order.  Files that lack one of the two, or a
    header, give no lines.
    """
    def others(values: Column) -> Column:
        """Texts of the file's columns but symbol and timestamp; bar values that are no numbers become empty."""
        def text(name: Column, value: Column) -> Column:
            typed = F.when(name.isin(*BAR_VALUES), number(value).cast("string")).otherwise(value)
            return F.when(name.isNotNull() & ~name.isin(*REQUIRED_COLUMNS), F.coalesce(typed, F.lit("")))
        return F.filter(F.zip_with("names", values, text), lambda x: x.isNotNull())

    complete = F.forall(F.array(*map(F.lit, REQUIRED_COLUMNS)), lambda c: F.array_contains("names", c))
    bars = split_fields(lines).where(complete).select(
        "file_name", "line_no", field("symbol").alias("symbol"), field("timestamp").alias("raw"), others(F.col("fields")).alias("others"),
        (~F.array_contains("names", "volume") | F.coalesce(number(field("volume")) > 0, F.lit(False))).alias("traded"),
    )
    timed = with_timestamps(bars).withColumnRenamed("timestamp_utc", "timestamp")
    kept = tag_sessions(timed, sessions, how="inner").where(in_session() & F.col("traded"))
    instant = F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSSxxx")
    headers = header_names(lines).where(complete)
    other_names = F.filter("names", lambda n: ~n.isin(*REQUIRED_COLUMNS))
    return headers.select("file_name", F.lit(1).alias("line_no"), F.array_join(F.concat(F.array(*map(F.lit, REQUIRED_COLUMNS)), other_names), ",").alias("line")).unionByName(
        kept.select("file_name", "line_no", F.array_join(F.concat(F.array(F.coalesce("symbol", F.lit("")), instant), "others"), ",").alias("line")))


def write_line_files(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Write each ``file_name`` of ``lines`` as a text file of that name below ``root``, in the order of ``line_no``.

    A file of the same name is replaced as a whole, others stay.
    """
    staging = scratch_dir(spark, "line-files")
    (lines.withColumnRenamed("file_name", "file_path").repartition("file_path").sortWithinPartitions("file_path", "line_no")
     .select("file_path", "line").write.partitionBy("file_path").option("lineSep", "\n").text(staging))
    _put_in_place(spark, staging, root)


def read_line_files(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all files below ``root``: ``file_name`` (the path from there), ``line_no`` from 1, ``line``.

    Spark reads long files in blocks.  Lines are numbered within their block,
    after the number of lines in the blocks before it, so no task has to hold or
    pass through a whole file.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(root).getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop.Path(root)).toUri().getPath()
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.regexp_extract(path, rf"^(?:[^:/]+:)?(?://[^/]*)?\Q{folder.rstrip('/')}\E/(.*)$", 1)
    text = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(root)
    rows = text.select(below.alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    block = ["file_name", "block"]
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*block).agg(F.count("*").alias("n")).select(*block, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(*block).orderBy("at"))  # ids rise along a block
    numbered = rows.withColumn("at", F.monotonically_increasing_id()).withColumn("place", place)
    return numbered.join(counts, block).select("file_name", (F.col("before") + F.col("place")).cast("int").alias("line_no"), "line")

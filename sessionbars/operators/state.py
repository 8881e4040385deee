"""Run state as tables: outcomes history, inactive symbols and stored reports.

Completion state is an append-only ``outcomes`` table; "what is left to do"
is a query over it rather than a mutable file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionbars.operators.landing import SERIES


def latest_outcome(outcomes: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """The latest outcome per key by ``updated_at_utc`` (ties: larger ``outcome_id``).

    Redelivered identical rows do not change the result.
    """
    rest = [c for c in outcomes.columns if c not in keys]
    last = F.max_by(F.struct(*rest), F.struct("updated_at_utc", "outcome_id"))
    return outcomes.groupBy(*keys).agg(last.alias("_o")).select(*keys, "_o.*")


def latest_attempt(outcomes: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """The status of the last attempt per key, for outcomes of one run."""
    return outcomes.groupBy(*keys).agg(F.max_by("status", F.struct("attempt", "outcome_id")).alias("status"))


def pending_symbols(outcomes: DataFrame, target: Column, storage_format: str = "parquet") -> DataFrame:
    """Series whose latest outcome is not a success for ``target``; a restart redoes only them."""
    last = latest_outcome(outcomes.where(F.col("storage_format") == storage_format))
    done = (F.col("status") == "success") & (F.col("target_session_utc") == target)
    return last.select(*SERIES, F.col("status").alias("latest_status"), (~done).alias("pending"))


def run_summary(outcomes: DataFrame, target: Column) -> DataFrame:
    """Per price type: successful and failed series, added rows, and the run status.

    The run fails when any series of any price type failed.
    """
    last = latest_outcome(outcomes.where(F.col("target_session_utc") == target))
    ok = F.col("status") == "success"
    per = last.groupBy("data_type").agg(
        F.count_if(ok).cast("long").alias("successful_symbols"),
        F.count_if(~ok).cast("long").alias("failed_symbols"),
        F.coalesce(F.sum(F.when(ok, F.col("added_rows"))), F.lit(0)).cast("long").alias("added_rows"),
    )
    any_failed = per.agg(F.max(F.col("failed_symbols") > 0).alias("_failed")).withColumn("_k", F.lit(1))
    return per.withColumn("_k", F.lit(1)).join(F.broadcast(any_failed), "_k").select(
        "data_type", "successful_symbols", "failed_symbols", "added_rows",
        F.when(F.col("_failed"), "failed").otherwise("success").alias("run_status"),
    )


def run_failures(outcomes: DataFrame, target: Column) -> DataFrame:
    """Failed series of a run with their error, for the run report."""
    last = latest_outcome(outcomes.where(F.col("target_session_utc") == target))
    return last.where(F.col("status") != "success").select("symbol", "data_type", "status", "error")


def inactive_symbols(
    bars: DataFrame,
    checks: DataFrame,
    as_of: Column,
    stale_days: int = 30,
) -> DataFrame:
    """Symbols to skip: last bar at least ``stale_days`` old and confirmed inactive.

    The deciding status lookup is the latest one at or before ``as_of``
    (ties: larger ``check_id``); it must say inactive (any case or padding)
    and be no older than the last bar.  A failed lookup (NULL status) or no
    lookup keeps the symbol collected.
    """
    last = bars.groupBy("symbol").agg(F.max("timestamp").alias("last_bar_utc"))
    latest_check = (
        checks.where(F.col("checked_at_utc") <= as_of)
        .groupBy("symbol")
        .agg(F.max_by(F.struct("checked_at_utc", "status"), F.struct("checked_at_utc", "check_id")).alias("c"))
    )
    joined = last.join(latest_check, "symbol", "left")
    status = F.lower(F.regexp_replace(F.col("c.status"), r"\s", ""))
    skip = (
        (F.col("last_bar_utc") <= as_of - F.expr(f"INTERVAL {stale_days} DAYS"))
        & F.col("c").isNotNull()
        & F.coalesce(status == "inactive", F.lit(False))
        & (F.col("c.checked_at_utc") >= F.col("last_bar_utc"))
    )
    return joined.select("symbol", "last_bar_utc", F.coalesce(skip, F.lit(False)).alias("skip"))


def inactive_records(decisions: DataFrame, checks: DataFrame, as_of: Column) -> DataFrame:
    """The inactive-symbol records after a run: skipped symbols with their last bar and check time.

    A symbol whose deciding lookup says anything but inactive has no record;
    a failed lookup keeps no record either, so the symbol is collected.
    """
    latest_check = (
        checks.where(F.col("checked_at_utc") <= as_of)
        .groupBy("symbol")
        .agg(F.max_by(F.struct("checked_at_utc", "status"), F.struct("checked_at_utc", "check_id")).alias("c"))
    )
    return decisions.where("skip").join(latest_check, "symbol").select(
        "symbol", F.lit("inactive").alias("status"), "last_bar_utc", F.col("c.checked_at_utc").alias("checked_at_utc")
    )


def replace_report_rows(previous: DataFrame, current: DataFrame, key: str = "symbol") -> DataFrame:
    """Previous rows whose key the current run did not recompute, plus all current rows."""
    replaced = current.select(key).distinct()
    kept = previous.join(replaced, previous[key].eqNullSafe(replaced[key]), "left_anti")
    return kept.unionByName(current, allowMissingColumns=True)


def report_retention(
    reports: DataFrame,
    as_of: Column,
    summary_days: int = 365,
    detail_days: int = 30,
) -> DataFrame:
    """Keep summaries for a year and details for thirty days, counted from the folder date.

    Folders that are not a ``YYYY-MM-DD`` date (such as ``latest``) are kept.
    """
    folder_date = F.when(
        F.col("report_folder").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(F.col("report_folder"), "yyyy-MM-dd")
    )
    age = F.datediff(as_of, folder_date)
    keep = (
        folder_date.isNull()
        | (~F.col("detailed") & (age <= summary_days))
        | (F.col("detailed") & (age <= detail_days))
    )
    return reports.where(keep)


def failure_episodes(reports: DataFrame, report_name: str = "validation_summary") -> DataFrame:
    """Runs of failed reports of each output (symbol, price type and width), and when it recovered.

    Runs follow the output's own report dates, so a day without a report doesn't
    end one.  A date failed if any of its rows isn't ``ok``.  ``recovered_on`` is
    null while the output still fails.
    """
    output = ["symbol", "data_type", "bar_interval"]
    is_date = F.col("report_folder").rlike(r"^\d{4}-\d{2}-\d{2}$")
    day = F.when(is_date, F.try_to_date("report_folder", "yyyy-MM-dd"))
    rows = reports.where((F.col("report_name") == report_name) & ~F.col("detailed")).withColumn("day", day).where("day is not null")
    days = rows.groupBy(*output, "day").agg(F.bool_or(~F.col("status").eqNullSafe("ok")).alias("failed"))
    by_day = Window.partitionBy(*output).orderBy("day")
    first = F.col("failed") & ~F.coalesce(F.lag("failed").over(by_day), F.lit(False))
    tagged = days.select("*", F.lead("day").over(by_day).alias("next_day"), first.cast("int").alias("first"))
    tagged = tagged.withColumn("episode", F.sum("first").over(by_day)).where("failed")
    return tagged.groupBy(*output, "episode").agg(
        F.min("day").alias("first_failed"), F.max("day").alias("last_failed"),
        F.count("*").alias("failed_reports"), F.max_by("next_day", "day").alias("recovered_on"),
    ).drop("episode")

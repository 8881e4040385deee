"""Session settings shared by every job.

All bar timestamps are UTC instants.  Jobs pin the session time zone to UTC so
that rendering, date extraction and parsing of zone-less text agree on every
executor, and convert to exchange-local time explicitly where a rule needs it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only
    a local-mode session without one gets a fresh local folder; on a cluster a
    missing setting is an error, because a machine-local folder is not visible
    to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder before running jobs"
            )
        root = tempfile.mkdtemp(prefix="sessionbars-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one stored table ``{data_dir}/{name}.parquet``."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))

"""Session helpers: building a session and finding shared working folders.

Jobs that cut lineage (reliable checkpoints) or stage tables need a folder that
every executor can reach. The cluster names it in ``spark.checkpoint.dir``; the
helpers here read that setting and only fall back to a folder below the SQL
warehouse directory when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quaywise", conf: dict | None = None) -> SparkSession:
    """Return a session configured for the library's jobs.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and skew-join splitting protects the hot keys that event logs carry.
    Timestamps are read without a zone, so the session zone is pinned to UTC.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir``, else, locally, below the warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
    return f"{warehouse}/_quaywise"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name below the shared folder for one job run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def new_run_name(prefix: str) -> str:
    """A unique catalog name (database or table) for one job run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"

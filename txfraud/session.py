"""Session settings and the shared work folder.

Every job assumes a UTC session time zone: hours, dates and the wire time
format are defined in UTC.  Jobs that persist tables, models or streaming
checkpoints put them under the folder named by ``spark.checkpoint.dir``,
which on a cluster must be shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def builder(app_name: str = "txfraud", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time; its
    skew-join handling splits oversized partitions of hot keys.
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        b = b.master(master)
    return b


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which all time rules assume."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``; fails when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared folder; ``fresh`` appends a unique run id."""
    path = "/".join([checkpoint_root(spark), "txfraud", *parts])
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path

"""Readers and writers of the Parquet tables the jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfraud.schema import TRANSACTION_COLUMNS


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Scan a transaction table (local, HDFS or object-store path).

    Store credentials and endpoints come from the caller's session.
    """
    return spark.read.parquet(path).select(*TRANSACTION_COLUMNS)


def with_tx_date(df: DataFrame) -> DataFrame:
    """Append ``tx_date``, the UTC date of ``tx_datetime``."""
    from txfraud.functions.columns import utc_date

    return df.withColumn("tx_date", utc_date("tx_datetime"))


def write_transactions(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write cleaned rows as Parquet partitioned by ``tx_date``.

    Date partitions let later jobs prune whole days.  Rows arrive here
    hashed by transaction id, so every task would hold every day and write
    one small file per day; a ``rebalance`` on ``tx_date`` first gathers each
    day into partitions of AQE's advisory size (splitting a day that is
    larger), so files per day follow the day's size instead of the task
    count.  ``mode`` is the Spark save mode; the default never replaces an
    existing table, and a caller that owns ``path`` may pass "overwrite".
    """
    out = df if "tx_date" in df.columns else with_tx_date(df)
    out.hint("rebalance", "tx_date").write.mode(mode).partitionBy("tx_date").parquet(path)


def read_partitioned_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_transactions`, columns in order."""
    df = spark.read.parquet(path)
    return df.select(*TRANSACTION_COLUMNS, F.col("tx_date").cast("date"))

"""Publishing the transaction table as wire records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txfraud.plans.cleaning import transactions
from txfraud.session import work_path
from txfraud.sources.publish import publish_lines, to_wire_lines


def publish_transaction_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish every transaction row as a wire line to a text folder and log it."""
    target = target or work_path(spark, "publish_transaction_lines", fresh=True)
    lines = to_wire_lines(transactions(spark, root))
    publish_lines(spark, lines, f"{target}/lines", batch_log=f"{target}/batch_log")
    return lines

"""Profiles of raw line arrival: defects, redeliveries and delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txfraud.functions.columns import strip_outer_whitespace, utc_date

# Delay buckets in seconds, each closed below and open above.
DELAY_BUCKETS = [("0-10s", 0, 10), ("10s-1m", 10, 60), ("1m-1h", 60, 3600), ("1h-1d", 3600, 86400)]


def delay_micros(arrived: str = "arrived_at", event: str = "tx_datetime") -> Column:
    return F.unix_micros(F.col(arrived)) - F.unix_micros(F.col(event))


def delay_bucket(micros: Column) -> Column:
    expr = F.when(micros < 0, F.lit("early"))
    for name, lo, hi in DELAY_BUCKETS:
        expr = expr.when((micros >= lo * 1_000_000) & (micros < hi * 1_000_000), F.lit(name))
    return expr.otherwise(F.lit("1d+"))


def arrival_delay_profile(parsed: DataFrame) -> DataFrame:
    """Lines per (UTC arrival date, delay bucket) of well-formed timed lines."""
    rows = parsed.filter(~F.col("malformed") & F.col("tx_datetime").isNotNull())
    return (
        rows.select(
            utc_date("arrived_at").alias("arrival_date"),
            delay_bucket(delay_micros()).alias("bucket"),
        )
        .groupBy("arrival_date", "bucket")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def arrival_delay_quantiles(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact line count and approximate p50/p90/p99 delay (seconds) per file.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    one partial aggregate per task and one merge per file; with ``accuracy``
    10000 the rank error is at most n / 10000.
    """
    rows = parsed.filter(~F.col("malformed") & F.col("tx_datetime").isNotNull())
    q = F.percentile_approx(delay_micros().cast("double") / 1e6, [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "file_name",
            "lines",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def line_quality_profile(parsed: DataFrame) -> DataFrame:
    """Per file: lines, malformed, redelivered, unlabelled and late lines.

    A line is redelivered when its trimmed text equals that of a line with an
    earlier (arrived_at, line_id) anywhere.  Instead of ranking every line of
    a text (a popular text would land whole in one task), lines are first
    counted per (text, file) with a partial aggregate; the first arrival of
    each text is then found among its few per-file groups, and a file's
    redeliveries are its count minus the first arrivals it holds.
    """
    text = strip_outer_whitespace("value")
    good = ~F.col("malformed")
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("malformed")).alias("malformed_lines"),
        F.count_if(good & F.col("tx_fraud").isNull() & F.col("tx_fraud_scenario").isNull()).alias(
            "unlabelled_lines"
        ),
        F.count_if(good & (delay_micros() > 3_600_000_000)).alias("late_lines"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    groups = parsed.groupBy(text.alias("_text"), "file_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("arrived_at", "line_id")).alias("_first"),
    )
    by_text = Window.partitionBy("_text")
    firsts = groups.withColumn("_is_first", F.col("_first") == F.min("_first").over(by_text))
    redelivered = firsts.groupBy("file_name").agg(
        (F.sum("_n") - F.count_if("_is_first")).alias("redelivered_lines")
    )
    return per_file.join(redelivered, "file_name").select(
        "file_name", "lines", "malformed_lines", "redelivered_lines",
        "unlabelled_lines", "late_lines", "first_arrival", "last_arrival",
    )

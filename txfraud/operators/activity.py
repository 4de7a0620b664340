"""How customers use their cards: bursts of transactions, and active customers over any dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfraud.functions.columns import utc_date

SKETCH_SIZE = 14  # log2 of a sketch's registers: 16 kB a date and a standard error below 1 %


def bursts(df: DataFrame, pause_seconds: int = 3600) -> DataFrame:
    """Each customer's transactions grouped into bursts without a pause over ``pause_seconds``.

    A transaction exactly ``pause_seconds`` after the one before still belongs
    to its burst; a burst as a whole may last longer.  Rows without a customer
    are left out.  Tasks merge the bursts of their own rows before the shuffle,
    so a busy customer costs one row per task and burst.
    """
    df.sparkSession.conf.set("spark.sql.sessionWindow.merge.sessions.in.local.partition", "true")
    amount = F.col("tx_amount").cast("double")
    # A session ends just before its gap has passed, hence the microsecond.
    window = F.session_window("tx_datetime", f"{pause_seconds} seconds 1 microsecond")
    return (
        df.where("customer_id is not null")
        .groupBy("customer_id", window)
        .agg(
            F.min("tx_datetime").alias("burst_start"),
            F.max("tx_datetime").alias("burst_end"),
            F.count(F.lit(1)).alias("transactions"),
            F.size(F.collect_set("terminal_id")).cast("long").alias("terminals"),
            F.coalesce(F.sum(F.when(~F.isnan(amount), amount)), F.lit(0.0)).alias("amount"),
            F.count_if(F.col("tx_fraud") == 1).alias("frauds"),
        )
        .drop("session_window")
    )


def customers_by_day(df: DataFrame) -> DataFrame:
    """``day`` and ``customers``, a sketch of the distinct customers of that UTC date.

    A sketch has a bounded size however many customers there are, and sketches
    of several dates can be united: a customer then counts once.
    """
    rows = df.where("customer_id is not null").groupBy(utc_date("tx_datetime").alias("day"))
    return rows.agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def active_customers(days: DataFrame, last: int) -> DataFrame:
    """For every date of ``days``, the estimated customers of the ``last`` dates that end with it.

    ``days`` is the result of :func:`customers_by_day`.  Each sketch is united
    into the dates it still counts for; dates without a sketch give no row.
    """
    counted = days.select(F.explode(F.sequence("day", F.date_add("day", last - 1))).alias("day"), "customers")
    return (
        counted.join(days.select("day"), "day")
        .groupBy("day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers"))
    )

"""Data-quality profiles of stored transactions and the repair audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfraud.functions.columns import day_number, utc_date
from txfraud.operators.cleaning import TIE_BREAK, earliest_per_key, incomplete
from txfraud.schema import TRANSACTION_COLUMNS


def _defect_flags() -> dict:
    s, d = F.col("tx_time_seconds"), F.col("tx_time_days")
    return {
        "rows_with_null": incomplete(),
        "null_terminal_rows": F.col("terminal_id").isNull(),
        "null_datetime_rows": F.col("tx_datetime").isNull(),
        "bad_amount_rows": F.col("tx_amount").isNull() | F.isnan(F.col("tx_amount")),
        "negative_customer_rows": F.coalesce(F.col("customer_id") < 0, F.lit(False)),
        "wrong_day_rows": F.coalesce(s.isNotNull() & d.isNotNull() & (d != day_number(s)), F.lit(False)),
    }


def _distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct whole rows with their multiplicity ``_n``.

    Grouping keys normalise NaN, so NaN equals NaN and null equals null.
    The partial aggregate collapses copies inside each task before the
    shuffle, so a row repeated millions of times costs one shuffled row per
    task.
    """
    return df.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))


def quality_profile(df: DataFrame) -> DataFrame:
    """One row of defect counts over the stored history."""
    flags = _defect_flags()
    distinct = _distinct_rows(df)
    weighted = {k: F.sum(F.when(v, F.col("_n")).otherwise(0)) for k, v in flags.items()}
    per_id = distinct.groupBy("transaction_id").agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[e.alias(k) for k, e in weighted.items()],
    )
    out = per_id.agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum("_distinct").cast("bigint").alias("_distinct_rows"),
        *[F.sum(k).cast("bigint").alias(k) for k in flags],
    )
    return out.select(
        "rows",
        "distinct_ids",
        (F.col("rows") - F.col("distinct_ids")).alias("repeated_id_rows"),
        (F.col("rows") - F.col("_distinct_rows")).alias("exact_copy_rows"),
        "rows_with_null",
        "null_terminal_rows",
        "null_datetime_rows",
        "negative_customer_rows",
        "wrong_day_rows",
    )


def quality_by_day(df: DataFrame) -> DataFrame:
    """Defect counts per UTC day, plus a null-day row for rows without a time."""
    flags = _defect_flags()
    names = ["null_terminal_rows", "bad_amount_rows", "negative_customer_rows", "wrong_day_rows"]
    distinct = _distinct_rows(df).withColumn("day", utc_date("tx_datetime"))
    return distinct.groupBy("day").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        *[F.sum(F.when(flags[k], F.col("_n")).otherwise(0)).cast("bigint").alias(k) for k in names],
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def repair_audit(df: DataFrame) -> DataFrame:
    """Every value the repair recipe changes, with old and new value as text.

    Picks the same row per id as the repair recipe (terminal filled before
    the tie-break, rows without time dropped), then lists filled terminals,
    sign-fixed customers and replaced day numbers.
    """
    kept = earliest_per_key(
        df.withColumn("_terminal_in", F.col("terminal_id"))
        .withColumn("terminal_id", F.coalesce(F.col("terminal_id"), F.lit(0).cast("bigint")))
        .filter(F.col("tx_datetime").isNotNull()),
        "transaction_id",
        ["tx_datetime", *TIE_BREAK],
        ["_terminal_in", "customer_id", "tx_time_seconds", "tx_time_days"],
    )
    c, s, d = F.col("customer_id"), F.col("tx_time_seconds"), F.col("tx_time_days")
    fixed_day = day_number(s)

    def change(name, cond, old, new):
        return F.when(
            cond,
            F.struct(
                F.lit(name).alias("column"),
                old.cast("string").alias("old_value"),
                new.cast("string").alias("new_value"),
            ),
        )

    changes = F.array(
        change("terminal_id", F.col("_terminal_in").isNull(), F.lit(None), F.lit(0)),
        change("customer_id", F.coalesce(c < 0, F.lit(False)), c, F.try_multiply(c, F.lit(-1))),
        change(
            "tx_time_days",
            F.coalesce(s.isNotNull() & d.isNotNull() & (d != fixed_day), F.lit(False)),
            d,
            fixed_day,
        ),
    )
    return (
        kept.select("transaction_id", F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c"))
        .select("transaction_id", "c.column", "c.old_value", "c.new_value")
    )

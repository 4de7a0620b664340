"""Transaction cleaning: fill, drop, deduplicate and repair.

Two recipes exist and give different rows on purpose:

* ``strict`` (training data): drop incomplete rows, then keep one row per
  ``transaction_id``; no value changes.
* ``repair`` (what the stream does): fill missing terminals with 0, drop
  rows without a time, keep one row per id, then fix negative customer ids
  and wrong day numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfraud.functions.columns import day_number
from txfraud.schema import TRANSACTION_COLUMNS

# Tie-break order after the event time when one id has several rows.
TIE_BREAK = [
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_time_seconds",
    "tx_time_days",
    "tx_fraud",
    "tx_fraud_scenario",
]


def fill_terminal(df: DataFrame) -> DataFrame:
    """A missing ``terminal_id`` becomes 0, the unknown-terminal value."""
    return df.withColumn("terminal_id", F.coalesce(F.col("terminal_id"), F.lit(0).cast("bigint")))


def drop_missing_datetime(df: DataFrame) -> DataFrame:
    """Drop rows without an event time."""
    return df.filter(F.col("tx_datetime").isNotNull())


def incomplete(cols: list[str] = TRANSACTION_COLUMNS) -> Column:
    """True when any of ``cols`` is null or the amount is NaN."""
    cond = F.isnan(F.col("tx_amount"))
    for c in cols:
        cond = cond | F.col(c).isNull()
    return F.coalesce(cond, F.lit(True))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows where none of the nine columns is null and the amount is not NaN."""
    return df.filter(~incomplete())


def earliest_per_key(df: DataFrame, key: str, order: list[str | Column], keep: list[str]) -> DataFrame:
    """One row per ``key``: the smallest by ``order`` (nulls first, NaN largest).

    Expressed as ``min(struct(order..., keep...))`` per key, a sort-based
    aggregate with a map-side partial step: each task collapses its copies
    before the shuffle, so a key holding a large share of rows is reduced
    locally instead of landing whole on one reducer.  The result does not
    depend on row order or partitioning.  A column that ``order`` names is
    carried once, for the order and for the output.
    """
    named = [o for o in order if isinstance(o, str)]
    fields = [F.col(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c) for c in keep if c not in named]
    return (
        df.groupBy(key)
        .agg(F.min(F.struct(*fields)).alias("_r"))
        .select(F.col(key), *[F.col(f"_r.{c}").alias(c) for c in keep])
    )


def dedup_transactions(df: DataFrame) -> DataFrame:
    """One row per ``transaction_id``, unchanged: the earliest ``tx_datetime``.

    A missing time counts as latest; remaining ties go to the smallest
    customer, terminal, amount, seconds, days, label and scenario, nulls
    first.  Exact copies collapse to one row.
    """
    order = [F.col("tx_datetime").isNull(), "tx_datetime", *TIE_BREAK]
    keep = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"]
    out = earliest_per_key(df, "transaction_id", order, keep)
    return out.select(*TRANSACTION_COLUMNS)


def repair_customer_id(df: DataFrame) -> DataFrame:
    """Negative customer ids are sign errors: use the absolute value.

    The smallest int has no positive twin; it becomes null instead of
    raising under ANSI arithmetic.
    """
    c = F.col("customer_id")
    return df.withColumn("customer_id", F.when(c < 0, F.try_multiply(c, F.lit(-1))).otherwise(c))


def repair_time_days(df: DataFrame) -> DataFrame:
    """Set ``tx_time_days`` to floor(seconds / 86400) where both exist and differ."""
    s, d = F.col("tx_time_seconds"), F.col("tx_time_days")
    fixed = day_number(s)
    return df.withColumn(
        "tx_time_days",
        F.when(s.isNotNull() & d.isNotNull() & (d != fixed), fixed).otherwise(d),
    )


def clean_transactions(df: DataFrame, profile: str = "repair") -> DataFrame:
    """Apply one of the two cleaning recipes; see the module docstring."""
    if profile == "strict":
        return df.transform(drop_incomplete).transform(dedup_transactions)
    if profile == "repair":
        return (
            df.transform(fill_terminal)
            .transform(drop_missing_datetime)
            .transform(dedup_transactions)
            .transform(repair_customer_id)
            .transform(repair_time_days)
        )
    raise ValueError(f"unknown cleaning profile {profile!r}; use 'strict' or 'repair'")


def filter_class(df: DataFrame, label: str = "tx_fraud", value: int = 1) -> DataFrame:
    """Rows of one class; other labels and nulls fall out."""
    return df.filter(F.col(label) == value)


def labelled(df: DataFrame, label: str = "tx_fraud") -> DataFrame:
    """Rows whose label is 0 or 1."""
    return df.filter(F.col(label).isin(0, 1))

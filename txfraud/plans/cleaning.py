"""Cleaning jobs over a folder of input tables.

Each job takes the session and the folder holding ``transactions.parquet``
and returns a DataFrame.  Jobs that persist their result write it under
``out`` (or a fresh folder under ``spark.checkpoint.dir``) and return the
table read back, which also cuts the lineage for later steps.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the input tables; the test-suite compares both engines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfraud.operators import cleaning
from txfraud.session import use_utc, work_path
from txfraud.sources.tables import (
    read_partitioned_transactions,
    read_table,
    with_tx_date,
    write_transactions,
)

_TIE_ORDER = (
    "customer_id NULLS FIRST, terminal_id NULLS FIRST, tx_amount NULLS FIRST, "
    "tx_time_seconds NULLS FIRST, tx_time_days NULLS FIRST, tx_fraud NULLS FIRST, "
    "tx_fraud_scenario NULLS FIRST"
)

# Repair recipe: fill terminal, drop missing time, earliest row per id, fix ids and days.
REPAIRED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, tx_datetime,
       CASE WHEN customer_id = -2147483648 THEN NULL
            WHEN customer_id < 0 THEN -customer_id ELSE customer_id END AS customer_id,
       terminal_id, tx_amount, tx_time_seconds,
       CASE WHEN tx_time_seconds IS NOT NULL AND tx_time_days IS NOT NULL
                 AND tx_time_days <> CAST(floor(tx_time_seconds / 86400.0) AS INTEGER)
            THEN CAST(floor(tx_time_seconds / 86400.0) AS INTEGER)
            ELSE tx_time_days END AS tx_time_days,
       tx_fraud, tx_fraud_scenario
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY tx_datetime, {_TIE_ORDER}) AS rn
  FROM (SELECT transaction_id, tx_datetime, customer_id,
               coalesce(terminal_id, 0) AS terminal_id, tx_amount, tx_time_seconds,
               tx_time_days, tx_fraud, tx_fraud_scenario
        FROM transactions WHERE tx_datetime IS NOT NULL) filled
) ranked
WHERE rn = 1
"""

# Strict recipe: complete rows only, earliest row per id, values unchanged.
STRICT_TRANSACTIONS_SQL = f"""
SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds,
       tx_time_days, tx_fraud, tx_fraud_scenario,
       CAST(tx_datetime AT TIME ZONE 'UTC' AS DATE) AS tx_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY tx_datetime, {_TIE_ORDER}) AS rn
  FROM transactions
  WHERE transaction_id IS NOT NULL AND tx_datetime IS NOT NULL AND customer_id IS NOT NULL
    AND terminal_id IS NOT NULL AND tx_amount IS NOT NULL AND NOT isnan(tx_amount)
    AND tx_time_seconds IS NOT NULL AND tx_time_days IS NOT NULL AND tx_fraud IS NOT NULL
    AND tx_fraud_scenario IS NOT NULL
) ranked
WHERE rn = 1
"""

# Earliest row per id, a missing time counting as latest, values unchanged.
DEDUPLICATED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds,
       tx_time_days, tx_fraud, tx_fraud_scenario
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY tx_datetime NULLS LAST, {_TIE_ORDER}) AS rn
  FROM transactions
) ranked
WHERE rn = 1
"""

COMPLETE_TRANSACTIONS_SQL = """
SELECT * FROM transactions
WHERE transaction_id IS NOT NULL AND tx_datetime IS NOT NULL AND customer_id IS NOT NULL
  AND terminal_id IS NOT NULL AND tx_amount IS NOT NULL AND NOT isnan(tx_amount)
  AND tx_time_seconds IS NOT NULL AND tx_time_days IS NOT NULL AND tx_fraud IS NOT NULL
  AND tx_fraud_scenario IS NOT NULL
"""


def transactions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "transactions")


def repaired(spark: SparkSession, root: str) -> DataFrame:
    """Transactions cleaned by the repair recipe (lazy, not persisted)."""
    return cleaning.clean_transactions(transactions(spark, root), "repair")


def strict(spark: SparkSession, root: str) -> DataFrame:
    """Transactions cleaned by the strict recipe (lazy, not persisted)."""
    return cleaning.clean_transactions(transactions(spark, root), "strict")


def clean_batch_repair(spark: SparkSession, root: str, out: str | None = None,
                       mode: str = "errorifexists") -> DataFrame:
    """Repair-clean the history and write it as a Parquet table.

    One shuffle (the per-id aggregate); fill and drop run before it, the
    id and day repairs after it, all in the same stages.  Without ``out`` a
    fresh folder under ``spark.checkpoint.dir`` is used; ``mode`` is the save
    mode for a given ``out``.
    """
    out = out or work_path(spark, "clean_batch_repair", fresh=True)
    repaired(spark, root).write.mode(mode).parquet(out)
    return spark.read.parquet(out)


def clean_batch_strict(spark: SparkSession, root: str, out: str | None = None,
                       mode: str = "errorifexists") -> DataFrame:
    """Strict-clean the history and write it partitioned by ``tx_date``.

    The table is written whole, never appended, so rerunning cannot add the
    same rows twice: without ``out`` each run gets a fresh folder, and a
    caller that owns ``out`` passes ``mode="overwrite"`` to replace it.
    Running the job on its own output returns the same rows.
    """
    out = out or work_path(spark, "clean_batch_strict", fresh=True)
    write_transactions(with_tx_date(strict(spark, root)), out, mode=mode)
    return read_partitioned_transactions(spark, out)


def dedup_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one unchanged row per transaction id, the earliest."""
    return cleaning.dedup_transactions(transactions(spark, root))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Every complete row, repeats kept."""
    return cleaning.drop_incomplete(transactions(spark, root))


"""Descriptive jobs over cleaned transactions: features, rates, profiles.

Every job reads ``transactions.parquet`` under ``root``; the ``*_SQL``
constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txfraud.operators import features, quality
from txfraud.plans.cleaning import REPAIRED_TRANSACTIONS_SQL, repaired, transactions
from txfraud.session import work_path

_HOUR = "CAST(hour(tx_datetime AT TIME ZONE 'UTC') AS INTEGER)"
_TIME_OF_DAY = (
    "CASE WHEN {h} BETWEEN 6 AND 11 THEN 1 WHEN {h} BETWEEN 12 AND 17 THEN 2 "
    "WHEN {h} BETWEEN 18 AND 23 THEN 3 ELSE 4 END"
)
_ZERO = "CASE WHEN terminal_id = 0 THEN 1 ELSE 0 END"

# Model features of each repaired transaction.
FRAUD_FEATURES_SQL = f"""
WITH r AS ({REPAIRED_TRANSACTIONS_SQL})
SELECT transaction_id, {_HOUR} AS tx_hour, {_ZERO} AS is_zero_terminal,
       {_TIME_OF_DAY.format(h=_HOUR)} AS time_of_day, tx_amount, tx_time_seconds, tx_fraud
FROM r
"""


def add_fraud_features(spark: SparkSession, root: str) -> DataFrame:
    """Hour, zero-terminal flag and time-of-day bin per repaired transaction."""
    return features.add_features(repaired(spark, root)).select(
        "transaction_id", "tx_hour", "is_zero_terminal", "time_of_day",
        "tx_amount", "tx_time_seconds", "tx_fraud",
    )


# Class counts of the repaired history.
CLASS_BALANCE_SQL = f"""
WITH r AS ({REPAIRED_TRANSACTIONS_SQL})
SELECT count(*) FILTER (WHERE tx_fraud = 0) AS legit_rows,
       count(*) FILTER (WHERE tx_fraud = 1) AS fraud_rows,
       count(*) FILTER (WHERE tx_fraud IS NULL OR tx_fraud NOT IN (0, 1)) AS unlabelled_rows,
       CASE WHEN count(*) FILTER (WHERE tx_fraud = 0) > 0
            THEN (count(*) FILTER (WHERE tx_fraud = 1))::DOUBLE / count(*) FILTER (WHERE tx_fraud = 0)
       END AS fraud_to_legit
FROM r
"""


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Legitimate, fraud and unlabelled counts and their ratio."""
    return features.class_balance(repaired(spark, root))


# Fraud rate by zero-terminal flag and time of day.
FRAUD_RATE_BY_SEGMENT_SQL = f"""
WITH f AS ({FRAUD_FEATURES_SQL})
SELECT is_zero_terminal, time_of_day, count(*) AS rows,
       count(*) FILTER (WHERE tx_fraud = 1) AS fraud_rows,
       avg(CASE WHEN tx_fraud IN (0, 1) THEN tx_fraud END) AS fraud_rate
FROM f GROUP BY is_zero_terminal, time_of_day
"""


def fraud_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Rows, frauds and fraud rate per (zero-terminal flag, time of day)."""
    df = features.add_features(repaired(spark, root))
    return features.fraud_rate_by(df, "is_zero_terminal", "time_of_day").select(
        "is_zero_terminal", "time_of_day", "rows", "fraud_rows", "fraud_rate"
    )


# Fraud rate by UTC hour of day.
FRAUD_RATE_BY_HOUR_SQL = f"""
WITH f AS ({FRAUD_FEATURES_SQL})
SELECT tx_hour, time_of_day, count(*) AS rows,
       count(*) FILTER (WHERE tx_fraud = 1) AS fraud_rows,
       avg(CASE WHEN tx_fraud IN (0, 1) THEN tx_fraud END) AS fraud_rate
FROM f GROUP BY tx_hour, time_of_day
"""


def fraud_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rows, frauds and fraud rate per UTC hour."""
    df = features.add_features(repaired(spark, root))
    return features.fraud_rate_by(df, "tx_hour", "time_of_day").select(
        "tx_hour", "time_of_day", "rows", "fraud_rows", "fraud_rate"
    )


# Daily totals of the repaired history.
DAILY_FRAUD_SUMMARY_SQL = f"""
WITH r AS ({REPAIRED_TRANSACTIONS_SQL})
SELECT CAST(tx_datetime AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE tx_fraud = 1) AS frauds,
       coalesce(sum(tx_amount::DOUBLE) FILTER (WHERE NOT isnan(tx_amount)), 0) AS amount,
       coalesce(sum(tx_amount::DOUBLE) FILTER (WHERE tx_fraud = 1 AND NOT isnan(tx_amount)), 0)
         AS fraud_amount,
       count(DISTINCT customer_id) AS customers, count(DISTINCT terminal_id) AS terminals
FROM r GROUP BY 1
"""


def daily_fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: volume, frauds, amounts, active customers and terminals."""
    return features.daily_summary(repaired(spark, root))


# Volume and amounts per fraud scenario code.
SCENARIO_BREAKDOWN_SQL = f"""
WITH r AS ({REPAIRED_TRANSACTIONS_SQL}),
s AS (
  SELECT tx_fraud_scenario, count(*) AS rows, count(*) FILTER (WHERE tx_fraud = 1) AS fraud_rows,
         avg(tx_amount::DOUBLE) FILTER (WHERE NOT isnan(tx_amount)) AS mean_amount
  FROM r GROUP BY tx_fraud_scenario)
SELECT *, CASE WHEN sum(fraud_rows) OVER () > 0
               THEN fraud_rows / sum(fraud_rows) OVER () END AS share_of_frauds
FROM s
"""


def scenario_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Rows, frauds, mean amount and share of frauds per scenario code."""
    return features.scenario_breakdown(repaired(spark, root))


# Per-terminal fraud rates with a null-terminal total row.
TERMINAL_FRAUD_RATES_SQL = f"""
WITH r AS ({REPAIRED_TRANSACTIONS_SQL}),
l AS (SELECT terminal_id, tx_fraud FROM r WHERE tx_fraud IN (0, 1))
SELECT terminal_id, count(*) AS labelled_rows, count(*) FILTER (WHERE tx_fraud = 1) AS fraud_rows,
       (count(*) FILTER (WHERE tx_fraud = 1))::DOUBLE / count(*) AS percent_fraud_on_terminal
FROM l GROUP BY ROLLUP (terminal_id)
"""


def terminal_fraud_rates(spark: SparkSession, root: str, out: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """Per-terminal fraud rates and the global fallback, written as a lookup table."""
    out = out or work_path(spark, "terminal_fraud_rates", fresh=True)
    features.terminal_fraud_rates(repaired(spark, root)).write.mode(mode).parquet(out)
    return spark.read.parquet(out)


# The twenty riskiest terminals with at least 100 labelled rows.
TERMINAL_RISK_TOP_SQL = f"""
WITH t AS ({TERMINAL_FRAUD_RATES_SQL})
SELECT CAST(row_number() OVER (ORDER BY percent_fraud_on_terminal DESC, labelled_rows DESC,
                                        terminal_id) AS INTEGER) AS rank,
       terminal_id, labelled_rows, fraud_rows, percent_fraud_on_terminal
FROM t WHERE terminal_id IS NOT NULL AND labelled_rows >= 100
ORDER BY rank LIMIT 20
"""


def terminal_risk_top(spark: SparkSession, root: str, min_rows: int = 100, k: int = 20) -> DataFrame:
    """The ``k`` terminals with the highest fraud rate among those with enough history.

    ``orderBy().limit()`` plans a per-partition top-k followed by a merge of
    k rows per task; only the final k rows are ranked.
    """
    rates = features.terminal_fraud_rates(repaired(spark, root))
    order = [
        F.col("percent_fraud_on_terminal").desc(),
        F.col("labelled_rows").desc(),
        F.col("terminal_id").asc(),
    ]
    top = (
        rates.filter(F.col("terminal_id").isNotNull() & (F.col("labelled_rows") >= min_rows))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "terminal_id", "labelled_rows", "fraud_rows", "percent_fraud_on_terminal",
    )


_WRONG_DAY = (
    "(tx_time_seconds IS NOT NULL AND tx_time_days IS NOT NULL "
    "AND tx_time_days <> CAST(floor(tx_time_seconds / 86400.0) AS INTEGER))"
)
_ANY_NULL = (
    "(transaction_id IS NULL OR tx_datetime IS NULL OR customer_id IS NULL OR terminal_id IS NULL "
    "OR tx_amount IS NULL OR isnan(tx_amount) OR tx_time_seconds IS NULL OR tx_time_days IS NULL "
    "OR tx_fraud IS NULL OR tx_fraud_scenario IS NULL)"
)

# Defect counts of the stored history.
QUALITY_PROFILE_SQL = f"""
SELECT count(*) AS rows, count(DISTINCT transaction_id) AS distinct_ids,
       count(*) - count(DISTINCT transaction_id) AS repeated_id_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS exact_copy_rows,
       count(*) FILTER (WHERE {_ANY_NULL}) AS rows_with_null,
       count(*) FILTER (WHERE terminal_id IS NULL) AS null_terminal_rows,
       count(*) FILTER (WHERE tx_datetime IS NULL) AS null_datetime_rows,
       count(*) FILTER (WHERE customer_id < 0) AS negative_customer_rows,
       count(*) FILTER (WHERE {_WRONG_DAY}) AS wrong_day_rows
FROM transactions
"""


def quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row of defect counts over the stored history."""
    return quality.quality_profile(transactions(spark, root))


# Defect counts per UTC day of the stored history.
QUALITY_BY_DAY_SQL = f"""
WITH d AS (SELECT *, CAST(tx_datetime AT TIME ZONE 'UTC' AS DATE) AS day FROM transactions),
u AS (SELECT day, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM d) GROUP BY day)
SELECT d.day, count(*) AS rows,
       count(*) FILTER (WHERE terminal_id IS NULL) AS null_terminal_rows,
       count(*) FILTER (WHERE tx_amount IS NULL OR isnan(tx_amount)) AS bad_amount_rows,
       count(*) FILTER (WHERE customer_id < 0) AS negative_customer_rows,
       count(*) FILTER (WHERE {_WRONG_DAY}) AS wrong_day_rows,
       count(*) - any_value(u.distinct_rows) AS repeated_rows
FROM d JOIN u ON d.day IS NOT DISTINCT FROM u.day
GROUP BY d.day
"""


def quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Defect counts per UTC day; rows without a time form the null day."""
    return quality.quality_by_day(transactions(spark, root))


# Values the repair recipe changes.
REPAIR_AUDIT_SQL = f"""
WITH k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY tx_datetime,
             customer_id NULLS FIRST, coalesce(terminal_id, 0), tx_amount NULLS FIRST,
             tx_time_seconds NULLS FIRST, tx_time_days NULLS FIRST, tx_fraud NULLS FIRST,
             tx_fraud_scenario NULLS FIRST, terminal_id NULLS FIRST) AS rn
    FROM transactions WHERE tx_datetime IS NOT NULL) WHERE rn = 1)
SELECT transaction_id, 'terminal_id' AS column, NULL::VARCHAR AS old_value, '0' AS new_value
FROM k WHERE terminal_id IS NULL
UNION ALL
SELECT transaction_id, 'customer_id', customer_id::VARCHAR,
       CASE WHEN customer_id = -2147483648 THEN NULL ELSE (-customer_id)::VARCHAR END
FROM k WHERE customer_id < 0
UNION ALL
SELECT transaction_id, 'tx_time_days', tx_time_days::VARCHAR,
       CAST(floor(tx_time_seconds / 86400.0) AS INTEGER)::VARCHAR
FROM k WHERE {_WRONG_DAY}
"""


def repair_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row per value the repair recipe changes, old and new as text."""
    return quality.repair_audit(transactions(spark, root))

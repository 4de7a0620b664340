"""Split, rebalance and resample jobs over strict-cleaned transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfraud.operators import features, sampling
from txfraud.plans.cleaning import STRICT_TRANSACTIONS_SQL, strict


def _u(salt_sql: str) -> str:
    return (
        f"(CAST(concat('0x', substr(md5(concat({salt_sql}, ':', CAST(transaction_id AS VARCHAR))), 1, 8))"
        " AS BIGINT) / 4294967296.0)"
    )


# Reproducible 80/20 split by hashed id.
RANDOM_SPLIT_SQL = f"""
SELECT transaction_id, CASE WHEN {_u("'split'")} < 0.2 THEN 'test' ELSE 'train' END AS side
FROM ({STRICT_TRANSACTIONS_SQL})
"""


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """train/test side per strict-cleaned transaction, by hashed id."""
    return sampling.split_side(strict(spark, root)).select("transaction_id", "side")


def random_split_native(spark: SparkSession, root: str) -> DataFrame:
    """train/test side per transaction from Spark's seeded generator (seed 29).

    One pass over the rows: each row draws once, so the sides are disjoint
    and complete by construction.
    """
    return sampling.split_side(strict(spark, root), method="native").select("transaction_id", "side")


# Per-class 80/20 split by hashed id salted with the label.
STRATIFIED_SPLIT_SQL = f"""
SELECT transaction_id, tx_fraud,
       CASE WHEN {_u("concat('split:', CAST(tx_fraud AS VARCHAR))")} < 0.2 THEN 'test' ELSE 'train' END AS side
FROM ({STRICT_TRANSACTIONS_SQL}) WHERE tx_fraud IN (0, 1)
"""


def stratified(spark: SparkSession, root: str) -> DataFrame:
    return sampling.stratified_side(strict(spark, root))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """train/test side per labelled transaction, split within each class."""
    return stratified(spark, root).select("transaction_id", "tx_fraud", "side")


# Training rows after keeping all frauds and a matching share of legitimate rows.
DOWNSAMPLE_MAJORITY_SQL = f"""
WITH s AS ({STRATIFIED_SPLIT_SQL}),
t AS (SELECT * FROM s WHERE side = 'train'),
c AS (SELECT least(1.0, (count(*) FILTER (WHERE tx_fraud = 1))::DOUBLE
                        / (count(*) FILTER (WHERE tx_fraud = 0))) AS ratio FROM t)
SELECT transaction_id, tx_fraud FROM t, c
WHERE tx_fraud = 1 OR {_u("'down'")} < c.ratio
"""


def downsample_majority(spark: SparkSession, root: str) -> DataFrame:
    """Rebalanced training rows: all frauds, legitimate rows at the fraud ratio."""
    train = stratified(spark, root).filter(F.col("side") == "train")
    return sampling.downsample_majority(train).select("transaction_id", "tx_fraud")


_U_BOOT = _u("concat('boot:29:', CAST(r AS VARCHAR))")
_POISSON = " + ".join(
    f"CASE WHEN {_U_BOOT} >= {t} THEN 1 ELSE 0 END"
    for t in ("0.818730753", "0.982476904", "0.998851519", "0.999943160", "0.999997742")
)

# Poisson(0.2) bootstrap weights of the test rows, ten replicates.
BOOTSTRAP_SAMPLES_SQL = f"""
SELECT * FROM (
  SELECT CAST(r AS INTEGER) AS replicate, transaction_id, CAST({_POISSON} AS INTEGER) AS weight
  FROM ({STRATIFIED_SPLIT_SQL}) s, range(10) t(r) WHERE side = 'test')
WHERE weight > 0
"""


def bootstrap_samples(spark: SparkSession, root: str, replicates: int = 10) -> DataFrame:
    """Bootstrap resamples of the test rows as (replicate, id, weight)."""
    test = stratified(spark, root).filter(F.col("side") == "test")
    return sampling.bootstrap_weights(test, replicates).select(
        F.col("replicate").cast("int"), "transaction_id", "weight"
    )


# Terminal fraud rate of each test row, from labelled training rows only.
TERMINAL_RATE_FEATURE_JOIN_SQL = f"""
WITH s AS (SELECT *, CASE WHEN {_u("'split'")} < 0.2 THEN 'test' ELSE 'train' END AS side
           FROM ({STRICT_TRANSACTIONS_SQL})),
tr AS (SELECT terminal_id, (count(*) FILTER (WHERE tx_fraud = 1))::DOUBLE / count(*) AS rate
       FROM s WHERE side = 'train' AND tx_fraud IN (0, 1) GROUP BY terminal_id),
g AS (SELECT (count(*) FILTER (WHERE tx_fraud = 1))::DOUBLE / count(*) AS rate
      FROM s WHERE side = 'train' AND tx_fraud IN (0, 1))
SELECT s.transaction_id, s.terminal_id, coalesce(tr.rate, g.rate) AS percent_fraud_on_terminal,
       tr.rate IS NOT NULL AS seen
FROM s LEFT JOIN tr ON s.terminal_id = tr.terminal_id, g
WHERE s.side = 'test'
"""


def terminal_rate_feature_join(spark: SparkSession, root: str) -> DataFrame:
    """Each test row's terminal fraud rate learned from training rows only."""
    sides = sampling.split_side(strict(spark, root))
    train = sides.filter(F.col("side") == "train")
    test = sides.filter(F.col("side") == "test")
    rates = features.terminal_fraud_rates(train)
    return features.attach_terminal_rate(test, rates).select(
        "transaction_id", "terminal_id", "percent_fraud_on_terminal", "seen"
    )

"""Evaluation jobs on a fixed rule-based score.

The score stands in for a model so that AUC, confusion and threshold code
can be checked exactly: round(amount * 100) + 6000 on terminal 0 + 4000
before 06:00 UTC.  Rows are repair-cleaned transactions labelled 0 or 1
with a usable amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfraud.functions.columns import fixed_score
from txfraud.operators import evaluation, features, sampling
from txfraud.plans.cleaning import REPAIRED_TRANSACTIONS_SQL, repaired

PREDICT_ABOVE = 12000

# Repaired, labelled rows with a usable amount and the fixed score.
SCORED_TRANSACTIONS_SQL = f"""
SELECT *, CAST(round(CAST(tx_amount AS DOUBLE) * 100) AS BIGINT)
          + CASE WHEN terminal_id = 0 THEN 6000 ELSE 0 END
          + CASE WHEN hour(tx_datetime AT TIME ZONE 'UTC') < 6 THEN 4000 ELSE 0 END AS score
FROM ({REPAIRED_TRANSACTIONS_SQL})
WHERE tx_fraud IN (0, 1) AND tx_amount IS NOT NULL AND NOT isnan(tx_amount)
"""


def scored(spark: SparkSession, root: str) -> DataFrame:
    df = repaired(spark, root)
    amt = F.col("tx_amount")
    return df.filter(F.col("tx_fraud").isin(0, 1) & amt.isNotNull() & ~F.isnan(amt)).withColumn(
        "score", fixed_score()
    )


def _auc_sql(source: str, by: list[str]) -> str:
    part = f"PARTITION BY {', '.join(by)} " if by else ""
    sel = "".join(f"{b}, " for b in by)
    grp = f"GROUP BY {', '.join(by)}" if by else ""
    w = "weight" if "weight" in source else "1"
    return f"""
WITH s AS ({source}),
g AS (SELECT {sel}score, sum(CASE WHEN tx_fraud = 1 THEN {w} ELSE 0 END) AS p,
             sum(CASE WHEN tx_fraud = 0 THEN {w} ELSE 0 END) AS n
      FROM s GROUP BY {sel}score),
c AS (SELECT *, coalesce(sum(n) OVER ({part}ORDER BY score
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM g)
SELECT {sel}CAST(sum(p) AS BIGINT) AS positives, CAST(sum(n) AS BIGINT) AS negatives,
       CASE WHEN sum(p) > 0 AND sum(n) > 0
            THEN sum(p * (nb + n / 2.0)) / (CAST(sum(p) AS DOUBLE) * CAST(sum(n) AS DOUBLE)) END AS roc_auc
FROM c {grp}
"""


# Exact ROC AUC of the fixed score.
ROC_AUC_FIXED_SCORE_SQL = _auc_sql(SCORED_TRANSACTIONS_SQL, [])


def roc_auc_fixed_score(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the fixed score over repaired labelled rows."""
    return evaluation.roc_auc(scored(spark, root)).select(
        F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), "roc_auc"
    )


def roc_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC with the score summarised in at most 1,000 quantile bins."""
    return evaluation.binned_roc_auc(scored(spark, root), bins=1000)


_SEGMENTED = f"""
SELECT *, CASE WHEN terminal_id = 0 THEN 1 ELSE 0 END AS is_zero_terminal,
       CASE WHEN hour(tx_datetime AT TIME ZONE 'UTC') BETWEEN 6 AND 11 THEN 1
            WHEN hour(tx_datetime AT TIME ZONE 'UTC') BETWEEN 12 AND 17 THEN 2
            WHEN hour(tx_datetime AT TIME ZONE 'UTC') BETWEEN 18 AND 23 THEN 3 ELSE 4 END AS time_of_day
FROM ({SCORED_TRANSACTIONS_SQL})
"""

# Exact ROC AUC of the fixed score per zero-terminal and time-of-day segment.
ROC_AUC_BY_SEGMENT_SQL = _auc_sql(_SEGMENTED, ["is_zero_terminal", "time_of_day"])


def roc_auc_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC within each zero-terminal / time-of-day segment."""
    df = features.add_features(scored(spark, root))
    by = ["is_zero_terminal", "time_of_day"]
    return evaluation.roc_auc(df, by=by).select(
        *by, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), "roc_auc"
    )


_U_BOOT = (
    "CAST(concat('0x', substr(md5(concat('boot:29:', CAST(r AS VARCHAR), ':', CAST(transaction_id AS VARCHAR))),"
    " 1, 8)) AS BIGINT) / 4294967296.0"
)
_POISSON = " + ".join(
    f"CASE WHEN {_U_BOOT} >= {t} THEN 1 ELSE 0 END"
    for t in ("0.818730753", "0.982476904", "0.998851519", "0.999943160", "0.999997742")
)

_WEIGHTED = f"""
SELECT * FROM (
  SELECT s.*, r AS replicate, {_POISSON} AS weight
  FROM ({SCORED_TRANSACTIONS_SQL}) s, range(10) t(r))
WHERE weight > 0
"""

# Weighted exact ROC AUC of the fixed score per bootstrap replicate.
BOOTSTRAP_AUC_SQL = (
    "SELECT CAST(replicate AS INTEGER) AS replicate, roc_auc FROM ("
    + _auc_sql(_WEIGHTED, ["replicate"])
    + ")"
)


def bootstrap_auc(spark: SparkSession, root: str, replicates: int = 10) -> DataFrame:
    """Exact weighted ROC AUC of the fixed score on each bootstrap replicate.

    All replicates are evaluated in one query: rows are expanded to
    (replicate, weight) pairs and the AUC is grouped by replicate.
    """
    weighted = sampling.bootstrap_weights(scored(spark, root), replicates)
    return evaluation.roc_auc(weighted, by=["replicate"], weight="weight").select(
        F.col("replicate").cast("int"), "roc_auc"
    )


# Confusion counts of the fixed score cut at 12000.
CLASSIFICATION_REPORT_SQL = f"""
WITH s AS ({SCORED_TRANSACTIONS_SQL}),
c AS (SELECT count(*) FILTER (WHERE score > {PREDICT_ABOVE} AND tx_fraud = 1) AS tp,
             count(*) FILTER (WHERE score > {PREDICT_ABOVE} AND tx_fraud = 0) AS fp,
             count(*) FILTER (WHERE score <= {PREDICT_ABOVE} AND tx_fraud = 1) AS fn,
             count(*) FILTER (WHERE score <= {PREDICT_ABOVE} AND tx_fraud = 0) AS tn,
             count(*) AS rows FROM s)
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN rows > 0 THEN fp / rows END AS fp_share,
       CASE WHEN rows > 0 THEN fp / rows <= 0.05 END AS within_cap
FROM c
"""


def _predicted():
    return F.col("score") > PREDICT_ABOVE


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, recall, precision and false-positive share of all rows."""
    return evaluation.classification_report(scored(spark, root), _predicted())


# Missed frauds per UTC month against the loss limits.
MONTHLY_LOSS_REPORT_SQL = f"""
SELECT CAST(date_trunc('month', tx_datetime AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) FILTER (WHERE tx_fraud = 1) AS frauds,
       count(*) FILTER (WHERE tx_fraud = 1 AND score <= {PREDICT_ABOVE}) AS missed_frauds,
       coalesce(sum(tx_amount::DOUBLE) FILTER (WHERE tx_fraud = 1 AND score <= {PREDICT_ABOVE}), 0)
         AS missed_amount,
       count(*) FILTER (WHERE tx_fraud = 1 AND score <= {PREDICT_ABOVE}) > 2
         OR coalesce(sum(tx_amount::DOUBLE) FILTER (WHERE tx_fraud = 1 AND score <= {PREDICT_ABOVE}), 0)
            > 500000 AS breach
FROM ({SCORED_TRANSACTIONS_SQL}) GROUP BY 1
"""


def monthly_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Missed frauds per month, count and amount, against 2 frauds / 500,000."""
    return evaluation.monthly_loss_report(scored(spark, root), _predicted())


# Daily false-positive share of the fixed score.
FP_CAP_BY_DAY_SQL = f"""
SELECT CAST(tx_datetime AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE score > {PREDICT_ABOVE} AND tx_fraud = 0) AS fp,
       (count(*) FILTER (WHERE score > {PREDICT_ABOVE} AND tx_fraud = 0)) / count(*) AS fp_share,
       (count(*) FILTER (WHERE score > {PREDICT_ABOVE} AND tx_fraud = 0)) / count(*) <= 0.05 AS within_cap
FROM ({SCORED_TRANSACTIONS_SQL}) GROUP BY 1
"""


def fp_cap_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily false-positive share of the fixed score against the 5% cap."""
    return evaluation.fp_share_by_day(scored(spark, root), _predicted())


# Smallest score cut keeping false positives within 5% of all rows.
THRESHOLD_FOR_FP_CAP_SQL = f"""
WITH s AS ({SCORED_TRANSACTIONS_SQL}),
t AS (SELECT count(*) AS rows, count(*) FILTER (WHERE tx_fraud = 0) AS legit, min(score) AS lowest FROM s),
g AS (SELECT score, count(*) AS c FROM s WHERE tx_fraud = 0 GROUP BY score),
a AS (SELECT score, coalesce(sum(c) OVER (ORDER BY score DESC
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above FROM g),
k AS (SELECT CASE WHEN legit <= rows // 20 THEN lowest - 1
                  ELSE (SELECT min(score) FROM a WHERE above <= (SELECT rows // 20 FROM t)) END AS cut
      FROM t)
SELECT CAST(k.cut AS BIGINT) AS cut,
       (count(*) FILTER (WHERE score > k.cut AND tx_fraud = 0)) / count(*) AS fp_share,
       CASE WHEN count(*) FILTER (WHERE tx_fraud = 1) > 0
            THEN (count(*) FILTER (WHERE score > k.cut AND tx_fraud = 1))
                 / count(*) FILTER (WHERE tx_fraud = 1) END AS recall
FROM s, k GROUP BY k.cut
"""


def threshold_for_fp_cap(spark: SparkSession, root: str) -> DataFrame:
    """Smallest cut catching the most fraud with false positives within 5% of rows."""
    return evaluation.cut_for_fp_cap(scored(spark, root))

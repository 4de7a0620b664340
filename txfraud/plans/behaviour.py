"""Jobs on how customers and terminals behave over time.

Every job reads ``transactions.parquet`` under ``root``; the ``*_SQL``
constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txfraud.operators import activity, outbreaks, past, segments
from txfraud.operators.cleaning import labelled
from txfraud.plans.cleaning import REPAIRED_TRANSACTIONS_SQL, repaired
from txfraud.session import work_path


def stored(spark: SparkSession, df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """``df`` written to ``out``, or a fresh folder for ``name``, and read back."""
    out = out or work_path(spark, name, fresh=True)
    df.write.parquet(out)
    return spark.read.parquet(out)


_EARLIER = "ORDER BY tx_datetime RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"

# What was known about customer and terminal before each repaired transaction.
TRANSACTION_HISTORY_SQL = f"""
WITH r AS ({REPAIRED_TRANSACTIONS_SQL}),
w AS (
  SELECT transaction_id, customer_id, tx_datetime,
         count(*) OVER c AS rows, avg(CASE WHEN NOT isnan(tx_amount) THEN tx_amount::DOUBLE END) OVER c AS mean,
         max(tx_datetime) OVER c AS last,
         avg(CASE WHEN tx_fraud IN (0, 1) THEN tx_fraud END) OVER t AS own,
         avg(CASE WHEN tx_fraud IN (0, 1) THEN tx_fraud END) OVER a AS everywhere
  FROM r
  WINDOW c AS (PARTITION BY customer_id {_EARLIER}), t AS (PARTITION BY terminal_id {_EARLIER}), a AS ({_EARLIER}))
SELECT transaction_id, CASE WHEN customer_id IS NOT NULL THEN rows END AS customer_transactions,
       CASE WHEN customer_id IS NOT NULL THEN mean END AS customer_mean_amount,
       CASE WHEN customer_id IS NOT NULL THEN date_diff('microsecond', last, tx_datetime) / 1e6 END AS seconds_since_last,
       coalesce(own, everywhere) AS percent_fraud_on_terminal
FROM w
"""


def transaction_history_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Past behaviour of customer and terminal per repaired transaction, written as a table for training."""
    cols = ["transaction_id", "tx_datetime", "customer_id", "terminal_id", "tx_amount", "tx_fraud"]
    rows = stored(spark, repaired(spark, root).select(*cols), "repaired_transactions")
    return stored(spark, past.history_features(rows), "transaction_history_features", out)


# Card use of each customer without a pause of more than an hour.
CUSTOMER_BURSTS_SQL = f"""
WITH r AS (SELECT * FROM ({REPAIRED_TRANSACTIONS_SQL}) WHERE customer_id IS NOT NULL),
s AS (SELECT *, CASE WHEN tx_datetime <= lag(tx_datetime) OVER (PARTITION BY customer_id ORDER BY tx_datetime)
                          + INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts FROM r),
b AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY tx_datetime) AS burst FROM s)
SELECT customer_id, min(tx_datetime) AS burst_start, max(tx_datetime) AS burst_end, count(*) AS transactions,
       count(DISTINCT terminal_id) AS terminals,
       coalesce(sum(tx_amount::DOUBLE) FILTER (WHERE NOT isnan(tx_amount)), 0) AS amount,
       count(*) FILTER (WHERE tx_fraud = 1) AS frauds
FROM b GROUP BY customer_id, burst
"""


def customer_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of card use per customer, to spot stolen cards that are used in quick succession."""
    return activity.bursts(repaired(spark, root))


# Exact distinct customers of each date and of the 7 and 30 dates that end with it.
ACTIVE_CUSTOMERS_SQL = f"""
WITH d AS (SELECT DISTINCT CAST(tx_datetime AT TIME ZONE 'UTC' AS DATE) AS day, customer_id
           FROM ({REPAIRED_TRANSACTIONS_SQL}) WHERE customer_id IS NOT NULL),
k AS (SELECT DISTINCT day FROM d)
SELECT k.day, (count(DISTINCT customer_id) FILTER (WHERE d.day = k.day))::DOUBLE AS customers_1d,
       (count(DISTINCT customer_id) FILTER (WHERE d.day > k.day - 7))::DOUBLE AS customers_7d,
       count(DISTINCT customer_id)::DOUBLE AS customers_30d
FROM k JOIN d ON d.day BETWEEN k.day - 29 AND k.day GROUP BY k.day
"""


def rolling_active_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Estimated active customers per date, week and 30 days, from one stored sketch per date."""
    days = stored(spark, activity.customers_by_day(repaired(spark, root)), "customers_by_day", out)
    found = days.select("day")
    for last in (1, 7, 30):
        found = found.join(activity.active_customers(days, last).withColumnRenamed("customers", f"customers_{last}d"), "day")
    return found


# Every period between two dates of a terminal, scored by how much its fraud rate stands out.
TERMINAL_OUTBREAKS_SQL = f"""
WITH d AS (SELECT terminal_id, CAST(tx_datetime AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, sum(tx_fraud) AS k
           FROM ({REPAIRED_TRANSACTIONS_SQL}) WHERE tx_fraud IN (0, 1) GROUP BY ALL),
c AS (SELECT *, sum(n) OVER w AS cn, sum(k) OVER w AS ck, sum(n) OVER a AS bn, sum(k) OVER a AS bk
      FROM d WINDOW w AS (PARTITION BY terminal_id ORDER BY day), a AS (PARTITION BY terminal_id)),
p AS (SELECT a.terminal_id, a.day AS first_day, b.day AS last_day, (b.cn - a.cn + a.n)::BIGINT AS n,
             (b.ck - a.ck + a.k)::BIGINT AS k, a.bn::BIGINT AS bn, a.bk::BIGINT AS bk
      FROM c a JOIN c b ON a.terminal_id = b.terminal_id AND a.day <= b.day),
s AS (SELECT *, (bk - k) / (bn - n) AS outside_rate,
             CASE WHEN k > 0 THEN k * ln(k / n) ELSE 0 END + CASE WHEN n > k THEN (n - k) * ln((n - k) / n) ELSE 0 END
             + CASE WHEN bk > k THEN (bk - k) * ln((bk - k) / (bn - n)) ELSE 0 END
             + CASE WHEN bn - n > bk - k THEN (bn - n - bk + k) * ln((bn - n - bk + k) / (bn - n)) ELSE 0 END
             - CASE WHEN bk > 0 THEN bk * ln(bk / bn) ELSE 0 END
             - CASE WHEN bn > bk THEN (bn - bk) * ln((bn - bk) / bn) ELSE 0 END AS score
      FROM p WHERE n < bn AND k / n > (bk - k) / (bn - n)),
t AS (SELECT *, max(score) OVER (PARTITION BY terminal_id) AS top FROM s)
SELECT terminal_id, first_day, last_day, n AS rows, k AS frauds, outside_rate, score FROM t WHERE top - score < 1e-9
QUALIFY row_number() OVER (PARTITION BY terminal_id ORDER BY last_day - first_day, first_day) = 1
"""


def terminal_outbreaks(spark: SparkSession, root: str) -> DataFrame:
    """The period in which each terminal's frauds cluster most, to see when it was compromised."""
    return outbreaks.outbreaks(labelled(repaired(spark, root)))


_ATTRIBUTES = ", ".join(segments.ATTRIBUTES)

# Attribute combinations with at least 0.1 % of all rows and twice the overall fraud rate.
FRAUD_SEGMENTS_SQL = f"""
WITH r AS (
  SELECT terminal_id, customer_id, hour(tx_datetime AT TIME ZONE 'UTC')::INTEGER AS tx_hour,
         isodow(tx_datetime AT TIME ZONE 'UTC')::INTEGER AS weekday,
         CASE WHEN NOT isnan(tx_amount) THEN floor(tx_amount::DOUBLE / 50)::BIGINT END AS amount_band, tx_fraud
  FROM ({REPAIRED_TRANSACTIONS_SQL}) WHERE tx_fraud IN (0, 1)),
c AS (SELECT {_ATTRIBUTES}, count(*) AS rows, sum(tx_fraud)::BIGINT AS frauds, grouping({_ATTRIBUTES}) AS open,
             {", ".join(f"grouping({a}) = 1 OR {a} IS NOT NULL AS has_{a}" for a in segments.ATTRIBUTES)}
      FROM r GROUP BY CUBE ({_ATTRIBUTES}))
SELECT {_ATTRIBUTES}, rows, frauds, frauds / rows AS fraud_rate
FROM c, (SELECT count(*) AS n, sum(tx_fraud) AS f FROM r)
WHERE open < 31 AND {" AND ".join(f"has_{a}" for a in segments.ATTRIBUTES)}
      AND rows * 1000 >= n AND frauds > 0 AND frauds * n >= 2 * f * rows
"""


def fraud_segments(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of terminal, customer, hour, weekday and amount in which fraud is twice as frequent."""
    rows = segments.with_attributes(labelled(repaired(spark, root)))
    return segments.fraud_segments(stored(spark, rows, "segment_attributes"))

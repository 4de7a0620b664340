"""Jobs over the batch log and container CPU counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfraud.operators import telemetry
from txfraud.session import use_utc
from txfraud.sources.tables import read_table

_BATCHES = "(SELECT DISTINCT * FROM batch_log)"

# Records per second of every distinct batch.
THROUGHPUT_BY_BATCH_SQL = f"""
SELECT batch_id, stage, started_at, rows, CASE WHEN seconds > 0 THEN rows / seconds END AS rows_per_second
FROM {_BATCHES}
"""


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def throughput_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Records per second for each published chunk and scored batch."""
    return telemetry.throughput_by_batch(_table(spark, root, "batch_log"))


# Per-stage totals and rate extremes.
THROUGHPUT_SUMMARY_SQL = f"""
SELECT stage, count(*) AS batches, CAST(sum(rows) AS BIGINT) AS total_rows,
       sum(seconds) FILTER (WHERE seconds > 0) AS timed_seconds,
       sum(rows) FILTER (WHERE seconds > 0) / sum(seconds) FILTER (WHERE seconds > 0)
         AS overall_rows_per_second,
       min(rows / seconds) FILTER (WHERE seconds > 0) AS min_rows_per_second,
       max(rows / seconds) FILTER (WHERE seconds > 0) AS max_rows_per_second
FROM {_BATCHES} GROUP BY stage
"""


def throughput_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per stage: batches, rows, timed seconds and overall/min/max rates."""
    return telemetry.throughput_summary(_table(spark, root, "batch_log"))


# Hourly published and scored rows with the running difference.
SCORING_BACKLOG_SQL = f"""
WITH h AS (
  SELECT to_timestamp((epoch_us(started_at) // 3600000000) * 3600) AS hour,
         coalesce(sum(rows) FILTER (WHERE stage = 'publish'), 0)::BIGINT AS published_rows,
         coalesce(sum(rows) FILTER (WHERE stage = 'score'), 0)::BIGINT AS scored_rows
  FROM {_BATCHES} WHERE stage IN ('publish', 'score') GROUP BY 1)
SELECT *, (sum(published_rows - scored_rows) OVER (ORDER BY hour))::BIGINT AS backlog_rows FROM h
"""


def scoring_backlog_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rows published but not yet scored at the end of each hour."""
    return telemetry.backlog_by_hour(_table(spark, root, "batch_log"))


_DELTAS = """
WITH c AS (SELECT DISTINCT namespace, pod, container, ts, value FROM cpu_counters
           WHERE isfinite(value) OR isinf(value)),
d AS (SELECT *, lag(value) OVER (PARTITION BY namespace, pod, container ORDER BY ts) AS prev FROM c),
e AS (SELECT namespace, pod, container, ts,
             CASE WHEN value < prev THEN value ELSE value - prev END AS delta
      FROM d WHERE prev IS NOT NULL)
"""

# Per-minute CPU percent per pod of the default namespace.
CPU_USAGE_BY_POD_SQL = f"""
{_DELTAS}
SELECT pod, to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start, sum(delta) / 60 * 100 AS usage
FROM e WHERE namespace = 'default' GROUP BY 1, 2
"""


def cpu_usage_by_pod(spark: SparkSession, root: str) -> DataFrame:
    """CPU percent of one core per pod and minute in the default namespace."""
    counters = _table(spark, root, "cpu_counters").filter(F.col("namespace") == "default")
    return telemetry.cpu_usage(counters, ["pod"]).select("pod", "window_start", "usage")


# CPU percent per pod over one-minute windows sliding every 30 seconds.
CPU_USAGE_SLIDING_SQL = f"""
{_DELTAS},
w AS (SELECT namespace, pod, delta, (epoch_us(ts) // 30000000) * 30 - k * 30 AS start_s
      FROM e, range(2) t(k))
SELECT namespace, pod, to_timestamp(start_s) AS window_start, sum(delta) / 60 * 100 AS usage
FROM w GROUP BY 1, 2, 3
"""


def cpu_usage_sliding(spark: SparkSession, root: str) -> DataFrame:
    """CPU percent per pod over 1-minute windows every 30 seconds, all namespaces."""
    usage = telemetry.cpu_usage(_table(spark, root, "cpu_counters"), ["namespace", "pod"], 60, 30)
    return usage.select("namespace", "pod", "window_start", "usage")


# Ten pods with the highest one-minute CPU use.
CPU_PEAK_PODS_SQL = f"""
{_DELTAS},
u AS (SELECT namespace, pod, to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start,
             sum(delta) / 60 * 100 AS usage FROM e GROUP BY 1, 2, 3),
p AS (SELECT namespace, pod, max(usage) AS peak_usage,
             arg_min(window_start, (-usage, window_start)) AS peak_window_start
      FROM u GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY peak_usage DESC, namespace, pod) AS INTEGER) AS rank,
       namespace, pod, peak_usage, peak_window_start
FROM p ORDER BY rank LIMIT 10
"""


def cpu_peak_pods(spark: SparkSession, root: str) -> DataFrame:
    """Ten pods with the highest one-minute CPU use, and when it peaked."""
    usage = telemetry.cpu_usage(_table(spark, root, "cpu_counters"), ["namespace", "pod"])
    return telemetry.peak_usage(usage, ["namespace", "pod"], 10)

"""Jobs over raw wire lines (``tx_lines``): parsing, quarantine, arrival profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfraud.operators import arrivals
from txfraud.schema import TRANSACTION_COLUMNS
from txfraud.session import use_utc, work_path
from txfraud.sources import lines
from txfraud.sources.tables import read_table

_DUCK_TYPES = {
    "transaction_id": "BIGINT",
    "customer_id": "INTEGER",
    "terminal_id": "BIGINT",
    "tx_time_seconds": "INTEGER",
    "tx_time_days": "INTEGER",
    "tx_fraud": "INTEGER",
    "tx_fraud_scenario": "INTEGER",
}


def _duck_field(i: int, name: str) -> str:
    f = f"nullif(p[{i + 1}], '')"
    if name == "tx_datetime":
        return (
            f"CASE WHEN regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN timezone('UTC', try_strptime({f}, '%Y-%m-%d %H:%M:%S')) END"
        )
    if name == "tx_amount":
        return (
            f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') "
            f"AND abs(TRY_CAST({f} AS FLOAT)) <= 3.4028234663852886e38 THEN TRY_CAST({f} AS FLOAT) END"
        )
    return f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS {_DUCK_TYPES[name]}) END"


def _duck_ok(i: int, name: str) -> str:
    return f"(nullif(p[{i + 1}], '') IS NULL OR {name} IS NOT NULL)"


# Wire lines split into typed fields with a malformed flag.
PARSED_LINES_SQL = f"""
WITH t AS (
  SELECT line_id, file_name, value, arrived_at,
         string_split(regexp_replace(value, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), ',') AS p
  FROM tx_lines),
f AS (
  SELECT line_id, file_name, value, arrived_at, p,
         {", ".join(f"{_duck_field(i, c)} AS {c}" for i, c in enumerate(TRANSACTION_COLUMNS))}
  FROM t),
g AS (
  SELECT *, coalesce(len(p) = 9 AND nullif(p[1], '') IS NOT NULL
            AND {" AND ".join(_duck_ok(i, c) for i, c in enumerate(TRANSACTION_COLUMNS))}, false) AS good
  FROM f)
SELECT line_id, file_name, value, arrived_at, NOT good AS malformed,
       {", ".join(f"CASE WHEN good THEN {c} END AS {c}" for c in TRANSACTION_COLUMNS)}
FROM g
"""

PARSE_LINES_SQL = f"""
SELECT line_id, malformed, {", ".join(TRANSACTION_COLUMNS)} FROM ({PARSED_LINES_SQL})
"""


def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return lines.parse_lines(read_table(spark, root, "tx_lines"))


def parse_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line with its malformed flag and nine typed fields."""
    return parsed_lines(spark, root).select("line_id", "malformed", *TRANSACTION_COLUMNS)


# Malformed lines with their raw text.
QUARANTINE_LINES_SQL = f"""
SELECT line_id, file_name, value, arrived_at FROM ({PARSED_LINES_SQL}) WHERE malformed
"""


def quarantine_lines(spark: SparkSession, root: str, out: str | None = None,
                     mode: str = "errorifexists") -> DataFrame:
    """Write every malformed line, untouched, to its own table."""
    out = out or work_path(spark, "quarantine_lines", fresh=True)
    lines.quarantine(parsed_lines(spark, root)).write.mode(mode).parquet(out)
    return spark.read.parquet(out)


# Per-file defect, redelivery and lateness counts.
LINE_QUALITY_PROFILE_SQL = f"""
WITH p AS ({PARSED_LINES_SQL}),
r AS (
  SELECT file_name,
         row_number() OVER (PARTITION BY regexp_replace(value, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')
                            ORDER BY arrived_at, line_id) > 1 AS again
  FROM p)
SELECT p.file_name, count(*) AS lines,
       count(*) FILTER (WHERE malformed) AS malformed_lines,
       any_value(rd.n) AS redelivered_lines,
       count(*) FILTER (WHERE NOT malformed AND tx_fraud IS NULL AND tx_fraud_scenario IS NULL)
         AS unlabelled_lines,
       count(*) FILTER (WHERE NOT malformed AND arrived_at > tx_datetime + INTERVAL 1 HOUR) AS late_lines,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM p JOIN (SELECT file_name, count(*) FILTER (WHERE again) AS n FROM r GROUP BY file_name) rd
  ON p.file_name = rd.file_name
GROUP BY p.file_name
"""


def line_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per daily file: malformed, redelivered, unlabelled and late lines."""
    return arrivals.line_quality_profile(parsed_lines(spark, root))


_DELAY_US = "(epoch_us(arrived_at) - epoch_us(tx_datetime))"

# Lines per arrival date and delay bucket.
ARRIVAL_DELAY_PROFILE_SQL = f"""
SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
       CASE WHEN {_DELAY_US} < 0 THEN 'early'
            WHEN {_DELAY_US} < 10000000 THEN '0-10s'
            WHEN {_DELAY_US} < 60000000 THEN '10s-1m'
            WHEN {_DELAY_US} < 3600000000 THEN '1m-1h'
            WHEN {_DELAY_US} < 86400000000 THEN '1h-1d'
            ELSE '1d+' END AS bucket,
       count(*) AS lines
FROM ({PARSED_LINES_SQL}) WHERE NOT malformed AND tx_datetime IS NOT NULL
GROUP BY 1, 2
"""


def arrival_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Lines per UTC arrival date and delay bucket."""
    return arrivals.arrival_delay_profile(parsed_lines(spark, root))


def arrival_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p90/p99 arrival delay per daily file."""
    return arrivals.arrival_delay_quantiles(parsed_lines(spark, root))

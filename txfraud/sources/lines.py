"""Raw wire lines: reading, parsing into typed transactions, repair.

A wire record is one unquoted comma-separated line with the nine
transaction fields in schema order.  Parsing never raises: a line that
cannot be read is flagged ``malformed`` with all fields null, so one bad
line never stops the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txfraud.functions.columns import day_number, strip_outer_whitespace
from txfraud.operators.cleaning import earliest_per_key
from txfraud.schema import TRANSACTION_COLUMNS

# Accepted text forms of the field types.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_FIELD_TYPES = {
    "transaction_id": "bigint",
    "tx_datetime": "timestamp",
    "customer_id": "int",
    "terminal_id": "bigint",
    "tx_amount": "float",
    "tx_time_seconds": "int",
    "tx_time_days": "int",
    "tx_fraud": "int",
    "tx_fraud_scenario": "int",
}

_FLOAT_MAX = 3.4028234663852886e38


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Read text files line by line into ``value``, outer white space removed."""
    return spark.read.text(path).select(strip_outer_whitespace("value").alias("value"))


def _typed(text: Column, kind: str, allow_nan: bool = False) -> Column:
    """Parse one non-empty field strictly; null when it does not parse."""
    if kind in ("int", "bigint"):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(kind))
    if kind == "float":
        v = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("float"))
        finite = F.when(F.abs(v.cast("double")) <= F.lit(_FLOAT_MAX), v)
        if allow_nan:
            return F.when(text == "NaN", F.lit(float("nan")).cast("float")).otherwise(finite)
        return finite
    if kind == "timestamp":
        return F.when(text.rlike(DATETIME_PATTERN), F.try_to_timestamp(text, F.lit(WIRE_TIME_FORMAT)))
    raise ValueError(kind)


def parse_lines(lines: DataFrame, value: str = "value", allow_nan: bool = False) -> DataFrame:
    """Append ``malformed`` and the nine typed fields of each wire line.

    The line is trimmed of surrounding spaces, tabs, CR and LF and split on
    commas without quoting.  It is well formed when it has exactly nine
    fields, a transaction id, and every non-empty field parses as its type;
    empty fields are missing.  Otherwise every field is null.  Times are read
    in the session time zone, which jobs pin to UTC.  ``allow_nan`` also
    accepts the amount ``NaN`` (as written by :mod:`txfraud.sources.publish`).

    The steps are separate projections (split once, then field texts, then
    typed values), so each intermediate is evaluated once per row.  The
    verdict leaves through ``inline``: a filter on ``malformed`` or a field
    cannot be pushed below the generator, so it never re-evaluates the parse
    inside the filter.
    """
    names = list(_FIELD_TYPES)
    keep = [c for c in lines.columns if c not in names]
    parts = lines.withColumn("_parts", F.split(strip_outer_whitespace(F.col(value)), ",", -1))
    texts = parts.select(
        *keep,
        (F.size("_parts") == 9).alias("_nine"),
        *[F.when(F.get(F.col("_parts"), i) != "", F.get(F.col("_parts"), i)).alias(f"_t{i}") for i in range(9)],
    )
    typed = texts.select(
        *keep, "_nine", *[f"_t{i}" for i in range(9)],
        *[_typed(F.col(f"_t{i}"), _FIELD_TYPES[n], allow_nan).alias(f"_v{i}") for i, n in enumerate(names)],
    )
    good = F.col("_nine") & F.col("_t0").isNotNull()
    for i in range(9):
        good = good & (F.col(f"_t{i}").isNull() | F.col(f"_v{i}").isNotNull())
    checked = typed.select(*keep, *[f"_v{i}" for i in range(9)], F.coalesce(good, F.lit(False)).alias("_good"))
    verdict = F.struct(
        (~F.col("_good")).alias("malformed"),
        *[F.when(F.col("_good"), F.col(f"_v{i}")).alias(n) for i, n in enumerate(names)],
    )
    return checked.select(*keep, F.inline(F.array(verdict)))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Malformed lines with their raw text exactly as received."""
    return parsed.filter(F.col("malformed")).select("line_id", "file_name", "value", "arrived_at")


def well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("malformed"))


def repair_wire_rows(rows: DataFrame) -> DataFrame:
    """Repair recipe for parsed live lines.

    Missing terminal becomes 0; rows without a time are dropped; missing
    customer, amount, seconds and days become 0; missing labels stay null
    (live traffic carries none); negative customers take the absolute value
    and day numbers are recomputed from seconds where they differ.
    """
    zero = {
        "terminal_id": F.lit(0).cast("bigint"),
        "customer_id": F.lit(0),
        "tx_amount": F.lit(0.0).cast("float"),
        "tx_time_seconds": F.lit(0),
        "tx_time_days": F.lit(0),
    }
    filled = rows.filter(F.col("tx_datetime").isNotNull()).withColumns(
        {c: F.coalesce(F.col(c), v) for c, v in zero.items()}
    )
    c, s, d = F.col("customer_id"), F.col("tx_time_seconds"), F.col("tx_time_days")
    return filled.withColumns(
        {
            "customer_id": F.when(c < 0, F.try_multiply(c, F.lit(-1))).otherwise(c),
            "tx_time_days": F.when(d != day_number(s), day_number(s)).otherwise(d),
        }
    )


def first_arrival(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per transaction id: the line that arrived first.

    Order is ``arrived_at`` then ``line_id``; a per-id aggregate with a
    map-side partial step, so heavily redelivered ids do not skew one task.
    """
    keep = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"] + (extra or [])
    out = earliest_per_key(rows, "transaction_id", ["arrived_at", "line_id"], keep)
    return out.select("transaction_id", *keep)


def clean_lines(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Well-formed, repaired, first-arrival rows of parsed lines."""
    return first_arrival(repair_wire_rows(well_formed(parsed)), extra)

"""Column expressions shared by batch and streaming jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Cumulative Poisson(0.2) probabilities P(X <= k) for k = 0..4.  A uniform
# draw u gives the Poisson count "number of thresholds at most u".
POISSON_02_THRESHOLDS = [0.818730753, 0.982476904, 0.998851519, 0.999943160, 0.999997742]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts: str | Column) -> Column:
    """Hour of day 0..23 of a timestamp in UTC, whatever the session zone."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def is_zero_terminal(terminal: str | Column = "terminal_id") -> Column:
    """1 when the terminal is 0, else 0; a missing terminal gives 0."""
    return F.when(_col(terminal) == 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def time_of_day(hour: str | Column) -> Column:
    """Hour bin: 6-11 gives 1, 12-17 gives 2, 18-23 gives 3, 0-5 gives 4; null stays null."""
    h = _col(hour)
    return (
        F.when(h.isNull(), F.lit(None))
        .when((h >= 6) & (h < 12), F.lit(1))
        .when((h >= 12) & (h < 18), F.lit(2))
        .when((h >= 18) & (h < 24), F.lit(3))
        .otherwise(F.lit(4))
        .cast("int")
    )


def day_number(seconds: str | Column) -> Column:
    """floor(seconds / 86400) as int: the day index of a seconds offset."""
    return F.floor(_col(seconds) / F.lit(SECONDS_PER_DAY)).cast("int")


def _draw_text(salt: str | Column, key: str | Column) -> Column:
    s = F.lit(salt) if isinstance(salt, str) else salt
    return F.concat(s, F.lit(":"), _col(key).cast("string"))


def hash_prefix(salt: str | Column, key: str | Column) -> Column:
    """First 8 hex digits of md5(salt + ':' + key): the draw as fixed-width text."""
    return F.substring(F.md5(_draw_text(salt, key)), 1, 8)


def uniform(salt: str | Column, key: str | Column) -> Column:
    """Deterministic uniform draw on [0, 1) from a salt and a key.

    The first 8 hex digits of md5(salt + ':' + key) read as an unsigned
    integer, divided by 2^32.  It depends on the row's values only, so
    samples and splits do not change with row order or partitioning.
    """
    return F.conv(hash_prefix(salt, key), 16, 10).cast("bigint") / F.lit(4294967296.0)


def _threshold_text(p: float) -> str:
    """8-hex-digit text T with  N / 2^32 < p  exactly when  N < T  (N < 2^32)."""
    k = math.ceil(p * 4294967296.0)
    return format(min(max(k, 0), 4294967296), "08x") if k < 4294967296 else "g"


def uniform_below(salt: str | Column, key: str | Column, p: float) -> Column:
    """``uniform(salt, key) < p`` as a comparison of fixed-width hex text.

    Equal to the numeric test for every draw, without converting the digits
    to a number: lower-case hex of equal width sorts like the numbers.
    """
    return hash_prefix(salt, key) < F.lit(_threshold_text(p))


def poisson_draw(prefix: Column) -> Column:
    """Poisson(0.2) count from a draw's hex prefix: thresholds at most the draw."""
    total = F.lit(0)
    for t in POISSON_02_THRESHOLDS:
        total = total + F.when(prefix >= F.lit(_threshold_text(t)), 1).otherwise(0)
    return total.cast("int")


def poisson_positive(prefix: Column) -> Column:
    """``poisson_draw(prefix) > 0`` as one comparison, so that a filter hashes each row once."""
    return prefix >= F.lit(_threshold_text(POISSON_02_THRESHOLDS[0]))


def fixed_score(
    amount: str | Column = "tx_amount",
    terminal: str | Column = "terminal_id",
    ts: str | Column = "tx_datetime",
) -> Column:
    """Rule-based stand-in fraud score used to check evaluation code.

    round(amount * 100) + 6000 on terminal 0 + 4000 when the UTC hour is
    below 6, as a bigint.
    """
    cents = F.round(_col(amount).cast("double") * 100).cast("bigint")
    return (
        cents
        + F.when(_col(terminal) == 0, F.lit(6000)).otherwise(F.lit(0))
        + F.when(utc_hour(ts) < 6, F.lit(4000)).otherwise(F.lit(0))
    ).cast("bigint")


def strip_outer_whitespace(c: str | Column) -> Column:
    """Remove surrounding spaces, tabs, carriage returns and new lines."""
    return F.trim(_col(c), F.lit(" \t\r\n"))

"""Bounded samples to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_groups(df: DataFrame, group: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each value of ``group``, or all if it has fewer.

    A row belongs to the sample when the hash of its ``key`` lies below the
    threshold of its group, so every task chooses alone and nothing is sorted.
    There must be few groups; rows without one are left out.
    """
    known = df.where(F.col(group).isNotNull())
    sizes = known.groupBy(group).agg(F.count("*").alias("n")).collect()
    if not sizes:
        return known
    below = F.create_map(*[F.lit(x) for value, n in sizes for x in (value, min(rows / n, 1.0) * 2.0**64 - 2.0**63)])
    return known.where(F.xxhash64(key) <= below[F.col(group)])

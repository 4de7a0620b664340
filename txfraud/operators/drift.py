"""Distance between the distributions of two tables, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfraud.operators.ranking import sum_before


def _counts(df: DataFrame, by: list[str], features: list[str], name: str) -> DataFrame:
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return df.select(*by, F.inline(values)).groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias(name))


def distribution_distance(base: DataFrame, rows: DataFrame, by: list[str], features: list[str]) -> DataFrame:
    """``by..., feature, rows, distance``: how far each group of ``rows`` is from ``base``.

    The distance is the greatest difference between the two shares of rows
    whose feature is at most x, over all x (the Kolmogorov-Smirnov statistic): 0
    for equal distributions, 1 for ranges that do not overlap, null when
    ``base`` is empty.

    A group's share changes only at its own values, so the difference is greatest at
    one of these or just below it.  Both tables are reduced to counts per value;
    running totals are formed inside ranges of values, so no task sorts a whole
    feature.  Both tables are read several times; callers pass written ones.
    """
    group = [*by, "feature"]
    base_counts = _counts(base, [], features, "_base")
    own = _counts(rows, by, features, "_own")
    # Totals of the base at the values of either table.
    values = own.select("feature", "value", F.lit(0).cast("long").alias("_base")).distinct()
    at = base_counts.unionByName(values).groupBy("feature", "value").agg(F.sum("_base").alias("_base"))
    at = sum_before(at, ["feature"], "value", ["_base"])
    base_rows = base_counts.groupBy("feature").agg(F.sum("_base").alias("_base_rows"))
    own_rows = own.groupBy(*group).agg(F.sum("_own").alias("rows"))
    below = F.col("_base_before") / F.col("_base_rows") - F.col("_own_before") / F.col("rows")
    up_to = (F.col("_base_before") + F.col("_base")) / F.col("_base_rows") - (F.col("_own_before") + F.col("_own")) / F.col("rows")
    return (
        sum_before(own, group, "value", ["_own"])
        .join(at, ["feature", "value"])
        .join(own_rows, group)
        .join(base_rows, "feature", "left")
        .groupBy(*group)
        .agg(F.first("rows").alias("rows"), F.max(F.greatest(F.abs(below), F.abs(up_to))).alias("distance"))
    )

"""Order-dependent building blocks that avoid single-partition windows.

A running total over a globally sorted column normally needs one task to
see every row.  :func:`sum_before` instead splits the order column into
ranges at approximate quantiles, totals each range (a table of at most
``buckets`` rows per group), and runs the ordered window inside each range
only, adding the totals of all lower ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def evenly_chosen(value: Column) -> Column:
    """One in 16 different values, the others as null: enough to find ranges of about equal size."""
    return F.when(F.pmod(F.xxhash64(value), F.lit(16)) == 0, value)


def range_bounds(value: Column, buckets: int, accuracy: int) -> Column:
    """Aggregate: sorted bounds that cut different ``value``s into ranges of about equal size, for :func:`bucket_of`."""
    return F.percentile_approx(evenly_chosen(value), [i / buckets for i in range(1, buckets)], accuracy)


def bucket_of(value: Column, bounds: Column, buckets: int) -> Column:
    """Number of bounds strictly below ``value``, by binary search: equal values share a bucket.

    Any bounds give a correct order; without bounds there is one bucket.
    """
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(buckets.bit_length()))])
    return F.reduce(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) < value, at + step).otherwise(at))


def with_bucket(df: DataFrame, value: Column, bounds: str, buckets: int, out: str) -> DataFrame:
    """Add ``out``, the :func:`bucket_of` ``value`` among the ``bounds`` of its row.

    Every step of the search is a column of its own, which Spark compiles; a
    function over an array is interpreted for each row.
    """
    df = df.withColumn(out, F.lit(0))
    for k in reversed(range(buckets.bit_length())):
        further = F.col(out) + (1 << k)
        df = df.withColumn(out, F.when(F.get(bounds, further - 1) < value, further).otherwise(F.col(out)))
    return df


def bucketize(df: DataFrame, value: Column, edges: list[float], out: str) -> DataFrame:
    """Add ``out``: the range of ``value`` between sorted ``edges`` (binary search).

    Uses Spark ML's ``Bucketizer``; equal values share a bucket and bucket
    numbers grow with the value.
    """
    from pyspark.ml.feature import Bucketizer

    if not edges:
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf"), *edges, float("inf")]
    tmp = f"{out}_value"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    return b.transform(df.withColumn(tmp, value)).drop(tmp).withColumn(out, F.col(out).cast("int"))


def sum_before(df: DataFrame, by: list[str], order: str, values: list[str], buckets: int = 256,
               descending: bool = False) -> DataFrame:
    """Add ``<v>_before``: the sum of ``v`` over rows of the same ``by`` group
    whose ``order`` value is strictly smaller (strictly larger when
    ``descending``).  ``order`` must be unique within each group, as after a
    ``groupBy(by + [order])``.  Groups are few: their ranges are found in a job
    of its own, which returns up to ``buckets`` numbers per group.
    """
    key = F.col(order).cast("double")
    if descending:
        key = -key
    d = df.withColumn("_key", key)
    if by:
        # The ranges are found once: approximate quantiles differ from run to run, and the
        # totals below must be of the same ranges as the running sums.
        found = d.groupBy(*by).agg(range_bounds(F.col("_key"), buckets, 10000).alias("_bounds"))
        bounds = df.sparkSession.createDataFrame(found.collect(), found.schema)
        d = with_bucket(d.join(F.broadcast(bounds), by, "left"), F.col("_key"), "_bounds", buckets, "_bucket").drop("_bounds")
        # Without this exchange the join would leave each group in one task.
        d = d.repartition(*by, "_bucket")
    else:
        row = d.agg(range_bounds(F.col("_key"), buckets, 10000)).first()
        edges = [] if row is None or row[0] is None else sorted(set(row[0]))
        d = bucketize(d, F.col("_key"), edges, "_bucket")

    totals = d.groupBy(*by, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    lower = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket", *[F.coalesce(F.sum(f"_t_{v}").over(lower), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    inside = Window.partitionBy(*by, "_bucket").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    out = d.join(offsets, [*by, "_bucket"], "left")
    out = out.withColumns(
        {
            f"{v}_before": F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0))
            for v in values
        }
    )
    return out.drop("_key", "_bucket", *[f"_o_{v}" for v in values])


def top_share(df: DataFrame, by: str, order: str, key: str, one_in: int) -> DataFrame:
    """Of each group's n rows, the floor(n / ``one_in``) highest by ``order``, with their ``rank`` from 1.

    Ties go to the smaller ``key``.  Values are counted first; their running
    totals tell which can be among the highest, and only rows with such values
    are ranked, each value by itself.  ``df`` is read several times.
    """
    counts = df.groupBy(by, order).agg(F.count(F.lit(1)).alias("_n"))
    allowed = df.groupBy(by).agg(F.floor(F.count(F.lit(1)) / one_in).alias("_allowed"))
    high = sum_before(counts, [by], order, ["_n"], descending=True).join(allowed, by).where("_n_before < _allowed")
    among = F.row_number().over(Window.partitionBy(by, order).orderBy(key))
    ranked = df.join(high.drop("_n"), [by, order]).withColumn("rank", (F.col("_n_before") + among).cast("int"))
    return ranked.where(F.col("rank") <= F.col("_allowed")).drop("_n_before", "_allowed")


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], k: int, spread: int = 16,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    Two rounds: rows are first ranked inside (group, salt) slices, where the
    salt spreads a large group over ``spread`` tasks, and only the best ``k``
    of each slice survive; the final ranking sees at most ``k * spread`` rows
    per group.
    """
    from pyspark.sql.types import MapType

    hashable = [f.name for f in df.schema.fields if not isinstance(f.dataType, MapType)]
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in hashable]), F.lit(spread))
    pre = Window.partitionBy(*by, "_salt").orderBy(*order)
    final = Window.partitionBy(*by).orderBy(*order)
    return (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(pre))
        .filter(F.col("_r") <= k)
        .withColumn(rank_col, F.row_number().over(final).cast("int"))
        .filter(F.col(rank_col) <= k)
        .drop("_salt", "_r")
    )

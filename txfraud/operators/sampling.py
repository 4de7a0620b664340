"""Reproducible splits, rebalancing and bootstrap resampling.

``method="hash"`` (the default) decides each row from
``uniform(salt, transaction_id)``: the assignment depends only on the row's
id, never on partitioning or order, and needs no sort or second scan.
``method="native"`` uses Spark's random generator with a seed, which is
reproducible only for the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfraud.functions.columns import hash_prefix, poisson_draw, poisson_positive, uniform_below

DEFAULT_SEED = 29


def split_side(df: DataFrame, test_size: float = 0.2, salt: str = "split", key: str = "transaction_id",
               method: str = "hash", seed: int = DEFAULT_SEED) -> DataFrame:
    """Append ``side`` ('train' or 'test'); each row is in exactly one side."""
    if method == "hash":
        in_test = uniform_below(salt, key, test_size)
    elif method == "native":
        in_test = F.rand(seed) < test_size
    else:
        raise ValueError(f"unknown split method {method!r}; use 'hash' or 'native'")
    return df.withColumn("side", F.when(in_test, F.lit("test")).otherwise(F.lit("train")))


def sides(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The (train, test) rows of a table with ``side``."""
    return (
        marked.filter(F.col("side") == "train").drop("side"),
        marked.filter(F.col("side") == "test").drop("side"),
    )


def random_split(df: DataFrame, test_size: float = 0.2, salt: str = "split", key: str = "transaction_id",
                 method: str = "hash", seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Disjoint (train, test) of about 1 - test_size and test_size of the rows."""
    return sides(split_side(df, test_size, salt, key, method, seed))


def stratified_side(df: DataFrame, label: str = "tx_fraud", test_size: float = 0.2, salt: str = "split",
                    key: str = "transaction_id") -> DataFrame:
    """Per-class split of rows labelled 0 or 1; salt ``<salt>:<label>`` per class.

    One filter over the data instead of one scan per class: both classes
    keep about ``test_size`` of their rows in test.
    """
    salted = F.concat(F.lit(f"{salt}:"), F.col(label).cast("string"))
    return df.filter(F.col(label).isin(0, 1)).withColumn(
        "side", F.when(uniform_below(salted, key, test_size), F.lit("test")).otherwise(F.lit("train"))
    )


def stratified_split(df: DataFrame, label: str = "tx_fraud", test_size: float = 0.2, salt: str = "split",
                     key: str = "transaction_id") -> tuple[DataFrame, DataFrame]:
    return sides(stratified_side(df, label, test_size, salt, key))


def combine_classes(*parts: DataFrame) -> DataFrame:
    """UNION ALL of class subsets by column name; repeats are kept."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def downsample_majority(train: DataFrame, label: str = "tx_fraud", salt: str = "down",
                        key: str = "transaction_id") -> DataFrame:
    """Keep every fraud row and each legitimate row with probability F / L.

    The two class counts come from one aggregate (a single small row on the
    driver).  The ratio is capped at 1; an empty class is an error, because
    the ratio would be undefined or the sample empty.
    """
    y = F.col(label)
    counts = train.agg(F.count_if(y == 1).alias("f"), F.count_if(y == 0).alias("l")).first()
    frauds, legit = counts["f"], counts["l"]
    if not frauds or not legit:
        raise ValueError(
            f"cannot rebalance: training rows hold {frauds} fraud and {legit} legitimate rows; "
            "both classes must be present"
        )
    ratio = min(1.0, frauds / legit)
    return train.filter((y == 1) | ((y == 0) & uniform_below(salt, key, ratio)))


def bootstrap_weights(df: DataFrame, replicates: int = 10, seed: int = DEFAULT_SEED,
                      key: str = "transaction_id") -> DataFrame:
    """Poisson(0.2) bootstrap resamples as row weights, one row per (replicate, row).

    Each replicate draws from its own salt ``boot:<seed>:<r>``, so
    replicates differ.  Rows with weight 0 are left out; the expansion is a
    narrow ``explode``, with no shuffle.
    """
    r = F.col("replicate")
    salt = F.concat(F.lit(f"boot:{seed}:"), r.cast("string"))
    return (
        df.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
        .withColumn("_draw", hash_prefix(salt, key))
        .filter(poisson_positive(F.col("_draw")))
        .withColumn("weight", poisson_draw(F.col("_draw")))
        .drop("_draw")
    )

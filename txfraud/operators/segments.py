"""Search for combinations of attribute values in which fraud is frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfraud.functions.columns import utc_date, utc_hour

ATTRIBUTES = ["terminal_id", "customer_id", "tx_hour", "weekday", "amount_band"]


def with_attributes(df: DataFrame) -> DataFrame:
    """The attributes of each row and its label; an amount that is missing or NaN has no band."""
    amount = F.col("tx_amount").cast("double")
    return df.select(
        "terminal_id", "customer_id", utc_hour("tx_datetime").alias("tx_hour"),
        (F.weekday(utc_date("tx_datetime")) + 1).alias("weekday"),
        F.when(~F.isnan(amount), F.floor(amount / 50)).alias("amount_band"), "tx_fraud",
    )


def fraud_segments(df: DataFrame, attributes: list[str] = ATTRIBUTES, least_share: float = 0.001,
                   least_lift: float = 2.0, label: str = "tx_fraud") -> DataFrame:
    """Every combination of values with enough rows and a high fraud rate; none is missed.

    A segment fixes one or more of ``attributes`` and leaves the others null.
    It is listed if it holds at least ``least_share`` of all rows, a fraud, and
    a fraud rate of at least ``least_lift`` times the overall one.

    A segment can be that large only if each of its values is.  So the frequent
    values of each attribute are found first, at most ``1 / least_share`` of
    them, and all others become null.  What is left are few distinct
    combinations with their counts, and only these are extended to all sets of
    attributes.  ``df`` is read twice.
    """
    rows = df.select(*attributes, (F.col(label) == 1).cast("int").alias("_fraud"))
    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("_fraud"), F.lit(0)).alias("frauds")).first()
    enough = F.col("rows") / total["rows"] >= least_share
    # The same single scan counts the values of every attribute.
    values = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("long").alias("value")) for a in attributes])
    frequent = (
        rows.select(F.inline(values)).where("value is not null").groupBy("attribute", "value")
        .agg(F.count(F.lit(1)).alias("rows")).where(enough).select("attribute", "value").collect()
    )
    for a in attributes:
        kept = [r["value"] for r in frequent if r["attribute"] == a]
        rows = rows.withColumn(a, F.when(F.col(a).isin(kept), F.col(a)) if kept else F.lit(None).cast(rows.schema[a].dataType))
    combined = rows.groupBy(*attributes).agg(F.count(F.lit(1)).alias("_rows"), F.sum("_fraud").alias("_frauds"))
    # A null of the data is no value, so groups that would use one are dropped.
    segments = combined.cube(*attributes).agg(
        F.sum("_rows").alias("rows"), F.sum("_frauds").alias("frauds"), F.grouping_id().alias("_open"),
        *[F.grouping(a).alias(f"_open_{a}") for a in attributes],
    )
    for a in attributes:
        segments = segments.where((F.col(f"_open_{a}") == 1) | F.col(a).isNotNull())
    rate = F.col("frauds") / F.col("rows")
    overall = total["frauds"] / total["rows"] if total["rows"] else 0.0
    return (
        segments.where(F.col("_open") != 2 ** len(attributes) - 1)
        .where(enough & (F.col("frauds") > 0) & (rate >= least_lift * overall))
        .select(*attributes, "rows", "frauds", rate.alias("fraud_rate"))
    )

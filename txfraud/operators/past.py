"""What was known when a transaction happened: totals over strictly earlier rows.

A running total per key would put a busy key's whole history into one task.
Here rows are first totalled per key and instant, then per key and UTC day; an
ordered window runs inside each day only and adds the totals of earlier days.
A task so sees one key's instants of one day, of which there are 86,400 at most
for times in whole seconds, however many rows there are.

Most customers and terminals have few rows.  To describe every single row,
:func:`with_totals_before` sorts such a key's rows once and moves no totals; only
busy keys are cut into days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txfraud.functions.columns import utc_date


def totals_before(rows: DataFrame, by: list[str], time: str, sums: dict[str, Column]) -> DataFrame:
    """One row per ``by`` and ``time`` with the sum of each of ``sums`` over the key's earlier rows.

    Also ``previous``, the key's latest earlier time, null on its first.  Rows of
    the same time do not count for each other.  An empty ``by`` is one key.
    """
    at = rows.groupBy(*by, time).agg(*[F.sum(v).alias(n) for n, v in sums.items()]).withColumn("_day", utc_date(time))
    days = at.groupBy(*by, "_day").agg(*[F.sum(n).alias(n) for n in sums], F.max(time).alias("previous"))
    earlier_days = Window.partitionBy(*by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = days.select(
        *by, "_day", *[F.sum(n).over(earlier_days).alias(f"_{n}") for n in sums],
        F.max("previous").over(earlier_days).alias("_previous"),
    )
    same_day = Window.partitionBy(*by, "_day").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    return at.join(so_far, [*by, "_day"]).select(
        *by, time,
        *[(F.coalesce(F.sum(n).over(same_day), zero) + F.coalesce(f"_{n}", zero)).alias(n) for n in sums],
        F.coalesce(F.max(time).over(same_day), "_previous").alias("previous"),
    )


BUSY_ROWS = 1_000_000  # keys with more rows than this are cut into days


def busy_keys(rows: DataFrame, key: str, busy_rows: int = BUSY_ROWS) -> list:
    """Values of ``key`` with more than ``busy_rows`` rows: at most one in so many rows."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    return [r[0] for r in counts.where(F.col("count") > busy_rows).collect()]


def with_totals_before(rows: DataFrame, key: str, time: str, sums: dict[str, Column], busy: list) -> DataFrame:
    """``rows`` with the sum of each of ``sums`` over the earlier rows of the same ``key``, and ``previous``.

    The values are those of :func:`totals_before`, and null where ``key`` is.
    ``busy`` lists the :func:`busy_keys`; as they are few, so are their totals
    per day.  Every row is shuffled once.
    """
    known = F.col(key).isNotNull()
    # Rows without a key are spread by their time; their totals are not used.
    part = F.when(~known, F.col(time))
    if busy:
        part = part.when(F.col(key).isin(busy), utc_date(time).cast("timestamp"))
    derived = [part.alias("_part"), F.unix_micros(time).alias("_at"), *[v.alias(n) for n, v in sums.items()]]
    # Only the columns of ``rows`` move; what is derived from them is added where they arrive.
    valued = rows.repartition(F.col(key), part).select("*", *derived)
    earlier = Window.partitionBy(key, "_part").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    found = {n: F.coalesce(F.sum(n).over(earlier), F.lit(0)) for n in sums} | {"previous": F.max(time).over(earlier)}
    out = valued.select(*rows.columns, "_part", *[v.alias(n) for n, v in found.items()])
    if busy:
        days = rows.where(F.col(key).isin(busy)).select("*", *derived).groupBy(key, "_part").agg(
            *[F.sum(n).alias(n) for n in sums], F.max(time).alias("previous")
        )
        before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        so_far = days.select(
            key, "_part", *[F.sum(n).over(before).alias(f"_before{n}") for n in sums],
            F.max("previous").over(before).alias("_before_previous"),
        )
        out = out.join(F.broadcast(so_far), [key, "_part"], "left").withColumns(
            {n: F.col(n) + F.coalesce(f"_before{n}", F.lit(0)) for n in sums}
            | {"previous": F.coalesce("previous", "_before_previous")}
        )
    return out.select(*rows.columns, *[F.when(known, F.col(n)).alias(n) for n in found])


def _share(frauds: str, labelled: str) -> Column:
    return F.when(F.col(labelled) > 0, F.col(frauds) / F.col(labelled))


def history_features(df: DataFrame, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Past behaviour of each transaction's customer and the fraud rate of its terminal so far.

    ``customer_transactions``, ``customer_mean_amount`` and
    ``seconds_since_last`` are null without a customer.
    ``percent_fraud_on_terminal`` is a share from 0 to 1; a terminal without
    earlier labels takes the share over all terminals, and if there is none
    either, null.  Neither a row's own label nor a later row has an influence.
    ``df`` is read several times; callers pass a written table.
    """
    labels = {"_labelled": F.col("tx_fraud").isin(0, 1).cast("int"), "_frauds": (F.col("tx_fraud") == 1).cast("int")}
    labels = {n: F.coalesce(v, F.lit(0)) for n, v in labels.items()}
    columns = ["transaction_id", "tx_datetime", "customer_id", "tx_amount"]
    rated = with_totals_before(df.select(*columns, "terminal_id", "tx_fraud"), "terminal_id", "tx_datetime", labels,
                               busy_keys(df, "terminal_id", busy_rows))
    rated = rated.select(*columns, "terminal_id", _share("_frauds", "_labelled").alias("_own"))
    everywhere = totals_before(df, [], "tx_datetime", labels).select("tx_datetime", _share("_frauds", "_labelled").alias("_all"))
    # Only rows of terminals without earlier labels need the share over all terminals.
    rest = rated.where("_own is null").join(everywhere, "tx_datetime", "left")
    rates = rated.where("_own is not null").select(*columns, F.col("_own").alias("percent_fraud_on_terminal")).unionByName(
        rest.select(*columns, F.when(F.col("terminal_id").isNotNull(), F.col("_all")).alias("percent_fraud_on_terminal"))
    )
    amount = F.col("tx_amount").cast("double")
    known = amount.isNotNull() & ~F.isnan(amount)
    sums = {"_rows": F.lit(1), "_amount": F.when(known, amount).otherwise(0.0), "_amounts": known.cast("int")}
    return with_totals_before(rates, "customer_id", "tx_datetime", sums, busy_keys(df, "customer_id", busy_rows)).select(
        "transaction_id",
        F.col("_rows").alias("customer_transactions"),
        F.when(F.col("_amounts") > 0, F.col("_amount") / F.col("_amounts")).alias("customer_mean_amount"),
        ((F.unix_micros("tx_datetime") - F.unix_micros("previous")) / 1e6).alias("seconds_since_last"),
        "percent_fraud_on_terminal",
    )

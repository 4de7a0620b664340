"""Model features and labelled-data aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfraud.functions.columns import is_zero_terminal, time_of_day, utc_date, utc_hour


def add_features(df: DataFrame) -> DataFrame:
    """Append ``tx_hour``, ``is_zero_terminal`` and ``time_of_day``.

    One projection shared by batch training, batch scoring and streams.
    """
    return df.withColumns(
        {
            "tx_hour": utc_hour("tx_datetime"),
            "is_zero_terminal": is_zero_terminal("terminal_id"),
        }
    ).withColumn("time_of_day", time_of_day("tx_hour"))


def _fraud(label: str = "tx_fraud"):
    return F.col(label) == 1


def class_balance(df: DataFrame, label: str = "tx_fraud") -> DataFrame:
    """Legitimate, fraud and unlabelled counts and the fraud-to-legitimate ratio."""
    y = F.col(label)
    return df.agg(
        F.count_if(y == 0).alias("legit_rows"),
        F.count_if(y == 1).alias("fraud_rows"),
        F.count_if(y.isNull() | ~y.isin(0, 1)).alias("unlabelled_rows"),
    ).withColumn(
        "fraud_to_legit",
        F.when(F.col("legit_rows") > 0, F.col("fraud_rows") / F.col("legit_rows")),
    )


def fraud_rate_by(df: DataFrame, *keys: str, label: str = "tx_fraud") -> DataFrame:
    """Rows, fraud rows and mean label (over rows labelled 0 or 1) per segment."""
    y = F.col(label)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == 1).alias("fraud_rows"),
        F.avg(F.when(y.isin(0, 1), y)).alias("fraud_rate"),
    )


def terminal_fraud_rates(df: DataFrame, label: str = "tx_fraud") -> DataFrame:
    """Per-terminal fraud rate of labelled rows, plus a null-terminal total row.

    ``rollup`` adds the grand total in the same aggregation; its row, with
    ``terminal_id`` null, is the fallback rate for terminals never seen.
    Callers pass cleaned rows, where a missing terminal is already 0.
    """
    y = F.col(label)
    return (
        df.filter(y.isin(0, 1))
        .rollup("terminal_id")
        .agg(
            F.count(F.lit(1)).alias("labelled_rows"),
            F.count_if(y == 1).alias("fraud_rows"),
        )
        .withColumn("percent_fraud_on_terminal", F.col("fraud_rows") / F.col("labelled_rows"))
        .select("terminal_id", "labelled_rows", "fraud_rows", "percent_fraud_on_terminal")
    )


def attach_terminal_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach ``percent_fraud_on_terminal`` and ``seen`` from a rate table.

    ``rates`` is the output of :func:`terminal_fraud_rates`.  Terminals with
    a row take their own rate; the others take the rate of the total row.
    The total is a scalar subquery, so only the per-terminal lookup is a join.
    Its table has one row per terminal, far fewer than transactions; AQE
    broadcasts it when its measured size is small and keeps a shuffle join
    otherwise.
    """
    own = rates.filter(F.col("terminal_id").isNotNull()).select(
        "terminal_id", F.col("percent_fraud_on_terminal").alias("_rate")
    )
    total = rates.filter(F.col("terminal_id").isNull()).agg(F.max_by("percent_fraud_on_terminal", "labelled_rows"))
    return (
        df.join(own, "terminal_id", "left")
        .withColumn("seen", F.col("_rate").isNotNull())
        .withColumn("percent_fraud_on_terminal", F.coalesce(F.col("_rate"), total.scalar()))
        .drop("_rate")
    )


def daily_summary(df: DataFrame) -> DataFrame:
    """Per UTC day: rows, frauds, amounts, distinct customers and terminals."""
    amt = F.col("tx_amount").cast("double")
    good_amt = F.when(~F.isnan(amt), amt)
    fraud = _fraud()
    return (
        df.withColumn("day", utc_date("tx_datetime"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(fraud).alias("frauds"),
            F.coalesce(F.sum(good_amt), F.lit(0.0)).alias("amount"),
            F.coalesce(F.sum(F.when(fraud, good_amt)), F.lit(0.0)).alias("fraud_amount"),
            F.countDistinct("customer_id").alias("customers"),
            F.countDistinct("terminal_id").alias("terminals"),
        )
    )


def scenario_breakdown(df: DataFrame) -> DataFrame:
    """Per fraud scenario code: rows, frauds, mean amount and share of all frauds."""
    amt = F.col("tx_amount").cast("double")
    per = df.groupBy("tx_fraud_scenario").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_fraud()).alias("fraud_rows"),
        F.avg(F.when(~F.isnan(amt), amt)).alias("mean_amount"),
    )
    # One row per scenario code: the total over this small result is a
    # single-partition window over a handful of rows.
    total = F.sum("fraud_rows").over(_everything())
    return per.withColumn(
        "share_of_frauds", F.when(total > 0, F.col("fraud_rows") / total)
    )


def _everything():
    from pyspark.sql import Window

    return Window.partitionBy()

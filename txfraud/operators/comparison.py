"""Whether one model ranks the same rows better than another."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfraud.operators.ranking import sum_before

COMPARISON_SCHEMA = (
    "fraud_rows bigint, legit_rows bigint, base_auc double, extended_auc double, std_error double, p_value double"
)


def _win_shares(counts: DataFrame, scores: list[str], frauds: int, legit: int) -> DataFrame:
    """``model, score``: the share of legitimate rows below the score and of frauds above it, ties one half."""
    both = F.array(*[F.struct(F.lit(s).alias("model"), F.col(s).alias("score")) for s in scores])
    per_score = counts.select("_y", "_w", F.inline(both)).groupBy("model", "score").agg(
        F.sum(F.when(F.col("_y") == 1, F.col("_w")).otherwise(0)).alias("_p"),
        F.sum(F.when(F.col("_y") == 0, F.col("_w")).otherwise(0)).alias("_n"),
    )
    ranked = sum_before(per_score, ["model"], "score", ["_p", "_n"])
    return ranked.select(
        "model", "score",
        ((F.col("_n_before") + F.col("_n") / 2) / legit).alias("below"),
        (1 - (F.col("_p_before") + F.col("_p") / 2) / frauds).alias("above"),
    )


def paired_auc_test(df: DataFrame, base: str, extended: str, label: str = "tx_fraud") -> DataFrame:
    """DeLong's test of two scores on the same rows: one row of both areas, standard error and p-value.

    Each fraud gets the share of legitimate rows it outscores, each legitimate
    row the share of frauds that outscore it, under both models.  The variances
    of the differences give the standard error of the difference in area.  Rows
    are first reduced to counts per label and pair of scores, so equal scores
    cost one row.  With fewer than two rows of a class only the counts are
    given; without any error the p-value is null.  ``df`` is read several times.
    """
    spark = df.sparkSession
    rows = df.where(F.col(label).isin(0, 1))
    counts = rows.groupBy(F.col(label).alias("_y"), F.col(base).alias("base"), F.col(extended).alias("extended")).agg(
        F.count(F.lit(1)).alias("_w")
    )
    size = {r["_y"]: r["n"] for r in counts.groupBy("_y").agg(F.sum("_w").alias("n")).collect()}
    m, n = size.get(1, 0), size.get(0, 0)
    if m < 2 or n < 2:
        return spark.createDataFrame([(m, n, None, None, None, None)], COMPARISON_SCHEMA)
    shares = _win_shares(counts, ["base", "extended"], m, n)
    for name in ("base", "extended"):
        own = shares.where(F.col("model") == name).select(
            F.col("score").alias(name), F.col("below").alias(f"_{name}_below"), F.col("above").alias(f"_{name}_above")
        )
        counts = counts.join(own, name)
    won = {s: F.when(F.col("_y") == 1, F.col(f"_{s}_below")).otherwise(F.col(f"_{s}_above")) for s in ("base", "extended")}
    w, d = F.col("_w"), F.col("_d")
    sums = {
        r["_y"]: r
        for r in counts.select("_y", "_w", won["base"].alias("_b"), won["extended"].alias("_e"), (won["extended"] - won["base"]).alias("_d"))
        .groupBy("_y")
        .agg(F.sum(w * F.col("_b")).alias("b"), F.sum(w * F.col("_e")).alias("e"), F.sum(w * d).alias("d"), F.sum(w * d * d).alias("dd"))
        .collect()
    }
    variance = sum(max(0.0, sums[y]["dd"] - sums[y]["d"] ** 2 / k) / (k - 1) / k for y, k in ((1, m), (0, n)))
    base_auc, extended_auc, error = sums[1]["b"] / m, sums[1]["e"] / m, math.sqrt(variance)
    p = math.erfc(abs(extended_auc - base_auc) / error / math.sqrt(2)) if error > 0 else None
    return spark.createDataFrame([(m, n, base_auc, extended_auc, error, p)], COMPARISON_SCHEMA)

"""Model evaluation: exact and binned ROC AUC, confusion reports, cut search.

The exact AUC is the Mann-Whitney statistic: the weighted share of
(fraud, legitimate) pairs where the fraud row scores higher, ties counting
one half.  Rows are first grouped by distinct score (a partial aggregate),
then each score's fraud weight is multiplied by the legitimate weight below
it, using the range-bucketed running sum of :mod:`txfraud.operators.ranking`.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txfraud.functions.columns import utc_date
from txfraud.operators.ranking import bucketize, range_bounds, sum_before, with_bucket


def default_buckets(df: DataFrame) -> int:
    """Score buckets for the ordered windows: a few per shuffle partition, which follow the data."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(64, 4 * parts)


def _score_buckets(per_score: DataFrame, by: list[str], score: str, buckets: int) -> DataFrame:
    """Add ``_bucket``: ranges of ``score`` cut at approximate quantiles.

    Bucket numbers grow with the score and equal scores share a bucket, so
    ordering inside buckets plus bucket order is the global order.  Cutting
    at quantiles of the distinct scores keeps buckets balanced however the
    scores are distributed.
    """
    key = F.col(score).cast("double")
    accuracy = max(1000, 10 * buckets)  # the bounds only need to balance the buckets, not to be exact
    if by:
        # One row per group with at most ``buckets`` numbers.  It is broadcast: a join by
        # shuffle would bring all scores of a group into one task.
        # Scores without weight need no range.  As the weights are read here
        # too, both sides of the join share one shuffle of the scores.
        bounds = per_score.groupBy(*[F.col(c).alias(f"_by_{i}") for i, c in enumerate(by)]).agg(
            range_bounds(F.when(F.col("_p") + F.col("_n") > 0, key), buckets, accuracy).alias("_bounds")
        )
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_by_{i}")) for i, c in enumerate(by)])
        ranged = with_bucket(per_score.join(F.broadcast(bounds), same), key, "_bounds", buckets, "_bucket")
        return ranged.select(*per_score.columns, "_bucket")
    row = per_score.agg(range_bounds(key, buckets, accuracy)).first()
    edges = sorted(set(row[0])) if row and row[0] else []
    return bucketize(per_score, key, edges, "_bucket")


def roc_auc(df: DataFrame, score: str = "score", label: str = "tx_fraud", by: list[str] | None = None,
            weight: str | None = None, buckets: int | None = None) -> DataFrame:
    """Exact ROC AUC per ``by`` group: columns ``by..., positives, negatives, roc_auc``.

    ``positives``/``negatives`` are class weights (row counts when
    unweighted).  ``roc_auc`` is null when a class has zero weight.

    Plan: (1) fraud weight ``p`` and legitimate weight ``n`` per distinct
    score (partial aggregation); (2) scores cut into quantile buckets; (3) an
    ordered window inside each bucket gives the legitimate weight below each
    score within its bucket, and the same partitioning aggregates each
    bucket to its inner sum and totals; (4) the tiny per-bucket table adds,
    for every bucket, its fraud weight times the legitimate weight of all
    lower buckets.  No step orders all scores in one task.

    With ``by`` the bucket bounds are joined per group and the whole plan is
    one lazy query.  Without it the per-score table is persisted, the bounds
    are read from it, and the one-row result is computed right away, so the
    input is scanned once.
    """
    by = list(by or [])
    buckets = buckets or default_buckets(df)
    w = F.col(weight) if weight else F.lit(1)
    y = F.col(label)
    per_score = df.filter(y.isin(0, 1) & F.col(score).isNotNull()).groupBy(*by, score).agg(
        F.sum(F.when(y == 1, w).otherwise(0)).cast("bigint" if weight is None else "double").alias("_p"),
        F.sum(F.when(y == 0, w).otherwise(0)).cast("bigint" if weight is None else "double").alias("_n"),
    )
    if by:
        return _auc_from_scores(per_score, by, score, buckets)
    per_score = per_score.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = _auc_from_scores(per_score, by, score, buckets)
        rows = result.collect()
        schema = result.schema
    finally:
        per_score.unpersist()
    return df.sparkSession.createDataFrame(rows, schema)


def _auc_from_scores(per_score: DataFrame, by: list[str], score: str, buckets: int) -> DataFrame:
    # Without this exchange a join on the group alone would leave each group's scores in one task.
    bucketed = _score_buckets(per_score, by, score, buckets).repartition(*by, "_bucket")
    inside = Window.partitionBy(*by, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_n").over(inside), F.lit(0))
    per_bucket = (
        bucketed.withColumn("_inner", F.col("_p") * (below + F.col("_n") / 2.0))
        .groupBy(*by, "_bucket")
        .agg(F.sum("_inner").alias("_inner"), F.sum("_p").alias("_bp"), F.sum("_n").alias("_bn"))
    )
    lower = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("_inner") + F.col("_bp").cast("double") * F.coalesce(F.sum("_bn").over(lower), F.lit(0)).cast("double")
    agg = per_bucket.withColumn("_wins", wins).groupBy(*by).agg(
        F.coalesce(F.sum("_bp"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("_bn"), F.lit(0)).alias("negatives"),
        F.sum("_wins").alias("_wins")
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return agg.select(*by, "positives", "negatives", auc.alias("roc_auc"))


def binned_roc_auc(df: DataFrame, score: str = "score", label: str = "tx_fraud", bins: int = 1000) -> DataFrame:
    """ROC AUC with scores summarised into at most ``bins`` quantile bins.

    The score distribution is cut at ``bins - 1`` approximate quantiles
    (one partial-aggregate pass); pairs inside one bin count one half, so
    the error stays near 1 / (2 * bins).
    """
    y = F.col(label)
    rows = df.filter(y.isin(0, 1) & F.col(score).isNotNull())
    probs = [i / bins for i in range(1, bins)]
    row = rows.agg(F.percentile_approx(F.col(score).cast("double"), probs, 10 * bins)).first()
    bounds = sorted(set(row[0])) if row and row[0] else []
    binned = bucketize(rows, F.col(score).cast("double"), bounds, "_bin")
    return roc_auc(binned, "_bin", label).select("roc_auc")


def confusion(predicted: Column, label: str = "tx_fraud") -> list[Column]:
    y = F.col(label)
    return [
        F.count_if(predicted & (y == 1)).alias("tp"),
        F.count_if(predicted & (y == 0)).alias("fp"),
        F.count_if(~predicted & (y == 1)).alias("fn"),
        F.count_if(~predicted & (y == 0)).alias("tn"),
    ]


def classification_report(df: DataFrame, predicted: Column, label: str = "tx_fraud",
                          fp_cap: float = 0.05) -> DataFrame:
    """Confusion counts, recall, precision and false positives over all rows."""
    agg = df.agg(*confusion(predicted, label), F.count(F.lit(1)).alias("_rows"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    share = F.col("fp") / F.col("_rows")
    return agg.select(
        "tp", "fp", "fn", "tn",
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(F.col("_rows") > 0, share).alias("fp_share"),
        F.when(F.col("_rows") > 0, share <= fp_cap).alias("within_cap"),
    )


def fp_share_by_day(df: DataFrame, predicted: Column, label: str = "tx_fraud", fp_cap: float = 0.05) -> DataFrame:
    """Daily rows, false positives and their share against the cap."""
    y = F.col(label)
    agg = df.groupBy(utc_date("tx_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(predicted & (y == 0)).alias("fp")
    )
    return agg.withColumn("fp_share", F.col("fp") / F.col("rows")).withColumn(
        "within_cap", F.col("fp_share") <= fp_cap
    )


def monthly_loss_report(df: DataFrame, predicted: Column, label: str = "tx_fraud", max_missed: int = 2,
                        max_loss: float = 500000.0) -> DataFrame:
    """Missed frauds per UTC month, count and amount, against the limits."""
    y = F.col(label)
    missed = (y == 1) & ~predicted
    agg = df.groupBy(F.trunc(utc_date("tx_datetime"), "month").alias("month")).agg(
        F.count_if(y == 1).alias("frauds"),
        F.count_if(missed).alias("missed_frauds"),
        F.coalesce(F.sum(F.when(missed, F.col("tx_amount").cast("double"))), F.lit(0.0)).alias("missed_amount"),
    )
    return agg.withColumn(
        "breach", (F.col("missed_frauds") > max_missed) | (F.col("missed_amount") > max_loss)
    )


def cut_for_fp_cap(df: DataFrame, score: str = "score", label: str = "tx_fraud", cap_denominator: int = 20,
                   buckets: int = 256) -> DataFrame:
    """Smallest integer cut whose false positives are at most 1/``cap_denominator`` of all rows.

    A row is predicted fraud when its score exceeds the cut.  False
    positives at a cut are the legitimate rows scoring above it, so the
    answer is the smallest distinct legitimate score whose count of higher
    legitimate scores fits the cap, found with a descending running sum.
    When every legitimate row fits, all rows may be flagged and the cut is
    one below the lowest score.  Returns ``cut, fp_share, recall``.

    Rows are reduced once to counts per distinct score and class, which are
    persisted; totals, the running sum and the counts at the cut all read
    that table.
    """
    y = F.col(label)
    per_score = df.groupBy(score).agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(y == 0).alias("_c"),
        F.count_if(y == 1).alias("_f"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = per_score.agg(
            F.sum("_all").alias("rows"), F.sum("_c").alias("legit"), F.sum("_f").alias("frauds"),
            F.min(score).alias("lowest"),
        ).first()
        rows, legit, frauds, lowest = totals["rows"] or 0, totals["legit"] or 0, totals["frauds"] or 0, totals["lowest"]
        allowed = rows // cap_denominator
        if rows == 0:
            cut = None
        elif legit <= allowed:
            cut = int(lowest) - 1
        else:
            above = sum_before(per_score.filter(F.col("_c") > 0), [], score, ["_c"], buckets, descending=True)
            cut = int(above.filter(F.col("_c_before") <= allowed).agg(F.min(score)).first()[0])
        at_cut = per_score.filter(F.col(score) > F.lit(cut)).agg(
            F.sum("_c").alias("fp"), F.sum("_f").alias("tp")
        ).first() if cut is not None else None
    finally:
        per_score.unpersist()
    fp = (at_cut["fp"] or 0) if at_cut else 0
    tp = (at_cut["tp"] or 0) if at_cut else 0
    return df.sparkSession.createDataFrame(
        [(cut, fp / rows if rows else None, tp / frauds if frauds else None)],
        "cut bigint, fp_share double, recall double",
    )

"""Model experiments: does retraining pay, does history help, and what is a score worth.

All jobs read ``transactions.parquet`` under ``root`` and fit the logistic fraud
model with the settings of ``fit_fraud_model``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfraud.functions.columns import utc_date
from txfraud.operators import features, model, sampling
from txfraud.operators.cleaning import labelled
from txfraud.operators.comparison import paired_auc_test
from txfraud.operators.drift import distribution_distance
from txfraud.operators.evaluation import roc_auc
from txfraud.operators.ranking import top_share
from txfraud.plans.behaviour import stored, transaction_history_features
from txfraud.plans.cleaning import STRICT_TRANSACTIONS_SQL, strict
from txfraud.plans.streams import CLEANED_LINES_SQL
from txfraud.plans.training import labelled_history, rows_with_side
from txfraud.session import use_utc, work_path
from txfraud.sources.lines import clean_lines, parse_lines
from txfraud.sources.tables import read_table, with_tx_date

HISTORY = ["customer_transactions", "customer_mean_amount", "seconds_since_last", "percent_fraud_on_terminal"]


def retraining_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the ROC AUC of a model refitted on all earlier months and of the first such model.

    The cleaned history is written once, partitioned by month, and every fit
    and test reads the months it needs.  Every task of the cleaning writes its
    part of a month, so that a month is also read by many tasks.  A model whose training rows lack a
    class has no area, and neither has a month whose rows lack one.
    """
    path = work_path(spark, "rows_by_month", fresh=True)
    rows = features.add_features(labelled(strict(spark, root))).withColumn("month", F.trunc(utc_date("tx_datetime"), "month"))
    rows = rows.select("month", model.LABEL, *model.NUMERIC, model.CATEGORICAL)
    rows.write.partitionBy("month").parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    counts = rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("tx_fraud") == 1).alias("frauds"))
    months = counts.orderBy("month").collect()

    listed, scored, first = [], [], None
    for k, test in enumerate(months[1:], start=1):
        earlier = months[:k]
        n, frauds = sum(m["rows"] for m in earlier), sum(m["frauds"] for m in earlier)
        listed.append((test["month"], n, test["rows"], test["frauds"]))
        train = rows.where(F.col("month") < test["month"])
        refitted = model.fit(train) if 0 < frauds < n else None
        first = refitted if k == 1 else first
        for name, fitted in (("retrained_auc", refitted), ("kept_auc", first)):
            if fitted is not None:
                own = model.score(fitted, rows.where(F.col("month") == test["month"]))
                scored.append(own.select("month", F.lit(name).alias("model"), "tx_fraud", "probability"))
    out = spark.createDataFrame(listed, "month date, train_rows bigint, test_rows bigint, fraud_rows bigint")
    if not scored:
        return out.withColumns({c: F.lit(None).cast("double") for c in ("retrained_auc", "kept_auc")})
    areas = roc_auc(reduce(DataFrame.unionByName, scored), "probability", by=["month", "model"])
    wide = areas.groupBy("month").pivot("model", ["retrained_auc", "kept_auc"]).agg(F.first("roc_auc"))
    return out.join(wide, "month", "left")


def rows_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs and label of each training row, with the past behaviour of its customer and terminal.

    Cleaning leaves the training rows dealt by transaction, as the join needs
    them, so they are joined right away and only the result is written.
    """
    past = transaction_history_features(spark, root)
    inputs = labelled_history(spark, root).select("transaction_id", model.LABEL, *model.NUMERIC, model.CATEGORICAL)
    known = inputs.join(past, "transaction_id", "left")
    known = known.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in HISTORY})
    return stored(spark, known, "rows_with_history")


def history_features_test(spark: SparkSession, root: str) -> DataFrame:
    """Test on held-out rows whether past behaviour of customer and terminal improves the model."""
    train, test = sampling.random_split(rows_with_history(spark, root))
    counts = train.agg(F.count_if(F.col("tx_fraud") == 1).alias("p"), F.count_if(F.col("tx_fraud") == 0).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        raise ValueError("cannot compare models: the training rows lack a class")
    base, extended = model.fit(train), model.fit(train, numeric=model.NUMERIC + HISTORY)
    both = model.score(base, test).withColumnRenamed("probability", "base").drop("prediction")
    both = model.score(extended, both).select("tx_fraud", "base", F.col("probability").alias("extended"))
    return paired_auc_test(stored(spark, both, "scores_of_both_models"), "base", "extended")


def calibrated_model(fitted: PipelineModel, rows: DataFrame) -> PipelineModel:
    """``fitted`` with one more stage: ``calibrated``, the fraud rate that goes with a probability.

    The rate is the isotonic fit of the label over ``rows``.  Spark pools
    neighbours inside ranges of scores first and then the pools that are left.
    Equal probabilities are one weighted point.
    """
    points = fitted.transform(rows).groupBy(model.fraud_probability().alias("p")).agg(
        F.avg("tx_fraud").alias("y"), F.count(F.lit(1)).cast("double").alias("w")
    )
    isotonic = IsotonicRegression(featuresCol="p", labelCol="y", weightCol="w").fit(points)
    isotonic.setFeaturesCol("probability").setFeatureIndex(1).setPredictionCol("calibrated")
    return PipelineModel([*fitted.stages, isotonic])


def calibrate_fraud_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train on rebalanced rows, learn true fraud rates on the held-out side, and save both as one model."""
    train, test = sampling.sides(rows_with_side(spark, root, assign=sampling.stratified_side))
    fitted = model.fit(sampling.downsample_majority(train))
    path = out or work_path(spark, "models", "calibrate_fraud_model", fresh=True)
    calibrated_model(fitted, test).write().save(path)
    return PipelineModel.load(path).transform(test).select(
        "transaction_id", "tx_fraud", model.fraud_probability().alias("probability"), "calibrated"
    )


def daily_fraud_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The twentieth of each day's live transactions with the highest expected loss, written by date.

    The model is fitted on the history; labels of the live lines play no part.
    """
    use_utc(spark)
    train, _ = sampling.sides(rows_with_side(spark, root))
    live = with_tx_date(clean_lines(parse_lines(read_table(spark, root, "tx_lines"))))
    scored = model.score(model.fit(train), features.add_features(live))
    scored = scored.withColumn("expected_loss", F.col("probability") * F.col("tx_amount"))
    scored = stored(spark, scored.select("transaction_id", "tx_date", "tx_amount", "probability", "expected_loss"), "expected_losses")
    alerts = top_share(scored, "tx_date", "expected_loss", "transaction_id", 20).withColumnRenamed("rank", "alert_rank")
    out = out or work_path(spark, "daily_fraud_alerts", fresh=True)
    alerts.hint("rebalance", "tx_date").write.partitionBy("tx_date").parquet(out)
    return spark.read.schema(alerts.schema).parquet(out).select(
        "transaction_id", "tx_date", "alert_rank", "tx_amount", "probability", "expected_loss"
    )


DRIFT_FEATURES = ["tx_amount", "tx_time_seconds", "is_zero_terminal", "time_of_day"]
_HOUR = "hour(tx_datetime AT TIME ZONE 'UTC')"
_VALUES = f"""unnest([{{'feature': 'tx_amount', 'value': tx_amount::DOUBLE}},
  {{'feature': 'tx_time_seconds', 'value': tx_time_seconds::DOUBLE}},
  {{'feature': 'is_zero_terminal', 'value': CASE WHEN terminal_id = 0 THEN 1.0 ELSE 0.0 END}},
  {{'feature': 'time_of_day', 'value': CASE WHEN {_HOUR} BETWEEN 6 AND 11 THEN 1.0 WHEN {_HOUR} BETWEEN 12 AND 17 THEN 2.0
                                     WHEN {_HOUR} BETWEEN 18 AND 23 THEN 3.0 ELSE 4.0 END}}], recursive := true)"""

# Greatest difference of the two cumulative shares over all values, per date and feature.
FEATURE_DRIFT_SQL = f"""
WITH b AS (SELECT feature, value, count(*) AS n FROM (SELECT {_VALUES} FROM ({STRICT_TRANSACTIONS_SQL})) GROUP BY ALL),
l AS (SELECT tx_date, feature, value, count(*) AS n FROM (SELECT tx_date, {_VALUES} FROM ({CLEANED_LINES_SQL})) GROUP BY ALL),
x AS (SELECT feature, value FROM b UNION SELECT feature, value FROM l),
g AS (SELECT d.tx_date, x.feature, x.value, coalesce(b.n, 0) AS b, coalesce(l.n, 0) AS l
      FROM (SELECT DISTINCT tx_date FROM l) d CROSS JOIN x
      LEFT JOIN b USING (feature, value) LEFT JOIN l ON l.tx_date = d.tx_date AND l.feature = x.feature AND l.value = x.value),
c AS (SELECT tx_date, feature, sum(b) OVER w AS b, sum(l) OVER w AS l, sum(b) OVER a AS bs, sum(l) OVER a AS ls
      FROM g WINDOW w AS (PARTITION BY tx_date, feature ORDER BY value), a AS (PARTITION BY tx_date, feature))
SELECT tx_date, feature, max(ls)::BIGINT AS live_rows, max(CASE WHEN bs > 0 THEN abs(b / bs - l / ls) END) AS distance
FROM c GROUP BY tx_date, feature
"""


def feature_drift_by_day(spark: SparkSession, root: str) -> DataFrame:
    """How far each day's live traffic is from the training history, per model input."""
    use_utc(spark)
    history = features.add_features(strict(spark, root)).select(*DRIFT_FEATURES)
    live = features.add_features(clean_lines(parse_lines(read_table(spark, root, "tx_lines"))))
    live = with_tx_date(live).select("tx_date", *DRIFT_FEATURES)
    found = distribution_distance(
        stored(spark, history, "history_features"), stored(spark, live, "live_features"), ["tx_date"], DRIFT_FEATURES
    )
    return found.withColumnRenamed("rows", "live_rows")

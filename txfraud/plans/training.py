"""Model jobs: feature vectors, fitting, tuning, evaluation, training runs.

Training data is the strict-cleaned history, written once as Parquet and
read back, so that every pass of the iterative fits rescans a compact
table instead of recomputing the cleaning shuffle.  Models, scored tables
and run records go under ``spark.checkpoint.dir`` unless a folder is
given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfraud.operators import features, model, runs, sampling
from txfraud.operators.evaluation import roc_auc
from txfraud.operators.history import promotion_decisions
from txfraud.plans.cleaning import STRICT_TRANSACTIONS_SQL, repaired, strict
from txfraud.schema import ROC_AUC, RUN_METRICS_SCHEMA, RUNS_SCHEMA
from txfraud.session import work_path
from txfraud.sources.tables import read_table

DEFAULT_EXPERIMENT = "fraud-ab-lr-00"
SIMPLE_EXPERIMENT = "fraud-simple-lr"


_HOUR = "hour(tx_datetime AT TIME ZONE 'UTC')"
_U_SPLIT = (
    "(CAST(concat('0x', substr(md5(concat('split', ':', CAST(transaction_id AS VARCHAR))), 1, 8)) AS BIGINT)"
    " / 4294967296.0)"
)

# Standardised six-slot model inputs of the hashed training side.
FEATURE_VECTORS_SQL = f"""
WITH tr AS (
  SELECT transaction_id, tx_amount, tx_time_seconds, CASE WHEN terminal_id = 0 THEN 1 ELSE 0 END AS z,
         CASE WHEN {_HOUR} BETWEEN 6 AND 11 THEN 1 WHEN {_HOUR} BETWEEN 12 AND 17 THEN 2
              WHEN {_HOUR} BETWEEN 18 AND 23 THEN 3 ELSE 4 END AS tod
  FROM ({STRICT_TRANSACTIONS_SQL}) WHERE tx_fraud IN (0, 1) AND {_U_SPLIT} >= 0.2),
fr AS (SELECT tod, row_number() OVER (ORDER BY count(*) DESC, CAST(tod AS VARCHAR)) - 1 AS idx
       FROM tr GROUP BY tod),
x AS (SELECT transaction_id, tx_amount::DOUBLE AS x0, tx_time_seconds::DOUBLE AS x1, z::DOUBLE AS x2,
             CASE WHEN idx = 0 THEN 1.0 ELSE 0.0 END AS x3, CASE WHEN idx = 1 THEN 1.0 ELSE 0.0 END AS x4,
             CASE WHEN idx = 2 THEN 1.0 ELSE 0.0 END AS x5
      FROM tr JOIN fr USING (tod)),
m AS (SELECT {", ".join(f"avg(x{i}) AS m{i}, stddev_samp(x{i}) AS s{i}" for i in range(6))} FROM x)
SELECT transaction_id,
       {", ".join(f"CASE WHEN s{i} = 0 THEN 0.0 ELSE (x{i} - m{i}) / s{i} END AS f{i}" for i in range(6))}
FROM x, m
"""


def labelled_history(spark: SparkSession, root: str) -> DataFrame:
    """Strict-cleaned labelled rows with model features (lazy, not persisted)."""
    return features.add_features(strict(spark, root)).filter(F.col("tx_fraud").isin(0, 1))


def _written(rows: DataFrame, name: str, store: str | None) -> DataFrame:
    """``rows`` written once (unpartitioned; training scans all of them) and read back."""
    spark = rows.sparkSession
    path = f"{store}/{name}/{runs.new_run_id()}" if store else work_path(spark, name, fresh=True)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def training_rows(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Strict-cleaned labelled rows with model features, from a written table.

    This cuts the lineage before the iterative fits.
    """
    return _written(labelled_history(spark, root), "training_rows", store)


def rows_with_side(spark: SparkSession, root: str, store: str | None = None,
                   assign: Callable[[DataFrame], DataFrame] = sampling.split_side) -> DataFrame:
    """The model inputs and label of :func:`training_rows` with the ``side`` that ``assign`` gives them.

    The side is written with the rows, so that no later pass draws it again.
    """
    rows = labelled_history(spark, root).select("transaction_id", model.LABEL, *model.NUMERIC, model.CATEGORICAL)
    return _written(assign(rows), "training_rows", store)


def _sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return sampling.sides(_written(sampling.split_side(labelled_history(spark, root)), "training_rows", None))


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The six standardised model inputs of each training row."""
    train, _ = _sides(spark, root)
    stages = model.Pipeline(stages=model.feature_stages(train)).fit(train)
    return model.feature_matrix(stages, train.select("transaction_id", *model.NUMERIC, model.CATEGORICAL)).select(
        "transaction_id", *[f"f{i}" for i in range(6)]
    )


def _fit_saved(spark: SparkSession, train: DataFrame, out: str | None, name: str) -> tuple[PipelineModel, str]:
    fitted = model.fit(train, reg_param=0.1, max_iter=100)
    path = out or work_path(spark, "models", name, fresh=True)
    fitted.write().save(path)
    return fitted, path


def fit_fraud_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit the logistic model (regParam 0.1, 100 iterations), save it, list its terms."""
    train, _ = _sides(spark, root)
    fitted, _ = _fit_saved(spark, train, out, "fit_fraud_model")
    return spark.createDataFrame(model.coefficients(fitted), "term string, coefficient double")


def tune_fraud_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every grid point's validation ROC AUC and the winner; the refit winner is saved."""
    train, _ = _sides(spark, root)
    result = model.tune(train)
    result.model.write().save(out or work_path(spark, "models", "tune_fraud_model", fresh=True))
    return model.tuning_report(spark, result)


def holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC and confusion counts of the fitted model on held-out rows."""
    train, test = _sides(spark, root)
    fitted = model.fit(train, reg_param=0.1, max_iter=100)
    return model.holdout_report(model.score(fitted, test))


def save_reload_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score the test rows with the fitted and the reloaded model and compare."""
    train, test = _sides(spark, root)
    fitted, path = _fit_saved(spark, train, out, "save_reload_model")
    reloaded = PipelineModel.load(path)
    a = model.score(fitted, test).select("transaction_id", "probability", "prediction")
    b = model.score(reloaded, test).select(
        "transaction_id", F.col("probability").alias("_p"), F.col("prediction").alias("_y")
    )
    same = (F.col("probability") == F.col("_p")) & (F.col("prediction") == F.col("_y"))
    return b.join(a, "transaction_id").select(
        "transaction_id", F.col("_p").alias("probability"), F.coalesce(same, F.lit(False)).alias("same")
    )


def _history(spark: SparkSession, root: str, store: str) -> tuple[DataFrame, DataFrame]:
    """Given run tables plus whatever the live store has recorded."""
    base_runs = read_table(spark, root, "runs").select(*RUNS_SCHEMA.fieldNames())
    base_metrics = read_table(spark, root, "run_metrics").select(*RUN_METRICS_SCHEMA.fieldNames())
    new_runs, new_metrics = runs.read_history(spark, store)
    return base_runs.unionByName(new_runs), base_metrics.unionByName(new_metrics)


def train_simple(spark: SparkSession, root: str, store: str,
                 grid: tuple[list[float], list[int]] = (model.REG_PARAMS, model.MAX_ITERS)) -> dict:
    """Tune on the hashed training side, evaluate on the test side, save and record."""
    rows = rows_with_side(spark, root, store)
    train, test = sampling.sides(rows)
    result = model.tune(train, *grid)
    scored = model.score(result.model, test)
    auc_row = roc_auc(scored, "probability").first()
    test_auc = None if auc_row is None else auc_row.roc_auc
    path = f"{store}/models/{runs.new_run_id()}"
    result.model.write().save(path)
    counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("side") == "test").alias("test_rows")).first()
    params = {"optimal_regParam": str(result.reg_param), "optimal_maxIter": str(result.max_iter)}
    metrics = [] if test_auc is None else [("test_roc_auc", 0, test_auc)]
    run_id = runs.record_run(spark, store, SIMPLE_EXPERIMENT, params, metrics, None, path)
    return {
        "run_id": run_id, "model_path": path, "reg_param": float(result.reg_param),
        "max_iter": int(result.max_iter), "train_rows": counts.rows - counts.test_rows, "test_rows": counts.test_rows,
        "test_auc": test_auc,
    }


def train_simple_model(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Split, tune on a 3x3 grid, report held-out ROC AUC, save the model and record the run."""
    store = store or work_path(spark, "train_simple_model", fresh=True)
    r = train_simple(spark, root, store)
    return spark.createDataFrame(
        [(r["reg_param"], r["max_iter"], r["train_rows"], r["test_rows"], r["test_auc"])],
        "reg_param double, max_iter int, train_rows bigint, test_rows bigint, test_auc double",
    )


def score_with_model(spark: SparkSession, rows: DataFrame, model_path: str, out: str) -> DataFrame:
    """Score rows with a saved model; write predictions and unscorable rows apart.

    Both tables are written from one pass over ``rows``, which keeps the model inputs.
    """
    loaded = PipelineModel.load(model_path)
    rows = features.add_features(rows).select("transaction_id", *model.NUMERIC, model.CATEGORICAL)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ok = model.scorable(rows, loaded)
        model.score(loaded, rows.filter(ok)).select("transaction_id", "probability", "prediction").write.parquet(
            f"{out}/predictions"
        )
        rows.filter(~ok).select("transaction_id").write.parquet(f"{out}/unscorable")
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{out}/predictions")


def score_saved_model(spark: SparkSession, root: str, model_path: str | None = None,
                      out: str | None = None) -> DataFrame:
    """Score every repaired transaction with the saved simple model.

    Without ``model_path`` the simple trainer runs first and its saved model
    is loaded back from storage.
    """
    store = out or work_path(spark, "score_saved_model", fresh=True)
    if model_path is None:
        model_path = train_simple(spark, root, store)["model_path"]
    return score_with_model(spark, repaired(spark, root), model_path, store)


def train_validate(spark: SparkSession, root: str, store: str, experiment: str = DEFAULT_EXPERIMENT,
                   replicates: int = 10, grid: tuple[list[float], list[int]] = (model.REG_PARAMS, model.MAX_ITERS)
                   ) -> dict:
    """Challenger training, ten bootstrap AUCs, t-test gate against the champion.

    The new run is appended to the history with its replicates; the gate is
    the same promotion rule as for recorded runs, applied with the new run
    as the experiment's latest.  The model is saved only when promoted.
    """
    train, test = sampling.sides(rows_with_side(spark, root, store, sampling.stratified_side))
    balanced = _written(sampling.downsample_majority(train), "balanced_rows", store)
    result = model.tune(balanced, *grid)
    scored = model.score(result.model, test)
    weighted = sampling.bootstrap_weights(scored, replicates)
    aucs = roc_auc(weighted, "probability", by=["replicate"], weight="weight").collect()
    values = sorted((int(r.replicate), r.roc_auc) for r in aucs if r.roc_auc is not None)

    run_id = runs.new_run_id()
    params = {"optimal_regParam": str(result.reg_param), "optimal_maxIter": str(result.max_iter)}
    pending = f"{store}/pending/{run_id}"
    runs.record_run(spark, pending, experiment, params, [(ROC_AUC, s, v) for s, v in values], None, None, run_id)
    hist_runs, hist_metrics = _history(spark, root, store)
    new_runs, new_metrics = runs.read_history(spark, pending)
    decision = promotion_decisions(
        hist_runs.filter(F.col("experiment") == experiment).unionByName(new_runs),
        hist_metrics.filter(F.col("experiment") == experiment).unionByName(new_metrics),
    ).first()
    promoted = decision is not None and decision.decision == "promote" and decision.challenger_run_id == run_id
    model_path = None
    if promoted:
        model_path = f"{store}/models/{run_id}"
        result.model.write().save(model_path)
    runs.record_run(spark, store, experiment, params, [(ROC_AUC, s, v) for s, v in values], promoted, model_path,
                    run_id)
    mean = sum(v for _, v in values) / len(values) if values else None
    return {
        "run_id": run_id,
        "champion_run_id": None if decision is None else decision.champion_run_id,
        "roc_auc_mean": mean,
        "p_value": None if decision is None else decision.p_value,
        "decision": "promote" if promoted else "keep",
        "model_path": model_path,
    }


def train_validate_promote(spark: SparkSession, root: str, store: str | None = None,
                           experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Train a challenger on rebalanced data and promote it if significantly better."""
    store = store or work_path(spark, "train_validate_promote", fresh=True)
    r = train_validate(spark, root, store, experiment)
    return spark.createDataFrame(
        [(r["run_id"], r["champion_run_id"], r["roc_auc_mean"], r["p_value"], r["decision"])],
        "run_id string, champion_run_id string, roc_auc_mean double, p_value double, decision string",
    )


REQUEST_NUMERIC = ["terminal_id", "hour_tx_datetime", "tx_amount", "percent_fraud_on_terminal"]


def request_model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Repaired labelled rows with the four request features."""
    rows = repaired(spark, root).filter(F.col("tx_fraud").isin(0, 1))
    rates = features.terminal_fraud_rates(rows)
    rows = features.attach_terminal_rate(rows, rates)
    amt = F.col("tx_amount")
    return (
        features.add_features(rows)
        .withColumn("hour_tx_datetime", F.col("tx_hour").cast("double"))
        .withColumn("tx_amount", amt.cast("double"))
        .withColumn("terminal_id", F.col("terminal_id").cast("double"))
        .filter(amt.isNotNull() & ~F.isnan(amt))
    )


def train_request_model(spark: SparkSession, root: str, path: str) -> PipelineModel:
    """Fit and save the four-feature logistic model behind the request scorer."""
    written = work_path(spark, "request_model_rows", fresh=True)
    request_model_rows(spark, root).write.parquet(written)
    rows = spark.read.parquet(written)
    fitted = model.fraud_pipeline(rows, 0.0, 100, numeric=REQUEST_NUMERIC, categorical=None).fit(rows)
    fitted.write().save(path)
    return fitted


def answer_requests(validated: DataFrame, fitted: PipelineModel) -> DataFrame:
    """``pred`` for valid requests, ``error`` text for invalid ones; one row each.

    One projection over all requests: invalid ones are scored on zero-filled
    features and their prediction is discarded, so the plan needs no union
    and works unchanged on a stream.
    """
    feats = validated.withColumns(
        {f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in REQUEST_NUMERIC}
    )
    scored = fitted.transform(feats)
    valid = F.col("valid")
    return scored.select(
        "request_id",
        valid.alias("valid"),
        F.when(valid, F.col("prediction").cast("int")).alias("pred"),
        F.when(~valid, F.concat(F.lit("invalid request: "), F.col("cause"))).alias("error"),
    )


def score_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer every scoring request with a prediction or an error."""
    from txfraud.plans.requests import validated

    path = out or work_path(spark, "models", "request_model", fresh=True)
    fitted = train_request_model(spark, root, path)
    return answer_requests(validated(spark, root), PipelineModel.load(path))

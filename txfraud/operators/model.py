"""Fraud model: Spark ML pipeline, fitting, tuning, scoring and persistence.

The pipeline indexes ``time_of_day`` by descending frequency, one-hot
encodes it with the rarest level dropped, assembles six slots
(``tx_amount``, ``tx_time_seconds``, ``is_zero_terminal`` and three one-hot
slots), standardises every slot with the sample standard deviation, and
fits an L2-regularised binary logistic regression on ``tx_fraud``.  All
encoders are fitted on training rows only.

Fitting and scoring compute the same inputs as plain columns from the
parameters of the fitted stages.  The stages themselves pass a vector from one
to the next for every row, which takes several times as long as the model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StandardScalerModel, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfraud.functions.columns import uniform_below
from txfraud.operators.evaluation import confusion, roc_auc
from txfraud.session import work_path

NUMERIC = ["tx_amount", "tx_time_seconds", "is_zero_terminal"]
CATEGORICAL = "time_of_day"
CATEGORIES = ["1", "2", "3", "4"]
LABEL = "tx_fraud"
TERMS = ["tx_amount", "tx_time_seconds", "is_zero_terminal", "time_of_day_0", "time_of_day_1", "time_of_day_2"]

# Tuning grid: regularisation strength x iteration cap.
REG_PARAMS = [0.0, 0.1, 0.5]
MAX_ITERS = [100, 500, 1000]


def category_indexer(train: DataFrame, categorical: str = CATEGORICAL,
                     counts: dict[str, int] | None = None) -> StringIndexerModel:
    """Index all times of day, the most frequent in ``train`` first and absent ones last.

    ``counts`` are the rows of each in ``train``, if they are known.
    """
    if counts is None:
        counts = {str(r[0]): r[1] for r in train.groupBy(categorical).count().collect()}
    labels = sorted(CATEGORIES, key=lambda c: (-counts.get(c, 0), c))
    return StringIndexerModel.from_labels(labels, categorical, f"{categorical}_index", "error")


def feature_stages(train: DataFrame, numeric: list[str] = NUMERIC, categorical: str | None = CATEGORICAL,
                   counts: dict[str, int] | None = None) -> list:
    """Index, one-hot, assemble and standardise; output column ``scaled_features``."""
    stages, inputs = [], list(numeric)
    if categorical:
        stages += [
            category_indexer(train, categorical, counts),
            OneHotEncoder(inputCols=[f"{categorical}_index"], outputCols=[f"{categorical}_encoded"], dropLast=True),
        ]
        inputs.append(f"{categorical}_encoded")
    stages += [
        VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error"),
        StandardScaler(inputCol="features", outputCol="scaled_features", withMean=True, withStd=True),
    ]
    return stages


def logistic(reg_param: float = 0.0, max_iter: int = 100, label: str = LABEL) -> LogisticRegression:
    """Binary L2 logistic regression on already standardised features.

    Minimises mean log-loss + reg_param / 2 * |w|^2 with an unpenalised
    intercept, tolerance 1e-6, cut at probability 0.5.
    """
    return LogisticRegression(
        featuresCol="scaled_features", labelCol=label, regParam=reg_param, maxIter=max_iter,
        elasticNetParam=0.0, tol=1e-6, fitIntercept=True, standardization=False, threshold=0.5,
    )


def fraud_pipeline(train: DataFrame, reg_param: float = 0.0, max_iter: int = 100, numeric: list[str] = NUMERIC,
                   categorical: str | None = CATEGORICAL, label: str = LABEL) -> Pipeline:
    return Pipeline(stages=feature_stages(train, numeric, categorical) + [logistic(reg_param, max_iter, label)])


def fraud_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def feature_matrix(model: PipelineModel, df: DataFrame, slots: int = 6) -> DataFrame:
    """Rows of ``df`` with the standardised slots as columns ``f0..``."""
    out = model.transform(df).withColumn("_f", vector_to_array("scaled_features"))
    return out.select(*df.columns, *[F.col("_f")[i].alias(f"f{i}") for i in range(slots)])


def _inputs(stages: list) -> list[Column]:
    """The assembled inputs of the feature ``stages``: numbers, then a 0/1 column for each category but the last.

    A missing number or an unknown category is an error, as it is in the stages.
    """
    assembler = next(s for s in stages if isinstance(s, VectorAssembler))
    indexer = stages[0] if isinstance(stages[0], StringIndexerModel) else None
    names = assembler.getInputCols()
    inputs = []
    for name in names[:-1] if indexer else names:
        value = F.col(name).cast("double")
        missing = F.raise_error(f"cannot use a row without {name}")
        inputs.append(F.when(value.isNotNull() & ~F.isnan(value), value).otherwise(missing))
    if indexer:
        category, labels = F.col(indexer.getInputCol()).cast("string"), indexer.labels
        unknown = F.raise_error(f"cannot use a row with an unknown {indexer.getInputCol()}")
        for label in labels[:-1]:
            inputs.append(F.when(category == label, 1.0).when(category.isin(*labels), 0.0).otherwise(unknown))
    return inputs


def standardised(stages: list) -> list[Column]:
    """The slots of ``scaled_features`` that the fitted feature ``stages`` give, as columns."""
    scaler = next(s for s in stages if isinstance(s, StandardScalerModel))
    moments = zip(_inputs(stages), scaler.mean.toArray().tolist(), scaler.std.toArray().tolist())
    return [(x - F.lit(mean)) * F.lit(1 / std if std else 0.0) for x, mean, std in moments]


def fit_features(train: DataFrame, numeric: list[str] = NUMERIC, categorical: str | None = CATEGORICAL) -> list:
    """The fitted :func:`feature_stages`, from one aggregate over ``train``.

    The scaler learns nothing but the mean and deviation of each input, so it is
    fitted on two rows that have the same ones.
    """
    number = {c: F.col(c).cast("double") for c in numeric}
    categories = CATEGORIES if categorical else []
    found = train.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(x).alias(f"mean_{c}") for c, x in number.items()],
        *[F.stddev_samp(x).alias(f"std_{c}") for c, x in number.items()],
        *[F.count_if(F.col(categorical).cast("string") == c).alias(f"rows_{c}") for c in categories],
    ).first()
    counts = {c: found[f"rows_{c}"] for c in categories}
    *encoders, scaler = feature_stages(train, numeric, categorical, counts)
    fitted = Pipeline(stages=encoders).fit(train).stages
    moments = [(found[f"mean_{c}"] or 0.0, found[f"std_{c}"] or 0.0) for c in numeric]
    for label in fitted[0].labels[:-1] if categorical else []:
        share = counts[label] / max(found["rows"], 1)
        moments.append((share, math.sqrt(share * (1 - share) * found["rows"] / max(found["rows"] - 1, 1))))
    side = F.col("id") * 2 - 1
    two = array_to_vector(F.array(*[F.lit(mean) + side * F.lit(std / math.sqrt(2)) for mean, std in moments]))
    return [*fitted, scaler.fit(train.sparkSession.range(0, 2, 1, 1).select(two.alias("features")))]


def fit(train: DataFrame, reg_param: float = 0.1, max_iter: int = 100, numeric: list[str] = NUMERIC,
        categorical: str | None = CATEGORICAL, label: str = LABEL) -> PipelineModel:
    """The fitted :func:`fraud_pipeline`."""
    stages = fit_features(train, numeric, categorical)
    rows = train.select(label, array_to_vector(F.array(*standardised(stages))).alias("scaled_features"))
    return PipelineModel([*stages, logistic(reg_param, max_iter, label).fit(rows)])


def coefficients(model: PipelineModel, terms: list[str] = TERMS) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [
        (t, float(c)) for t, c in zip(terms, lr.coefficients.toArray())
    ]


def _margin(lr: LogisticRegressionModel, slots: list[Column]) -> Column:
    """Log-odds of fraud from the standardised inputs."""
    weighted = [slot * F.lit(w) for slot, w in zip(slots, lr.coefficients.toArray().tolist())]
    return reduce(add, weighted) + F.lit(float(lr.intercept))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append ``probability`` (of fraud, double) and ``prediction`` (0/1 int)."""
    *stages, lr = model.stages
    probability = 1 - 1 / (1 + F.exp(_margin(lr, standardised(stages))))
    return df.select("*", probability.alias("probability")).select(
        *df.columns, "probability", (F.col("probability") > lr.getThreshold()).cast("int").alias("prediction")
    )


def scorable(df: DataFrame, model: PipelineModel | None = None, numeric: list[str] = NUMERIC,
             categorical: str | None = CATEGORICAL) -> Column:
    """True when every model input is present (and the amount is not NaN).

    With a fitted ``model``, the category must also be one the indexer
    learned: unseen categories would fail the scoring job.
    """
    ok = F.lit(True)
    for c in numeric + ([categorical] if categorical else []):
        ok = ok & F.col(c).isNotNull()
    if "tx_amount" in numeric:
        ok = ok & ~F.isnan("tx_amount")
    if model is not None and categorical:
        labels = model.stages[0].labels
        ok = ok & F.col(categorical).cast("string").isin(*labels)
    return F.coalesce(ok, F.lit(False))


def holdout_report(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """Test rows, frauds, exact ROC AUC of the probability, and confusion at 0.5."""
    scored = scored.select(label, "probability").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        auc = roc_auc(scored, "probability", label).first()
        counts = scored.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.count_if(F.col(label) == 1).alias("fraud_rows"),
            *confusion(F.col("probability") > 0.5, label),
        ).first()
    finally:
        scored.unpersist()
    row = (counts["test_rows"], counts["fraud_rows"], None if auc is None else auc.roc_auc, *counts[2:])
    return scored.sparkSession.createDataFrame(
        [row], "test_rows bigint, fraud_rows bigint, roc_auc double, tp bigint, fp bigint, fn bigint, tn bigint"
    )


@dataclass
class TuningResult:
    model: PipelineModel
    reg_param: float
    max_iter: int
    grid: list[tuple[float, int, float | None]]


def _fit_grid(rows: DataFrame, reg_params: list[float], max_iters: list[int], label: str) -> dict:
    """The fitted logistic model of every ``(reg_param, max_iter)``, one fit at a time.

    A fit that ends by itself before its iteration cap takes the same steps
    under any higher cap, so it also stands for those.
    """
    fitted = {}
    for reg in reg_params:
        ended = None
        for iters in sorted(set(max_iters)):
            if ended is None:
                found = logistic(reg, iters, label).fit(rows)
                ended = found if found.summary.totalIterations < iters else None
            fitted[reg, iters] = found
    return fitted


def tune(train: DataFrame, reg_params: list[float] = REG_PARAMS, max_iters: list[int] = MAX_ITERS,
         validation_share: float = 0.2, salt: str = "tune", label: str = LABEL,
         numeric: list[str] = NUMERIC, categorical: str | None = CATEGORICAL) -> TuningResult:
    """Grid search with one hashed train/validation split, then refit the winner.

    Validation rows are those with ``uniform(salt, transaction_id)`` below
    ``validation_share``.  The feature stages are fitted once on all of
    ``train`` and their output is written once, for every fit to read.  A fit
    keeps its input in memory in blocks of its own, so the rows are not
    persisted here as well, and fits run one after another: each has the whole
    memory and all cores.  The winner has the highest exact validation ROC AUC
    (ties to the earlier grid point) and is refitted on all of ``train``.
    """
    held = uniform_below(salt, "transaction_id", validation_share)
    stages = fit_features(train, numeric, categorical)
    slots = {f"f{i}": slot for i, slot in enumerate(standardised(stages))}
    path = work_path(train.sparkSession, "tuning_rows", fresh=True)
    train.select(label, held.alias("held"), *[slot.alias(name) for name, slot in slots.items()]).write.parquet(path)
    stored = train.sparkSession.read.parquet(path)
    rows = stored.select(label, "held", array_to_vector(F.array(*slots)).alias("scaled_features"))
    fit_x, valid_x = rows.filter(~F.col("held")), stored.filter("held")
    grid = [(r, m) for r in reg_params for m in max_iters]
    fitted = _fit_grid(fit_x, reg_params, max_iters, label)
    # Score every different model on the validation rows in one plan and
    # compute all validation AUCs with one grouped AUC query.
    models = list({id(m): m for m in fitted.values()}.values())
    probs = [
        F.struct(F.lit(i).alias("model"), (1 / (1 + F.exp(-_margin(m, [F.col(c) for c in slots])))).alias("probability"))
        for i, m in enumerate(models)
    ]
    stacked = valid_x.select(label, F.inline(F.array(*probs)))
    aucs = {id(models[r.model]): r.roc_auc for r in roc_auc(stacked, "probability", label, by=["model"]).collect()}
    results = [(reg, iters, aucs.get(id(fitted[reg, iters]))) for reg, iters in grid]
    best = max(range(len(results)), key=lambda i: (results[i][2] if results[i][2] is not None else float("-inf"), -i))
    reg, iters, _ = results[best]
    winner = logistic(reg, iters, label).fit(rows)
    return TuningResult(PipelineModel([*stages, winner]), reg, iters, results)


def tuning_report(spark, result: TuningResult) -> DataFrame:
    """One row per grid point with its validation AUC and the winner flagged."""
    best = (result.reg_param, result.max_iter)
    rows = [(float(r), int(m), auc, (r, m) == best) for r, m, auc in result.grid]
    return spark.createDataFrame(rows, "reg_param double, max_iter int, validation_auc double, is_best boolean")

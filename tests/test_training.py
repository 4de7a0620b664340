"""Model jobs: features against DuckDB, coefficients against Newton's method,
persistence, tuning, batch and request scoring, and the promotion run."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from txfraud.operators import model, runs, sampling
from txfraud.plans import training as jobs

SMALL_GRID = ([0.0, 0.1], [100])


def test_feature_vectors_match_sql(spark, root):
    assert_matches_sql(jobs.feature_vectors(spark, root), jobs.FEATURE_VECTORS_SQL, root, ["transaction_id"])


def _newton(x, y, lam, iters=50):
    """Minimise mean log-loss + lam / 2 |w|^2 (intercept unpenalised)."""
    n, d = x.shape
    a = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(d + 1)
    pen = np.full(d + 1, lam)
    pen[0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ beta))
        grad = a.T @ (p - y) / n + pen * beta
        hess = (a * (p * (1 - p))[:, None]).T @ a / n + np.diag(pen)
        beta -= np.linalg.solve(hess + 1e-12 * np.eye(d + 1), grad)
    return beta


def test_coefficients_match_newton(spark, root, scratch):
    got = dict(jobs.fit_fraud_model(spark, root, out=f"{scratch}/m").collect())
    fv = jobs.feature_vectors(spark, root)
    labels = jobs._sides(spark, root)[0].select("transaction_id", "tx_fraud")
    pdf = fv.join(labels, "transaction_id").toPandas()
    x = pdf[[f"f{i}" for i in range(6)]].to_numpy()
    beta = _newton(x, pdf.tx_fraud.to_numpy().astype(float), 0.1)
    terms = ["intercept"] + model.TERMS
    for t, b in zip(terms, beta):
        assert got[t] == pytest.approx(b, abs=2e-3)
    assert PipelineModel.load(f"{scratch}/m") is not None


def test_save_reload_identical(spark, root, scratch):
    out = jobs.save_reload_model(spark, root, out=f"{scratch}/m").toPandas()
    assert out.same.all() and out.transaction_id.is_unique
    assert out.probability.between(0, 1).all()


def test_holdout_counts(spark, root):
    r = jobs.holdout_evaluation(spark, root).first()
    assert r.tp + r.fp + r.fn + r.tn == r.test_rows
    assert r.tp + r.fn == r.fraud_rows
    train, test = jobs._sides(spark, root)
    scored = model.score(model.fit(train), test).select("tx_fraud", "probability").toPandas()
    p, y = scored.probability.to_numpy(), scored.tx_fraud.to_numpy()
    wins = (p[y == 1][:, None] > p[y == 0]) + 0.5 * (p[y == 1][:, None] == p[y == 0])
    assert r.roc_auc == pytest.approx(wins.mean(), abs=1e-9)


def test_tuning_reports_grid_and_single_winner(spark, root):
    train, _ = jobs._sides(spark, root)
    result = model.tune(train, *SMALL_GRID)
    assert [(r, m) for r, m, _ in result.grid] == [(0.0, 100), (0.1, 100)]
    best = max(result.grid, key=lambda g: g[2])
    assert best[2] == max(a for _, _, a in result.grid)
    assert (result.reg_param, result.max_iter) in [(r, m) for r, m, a in result.grid if a == best[2]]


def test_score_saved_model_reloads_identically(spark, root, scratch):
    store = f"{scratch}/simple"
    info = jobs.train_simple(spark, root, store, SMALL_GRID)
    assert info["train_rows"] > 0 and info["test_rows"] > 0 and 0 <= info["test_auc"] <= 1
    first = jobs.score_with_model(spark, jobs.repaired(spark, root), info["model_path"], f"{scratch}/s1")
    again = jobs.score_with_model(spark, jobs.repaired(spark, root), info["model_path"], f"{scratch}/s2")
    assert first.exceptAll(again).count() == 0
    unscorable = spark.read.parquet(f"{scratch}/s1/unscorable")
    total = jobs.repaired(spark, root).count()
    assert first.count() + unscorable.count() == total
    recorded, _ = runs.read_history(spark, store)
    assert recorded.filter(F.col("model_path") == info["model_path"]).count() == 1


def test_train_validate_promote_records_run(spark, small_root, scratch):
    store = f"{scratch}/ab"
    first = jobs.train_validate(spark, small_root, store, "brand-new-experiment", grid=SMALL_GRID)
    assert first["decision"] == "promote" and first["champion_run_id"] is None
    assert first["model_path"] is not None
    recorded_runs, recorded_metrics = runs.read_history(spark, store)
    row = recorded_runs.filter(F.col("run_id") == first["run_id"]).first()
    assert row.promoted is True
    assert recorded_metrics.filter((F.col("run_id") == first["run_id"]) & (F.col("name") == "roc_auc")).count() == 10
    second = jobs.train_validate(spark, small_root, store, "brand-new-experiment", grid=SMALL_GRID)
    assert second["champion_run_id"] == first["run_id"]
    # Same data and seeds give the same replicates: no higher mean, no promotion.
    assert second["decision"] == "keep" and second["model_path"] is None


def test_all_times_of_day_are_features_when_one_is_absent(spark):
    rows = spark.range(400).selectExpr(
        "id transaction_id", "float(id % 37) tx_amount", "int(id * 60) tx_time_seconds", "int(id % 2) is_zero_terminal",
        "int(1 + id % 3) time_of_day", "int(id % 37 > 20) tx_fraud",
    )
    fitted = model.fit(rows)
    assert len(model.coefficients(fitted)) == 7
    assert model.feature_matrix(fitted, rows).columns[-6:] == [f"f{i}" for i in range(6)]
    night = rows.limit(1).selectExpr("* except (time_of_day)", "4 time_of_day")
    assert model.score(fitted, night).count() == 1


def test_a_fit_that_ended_stands_for_higher_caps_only(spark, root):
    train, _ = jobs._sides(spark, root)
    rows = model.Pipeline(stages=model.feature_stages(train)).fit(train).transform(train)
    fitted = model._fit_grid(rows, [0.1], [500, 1, 100], model.LABEL)
    assert fitted[0.1, 100] is fitted[0.1, 500] and fitted[0.1, 1] is not fitted[0.1, 100]
    again = model.logistic(0.1, 500).fit(rows)
    assert again.coefficients.toArray() == pytest.approx(fitted[0.1, 500].coefficients.toArray(), abs=1e-9)


def test_scores_are_those_of_the_stages_without_calling_them(spark, root):
    train, test = jobs._sides(spark, root)
    fitted = model.fit(train)
    scored = model.score(fitted, test)
    assert "UDF" not in scored._jdf.queryExecution().executedPlan().toString()
    both = fitted.transform(scored.withColumnsRenamed({"probability": "p", "prediction": "y"}))
    apart = (F.abs(F.col("p") - model.fraud_probability()) > 1e-12) | (F.col("y") != F.col("prediction"))
    assert both.where(apart).isEmpty()
    with pytest.raises(Exception, match="without tx_amount"):
        model.score(fitted, test.limit(1).withColumn("tx_amount", F.lit(None).cast("float"))).collect()


def test_rows_to_score_are_computed_once(spark, root, scratch):
    train, test = jobs._sides(spark, root)
    model.fit(train).write().save(f"{scratch}/m")
    # An amount is missing at random, anew each time that the row is computed.
    chance = F.udf(lambda: random.random(), "double").asNondeterministic()
    rows = test.limit(1000).withColumn("chance", chance())
    rows = rows.withColumn("tx_amount", F.when(F.col("chance") < 0.5, F.col("tx_amount")))
    scored = jobs.score_with_model(spark, rows, f"{scratch}/m", f"{scratch}/s").select("transaction_id")
    aside = spark.read.parquet(f"{scratch}/s/unscorable")
    assert scored.union(aside).distinct().count() == scored.count() + aside.count() == 1000


def test_sides_are_drawn_once(spark, small_root):
    train, test = jobs._sides(spark, small_root)
    plans = [side._jdf.queryExecution().optimizedPlan().toString() for side in (train, test)]
    assert not any("md5" in plan for plan in plans)
    drawn = sampling.random_split(jobs.training_rows(spark, small_root))
    for side, expected in zip((train, test), drawn):
        assert side.exceptAll(expected.select(*side.columns)).isEmpty() and side.count() == expected.count()


def test_features_learned_in_one_aggregate_equal_the_stages(spark, root):
    train, _ = jobs._sides(spark, root)
    expected = model.Pipeline(stages=model.feature_stages(train)).fit(train).stages
    found = model.fit_features(train)
    assert found[0].labels == expected[0].labels
    for learned in ("mean", "std"):
        values = [getattr(stages[-1], learned).toArray() for stages in (found, expected)]
        assert values[0] == pytest.approx(values[1], rel=1e-9)


def test_rebalanced_rows_are_written_once_for_all_fits(spark, small_root, scratch):
    jobs.train_validate(spark, small_root, scratch, replicates=2, grid=([0.1], [5]))
    train, _ = sampling.stratified_split(jobs.training_rows(spark, small_root))
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/balanced_rows")
    expected = sampling.downsample_majority(train).select("transaction_id")
    assert written.select("transaction_id").exceptAll(expected).isEmpty() and written.count() == expected.count()

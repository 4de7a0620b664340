"""Model experiments against plain computations on the same rows."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from txfraud.operators import model
from txfraud.operators.comparison import paired_auc_test
from txfraud.operators.drift import distribution_distance
from txfraud.operators.evaluation import roc_auc
from txfraud.operators.ranking import top_share
from txfraud.plans import experiments as jobs
from txfraud.plans.training import training_rows


def area(y, p):
    wins = (p[y == 1][:, None] > p[y == 0]) + 0.5 * (p[y == 1][:, None] == p[y == 0])
    return wins.mean()


def test_drift_matches_sql(spark, root):
    assert_matches_sql(jobs.feature_drift_by_day(spark, root), jobs.FEATURE_DRIFT_SQL, root, ["tx_date", "feature"])


def test_distance_of_equal_apart_and_missing_distributions(spark):
    base = spark.createDataFrame([(float(v),) for v in range(10)], "x double")
    groups = [("same", v) for v in range(10)] + [("above", 20), ("half", 0), ("half", 30)]
    rows = spark.createDataFrame([(g, float(v)) for g, v in groups], "g string, x double")
    found = {r.g: (r.rows, r.distance) for r in distribution_distance(base, rows, ["g"], ["x"]).collect()}
    assert found == {"same": (10, 0.0), "above": (1, 1.0), "half": (2, pytest.approx(0.5))}
    assert {r.distance for r in distribution_distance(base.limit(0), rows, ["g"], ["x"]).collect()} == {None}


def test_backtest_areas_equal_models_fitted_apart(spark, root):
    found = jobs.retraining_backtest(spark, root).orderBy("month").collect()
    assert [str(r.month) for r in found] == ["2025-04-01", "2025-05-01"]
    assert found[0].retrained_auc == found[0].kept_auc
    rows = training_rows(spark, root).withColumn("month", F.trunc("tx_datetime", "month").cast("string"))
    test = rows.where("month = '2025-05-01'")
    for limit, got in (("2025-05-01", found[1].retrained_auc), ("2025-04-01", found[1].kept_auc)):
        train = rows.where(F.col("month") < limit)
        scored = model.score(model.fit(train), test).select("tx_fraud", "probability").toPandas()
        assert got == pytest.approx(area(scored.tx_fraud.to_numpy(), scored.probability.to_numpy()), abs=1e-6)
    assert found[1].train_rows == train.count() + found[0].test_rows
    assert (found[1].test_rows, found[1].fraud_rows) == (test.count(), test.where("tx_fraud = 1").count())


def delong(y, a, b):
    """Areas, standard error and p-value from all pairs of a fraud and a legitimate row."""
    win = lambda p: (p[y == 1][:, None] > p[y == 0]) + 0.5 * (p[y == 1][:, None] == p[y == 0])
    difference = win(b) - win(a)
    error = math.sqrt(sum(difference.mean(axis).var(ddof=1) / len(difference.mean(axis)) for axis in (0, 1)))
    z = abs(difference.mean()) / error if error else None
    return win(a).mean(), win(b).mean(), error, math.erfc(z / math.sqrt(2)) if z is not None else None


@pytest.mark.parametrize("distinct", [5, 10_000])
def test_paired_auc_test_equals_all_pairs(spark, distinct):
    rng = np.random.default_rng(distinct)
    y = rng.integers(0, 2, 300)
    a = np.floor((rng.random(300) + 0.1 * y) * distinct)
    b = np.floor((rng.random(300) + 0.4 * y) * distinct)
    df = spark.createDataFrame([(int(t), float(u), float(v)) for t, u, v in zip(y, a, b)], "tx_fraud int, a double, b double")
    r = paired_auc_test(df, "a", "b").first()
    assert (r.fraud_rows, r.legit_rows) == (y.sum(), 300 - y.sum())
    assert tuple(r)[2:] == pytest.approx(delong(y, a, b), rel=1e-9)
    same = paired_auc_test(df, "a", "a").first()
    assert (same.std_error, same.p_value) == (0.0, None)


def test_paired_auc_test_needs_two_rows_of_each_class(spark):
    df = spark.createDataFrame([(1, 0.5, 0.5), (0, 0.1, 0.2), (0, 0.3, 0.2), (None, 1.0, 1.0)], "tx_fraud int, a double, b double")
    assert tuple(paired_auc_test(df, "a", "b").first()) == (1, 2, None, None, None, None)


def test_areas_of_many_different_scores_are_exact(spark, scratch):
    score = lambda salt: (F.xxhash64("id", F.lit(salt)) % 10_000_019) / 1e7 + F.col("y") / 10
    rows = spark.range(400_000).withColumn("y", (F.col("id") % 20 == 0).cast("int"))
    rows.select(F.col("y").alias("tx_fraud"), score(1).alias("a"), score(2).alias("b")).write.parquet(f"{scratch}/scores")
    rows = spark.read.parquet(f"{scratch}/scores")
    found = paired_auc_test(rows, "a", "b").first()
    expected = [roc_auc(rows, s).first().roc_auc for s in ("a", "b")]
    assert [found.base_auc, found.extended_auc] == pytest.approx(expected, abs=1e-10)


def test_history_test_reports_both_areas(spark, root):
    r = jobs.history_features_test(spark, root).first()
    z = (r.extended_auc - r.base_auc) / r.std_error
    assert r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))
    rows = training_rows(spark, root)
    train, test = jobs.sampling.random_split(rows)
    scored = model.score(model.fit(train), test).select("tx_fraud", "probability").toPandas()
    assert r.base_auc == pytest.approx(area(scored.tx_fraud.to_numpy(), scored.probability.to_numpy()), abs=1e-6)


def test_rows_with_history_hold_only_what_models_need(spark, root):
    rows = jobs.rows_with_history(spark, root)
    assert rows.columns == ["transaction_id", "tx_fraud", *model.NUMERIC, "time_of_day", *jobs.HISTORY]
    past = jobs.transaction_history_features(spark, root).select("transaction_id", *jobs.HISTORY)
    expected = training_rows(spark, root).select(*rows.columns[:6]).join(past, "transaction_id", "left")
    assert rows.exceptAll(expected.fillna(0.0, jobs.HISTORY).select(rows.columns)).count() == 0
    assert rows.count() == expected.count()


def pool_adjacent_violators(p, y):
    pools = []
    for value in np.unique(p):
        pools.append([y[p == value].sum(), (p == value).sum()])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            k, n = pools.pop()
            pools[-1][0] += k
            pools[-1][1] += n
    return np.concatenate([np.full(n, k / n) for k, n in pools])


def test_calibration_equals_a_plain_isotonic_fit(spark, root, scratch):
    found = jobs.calibrate_fraud_model(spark, root, out=f"{scratch}/m").toPandas().sort_values("probability")
    expected = pool_adjacent_violators(found.probability.to_numpy(), found.tx_fraud.to_numpy())
    assert found.calibrated.to_numpy() == pytest.approx(expected, abs=1e-9)
    assert found.calibrated.mean() == pytest.approx(found.tx_fraud.mean())
    assert "calibrated" in PipelineModel.load(f"{scratch}/m").transform(training_rows(spark, root).limit(5)).columns


def test_top_share_ranks_ties_by_key(spark):
    rng = np.random.default_rng(2)
    values = [(i, f"g{i % 3}", float(v)) for i, v in enumerate(rng.integers(0, 12, 400))] + [(1000, "few", 1.0)]
    found = {(r.g, r["rank"]): r.id for r in top_share(spark.createDataFrame(values, "id long, g string, v double"), "g", "v", "id", 20).collect()}
    expected = {}
    for g in ("g0", "g1", "g2", "few"):
        own = sorted((-v, i) for i, h, v in values if h == g)
        expected |= {(g, k + 1): i for k, (_, i) in enumerate(own[: len(own) // 20])}
    assert found == expected


def test_backtest_months_are_written_by_many_tasks(spark, small_root, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "work_path", lambda *a, **k: f"{scratch}/months")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.retraining_backtest(spark, small_root)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for month in ("2025-03-01", "2025-04-01", "2025-05-01"):
        assert len(list(Path(f"{scratch}/months/month={month}").glob("*.parquet"))) > 1

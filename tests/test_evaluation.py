"""Evaluation and sampling jobs against DuckDB, plus sampling laws."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, duckdb_frame
from txfraud.operators import evaluation, sampling
from txfraud.operators.ranking import bucket_of, sum_before, with_bucket
from txfraud.plans import evaluation as ev
from txfraud.plans import sampling as sp

CASES = [
    (ev.roc_auc_fixed_score, ev.ROC_AUC_FIXED_SCORE_SQL, None),
    (ev.roc_auc_by_segment, ev.ROC_AUC_BY_SEGMENT_SQL, ["is_zero_terminal", "time_of_day"]),
    (ev.bootstrap_auc, ev.BOOTSTRAP_AUC_SQL, ["replicate"]),
    (ev.classification_report, ev.CLASSIFICATION_REPORT_SQL, None),
    (ev.monthly_loss_report, ev.MONTHLY_LOSS_REPORT_SQL, ["month"]),
    (ev.fp_cap_by_day, ev.FP_CAP_BY_DAY_SQL, ["day"]),
    (ev.threshold_for_fp_cap, ev.THRESHOLD_FOR_FP_CAP_SQL, None),
    (sp.random_split, sp.RANDOM_SPLIT_SQL, ["transaction_id"]),
    (sp.stratified_split, sp.STRATIFIED_SPLIT_SQL, ["transaction_id"]),
    (sp.downsample_majority, sp.DOWNSAMPLE_MAJORITY_SQL, ["transaction_id"]),
    (sp.bootstrap_samples, sp.BOOTSTRAP_SAMPLES_SQL, ["replicate", "transaction_id"]),
    (sp.terminal_rate_feature_join, sp.TERMINAL_RATE_FEATURE_JOIN_SQL, ["transaction_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql, key):
    assert_matches_sql(job(spark, root), sql, root, key)


def _brute_auc(scores, labels, weights=None):
    w = np.ones(len(scores)) if weights is None else np.asarray(weights, float)
    s, y = np.asarray(scores, float), np.asarray(labels)
    pos, neg = y == 1, y == 0
    wins = 0.0
    for i in np.where(pos)[0]:
        wins += w[i] * (w[neg] * ((s[i] > s[neg]) + 0.5 * (s[i] == s[neg]))).sum()
    return wins / (w[pos].sum() * w[neg].sum())


def test_auc_against_brute_force_with_ties_and_weights(spark):
    rng = np.random.default_rng(3)
    n = 600
    scores = rng.integers(0, 40, n).astype(float)
    labels = (rng.random(n) < 0.3).astype(int)
    weights = rng.integers(1, 4, n)
    rows = [(float(s), int(y), int(w), int(i % 3)) for i, (s, y, w) in enumerate(zip(scores, labels, weights))]
    df = spark.createDataFrame(rows + [(None, 1, 1, 0), (5.0, None, 1, 0)], "score double, tx_fraud int, w int, g int")
    got = evaluation.roc_auc(df, weight="w", buckets=7).first().roc_auc
    assert got == pytest.approx(_brute_auc(scores, labels, weights), abs=1e-12)
    per_group = {r.g: r.roc_auc for r in evaluation.roc_auc(df, by=["g"], buckets=5).collect()}
    for g in range(3):
        m = np.arange(n) % 3 == g
        assert per_group[g] == pytest.approx(_brute_auc(scores[m], labels[m]), abs=1e-12)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "score double, tx_fraud int")
    assert evaluation.roc_auc(df).first().roc_auc is None


def test_binned_auc_close_to_exact(spark, root):
    exact = ev.roc_auc_fixed_score(spark, root).first().roc_auc
    binned = ev.roc_auc_binned(spark, root).first().roc_auc
    assert abs(exact - binned) <= 0.005


def test_native_split_is_complete_and_near_share(spark, root):
    df = sp.random_split_native(spark, root).toPandas()
    n = len(df)
    assert df.transaction_id.is_unique and set(df.side) <= {"train", "test"}
    share = (df.side == "test").mean()
    assert abs(share - 0.2) <= 4 * np.sqrt(0.16 / n)


def test_hash_split_ignores_partitioning(spark, root):
    df = sp.strict(spark, root)
    a = sampling.split_side(df).select("transaction_id", "side")
    b = sampling.split_side(df.repartition(5)).select("transaction_id", "side")
    assert a.exceptAll(b).count() == 0


def test_downsample_needs_both_classes(spark):
    df = spark.createDataFrame([(1, 1), (2, 1)], "transaction_id bigint, tx_fraud int")
    with pytest.raises(ValueError):
        sampling.downsample_majority(df)


def test_replicates_differ(spark, root):
    b = sp.bootstrap_samples(spark, root).toPandas()
    sets = [frozenset(b[b.replicate == r].transaction_id) for r in range(10)]
    assert len(set(sets)) == 10


def test_combined_classes_keep_every_row(spark, root):
    df = sp.strict(spark, root)
    frauds, legit = df.filter("tx_fraud = 1"), df.filter("tx_fraud = 0")
    both = sampling.combine_classes(frauds, legit, frauds.limit(3))
    assert both.count() == frauds.count() + legit.count() + 3


def test_auc_of_huge_counts_null_groups_and_no_rows(spark):
    n = 4_000_000_000
    scores = spark.createDataFrame([("a", 1, n, 0), ("a", 0, 0, n), (None, 1, 1, 0), (None, 2, 0, 1)], "g string, s int, _p long, _n long")
    found = {r.g: r for r in evaluation._auc_from_scores(scores, ["g"], "s", 4).collect()}
    assert found["a"].roc_auc == 1.0 and found["a"].positives == n
    assert found[None].roc_auc == 0.0
    empty = evaluation.roc_auc(spark.createDataFrame([], "score double, tx_fraud int")).first()
    assert (empty.positives, empty.negatives, empty.roc_auc) == (0, 0, None)


def test_grouped_auc_spreads_a_group_over_tasks(spark):
    rows = spark.range(1000).selectExpr("id % 3 g", "rand(1) score", "int(id % 2) tx_fraud")
    plan = evaluation.roc_auc(rows, by=["g"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(g#\d+L?, _bucket#\d+", plan)


def test_grouped_areas_shuffle_the_scores_once_and_draws_hash_once(spark):
    df = spark.range(1000).selectExpr("id AS transaction_id", "id % 2 AS tx_fraud", "id * 7 % 100 AS score")
    weighted = sampling.bootstrap_weights(df)
    kept = [x for x in weighted._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in x]
    assert sum(x.count("md5") for x in kept) == 1
    areas = evaluation.roc_auc(weighted, by=["replicate"], weight="weight")
    areas.collect()
    assert "ReusedExchange" in areas._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_grouped_scores_are_not_gathered_by_group(spark):
    rows = spark.range(1000).selectExpr("id % 3 g", "rand(1) score", "int(id % 2) tx_fraud")
    with_scores = evaluation.roc_auc(rows, by=["g"])._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner.*rightHint=\(strategy=broadcast\)", with_scores)


def test_running_sums_of_many_values_are_exact(spark):
    value = F.xxhash64("id") % 1_000_003 + F.col("id") / 1_000_000
    rows = spark.range(600_000).select((F.col("id") % 2).alias("g"), value.alias("x"), (F.col("id") % 3).alias("n"))
    rows = rows.groupBy("g", "x").agg(F.sum("n").alias("n"), F.count("*").alias("m"))
    found = sum_before(rows, ["g"], "x", ["n", "m"]).select("g", "x", "n", "n_before", "m_before").toPandas()
    found = found.sort_values(["g", "x"])
    assert (found.groupby("g").n.cumsum() - found.n == found.n_before).all()
    assert (found.groupby("g").cumcount() == found.m_before).all()


def test_ranges_count_the_bounds_below_a_value(spark):
    bounds = [0.0, 1.0, 1.0, 2.0, 5.0]
    rows = spark.createDataFrame([(v, b) for v in (-1.0, 1.0, 1.5, 9.0) for b in (bounds, None)], "v double, b array<double>")
    found = [r[0] for r in rows.select(bucket_of(F.col("v"), F.col("b"), 6)).collect()]
    assert found == [0, 0, 1, 0, 3, 0, 5, 0]


def test_ranges_are_searched_in_compiled_steps(spark):
    rows = spark.range(200).selectExpr("id / 10 AS v", "IF(id % 9 = 0, NULL, transform(sequence(1, id % 12), x -> x * 1.5D)) AS b")
    both = with_bucket(rows, F.col("v"), "b", 13, "steps").withColumn("whole", bucket_of(F.col("v"), F.col("b"), 13))
    assert both.where("steps != whole").isEmpty() and both.where("steps > 5").count() > 0
    scores = spark.range(1000).selectExpr("id % 3 g", "rand(1) score", "int(id % 2) tx_fraud")
    plan = evaluation.roc_auc(scores, by=["g"])._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan

"""Run-history jobs against DuckDB, the t-test, and the promotion gate."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, duckdb_frame
from txfraud.functions.stats import student_t_two_sided_p, student_t_two_sided_p_py
from txfraud.operators import history
from txfraud.plans import history as jobs
from txfraud.schema import RUN_METRICS_SCHEMA, RUNS_SCHEMA

CASES = [
    (jobs.run_metric_summary, jobs.RUN_METRIC_SUMMARY_SQL, ["run_id"]),
    (jobs.best_runs, jobs.BEST_RUNS_SQL, ["experiment"]),
    (jobs.champion_auc_history, jobs.CHAMPION_AUC_HISTORY_SQL, ["experiment", "step"]),
    (jobs.promotion_decisions, jobs.PROMOTION_DECISIONS_SQL, ["experiment"]),
    (jobs.experiment_leaderboard, jobs.EXPERIMENT_LEADERBOARD_SQL, ["experiment", "rank"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql, key):
    assert_matches_sql(job(spark, root), sql, root, key)


@pytest.mark.parametrize(
    "t,df,p",
    [(-2.449490, 18, 0.024770), (1.0, 1, 0.5), (2.0, 2, 0.18350341907227397), (2.5, 3, 0.08771),
     (0.0, 7, 1.0), (3.0, 9, 0.014956)],
)
def test_t_p_value(spark, t, df, p):
    assert student_t_two_sided_p_py(t, df) == pytest.approx(p, abs=2e-5)
    got = spark.range(1).select(student_t_two_sided_p(F.lit(t), F.lit(df))).first()[0]
    assert got == pytest.approx(student_t_two_sided_p_py(t, df), abs=1e-12)


def test_p_value_matches_gamma_form(spark):
    sql = "SELECT t, df, " + jobs._p_value_sql("t", "df") + " AS p FROM (VALUES (-2.44949, 18), (1.3, 5), (0.7, 40), (4.0, 11)) v(t, df)"
    for row in duckdb_frame(sql, "/nonexistent").itertuples():
        assert student_t_two_sided_p_py(row.t, row.df) == pytest.approx(row.p, abs=1e-10)


A = [0.70, 0.72, 0.71, 0.69, 0.73, 0.70, 0.71, 0.72, 0.68, 0.74]
B = [0.72, 0.74, 0.73, 0.71, 0.75, 0.70, 0.74, 0.73, 0.72, 0.76]


def _history(spark, series, promoted):
    t0 = datetime(2025, 1, 1)
    runs, metrics = [], []
    for i, (name, values) in enumerate(series):
        start = t0 + timedelta(hours=i)
        runs.append((name, "exp", start, None, promoted.get(name), None))
        for step, v in enumerate(values):
            metrics.append(("exp", name, "roc_auc", step, float(v), start + timedelta(minutes=step)))
    return spark.createDataFrame(runs, RUNS_SCHEMA), spark.createDataFrame(metrics, RUN_METRICS_SCHEMA)


@pytest.mark.parametrize(
    "series,promoted,decision,p",
    [
        ([("a", A)], {}, "promote", None),
        ([("a", A), ("b", B)], {"a": True}, "promote", 0.024770),
        ([("b", B), ("a", A)], {"b": True}, "keep", None),
        ([("a", A), ("c", [v + 0.001 for v in A])], {"a": True}, "keep", "any"),
        ([("z", [0.70] * 10), ("y", [0.71] * 10)], {"z": True}, "keep", None),
    ],
    ids=["first_run", "better", "worse", "not_significant", "zero_variance"],
)
def test_promotion_branches(spark, series, promoted, decision, p):
    runs, metrics = _history(spark, series, promoted)
    row = history.promotion_decisions(runs, metrics).first()
    assert row.decision == decision
    if p is None:
        assert row.p_value is None
    elif p != "any":
        assert row.p_value == pytest.approx(p, abs=2e-5)


def test_replay_champion_mean_never_drops(spark, root):
    out = jobs.replay_promotions(spark, root).toPandas()
    summary = jobs.run_metric_summary(spark, root).toPandas().set_index("run_id")
    assert out.run_id.is_unique and len(out) == len(summary)
    for _, grp in out.groupby("experiment"):
        promoted = grp[grp.decision == "promote"]
        means = summary.loc[promoted.run_id, "roc_auc_mean"].tolist()
        runs = jobs._tables(spark, root)[0].toPandas().set_index("run_id")
        order = runs.loc[promoted.run_id, "started_at"].argsort().tolist()
        ordered = [means[i] for i in order]
        assert all(x < y for x, y in zip(ordered, ordered[1:]))


def test_replay_small_history(spark):
    runs, metrics = _history(spark, [("a", A), ("b", B), ("c", A)], {})
    got = {r.run_id: r for r in history.replay_promotions(runs, metrics).collect()}
    assert got["a"].decision == "promote" and got["a"].champion_run_id is None
    assert got["b"].decision == "promote" and got["b"].champion_run_id == "a"
    assert got["c"].decision == "keep" and got["c"].champion_run_id == "b"


def test_replay_carries_the_champion_over_batches(spark):
    runs, metrics = _history(spark, [("a", A), ("b", B), ("c", A)], {})
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "1")
    try:
        got = {r.run_id: (r.decision, r.champion_run_id) for r in history.replay_promotions(runs, metrics).collect()}
    finally:
        spark.conf.set(size, before)
    assert got == {"a": ("promote", None), "b": ("promote", "a"), "c": ("keep", "b")}


def test_two_group_ttest(spark):
    rows = [("x", "A", v) for v in A] + [("x", "B", v) for v in B] + [("x", "B", float("nan"))]
    rows += [("y", "A", 0.7), ("y", "A", 0.7), ("y", "B", 0.71), ("y", "B", 0.71)]
    df = spark.createDataFrame(rows, "k string, g string, v double")
    got = {r.k: r for r in history.ttest(df, "g", "v", "A", "B", by=["k"]).collect()}
    assert got["x"].t == pytest.approx(-2.449490, abs=1e-6) and got["x"].df == 18
    assert got["x"].p_value == pytest.approx(0.024770, abs=2e-6)
    assert got["y"].t is None and got["y"].p_value is None


def test_replay_matches_sql(spark, root):
    assert_matches_sql(jobs.replay_promotions(spark, root), jobs.REPLAY_PROMOTIONS_SQL, root, ["run_id"], tol=1e-9)

"""Physical plans: no Python evaluation in cleaning, features and scoring;
filters and projections reach the Parquet scan."""

from __future__ import annotations

import pytest

from txfraud.operators import features
from txfraud.plans import cleaning, history, lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_projection_stays_in_codegen(spark, root):
    df = features.add_features(cleaning.repaired(spark, root))
    df.collect()
    plan = _plan(df)
    assert "isFinalPlan=true" in plan
    final = plan.split("Initial Plan")[0]
    project = [line for line in final.splitlines() if "Project" in line and "time_of_day" in line]
    assert project and all("*(" in line for line in project)


def test_label_filter_reaches_scan(spark, root):
    plan = _plan(history.run_metric_summary(spark, root))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,roc_auc)]" in plan


def test_grouped_auc_scans_its_input_once(spark, root):
    from txfraud.plans import evaluation

    df = evaluation.bootstrap_auc(spark, root)
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert final.count("Scan parquet") == 1


def test_counter_deltas_shuffle_once_before_the_window(spark, root):
    from txfraud.plans import telemetry

    plan = _plan(telemetry.cpu_usage_by_pod(spark, root))
    window_part = plan.split("Window")[1]
    assert window_part.count("Exchange") == 1


def test_rate_lookup_uses_equi_joins_only(spark, root):
    from txfraud.plans import sampling

    df = sampling.terminal_rate_feature_join(spark, root)
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert "NestedLoop" not in final and "Cartesian" not in final

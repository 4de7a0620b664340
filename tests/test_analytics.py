"""Descriptive jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql
from txfraud.plans import analytics as jobs

CASES = [
    (jobs.add_fraud_features, jobs.FRAUD_FEATURES_SQL, ["transaction_id"]),
    (jobs.class_balance, jobs.CLASS_BALANCE_SQL, None),
    (jobs.fraud_rate_by_segment, jobs.FRAUD_RATE_BY_SEGMENT_SQL, ["is_zero_terminal", "time_of_day"]),
    (jobs.fraud_rate_by_hour, jobs.FRAUD_RATE_BY_HOUR_SQL, ["tx_hour"]),
    (jobs.daily_fraud_summary, jobs.DAILY_FRAUD_SUMMARY_SQL, ["day"]),
    (jobs.scenario_breakdown, jobs.SCENARIO_BREAKDOWN_SQL, ["tx_fraud_scenario"]),
    (jobs.terminal_fraud_rates, jobs.TERMINAL_FRAUD_RATES_SQL, ["terminal_id"]),
    (jobs.terminal_risk_top, jobs.TERMINAL_RISK_TOP_SQL, ["rank"]),
    (jobs.quality_profile, jobs.QUALITY_PROFILE_SQL, None),
    (jobs.quality_by_day, jobs.QUALITY_BY_DAY_SQL, ["day"]),
    (jobs.repair_audit, jobs.REPAIR_AUDIT_SQL, ["transaction_id", "column"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql, key):
    assert_matches_sql(job(spark, root), sql, root, key)


def test_segment_rows_add_up(spark, root):
    seg = jobs.fraud_rate_by_segment(spark, root).toPandas()
    bal = jobs.class_balance(spark, root).first()
    assert seg["rows"].sum() == bal.legit_rows + bal.fraud_rows + bal.unlabelled_rows
    assert len(seg) <= 8

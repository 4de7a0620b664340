"""Behaviour over time: history features, bursts, active customers, segments and outbreaks."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_frames_match, assert_matches_sql, duckdb_frame
from txfraud.operators import activity, past, segments
from txfraud.operators.outbreaks import outbreaks
from txfraud.plans import behaviour as jobs
START = datetime(2025, 3, 1)


def rows(spark, values):
    """Invented transactions: seconds after the start, customer, terminal, amount, label."""
    data = [(i, START + timedelta(seconds=s), c, t, a, y) for i, (s, c, t, a, y) in enumerate(values)]
    return spark.createDataFrame(
        data, "transaction_id long, tx_datetime timestamp, customer_id int, terminal_id long, tx_amount float, tx_fraud int"
    )


def test_history_leaves_out_equal_times_and_later_days_add_up(spark):
    day = 86400
    df = rows(spark, [(0, 1, 0, 10.0, 1), (0, 1, 0, 30.0, 0), (day, 1, 7, float("nan"), None), (day + 5, 1, 0, None, 0),
                      (3 * day, 1, 0, 2.0, 0), (3 * day, None, 9, 2.0, 1)])
    found = {r.transaction_id: tuple(r)[1:] for r in past.history_features(df).collect()}
    assert found == {
        0: (0, None, None, None), 1: (0, None, None, None), 2: (2, 20.0, day, 0.5), 3: (3, 20.0, 5.0, 0.5),
        4: (4, 20.0, 2 * day - 5.0, pytest.approx(1 / 3)), 5: (None, None, None, pytest.approx(1 / 3)),
    }


def test_a_busy_terminal_is_spread_over_its_days(spark, root):
    df = jobs.repaired(spark, root)
    plan = past.totals_before(df, ["terminal_id"], "tx_datetime", {"n": F.lit(1)})._jdf.queryExecution().executedPlan().toString()
    running = [line for line in plan.splitlines() if "Window" in line and "tx_datetime" in line.split("specifiedwindowframe")[0]]
    assert running and all("_day" in line for line in running)
    assert "hashpartitioning(terminal_id" in plan and ", _day" in plan


def test_bursts_hold_pauses_of_exactly_the_limit(spark):
    df = rows(spark, [(0, 1, 0, 1.0, 0), (3600, 1, 0, 2.0, 1), (7201, 1, 5, None, 0), (0, 2, 3, 1.0, 0), (0, None, 3, 1.0, 0)])
    found = sorted(tuple(r) for r in activity.bursts(df).collect())
    at = lambda s: START + timedelta(seconds=s)
    assert found == [(1, at(0), at(3600), 2, 1, 3.0, 1), (1, at(7201), at(7201), 1, 1, 0.0, 0), (2, at(0), at(0), 1, 1, 1.0, 0)]


def test_active_customers_lie_near_the_exact_counts(spark, root):
    found = jobs.rolling_active_customers(spark, root).toPandas()
    assert_frames_match(found, duckdb_frame(jobs.ACTIVE_CUSTOMERS_SQL, root), ["day"], tol=0.05)


def test_stored_sketches_serve_any_range(spark, root):
    df = jobs.repaired(spark, root)
    days = activity.customers_by_day(df)
    newest = df.agg(F.max(F.to_date("tx_datetime"))).first()[0]
    exact = df.where(F.col("tx_datetime") >= F.lit(newest - timedelta(days=12)).cast("timestamp")).agg(F.count_distinct("customer_id")).first()[0]
    found = activity.active_customers(days, 13).where(F.col("day") == F.lit(newest)).first()
    assert found.customers == pytest.approx(exact, rel=0.05)


def test_no_rows_give_no_segments_and_no_outbreaks(spark):
    none = rows(spark, []).where("tx_fraud is not null")
    assert segments.fraud_segments(segments.with_attributes(none)).collect() == []
    assert outbreaks(none).collect() == []
    assert outbreaks(rows(spark, [(0, 1, 1, 1.0, 1), (9, 1, 1, 1.0, 0)])).collect() == []


def test_history_is_the_same_for_busy_keys_and_shuffles_rows_once_a_key(spark):
    values = [(i * 7919 % 400_000, None if i % 17 == 0 else i % 3, i % 4, float(i % 11), [0, 1, None][i % 3]) for i in range(300)]
    df = rows(spark, values)
    quiet, busy = past.history_features(df), past.history_features(df, busy_rows=20)
    plan = quiet._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(customer_id") == 1
    assert_frames_match(quiet.toPandas(), busy.toPandas(), ["transaction_id"])

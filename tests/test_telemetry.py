"""Throughput and CPU counter jobs against DuckDB and hand-worked examples."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.conftest import assert_matches_sql
from txfraud.operators import telemetry
from txfraud.plans import telemetry as jobs

CASES = [
    (jobs.throughput_by_batch, jobs.THROUGHPUT_BY_BATCH_SQL, ["batch_id"]),
    (jobs.throughput_summary, jobs.THROUGHPUT_SUMMARY_SQL, ["stage"]),
    (jobs.cpu_usage_by_pod, jobs.CPU_USAGE_BY_POD_SQL, ["pod", "window_start"]),
    (jobs.cpu_usage_sliding, jobs.CPU_USAGE_SLIDING_SQL, ["namespace", "pod", "window_start"]),
    (jobs.cpu_peak_pods, jobs.CPU_PEAK_PODS_SQL, ["rank"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql, key):
    assert_matches_sql(job(spark, root), sql, root, key)


def _counters(spark):
    t0 = datetime(2025, 6, 1, 0, 0, 0)
    a = [(0, 0), (20, 4), (40, 10), (60, 13), (80, 2), (100, 8)]
    b = [(0, 100), (20, 101), (40, 103)]
    rows = [("default", "p1", "a", t0 + timedelta(seconds=s), float(v)) for s, v in a]
    rows += [("default", "p1", "b", t0 + timedelta(seconds=s), float(v)) for s, v in b]
    rows += [("default", "p1", "a", t0 + timedelta(seconds=20), 4.0)]  # repeated scrape
    rows += [("default", "p1", "a", t0 + timedelta(seconds=30), float("nan"))]
    return spark.createDataFrame(rows, "namespace string, pod string, container string, ts timestamp, value double")


def test_minute_usage_with_reset(spark):
    got = sorted(telemetry.cpu_usage(_counters(spark), ["pod"]).collect(), key=lambda r: r.window_start)
    # Minute 1: container a 4 + 6, container b 1 + 2; minute 2: 3 + 2 (reset) + 6.
    assert [round(r.usage, 6) for r in got] == [round(13 / 60 * 100, 6), round(11 / 60 * 100, 6)]


def test_single_container_example(spark):
    df = _counters(spark).filter("container = 'a'")
    got = sorted(telemetry.cpu_usage(df, ["pod"]).collect(), key=lambda r: r.window_start)
    assert [round(r.usage, 6) for r in got] == [16.666667, 18.333333]


def test_rate_example(spark):
    log = spark.createDataFrame(
        [(1, "score", datetime(2025, 6, 1), 30000, 7.5), (2, "score", datetime(2025, 6, 1), 10, 0.0)],
        "batch_id bigint, stage string, started_at timestamp, rows bigint, seconds double",
    )
    got = {r.batch_id: r.rows_per_second for r in telemetry.throughput_by_batch(log).collect()}
    assert got == {1: 4000.0, 2: None}


def test_window_must_be_whole_slides(spark):
    with pytest.raises(ValueError):
        telemetry.cpu_usage(_counters(spark), ["pod"], 60, 45)

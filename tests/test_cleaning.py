"""Cleaning jobs against their DuckDB statements, plus cleaning laws."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from txfraud.operators import cleaning
from txfraud.plans import cleaning as jobs
from txfraud.schema import TRANSACTION_SCHEMA


def test_repair_matches_sql(spark, root):
    assert_matches_sql(jobs.repaired(spark, root), jobs.REPAIRED_TRANSACTIONS_SQL, root, ["transaction_id"])


def test_clean_batch_repair_writes_table(spark, root, scratch):
    out = jobs.clean_batch_repair(spark, root, out=f"{scratch}/repaired")
    assert out.count() == out.select("transaction_id").distinct().count()
    assert out.filter(F.col("terminal_id").isNull() | (F.col("customer_id") < 0)).count() == 0
    again = cleaning.clean_transactions(out, "repair")
    assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0


def test_strict_matches_sql_and_is_idempotent(spark, root, scratch):
    out = jobs.clean_batch_strict(spark, root, out=f"{scratch}/strict")
    assert_matches_sql(out, jobs.STRICT_TRANSACTIONS_SQL, root, ["transaction_id"])
    again = cleaning.clean_transactions(out.drop("tx_date"), "strict")
    assert again.exceptAll(out.drop("tx_date")).count() == 0


def test_dedup_matches_sql(spark, root):
    assert_matches_sql(jobs.dedup_transactions(spark, root), jobs.DEDUPLICATED_TRANSACTIONS_SQL, root, ["transaction_id"])


def test_drop_incomplete_matches_sql(spark, root):
    assert_matches_sql(jobs.drop_incomplete(spark, root), jobs.COMPLETE_TRANSACTIONS_SQL, root)


def test_dedup_ignores_partitioning(spark, root):
    df = jobs.transactions(spark, root)
    a = cleaning.dedup_transactions(df)
    b = cleaning.dedup_transactions(df.repartition(3).orderBy(F.rand(7)))
    assert a.exceptAll(b).count() == 0


def _rows(spark, rows):
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def test_dedup_edge_cases(spark):
    t0, t1 = datetime(2025, 3, 1, 10, 0, 0), datetime(2025, 3, 1, 10, 1, 0)
    nan = float("nan")
    df = _rows(
        spark,
        [
            (1, t1, 5, 7, 1.0, 60, 0, 0, 0),
            (1, t0, 9, 7, 1.0, 0, 0, 0, 0),  # earliest time wins
            (1, None, 1, 7, 1.0, 0, 0, 0, 0),  # missing time counts as latest
            (2, t0, 5, 7, nan, 0, 0, 0, 0),
            (2, t0, 5, 7, 3.0, 0, 0, 0, 0),  # NaN sorts last
            (3, t0, None, 7, 1.0, 0, 0, 0, 0),  # null customer sorts first
            (3, t0, 4, 7, 1.0, 0, 0, 0, 0),
            (4, None, 1, None, None, None, None, None, None),
            (4, None, 1, None, None, None, None, None, None),
        ],
    )
    got = {r.transaction_id: r for r in cleaning.dedup_transactions(df).collect()}
    assert got[1].customer_id == 9
    assert got[2].tx_amount == 3.0
    assert got[3].customer_id is None
    assert got[4].customer_id == 1 and len(got) == 4


def test_repair_edge_cases(spark):
    t = datetime(2025, 3, 1, 6, 0, 0)
    df = _rows(
        spark,
        [
            (1, t, -7, None, 1.0, 86399, 3, 0, 0),
            (2, t, -2147483648, 1, 1.0, 86400, 0, None, None),
            (3, t, 0, 1, 1.0, -1, None, 1, 1),
            (4, None, 5, 1, 1.0, 0, 0, 0, 0),
        ],
    )
    got = {r.transaction_id: r for r in cleaning.clean_transactions(df, "repair").collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].customer_id, got[1].terminal_id, got[1].tx_time_days) == (7, 0, 0)
    assert got[2].customer_id is None and got[2].tx_time_days == 1
    assert got[3].tx_time_days is None


def test_unknown_profile_is_rejected(spark):
    with pytest.raises(ValueError):
        cleaning.clean_transactions(_rows(spark, []), "other")


def test_existing_target_is_kept_unless_replacing_is_asked(spark, small_root, scratch):
    out = f"{scratch}/strict"
    first = jobs.clean_batch_strict(spark, small_root, out=out).count()
    with pytest.raises(Exception):
        jobs.clean_batch_strict(spark, small_root, out=out)
    again = jobs.clean_batch_strict(spark, small_root, out=out, mode="overwrite").count()
    assert again == first


def _brute_dedup(rows):
    """Earliest row per id by the dedup rule, in plain Python."""
    import math

    def key(r):
        out = [(r[1] is None, r[1] or datetime.min)]
        for v in r[2:]:
            if v is None:
                out.append((0, 0.0))
            elif isinstance(v, float) and math.isnan(v):
                out.append((2, 0.0))
            else:
                out.append((1, v))
        return out

    best = {}
    for r in rows:
        if r[0] not in best or key(r) < key(best[r[0]]):
            best[r[0]] = r
    return best


def test_dedup_against_brute_force(spark):
    import random
    from datetime import timedelta

    rnd = random.Random(11)
    base = datetime(2025, 3, 1)

    def pick(values):
        return rnd.choice(values)

    rows = []
    for _ in range(400):
        rows.append((
            rnd.randint(1, 60),
            pick([None, base, base + timedelta(seconds=60), base + timedelta(days=1)]),
            pick([None, -3, 3, 7]),
            pick([None, 0, 5]),
            pick([None, float("nan"), 1.5, 2.5]),
            pick([None, 0, 60]),
            pick([None, 0, 1]),
            pick([None, 0, 1]),
            pick([None, 0, 2]),
        ))
    got = {r.transaction_id: tuple(r) for r in cleaning.dedup_transactions(_rows(spark, rows)).collect()}
    want = _brute_dedup(rows)
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        for a, b in zip(g, w):
            if isinstance(b, float) and b != b:
                assert a != a
            else:
                assert a == (float(b) if isinstance(b, float) else b)

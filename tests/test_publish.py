"""Publishing: wire lines round-trip through the parser, chunks and log."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from txfraud.plans.cleaning import transactions
from txfraud.plans.publishing import publish_transaction_lines
from txfraud.schema import TRANSACTION_COLUMNS
from txfraud.sources.lines import parse_lines
from txfraud.sources.publish import publish_lines, to_wire_lines


def test_round_trip_is_exact(spark, root):
    src = transactions(spark, root)
    lines = to_wire_lines(src)
    back = parse_lines(lines, allow_nan=True)
    assert back.filter(F.col("malformed")).count() == 0
    assert back.select(*TRANSACTION_COLUMNS).exceptAll(src).count() == 0
    assert src.exceptAll(back.select(*TRANSACTION_COLUMNS)).count() == 0
    assert lines.count() == src.count()


def test_chunks_and_log(spark, small_root, scratch):
    lines = to_wire_lines(transactions(spark, small_root))
    n = lines.count()
    out = publish_lines(spark, lines.coalesce(1), f"{scratch}/t", chunk_rows=1000, batch_log=f"{scratch}/log")
    assert out["rows"] == n and out["chunks"] == -(-n // 1000)
    chunks = [d for d in glob.glob(f"{scratch}/t/chunk=*")]
    assert len(chunks) == out["chunks"]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/t/chunk=*").collect()) == sorted(
        r.value for r in lines.collect()
    )
    log = spark.read.parquet(f"{scratch}/log")
    assert log.count() == out["chunks"] and log.agg({"rows": "sum"}).first()[0] == n
    assert log.agg({"rows": "max"}).first()[0] == 1000
    assert {r.stage for r in log.collect()} == {"publish"}


def test_chunks_of_several_batches_sent_side_by_side(spark, small_root, scratch):
    lines = to_wire_lines(transactions(spark, small_root))
    out = publish_lines(spark, lines.coalesce(1), f"{scratch}/t", chunk_rows=500, batch_log=f"{scratch}/log", at_once=3)
    log = spark.read.parquet(f"{scratch}/log").orderBy("batch_id").collect()
    assert [r.batch_id for r in log] == list(range(out["chunks"])) and out["chunks"] > 3
    for r in log:
        assert spark.read.text(f"{scratch}/t/chunk={r.batch_id}").count() == r.rows
    assert spark.read.text(f"{scratch}/t/chunk=*").exceptAll(lines.select("value")).isEmpty()
    assert out["rows"] == lines.count()


def test_query_returns_one_line_per_row(spark, small_root, scratch):
    out = publish_transaction_lines(spark, small_root, target=f"{scratch}/p")
    assert out.count() == transactions(spark, small_root).count()
    assert spark.read.text(f"{scratch}/p/lines/chunk=*").count() == out.count()


def test_round_trip_of_edge_rows(spark):
    from datetime import datetime

    from txfraud.schema import TRANSACTION_SCHEMA

    t = datetime(2025, 3, 1, 23, 59, 59)
    rows = [
        (1, t, -2147483648, 0, float("nan"), 2147483647, -2147483648, 0, 0),
        (2, t, 2147483647, 9223372036854775807, -0.0, -1, 0, 1, 3),
        (3, None, None, None, None, None, None, None, None),
        (-9223372036854775808, t, 5, -7, 1.4e-45, 0, 0, None, 1),
        (4, t, 5, 7, 3.4028234663852886e38, 86399, 0, 1, None),
        (5, datetime(2025, 5, 31, 0, 0, 0), -5, 7, 123456.789, 86400, 1, 0, 0),
    ]
    src = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    back = parse_lines(to_wire_lines(src), allow_nan=True)
    assert back.filter(F.col("malformed")).count() == 0
    got = sorted(back.select(*TRANSACTION_COLUMNS).collect(), key=lambda r: r.transaction_id)
    want = sorted(src.collect(), key=lambda r: r.transaction_id)
    for g, w in zip(got, want):
        for c in TRANSACTION_COLUMNS:
            a, b = g[c], w[c]
            if isinstance(b, float) and b != b:
                assert a != a
            else:
                assert a == b, (c, a, b)

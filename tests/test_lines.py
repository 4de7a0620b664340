"""Wire-line parsing, quarantine and arrival profiles."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, duckdb_frame
from txfraud.functions.columns import strip_outer_whitespace
from txfraud.plans import lines as jobs
from txfraud.schema import LINE_SCHEMA
from txfraud.sources import lines


@pytest.mark.parametrize(
    "job,sql,key",
    [
        (jobs.parse_lines, jobs.PARSE_LINES_SQL, ["line_id"]),
        (jobs.quarantine_lines, jobs.QUARANTINE_LINES_SQL, ["line_id"]),
        (jobs.line_quality_profile, jobs.LINE_QUALITY_PROFILE_SQL, ["file_name"]),
        (jobs.arrival_delay_profile, jobs.ARRIVAL_DELAY_PROFILE_SQL, ["arrival_date", "bucket"]),
    ],
    ids=["parse_lines", "quarantine_lines", "line_quality_profile", "arrival_delay_profile"],
)
def test_matches_sql(spark, root, job, sql, key):
    assert_matches_sql(job(spark, root), sql, root, key)


def _lines(spark, values):
    t = datetime(2025, 6, 1, 0, 0, 0)
    return spark.createDataFrame(
        [(i, "transactions_2025-06-01.txt", v, t) for i, v in enumerate(values)], LINE_SCHEMA
    )


def test_edge_lines(spark):
    values = [
        "1,2019-08-22 06:00:00,5,0,10.5,21600,0,0,0",
        "2,2019-08-22 06:00:00,5,,10.5,21600,0,0,0",
        "3,2019-08-22 06:00:00,5,Err,10.5,21600,0,0,0",
        "4,2019-08-22 24:00:00,5,1,10.5,86400,1,0,0",
        "5,2019-08-22 06:00:00,5",
        "6,2019-08-22 06:00:00,5,1,1,1,0,0,0,9",
        "7,,5,1,1,1,0,0,0",
        "# header",
        " \t8,2019-08-22 06:00:00,5,1,1e3,1,0,,\r\n",
        ",2019-08-22 06:00:00,5,1,1,1,0,0,0",
        "9,2019-02-30 06:00:00,5,1,1,1,0,0,0",
        "10,2019-08-22 06:00:00,99999999999,1,1,1,0,0,0",
        "11,2019-08-22 06:00:00,5,1,1e39,1,0,0,0",
        "12,2019-08-22 06:00:00,5,1,NaN,1,0,0,0",
        "",
    ]
    got = {r.line_id: r for r in lines.parse_lines(_lines(spark, values)).collect()}
    malformed = {i for i, r in got.items() if r.malformed}
    assert malformed == {2, 3, 4, 5, 7, 9, 10, 11, 12, 13, 14}
    assert got[1].terminal_id is None and got[1].transaction_id == 2
    assert got[6].tx_datetime is None
    assert got[8].tx_amount == 1000.0 and got[8].tx_fraud is None
    assert all(got[i].transaction_id is None for i in malformed)


def test_quarantine_and_good_lines_partition_all(spark, root):
    parsed = jobs.parsed_lines(spark, root)
    q = jobs.quarantine_lines(spark, root)
    good = parsed.filter(~F.col("malformed"))
    assert q.count() + good.count() == parsed.count()
    assert q.join(good, "line_id").count() == 0


def test_delay_quantiles_within_rank_error(spark, root):
    got = jobs.arrival_delay_quantiles(spark, root).toPandas()
    delays = duckdb_frame(
        f"SELECT file_name, (epoch_us(arrived_at) - epoch_us(tx_datetime)) / 1e6 AS d "
        f"FROM ({jobs.PARSED_LINES_SQL}) WHERE NOT malformed AND tx_datetime IS NOT NULL",
        root,
    )
    for _, row in got.iterrows():
        d = np.sort(delays[delays.file_name == row.file_name].d.to_numpy())
        n = len(d)
        assert n == row.lines
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact = int(np.ceil(q * n))
            lo = np.searchsorted(d, v, "left") + 1
            hi = np.searchsorted(d, v, "right")
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n


def test_read_raw_log_strips_outer_white_space(spark, scratch):
    path = f"{scratch}/log.txt"
    with open(path, "w", newline="") as fh:
        # Made-up wire lines with surrounding tabs, spaces and carriage returns.
        fh.write(" \t1,2025-06-01 00:00:00,5,0,1.00,0,0,0,0\r\n2,2025-06-01 00:00:01,5,0,2.00,1,0,,\t\n")
    got = [r.value for r in lines.read_raw_log(spark, path).collect()]
    assert got == ["1,2025-06-01 00:00:00,5,0,1.00,0,0,0,0", "2,2025-06-01 00:00:01,5,0,2.00,1,0,,"]
    parsed = lines.parse_lines(lines.read_raw_log(spark, path).withColumn("line_id", F.monotonically_increasing_id()))
    assert parsed.filter("malformed").count() == 0


@pytest.mark.parametrize("amount,ok", [("10.50", True), ("-3", True), ("1e3", True), ("2.5E-2", True),
                                       (".5", False), ("5.", False), ("1e", False), ("0x10", False)])
def test_amount_forms(spark, amount, ok):
    got = lines.parse_lines(_lines(spark, [f"1,2019-08-22 06:00:00,5,0,{amount},21600,0,0,0"])).first()
    assert got.malformed == (not ok)


def test_line_break_inside_a_field_is_malformed(spark):
    # Made-up records: the second has a line break after its customer.
    good = "7,2025-06-01 10:00:00,1,5,1.0,0,0,0,0"
    rows = lines.parse_lines(_lines(spark, [good, good.replace(",1,5", ",1\n,5")])).collect()
    assert sorted(r.malformed for r in rows) == [False, True]


def test_only_outer_spaces_tabs_and_line_ends_are_removed(spark):
    rows = spark.createDataFrame([("\t a b \r\n",), (" a \u2028",), (" \n",), (None,)], "value string")
    assert [r[0] for r in rows.select(strip_outer_whitespace("value")).collect()] == ["a b", "a \u2028", "", None]

"""Periods in which the frauds of a terminal cluster."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txfraud.functions.columns import utc_date

TIE = 1e-9


def _likelihood(frauds, rows):
    """Log-likelihood of the frauds at their own rate; a part without rows adds nothing."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return sum(np.where(part > 0, part * np.log(part / rows), 0.0) for part in (frauds, rows - frauds))


def best_period(day, n, k, n_so_far, k_so_far, all_n: int, all_k: int) -> dict | None:
    """The best period that begins and ends on one of the dates ``day``, given in order.

    ``n`` and ``k`` are each date's rows and frauds, ``..._so_far`` their running totals.
    """

    def periods(first: int) -> tuple[np.ndarray, ...]:
        rows = n_so_far[first:] - n_so_far[first] + n[first]
        frauds = k_so_far[first:] - k_so_far[first] + k[first]
        out, k_out = all_n - rows, all_k - frauds
        rate = np.divide(k_out, out, out=np.full(len(out), np.inf), where=out > 0)
        score = _likelihood(frauds, rows) + _likelihood(k_out, out) - _likelihood(np.float64(all_k), all_n)
        return rows, frauds, rate, np.where(frauds / rows > rate, score, -np.inf)

    top = max((periods(a)[3].max() for a in range(len(day))), default=-np.inf)
    if top == -np.inf:
        return None
    best = None
    for a in range(len(day)):
        rows, frauds, rate, score = periods(a)
        if (score > top - TIE).any():
            b = int((score > top - TIE).argmax())
            if best is None or day[a + b] - day[a] < best["last_day"] - best["first_day"]:
                best = {"first_day": day[a], "last_day": day[a + b], "rows": rows[b], "frauds": frauds[b],
                        "outside_rate": rate[b], "score": score[b]}
    return best


def outbreaks(df: DataFrame, key: str = "terminal_id", label: str = "tx_fraud") -> DataFrame:
    """Per ``key`` the period of UTC dates whose fraud rate stands out most from its other rows.

    The score is the logarithm of the likelihood ratio between a rate of its own
    for the period and one rate for all rows (a scan statistic).  Scores closer
    than ``TIE`` are equal; the shortest period then wins, and the earliest of
    these.  Keys without a period of a higher rate than outside give no row.

    Rows are totalled per key and date, so a busy terminal costs as many rows as
    there are dates.  The best period begins and ends on a date with a fraud, as
    dates without any only lower its rate: just these are compared, in a Python
    function that sees one key's dates at a time.  ``df`` has labels 0 and 1 only.
    """
    days = df.groupBy(key, F.unix_date(utc_date("tx_datetime")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).cast("long").alias("k")
    )
    so_far = Window.partitionBy(key).orderBy("day")
    days = days.withColumns({"n_so_far": F.sum("n").over(so_far), "k_so_far": F.sum("k").over(so_far)})
    columns = ["day", "n", "k", "n_so_far", "k_so_far"]
    keys = days.groupBy(key).agg(
        F.sum("n").alias("all_n"), F.sum("k").alias("all_k"),
        F.sort_array(F.collect_list(F.when(F.col("k") > 0, F.struct(*columns)))).alias("days"),
    )

    @F.pandas_udf("first_day int, last_day int, rows long, frauds long, outside_rate double, score double")
    def best(day: pd.Series, n: pd.Series, k: pd.Series, n_so_far: pd.Series, k_so_far: pd.Series, all_n: pd.Series,
             all_k: pd.Series) -> pd.DataFrame:
        found = [best_period(*row) or {} for row in zip(day, n, k, n_so_far, k_so_far, all_n, all_k)]
        return pd.DataFrame(found, columns=["first_day", "last_day", "rows", "frauds", "outside_rate", "score"]).astype(
            {c: "Int64" for c in ("first_day", "last_day", "rows", "frauds")}
        )

    found = keys.where(F.size("days") > 0).select(key, best(*[f"days.{c}" for c in columns], "all_n", "all_k").alias("best"))
    return found.where("best.score is not null").select(
        key, *[F.date_from_unix_date(f"best.{c}").alias(c) for c in ("first_day", "last_day")],
        "best.rows", "best.frauds", "best.outside_rate", "best.score",
    )

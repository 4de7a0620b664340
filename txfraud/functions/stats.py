"""Statistical column expressions.

The two-sided Student t p-value for integer degrees of freedom uses the
finite series of Abramowitz and Stegun 26.7.3 (odd df) and 26.7.4 (even
df), evaluated with Spark's ``aggregate`` over a ``sequence``.  With
theta = atan(|t| / sqrt(df)) and c = cos^2(theta):

* even df: A = sin(theta) * S,  S = sum_{k=0}^{df/2-1} a_k,
  a_0 = 1, a_k = a_{k-1} c (2k-1) / (2k)
* odd df:  A = (2/pi) (theta + sin(theta) cos(theta) S),
  S = sum_{k=0}^{(df-3)/2} a_k, a_0 = 1, a_k = a_{k-1} c (2k) / (2k+1)

and the two-sided p-value is 1 - A.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _series(c: Column, terms: Column, odd: bool) -> Column:
    """Sum of the first ``terms`` series terms (0 when ``terms`` < 1)."""

    def step(acc, k):
        kd = k.cast("double")
        if odd:
            factor = c * (2 * kd) / (2 * kd + 1)
        else:
            factor = c * (2 * kd - 1) / (2 * kd)
        a = acc["a"] * factor
        return F.struct(a.alias("a"), (acc["s"] + a).alias("s"))

    init = F.struct(F.lit(1.0).alias("a"), F.lit(1.0).alias("s"))
    summed = F.aggregate(F.sequence(F.lit(1), F.greatest(terms - 1, F.lit(1))), init, step, lambda acc: acc["s"])
    # sequence(1, 1) always runs one step; undo it when only a_0 is wanted.
    return (
        F.when(terms < 1, F.lit(0.0))
        .when(terms == 1, F.lit(1.0))
        .otherwise(summed)
    )


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of a Student t statistic with integer ``df`` >= 1."""
    dfi = df.cast("int")
    theta = F.atan(F.abs(t) / F.sqrt(dfi.cast("double")))
    c = F.pow(F.cos(theta), 2)
    half = F.floor(dfi / 2).cast("int")
    even_a = F.sin(theta) * _series(c, half, odd=False)
    odd_a = F.lit(2.0 / math.pi) * (theta + F.sin(theta) * F.cos(theta) * _series(c, half, odd=True))
    a = F.when(dfi % 2 == 0, even_a).otherwise(odd_a)
    p = F.greatest(F.least(F.lit(1.0) - a, F.lit(1.0)), F.lit(0.0))
    return F.when(t.isNull() | dfi.isNull() | (dfi < 1), F.lit(None).cast("double")).otherwise(p)


def student_t_two_sided_p_py(t: float, df: int) -> float:
    """Plain-Python twin of :func:`student_t_two_sided_p` for per-group folds."""
    theta = math.atan(abs(t) / math.sqrt(df))
    c = math.cos(theta) ** 2
    half = df // 2
    if df % 2 == 0:
        a_k, s = 1.0, 1.0
        for k in range(1, half):
            a_k *= c * (2 * k - 1) / (2 * k)
            s += a_k
        a = math.sin(theta) * s
    else:
        s = 0.0
        if half >= 1:
            a_k, s = 1.0, 1.0
            for k in range(1, half):
                a_k *= c * (2 * k) / (2 * k + 1)
                s += a_k
        a = (2 / math.pi) * (theta + math.sin(theta) * math.cos(theta) * s)
    return min(1.0, max(0.0, 1.0 - a))


def pooled_t(m_a: Column, v_a: Column, n_a: Column, m_b: Column, v_b: Column, n_b: Column):
    """Pooled-variance t statistic and degrees of freedom of two samples.

    Returns ``(t, df)``; ``t`` is null when the pooled variance is 0 or
    either sample has fewer than two values.
    """
    df = (n_a + n_b - 2).cast("int")
    s2 = ((n_a - 1) * v_a + (n_b - 1) * v_b) / df
    ok = (n_a >= 2) & (n_b >= 2) & s2.isNotNull() & (s2 > 0)
    t = F.when(ok, (m_a - m_b) / F.sqrt(s2 * (F.lit(1.0) / n_a + F.lit(1.0) / n_b)))
    return t, F.when((n_a >= 2) & (n_b >= 2), df)

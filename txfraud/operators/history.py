"""Run history: bootstrap AUC summaries, champions and the promotion gate.

A run logs ten bootstrap ROC AUC replicates.  The champion of an
experiment is its promoted run with the highest mean; a new run replaces it
only with a higher mean and a pooled two-sided Student t-test p-value below
``alpha``.  Zero variance gives no p-value, and no promotion, because equal
replicates carry no evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txfraud.functions.stats import pooled_t, student_t_two_sided_p, student_t_two_sided_p_py
from txfraud.operators.ranking import top_k_per_group
from txfraud.schema import ROC_AUC

ALPHA = 0.05


def metric_values(run_metrics: DataFrame, name: str = ROC_AUC) -> DataFrame:
    """One value per (run_id, step) of metric ``name``, NaN left out.

    A step logged more than once keeps the value with the latest
    ``logged_at``, the larger value on equal times.
    """
    m = run_metrics.filter((F.col("name") == name) & ~F.isnan("value"))
    # Partitioned once by run: the per-step and the per-run aggregates that
    # follow both reuse it (a run logs a bounded number of steps).
    return m.repartition("run_id").groupBy("run_id", "step").agg(
        F.max(F.struct("logged_at", "value", "experiment")).alias("_v")
    ).select(F.col("_v.experiment").alias("experiment"), "run_id", "step", F.col("_v.value").alias("value"))


def run_metric_summary(run_metrics: DataFrame, name: str = ROC_AUC) -> DataFrame:
    """Per run: replicate count, mean and sample variance of the metric."""
    return metric_values(run_metrics, name).groupBy("run_id").agg(
        F.max("experiment").alias("experiment"),
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("roc_auc_mean"),
        F.var_samp("value").alias("roc_auc_var"),
    ).select("experiment", "run_id", "n", "roc_auc_mean", "roc_auc_var")


def _runs_with_summary(runs: DataFrame, summary: DataFrame) -> DataFrame:
    return summary.join(
        runs.select("run_id", "started_at", "promoted", "model_path", "params"), "run_id"
    )


def _best() -> Column:
    """Highest mean first, then earlier start, then smaller run id."""
    return F.min(
        F.struct(
            (-F.col("roc_auc_mean")).alias("_m"),
            F.col("started_at"),
            F.col("run_id"),
            F.col("roc_auc_mean"),
            F.col("model_path"),
            F.col("n"),
            F.col("roc_auc_var"),
        )
    )


def best_runs(runs: DataFrame, summary: DataFrame, promoted_only: bool = True) -> DataFrame:
    """Champion per experiment: the best promoted run by mean bootstrap AUC.

    With ``promoted_only=False`` any summarised run can be champion.
    Experiments without a candidate have no row (a first run is promoted).
    """
    cand = _runs_with_summary(runs, summary)
    if promoted_only:
        cand = cand.filter(F.col("promoted") == F.lit(True))
    return cand.groupBy("experiment").agg(_best().alias("_b")).select(
        "experiment",
        F.col("_b.run_id").alias("run_id"),
        F.col("_b.roc_auc_mean").alias("roc_auc_mean"),
        F.col("_b.started_at").alias("started_at"),
        F.col("_b.model_path").alias("model_path"),
    )


def champion_history(runs: DataFrame, run_metrics: DataFrame, name: str = ROC_AUC) -> DataFrame:
    """The champion's logged values per (experiment, step)."""
    champions = best_runs(runs, run_metric_summary(run_metrics, name)).select("experiment", "run_id")
    return metric_values(run_metrics, name).join(champions, ["experiment", "run_id"]).select(
        "experiment", "run_id", "step", "value"
    )


def t_test_columns(a: str, b: str) -> tuple[Column, Column, Column]:
    """(t, df, p) of sample ``a`` against ``b`` from ``<x>_mean/_var/_n`` columns."""
    t, df = pooled_t(
        F.col(f"{a}_mean"), F.col(f"{a}_var"), F.col(f"{a}_n"),
        F.col(f"{b}_mean"), F.col(f"{b}_var"), F.col(f"{b}_n"),
    )
    return t, df, student_t_two_sided_p(t, df)


def promotion_decisions(runs: DataFrame, run_metrics: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Whether each experiment's newest run replaces its champion.

    The challenger is the latest run (ties: largest run id); the champion
    is the best promoted run among those before it.  'promote' when there is
    no champion, or when the challenger's mean is higher and the pooled
    t-test of champion against challenger gives p < alpha.
    """
    s = _runs_with_summary(runs, run_metric_summary(run_metrics))
    latest = s.groupBy("experiment").agg(F.max(F.struct("started_at", "run_id")).alias("_c"))
    chal = s.join(latest, "experiment").filter(
        (F.col("started_at") == F.col("_c.started_at")) & (F.col("run_id") == F.col("_c.run_id"))
    )
    earlier = s.join(latest, "experiment").filter(
        (F.struct("started_at", "run_id") < F.col("_c")) & (F.col("promoted") == F.lit(True))
    )
    champ = earlier.groupBy("experiment").agg(_best().alias("_b")).select(
        "experiment",
        F.col("_b.run_id").alias("champion_run_id"),
        F.col("_b.roc_auc_mean").alias("champ_mean"),
        F.col("_b.roc_auc_var").alias("champ_var"),
        F.col("_b.n").alias("champ_n"),
    )
    both = chal.select(
        "experiment",
        F.col("run_id").alias("challenger_run_id"),
        F.col("roc_auc_mean").alias("chal_mean"),
        F.col("roc_auc_var").alias("chal_var"),
        F.col("n").alias("chal_n"),
    ).join(champ, "experiment", "left")
    t, _, p = t_test_columns("champ", "chal")
    higher = F.col("chal_mean") > F.col("champ_mean")
    tested = F.col("champion_run_id").isNotNull() & higher
    out = both.withColumns({"t": F.when(tested, t), "p_value": F.when(tested, p)})
    decision = (
        F.when(F.col("champion_run_id").isNull(), F.lit("promote"))
        .when(F.coalesce(F.col("p_value") < alpha, F.lit(False)), F.lit("promote"))
        .otherwise(F.lit("keep"))
    )
    return out.select(
        "experiment", "challenger_run_id", "champion_run_id",
        F.col("chal_mean").alias("challenger_mean"), F.col("champ_mean").alias("champion_mean"),
        "t", "p_value", decision.alias("decision"),
    )


_REPLAY_SCHEMA = T.StructType(
    [
        T.StructField("experiment", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("champion_run_id", T.StringType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("decision", T.StringType()),
    ]
)


def _pooled_p(a, b) -> float | None:
    """p-value of run summary ``a`` (champion) against ``b`` (challenger)."""
    n_a, n_b = int(a.n), int(b.n)
    if n_a < 2 or n_b < 2:
        return None
    df = n_a + n_b - 2
    s2 = ((n_a - 1) * a.roc_auc_var + (n_b - 1) * b.roc_auc_var) / df
    if not s2 > 0:
        return None
    t = (a.roc_auc_mean - b.roc_auc_mean) / (s2 * (1.0 / n_a + 1.0 / n_b)) ** 0.5
    return student_t_two_sided_p_py(t, df)


def _replay(alpha: float):
    """Fold over runs sorted by experiment and time; only the champion outlives a batch."""

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        champion = None
        for batch in batches:
            out = []
            for run in batch.itertuples(index=False):
                if champion is not None and champion.experiment != run.experiment:
                    champion = None
                p = None
                if champion is None:
                    decision = "promote"
                elif run.roc_auc_mean > champion.roc_auc_mean:
                    p = _pooled_p(champion, run)
                    decision = "promote" if p is not None and p < alpha else "keep"
                else:
                    decision = "keep"
                out.append((run.experiment, run.run_id, None if champion is None else champion.run_id, p, decision))
                if decision == "promote":
                    champion = run
            yield pd.DataFrame(out, columns=[f.name for f in _REPLAY_SCHEMA.fields])

    return replay


def replay_promotions(runs: DataFrame, run_metrics: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """The decision every run would have received, replaying the gate in time order.

    The champion after each run depends on every earlier decision, so each
    experiment is folded sequentially, with experiments spread across tasks.
    The fold streams over sorted run summaries (a few numbers per run, never
    the replicates), so memory does not grow with an experiment.
    """
    s = _runs_with_summary(runs, run_metric_summary(run_metrics)).select(
        "experiment", "run_id", "started_at", "n", "roc_auc_mean", "roc_auc_var"
    )
    in_time = [F.col("started_at").asc_nulls_last(), F.col("run_id").asc_nulls_last()]
    return (
        s.repartition("experiment").sortWithinPartitions("experiment", *in_time).mapInPandas(_replay(alpha), _REPLAY_SCHEMA)
    )


def experiment_leaderboard(runs: DataFrame, run_metrics: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` runs per experiment by mean bootstrap AUC with their tuned parameters."""
    s = _runs_with_summary(runs, run_metric_summary(run_metrics))
    order = [F.col("roc_auc_mean").desc(), F.col("started_at").asc(), F.col("run_id").asc()]
    top = top_k_per_group(s, ["experiment"], order, k)
    params = F.col("params")
    return top.select(
        "experiment", "rank", "run_id", "roc_auc_mean",
        F.when(params.isNotNull(), F.try_element_at(params, F.lit("optimal_regParam"))).alias("reg_param"),
        F.when(params.isNotNull(), F.try_element_at(params, F.lit("optimal_maxIter"))).alias("max_iter"),
        "promoted",
    )


def ttest(df: DataFrame, group: str, value: str, first, second, by: list[str] | None = None) -> DataFrame:
    """Pooled two-sided Student t-test of ``value`` between two groups.

    Moments per (``by``, group) come from one partial aggregate; the two
    groups are pivoted side by side and ``t``, ``df`` and ``p_value`` are
    column expressions.  ``t`` and ``p_value`` are null when the pooled
    variance is 0 or a group has fewer than two values.
    """
    by = list(by or [])
    v = F.col(value)
    moments = (
        df.filter(v.isNotNull() & ~F.isnan(v))
        .groupBy(*by)
        .pivot(group, [first, second])
        .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("var"))
    )
    renamed = moments.select(
        *by,
        *[
            F.col(f"{g}_{m}").alias(f"{side}_{m}")
            for g, side in ((first, "a"), (second, "b"))
            for m in ("n", "mean", "var")
        ],
    )
    t, dof, p = t_test_columns("a", "b")
    return renamed.select(
        *by,
        F.col("a_mean").alias("mean_first"),
        F.col("b_mean").alias("mean_second"),
        t.alias("t"),
        dof.alias("df"),
        p.alias("p_value"),
    )

"""Jobs over the experiment run history (``runs`` and ``run_metrics``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txfraud.operators import history
from txfraud.session import use_utc
from txfraud.sources.tables import read_table


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, root, "runs"), read_table(spark, root, "run_metrics")


# Per-run count, mean and variance of the bootstrap AUC replicates.
RUN_METRIC_SUMMARY_SQL = """
WITH d AS (
  SELECT experiment, run_id, step, value FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC, value DESC) AS rn
    FROM run_metrics WHERE name = 'roc_auc' AND (isfinite(value) OR isinf(value))) WHERE rn = 1)
SELECT max(experiment) AS experiment, run_id, count(*) AS n, avg(value) AS roc_auc_mean,
       var_samp(value) AS roc_auc_var
FROM d GROUP BY run_id
"""


def run_metric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number, mean and sample variance of each run's bootstrap AUC replicates."""
    _, metrics = _tables(spark, root)
    return history.run_metric_summary(metrics)


_SUMMARISED_RUNS = f"""
SELECT s.*, r.started_at, r.promoted, r.model_path, r.params
FROM ({RUN_METRIC_SUMMARY_SQL}) s JOIN runs r USING (run_id)
"""

# Champion per experiment: best promoted run by mean AUC.
BEST_RUNS_SQL = f"""
SELECT experiment, run_id, roc_auc_mean, started_at, model_path FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment
                               ORDER BY roc_auc_mean DESC, started_at, run_id) AS rn
  FROM ({_SUMMARISED_RUNS}) WHERE promoted) WHERE rn = 1
"""


def best_runs(spark: SparkSession, root: str) -> DataFrame:
    """Current champion per experiment."""
    runs, metrics = _tables(spark, root)
    return history.best_runs(runs, history.run_metric_summary(metrics))


# The champion's deduplicated replicate values.
CHAMPION_AUC_HISTORY_SQL = f"""
WITH d AS (
  SELECT experiment, run_id, step, value FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC, value DESC) AS rn
    FROM run_metrics WHERE name = 'roc_auc' AND (isfinite(value) OR isinf(value))) WHERE rn = 1)
SELECT d.experiment, d.run_id, d.step, d.value
FROM d JOIN ({BEST_RUNS_SQL}) b ON d.run_id = b.run_id AND d.experiment = b.experiment
"""


def champion_auc_history(spark: SparkSession, root: str) -> DataFrame:
    """The champion's bootstrap AUC values per experiment and step."""
    runs, metrics = _tables(spark, root)
    return history.champion_history(runs, metrics)


def _p_value_sql(t: str, df: str) -> str:
    """Two-sided Student t p-value with Gamma-function series coefficients."""
    theta = f"atan(abs({t}) / sqrt({df}))"
    c = f"pow(cos({theta}), 2)"
    half = f"({df} // 2)"
    even = (
        f"sin({theta}) * coalesce(list_sum(list_transform(range(0, {half}), lambda k: "
        f"pow({c}, k) * exp(lgamma(k + 0.5) - lgamma(0.5) - lgamma(k + 1)))), 0)"
    )
    odd = (
        f"2 / pi() * ({theta} + sin({theta}) * cos({theta}) * coalesce(list_sum(list_transform("
        f"range(0, {half}), lambda k: pow({c}, k) * exp(lgamma(k + 1) + lgamma(1.5) - lgamma(k + 1.5)))), 0))"
    )
    return f"greatest(least(1 - CASE WHEN {df} % 2 = 0 THEN {even} ELSE {odd} END, 1), 0)"


# Newest run of each experiment against the champion before it.
PROMOTION_DECISIONS_SQL = f"""
WITH s AS ({_SUMMARISED_RUNS}),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY experiment
                                                   ORDER BY started_at DESC, run_id DESC) AS rn FROM s)
      WHERE rn = 1),
b AS (SELECT * FROM (
        SELECT s.*, row_number() OVER (PARTITION BY s.experiment
                                       ORDER BY s.roc_auc_mean DESC, s.started_at, s.run_id) AS rn
        FROM s JOIN c ON s.experiment = c.experiment
        WHERE s.promoted AND (s.started_at < c.started_at
                              OR (s.started_at = c.started_at AND s.run_id < c.run_id)))
      WHERE rn = 1),
j AS (SELECT c.experiment, c.run_id AS challenger_run_id, b.run_id AS champion_run_id,
             c.roc_auc_mean AS challenger_mean, b.roc_auc_mean AS champion_mean,
             c.n AS nc, c.roc_auc_var AS vc, b.n AS nb, b.roc_auc_var AS vb
      FROM c LEFT JOIN b ON c.experiment = b.experiment),
t AS (SELECT *, nb + nc - 2 AS df,
             CASE WHEN nb >= 2 AND nc >= 2 THEN ((nb - 1) * vb + (nc - 1) * vc) / (nb + nc - 2) END AS s2
      FROM j),
u AS (SELECT *, CASE WHEN champion_run_id IS NOT NULL AND challenger_mean > champion_mean AND s2 > 0
                     THEN (champion_mean - challenger_mean) / sqrt(s2 * (1.0 / nb + 1.0 / nc)) END AS t
      FROM t)
SELECT experiment, challenger_run_id, champion_run_id, challenger_mean, champion_mean, t,
       CASE WHEN t IS NOT NULL THEN {_p_value_sql("t", "df")} END AS p_value,
       CASE WHEN champion_run_id IS NULL THEN 'promote'
            WHEN t IS NOT NULL AND {_p_value_sql("t", "df")} < 0.05 THEN 'promote'
            ELSE 'keep' END AS decision
FROM u
"""


def promotion_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Decision for each experiment's newest run against its champion."""
    runs, metrics = _tables(spark, root)
    return history.promotion_decisions(runs, metrics)


_REPLAY_T = (
    "CASE WHEN q.roc_auc_mean > q.c_mean AND q.n >= 2 AND q.c_n >= 2 "
    "AND ((q.c_n - 1) * q.c_var + (q.n - 1) * q.roc_auc_var) / (q.c_n + q.n - 2) > 0 "
    "THEN (q.c_mean - q.roc_auc_mean) / sqrt(((q.c_n - 1) * q.c_var + (q.n - 1) * q.roc_auc_var) "
    "/ (q.c_n + q.n - 2) * (1.0 / q.c_n + 1.0 / q.n)) END"
)

# Promotion gate replayed run by run per experiment, carrying the champion.
REPLAY_PROMOTIONS_SQL = f"""
WITH RECURSIVE s AS (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY started_at, run_id) AS rn
  FROM ({_SUMMARISED_RUNS})),
r AS (
  SELECT experiment, rn, run_id, CAST(NULL AS VARCHAR) AS champion_run_id, CAST(NULL AS DOUBLE) AS p_value,
         'promote' AS decision, run_id AS c_id, roc_auc_mean AS c_mean, roc_auc_var AS c_var, n AS c_n
  FROM s WHERE rn = 1
  UNION ALL
  SELECT experiment, rn, run_id, c_id AS champion_run_id, p AS p_value,
         CASE WHEN p < 0.05 THEN 'promote' ELSE 'keep' END AS decision,
         CASE WHEN p < 0.05 THEN run_id ELSE c_id END AS c_id,
         CASE WHEN p < 0.05 THEN roc_auc_mean ELSE c_mean END AS c_mean,
         CASE WHEN p < 0.05 THEN roc_auc_var ELSE c_var END AS c_var,
         CASE WHEN p < 0.05 THEN n ELSE c_n END AS c_n
  FROM (
    SELECT *, CASE WHEN t IS NOT NULL THEN {_p_value_sql("t", "(c_n + n - 2)")} END AS p
    FROM (
      SELECT q.experiment, q.rn, q.run_id, q.roc_auc_mean, q.roc_auc_var, q.n,
             q.c_id, q.c_mean, q.c_var, q.c_n, {_REPLAY_T} AS t
      FROM (SELECT s.experiment, s.rn, s.run_id, s.roc_auc_mean, s.roc_auc_var, s.n,
                   r.c_id, r.c_mean, r.c_var, r.c_n
            FROM r JOIN s ON s.experiment = r.experiment AND s.rn = r.rn + 1) q))
)
SELECT experiment, run_id, champion_run_id, p_value, decision FROM r
"""


def replay_promotions(spark: SparkSession, root: str) -> DataFrame:
    """The promotion decision of every run, replayed in time order."""
    runs, metrics = _tables(spark, root)
    return history.replay_promotions(runs, metrics)


# Top five runs of each experiment with their tuned parameters.
EXPERIMENT_LEADERBOARD_SQL = f"""
SELECT experiment, CAST(rank AS INTEGER) AS rank, run_id, roc_auc_mean,
       params['optimal_regParam'] AS reg_param, params['optimal_maxIter'] AS max_iter, promoted
FROM (SELECT *, row_number() OVER (PARTITION BY experiment
                                   ORDER BY roc_auc_mean DESC, started_at, run_id) AS rank
      FROM ({_SUMMARISED_RUNS}))
WHERE rank <= 5
"""


def experiment_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top five runs per experiment by mean bootstrap AUC."""
    runs, metrics = _tables(spark, root)
    return history.experiment_leaderboard(runs, metrics)

"""An append-only run history in Parquet: runs, their metrics and models.

``runs`` and ``run_metrics`` have the schemas of :mod:`txfraud.schema`.
A store is a folder holding both tables; readers combine one or more
stores (for example a read-only archive and the live store).
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from txfraud.schema import RUN_METRICS_SCHEMA, RUNS_SCHEMA


def new_run_id() -> str:
    return uuid.uuid4().hex


def record_run(spark: SparkSession, store: str, experiment: str, params: dict[str, str] | None,
               metrics: list[tuple[str, int, float]], promoted: bool | None = None,
               model_path: str | None = None, run_id: str | None = None,
               started_at: datetime | None = None) -> str:
    """Append one run and its metric values (name, step, value) to ``store``."""
    run_id = run_id or new_run_id()
    started = started_at or datetime.now(timezone.utc)
    runs = spark.createDataFrame(
        [(run_id, experiment, started, params, promoted, model_path)], RUNS_SCHEMA
    )
    logged = datetime.now(timezone.utc)
    values = spark.createDataFrame(
        [(experiment, run_id, name, int(step), float(value), logged) for name, step, value in metrics],
        RUN_METRICS_SCHEMA,
    )
    runs.coalesce(1).write.mode("append").parquet(f"{store}/runs")
    values.coalesce(1).write.mode("append").parquet(f"{store}/run_metrics")
    return run_id


def _read(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path``, None before its first record; other read errors are raised."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    return spark.read.schema(schema).parquet(path)


def read_history(spark: SparkSession, *stores: str) -> tuple[DataFrame, DataFrame]:
    """Union of the ``runs`` and ``run_metrics`` tables of ``stores``."""
    runs, metrics = [], []
    for store in stores:
        r = _read(spark, f"{store}/runs", RUNS_SCHEMA)
        m = _read(spark, f"{store}/run_metrics", RUN_METRICS_SCHEMA)
        if r is not None:
            runs.append(r.select(*RUNS_SCHEMA.fieldNames()))
        if m is not None:
            metrics.append(m.select(*RUN_METRICS_SCHEMA.fieldNames()))
    empty_r = spark.createDataFrame([], RUNS_SCHEMA)
    empty_m = spark.createDataFrame([], RUN_METRICS_SCHEMA)
    all_runs, all_metrics = empty_r, empty_m
    for r in runs:
        all_runs = all_runs.unionByName(r)
    for m in metrics:
        all_metrics = all_metrics.unionByName(m)
    return all_runs, all_metrics

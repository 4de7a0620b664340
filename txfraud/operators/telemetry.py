"""Operational telemetry: batch throughput and CPU use from counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["namespace", "pod", "container"]


def unique_batches(batch_log: DataFrame) -> DataFrame:
    """One row per batch id; a batch logged twice is an exact copy."""
    return batch_log.groupBy("batch_id").agg(
        F.min(F.struct("stage", "started_at", "rows", "seconds")).alias("_b")
    ).select("batch_id", "_b.*")


def rows_per_second(rows: Column, seconds: Column) -> Column:
    return F.when(seconds > 0, rows / seconds)


def throughput_by_batch(batch_log: DataFrame) -> DataFrame:
    """Records per second of each published chunk and scored batch."""
    b = unique_batches(batch_log)
    return b.select(
        "batch_id", "stage", "started_at", "rows",
        rows_per_second(F.col("rows"), F.col("seconds")).alias("rows_per_second"),
    )


def throughput_summary(batch_log: DataFrame) -> DataFrame:
    """Per stage: batches, rows, timed seconds, overall and extreme rates."""
    b = unique_batches(batch_log)
    timed = F.col("seconds") > 0
    rate = rows_per_second(F.col("rows"), F.col("seconds"))
    agg = b.groupBy("stage").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("rows").alias("total_rows"),
        F.sum(F.when(timed, F.col("seconds"))).alias("timed_seconds"),
        F.sum(F.when(timed, F.col("rows"))).alias("_timed_rows"),
        F.min(rate).alias("min_rows_per_second"),
        F.max(rate).alias("max_rows_per_second"),
    )
    return agg.select(
        "stage", "batches", "total_rows", "timed_seconds",
        F.when(F.col("timed_seconds") > 0, F.col("_timed_rows") / F.col("timed_seconds")).alias(
            "overall_rows_per_second"
        ),
        "min_rows_per_second", "max_rows_per_second",
    )


def backlog_by_hour(batch_log: DataFrame) -> DataFrame:
    """Rows published and scored per UTC hour, and how far scoring is behind at its end.

    The running total is over hours, of which there are few however many
    batches ran.  Batches of other stages do not count.
    """
    b = unique_batches(batch_log).filter(F.col("stage").isin("publish", "score"))
    hour = F.timestamp_seconds(F.floor(F.unix_micros("started_at") / 3_600_000_000) * 3600)
    rows = {f"{done}_rows": F.when(F.col("stage") == stage, F.col("rows")).otherwise(0)
            for stage, done in (("publish", "published"), ("score", "scored"))}
    hours = b.groupBy(hour.alias("hour")).agg(*[F.sum(v).alias(n) for n, v in rows.items()])
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hours.withColumn("backlog_rows", F.sum(F.col("published_rows") - F.col("scored_rows")).over(so_far))


def counter_deltas(counters: DataFrame) -> DataFrame:
    """Per-sample increase of cumulative counters, one row per sample after the first.

    Repeated scrapes count once and NaN samples are left out.  The delta is
    the value minus the previous sample of the same series, or the value
    itself after a reset (a drop).  The ordered window runs per series, whose
    length is bounded by the scrape interval over the covered time, not by
    the number of pods or containers.
    """
    # One shuffle by series serves both the copy removal (grouped by series
    # and time) and the ordered window (by series).
    clean = (
        counters.filter(~F.isnan("value"))
        .repartition(*SERIES)
        .groupBy(*SERIES, "ts")
        .agg(F.max("value").alias("value"))
    )
    prev = F.lag("value").over(Window.partitionBy(*SERIES).orderBy("ts"))
    return (
        clean.withColumn("_prev", prev)
        .filter(F.col("_prev").isNotNull())
        .withColumn(
            "delta",
            F.when(F.col("value") < F.col("_prev"), F.col("value")).otherwise(F.col("value") - F.col("_prev")),
        )
        .drop("_prev")
    )


def _floor_ts(ts: Column, seconds: int) -> Column:
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("bigint") * F.lit(step))


def cpu_usage(counters: DataFrame, by: list[str], window_seconds: int = 60, slide_seconds: int | None = None,
              scale: float = 100.0) -> DataFrame:
    """CPU percent of one core per group and window from cumulative CPU seconds.

    Each delta belongs to the window(s) holding its later sample; usage is
    the sum of the group's deltas over the window length times ``scale``.
    With ``slide_seconds`` the windows overlap, starting every slide.
    """
    slide = slide_seconds or window_seconds
    if window_seconds % slide:
        raise ValueError(f"window of {window_seconds} s must be a whole number of {slide} s slides")
    d = counter_deltas(counters)
    last = _floor_ts(F.col("ts"), slide)
    copies = window_seconds // slide
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(copies - 1)),
        lambda k: F.timestamp_micros(F.unix_micros(last) - k.cast("bigint") * F.lit(slide * 1_000_000)),
    )
    d = d.withColumn("window_start", F.explode(starts)) if copies > 1 else d.withColumn("window_start", last)
    return d.groupBy(*by, "window_start").agg(
        (F.sum("delta") / F.lit(float(window_seconds)) * F.lit(scale)).alias("usage")
    )


def peak_usage(usage: DataFrame, by: list[str], k: int = 10) -> DataFrame:
    """The ``k`` groups with the highest usage peak and when each first peaked."""
    peaks = usage.groupBy(*by).agg(
        F.max(F.struct(F.col("usage"), (-F.unix_micros("window_start")).alias("_t"))).alias("_p")
    ).select(*by, F.col("_p.usage").alias("peak_usage"), F.timestamp_micros(-F.col("_p._t")).alias("peak_window_start"))
    order = [F.col("peak_usage").desc(), *[F.col(c).asc() for c in by]]
    top = peaks.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *top.columns)

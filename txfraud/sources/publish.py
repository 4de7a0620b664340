"""Publishing transactions as wire records to a topic or text folder, in chunks.

Each row becomes one unquoted comma-separated line with the nine fields in
schema order: a null is an empty field, the time is ``yyyy-MM-dd HH:mm:ss``
in UTC, integers are plain decimals and the amount is Spark's shortest
decimal text of the 32-bit float (``NaN`` for NaN), which parses back to
the same float.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txfraud.schema import BATCH_LOG_SCHEMA, TRANSACTION_COLUMNS
from txfraud.sources.lines import WIRE_TIME_FORMAT

CHUNK_ROWS = 50000


def wire_value() -> Column:
    """The wire line of a transaction row."""
    fields = []
    for c in TRANSACTION_COLUMNS:
        if c == "tx_datetime":
            text = F.date_format(F.col(c), WIRE_TIME_FORMAT)
        else:
            text = F.col(c).cast("string")
        fields.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(",", *fields)


def to_wire_lines(df: DataFrame) -> DataFrame:
    """``transaction_id`` and its wire ``value``; one row per input row."""
    return df.select("transaction_id", wire_value().alias("value"))


def _send(chunk: DataFrame, target: str | None, fmt: str, options: dict[str, str] | None, chunk_id: int) -> None:
    if fmt == "text":
        from txfraud.streaming.ingest import path_exists

        folder = f"{target}/chunk={chunk_id}"
        if not path_exists(chunk.sparkSession, f"{folder}/_SUCCESS"):  # else sent before a restart
            chunk.select("value").write.mode("errorifexists").text(folder)
    elif fmt == "kafka":
        chunk.select("value").write.format("kafka").options(**(options or {})).save()
    else:
        raise ValueError(f"unknown publish format {fmt!r}; use 'text' or 'kafka'")


def publish_lines(spark: SparkSession, lines: DataFrame, target: str | None = None, fmt: str = "text",
                  options: dict[str, str] | None = None, chunk_rows: int = CHUNK_ROWS,
                  batch_log: str | None = None, staging: str | None = None, at_once: int | None = None) -> dict:
    """Publish one unkeyed record per line, chunk by chunk, logging each chunk.

    The lines are first written as staging files of at most ``chunk_rows``
    lines each (``maxRecordsPerFile``, no shuffle; the last chunk partial).
    A file stream then takes ``at_once`` staging files per micro-batch, by
    default as many as tasks can run, and sends them side by side, each as a chunk:
    ``fmt="text"`` writes it to ``<target>/chunk=<n>``, ``fmt="kafka"`` sends
    each line as a message ``value`` with the producer ``options``
    (``kafka.bootstrap.servers``, ``topic``, security settings).  Rows and
    seconds of every chunk go to ``batch_log``.  Every chunk is flushed
    before the call returns; a replayed text chunk finds its folder
    committed and is not written twice.
    """
    from txfraud.streaming.ingest import run_available

    if fmt not in ("text", "kafka"):
        raise ValueError(f"unknown publish format {fmt!r}; use 'text' or 'kafka'")
    if staging is None:
        if target is None:
            raise ValueError("give a staging folder when publishing to Kafka without a text target")
        staging = f"{target}/_staging"
    started = time.time()
    lines.select("value").write.mode("errorifexists").option("maxRecordsPerFile", chunk_rows).parquet(
        f"{staging}/lines"
    )
    log: list[tuple] = []

    at_once = at_once or spark.sparkContext.defaultParallelism

    def send(batch: DataFrame, batch_id: int) -> None:
        # Sorted names give a replayed batch the same chunk numbers.
        files = sorted(map(tuple, batch.groupBy("file").count().collect()))

        def send_chunk(place: int) -> tuple:
            t0, at, (file, rows) = time.time(), datetime.now(timezone.utc), files[place]
            chunk_id = batch_id * at_once + place
            _send(spark.read.schema("value string").parquet(file), target, fmt, options, chunk_id)
            return chunk_id, "publish", at, rows, time.time() - t0

        with ThreadPoolExecutor(max_workers=at_once) as pool:
            log.extend(pool.map(send_chunk, range(len(files))))

    stream = (
        spark.readStream.schema("value string")
        .option("maxFilesPerTrigger", at_once)
        .parquet(f"{staging}/lines")
        .select("value", F.col("_metadata.file_path").alias("file"))
    )
    run_available(stream, send, f"{staging}/checkpoint")
    if batch_log and log:
        spark.createDataFrame(log, BATCH_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(batch_log)
    return {"rows": sum(r[3] for r in log), "seconds": time.time() - started, "chunks": len(log)}

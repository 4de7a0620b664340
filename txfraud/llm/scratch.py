"""Intermediate results as tables in the shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from txfraud.session import work_path

TEXTS_A_BATCH = 1000
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # those that :func:`written` made


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder and read again.

    Later steps read the files instead of repeating the work, also when an
    executor is lost.  The folder lies under ``spark.checkpoint.dir``.  Spark
    drops the shuffle files of the write as soon as it has ended, so a job of
    several such steps needs disk for the largest of them only.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", name, fresh=True)
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def dropped(*tables: DataFrame) -> None:
    """Remove the folders of ``tables`` that :func:`written` returned and that no later step reads."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def small_batches(spark: SparkSession) -> None:
    """From now on, tables go to Python workers ``TEXTS_A_BATCH`` rows at a time.

    Texts are long: Spark's default of 10,000 rows would hold tens of megabytes
    several times over in every worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_A_BATCH))

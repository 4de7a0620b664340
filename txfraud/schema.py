"""Schemas of the transaction data model and the run history."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine transaction fields, in table and wire order.
TRANSACTION_COLUMNS = [
    "transaction_id",
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_time_seconds",
    "tx_time_days",
    "tx_fraud",
    "tx_fraud_scenario",
]

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("tx_datetime", T.TimestampType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("terminal_id", T.LongType()),
        T.StructField("tx_amount", T.FloatType()),
        T.StructField("tx_time_seconds", T.IntegerType()),
        T.StructField("tx_time_days", T.IntegerType()),
        T.StructField("tx_fraud", T.IntegerType()),
        T.StructField("tx_fraud_scenario", T.IntegerType()),
    ]
)

# Raw wire lines as they arrive from daily files or a topic.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("promoted", T.BooleanType()),
        T.StructField("model_path", T.StringType()),
    ]
)

RUN_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("experiment", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("step", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

# Metric names written to and read from the run history.
ROC_AUC = "roc_auc"
THROUGHPUT_METRIC = "transactions_per_second_processed_and_returned"

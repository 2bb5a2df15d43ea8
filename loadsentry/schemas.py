"""Fixed schemas of the load-event wire format and of the tables the jobs write."""

from pyspark.sql import types as T

# The twelve fields of one load message, in wire and table order.
LOAD_EVENT_FIELDS = [
    "batch_id", "run_id", "table_id", "table_name", "table_timestamp", "load_timestamp",
    "process_stage", "process_status", "error_message", "source_record_count",
    "batch_start_timestamp", "batch_end_timestamp",
]
_INT_FIELDS = {"run_id", "table_id", "source_record_count"}

LOAD_EVENT_SCHEMA = T.StructType([
    T.StructField(name, T.IntegerType() if name in _INT_FIELDS else T.StringType(), True)
    for name in LOAD_EVENT_FIELDS
])

LOAD_BATCHES_SCHEMA = T.StructType(
    LOAD_EVENT_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampType(), True)])

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Anomaly rows as the monitor writes them (micro_batch is the monitor's batch number).
ANOMALY_FIELDS = ["batch_id", "process_status", "source_record_count", "table_name",
                  "load_timestamp", "anomaly_type", "zscore", "iso_pred", "micro_batch"]
ANOMALY_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("process_status", T.StringType()),
    T.StructField("source_record_count", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("load_timestamp", T.StringType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("zscore", T.DoubleType()),
    T.StructField("iso_pred", T.IntegerType()),
    T.StructField("micro_batch", T.LongType()),
])

ANOMALY_LOG_SCHEMA = T.StructType(
    ANOMALY_SCHEMA.fields + [T.StructField("detected_at", T.TimestampType())])

# The anomaly table since monitors also write how bad an anomaly is.
RATED_ANOMALY_SCHEMA = T.StructType(ANOMALY_LOG_SCHEMA.fields + [T.StructField("severity", T.StringType())])

METRIC_SCHEMA = T.StructType([
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
])

VERDICT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("is_incident", T.BooleanType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("comment", T.StringType()),
])

ALERT_SCHEMA = T.StructType([
    T.StructField("micro_batch", T.LongType()),
    T.StructField("alert_time", T.TimestampType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("total_anomalies", T.LongType()),
])

# Alerts of the hourly report also say how many were suppressed before them.
REPORT_SCHEMA = T.StructType(ALERT_SCHEMA.fields + [T.StructField("suppressed", T.LongType())])

# Rows beyond the threshold of the rolling z-score.
ZSCORE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("source_record_count", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("zscore", T.DoubleType()),
])

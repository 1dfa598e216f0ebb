"""Fixed schemas of the telemetry records.  Nothing is inferred."""

from pyspark.sql import types as T

READING_FIELDS = ["meter_id", "timestamp", "voltage", "current", "temperature", "status"]

READING = T.StructType([
    T.StructField("meter_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("voltage", T.DoubleType()),
    T.StructField("current", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

# A stored reading carries its arrival sequence number for ordering.
SEQ_READING = T.StructType([T.StructField("seq", T.LongType())] + READING.fields)

ANOMALY = T.StructType([
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("original_event", READING),
    T.StructField("threshold_used", T.DoubleType()),
    T.StructField("deviation", T.DoubleType()),
])

SEQ_ANOMALY = T.StructType([T.StructField("seq", T.LongType())] + ANOMALY.fields)

MESSAGE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

METRIC_SAMPLE = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

METER_STATE = T.StructType([
    T.StructField("meter_id", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("sum", T.DoubleType()),
    T.StructField("sum_sq", T.DoubleType()),
])

POINT = T.StructType([
    T.StructField("measurement", T.StringType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("voltage", T.DoubleType()),
    T.StructField("time", T.TimestampType()),
])

DEAD_LETTER = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("reason", T.StringType()),
])

"""Readings and anomalies as Avro files under the agreed schemas.

The writer schema is record SensorReading with meter_id (string), timestamp
(long, timestamp-millis), voltage, current, temperature (double) and status
(union of null and string), in that order.  An anomaly's, record AnomalyEvent,
nests one and has its severity as an enum.  Spark's built-in Avro file format
is used; where the short name ``avro`` is not registered, its class name is.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.schemas import ANOMALY, READING, READING_FIELDS

NAMESPACE = "voltscope.events"
SEVERITIES = ("INFO", "WARNING", "ERROR", "CRITICAL")
_READING = {
    "type": "record",
    "name": "SensorReading",
    "namespace": NAMESPACE,
    "fields": [
        {"name": "meter_id", "type": "string"},
        {"name": "timestamp", "type": {"type": "long", "logicalType": "timestamp-millis"}},
        {"name": "voltage", "type": "double"},
        {"name": "current", "type": "double"},
        {"name": "temperature", "type": "double"},
        {"name": "status", "type": ["null", "string"], "default": None},
    ],
}
READING_AVRO_SCHEMA = json.dumps(_READING)
ANOMALY_AVRO_SCHEMA = json.dumps({
    "type": "record",
    "name": "AnomalyEvent",
    "namespace": NAMESPACE,
    "fields": [
        {"name": "anomaly_type", "type": "string"},
        {"name": "severity", "type": {"type": "enum", "name": "SeverityLevel", "symbols": SEVERITIES}},
        {"name": "original_event", "type": _READING},
        {"name": "threshold_used", "type": ["null", "double"], "default": None},
        {"name": "deviation", "type": ["null", "double"], "default": None},
    ],
})
_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def _with_format(spark: SparkSession, use):
    last = None
    for fmt in _FORMATS:
        try:
            return use(fmt)
        except Exception as exc:  # the short name is missing when the Avro module is not registered
            if "avro" not in str(exc).lower() and "data source" not in str(exc).lower():
                raise
            last = exc
    raise last


def write_readings(readings: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write readings (seq dropped) as Avro with the agreed writer schema."""
    rows = readings.select(
        F.col("meter_id"), F.date_trunc("millisecond", F.col("timestamp")).alias("timestamp"),
        "voltage", "current", "temperature", "status",
    )
    _with_format(readings.sparkSession, lambda fmt: rows.write.format(fmt).mode(mode)
                 .option("avroSchema", READING_AVRO_SCHEMA).save(path))


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Typed readings from Avro files written under the agreed reading schema."""
    df = _with_format(spark, lambda fmt: spark.read.format(fmt).option("avroSchema", READING_AVRO_SCHEMA).load(path))
    return df.select(*[F.col(f).cast(READING[f].dataType).alias(f) for f in READING_FIELDS])


def fits_contract() -> Column:
    """Whether an anomaly record can be written: a known severity, and nothing missing but the status."""
    event = F.col("original_event")
    needed = [F.col("anomaly_type"), *[event[c] for c in READING_FIELDS if c != "status"]]
    return reduce(lambda so_far, c: so_far & c.isNotNull(), needed, F.coalesce(F.col("severity").isin(*SEVERITIES), F.lit(False)))


def write_anomalies(anomalies: DataFrame, path: str, quarantine: str, mode: str = "overwrite") -> None:
    """Write the anomalies that fit the agreed schema as Avro, and the others unchanged as Parquet to ``quarantine``."""
    event = F.col("original_event")
    to_the_millisecond = F.date_trunc("millisecond", event["timestamp"])
    reading = F.struct(*[(to_the_millisecond if c == "timestamp" else event[c]).alias(c) for c in READING_FIELDS])
    rows = anomalies.where(fits_contract()).select("anomaly_type", "severity", reading.alias("original_event"), "threshold_used", "deviation")
    _with_format(anomalies.sparkSession, lambda fmt: rows.write.format(fmt).mode(mode).option("avroSchema", ANOMALY_AVRO_SCHEMA).save(path))
    anomalies.where(~fits_contract()).write.mode(mode).parquet(quarantine)


def read_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """Typed anomaly records from Avro files written under the agreed schema."""
    df = _with_format(spark, lambda fmt: spark.read.format(fmt).option("avroSchema", ANOMALY_AVRO_SCHEMA).load(path))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ANOMALY.fields])

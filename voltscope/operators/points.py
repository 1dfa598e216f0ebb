"""Anomaly records as time-series points keyed by tags and time.

A point has measurement ``anomalies``, tags meter_id and severity, fields
anomaly_type and voltage, and the reading time truncated to the millisecond.
Points with equal tags and time overwrite each other; the one from the
highest seq remains.  ``max_by`` combines map-side, so a busy meter is
reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASUREMENT = "anomalies"
POINT_COLUMNS = ["measurement", "meter_id", "severity", "anomaly_type", "voltage", "time"]


def points_with_seq(anomalies: DataFrame) -> DataFrame:
    ev = F.col("original_event")
    return anomalies.select(
        F.lit(MEASUREMENT).alias("measurement"),
        ev.getField("meter_id").alias("meter_id"),
        F.col("severity"),
        F.col("anomaly_type"),
        ev.getField("voltage").alias("voltage"),
        F.date_trunc("millisecond", ev.getField("timestamp")).alias("time"),
        F.col("seq"),
    )


def anomaly_points(anomalies: DataFrame) -> DataFrame:
    pts = points_with_seq(anomalies)
    best = pts.groupBy("meter_id", "severity", "time").agg(
        F.max_by(F.struct("measurement", "anomaly_type", "voltage"), F.col("seq")).alias("_p"))
    return best.select(F.col("_p.measurement"), "meter_id", "severity", F.col("_p.anomaly_type"),
                       F.col("_p.voltage"), "time")

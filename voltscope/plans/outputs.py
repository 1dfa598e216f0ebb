"""Batch jobs that write: archives, topic publication, Avro export, points and delivery.

Each writes under a fresh folder of the shared work area
(``spark.checkpoint.dir``) and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.config import work_dir
from voltscope.functions.payload_json import SECONDS, anomaly_payload
from voltscope.operators import baselines, points, rules
from voltscope.sinks import archive, delivery, topic
from voltscope.sources import avro
from voltscope.sources.tables import read_table
from voltscope.streaming.jobs import ANOMALY_TOPIC


def anomaly_archive_demo(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded archiving: stored anomaly records as JSON lines in hourly folders."""
    out = work_dir(spark, "anomaly_archive_demo")
    archive.write_json_hourly(archive.json_lines(read_table(spark, folder, "anomaly_events")), out)
    return archive.read_json_archive(spark, out)


def archive_readings_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Readings as Parquet under year=/month=/day= of their reading time."""
    out = work_dir(spark, "archive_readings_daily")
    archive.write_daily_parquet(read_table(spark, folder, "meter_readings"), out)
    return archive.read_daily_parquet(spark, out)


def archive_enriched_readings_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with the running mean and stddev they were scored against, in daily folders.

    Statistics are computed over the whole history first; a day is selected
    only when reading the archive back.
    """
    out = work_dir(spark, "archive_enriched_readings_daily")
    enriched = baselines.cumulative_stats(read_table(spark, folder, "meter_readings")).drop("n")
    archive.write_daily_parquet(enriched, out)
    return archive.read_daily_parquet(spark, out)


def batch_anomaly_detection(spark: SparkSession, folder: str, start=None, stop=None) -> DataFrame:
    """Backfill: score the stored readings, write the anomaly table and its JSON lines.

    The optional time range [start, stop) selects readings after the
    statistics are computed, so the baselines always see the whole history.
    """
    out = work_dir(spark, "batch_anomaly_detection")
    stats = baselines.cumulative_stats(read_table(spark, folder, "meter_readings"))
    if start is not None:
        stats = stats.filter(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if stop is not None:
        stats = stats.filter(F.col("timestamp") < F.lit(stop).cast("timestamp"))
    anomalies = rules.as_anomaly_events(rules.classify(stats))
    anomalies.write.mode("overwrite").parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    table.select(anomaly_payload(time_format=SECONDS).alias("value")).write.mode("overwrite").text(f"{out}/json")
    return table


def publish_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every stored anomaly record as JSON to the anomaly topic, no record key; read it back."""
    out = work_dir(spark, "publish_anomalies")
    events = read_table(spark, folder, "anomaly_events")
    topic.publish(events.select(anomaly_payload(time_format=SECONDS).alias("value")), ANOMALY_TOPIC, out)
    return topic.read_topic(spark, out, ANOMALY_TOPIC)


def avro_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the readings as Avro under the agreed reading schema; read the files back."""
    out = work_dir(spark, "avro_export")
    avro.write_readings(read_table(spark, folder, "meter_readings"), out)
    return avro.read_readings(spark, out)


def anomaly_avro_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Hand anomaly records over as Avro files, those that do not fit the schema set aside; read the files back."""
    out = work_dir(spark, "anomaly_avro_exchange")
    avro.write_anomalies(read_table(spark, folder, "anomaly_events"), f"{out}/avro", f"{out}/quarantine")
    return avro.read_anomalies(spark, f"{out}/avro")


def anomaly_points(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly records as points; the highest seq wins per (meter_id, severity, time)."""
    return points.anomaly_points(read_table(spark, folder, "anomaly_events"))


def retrying_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the anomaly payloads to the topic with retries; report delivered and dead-lettered rows."""
    out = work_dir(spark, "retrying_delivery")
    events = read_table(spark, folder, "anomaly_events")
    payloads = events.select("seq", anomaly_payload(time_format=SECONDS).alias("value"))
    report = delivery.deliver(
        payloads, lambda rows: topic.publish(rows, ANOMALY_TOPIC, out), f"{out}/dead_letters")
    delivered = topic.read_topic(spark, out, ANOMALY_TOPIC) if report["delivered"] else None
    if delivered is not None:
        return delivered.select("value", F.lit("delivered").alias("outcome"), F.lit(report["attempts"]).alias("attempts"))
    dead = spark.read.parquet(f"{out}/dead_letters")
    return dead.select("value", F.lit("dead_letter").alias("outcome"), "attempts")

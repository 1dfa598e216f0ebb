"""Batch jobs over the raw topic payloads and the stored anomaly records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.config import work_dir
from voltscope.functions.payload_json import MILLIS, SECONDS, anomaly_payload
from voltscope.operators import baselines, rules
from voltscope.schemas import DEAD_LETTER, SEQ_READING
from voltscope.sinks.landing import land_once
from voltscope.sources import payloads
from voltscope.sources.tables import read_table


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from topic payloads with the lenient coercions."""
    return payloads.lenient_readings(read_table(spark, folder, "reading_messages"))


def parse_readings_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from the payloads that pass schema validation."""
    return payloads.strict_readings(read_table(spark, folder, "reading_messages"))


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Every payload that fails validation, with code, failing field and reason."""
    return payloads.dead_letters(read_table(spark, folder, "reading_messages"))


def dead_letter_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Repair rejected payloads where their meaning is certain and land them as readings.

    The queue itself stays as it is; the result says of each letter whether it
    was recovered.  Landing again adds nothing.
    """
    base = work_dir(spark, "dead_letter_replay")
    dead_letters(spark, folder).write.parquet(f"{base}/queue")
    payloads.repaired(spark.read.schema(DEAD_LETTER).parquet(f"{base}/queue")).write.parquet(f"{base}/judged")
    judged = spark.read.parquet(f"{base}/judged")
    land_once(judged.where("recovered").drop("recovered"), f"{base}/readings")
    return judged


def anomaly_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """camelCase JSON payload of every stored anomaly record, keyed by seq."""
    events = read_table(spark, folder, "anomaly_events")
    return events.select("seq", anomaly_payload(time_format=SECONDS).alias("value"))


def anomaly_payloads_epoch_ms(spark: SparkSession, folder: str) -> DataFrame:
    """The documented payload variant with the reading time in epoch milliseconds."""
    events = read_table(spark, folder, "anomaly_events")
    return events.select("seq", anomaly_payload(time_format=MILLIS).alias("value"))


def scored_in_arrival_order(readings: DataFrame, k: float = rules.DEFAULT_K) -> DataFrame:
    """Readings scored with the cumulative baseline taken in arrival (seq) order.

    This is what the streaming job computes when every reading is scored on
    arrival; it is the batch form used for summaries and backfills of it.
    """
    stats = baselines.cumulative_stats(readings, order=("seq",))
    return rules.classify(stats, k)


def detection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Messages processed, readings parsed, unreadable payloads, anomalies found and error rate.

    Payloads are parsed once: the readings are stored in the shared work area
    and read from there by the counts and the detector.
    """
    messages = read_table(spark, folder, "reading_messages")
    landed = f"{work_dir(spark, 'detection_summary')}/readings"
    payloads.lenient_readings(messages, keep=("seq",)).select(*SEQ_READING.fieldNames()).write.parquet(landed)
    parsed = spark.read.schema(SEQ_READING).parquet(landed)
    anomalies = scored_in_arrival_order(parsed).select(F.lit(0).alias("_m"), F.lit(0).alias("_p"), F.lit(1).alias("_a"))
    counted = messages.select(F.lit(1).alias("_m"), F.lit(0).alias("_p"), F.lit(0).alias("_a")).unionByName(
        parsed.select(F.lit(0).alias("_m"), F.lit(1).alias("_p"), F.lit(0).alias("_a"))
    ).unionByName(anomalies)
    totals = counted.agg(
        F.sum("_m").cast("long").alias("events_processed"),
        F.sum("_p").cast("long").alias("readings_parsed"),
        F.sum("_a").cast("long").alias("anomalies_detected"),
    )
    return summary_columns(totals)


def summary_columns(totals: DataFrame) -> DataFrame:
    m = F.coalesce(F.col("events_processed"), F.lit(0)).cast("long")
    p = F.coalesce(F.col("readings_parsed"), F.lit(0)).cast("long")
    a = F.coalesce(F.col("anomalies_detected"), F.lit(0)).cast("long")
    return totals.select(
        m.alias("events_processed"), p.alias("readings_parsed"), (m - p).alias("unreadable"),
        a.alias("anomalies_detected"), F.try_divide((m - p).cast("double"), m.cast("double")).alias("error_rate"),
    )


def ingest_latency_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and p99 delay from reading time to broker arrival, per partition and day.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregation is combined map-side like any other and a busy partition
    does not funnel its values into one task.  Rank error is 1/accuracy.
    """
    messages = read_table(spark, folder, "reading_messages")
    parsed = payloads.reading_times(messages, keep=("kafka_partition", "broker_time"))
    latency = ((F.unix_micros("broker_time") - F.unix_micros("timestamp")) / F.lit(1000.0)).alias("latency_ms")
    q = F.percentile_approx("latency_ms", [0.5, 0.99], accuracy)
    return (
        parsed.select("kafka_partition", F.to_date("broker_time").alias("day"), latency)
        .groupBy("kafka_partition", "day")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("kafka_partition", "day", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
    )

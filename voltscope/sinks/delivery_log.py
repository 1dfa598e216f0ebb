"""Deliver each micro-batch to several sinks that retry, fail and resume on their own.

The rows of a batch are stored before any sink sees them.  Every sink has a log
with one entry per batch it is done with, so a batch that runs again after a
crash goes only to the sinks that still lack it.  Sinks write under the batch id
and replace what an interrupted attempt left there; together this gives each
sink every row once.

Sinks are served side by side: one that waits for its next attempt does not hold
up the others.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.functions.payload_json import SECONDS, anomaly_payload
from voltscope.sinks import topic, upsert
from voltscope.sinks.delivery import RETRIES, backoff_delays

Sink = Callable[[DataFrame, int], None]
DELIVERED, REFUSED = "delivered", "refused"
LOG_SCHEMA = "outcome string, attempts int, error string"
POINT_KEYS = ["meter_id", "severity", "timestamp"]
ANOMALY_TOPIC = "anomalies"


def log_of(spark: SparkSession, log: str, sink: str) -> DataFrame | None:
    """The log of one sink: batch, outcome, attempts and the last error."""
    done = upsert.versions(spark, f"{log}/{sink}")
    if not done:
        return None
    entries = [spark.read.schema(LOG_SCHEMA).parquet(upsert.version_path(f"{log}/{sink}", v)).select(F.lit(v).alias("batch"), "*") for v in done]
    every = entries[0]
    for entry in entries[1:]:
        every = every.union(entry)
    return every


def deliver_to_each(rows: DataFrame, batch_id: int, sinks: Mapping[str, Sink], log: str, dead_letters: str,
                    sleep: Callable[[float], None] = time.sleep) -> dict[str, str]:
    """Give ``rows`` to every sink whose log lacks the batch; returns the outcome of each that was served.

    A failed write is tried again three times, after 100 ms and twice as long
    each time.  What a sink refuses even then is kept under ``dead_letters``
    with the sink's name and the error.
    """
    spark = rows.sparkSession

    def attempt(write: Sink) -> tuple[int, str | None]:
        error = None
        for number, delay in enumerate([*backoff_delays(), None], 1):
            try:
                write(rows, batch_id)
                return number, None
            except Exception as failure:  # whatever a sink raises counts as a refusal
                error = f"{type(failure).__name__}: {failure}"
                if delay is not None:
                    sleep(delay)
        return RETRIES + 1, error

    def serve(name: str) -> str:
        attempts, error = attempt(sinks[name])
        if error is not None:
            refused = rows.select("*", F.lit(name).alias("sink"), F.lit(error).alias("error"))
            refused.write.mode("overwrite").parquet(f"{dead_letters}/{name}/batch={batch_id}")
        outcome = DELIVERED if error is None else REFUSED
        entry = spark.createDataFrame([(outcome, attempts, error)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("overwrite").parquet(upsert.version_path(f"{log}/{name}", batch_id))
        return outcome

    waiting = [name for name in sinks if batch_id not in upsert.versions(spark, f"{log}/{name}")]
    if not waiting:
        return {}
    with ThreadPoolExecutor(len(waiting)) as pool:
        served = [(name, pool.submit(inheritable_thread_target(spark)(serve), name)) for name in waiting]
        return {name: outcome.result() for name, outcome in served}


def topic_sink(folder: str | None = None, bootstrap_servers: str | None = None) -> Sink:
    """Publishes anomalies as camelCase JSON without a record key; a topic folder also keeps their seq."""

    def write(rows: DataFrame, batch_id: int) -> None:
        reading = F.struct("meter_id", "timestamp", "voltage", "current", "temperature", "status")
        events = rows.withColumn("original_event", reading).select("seq", anomaly_payload(time_format=SECONDS).alias("value"))
        topic.publish(events, ANOMALY_TOPIC, folder, bootstrap_servers, batch_id=batch_id, header=None if bootstrap_servers else "seq")

    return write


def point_sink(root: str) -> Sink:
    """Merges anomalies into a table of points by meter, severity and time; the highest seq stays."""

    def write(rows: DataFrame, batch_id: int) -> None:
        points = rows.select(*POINT_KEYS, "anomaly_type", "voltage", "seq")
        upsert.upsert(rows.sparkSession, root, points, POINT_KEYS, batch_id, order="seq")

    return write


PUBLISHED = ("anomalyType string, severity string, originalEvent struct<meterId: string, timestamp: decimal(25,9), voltage: double>")


def delivered(spark: SparkSession, topic_folder: str, points: str) -> DataFrame:
    """What both sinks hold, read back from their own formats: sink, seq and the anomaly's main fields."""
    schema = "meter_id string, severity string, timestamp timestamp, anomaly_type string, voltage double, seq long"
    columns = ["seq", "meter_id", "timestamp", "voltage", "anomaly_type", "severity"]
    event = F.from_json("value", PUBLISHED)
    published = topic.read_topic(spark, topic_folder, ANOMALY_TOPIC, with_header=True).select(F.col("header_seq").alias("seq"), event.alias("e")).select(
        F.lit("topic").alias("sink"), "seq", F.col("e.originalEvent.meterId").alias("meter_id"),
        F.timestamp_micros((F.col("e.originalEvent.timestamp") * 1_000_000).cast("long")).alias("timestamp"),
        F.col("e.originalEvent.voltage").alias("voltage"), F.col("e.anomalyType").alias("anomaly_type"), "e.severity")
    stored = upsert.read_merged(spark, points, schema, POINT_KEYS, order="seq")
    stored = spark.createDataFrame([], schema) if stored is None else stored
    return published.unionByName(stored.select(F.lit("points").alias("sink"), *columns))

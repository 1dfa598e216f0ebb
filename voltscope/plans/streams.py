"""Streaming jobs run over the stored tables read as streams.

A stored table is read with the file stream source (the same code reads a
topic in production); the job runs until the data available now is
processed, and the result is its output read back.  Outputs and checkpoints
go to a fresh folder of the shared work area (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltscope.config import work_dir
from voltscope.operators import incidents, silences
from voltscope.plans.ingest import summary_columns
from voltscope.schemas import SEQ_READING
from voltscope.sinks import archive, delivery_log, topic, upsert
from voltscope.sources import replay
from voltscope.sources.tables import read_stream_table, read_table, table_path
from voltscope.streaming import jobs, stage_metrics

ANOMALY_COLUMNS = ["seq", "meter_id", "timestamp", "voltage", "status", "anomaly_type", "severity", "threshold_used", "deviation"]
DETECTED_COLUMNS = ["seq", "meter_id", "anomaly_type", "severity", "threshold_used", "deviation"]


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a stream source (a one-file pattern, since file streams need a folder or glob)."""
    path = table_path(folder, name)
    return read_stream_table(spark, path[:-1] + "[" + path[-1] + "]", name, max_files_per_trigger)


def _detect(spark: SparkSession, folder: str, baseline: str, job: str) -> DataFrame:
    base = work_dir(spark, job)
    jobs.stream_detect(table_stream(spark, folder, "meter_readings"), f"{base}/out", f"{base}/checkpoint", baseline)
    return spark.read.parquet(f"{base}/out").select(*DETECTED_COLUMNS)


def stream_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative per-meter state, scoring each reading on arrival."""
    return _detect(spark, folder, "cumulative", "stream_detect")


def stream_detect_last_n(spark: SparkSession, folder: str) -> DataFrame:
    return _detect(spark, folder, "last_n", "stream_detect_last_n")


def stream_detect_trailing_time(spark: SparkSession, folder: str) -> DataFrame:
    return _detect(spark, folder, "trailing", "stream_detect_trailing_time")


# How many files, and so tasks, a replayed slice is spread over.
SLICE_FILES = 16


def stream_resume(spark: SparkSession, folder: str, slices: int = 4) -> DataFrame:
    """Stop the detector after each micro-batch and restart it from its checkpoint; all output together.

    The readings arrive as ``slices`` slices in seq order.
    """
    base = work_dir(spark, "stream_resume")
    readings = read_table(spark, folder, "meter_readings")
    bounds = replay.seq_bounds(readings, slices)
    for number in range(len(bounds)):
        replay.write_slices(readings, f"{base}/source", bounds, number, number + 1, files=SLICE_FILES)
        jobs.stream_detect(read_stream_table(spark, f"{base}/source", "meter_readings"), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select(*DETECTED_COLUMNS)


def stream_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """The main streaming job over the topic payloads: detect, store, publish JSON."""
    base = work_dir(spark, "stream_anomaly_detection")
    jobs.anomaly_detection(table_stream(spark, folder, "reading_messages"), f"{base}/anomalies",
                           f"{base}/checkpoint", topic_folder=f"{base}/topics", console=True)
    return spark.read.parquet(f"{base}/anomalies").select(*ANOMALY_COLUMNS)


def stream_stage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Throughput, latency and errors of each stage of the main job, counted while it runs."""
    base = work_dir(spark, "stream_stage_metrics")
    jobs.anomaly_detection(table_stream(spark, folder, "reading_messages"), f"{base}/anomalies", f"{base}/checkpoint",
                           topic_folder=f"{base}/topics", metrics_root=f"{base}/metrics")
    return stage_metrics.stage_report(spark, f"{base}/metrics")


def stream_detection_rebuild(spark: SparkSession, folder: str, archived_share: float = 0.6, deleted_share: float = 0.4) -> DataFrame:
    """Lose the detector's checkpoint, start anew from the archive, and return what both runs published.

    The first run handles and archives the messages up to ``archived_share`` of
    the seq range; the topic has dropped those up to ``deleted_share`` by the time
    the second run starts.
    """
    base = work_dir(spark, "stream_detection_rebuild")
    messages = read_table(spark, folder, "reading_messages")
    least, most = messages.agg(F.min("seq"), F.max("seq")).first()
    archived, deleted = (int((least or 0) + share * ((most or 0) - (least or 0))) for share in (archived_share, deleted_share))
    messages.where(F.col("seq") <= archived).write.parquet(f"{base}/first")
    messages.where(F.col("seq") > deleted).write.parquet(f"{base}/topic")
    first, remaining = (read_stream_table(spark, f"{base}/{part}", "reading_messages") for part in ("first", "topic"))
    jobs.anomaly_detection(first, f"{base}/before", f"{base}/lost", topic_folder=f"{base}/topics")
    jobs.readings_archive_daily(first, f"{base}/archive", f"{base}/archive_checkpoint")

    upto = jobs.rebuild_state(archive.read_daily_parquet(spark, f"{base}/archive"), f"{base}/checkpoint")
    jobs.anomaly_detection(remaining.where(F.col("seq") > upto), f"{base}/after", f"{base}/checkpoint", topic_folder=f"{base}/new_topics")
    return spark.read.parquet(f"{base}/before").unionByName(spark.read.parquet(f"{base}/after")).select(*ANOMALY_COLUMNS)


def stream_anomaly_dual_write(spark: SparkSession, folder: str) -> DataFrame:
    """The main job with two sinks, the anomaly topic and the point store; what both hold at the end."""
    base = work_dir(spark, "stream_anomaly_dual_write")
    sinks = {"topic": delivery_log.topic_sink(f"{base}/topics"), "points": delivery_log.point_sink(f"{base}/points")}
    jobs.live_detection(table_stream(spark, folder, "reading_messages"), f"{base}/anomalies", f"{base}/checkpoint", sinks, f"{base}/dead_letters")
    return delivery_log.delivered(spark, f"{base}/topics", f"{base}/points")


def stream_anomaly_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents folded from the stored anomaly records as they stream in."""
    base = work_dir(spark, "stream_anomaly_incidents")
    jobs.anomaly_incidents(table_stream(spark, folder, "anomaly_events"), f"{base}/incidents", f"{base}/checkpoint")
    return incidents.incidents(incidents.fold(upsert.read_parts(spark, f"{base}/incidents", incidents.PARTS)))


def stream_silent_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Meters that stopped reporting for over a day, found as the stored readings stream in."""
    base = work_dir(spark, "stream_silent_meters")
    jobs.silent_meters(table_stream(spark, folder, "meter_readings"), f"{base}/presences", f"{base}/checkpoint")
    return silences.silences(upsert.read_parts(spark, f"{base}/presences", silences.PRESENCES))


def ingest_with_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Strict ingestion: accepted readings and dead letters, every message in exactly one."""
    base = work_dir(spark, "ingest_with_dead_letters")
    jobs.ingest_with_dead_letters(table_stream(spark, folder, "reading_messages"), f"{base}/readings",
                                  f"{base}/dead_letters", f"{base}/checkpoint")
    accepted = spark.read.schema(SEQ_READING).parquet(f"{base}/readings").select(
        "seq", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("code"),
        F.lit(None).cast("string").alias("field"))
    rejected = spark.read.schema("seq long, value string, code string, field string, reason string").parquet(
        f"{base}/dead_letters").select("seq", F.lit(False).alias("accepted"), "code", "field")
    return accepted.unionByName(rejected)


def readings_archive_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming archive of parsed readings in daily Parquet folders."""
    base = work_dir(spark, "readings_archive_daily")
    jobs.readings_archive_daily(table_stream(spark, folder, "reading_messages"), f"{base}/archive", f"{base}/checkpoint")
    return archive.read_daily_parquet(spark, f"{base}/archive")


def stream_enriched_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming archive of readings with the running mean and deviation they were scored against."""
    base = work_dir(spark, "stream_enriched_archive")
    jobs.enriched_archive(table_stream(spark, folder, "reading_messages"), f"{base}/archive", f"{base}/checkpoint")
    return archive.read_daily_parquet(spark, f"{base}/archive").drop("batch")


def archive_anomalies_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming archive of anomaly records as JSON lines in hourly folders."""
    base = work_dir(spark, "archive_anomalies_hourly")
    jobs.archive_anomalies_hourly(table_stream(spark, folder, "anomaly_events"), f"{base}/archive", f"{base}/checkpoint")
    return archive.read_json_archive(spark, f"{base}/archive")


def stream_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """One detected anomaly stream written to the topic and to the hourly archive."""
    base = work_dir(spark, "stream_fan_out")
    jobs.fan_out(table_stream(spark, folder, "meter_readings"), f"{base}/topics", f"{base}/archive", f"{base}/checkpoint",
                 console=True)
    published = topic.read_topic(spark, f"{base}/topics", jobs.ANOMALY_TOPIC, with_header=True)
    filed = spark.read.schema("value string, hour string, batch long").text(f"{base}/archive")
    return fan_out_rows(published, filed)


def fan_out_rows(published: DataFrame, filed: DataFrame) -> DataFrame:
    """(sink, seq, hour) of both outputs.

    Archive lines carry no seq, so each line is matched to a published record
    of the same micro-batch and payload; equal payloads are paired off by
    position, which keeps both sides exact as multisets.
    """
    pub = published.select("value", F.col("header_seq").alias("seq"), F.col("batch"))
    pub = pub.withColumn("_i", F.row_number().over(Window.partitionBy("batch", "value").orderBy("seq")))
    arc = filed.withColumn("_i", F.row_number().over(Window.partitionBy("batch", "value").orderBy("hour")))
    matched = arc.join(pub.select("batch", "value", "_i", "seq"), on=["batch", "value", "_i"], how="left")
    return pub.select(F.lit("topic").alias("sink"), "seq", F.lit(None).cast("string").alias("hour")).unionByName(
        matched.select(F.lit("archive").alias("sink"), "seq", "hour"))


def stream_anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per severity and minute kept up to date as anomaly records stream in."""
    base = work_dir(spark, "stream_anomaly_counts")
    jobs.anomaly_counts(table_stream(spark, folder, "anomaly_events"), f"{base}/counts", f"{base}/checkpoint")
    return upsert.read_merged(spark, f"{base}/counts", jobs.COUNTS_SCHEMA, ["severity", "window_start"])


def anomaly_points_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming upsert of anomaly points; the table after the last micro-batch."""
    base = work_dir(spark, "anomaly_points_upsert")
    jobs.points_upsert(table_stream(spark, folder, "anomaly_events"), f"{base}/points", f"{base}/checkpoint")
    schema = ("measurement string, meter_id string, severity string, anomaly_type string, voltage double, "
              "time timestamp, seq long")
    return upsert.read_merged(spark, f"{base}/points", schema, ["meter_id", "severity", "time"], order="seq").drop("seq")


def stream_detection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Running headline figures of the detection path after the last micro-batch."""
    base = work_dir(spark, "stream_detection_summary")
    jobs.detection_summary(table_stream(spark, folder, "reading_messages"), f"{base}/state", f"{base}/totals",
                           f"{base}/checkpoint")
    totals = upsert.read_version(spark, f"{base}/totals",
                                 "events_processed long, readings_parsed long, anomalies_detected long")
    return summary_columns(totals)


# Required ingestion-to-detection latency at the 99th percentile, in milliseconds.
LATENCY_REQUIREMENT_MS = 100.0


def detection_latency_p99(spark: SparkSession, folder: str, slices: int = 6) -> DataFrame:
    """Measure the p99 delay from a payload's arrival to its anomaly's detection in the main job.

    The payloads are replayed as ``slices`` arrivals, one micro-batch each.
    A record waits for its micro-batch to be processed end to end, so its
    ingestion-to-detection delay is its batch's trigger duration; the p99 is
    taken over records (each batch weighted by its input rows).  The figures
    come from the query's progress reports, one small record per batch.
    """
    base = work_dir(spark, "detection_latency_p99")
    messages = read_table(spark, folder, "reading_messages")
    bounds, batches = replay.seq_bounds(messages, slices), []
    for number in range(len(bounds)):
        replay.write_slices(messages, f"{base}/source", bounds, number, number + 1, files=SLICE_FILES)
        source = read_stream_table(spark, f"{base}/source", "reading_messages")
        query = jobs.anomaly_detection(source, f"{base}/anomalies", f"{base}/checkpoint", topic_folder=f"{base}/topics")
        batches += [(int(p["batchId"]), int(p["numInputRows"]), float(p["durationMs"].get("triggerExecution", 0)))
                    for p in query.recentProgress if p["numInputRows"]]
    per_batch = spark.createDataFrame(batches, "batch long, records long, duration_ms double")
    # Records-weighted quantile over the (few) batches: the first duration whose
    # cumulative record count reaches 99% of all records.
    ordered = Window.orderBy("duration_ms", "batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_batch.select("duration_ms", "records", F.sum("records").over(ordered).alias("_cum"),
                           F.sum("records").over(Window.partitionBy()).alias("_total"))
    return cum.agg(
        F.max("_total").alias("records"),
        F.count(F.lit(1)).alias("batches"),
        F.min(F.when(F.col("_cum") >= F.lit(0.99) * F.col("_total"), F.col("duration_ms"))).alias("p99_ms"),
        F.max("duration_ms").alias("max_ms"),
    ).select("records", "batches", "p99_ms", "max_ms", F.lit(LATENCY_REQUIREMENT_MS).alias("requirement_ms"),
             (F.col("p99_ms") <= LATENCY_REQUIREMENT_MS).alias("meets_requirement"))

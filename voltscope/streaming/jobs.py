"""Structured Streaming jobs.  Each takes explicit source, output and checkpoint paths.

Delivery: the file sinks commit exactly once per micro-batch through their
metadata log; ``foreachBatch`` sinks write under the batch id and overwrite
it on replay, so a batch re-run after a failure changes nothing.  Offsets and
operator state live in the checkpoint, so a restarted job resumes where it
stopped with every meter's state intact.

``trigger`` is ``"10 seconds"`` for a continuously running job (the
checkpoint cadence of the original job) or ``"available"`` to process what
is there and stop (backfills, replays, tests).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from voltscope.functions.payload_json import SECONDS, anomaly_payload, hour_bucket
from voltscope.operators import incidents, metrics, rules, silences
from voltscope.operators.incremental import continue_detection, state_of
from voltscope.operators.points import points_with_seq
from voltscope.operators.rules import original_event
from voltscope.schemas import METER_STATE, SEQ_READING
from voltscope.sinks import archive, delivery_log, topic, upsert
from voltscope.sources import payloads
from voltscope.streaming import detector, stage_metrics

AVAILABLE = "available"
ANOMALY_TOPIC = "anomalies"
COUNTS_SCHEMA = "severity string, window_start timestamp, window_end timestamp, anomalies long"


def _trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    if trigger == AVAILABLE:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run(query: StreamingQuery, trigger: str) -> StreamingQuery:
    """Wait for an available-now run to finish (and surface its failure); return running jobs as is."""
    if trigger == AVAILABLE:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def anomaly_events(detected: DataFrame) -> DataFrame:
    """Detector rows in the anomaly record shape, keeping seq."""
    return detected.select("seq", "anomaly_type", "severity", original_event().alias("original_event"),
                           "threshold_used", "deviation")


def stream_detect(readings: DataFrame, out: str, checkpoint: str, baseline: str = "cumulative",
                  k: float = rules.DEFAULT_K, trigger: str = AVAILABLE, **options) -> StreamingQuery:
    """Anomalies of a reading stream to a Parquet table under batch=, by one of :data:`detector.BASELINES`."""
    rules.check_threshold(k)
    state_root = f"{checkpoint.rstrip('/')}_state"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            scored, save = detector.BASELINES[baseline](batch, state_root, batch_id, **options)
            rules.classify(scored, k).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
            save()
        finally:
            batch.unpersist()

    writer = readings.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, trigger).start(), trigger)


def enriched_archive(messages: DataFrame, out: str, checkpoint: str, trigger: str = AVAILABLE) -> StreamingQuery:
    """Keep every reading with the mean and deviation it was scored against, under year=/month=/day=/batch=.

    The voltage totals of each meter lie beside the checkpoint.
    """
    state_root = f"{checkpoint.rstrip('/')}_state"

    def sink(batch: DataFrame, batch_id: int) -> None:
        readings = payloads.lenient_readings(batch, keep=("seq",)).persist()
        try:
            scored, save = detector.cumulative(readings, state_root, batch_id)
            days = archive.with_day_parts(scored.drop("n")).withColumn("batch", F.lit(batch_id))
            (days.hint("rebalance", "year", "month", "day")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("year", "month", "day", "batch").parquet(out))
            save()
        finally:
            readings.unpersist()

    writer = messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, trigger).start(), trigger)


def anomaly_detection(messages: DataFrame, out: str, checkpoint: str, topic_folder: str | None = None,
                      bootstrap_servers: str | None = None, console: bool = False, metrics_root: str | None = None,
                      trigger: str = AVAILABLE) -> StreamingQuery:
    """The main job: payloads -> lenient readings -> per-meter state in arrival order -> anomalies.

    Each micro-batch of anomalies is computed once and then written to the
    anomaly table, published as camelCase JSON to the anomaly topic without a
    record key and, when ``console`` is set, printed where the tasks run, every row.
    The voltage totals of each meter lie beside the checkpoint; a busy meter is
    scored in several tasks.  ``metrics_root`` names a table of the running
    totals of each stage, brought up to date after every micro-batch.
    """
    state_root = f"{checkpoint.rstrip('/')}_state"

    def sink(messages: DataFrame, batch_id: int) -> None:
        watch = stage_metrics.Watch()
        readings = watch.counted(payloads.lenient_readings(watch.counted(messages, "messages"), keep=("seq",)), "readings").persist()
        scored, save = detector.cumulative(readings, state_root, batch_id)
        watch.finished("ingestion")
        batch = watch.counted(rules.classify(scored).drop("n", "mean", "stddev"), "anomalies").persist()
        try:
            if metrics_root:
                batch.count()
                watch.finished("processing")
            batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
            events = anomaly_events(batch).select(anomaly_payload(time_format=SECONDS).alias("value"))
            if topic_folder or bootstrap_servers:
                topic.publish(events, ANOMALY_TOPIC, topic_folder, bootstrap_servers, batch_id=batch_id)
            if console:
                batch.select("seq", "meter_id", "anomaly_type", "severity", "deviation").foreach(print)
            save()
            if metrics_root:
                watch.finished("storage")
                stage_metrics.publish(readings.sparkSession, metrics_root, batch_id, watch)
        finally:
            batch.unpersist()
            readings.unpersist()

    writer = messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, trigger).start(), trigger)


def rebuild_state(archived: DataFrame, checkpoint: str) -> int:
    """Give a new checkpoint of the main job the voltage totals of the archived readings, where the old one is lost.

    Returns the last archived seq: the job is to be started on the messages after it.
    """
    spark = archived.sparkSession
    upsert.upsert(spark, f"{checkpoint.rstrip('/')}_state", state_of(archived), ["meter_id"], upsert.BEFORE_ALL)
    last = archived.agg(F.max("seq")).first()[0]
    return -1 if last is None else last


def live_detection(messages: DataFrame, out: str, checkpoint: str, sinks: Mapping[str, delivery_log.Sink], dead_letters: str,
                   trigger: str = AVAILABLE) -> StreamingQuery:
    """The main job for several sinks: anomalies are stored under ``out``, then delivered from there to each sink.

    Every sink retries and resumes on its own (see :mod:`voltscope.sinks.delivery_log`).
    The logs and the voltage totals of each meter lie beside the checkpoint.
    """
    beside = checkpoint.rstrip("/")

    def sink(messages: DataFrame, batch_id: int) -> None:
        spark, stored = messages.sparkSession, f"{out}/batch={batch_id}"
        readings = payloads.lenient_readings(messages, keep=("seq",)).persist()
        try:
            scored, save = detector.cumulative(readings, f"{beside}_state", batch_id)
            anomalies = rules.classify(scored).drop("n", "mean", "stddev")
            anomalies.write.mode("overwrite").parquet(stored)
            delivery_log.deliver_to_each(spark.read.schema(anomalies.schema).parquet(stored), batch_id, sinks, f"{beside}_log", dead_letters)
            save()
        finally:
            readings.unpersist()

    writer = messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, trigger).start(), trigger)


def anomaly_incidents(anomalies: DataFrame, table_root: str, checkpoint: str, pause: str = incidents.PAUSE,
                      trigger: str = AVAILABLE) -> StreamingQuery:
    """Fold each meter's anomalies into incidents; the table is up to date after every micro-batch.

    A batch writes only the parts it adds.  No incident is ever closed, so late
    records still lengthen incidents or join two.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        fold = lambda parts: incidents.fold(parts, pause)
        upsert.add_part(batch.sparkSession, table_root, fold(incidents.parts_of(batch)), batch_id, fold)

    writer = anomalies.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, trigger).start(), trigger)


def silent_meters(readings: DataFrame, table_root: str, checkpoint: str, limit: str = silences.LIMIT, trigger: str = AVAILABLE) -> StreamingQuery:
    """Keep when each meter reported, from which :func:`silences.silences` tells who is silent after every micro-batch.

    A batch writes only the presences it adds.  They are never dropped, so
    readings may come late by any time.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert.add_part(batch.sparkSession, table_root, silences.presences(batch, limit), batch_id, lambda parts: silences.fold(parts, limit))

    writer = readings.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, trigger).start(), trigger)


def ingest_with_dead_letters(messages: DataFrame, accepted_out: str, dead_letter_out: str, checkpoint: str,
                             trigger: str = AVAILABLE) -> StreamingQuery:
    """Strict validation: valid readings to a table, every rejected payload to the dead-letter output."""
    routed = payloads.routed(messages, keep=("seq",))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.filter("accepted").select("seq", *SEQ_READING.fieldNames()[1:])
             .write.mode("overwrite").parquet(f"{accepted_out}/batch={batch_id}"))
            (batch.filter(~F.col("accepted")).select("seq", "value", "code", "field", "reason")
             .write.mode("overwrite").parquet(f"{dead_letter_out}/batch={batch_id}"))
        finally:
            batch.unpersist()

    writer = routed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, trigger).start(), trigger)


def readings_archive_daily(messages: DataFrame, out: str, checkpoint: str, trigger: str = AVAILABLE,
                           records_per_file: int = archive.DEFAULT_RECORDS_PER_FILE) -> StreamingQuery:
    """Parse payloads leniently and keep every reading as Parquet under year=/month=/day=."""
    readings = archive.with_day_parts(payloads.lenient_readings(messages, keep=("seq",)))
    writer = (readings.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", str(records_per_file)).partitionBy("year", "month", "day")
              .outputMode("append"))
    return run(_trigger(writer, trigger).start(), trigger)


def archive_anomalies_hourly(anomalies: DataFrame, out: str, checkpoint: str, trigger: str = AVAILABLE) -> StreamingQuery:
    """Anomaly records as JSON lines under hour=yyyy-MM-dd-HH of the reading time."""
    lines = archive.json_lines(anomalies)
    writer = (lines.select("value", "hour").writeStream.format("text").option("path", out)
              .option("checkpointLocation", checkpoint).partitionBy("hour").outputMode("append"))
    return run(_trigger(writer, trigger).start(), trigger)


def fan_out(readings: DataFrame, topic_folder: str, archive_out: str, checkpoint: str,
            console: bool = False, trigger: str = AVAILABLE) -> StreamingQuery:
    """Detect once per micro-batch and write the anomalies to the topic and to the hourly archive."""
    state_root = f"{checkpoint.rstrip('/')}_state"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        scored, save = detector.cumulative(batch, state_root, batch_id)
        events = anomaly_events(rules.classify(scored))
        lines = events.select("seq", F.col("original_event.timestamp").alias("_ts"),
                              anomaly_payload(time_format=SECONDS).alias("value")).persist()
        try:
            topic.publish(lines, ANOMALY_TOPIC, topic_folder, batch_id=batch_id, header="seq")
            (lines.select("value", hour_bucket(F.col("_ts")).alias("hour"), F.lit(batch_id).alias("batch"))
             .hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("hour", "batch").text(archive_out))
            if console:
                lines.select("seq", "value").foreach(print)
            save()
        finally:
            lines.unpersist()
            batch.unpersist()

    writer = readings.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, trigger).start(), trigger)


def anomaly_counts(anomalies: DataFrame, table_root: str, checkpoint: str, every: str = "1 minute",
                   trigger: str = AVAILABLE) -> StreamingQuery:
    """Counts per severity and window, upserted into a versioned table after every micro-batch.

    No watermark: late records still count in their window and no window is
    closed.  Update mode emits only the windows a batch touched.
    """
    spark = anomalies.sparkSession
    counts = metrics.anomaly_counts(anomalies, every)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("severity", "window_start", "window_end", "anomalies")
        upsert.upsert(spark, table_root, rows, ["severity", "window_start"], batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, trigger).start(), trigger)


def points_upsert(anomalies: DataFrame, table_root: str, checkpoint: str, trigger: str = AVAILABLE) -> StreamingQuery:
    """Merge each micro-batch of anomaly points into a point table; the highest seq wins per key."""
    spark = anomalies.sparkSession
    pts = points_with_seq(anomalies)

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert.upsert(spark, table_root, batch, ["meter_id", "severity", "time"], batch_id, order="seq")

    writer = pts.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, trigger).start(), trigger)


def detection_summary(messages: DataFrame, state_root: str, totals_root: str, checkpoint: str,
                      trigger: str = AVAILABLE) -> StreamingQuery:
    """Running headline figures, published after every micro-batch.

    Each batch is parsed, scored against the per-meter state table of the
    previous batch (see :mod:`voltscope.operators.incremental`), and the new
    state and the running totals are written under the batch id.
    """
    spark = messages.sparkSession
    totals_schema = "events_processed long, readings_parsed long, anomalies_detected long"

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = payloads.lenient_readings(batch, keep=("seq",)).persist()
        try:
            state = upsert.read_latest(spark, state_root, METER_STATE, below=batch_id)
            anomalies, new_state = continue_detection(parsed, state, order=("seq",), changed_only=True)
            counts = (batch.select(F.lit(1).alias("m"), F.lit(0).alias("p"), F.lit(0).alias("a"))
                      .unionByName(parsed.select(F.lit(0).alias("m"), F.lit(1).alias("p"), F.lit(0).alias("a")))
                      .unionByName(anomalies.select(F.lit(0).alias("m"), F.lit(0).alias("p"), F.lit(1).alias("a")))
                      .agg(F.sum("m").cast("long").alias("events_processed"),
                           F.sum("p").cast("long").alias("readings_parsed"),
                           F.sum("a").cast("long").alias("anomalies_detected")))
            previous = upsert.read_version(spark, totals_root, totals_schema, below=batch_id)
            if previous is not None:
                counts = previous.unionByName(counts).agg(
                    *[F.sum(c).cast("long").alias(c) for c in ("events_processed", "readings_parsed", "anomalies_detected")])
            upsert.upsert(spark, state_root, new_state, ["meter_id"], batch_id)
            counts.write.mode("overwrite").parquet(upsert.version_path(totals_root, batch_id))
        finally:
            parsed.unpersist()

    writer = messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, trigger).start(), trigger)

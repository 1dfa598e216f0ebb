import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from voltscope.config import work_dir
from voltscope.operators import baselines, rules
from voltscope.plans import health, ingest, outputs, streams
from voltscope.sinks import archive
from voltscope.sources import payloads, replay
from voltscope.sources.tables import read_stream_table, read_table
from voltscope.streaming import jobs


def _run_split(spark, readings, baseline, slices, **options):
    base = work_dir(spark, "test_split")
    replay.write_slices(readings, f"{base}/src", replay.seq_bounds(readings, slices))
    src = read_stream_table(spark, f"{base}/src", "meter_readings", max_files_per_trigger=1)
    jobs.stream_detect(src, f"{base}/out", f"{base}/chk", baseline, **options)
    return spark.read.parquet(f"{base}/out")


def _key(df):
    return {r.seq: (r.anomaly_type, None if r.deviation is None else round(r.deviation, 6))
            for r in df.select("seq", "anomaly_type", "deviation").collect()}


@pytest.mark.parametrize("baseline", ["cumulative", "last_n", "trailing"])
def test_same_result_for_any_split(spark, data_root, baseline):
    readings = read_table(spark, f"{data_root}/sf0.001", "meter_readings")
    one = _key(_run_split(spark, readings, baseline, 1))
    many = _key(_run_split(spark, readings, baseline, 6))
    assert one == many and len(one) > 0


def test_stream_equals_batch_in_arrival_order(spark, data_root):
    readings = read_table(spark, f"{data_root}/sf0.01", "meter_readings")
    got = _key(_run_split(spark, readings, "cumulative", 3))
    want = _key(rules.classify(baselines.cumulative_stats(readings, order=("seq",))))
    assert got == want


def test_last_n_stream_equals_batch(spark, data_root):
    readings = read_table(spark, f"{data_root}/sf0.01", "meter_readings")
    got = _key(_run_split(spark, readings, "last_n", 3))
    want = _key(rules.classify(baselines.last_n_stats(readings, order=("seq",))))
    assert got == want


def _trailing_brute_force(rows, span_us, k=2.5):
    """Direct statement of the streaming trailing-time frame, by seq order."""
    by_meter = {}
    out = {}
    for r in sorted(rows, key=lambda r: r.seq):
        hist = by_meter.setdefault(r.meter_id, [])
        t = r.timestamp.timestamp() * 1e6
        hist.append((t, r.voltage))
        frame = [v for (ts, v) in hist if t - span_us <= ts <= t]
        n = len(frame)
        s = sum(frame)
        q = sum(v * v for v in frame)
        mean = s / n
        var = q / n - mean * mean
        std = math.sqrt(var) if var > 0 and not math.isnan(var) else 0.0
        dev = abs(r.voltage - mean)
        if std > 0 and dev > k * std:
            out[r.seq] = ("Voltage Spike", round(dev, 6))
        elif r.status is not None and "FAILURE" in r.status:
            out[r.seq] = ("Equipment Failure", None)
    return out


def test_trailing_stream_matches_brute_force(spark, data_root):
    readings = read_table(spark, f"{data_root}/sf0.001", "meter_readings")
    got = _key(_run_split(spark, readings, "trailing", 4, span="2 hours"))
    want = _trailing_brute_force(readings.collect(), 2 * 3600 * 1e6)
    assert got == want
    assert any(v[0] == "Voltage Spike" for v in want.values())


def test_trailing_frames_are_whole_however_late_a_reading_is(spark):
    # Made-up readings: a steady meter around midnight, the same 60 days on, then spikes that arrive 60 days late.
    minute = [10 * i for i in range(-12, 12)]
    times = [*minute, *(60 * 86400 + s for s in minute * 5), 115, -5, 86400 * 30]
    rows = [(i, "m", s, 300.0 if i >= 144 else 240.0 + i % 2, 1.0, 1.0, None) for i, s in enumerate(times)]
    df = spark.createDataFrame(rows, "seq long, meter_id string, at long, voltage double, current double, temperature double, status string")
    df = df.select("seq", "meter_id", F.timestamp_seconds(F.col("at") + 1_750_032_000).alias("timestamp"), "voltage", "current", "temperature", "status")
    want = _trailing_brute_force(df.collect(), 5 * 60 * 1e6)
    assert set(want) == {144, 145}
    assert _key(_run_split(spark, df, "trailing", 1)) == want
    assert _key(_run_split(spark, df, "trailing", 6)) == want


def test_nan_voltage_survives_the_detector(spark):
    # Made-up readings: one meter whose history holds a NaN voltage, then a failure.
    rows = [(i, "m", None, v, 1.0, 1.0, "FAILURE" if i == 3 else None)
            for i, v in enumerate([240.0, float("nan"), 240.0, float("nan")])]
    df = spark.createDataFrame(rows, "seq long, meter_id string, timestamp timestamp, voltage double, "
                                     "current double, temperature double, status string")
    df = df.withColumn("timestamp", F.timestamp_seconds("seq"))
    base = work_dir(spark, "test_nan")
    df.write.parquet(f"{base}/src")
    jobs.stream_detect(read_stream_table(spark, f"{base}/src", "meter_readings"), f"{base}/out", f"{base}/chk")
    got = spark.read.parquet(f"{base}/out").collect()
    assert len(got) == 1 and math.isnan(got[0].voltage) and math.isnan(got[0].mean) and got[0].stddev == 0.0
    assert got[0].deviation is None and got[0].threshold_used is None


def test_resume_equals_uninterrupted(spark, data_root):
    folder = f"{data_root}/sf0.01"
    resumed = streams.stream_resume(spark, folder, slices=5)
    assert resumed.count() == resumed.select("seq").distinct().count()
    assert _key(resumed) == _key(streams.stream_detect(spark, folder))


def test_fan_out_sinks_hold_the_same_anomalies(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = streams.stream_fan_out(spark, folder)
    topic = {r.seq for r in rows.filter("sink = 'topic'").collect()}
    archive = [r for r in rows.filter("sink = 'archive'").collect()]
    assert topic == {r.seq for r in archive} == set(_key(streams.stream_detect(spark, folder)))
    assert len(archive) == len(topic) and all(r.hour for r in archive)


def test_ingest_routes_every_message_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    routed = streams.ingest_with_dead_letters(spark, folder)
    assert routed.count() == read_table(spark, folder, "reading_messages").count()
    accepted = {r.seq for r in routed.filter("accepted").collect()}
    assert accepted == {r.seq for r in ingest.parse_readings_strict(spark, folder).collect()}
    rejected = {(r.seq, r.field) for r in routed.filter("NOT accepted").collect()}
    assert rejected == {(r.seq, r.field) for r in ingest.dead_letters(spark, folder).collect()}


def test_streamed_tables_equal_batch(spark, data_root):
    folder = f"{data_root}/sf0.01"
    counts = streams.stream_anomaly_counts(spark, folder)
    batch = health.anomaly_counts(spark, folder)
    assert counts.exceptAll(batch).count() == 0 and batch.exceptAll(counts).count() == 0
    pts = streams.anomaly_points_upsert(spark, folder)
    want = outputs.anomaly_points(spark, folder)
    assert pts.exceptAll(want).count() == 0 and want.exceptAll(pts).count() == 0
    summary = streams.stream_detection_summary(spark, folder).first()
    assert summary == ingest.detection_summary(spark, folder).first()


def test_main_job_publishes_what_it_detects(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = streams.stream_anomaly_detection(spark, folder)
    readings = ingest.parse_readings(spark, folder)
    want = _key(rules.classify(baselines.cumulative_stats(readings, order=("seq",))))
    assert _key(got) == want


def test_readings_archive_keeps_every_parsed_reading(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = streams.readings_archive_daily(spark, folder)
    parsed = ingest.parse_readings(spark, folder)
    assert got.count() == parsed.count()
    bad = got.filter((F.year("timestamp") != F.col("year")) | (F.month("timestamp") != F.col("month"))
                     | (F.dayofmonth("timestamp") != F.col("day")))
    assert bad.count() == 0


def test_streamed_hourly_archive_equals_batch_archive(spark, data_root):
    folder = f"{data_root}/sf0.01"
    streamed = streams.archive_anomalies_hourly(spark, folder)
    batch = outputs.anomaly_archive_demo(spark, folder)
    assert streamed.count() == batch.count() == read_table(spark, folder, "anomaly_events").count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


@pytest.mark.parametrize("baseline", ["cumulative", "last_n", "trailing"])
def test_far_future_reading_neither_stops_nor_changes_detection(spark, baseline):
    """One made-up reading is dated 30 days ahead, one in the year 2300; the spike after them is found for any split."""
    start = 1_750_000_000
    seconds = [start + 10 * i for i in range(60)]
    seconds[20], seconds[40] = start + 30 * 86_400, 10_413_792_000
    rows = [(i, "meter-1", s, 900.0 if i == 55 else 240.0 + i % 3, 1.0, 20.0, None) for i, s in enumerate(seconds)]
    readings = spark.createDataFrame(rows, "seq long, meter_id string, s long, voltage double, current double, temperature double, status string")
    readings = readings.select("seq", "meter_id", F.timestamp_seconds("s").alias("timestamp"), "voltage", "current", "temperature", "status")
    found = [_key(_run_split(spark, readings, baseline, slices)) for slices in (1, 2, 6)]
    assert found[0] == found[1] == found[2] and 55 in found[0]


def test_enriched_archive_equals_batch_statistics_for_any_split(spark, data_root, tmp_path):
    messages = read_table(spark, f"{data_root}/sf0.001", "reading_messages")
    columns = ["seq", "meter_id", "timestamp", "voltage", "mean", "stddev"]
    expected = baselines.cumulative_stats(payloads.lenient_readings(messages, keep=("seq",)), order=("seq",)).select(*columns).toPandas()
    replay.write_slices(messages, f"{tmp_path}/source", replay.seq_bounds(messages, 3))
    source = read_stream_table(spark, f"{tmp_path}/source", "reading_messages", max_files_per_trigger=1)
    jobs.enriched_archive(source, f"{tmp_path}/archive", f"{tmp_path}/checkpoint")
    archived = archive.read_daily_parquet(spark, f"{tmp_path}/archive")
    assert archived.select("batch").distinct().count() == 3
    got = archived.select(*columns).toPandas()
    by_seq = lambda frame: frame.sort_values("seq").reset_index(drop=True)
    pd.testing.assert_frame_equal(by_seq(got), by_seq(expected), atol=1e-3, check_dtype=False)


@pytest.mark.parametrize("archived, deleted", [(0.6, 0.4), (1.0, 0.9), (0.02, 0.0)])
def test_detection_rebuilt_from_the_archive_equals_one_run(spark, data_root, archived, deleted):
    folder = f"{data_root}/sf0.001"
    got = streams.stream_detection_rebuild(spark, folder, archived, deleted)
    assert got.count() == got.select("seq").distinct().count()
    assert _key(got) == _key(streams.stream_anomaly_detection(spark, folder))

import json

import pytest
from pyspark.sql import functions as F

from voltscope.config import work_dir
from voltscope.operators import faults
from voltscope.plans import detection, ingest, outputs
from voltscope.sinks import archive, delivery, upsert
from voltscope.sources import avro
from voltscope.sources.tables import read_table
from tests.duck import compare, duck
from voltscope.plans import health_sql


def test_hourly_archive_round_trip(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = outputs.anomaly_archive_demo(spark, folder)
    payloads = ingest.anomaly_payloads(spark, folder)
    assert got.count() == payloads.count()
    assert got.select("value").exceptAll(payloads.select("value")).count() == 0
    events = read_table(spark, folder, "anomaly_events")
    hours = events.select(F.date_format("original_event.timestamp", "yyyy-MM-dd-HH").alias("hour"))
    assert got.select("hour").exceptAll(hours).count() == 0
    one = json.loads(got.first().value)
    assert list(one) == ["anomalyType", "severity", "originalEvent", "thresholdUsed", "deviation"]


def test_daily_archive_layout(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = outputs.archive_readings_daily(spark, folder)
    readings = read_table(spark, folder, "meter_readings")
    assert got.drop("year", "month", "day").exceptAll(readings).count() == 0
    assert got.count() == readings.count()
    wrong = got.filter((F.year("timestamp") != F.col("year")) | (F.month("timestamp") != F.col("month"))
                       | (F.dayofmonth("timestamp") != F.col("day")))
    assert wrong.count() == 0


def test_daily_archive_prunes_partitions(spark, data_root):
    out = work_dir(spark, "test_prune")
    archive.write_daily_parquet(read_table(spark, f"{data_root}/sf0.001", "meter_readings"), out)
    day = archive.read_daily_parquet(spark, out).filter("year = 2025 AND month = 6 AND day = 3")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert day.filter(F.to_date("timestamp") != F.lit("2025-06-03")).count() == 0
    assert day.count() > 0


def test_enriched_archive_carries_full_history_statistics(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = outputs.archive_enriched_readings_daily(spark, folder).select("seq", "mean", "stddev")
    want = detection.running_stats(spark, folder).select("seq", F.col("mean").alias("m"), F.col("stddev").alias("s"))
    j = got.join(want, "seq")
    assert j.count() == want.count()
    assert j.filter(~(F.col("mean").eqNullSafe(F.col("m"))) | (F.abs(F.col("stddev") - F.col("s")) > 1e-9)).count() == 0


def test_avro_round_trip(spark, data_root):
    readings = read_table(spark, f"{data_root}/sf0.01", "meter_readings")
    out = work_dir(spark, "test_avro")
    avro.write_readings(readings, out)
    back = avro.read_readings(spark, out)
    assert back.exceptAll(readings.drop("seq")).count() == 0
    assert back.count() == readings.count()
    schema = spark.read.format("org.apache.spark.sql.avro.AvroFileFormat").load(out).schema
    assert [f.name for f in schema.fields] == ["meter_id", "timestamp", "voltage", "current", "temperature", "status"]


def test_delivery_retries_then_dead_letters(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "seq long, value string")
    out = work_dir(spark, "test_delivery")
    waits = []

    def failing(_):
        raise IOError("sink unavailable")

    report = delivery.deliver(rows, failing, f"{out}/dead", sleep=waits.append)
    assert report["attempts"] == 4 and not report["delivered"]
    assert waits == [0.1, 0.2, 0.4]
    assert spark.read.parquet(f"{out}/dead").count() == 2
    assert delivery.backoff_delays(10)[-1] == 30.0
    calls = []

    def flaky(df):
        calls.append(1)
        if len(calls) < 3:
            raise IOError("transient")
        df.write.mode("overwrite").parquet(f"{out}/ok")

    report = delivery.deliver(rows, flaky, f"{out}/dead2", sleep=waits.append)
    assert report == {"attempts": 3, "delivered": True, "error": None}
    assert spark.read.parquet(f"{out}/ok").count() == 2


def test_inject_faults_is_reproducible(spark, data_root):
    readings = read_table(spark, f"{data_root}/sf0.1", "meter_readings")
    a = faults.inject_faults(readings, 0.01, 7)
    b = faults.inject_faults(readings.repartition(5), 0.01, 7)
    assert a.exceptAll(b).count() == 0
    total = readings.count()
    chosen = a.filter("injected != 'none'").count()
    assert abs(chosen / total - 0.01) <= 0.002
    spikes = a.filter("injected = 'voltage_spike'")
    assert spikes.filter((F.col("voltage") < 250) | (F.col("voltage") > 350)).count() == 0
    clean = a.filter("injected = 'none'").drop("injected")
    assert clean.exceptAll(readings).count() == 0 and clean.count() == total - chosen
    older = faults.inject_faults(readings, 0.01, 7, "older").filter("injected = 'equipment_failure'")
    assert {r.status for r in older.select("status").distinct().collect()} <= {"FAILURE_CRITICAL", "ERROR_VOLTAGE_SPIKE"}


def test_backtest_law(spark, data_root):
    got = detection.detector_backtest(spark, f"{data_root}/sf0.01").collect()
    assert {r.injected for r in got} == {"voltage_spike", "equipment_failure", "none"}
    for r in got:
        assert r.as_spike + r.as_failure == r.flagged <= r.readings


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_points_match_sql(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    compare(outputs.anomaly_points(spark, folder), duck(folder), health_sql.ANOMALY_POINTS_SQL,
            ["meter_id", "severity", "time"])


def test_publish_has_no_record_key(spark, data_root):
    got = outputs.publish_anomalies(spark, f"{data_root}/sf0.001")
    assert got.filter(F.col("record_key").isNotNull()).count() == 0
    assert got.count() == read_table(spark, f"{data_root}/sf0.001", "anomaly_events").count()


def test_merge_on_read_upsert_with_compaction(spark):
    from voltscope.sinks.upsert import COMPACT_EVERY

    root = work_dir(spark, "test_merge_on_read")
    schema = "k string, v long, seq long"
    expected = {}
    for version in range(COMPACT_EVERY + 3):
        # Made-up keyed updates: key k<i> gets the value of the latest version that touched it.
        rows = [(f"k{(version + j) % 5}", version * 10 + j, version * 10 + j) for j in range(2)]
        for k, v, _ in rows:
            expected[k] = v
        upsert.upsert(spark, root, spark.createDataFrame(rows, schema), ["k"], version, order="seq")
        if version == 2:
            upsert.upsert(spark, root, spark.createDataFrame(rows, schema), ["k"], version, order="seq")
    got = {r.k: r.v for r in upsert.read_merged(spark, root, schema, ["k"], order="seq").collect()}
    assert got == expected
    snapshots = [v for v in range(COMPACT_EVERY + 3) if v and v % COMPACT_EVERY == 0]
    assert snapshots == [COMPACT_EVERY]

import datetime as dt

from pyspark.sql import functions as F

from voltscope.operators import alerts, metrics
from voltscope.plans import health
from tests.duck import compare, duck
from voltscope.plans import health_sql

T0 = dt.datetime(2025, 6, 1, 12, 0, 0)


def _samples(spark, rows):
    # Made-up scrapes: (metric, labels, seconds after T0, value).
    data = [(m, lab, T0 + dt.timedelta(seconds=s), v) for m, lab, s, v in rows]
    return spark.createDataFrame(data, "metric string, labels map<string,string>, ts timestamp, value double")


def test_rate_with_reset(spark):
    lab = {"topic": "sensor-readings", "partition": "0", "cluster": "c"}
    rows = [(metrics.TOPIC_OFFSET, lab, s, v) for s, v in [(0, 100.0), (15, 250.0), (30, 30.0), (45, 120.0)]]
    rows.append((metrics.TOPIC_OFFSET, lab, 45, 120.0))  # an exact repeat counts once
    got = metrics.ingestion_rate(_samples(spark, rows)).collect()
    assert len(got) == 1 and abs(got[0].rate - 6.0) < 1e-12


def test_quantile_example(spark):
    rows = []
    for le, count in [("10.0", 500.0), ("50.0", 900.0), ("100.0", 1000.0), ("+Inf", 1000.0)]:
        lab = {"le": le, "operator_id": "op", "cluster": "c"}
        rows += [(metrics.LATENCY_BUCKET, lab, 0, 0.0), (metrics.LATENCY_BUCKET, lab, 60, count)]
    got = metrics.latency_p99(_samples(spark, rows)).collect()
    assert len(got) == 1 and abs(got[0].p99 - 95.0) < 1e-9
    assert "le" not in got[0].labels


def test_backlog_and_levels(spark):
    end = {"topic": "dead-letter-queue", "partition": "0", "cluster": "c"}
    com = {"consumergroup": "g", "topic": "dead-letter-queue", "partition": "0", "cluster": "c"}
    rows = [(metrics.TOPIC_OFFSET, end, 5, 1500.0), (metrics.GROUP_OFFSET, com, 5, 400.0)]
    got = metrics.dead_letter_backlog(_samples(spark, rows)).collect()
    assert [(r.backlog, r.level) for r in got] == [(1100.0, "red")]


def test_series_summary_example(spark):
    rows = [("m", {"a": "1"}, s, v) for s, v in [(0, 3.0), (15, 9.0), (30, 4.0), (45, None)]]
    rows.append(("n", {"a": "1"}, 0, float("nan")))
    got = {r.metric: r for r in metrics.series_summary(_samples(spark, rows)).collect()}
    assert (got["m"].last, got["m"].max, got["m"].sum, got["m"].samples) == (4.0, 9.0, 16.0, 3)
    assert (got["n"].last, got["n"].max, got["n"].sum, got["n"].samples) == (None, None, None, 0)


def test_job_down_alert(spark):
    lab = {"job": "flink-jobmanager", "instance": "jm", "cluster": "c"}
    rows = [(metrics.UP, lab, s, v) for s, v in [(0, 0.0), (60, 0.0), (120, 0.0), (180, 1.0), (240, 0.0)]]
    got = alerts.alert_job_down(_samples(spark, rows)).collect()
    assert len(got) == 1
    assert got[0].started_at == T0 and got[0].fired_at == T0 + dt.timedelta(seconds=60)
    assert got[0].last_seen_at == T0 + dt.timedelta(seconds=120)


def test_sustained_run_hold(spark):
    df = spark.createDataFrame(
        [("s", T0 + dt.timedelta(seconds=s), f) for s, f in [(0, True), (60, True), (120, True), (180, False), (240, True)]],
        "series string, ts timestamp, flag boolean")
    got = alerts.sustained_runs(df, ["series"], "flag", 120).collect()
    assert [(r.started_at, r.fired_at) for r in got] == [(T0, T0 + dt.timedelta(seconds=120))]


def test_anomaly_rate_alert(spark):
    lab = {"job": "detector", "cluster": "c"}
    # A counter rising by 300 every 15 s (20 per second) for four minutes.
    rows = [(metrics.ANOMALIES_TOTAL, lab, 15 * i, 300.0 * i) for i in range(17)]
    got = alerts.alert_anomaly_rate(_samples(spark, rows)).collect()
    assert len(got) == 1
    assert got[0].started_at == T0 + dt.timedelta(seconds=15)
    assert got[0].fired_at == T0 + dt.timedelta(seconds=135)


def test_consumer_lag_alert(spark):
    rows = []
    for i in range(30):
        s = 15 * i
        for p in ("0", "1"):
            rows.append((metrics.TOPIC_OFFSET, {"topic": "t", "partition": p, "cluster": "c"}, s, 5000.0))
            rows.append((metrics.GROUP_OFFSET, {"consumergroup": "g", "topic": "t", "partition": p, "cluster": "c"}, s, 4000.0))
    got = alerts.alert_consumer_lag(_samples(spark, rows)).collect()
    assert len(got) == 1 and got[0].fired_at == T0 + dt.timedelta(seconds=300)


def test_health_jobs_run(spark, data_root):
    folder = f"{data_root}/sf0.1"
    for job in (health.ingestion_rate, health.latency_p99, health.records_in_out, health.error_rate,
                health.dead_letter_backlog, health.series_summary, health.health_levels,
                health.alert_anomaly_rate, health.alert_job_down, health.alert_consumer_lag):
        assert job(spark, folder).count() >= 0
    levels = health.health_levels(spark, folder)
    assert levels.filter(F.col("value").isNotNull() & F.col("level").isNull()).count() == 0


def test_anomaly_counts_matches_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    compare(health.anomaly_counts(spark, folder), duck(folder), health_sql.ANOMALY_COUNTS_SQL,
            ["severity", "window_start"])


import pytest

SQL_CASES = [
    ("series_summary", health.series_summary, "SERIES_SUMMARY_SQL", ["metric", "labels"]),
    ("ingestion_rate", health.ingestion_rate, "INGESTION_RATE_SQL", ["labels", "window_start"]),
    ("error_rate", health.error_rate, "ERROR_RATE_SQL", ["labels", "window_start"]),
    ("records_in_out", health.records_in_out, "RECORDS_IN_OUT_SQL", ["cluster", "window_start"]),
    ("dead_letter_backlog", health.dead_letter_backlog, "DEAD_LETTER_BACKLOG_SQL",
     ["cluster", "consumergroup", "partition", "window_start"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_health_matches_expected_sql(spark, data_root, sf, name, job, sql, key):
    folder = f"{data_root}/{sf}"
    compare(job(spark, folder), duck(folder), getattr(health_sql, sql), key)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_latency_p99_matches_expected_sql(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    compare(health.latency_p99(spark, folder), duck(folder), health_sql.LATENCY_P99_SQL, ["labels", "window_start"])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_health_levels_match_expected_sql(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    compare(health.health_levels(spark, folder), duck(folder), health_sql.HEALTH_LEVELS_SQL,
            ["measure", "labels", "window_start"])


ALERT_CASES = [
    ("alert_job_down", health.alert_job_down, "ALERT_JOB_DOWN_SQL", ["labels", "started_at"]),
    ("alert_consumer_lag", health.alert_consumer_lag, "ALERT_CONSUMER_LAG_SQL", ["cluster", "consumergroup", "started_at"]),
]


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
@pytest.mark.parametrize("name,job,sql,key", ALERT_CASES, ids=[c[0] for c in ALERT_CASES])
def test_alerts_match_expected_sql(spark, data_root, sf, name, job, sql, key):
    folder = f"{data_root}/{sf}"
    compare(job(spark, folder), duck(folder), getattr(health_sql, sql), key)


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_anomaly_rate_alert_matches_expected_sql(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    compare(health.alert_anomaly_rate(spark, folder), duck(folder), health_sql.ALERT_ANOMALY_RATE_SQL,
            ["labels", "started_at"])

"""Service levels against a plain walk through every series."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from voltscope.operators.service_levels import recoveries, service_level_report
from voltscope.plans import health
from voltscope.sources.tables import read_table


def _walk(samples, latency) -> dict:
    report = defaultdict(Counter)
    for row in latency:
        if (cluster := row.labels.get("cluster")) is not None:
            report[cluster]["latency_windows"] += row.p99 is not None
            report[cluster]["latency_met"] += row.p99 is not None and row.p99 < 100
    series = defaultdict(dict)
    for row in samples:
        if row.metric == "up" and row.labels.get("job") == "flink-jobmanager" and row.value is not None and row.value == row.value:
            at = series[tuple(sorted(row.labels.items()))]
            at[row.ts] = min(row.value, at.get(row.ts, row.value))
    for labels, values in series.items():
        if (cluster := dict(labels).get("cluster")) is None:
            continue
        counts, since = report[cluster], None
        for ts in sorted(values):
            if values[ts] == 0 and since is None:
                since = ts
                counts["failures"] += 1
            elif values[ts] != 0 and since is not None:
                counts["recovered_in_time"] += (ts - since).total_seconds() < 60
                since = None
    names = ("latency_windows", "latency_met", "failures", "recovered_in_time")
    return {cluster: tuple(counts[n] for n in names) for cluster, counts in report.items()}


def test_report_equals_a_plain_walk(spark, data_root):
    for sf in ("sf0.1", "odd"):
        samples = read_table(spark, f"{data_root}/{sf}", "metric_samples")
        got = {r[0]: tuple(r[1:]) for r in health.service_level_report(spark, f"{data_root}/{sf}").collect()}
        assert got == _walk(samples.where("metric = 'up'").collect(), health.latency_p99(spark, f"{data_root}/{sf}").collect())


def test_failures_are_paired_with_their_recovery(spark):
    # Made-up samples: down at first, a short and a long failure, one that lasts, two values at one time.
    values = {"a": [0, 0, 1, 1, 0, 1, 0, 0, 0, 0, 1, 0], "b": [1, 1, 1]}
    rows = [("up", {"job": "flink-jobmanager", "cluster": c}, 15 * i, float(v)) for c, vs in values.items() for i, v in enumerate(vs)]
    rows += [("up", {"job": "flink-jobmanager", "cluster": "b"}, 15, 0.0), ("up", {"job": "flink-jobmanager"}, 0, 0.0), ("up", {"job": "other", "cluster": "c"}, 0, 0.0)]
    samples = spark.createDataFrame(rows, "metric string, labels map<string,string>, s long, value double").select("metric", "labels", F.timestamp_seconds("s").alias("ts"), "value")
    report = {r.cluster: (r.failures, r.recovered_in_time) for r in service_level_report(samples).collect()}
    assert report == {"a": (4, 2), "b": (1, 1)}
    seconds = [(r.f, r.r) for r in recoveries(samples).where("cluster = 'a'").selectExpr("unix_seconds(failed_at) f", "unix_seconds(recovered_at) r").orderBy("f").collect()]
    assert seconds == [(0, 30), (60, 75), (90, 150), (165, None)]

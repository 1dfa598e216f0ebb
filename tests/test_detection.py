import pytest
from pyspark.sql import functions as F

from voltscope.operators import baselines, rules
from voltscope.plans import detection, detection_sql
from voltscope.sources.tables import read_table
from tests.duck import compare, duck

CASES = [
    ("running_stats", detection.running_stats, detection_sql.RUNNING_STATS_SQL, ["seq"]),
    ("last_n_stats", detection.last_n_stats, detection_sql.LAST_N_STATS_SQL, ["seq"]),
    ("trailing_time_stats", detection.trailing_time_stats, detection_sql.TRAILING_TIME_STATS_SQL, ["seq"]),
    ("detect_anomalies", detection.detect_anomalies, detection_sql.DETECT_ANOMALIES_SQL, ["seq"]),
    ("detect_anomalies_last_n", detection.detect_anomalies_last_n, detection_sql.DETECT_ANOMALIES_LAST_N_SQL, ["seq"]),
    ("detect_anomalies_trailing_time", detection.detect_anomalies_trailing_time,
     detection_sql.DETECT_ANOMALIES_TRAILING_TIME_SQL, ["seq"]),
    ("voltage_spikes", detection.voltage_spikes, detection_sql.VOLTAGE_SPIKES_SQL, ["seq"]),
    ("spikes_and_drops", detection.spikes_and_drops, detection_sql.SPIKES_AND_DROPS_SQL, ["seq"]),
    ("threshold_sensitivity", detection.threshold_sensitivity, detection_sql.THRESHOLD_SENSITIVITY_SQL, ["k"]),
    ("equipment_failures", detection.equipment_failures, detection_sql.EQUIPMENT_FAILURES_SQL, ["seq"]),
    ("voltage_limit_breaches", detection.voltage_limit_breaches, detection_sql.VOLTAGE_LIMIT_BREACHES_SQL, ["seq"]),
    ("severity_bands", detection.severity_bands, detection_sql.SEVERITY_BANDS_SQL, ["seq"]),
    ("graded_limit_anomalies", detection.graded_limit_anomalies, detection_sql.GRADED_LIMIT_ANOMALIES_SQL, ["seq"]),
    ("meter_state_snapshot", detection.meter_state_snapshot, detection_sql.METER_STATE_SNAPSHOT_SQL, ["meter_id"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_root, sf, name, job, sql, key):
    folder = f"{data_root}/{sf}"
    compare(job(spark, folder), duck(folder), sql, key)


@pytest.mark.parametrize("fn,kw", [
    (baselines.cumulative_stats, {}),
    (baselines.last_n_stats, {"n_last": 10}),
    (baselines.last_n_stats, {"n_last": 3}),
    (baselines.trailing_time_stats, {"span": "7 days"}),
    (baselines.trailing_time_stats, {"span": "5 minutes"}),
])
def test_cutting_histories_is_exact(spark, data_root, fn, kw):
    """Cutting meters into short stretches must not change any statistic."""
    readings = read_table(spark, f"{data_root}/sf0.01", "meter_readings")
    plain = fn(readings, width=10**18, **kw).select("seq", "n", "mean", "stddev")
    split = fn(readings, width=600_000_000, **kw).select(
        "seq", F.col("n").alias("n2"), F.col("mean").alias("m2"), F.col("stddev").alias("s2"))
    joined = plain.join(split, "seq")
    assert joined.count() == readings.count()
    differ = joined.filter(
        (F.col("n") != F.col("n2"))
        | ~F.equal_null(F.isnan("mean"), F.isnan("m2"))
        | (~F.isnan("mean") & (F.abs(F.col("mean") - F.col("m2")) > 1e-6))
        | (F.abs(F.col("stddev") - F.col("s2")) > 1e-6)
    )
    assert differ.count() == 0


def _one_meter(spark, voltages, status=None):
    rows = [(i, "m", None, float(v), 1.0, 1.0, status if i == len(voltages) - 1 else None)
            for i, v in enumerate(voltages)]
    df = spark.createDataFrame(rows, "seq long, meter_id string, timestamp timestamp, voltage double, "
                                     "current double, temperature double, status string")
    return df.withColumn("timestamp", F.timestamp_seconds(F.col("seq")))


@pytest.mark.parametrize("voltages,status,k,expected", [
    ([300], None, 2.5, []),
    ([240] * 6 + [300], None, 2.5, []),
    ([240] * 7 + [300], None, 2.5, [("Voltage Spike", 52.5)]),
    ([240] * 7 + [180], None, 2.5, [("Voltage Spike", 52.5)]),
    ([240] * 7 + [300], "FAILURE", 2.5, [("Voltage Spike", 52.5)]),
    ([240] * 7 + [300, 300], None, 2.5, [("Voltage Spike", 52.5)]),
    ([240] * 4 + [250], None, 2.0, []),
    ([240.1] * 200, None, 2.5, []),
    ([240, float("nan")] + [240] * 10 + [300], "FAILURE", 2.5, [("Equipment Failure", None)]),
    ([240], "NO_FAILURE", 2.5, [("Equipment Failure", None)]),
    ([240], "failure", 2.5, []),
    ([240], "", 2.5, []),
])
def test_exact_detector_cases(spark, voltages, status, k, expected):
    # Made-up single-meter readings for the rule edge cases.
    stats = baselines.cumulative_stats(_one_meter(spark, voltages, status))
    got = [(r.anomaly_type, None if r.deviation is None else round(r.deviation, 6))
           for r in rules.classify(stats, k).orderBy("seq").collect()]
    assert got == expected


def test_threshold_range_is_checked():
    with pytest.raises(ValueError):
        rules.check_threshold(1.0)
    with pytest.raises(ValueError):
        rules.check_threshold(4.5)


def test_dense_trailing_frames_match_direct_aggregation(spark, data_root):
    """Long spans take the bounded-cost path; it must agree with re-aggregating every frame."""
    from pyspark.sql import Window

    from voltscope.functions.stats import stddev_of

    readings = read_table(spark, f"{data_root}/sf0.01", "meter_readings")
    span_us = 7 * 86_400 * 10**6
    w = Window.partitionBy("meter_id").orderBy("_pos").rangeBetween(-span_us, 0)
    x = F.col("voltage")
    n, s, q = F.count(F.lit(1)).over(w), F.sum(x).over(w), F.sum(x * x).over(w)
    direct = readings.withColumn("_pos", F.unix_micros("timestamp")).select(
        "seq", n.alias("n0"), (s / n).alias("m0"), stddev_of(n, s, q).alias("s0"))
    got = baselines.trailing_time_stats(readings, span="7 days")
    j = got.join(direct, "seq")
    assert j.count() == readings.count()
    def rel(a, b):
        return F.abs(F.col(a) - F.col(b)) / F.greatest(F.lit(1.0), F.abs(F.col(b)))

    bad = j.filter((F.col("n") != F.col("n0")) | (F.isnan("mean") != F.isnan("m0"))
                   | (~F.isnan("m0") & (rel("mean", "m0") > 1e-12)) | (rel("stddev", "s0") > 1e-9))
    assert bad.count() == 0
    assert j.agg(F.max("n")).first()[0] > 64

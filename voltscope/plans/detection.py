"""Batch detection jobs over the stored readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope import schemas
from voltscope.config import work_dir
from voltscope.operators import baselines, faults, incremental, rules
from voltscope.sinks import upsert
from voltscope.sources.tables import read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "meter_readings")


def running_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative mean and population stddev of voltage per meter, one row per reading."""
    stats = baselines.cumulative_stats(_readings(spark, folder))
    return stats.select("seq", "meter_id", "n", "mean", "stddev")


def last_n_stats(spark: SparkSession, folder: str, n_last: int = 10) -> DataFrame:
    stats = baselines.last_n_stats(_readings(spark, folder), n_last=n_last)
    return stats.select("seq", "meter_id", "n", "mean", "stddev")


def trailing_time_stats(spark: SparkSession, folder: str, span: str = "5 minutes") -> DataFrame:
    stats = baselines.trailing_time_stats(_readings(spark, folder), span=span)
    return stats.select("seq", "meter_id", "n", "mean", "stddev")


def detect_anomalies(spark: SparkSession, folder: str, k: float = rules.DEFAULT_K) -> DataFrame:
    """The flagship detector: cumulative baseline, spike rule first, then failure status."""
    rules.check_threshold(k)
    stats = baselines.cumulative_stats(_readings(spark, folder))
    return rules.as_anomaly_events(rules.classify(stats, k))


def _flat_anomalies(stats: DataFrame, k: float) -> DataFrame:
    return rules.classify(stats, k).select(
        "seq", "meter_id", "anomaly_type", "severity", "threshold_used", "deviation"
    )


def detect_anomalies_last_n(spark: SparkSession, folder: str, n_last: int = 10, k: float = rules.DEFAULT_K) -> DataFrame:
    rules.check_threshold(k)
    return _flat_anomalies(baselines.last_n_stats(_readings(spark, folder), n_last=n_last), k)


def detect_anomalies_trailing_time(spark: SparkSession, folder: str, span: str = "5 minutes", k: float = rules.DEFAULT_K) -> DataFrame:
    rules.check_threshold(k)
    return _flat_anomalies(baselines.trailing_time_stats(_readings(spark, folder), span=span), k)


def voltage_spikes(spark: SparkSession, folder: str, k: float = rules.DEFAULT_K) -> DataFrame:
    rules.check_threshold(k)
    return rules.voltage_spikes(baselines.cumulative_stats(_readings(spark, folder)), k)


def spikes_and_drops(spark: SparkSession, folder: str, k: float = rules.DEFAULT_K) -> DataFrame:
    rules.check_threshold(k)
    return rules.spikes_and_drops(baselines.cumulative_stats(_readings(spark, folder)), k)


def threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return rules.threshold_sensitivity(baselines.cumulative_stats(_readings(spark, folder)))


def equipment_failures(spark: SparkSession, folder: str) -> DataFrame:
    return rules.equipment_failures(_readings(spark, folder))


def voltage_limit_breaches(spark: SparkSession, folder: str, limit: float = rules.VOLTAGE_LIMIT) -> DataFrame:
    return rules.voltage_limit_breaches(_readings(spark, folder), limit)


def severity_bands(spark: SparkSession, folder: str, limit: float = rules.VOLTAGE_LIMIT) -> DataFrame:
    return rules.severity_bands(_readings(spark, folder), limit)


def graded_limit_anomalies(spark: SparkSession, folder: str, limit: float = rules.VOLTAGE_LIMIT) -> DataFrame:
    return rules.graded_limit_anomalies(_readings(spark, folder), limit)


def meter_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return baselines.meter_state(_readings(spark, folder))


def inject_faults(spark: SparkSession, folder: str, p: float = 0.01, seed: int = 42, variant: str = faults.CURRENT) -> DataFrame:
    """Labelled faults planted reproducibly in a share of the stored readings."""
    return faults.inject_faults(_readings(spark, folder), p, seed, variant)


def detector_backtest(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Detector results against faults planted in 1% of the stored readings."""
    return faults.detector_backtest(faults.inject_faults(_readings(spark, folder), 0.01, seed))


def incremental_detection(spark: SparkSession, folder: str, cut: int | None = None) -> DataFrame:
    """Continue detection on the readings from seq ``cut`` on, from the state saved before it.

    The state table of the earlier readings is written and read back, the new
    batch is scored from it, and the updated state is upserted as the next
    version (re-running the same batch rewrites the same version).
    """
    readings = _readings(spark, folder)
    if cut is None:
        row = readings.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        cut = (int(row["lo"]) + int(row["hi"]) + 1) // 2 if row["lo"] is not None else 0
    root = work_dir(spark, "incremental_detection")
    upsert.upsert(spark, root, incremental.state_of(readings.filter(F.col("seq") < cut)), ["meter_id"], 0)
    state = upsert.read_latest(spark, root, schemas.METER_STATE)
    anomalies, new_state = incremental.continue_detection(readings.filter(F.col("seq") >= cut), state,
                                                          changed_only=True)
    anomalies = anomalies.persist()
    anomalies.count()
    upsert.upsert(spark, root, new_state, ["meter_id"], 1)
    return anomalies


def ml_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Readings flagged by a model trained on the earlier part of the stored history."""
    # Imported here so that Spark ML loads only for this job.
    from voltscope.operators.learned import learned_anomalies

    return learned_anomalies(_readings(spark, folder))

"""Detection rules applied to readings that carry a baseline (mean, stddev).

The detector checks a two-sided sigma rule first and a failure status second;
the first match wins, so a spike hides a failure on the same reading.  The
documented variants (a fixed voltage limit, graded severities, spike versus
drop labels) are separate operators and leave the defaults alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltscope.schemas import READING_FIELDS

SPIKE = "Voltage Spike"
FAILURE = "Equipment Failure"
DEFAULT_K = 2.5
K_RANGE = (1.5, 4.0)
# Thresholds of the sensitivity report: the documented range in half-sigma steps.
SENSITIVITY_KS = (1.5, 2.0, 2.5, 3.0, 3.5, 4.0)
VOLTAGE_LIMIT = 250.0
# Severity bands of a limit breach, by volts above the limit (inclusive lower bounds).
SEVERITY_BANDS = (("CRITICAL", 100.0), ("ERROR", 50.0), ("WARNING", 20.0))


def check_threshold(k: float) -> float:
    lo, hi = K_RANGE
    if not (lo <= k <= hi):
        raise ValueError(f"threshold k={k} is outside the supported range [{lo}, {hi}]")
    return float(k)


def deviation(voltage: str = "voltage", mean: str = "mean") -> Column:
    return F.abs(F.col(voltage) - F.col(mean))


def spike_condition(k: float, voltage: str = "voltage", mean: str = "mean", stddev: str = "stddev") -> Column:
    """stddev > 0 and |voltage - mean| > k * stddev; NaN never compares true."""
    dev = deviation(voltage, mean)
    return (F.col(stddev) > 0) & ~F.isnan(dev) & (dev > F.lit(k) * F.col(stddev))


def failure_condition(status: str = "status") -> Column:
    """The status contains FAILURE, case-sensitive and untrimmed; null never matches."""
    return F.coalesce(F.col(status).contains("FAILURE"), F.lit(False))


def original_event(prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + f).alias(f) for f in READING_FIELDS])


def classify(df: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """Add anomaly_type, severity, threshold_used and deviation; keep matching rows only."""
    return label_anomalies(df, k).filter(F.col("anomaly_type").isNotNull())


def label_anomalies(df: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """Add anomaly_type, severity, threshold_used and deviation (null where no rule matches)."""
    spike = spike_condition(k)
    fail = failure_condition()
    return df.select(
        "*",
        F.when(spike, F.lit(SPIKE)).when(fail, F.lit(FAILURE)).alias("anomaly_type"),
        F.when(spike, F.lit("ERROR")).when(fail, F.lit("CRITICAL")).alias("severity"),
        F.when(spike, F.lit(float(k))).cast("double").alias("threshold_used"),
        F.when(spike, deviation()).alias("deviation"),
    )


def as_anomaly_events(classified: DataFrame) -> DataFrame:
    """Nest the reading in the event: seq, anomaly_type, severity, original_event, threshold_used, deviation."""
    return classified.select(
        "seq", "anomaly_type", "severity", original_event().alias("original_event"), "threshold_used", "deviation"
    )


def voltage_spikes(stats: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """Readings more than k sigmas from their baseline, in either direction."""
    k = check_threshold(k)
    return stats.filter(spike_condition(k)).select(
        "seq", "meter_id", "timestamp", "voltage", "mean", "stddev", deviation().alias("deviation")
    )


def equipment_failures(readings: DataFrame) -> DataFrame:
    return readings.filter(failure_condition()).select("seq", "meter_id", "timestamp", "status")


def spikes_and_drops(stats: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """Sigma outliers labelled voltage_spike (above the mean) or voltage_drop."""
    k = check_threshold(k)
    return stats.filter(spike_condition(k)).select(
        "seq", "meter_id",
        F.when(F.col("voltage") > F.col("mean"), F.lit("voltage_spike")).otherwise(F.lit("voltage_drop")).alias("anomaly_type"),
        deviation().alias("deviation"),
    )


def threshold_sensitivity(stats: DataFrame, ks: Sequence[float] = SENSITIVITY_KS) -> DataFrame:
    """Spikes and distinct meters per threshold.

    Reduced per meter first (partial aggregation, skew-safe), then once more
    globally; the k values become rows with ``stack`` rather than a join.
    """
    ks = [check_threshold(k) for k in ks]
    per_meter = stats.groupBy("meter_id").agg(
        *[F.count_if(spike_condition(k)).alias(f"c{i}") for i, k in enumerate(ks)]
    )
    totals = per_meter.agg(
        *[F.sum(f"c{i}").alias(f"s{i}") for i in range(len(ks))],
        *[F.count_if(F.col(f"c{i}") > 0).alias(f"m{i}") for i in range(len(ks))],
    )
    pairs = ", ".join(f"cast({k!r} as double), s{i}, m{i}" for i, k in enumerate(ks))
    return totals.select(F.expr(f"stack({len(ks)}, {pairs}) as (k, spikes, meters)")).select(
        "k", F.coalesce("spikes", F.lit(0)).cast("long").alias("spikes"), F.col("meters").cast("long").alias("meters")
    )


def _not_nan_above(col: str, limit: float) -> Column:
    return ~F.isnan(F.col(col)) & (F.col(col) > F.lit(limit))


def severity_band(excess: Column) -> Column:
    expr = None
    for name, bound in SEVERITY_BANDS:
        expr = (F.when(excess >= bound, F.lit(name)) if expr is None else expr.when(excess >= bound, F.lit(name)))
    return expr.otherwise(F.lit("INFO"))


def voltage_limit_breaches(readings: DataFrame, limit: float = VOLTAGE_LIMIT) -> DataFrame:
    return readings.filter(_not_nan_above("voltage", limit)).select(
        "seq", "meter_id", "timestamp", "voltage", (F.col("voltage") - F.lit(limit)).alias("deviation")
    )


def severity_bands(readings: DataFrame, limit: float = VOLTAGE_LIMIT) -> DataFrame:
    breaches = voltage_limit_breaches(readings, limit)
    return breaches.select("seq", "meter_id", "deviation", severity_band(F.col("deviation")).alias("severity"))


def graded_limit_anomalies(readings: DataFrame, limit: float = VOLTAGE_LIMIT) -> DataFrame:
    """Limit breaches graded by excess, then failure statuses; first match wins."""
    breach = _not_nan_above("voltage", limit)
    fail = failure_condition()
    excess = F.col("voltage") - F.lit(limit)
    return readings.filter(breach | fail).select(
        "seq",
        F.when(breach, F.lit("voltage_spike")).otherwise(F.lit("equipment_failure")).alias("anomaly_type"),
        F.when(breach, severity_band(excess)).otherwise(F.lit("CRITICAL")).alias("severity"),
        original_event().alias("original_event"),
        F.when(breach, F.lit(limit)).cast("double").alias("threshold_used"),
        F.when(breach, excess).alias("deviation"),
    )

"""Plant labelled faults in stored readings to backtest the detector.

A row is chosen when a pseudo-random draw from (seed, seq) alone falls below
the share ``p``, so the choice is repeatable and independent of
partitioning.  Half of the chosen rows (a second draw) become voltage spikes
with a voltage drawn from Normal(300, 10) (Box-Muller over two more draws,
kept within 250 to 350 V); the others become equipment failures with status
``FAILURE`` (the older generator used ``FAILURE_CRITICAL`` or
``ERROR_VOLTAGE_SPIKE``).  Draws are 53-bit slices of ``xxhash64``, all
computed in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltscope.operators import baselines, rules

CURRENT = "current"
OLDER = "older"
SPIKE_MEAN, SPIKE_SD = 300.0, 10.0
SPIKE_RANGE = (250.0, 350.0)
_SCALE = float(2 ** 53)


def uniform(seed: int, salt: str, key: str = "seq") -> Column:
    """A draw in [0, 1) that depends only on (seed, salt, key)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col(key))
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_SCALE)


def inject_faults(readings: DataFrame, p: float = 0.01, seed: int = 42, variant: str = CURRENT) -> DataFrame:
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must lie in [0, 1]")
    if variant not in (CURRENT, OLDER):
        raise ValueError(f"unknown variant {variant!r}")
    chosen = uniform(seed, "choose") < F.lit(p)
    spike = chosen & (uniform(seed, "kind") < F.lit(0.5))
    failure = chosen & ~spike
    u1 = F.lit(1.0) - uniform(seed, "normal-1")  # (0, 1]
    u2 = uniform(seed, "normal-2")
    normal = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    lo, hi = SPIKE_RANGE
    spike_voltage = F.least(F.lit(hi), F.greatest(F.lit(lo), F.lit(SPIKE_MEAN) + F.lit(SPIKE_SD) * normal))
    if variant == CURRENT:
        failure_status = F.lit("FAILURE")
    else:
        failure_status = F.when(uniform(seed, "status") < F.lit(0.5), F.lit("FAILURE_CRITICAL")).otherwise(
            F.lit("ERROR_VOLTAGE_SPIKE"))
    return readings.select(
        "seq", "meter_id", "timestamp",
        F.when(spike, spike_voltage).otherwise(F.col("voltage")).alias("voltage"),
        "current", "temperature",
        F.when(failure, failure_status).otherwise(F.col("status")).alias("status"),
        F.when(spike, F.lit("voltage_spike")).when(failure, F.lit("equipment_failure")).otherwise(F.lit("none")).alias("injected"),
    )


def detector_backtest(injected: DataFrame, k: float = rules.DEFAULT_K,
                      width: int | None = None) -> DataFrame:
    """How many injected and clean readings the detector flags, and as what."""
    stats = baselines.cumulative_stats(injected, width=width)
    labelled = rules.label_anomalies(stats, k)
    t = F.col("anomaly_type")
    return labelled.groupBy("injected").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(t.isNotNull()).alias("flagged"),
        F.count_if(t == rules.SPIKE).alias("as_spike"),
        F.count_if(t == rules.FAILURE).alias("as_failure"),
    )

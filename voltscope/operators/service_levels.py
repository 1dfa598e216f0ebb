"""Required service levels of a deployment: latency per window, and recovery after each failure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltscope.functions.series import label, labels_key, micros, usable
from voltscope.operators.metrics import UP, latency_p99

LATENCY_MS = 100.0
RECOVERY_S = 60.0
STREAM_JOB = "flink-jobmanager"


def _liveness(samples: DataFrame, job: str) -> DataFrame:
    """Every liveness sample: its cluster, its time if a failure starts there, and when its series is next up.

    A failure starts at the first sample of zero and ends at the next other
    one.  Of several samples at one time the lowest counts.
    """
    alive = samples.where((F.col("metric") == UP) & (label("job") == job) & usable())
    series = alive.groupBy(labels_key().alias("series"), label("cluster").alias("cluster"), "ts").agg(F.min("value").alias("value"))
    forwards = Window.partitionBy("series", "cluster").orderBy("ts")
    backwards = Window.partitionBy("series", "cluster").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, -1)
    up_again = F.last(F.when(F.col("value") != 0, F.col("ts")), ignorenulls=True).over(backwards)
    known = series.select("*", F.lag("value").over(forwards).alias("before"), up_again.alias("recovered_at"))
    return known.select("cluster", F.when((F.col("value") == 0) & F.coalesce(F.col("before") != 0, F.lit(True)), F.col("ts")).alias("failed_at"), "recovered_at")


def recoveries(samples: DataFrame, job: str = STREAM_JOB) -> DataFrame:
    """Each failure with its recovery: cluster, failed_at, recovered_at (null while the job is still down)."""
    return _liveness(samples, job).where("failed_at is not null")


def service_level_report(samples: DataFrame) -> DataFrame:
    """Per deployment: windows with a 99th-percentile latency, those below 100 ms, failures, and those over within 60 s."""
    latency = latency_p99(samples).select(label("cluster").alias("cluster"), *[c.cast("long").alias(n) for n, c in {
        "latency_windows": F.col("p99").isNotNull(), "latency_met": F.coalesce(F.col("p99") < LATENCY_MS, F.lit(False))}.items()])
    took = micros("recovered_at") - micros("failed_at")
    failures = _liveness(samples, STREAM_JOB).select("cluster", F.col("failed_at").isNotNull().cast("long").alias("failures"),
                                          F.coalesce(took < RECOVERY_S * 1e6, F.lit(False)).cast("long").alias("recovered_in_time"))
    counts = ["latency_windows", "latency_met", "failures", "recovered_in_time"]
    both = latency.unionByName(failures, allowMissingColumns=True).where("cluster is not null")
    return both.groupBy("cluster").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])

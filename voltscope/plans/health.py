"""Pipeline-health jobs over the stored monitoring samples and anomaly records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.config import work_dir
from voltscope.functions.series import label, labels_key
from voltscope.operators import alerts, metrics, service_levels
from voltscope.operators.baselines import span_micros
from voltscope.schemas import METRIC_SAMPLE
from voltscope.sources.tables import read_table


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_samples")


def ingestion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Records per second written to each input-topic partition, per minute."""
    return metrics.ingestion_rate(_samples(spark, folder))


def latency_p99(spark: SparkSession, folder: str) -> DataFrame:
    """99th-percentile latency per five-minute window from histogram buckets."""
    return metrics.latency_p99(_samples(spark, folder))


def service_level_report(spark: SparkSession, folder: str) -> DataFrame:
    """Latency windows and recoveries of each deployment against the required service levels."""
    return service_levels.service_level_report(_samples(spark, folder))


def records_in_out(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.records_in_out(_samples(spark, folder))


def error_rate(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.error_rate(_samples(spark, folder))


def dead_letter_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.dead_letter_backlog(_samples(spark, folder))


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.series_summary(_samples(spark, folder))


def health_levels(spark: SparkSession, folder: str) -> DataFrame:
    s = _samples(spark, folder)
    return metrics.health_levels(metrics.latency_p99(s), metrics.error_rate(s), metrics.dead_letter_backlog(s))


def anomaly_counts(spark: SparkSession, folder: str, every: str = "1 minute") -> DataFrame:
    return metrics.anomaly_counts(read_table(spark, folder, "anomaly_events"), every)


def alert_anomaly_rate(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alert_anomaly_rate(_samples(spark, folder))


def alert_job_down(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alert_job_down(_samples(spark, folder))


def alert_consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alert_consumer_lag(_samples(spark, folder))


# Time range the dashboard shows.
DASHBOARD_RANGE = "15 minutes"


def _last_per_series(df: DataFrame, panel: str, value: str, labels_col, levels=None) -> DataFrame:
    """Reduce a panel's rows to the latest value of each series, graded where the panel has thresholds."""
    keyed = df.select(labels_col.alias("labels"), labels_key(labels_col).alias("_k"), "window_start",
                      F.col(value).cast("double").alias("v"))
    reduced = keyed.groupBy("_k").agg(F.any_value("labels").alias("labels"),
                                      F.max_by("v", "window_start").alias("value"))
    level = metrics.grade(F.col("value"), levels) if levels else F.lit(None).cast("string")
    return reduced.select(F.lit(panel).alias("panel"), "labels", "value", level.alias("level"))


def _map_of(*names: str):
    return F.create_map(*[x for n in names for x in (F.lit(n), F.col(n))])


def dashboard_refresh(spark: SparkSession, folder: str, span: str = DASHBOARD_RANGE) -> DataFrame:
    """Evaluate the seven health panels over the last ``span``, reduce each series and grade it.

    Each deployment (cluster) is observed over its own stretch of time, so
    "now" is that deployment's latest scrape: a one-row-per-deployment
    aggregate joined back on the cluster label (Spark broadcasts it when its
    measured size allows).  The anomaly panel counts records per severity
    over the last ``span`` of reading time.
    """
    span_us = span_micros(span)
    tagged = _samples(spark, folder).withColumn("_cluster", label("cluster"))
    latest = tagged.groupBy("_cluster").agg(F.max("ts").alias("_now"))
    recent_path = work_dir(spark, "dashboard_refresh")
    (tagged.join(latest, "_cluster")
     .filter(F.unix_micros("ts") > F.unix_micros("_now") - F.lit(span_us))
     .select("metric", "labels", "ts", "value")
     .write.parquet(recent_path))
    # The seven panels read the small recent slice, written once to the shared work folder.
    recent = spark.read.schema(METRIC_SAMPLE).parquet(recent_path)
    anomalies = read_table(spark, folder, "anomaly_events")
    ts = F.col("original_event.timestamp")
    last_seen = anomalies.agg(F.max(ts).alias("t")).first()["t"]
    if last_seen is not None:
        anomalies = anomalies.filter(F.unix_micros(ts) > F.lit(int(last_seen.timestamp() * 1e6) - span_us))
    counts = metrics.anomaly_counts(anomalies, every=span).groupBy("severity").agg(
        F.sum("anomalies").cast("double").alias("value"))
    inout = metrics.records_in_out(recent)
    panels = [
        _last_per_series(metrics.ingestion_rate(recent), "ingestion_rate", "rate", F.col("labels")),
        _last_per_series(metrics.latency_p99(recent), "latency_p99", "p99", F.col("labels"), metrics.LATENCY_LEVELS),
        _last_per_series(inout, "records_in", "records_in", _map_of("cluster")),
        _last_per_series(inout, "records_out", "records_out", _map_of("cluster")),
        _last_per_series(metrics.error_rate(recent), "error_rate", "rate", F.col("labels"), metrics.ERROR_RATE_LEVELS),
        counts.select(F.lit("anomaly_counts").alias("panel"), _map_of("severity").alias("labels"), "value",
                      F.lit(None).cast("string").alias("level")),
        _last_per_series(metrics.dead_letter_backlog(recent), "dead_letter_backlog", "backlog",
                         _map_of("cluster", "consumergroup", "partition"), metrics.BACKLOG_LEVELS),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def _reductions(df: DataFrame, panel: str, value: str, labels_col: Column, shown: set[str]) -> DataFrame:
    """One row per series of a panel with the reductions it shows; the others are null."""
    v = F.col("v")
    reductions = {"last": F.max_by(v, F.when(v.isNotNull(), F.col("window_start"))), "max": F.max(v), "sum": F.sum(v)}
    keyed = df.select(labels_col.alias("labels"), labels_key(labels_col).alias("_k"), "window_start", F.col(value).cast("double").alias("v"))
    reduced = keyed.groupBy("_k").agg(
        F.any_value("labels").alias("labels"),
        *[(how if name in shown else F.lit(None).cast("double")).alias(name) for name, how in reductions.items()])
    return reduced.select(F.lit(panel).alias("panel"), "labels", *reductions)


def dashboard_reductions(spark: SparkSession, folder: str) -> DataFrame:
    """Each dashboard series over the whole history as its panel shows it: last value, maximum or sum."""
    samples = _samples(spark, folder)
    inout = metrics.records_in_out(samples)
    panels = [
        _reductions(metrics.ingestion_rate(samples), "ingestion_rate", "rate", F.col("labels"), {"last", "max"}),
        _reductions(metrics.latency_p99(samples), "latency_p99", "p99", F.col("labels"), {"last"}),
        _reductions(inout, "records_in", "records_in", _map_of("cluster"), {"sum"}),
        _reductions(inout, "records_out", "records_out", _map_of("cluster"), {"sum"}),
        _reductions(metrics.error_rate(samples), "error_rate", "rate", F.col("labels"), {"sum"}),
        _reductions(anomaly_counts(spark, folder), "anomaly_counts", "anomalies", _map_of("severity"), {"sum", "last"}),
        _reductions(metrics.dead_letter_backlog(samples), "dead_letter_backlog", "backlog",
                    _map_of("cluster", "consumergroup", "partition"), {"last"}),
    ]
    return reduce(DataFrame.unionByName, panels)

"""Dashboard measures over scraped monitoring samples (metric, labels, ts, value).

Definitions:

* *rate*: within one series and tumbling window, the sum of increases
  between consecutive samples (after a counter reset the new value counts)
  divided by the seconds from the first to the last sample; fewer than two
  samples give no row.  No extrapolation to the window edges.
* *histogram quantile*: the first bucket whose cumulative increase reaches
  q * total, linearly interpolated from the previous bound.
* windows are half-open and aligned to the epoch.

Exact repeated samples count once; where one series has two different
values at the same time, samples are ordered by (time, value).  Each per-window computation is planned
around a single exchange on (metric, series, window): the de-duplication, the
``lag`` and the per-window aggregation all reuse it.  Series-window groups are
bounded by the scrape interval, so no group can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltscope.functions.series import counter_step, label, labels_key, labels_without, micros, usable

TOPIC_OFFSET = "kafka_topic_partition_current_offset"
GROUP_OFFSET = "kafka_consumergroup_current_offset"
RECORDS_IN = "flink_taskmanager_job_task_numRecordsIn"
RECORDS_OUT = "flink_taskmanager_job_task_numRecordsOut"
RECORDS_OUT_ERRORS = "flink_taskmanager_job_task_numRecordsOutErrors"
LATENCY_BUCKET = "flink_taskmanager_job_latency_source_id_latency_bucket"
ANOMALIES_TOTAL = "anomaly_detection_anomalies_total"
ERRORS_TOTAL = "anomaly_detection_error_total"
UP = "up"
INPUT_TOPIC = "sensor-readings"
DEAD_LETTER_TOPIC = "dead-letter-queue"

# Dashboard grading thresholds (inclusive lower bounds of each colour).
LATENCY_LEVELS = (("red", 100.0), ("yellow", 50.0))
ERROR_RATE_LEVELS = (("red", 1.0),)
BACKLOG_LEVELS = (("red", 1000.0), ("yellow", 100.0))


def grade(value: Column, levels) -> Column:
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for name, bound in levels:
        expr = expr.when(value >= bound, F.lit(name))
    return expr.otherwise(F.lit("green"))


def _windowed(samples: DataFrame, every: str) -> DataFrame:
    """Usable samples with series key and window, de-duplicated, one exchange per series-window."""
    s = samples.filter(usable()).select(
        "metric", "labels", labels_key().alias("_sk"), "ts", "value", F.window("ts", every).alias("_w")
    )
    s = s.repartition("metric", "_sk", "_w")
    return s.dropDuplicates(["metric", "_sk", "_w", "ts", "value"])


def counter_increase(samples: DataFrame, every: str) -> DataFrame:
    """Per series and window: summed counter increase, first/last sample time and sample count."""
    s = _windowed(samples, every)
    w = Window.partitionBy("metric", "_sk", "_w").orderBy("ts", "value")
    stepped = s.withColumn("_step", counter_step(F.lag("value").over(w), F.col("value")))
    return stepped.groupBy("metric", "_sk", "_w").agg(
        F.any_value("labels").alias("labels"),
        F.sum("_step").alias("increase"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("samples"),
    ).filter(F.col("samples") >= 2)


def counter_rate(samples: DataFrame, every: str = "1 minute") -> DataFrame:
    """Per-second rate of each counter series per tumbling window."""
    inc = counter_increase(samples, every)
    seconds = (micros("_last") - micros("_first")) / F.lit(1e6)
    return inc.filter(seconds > 0).select(
        "labels", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        (F.col("increase") / seconds).alias("rate"),
    )


def ingestion_rate(samples: DataFrame, every: str = "1 minute") -> DataFrame:
    topic = samples.filter((F.col("metric") == TOPIC_OFFSET) & (label("topic") == INPUT_TOPIC))
    return counter_rate(topic, every)


def error_rate(samples: DataFrame, every: str = "1 minute") -> DataFrame:
    return counter_rate(samples.filter(F.col("metric") == RECORDS_OUT_ERRORS), every)


def histogram_quantile(samples: DataFrame, q: float = 0.99, every: str = "5 minutes", bucket_label: str = "le") -> DataFrame:
    """Quantile per group (labels without the bucket label) and window from cumulative buckets."""
    inc = counter_increase(samples, every)
    le = label(bucket_label)
    bound = F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.try_cast("double"))
    b = inc.select(
        labels_without(bucket_label).alias("_glabels"),
        labels_key(labels_without(bucket_label)).alias("_gk"),
        "_w", bound.alias("bound"), "increase",
    ).filter(F.col("bound").isNotNull())
    group = Window.partitionBy("_gk", "_w")
    ordered = group.orderBy("bound")
    b = b.select(
        "*",
        F.coalesce(F.lag("bound").over(ordered), F.lit(0.0)).alias("_pb"),
        F.coalesce(F.lag("increase").over(ordered), F.lit(0.0)).alias("_pi"),
        F.max(F.when(F.col("bound") == float("inf"), F.col("increase"))).over(group).alias("_total"),
        F.max(F.when(F.col("bound") != float("inf"), F.col("bound"))).over(group).alias("_maxb"),
    ).filter(F.col("_total").isNotNull())
    target = F.lit(q) * F.col("_total")
    chosen = b.filter(F.col("increase") >= target).groupBy("_gk", "_w").agg(
        F.min_by(F.struct("_glabels", "bound", "increase", "_pb", "_pi", "_total", "_maxb"), F.col("bound")).alias("c")
    )
    c = F.col("c")
    tgt = F.lit(q) * c["_total"]
    value = (
        F.when(c["_total"] == 0, F.lit(None).cast("double"))
        .when(c["bound"] == float("inf"), c["_maxb"])
        .otherwise(c["_pb"] + (c["bound"] - c["_pb"]) * (tgt - c["_pi"]) / (c["increase"] - c["_pi"]))
    )
    return chosen.select(
        c["_glabels"].alias("labels"), F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        value.alias("p99" if q == 0.99 else "quantile"),
    )


def latency_p99(samples: DataFrame, every: str = "5 minutes") -> DataFrame:
    return histogram_quantile(samples.filter(F.col("metric") == LATENCY_BUCKET), 0.99, every)


def _latest_per(samples: DataFrame, keys: list[Column], every: str) -> DataFrame:
    """Value of the latest usable sample per keys and window (max_by combines map-side)."""
    s = samples.filter(usable()).select(*keys, F.window("ts", every).alias("_w"), "ts", "value")
    # Two samples of one series at the same time: the larger value counts as the latest.
    latest = F.max_by("value", F.struct("ts", "value"))
    return s.groupBy(*[c for c in s.columns if c not in ("ts", "value")]).agg(latest.alias("latest"))


def records_in_out(samples: DataFrame, every: str = "1 minute") -> DataFrame:
    """Records in and out summed over all tasks of each deployment per window."""
    s = samples.filter(F.col("metric").isin(RECORDS_IN, RECORDS_OUT))
    latest = _latest_per(
        s, [F.col("metric"), labels_key().alias("_sk"), label("cluster").alias("cluster")], every
    )
    return latest.groupBy("cluster", "_w").agg(
        F.sum(F.when(F.col("metric") == RECORDS_IN, F.col("latest"))).alias("records_in"),
        F.sum(F.when(F.col("metric") == RECORDS_OUT, F.col("latest"))).alias("records_out"),
    ).select("cluster", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
             "records_in", "records_out")


def dead_letter_backlog(samples: DataFrame, every: str = "1 minute", topic: str = DEAD_LETTER_TOPIC) -> DataFrame:
    """End offset less committed offset per group and partition of the dead-letter topic, graded."""
    on_topic = samples.filter(label("topic") == topic)
    ends = _latest_per(
        on_topic.filter(F.col("metric") == TOPIC_OFFSET),
        [label("cluster").alias("cluster"), label("partition").alias("partition")], every,
    ).withColumnRenamed("latest", "end_offset")
    committed = _latest_per(
        on_topic.filter(F.col("metric") == GROUP_OFFSET),
        [label("cluster").alias("cluster"), label("consumergroup").alias("consumergroup"),
         label("partition").alias("partition")], every,
    ).withColumnRenamed("latest", "committed_offset")
    joined = committed.join(ends, on=["cluster", "partition", "_w"], how="inner")
    backlog = F.col("end_offset") - F.col("committed_offset")
    return joined.select(
        "cluster", "consumergroup", "partition", F.col("_w.start").alias("window_start"),
        "end_offset", "committed_offset", backlog.alias("backlog"), grade(backlog, BACKLOG_LEVELS).alias("level"),
    )


def series_summary(samples: DataFrame, start=None, stop=None) -> DataFrame:
    """Last non-null value, maximum, sum and sample count of every series.

    Exact repeats are removed by grouping on the whole sample (hash-spread, no
    hot key), then each series is reduced with partial aggregation.
    """
    s = samples
    if start is not None:
        s = s.filter(F.col("ts") >= F.lit(start).cast("timestamp"))
    if stop is not None:
        s = s.filter(F.col("ts") < F.lit(stop).cast("timestamp"))
    distinct = s.groupBy("metric", labels_key().alias("_sk"), "ts", "value").agg(F.any_value("labels").alias("labels"))
    ok = usable()
    return distinct.groupBy("metric", "_sk").agg(
        F.any_value("labels").alias("labels"),
        F.max_by(F.when(ok, F.col("value")), F.when(ok, F.struct("ts", "value"))).alias("last"),
        F.max(F.when(ok, F.col("value"))).alias("max"),
        F.sum(F.when(ok, F.col("value"))).alias("sum"),
        F.count_if(ok).alias("samples"),
    ).select("metric", "labels", "last", "max", "sum", "samples")


def health_levels(latency: DataFrame, errors: DataFrame, backlog: DataFrame) -> DataFrame:
    """Grade latency p99, error rate and dead-letter backlog rows green, yellow or red."""
    lat = latency.select(F.lit("latency_p99").alias("measure"), "labels", "window_start",
                         F.col("p99").alias("value"), grade(F.col("p99"), LATENCY_LEVELS).alias("level"))
    err = errors.select(F.lit("error_rate").alias("measure"), "labels", "window_start",
                        F.col("rate").alias("value"), grade(F.col("rate"), ERROR_RATE_LEVELS).alias("level"))
    bl_labels = F.create_map(F.lit("cluster"), F.col("cluster"), F.lit("consumergroup"), F.col("consumergroup"),
                             F.lit("partition"), F.col("partition"))
    bl = backlog.select(F.lit("dead_letter_backlog").alias("measure"), bl_labels.alias("labels"), "window_start",
                        F.col("backlog").alias("value"), grade(F.col("backlog"), BACKLOG_LEVELS).alias("level"))
    return lat.unionByName(err).unionByName(bl)


def anomaly_counts(anomalies: DataFrame, every: str = "1 minute", start=None, stop=None) -> DataFrame:
    """Anomalies per severity (as written) per tumbling window of the reading time."""
    ts = F.col("original_event.timestamp")
    a = anomalies.filter(ts.isNotNull())
    if start is not None:
        a = a.filter(ts >= F.lit(start).cast("timestamp"))
    if stop is not None:
        a = a.filter(ts < F.lit(stop).cast("timestamp"))
    return a.groupBy("severity", F.window(ts, every).alias("_w")).agg(F.count(F.lit(1)).alias("anomalies")).select(
        "severity", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "anomalies"
    )

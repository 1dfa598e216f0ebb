"""Sustained-condition alerts over metric series.

An alert fires when a condition holds on consecutive samples for a hold
time.  A *run* is a maximal sequence of consecutive true samples of one
series, ordered by time, at most ``max_gap`` apart; a false sample or a
longer gap ends it.  A run whose last sample is at least ``hold`` after its
first gives one row: ``started_at`` (its first sample), ``fired_at`` (the
first sample at least ``hold`` after the start) and ``last_seen_at``.

Runs are found with ``lag`` and a running ``max`` over one window per series;
the grouping that follows reuses the window's partitioning.  A series is one
scrape target sampled at a fixed interval, so its length is bounded by the
observed time span divided by the scrape interval (about 80,000 samples for
two weeks at 15 s) however many deployments are monitored: more data means
more series, not longer ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltscope.functions.series import counter_step, label, labels_key, micros, usable
from voltscope.operators import metrics as M

DEFAULT_MAX_GAP_S = 60


def sustained_runs(df: DataFrame, series: Sequence[str], flag: str, hold_s: float,
                   ts: str = "ts", max_gap_s: float = DEFAULT_MAX_GAP_S, carry: Sequence[str] = (),
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per run of true ``flag`` values lasting at least ``hold_s`` seconds.

    ``tiebreak`` orders samples that share a time (for example by value).
    """
    w = Window.partitionBy(*series).orderBy(ts, *tiebreak)
    prev_ts = F.lag(ts).over(w)
    prev_flag = F.lag(flag).over(w)
    gap = (micros(ts) - micros(prev_ts)) > F.lit(int(max_gap_s * 1e6))
    starts = F.col(flag) & (F.coalesce(~prev_flag, F.lit(True)) | F.coalesce(gap, F.lit(True)))
    marked = df.select(*series, *carry, *tiebreak, ts, flag, starts.alias("_starts"))
    running = Window.partitionBy(*series).orderBy(ts, *tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("_run", F.max(F.when(F.col("_starts"), F.col(ts))).over(running)).filter(F.col(flag))
    fired = F.when(micros(ts) - micros("_run") >= F.lit(int(hold_s * 1e6)), F.col(ts))
    return (
        marked.groupBy(*series, "_run")
        .agg(*[F.any_value(c).alias(c) for c in carry], F.min(fired).alias("fired_at"), F.max(ts).alias("last_seen_at"))
        .filter(F.col("fired_at").isNotNull())
        .select(*series, *carry, F.col("_run").alias("started_at"), "fired_at", "last_seen_at")
    )


def _distinct_series_samples(samples: DataFrame) -> DataFrame:
    s = samples.select("metric", "labels", labels_key().alias("_sk"), "ts", "value")
    return s.repartition("metric", "_sk").dropDuplicates(["metric", "_sk", "ts", "value"])


def alert_job_down(samples: DataFrame, job: str = "flink-jobmanager", hold_s: float = 60) -> DataFrame:
    """Critical: the liveness gauge of the stream job stays at zero for ``hold_s`` seconds."""
    up = samples.filter((F.col("metric") == M.UP) & (label("job") == job))
    s = _distinct_series_samples(up).withColumn("_down", F.coalesce(F.col("value") == 0, F.lit(False)))
    runs = sustained_runs(s, ["metric", "_sk"], "_down", hold_s, carry=["labels"], tiebreak=["value"])
    return runs.select("labels", "started_at", "fired_at", "last_seen_at")


def windowed_rate_at_samples(samples: DataFrame, span_s: float) -> DataFrame:
    """For every sample at time t, the counter rate over its series' samples in (t - span, t]."""
    s = _distinct_series_samples(samples.filter(usable())).withColumn("_pos", micros("ts"))
    # Consecutive samples by (time, value); the rate frame is a range over time alone.
    stepping = Window.partitionBy("metric", "_sk").orderBy("_pos", "value")
    s = s.withColumn("_step", counter_step(F.lag("value").over(stepping), F.col("value")))
    frame = Window.partitionBy("metric", "_sk").orderBy("_pos").rangeBetween(-(int(span_s * 1e6) - 1), 0)
    first_pos = F.min("_pos").over(frame)
    n = F.count(F.lit(1)).over(frame)
    steps = F.sum("_step").over(frame) - F.first("_step").over(frame)
    seconds = (F.col("_pos") - F.col("_first")) / F.lit(1e6)
    out = s.select("metric", "_sk", "labels", "ts", "value", "_pos", first_pos.alias("_first"), n.alias("_n"), steps.alias("_steps"))
    return out.withColumn("rate", F.when((F.col("_n") >= 2) & (seconds > 0), F.col("_steps") / seconds))


def alert_anomaly_rate(samples: DataFrame, threshold: float = 10.0, span_s: float = 300, hold_s: float = 120) -> DataFrame:
    """Warn when a deployment's anomaly rate over five minutes stays above ``threshold`` per second."""
    rates = windowed_rate_at_samples(samples.filter(F.col("metric") == M.ANOMALIES_TOTAL), span_s)
    flagged = rates.withColumn("_high", F.coalesce(F.col("rate") > threshold, F.lit(False)))
    runs = sustained_runs(flagged, ["metric", "_sk"], "_high", hold_s, carry=["labels"], tiebreak=["value"])
    return runs.select("labels", "started_at", "fired_at", "last_seen_at")


def consumer_lag(samples: DataFrame) -> DataFrame:
    """Summed lag (end - committed over partitions) per deployment, consumer group and scrape time.

    End and committed samples meet on (cluster, topic, partition, ts): an
    equi-join whose key includes the scrape time, so no key is hot.
    """
    ok = samples.filter(usable())
    committed = ok.filter(F.col("metric") == M.GROUP_OFFSET).select(
        label("cluster").alias("cluster"), label("consumergroup").alias("consumergroup"),
        label("topic").alias("topic"), label("partition").alias("partition"), "ts", F.col("value").alias("committed"),
    ).dropDuplicates()
    ends = ok.filter(F.col("metric") == M.TOPIC_OFFSET).select(
        label("cluster").alias("cluster"), label("topic").alias("topic"), label("partition").alias("partition"),
        "ts", F.col("value").alias("end"),
    ).dropDuplicates()
    joined = committed.join(ends, on=["cluster", "topic", "partition", "ts"], how="inner")
    return joined.groupBy("cluster", "consumergroup", "ts").agg(F.sum(F.col("end") - F.col("committed")).alias("lag"))


def alert_consumer_lag(samples: DataFrame, threshold: float = 1000.0, hold_s: float = 300) -> DataFrame:
    """Warn when a consumer group's summed lag stays above ``threshold`` records."""
    lag = consumer_lag(samples).withColumn("_high", F.coalesce(F.col("lag") > threshold, F.lit(False)))
    runs = sustained_runs(lag, ["cluster", "consumergroup"], "_high", hold_s)
    return runs.select("cluster", "consumergroup", "started_at", "fired_at", "last_seen_at")

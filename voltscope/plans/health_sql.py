"""SQL statements of what the health jobs return, run by the tests in DuckDB."""

ANOMALY_COUNTS_SQL = """
SELECT severity,
       time_bucket(INTERVAL 1 MINUTE, original_event.timestamp::TIMESTAMP) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, original_event.timestamp::TIMESTAMP) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS anomalies
FROM anomaly_events
WHERE original_event.timestamp IS NOT NULL
GROUP BY ALL
"""

ANOMALY_POINTS_SQL = """
SELECT 'anomalies' AS measurement, meter_id, severity, arg_max(anomaly_type, seq) AS anomaly_type,
       arg_max(voltage, seq) AS voltage, time
FROM (SELECT seq, original_event.meter_id AS meter_id, severity, anomaly_type, original_event.voltage AS voltage,
             date_trunc('millisecond', original_event.timestamp::TIMESTAMP) AS time
      FROM anomaly_events)
GROUP BY meter_id, severity, time
"""

_USABLE = "value IS NOT NULL AND (isfinite(value) OR isinf(value))"

SERIES_SUMMARY_SQL = f"""
SELECT metric, labels, arg_max(value, struct_pack(t := ts, v := value)) FILTER (WHERE {_USABLE}) AS last,
       max(value) FILTER (WHERE {_USABLE}) AS max, sum(value) FILTER (WHERE {_USABLE}) AS sum,
       count(*) FILTER (WHERE {_USABLE}) AS samples
FROM (SELECT DISTINCT metric, labels, ts, value FROM metric_samples)
GROUP BY metric, labels
"""


def _rate_sql(where: str) -> str:
    return f"""
SELECT labels, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       sum(step) / (epoch_us(max(ts)) - epoch_us(min(ts))) * 1e6 AS rate
FROM (SELECT *, CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev ELSE value END AS step
      FROM (SELECT *, lag(value) OVER (PARTITION BY metric, labels, window_start ORDER BY ts, value) AS prev
            FROM (SELECT DISTINCT metric, labels, ts::TIMESTAMP AS ts, value,
                         time_bucket(INTERVAL 1 MINUTE, ts::TIMESTAMP) AS window_start
                  FROM metric_samples WHERE {where} AND {_USABLE})))
GROUP BY metric, labels, window_start
HAVING count(*) >= 2 AND max(ts) > min(ts)
"""


INGESTION_RATE_SQL = _rate_sql(
    "metric = 'kafka_topic_partition_current_offset' AND labels['topic'] = 'sensor-readings'")
ERROR_RATE_SQL = _rate_sql("metric = 'flink_taskmanager_job_task_numRecordsOutErrors'")

RECORDS_IN_OUT_SQL = f"""
SELECT cluster, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       sum(latest) FILTER (WHERE metric = 'flink_taskmanager_job_task_numRecordsIn') AS records_in,
       sum(latest) FILTER (WHERE metric = 'flink_taskmanager_job_task_numRecordsOut') AS records_out
FROM (SELECT metric, labels, labels['cluster'] AS cluster, time_bucket(INTERVAL 1 MINUTE, ts::TIMESTAMP) AS window_start,
             arg_max(value, struct_pack(t := ts, v := value)) AS latest
      FROM metric_samples
      WHERE metric IN ('flink_taskmanager_job_task_numRecordsIn', 'flink_taskmanager_job_task_numRecordsOut') AND {_USABLE}
      GROUP BY ALL)
GROUP BY cluster, window_start
"""

DEAD_LETTER_BACKLOG_SQL = f"""
WITH e AS (SELECT labels['cluster'] AS cluster, labels['partition'] AS partition,
                  time_bucket(INTERVAL 1 MINUTE, ts::TIMESTAMP) AS window_start, arg_max(value, struct_pack(t := ts, v := value)) AS end_offset
           FROM metric_samples
           WHERE metric = 'kafka_topic_partition_current_offset' AND labels['topic'] = 'dead-letter-queue' AND {_USABLE}
           GROUP BY ALL),
     c AS (SELECT labels['cluster'] AS cluster, labels['consumergroup'] AS consumergroup, labels['partition'] AS partition,
                  time_bucket(INTERVAL 1 MINUTE, ts::TIMESTAMP) AS window_start, arg_max(value, struct_pack(t := ts, v := value)) AS committed_offset
           FROM metric_samples
           WHERE metric = 'kafka_consumergroup_current_offset' AND labels['topic'] = 'dead-letter-queue' AND {_USABLE}
           GROUP BY ALL)
SELECT c.cluster, c.consumergroup, c.partition, c.window_start, e.end_offset, c.committed_offset,
       e.end_offset - c.committed_offset AS backlog,
       CASE WHEN e.end_offset - c.committed_offset >= 1000 THEN 'red'
            WHEN e.end_offset - c.committed_offset >= 100 THEN 'yellow' ELSE 'green' END AS level
FROM c JOIN e ON c.cluster = e.cluster AND c.partition = e.partition AND c.window_start = e.window_start
"""


def _increase_sql(where: str, every: str) -> str:
    """Counter increase per series and window (two samples at least), as (metric, labels, window_start, increase)."""
    return f"""
SELECT metric, labels, window_start, sum(step) AS increase
FROM (SELECT *, CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev ELSE value END AS step
      FROM (SELECT *, lag(value) OVER (PARTITION BY metric, labels, window_start ORDER BY ts, value) AS prev
            FROM (SELECT DISTINCT metric, labels, ts::TIMESTAMP AS ts, value,
                         time_bucket(INTERVAL {every}, ts::TIMESTAMP) AS window_start
                  FROM metric_samples WHERE {where} AND {_USABLE})))
GROUP BY metric, labels, window_start
HAVING count(*) >= 2
"""


LATENCY_P99_SQL = f"""
WITH inc AS ({_increase_sql("metric = 'flink_taskmanager_job_latency_source_id_latency_bucket'", "5 MINUTE")}),
b AS (SELECT map_from_entries(list_filter(map_entries(labels), lambda e: e.key <> 'le')) AS glabels, window_start,
             CASE WHEN labels['le'] = '+Inf' THEN 'Infinity'::DOUBLE ELSE TRY_CAST(labels['le'] AS DOUBLE) END AS bound,
             increase
      FROM inc),
o AS (SELECT *, coalesce(lag(bound) OVER w, 0) AS pb, coalesce(lag(increase) OVER w, 0) AS pi,
             max(increase) FILTER (WHERE bound = 'Infinity'::DOUBLE) OVER g AS total,
             max(bound) FILTER (WHERE bound <> 'Infinity'::DOUBLE) OVER g AS maxb
      FROM b WHERE bound IS NOT NULL
      WINDOW w AS (PARTITION BY glabels, window_start ORDER BY bound), g AS (PARTITION BY glabels, window_start)),
c AS (SELECT glabels, window_start, arg_min(struct_pack(bound := bound, increase := increase, pb := pb, pi := pi,
             total := total, maxb := maxb), bound) AS c
      FROM o WHERE total IS NOT NULL AND increase >= 0.99 * total GROUP BY glabels, window_start)
SELECT glabels AS labels, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       CASE WHEN c.total = 0 THEN NULL
            WHEN c.bound = 'Infinity'::DOUBLE THEN c.maxb
            ELSE c.pb + (c.bound - c.pb) * (0.99 * c.total - c.pi) / (c.increase - c.pi) END AS p99
FROM c
"""

HEALTH_LEVELS_SQL = f"""
SELECT 'latency_p99' AS measure, labels, window_start, p99 AS value,
       CASE WHEN p99 IS NULL THEN NULL WHEN p99 >= 100 THEN 'red' WHEN p99 >= 50 THEN 'yellow' ELSE 'green' END AS level
FROM ({LATENCY_P99_SQL})
UNION ALL
SELECT 'error_rate', labels, window_start, rate,
       CASE WHEN rate IS NULL THEN NULL WHEN rate >= 1 THEN 'red' ELSE 'green' END
FROM ({ERROR_RATE_SQL})
UNION ALL
SELECT 'dead_letter_backlog', MAP(['cluster', 'consumergroup', 'partition'], [cluster, consumergroup, partition]),
       window_start, backlog, level
FROM ({DEAD_LETTER_BACKLOG_SQL})
"""


def _runs_sql(source: str, series: str, flag: str, hold_s: int, order: str = "ts", carry: str = "") -> str:
    """Runs of true ``flag`` samples at most 60 s apart lasting ``hold_s``: started_at, fired_at, last_seen_at."""
    carry_sel = f"any_value({carry}) AS {carry}, " if carry else ""
    return f"""
SELECT {series}, {carry_sel}run AS started_at,
       min(ts) FILTER (WHERE epoch_us(ts) - epoch_us(run) >= {hold_s * 1_000_000}) AS fired_at,
       max(ts) AS last_seen_at
FROM (SELECT *, max(CASE WHEN starts THEN ts END) OVER (PARTITION BY {series} ORDER BY {order}
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM (SELECT *, {flag} AND (coalesce(NOT prev_flag, true)
                                  OR coalesce(epoch_us(ts) - epoch_us(prev_ts) > 60000000, true)) AS starts
            FROM (SELECT *, lag(ts) OVER w AS prev_ts, lag({flag}) OVER w AS prev_flag
                  FROM ({source}) WINDOW w AS (PARTITION BY {series} ORDER BY {order}))))
WHERE {flag}
GROUP BY {series}, run
HAVING fired_at IS NOT NULL
"""


ALERT_JOB_DOWN_SQL = f"""
SELECT labels, started_at, fired_at, last_seen_at FROM ({_runs_sql(
    "SELECT *, coalesce(value = 0, false) AS down FROM (SELECT DISTINCT metric, labels, ts::TIMESTAMP AS ts, value "
    "FROM metric_samples WHERE metric = 'up' AND labels['job'] = 'flink-jobmanager')",
    "metric, labels", "down", 60, order="ts, value NULLS FIRST")})
"""

ALERT_CONSUMER_LAG_SQL = f"""
WITH c AS (SELECT DISTINCT labels['cluster'] AS cluster, labels['consumergroup'] AS consumergroup, labels['topic'] AS topic,
                  labels['partition'] AS part, ts::TIMESTAMP AS ts, value AS committed
           FROM metric_samples WHERE metric = 'kafka_consumergroup_current_offset' AND {_USABLE}),
     e AS (SELECT DISTINCT labels['cluster'] AS cluster, labels['topic'] AS topic, labels['partition'] AS part,
                  ts::TIMESTAMP AS ts, value AS end_offset
           FROM metric_samples WHERE metric = 'kafka_topic_partition_current_offset' AND {_USABLE}),
     l AS (SELECT c.cluster, c.consumergroup, c.ts, sum(e.end_offset - c.committed) AS lag
           FROM c JOIN e ON c.cluster = e.cluster AND c.topic = e.topic AND c.part = e.part AND c.ts = e.ts
           GROUP BY ALL)
SELECT cluster, consumergroup, started_at, fired_at, last_seen_at FROM ({_runs_sql(
    "SELECT *, coalesce(lag > 1000, false) AS high FROM l", "cluster, consumergroup", "high", 300)})
"""

ALERT_ANOMALY_RATE_SQL = f"""
WITH s AS (SELECT DISTINCT metric, labels, ts::TIMESTAMP AS ts, value FROM metric_samples
           WHERE metric = 'anomaly_detection_anomalies_total' AND {_USABLE}),
st AS (SELECT *, CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev ELSE value END AS step
       FROM (SELECT *, lag(value) OVER (PARTITION BY metric, labels ORDER BY ts, value) AS prev FROM s)),
fr AS (SELECT *, sum(step) OVER f - first_value(step) OVER f AS steps, min(ts) OVER f AS first_ts, count(*) OVER f AS n
       FROM st WINDOW f AS (PARTITION BY metric, labels ORDER BY ts
                            RANGE BETWEEN INTERVAL 299999999 MICROSECOND PRECEDING AND CURRENT ROW)),
r AS (SELECT *, coalesce(CASE WHEN n >= 2 AND ts > first_ts
                              THEN steps / ((epoch_us(ts) - epoch_us(first_ts)) / 1e6) END > 10, false) AS high
      FROM fr)
SELECT labels, started_at, fired_at, last_seen_at FROM ({_runs_sql("SELECT * FROM r", "metric, labels", "high", 120,
                                                                   order="ts, value")})
"""

"""SQL statements of what the detection jobs return, over the stored tables.

A value is tested for NaN as "neither finite nor infinite", which also catches
NaN encodings that a plain isnan() misses in DuckDB.

These are plain window-function statements of what each job returns; the
tests run them in DuckDB and compare with the Spark jobs, which compute the
same figures with hot-meter splitting.
"""

_STATS = """
  SELECT *, s / n AS mean,
         CASE WHEN q / n - (s / n) * (s / n) > 0 AND (isfinite(q / n - (s / n) * (s / n)) OR isinf(q / n - (s / n) * (s / n)))
              THEN sqrt(q / n - (s / n) * (s / n)) ELSE 0 END AS stddev
  FROM (SELECT *, count(*) OVER w AS n, sum(voltage) OVER w AS s, sum(voltage * voltage) OVER w AS q
        FROM meter_readings WINDOW w AS (PARTITION BY meter_id ORDER BY {order} {frame}))
"""

_CUMULATIVE = _STATS.format(order="timestamp, seq", frame="ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")
_LAST_TEN = _STATS.format(order="timestamp, seq", frame="ROWS BETWEEN 9 PRECEDING AND CURRENT ROW")
_TRAILING_FIVE_MINUTES = _STATS.format(
    order="timestamp", frame="RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW")

_SPIKE = "(stddev > 0 AND abs(voltage - mean) > {k} * stddev AND (isfinite(abs(voltage - mean)) OR isinf(abs(voltage - mean))))"
_FAILURE = "coalesce(contains(status, 'FAILURE'), false)"

_CLASSIFIED = f"""
  SELECT *,
    CASE WHEN {_SPIKE.format(k=2.5)} THEN 'Voltage Spike' WHEN {_FAILURE} THEN 'Equipment Failure' END AS anomaly_type,
    CASE WHEN {_SPIKE.format(k=2.5)} THEN 'ERROR' WHEN {_FAILURE} THEN 'CRITICAL' END AS severity,
    CASE WHEN {_SPIKE.format(k=2.5)} THEN 2.5::DOUBLE END AS threshold_used,
    CASE WHEN {_SPIKE.format(k=2.5)} THEN abs(voltage - mean) END AS deviation
  FROM ({{stats}})
"""

_EVENT = ("struct_pack(meter_id := meter_id, timestamp := timestamp, voltage := voltage, "
          "current := current, temperature := temperature, status := status)")

RUNNING_STATS_SQL = f"SELECT seq, meter_id, n, mean, stddev FROM ({_CUMULATIVE})"
LAST_N_STATS_SQL = f"SELECT seq, meter_id, n, mean, stddev FROM ({_LAST_TEN})"
TRAILING_TIME_STATS_SQL = f"SELECT seq, meter_id, n, mean, stddev FROM ({_TRAILING_FIVE_MINUTES})"

DETECT_ANOMALIES_SQL = f"""
SELECT seq, anomaly_type, severity, {_EVENT} AS original_event, threshold_used, deviation
FROM ({_CLASSIFIED.format(stats=_CUMULATIVE)}) WHERE anomaly_type IS NOT NULL
"""

DETECT_ANOMALIES_LAST_N_SQL = f"""
SELECT seq, meter_id, anomaly_type, severity, threshold_used, deviation
FROM ({_CLASSIFIED.format(stats=_LAST_TEN)}) WHERE anomaly_type IS NOT NULL
"""

DETECT_ANOMALIES_TRAILING_TIME_SQL = f"""
SELECT seq, meter_id, anomaly_type, severity, threshold_used, deviation
FROM ({_CLASSIFIED.format(stats=_TRAILING_FIVE_MINUTES)}) WHERE anomaly_type IS NOT NULL
"""

VOLTAGE_SPIKES_SQL = f"""
SELECT seq, meter_id, timestamp, voltage, mean, stddev, abs(voltage - mean) AS deviation
FROM ({_CUMULATIVE}) WHERE {_SPIKE.format(k=2.5)}
"""

SPIKES_AND_DROPS_SQL = f"""
SELECT seq, meter_id, CASE WHEN voltage > mean THEN 'voltage_spike' ELSE 'voltage_drop' END AS anomaly_type,
       abs(voltage - mean) AS deviation
FROM ({_CUMULATIVE}) WHERE {_SPIKE.format(k=2.5)}
"""

THRESHOLD_SENSITIVITY_SQL = f"""
SELECT k, count(*) FILTER (WHERE stddev > 0 AND abs(voltage - mean) > k * stddev AND (isfinite(abs(voltage - mean)) OR isinf(abs(voltage - mean)))) AS spikes,
       count(DISTINCT meter_id) FILTER (WHERE stddev > 0 AND abs(voltage - mean) > k * stddev AND (isfinite(abs(voltage - mean)) OR isinf(abs(voltage - mean)))) AS meters
FROM ({_CUMULATIVE}) s, (VALUES (1.5::DOUBLE), (2.0), (2.5), (3.0), (3.5), (4.0)) t(k)
GROUP BY k
"""

EQUIPMENT_FAILURES_SQL = f"SELECT seq, meter_id, timestamp, status FROM meter_readings WHERE {_FAILURE}"

VOLTAGE_LIMIT_BREACHES_SQL = """
SELECT seq, meter_id, timestamp, voltage, voltage - 250.0 AS deviation
FROM meter_readings WHERE voltage > 250.0 AND (isfinite(voltage) OR isinf(voltage))
"""

_BAND = ("CASE WHEN {x} >= 100 THEN 'CRITICAL' WHEN {x} >= 50 THEN 'ERROR' "
         "WHEN {x} >= 20 THEN 'WARNING' ELSE 'INFO' END")

SEVERITY_BANDS_SQL = f"""
SELECT seq, meter_id, voltage - 250.0 AS deviation, {_BAND.format(x='voltage - 250.0')} AS severity
FROM meter_readings WHERE voltage > 250.0 AND (isfinite(voltage) OR isinf(voltage))
"""

GRADED_LIMIT_ANOMALIES_SQL = f"""
SELECT seq,
  CASE WHEN voltage > 250.0 AND (isfinite(voltage) OR isinf(voltage)) THEN 'voltage_spike' ELSE 'equipment_failure' END AS anomaly_type,
  CASE WHEN voltage > 250.0 AND (isfinite(voltage) OR isinf(voltage)) THEN {_BAND.format(x='voltage - 250.0')} ELSE 'CRITICAL' END AS severity,
  {_EVENT} AS original_event,
  CASE WHEN voltage > 250.0 AND (isfinite(voltage) OR isinf(voltage)) THEN 250.0::DOUBLE END AS threshold_used,
  CASE WHEN voltage > 250.0 AND (isfinite(voltage) OR isinf(voltage)) THEN voltage - 250.0 END AS deviation
FROM meter_readings WHERE (voltage > 250.0 AND (isfinite(voltage) OR isinf(voltage))) OR {_FAILURE}
"""

METER_STATE_SNAPSHOT_SQL = """
SELECT meter_id, n, s AS sum, q AS sum_sq, s / n AS mean,
       CASE WHEN q / n - (s / n) * (s / n) > 0 AND (isfinite(q / n - (s / n) * (s / n)) OR isinf(q / n - (s / n) * (s / n)))
            THEN sqrt(q / n - (s / n) * (s / n)) ELSE 0 END AS stddev
FROM (SELECT meter_id, count(*) AS n, sum(voltage) AS s, sum(voltage * voltage) AS q
      FROM meter_readings GROUP BY meter_id)
"""

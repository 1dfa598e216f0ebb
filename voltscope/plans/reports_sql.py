"""SQL statements of what the report jobs return, run by the tests in DuckDB."""

from voltscope.plans.detection_sql import _CLASSIFIED, _CUMULATIVE

_OK = "(isfinite(voltage) OR isinf(voltage))"

METER_DAILY_PROFILE_SQL = f"""
SELECT meter_id, timestamp::DATE AS day, count(*) AS readings,
       min(voltage) FILTER (WHERE {_OK}) AS min_voltage,
       avg(voltage) FILTER (WHERE {_OK}) AS mean_voltage,
       max(voltage) FILTER (WHERE {_OK}) AS max_voltage,
       count(*) FILTER (WHERE anomaly_type = 'Voltage Spike') AS spikes,
       count(*) FILTER (WHERE coalesce(contains(status, 'FAILURE'), false)) AS failures,
       count(*) FILTER (WHERE {_OK} AND voltage > 250.0) AS limit_breaches
FROM ({_CLASSIFIED.format(stats=_CUMULATIVE)})
GROUP BY ALL
"""

METER_ID_VARIANTS_SQL = """
SELECT * FROM (
  SELECT lower(trim(meter_id)) AS normalized_id, meter_id, readings,
         count(*) OVER (PARTITION BY lower(trim(meter_id))) AS spellings,
         sum(readings) OVER (PARTITION BY lower(trim(meter_id))) AS total_readings
  FROM (SELECT meter_id, count(*) AS readings FROM meter_readings GROUP BY meter_id))
WHERE spellings > 1
"""

METER_OUTAGE_INTERVALS_SQL = """
SELECT meter_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS duration_s,
       count(*) AS readings, arg_min(seq, (timestamp, seq)) AS first_seq
FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY timestamp, seq)
                - row_number() OVER (PARTITION BY meter_id, is_zero ORDER BY timestamp, seq) AS island
      FROM (SELECT *, voltage = 0.0 AND (isfinite(voltage) OR isinf(voltage)) AS is_zero FROM meter_readings))
WHERE is_zero
GROUP BY meter_id, island
"""

"""voltscope: electricity-meter telemetry analytics on Spark.

Parses meter payloads, keeps per-meter voltage statistics, flags voltage
outliers and equipment failures, publishes and archives the anomalies, and
computes pipeline-health measures (rates, latency percentiles, backlogs and
sustained alerts) over scraped monitoring samples.  Every job is a
DataFrame -> DataFrame function that runs the same on a laptop and on a
cluster; the streaming jobs reuse the batch Column expressions.
"""

__all__ = ["schemas", "config"]

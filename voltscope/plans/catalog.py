"""Every runnable job by name, for the command-line runner."""

from __future__ import annotations

from voltscope.plans import detection, health, ingest, outputs, reports, streams

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (detection, ["running_stats", "last_n_stats", "trailing_time_stats", "detect_anomalies",
                     "detect_anomalies_last_n", "detect_anomalies_trailing_time", "voltage_spikes",
                     "spikes_and_drops", "threshold_sensitivity", "equipment_failures", "voltage_limit_breaches",
                     "severity_bands", "graded_limit_anomalies", "meter_state_snapshot", "inject_faults",
                     "detector_backtest", "incremental_detection", "ml_anomaly_detection"]),
        (ingest, ["parse_readings", "parse_readings_strict", "dead_letters", "anomaly_payloads",
                  "anomaly_payloads_epoch_ms", "detection_summary", "ingest_latency_quantiles", "dead_letter_replay"]),
        (health, ["ingestion_rate", "latency_p99", "records_in_out", "error_rate", "dead_letter_backlog",
                  "series_summary", "health_levels", "anomaly_counts", "alert_anomaly_rate", "alert_job_down",
                  "alert_consumer_lag", "dashboard_refresh", "service_level_report"]),
        (outputs, ["anomaly_archive_demo", "archive_readings_daily", "archive_enriched_readings_daily",
                   "batch_anomaly_detection", "publish_anomalies", "avro_export", "anomaly_points",
                   "retrying_delivery", "anomaly_avro_exchange"]),
        (streams, ["stream_detect", "stream_detect_last_n", "stream_detect_trailing_time", "stream_resume",
                   "stream_anomaly_detection", "ingest_with_dead_letters", "readings_archive_daily",
                   "archive_anomalies_hourly", "stream_fan_out", "stream_anomaly_counts", "anomaly_points_upsert",
                   "stream_detection_summary", "detection_latency_p99", "stream_anomaly_dual_write",
                   "stream_anomaly_incidents", "stream_silent_meters", "stream_stage_metrics", "stream_detection_rebuild"]),
        (reports, ["meter_daily_profile", "late_reading_report", "meter_id_variants", "meter_outage_intervals",
                   "payload_schema_drift", "failures_after_anomalies"]),
    ]
    for name in names
}

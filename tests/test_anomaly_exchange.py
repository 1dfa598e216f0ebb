"""Anomaly records through Avro files, and what does not fit the schema."""

from collections import Counter

import pytest

from voltscope.plans import outputs
from voltscope.sources import avro
from voltscope.sources.tables import read_table


def _fits(row) -> bool:
    event = row.original_event
    whole = event is not None and all(event[c] is not None for c in ("meter_id", "timestamp", "voltage", "current", "temperature"))
    return row.anomaly_type is not None and row.severity in ("INFO", "WARNING", "ERROR", "CRITICAL") and whole


def _text(row) -> str:
    event = row.original_event.asDict()
    event["timestamp"] = event["timestamp"].replace(microsecond=event["timestamp"].microsecond // 1000 * 1000)
    return str((row.anomaly_type, row.severity, event, row.threshold_used, row.deviation))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_fitting_records_come_back_equal(spark, data_root, sf):
    rows = read_table(spark, f"{data_root}/{sf}", "anomaly_events").collect()
    got = outputs.anomaly_avro_exchange(spark, f"{data_root}/{sf}")
    assert Counter(map(_text, got.collect())) == Counter(_text(r) for r in rows if _fits(r))


def test_the_rest_is_set_aside_unchanged(spark, data_root, scratch):
    events = read_table(spark, f"{data_root}/odd", "anomaly_events")
    avro.write_anomalies(events, f"{scratch}/avro", f"{scratch}/quarantine")
    kept = spark.read.schema(events.schema).parquet(f"{scratch}/quarantine").collect()
    assert Counter(map(str, kept)) == Counter(str(r) for r in events.collect() if not _fits(r)) and kept

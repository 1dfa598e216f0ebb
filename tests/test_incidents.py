"""Incidents against a plain scan of all records."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from voltscope.operators import incidents
from voltscope.plans import streams
from voltscope.sinks import upsert
from voltscope.sources.tables import read_stream_table, read_table
from voltscope.streaming import jobs


def _scan(rows, pause=timedelta(minutes=5)):
    found, by_meter = [], {}
    for row in rows:
        event = row.original_event
        if event and event.meter_id is not None and event.timestamp is not None:
            by_meter.setdefault(event.meter_id, []).append((event.timestamp, row.severity))
    for meter, records in by_meter.items():
        records.sort(key=lambda r: r[0])
        runs = [[records[0]]]
        for record in records[1:]:
            if record[0] - runs[-1][-1][0] > pause:
                runs.append([])
            runs[-1].append(record)
        for run in runs:
            known = [incidents.SEVERITIES.index(s) for _, s in run if s in incidents.SEVERITIES]
            found.append((meter, run[0][0], run[-1][0], len(run), incidents.SEVERITIES[max(known)] if known else None))
    return sorted(found, key=lambda r: r[:2])


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2])


def test_incidents_equal_a_plain_scan(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        rows = read_table(spark, folder, "anomaly_events").collect()
        assert _sorted(streams.stream_anomaly_incidents(spark, folder)) == _scan(rows)


def test_any_order_and_split_give_the_same_incidents(spark, scratch, monkeypatch):
    # Made-up records: dense enough that late ones join incidents, over many batches and a snapshot.
    monkeypatch.setattr(upsert, "COMPACT_EVERY", 3)
    draw = random.Random(4)
    rows = [(draw.choice(["a", "b", None]), draw.randrange(0, 40_000, 20), draw.choice([*incidents.SEVERITIES, "critical", None])) for _ in range(400)]
    rows += [("a", 300 * i, "INFO") for i in range(100, 130)] + [("a", 21_600, "INFO"), ("a", 21_900, "ERROR")]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "seq long, meter string, at long, severity string")
    event = F.struct(F.col("meter").alias("meter_id"), F.timestamp_seconds("at").alias("timestamp"), *[F.lit(None).cast("double").alias(c) for c in ("voltage", "current", "temperature")], F.lit(None).cast("string").alias("status"))
    table = table.select("seq", F.lit("x").alias("anomaly_type"), "severity", event.alias("original_event"), F.lit(None).cast("double").alias("threshold_used"), F.lit(None).cast("double").alias("deviation"))
    expected = _scan(table.collect())
    for slices in (1, 8):
        source, base = f"{scratch}/source{slices}", f"{scratch}/{slices}"
        for part in range(slices):
            table.where(F.pmod(F.xxhash64("seq"), F.lit(slices)) == part).coalesce(1).write.mode("append").parquet(source)
        jobs.anomaly_incidents(read_stream_table(spark, source, "anomaly_events", max_files_per_trigger=1), f"{base}/table", f"{base}/checkpoint")
        assert len(upsert.versions(spark, f"{base}/table")) == slices
        assert _sorted(incidents.incidents(incidents.fold(upsert.read_parts(spark, f"{base}/table", incidents.PARTS)))) == expected

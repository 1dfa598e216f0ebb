"""Silences against a plain scan of each meter's reading times."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from voltscope.operators import silences
from voltscope.plans import streams
from voltscope.sinks import upsert
from voltscope.sources.tables import read_stream_table, read_table
from voltscope.streaming import jobs


def _scan(readings, limit=timedelta(hours=24)):
    times = {}
    for row in readings.select("meter_id", "timestamp").collect():
        times.setdefault(row.meter_id, set()).add(row.timestamp)
    newest, found = max((max(of) for of in times.values()), default=None), []
    for meter, seen in times.items():
        seen = sorted(seen)
        found += [(meter, a, b) for a, b in zip(seen, seen[1:]) if b - a > limit]
        if newest - seen[-1] > limit:
            found.append((meter, seen[-1], None))
    return sorted(found, key=lambda row: row[:2])


def _rows(found):
    return sorted((tuple(row) for row in found.collect()), key=lambda row: row[:2])


def test_silences_equal_a_plain_scan(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        found = _rows(streams.stream_silent_meters(spark, folder))
        assert found and found == _scan(read_table(spark, folder, "meter_readings"))


def test_late_and_repeated_readings_in_any_split(spark, scratch, monkeypatch):
    # Made-up readings: sparse times in whole hours, so that many pauses are exactly the limit.
    monkeypatch.setattr(upsert, "COMPACT_EVERY", 2)
    draw = random.Random(7)
    rows = [(draw.choice("abcd"), 3600 * draw.randrange(-300, 900)) for _ in range(160)] + [("e", 0), ("e", 86_400), ("f", 3600 * 899), ("f", 3600 * 899)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "seq long, meter_id string, at long")
    table = table.select("seq", "meter_id", F.timestamp_seconds("at").alias("timestamp"), *[F.lit(None).cast("double").alias(c) for c in ("voltage", "current", "temperature")], F.lit(None).cast("string").alias("status"))
    source, base, withdrawn = f"{scratch}/source", f"{scratch}/job", 0
    before = []
    for part in range(6):
        # Each slice restarts the job from its checkpoint.
        table.where(F.pmod(F.xxhash64("seq"), F.lit(6)) == part).coalesce(1).write.mode("append").parquet(source)
        arrived = read_stream_table(spark, source, "meter_readings")
        jobs.silent_meters(arrived, f"{base}/table", f"{base}/checkpoint")
        found = _rows(silences.silences(upsert.read_parts(spark, f"{base}/table", silences.PRESENCES)))
        assert found == _scan(spark.read.parquet(source))
        withdrawn += len(set(before) - set(found))
        before = found
    assert withdrawn


def test_no_readings_no_silences(spark):
    none = spark.createDataFrame([], "meter_id string, timestamp timestamp")
    assert silences.silences(silences.presences(none)).count() == 0

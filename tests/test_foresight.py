"""Failures that follow anomalies, against a direct search."""

from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from voltscope.operators import foresight
from voltscope.sources.tables import read_table


def _search(rows, within=timedelta(hours=24)):
    """(readings, followed, expected) per class, from (meter, time, class)."""
    failures = defaultdict(list)
    for meter, time, kind in rows:
        if kind == "Equipment Failure":
            failures[meter].append(time)
    readings, followed, per_meter = Counter(), Counter(), defaultdict(Counter)
    for times in failures.values():
        times.sort()
    for meter, time, kind in rows:
        at = bisect_right(failures[meter], time)
        hit = at < len(failures[meter]) and failures[meter][at] - time <= within
        readings[kind] += 1
        followed[kind] += hit
        per_meter[meter][kind] += 1
        per_meter[meter][True] += hit
    expected = Counter()
    for counts in per_meter.values():
        hits, total = counts[True], sum(n for kind, n in counts.items() if kind is not True)
        for kind, n in counts.items():
            if kind is not True:
                expected[kind] += n * hits / total
    return {kind: (n, followed[kind], pytest.approx(expected[kind])) for kind, n in readings.items()}


def test_limits_of_the_day_after(spark):
    # Made-up readings: exactly a day before a failure, a second more, and at the same time.
    day = 86_400
    rows = [("m", 0, None), ("m", -1, None), ("m", day, "Equipment Failure"), ("m", day, "Voltage Spike"), ("n", day - 5, None)]
    table = spark.createDataFrame(rows, "meter_id string, s long, anomaly_type string").withColumn("timestamp", F.timestamp_seconds("s"))
    found = {(r.meter_id, r.s, r.anomaly_type): r.followed for r in foresight.followed_by_failure(table).collect()}
    assert [key for key, followed in found.items() if followed] == [("m", 0, None)] and len(found) == 5

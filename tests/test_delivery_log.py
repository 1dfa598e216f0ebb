"""Several sinks of one job: each retries, fails and resumes on its own."""

from collections import Counter

import pytest

from voltscope.operators import baselines, rules
from voltscope.plans import streams
from voltscope.sinks import delivery_log
from voltscope.sources import payloads, replay
from voltscope.sources.tables import read_stream_table, read_table
from voltscope.streaming import jobs

FIELDS = ["seq", "meter_id", "timestamp", "voltage", "anomaly_type", "severity"]


def _text(rows) -> Counter:
    return Counter(str(tuple(row)) for row in rows)


def _expected(spark, messages) -> Counter:
    """Both sinks' contents stated directly: all anomalies, and per meter, severity and time the latest."""
    readings = payloads.lenient_readings(messages, keep=("seq",))
    found = rules.classify(baselines.cumulative_stats(readings, order=("seq",))).select(*FIELDS).collect()
    points = {(r.meter_id, r.severity, r.timestamp): r for r in sorted(found, key=lambda r: r.seq)}
    return _text(("topic", *r) for r in found) + _text(("points", *r) for r in points.values())


def test_both_sinks_hold_every_anomaly(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = streams.stream_anomaly_dual_write(spark, folder).select("sink", *FIELDS).collect()
    assert _text(got) == _expected(spark, read_table(spark, folder, "reading_messages"))


class Failing:
    """A sink that writes half of its rows and fails on the given attempts."""

    def __init__(self, sink, attempts):
        self.sink, self.attempts, self.calls = sink, attempts, 0

    def __call__(self, rows, batch_id):
        self.calls += 1
        if self.calls in self.attempts:
            self.sink(rows.where("seq % 2 = 0"), batch_id)
            raise OSError("store not reached")
        self.sink(rows, batch_id)


def test_failures_and_restarts_lose_and_repeat_nothing(spark, data_root, scratch):
    messages = read_table(spark, f"{data_root}/sf0.001", "reading_messages")
    bounds = replay.seq_bounds(messages, 4)
    topic = Failing(delivery_log.topic_sink(f"{scratch}/topics"), {1, 2, 6})
    points = Failing(delivery_log.point_sink(f"{scratch}/points"), {2, 3, 4})
    for done, upto in ((0, 1), (1, 4)):
        replay.write_slices(messages, f"{scratch}/source", bounds, done, upto)
        source = read_stream_table(spark, f"{scratch}/source", "reading_messages", max_files_per_trigger=1)
        jobs.live_detection(source, f"{scratch}/anomalies", f"{scratch}/checkpoint", {"topic": topic, "points": points}, f"{scratch}/dead_letters")
    got = delivery_log.delivered(spark, f"{scratch}/topics", f"{scratch}/points").select("sink", *FIELDS).collect()
    assert _text(got) == _expected(spark, messages)
    log = delivery_log.log_of(spark, f"{scratch}/checkpoint_log", "topic").orderBy("batch").collect()
    assert [(r.batch, r.outcome, r.attempts) for r in log] == [(0, "delivered", 3), (1, "delivered", 1), (2, "delivered", 1), (3, "delivered", 2)]


def test_a_refusing_sink_does_not_stop_the_other(spark, scratch):
    # Made-up rows.
    rows = spark.range(5).selectExpr("id as seq", "'m' as meter_id")
    got = []

    def refuses(batch, batch_id):
        raise ConnectionError("closed for good")

    sinks = {"open": lambda batch, batch_id: got.extend(r.seq for r in batch.collect()), "closed": refuses}
    waits = []
    deliver = lambda: delivery_log.deliver_to_each(rows, 7, sinks, f"{scratch}/log", f"{scratch}/dead", sleep=waits.append)
    assert deliver() == {"open": "delivered", "closed": "refused"}
    assert deliver() == {}
    assert sorted(got) == list(range(5)) and waits == pytest.approx([0.1, 0.2, 0.4])
    dead = spark.read.parquet(f"{scratch}/dead/closed").collect()
    assert sorted(r.seq for r in dead) == list(range(5)) and {(r.sink, r.error) for r in dead} == {("closed", "ConnectionError: closed for good")}


@pytest.mark.parametrize("step", [1, 65_536])
def test_stretches_hold_as_many_readings_whatever_the_step_of_seq(spark, monkeypatch, step):
    monkeypatch.setattr(baselines, "NUMBER_WIDTH", 100)
    rows = spark.range(1000).selectExpr(f"id * {step} + 5 as seq")
    width = baselines.arrival_width(rows)
    sizes = [r["count"] for r in rows.groupBy(baselines.stretch_of(rows, "seq", width)).count().collect()]
    assert len(sizes) in (10, 11) and max(sizes) <= 101
    assert baselines.arrival_width(rows.limit(0)) == 100

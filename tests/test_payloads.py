import json
import math
import re

import pytest
from pyspark.sql import functions as F
from voltscope.plans import ingest
from voltscope.sinks.landing import land_once
from voltscope.sources import payloads

# Made-up payloads: one well-formed reading and damaged variants of it.
BASE = {"meter_id": "meter-0001", "timestamp": 1706729400123, "voltage": 240.0, "current": 10.0,
        "temperature": 25.0, "status": "FAILURE"}


def _msgs(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq long, value string")


def _variant(**change):
    d = dict(BASE)
    for k, v in change.items():
        if v is _DROP:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


_DROP = object()

CASES = [
    # (payload, lenient (voltage, status, meter_id) or None, strict accepted, dead-letter field)
    (_variant(), (240.0, "FAILURE", "meter-0001"), True, None),
    (_variant(firmware="fw-1"), (240.0, "FAILURE", "meter-0001"), True, None),
    (_variant(status=_DROP), (240.0, None, "meter-0001"), True, None),
    (_variant(status=None), (240.0, None, "meter-0001"), True, None),
    (_variant(voltage="240.5"), (240.5, "FAILURE", "meter-0001"), False, "voltage"),
    (_variant(voltage=None), (0.0, "FAILURE", "meter-0001"), False, "voltage"),
    (_variant(voltage="abc"), (0.0, "FAILURE", "meter-0001"), False, "voltage"),
    (_variant(voltage=[1]), (0.0, "FAILURE", "meter-0001"), False, "voltage"),
    (_variant(voltage=True), (1.0, "FAILURE", "meter-0001"), False, "voltage"),
    (_variant(meter_id=None), (240.0, "FAILURE", "null"), False, "meter_id"),
    (_variant(timestamp=1706729400123.9), (240.0, "FAILURE", "meter-0001"), False, "timestamp"),
    (_variant(voltage=_DROP), None, False, "voltage"),
    (json.dumps({"meterId": "meter-0001", **{k: v for k, v in BASE.items() if k != "meter_id"}}), None, False, "meter_id"),
    ("{bad", None, False, None),
    ("[1]", None, False, None),
    ("", None, False, None),
    (None, None, False, None),
    ('{"meter_id": "a", "timestamp": 5, "voltage": NaN, "current": 1, "temperature": 1}', None, False, None),
    ('{"meter_id": "a", "meter_id": "b", "timestamp": 5, "voltage": 1, "current": 1, "temperature": 1}',
     (1.0, None, "b"), True, None),
]


def test_payload_cases(spark):
    msgs = _msgs(spark, [c[0] for c in CASES])
    lenient = {r.seq: r for r in payloads.lenient_readings(msgs).collect()}
    strict = {r.seq: r for r in payloads.strict_readings(msgs).collect()}
    dead = {r.seq: r for r in payloads.dead_letters(msgs).collect()}
    for i, (_, want, accepted, field) in enumerate(CASES):
        if want is None:
            assert i not in lenient, i
        else:
            r = lenient[i]
            assert (r.voltage, r.status, r.meter_id) == want, (i, r)
        assert (i in strict) == accepted, i
        assert (i in dead) == (not accepted), i
        if not accepted:
            assert dead[i].field == field, (i, dead[i])
            assert dead[i].code == "VALIDATION_ERROR" and dead[i].reason
    assert str(lenient[0].timestamp) == "2024-01-31 19:30:00.123000"
    assert str(lenient[10].timestamp) == "2024-01-31 19:30:00.123000"


def test_split_laws(spark, data_root):
    folder = f"{data_root}/sf0.01"
    msgs = ingest.read_table(spark, folder, "reading_messages")
    strict = ingest.parse_readings_strict(spark, folder)
    lenient = ingest.parse_readings(spark, folder)
    dead = ingest.dead_letters(spark, folder)
    total = msgs.count()
    s, d = strict.count(), dead.count()
    assert s + d == total
    assert strict.join(dead, "seq").count() == 0
    joined = strict.alias("s").join(lenient.alias("l"), "seq")
    assert joined.count() == s
    cols = ["meter_id", "timestamp", "voltage", "current", "temperature", "status"]
    differ = joined.filter(" OR ".join(f"NOT (s.{c} <=> l.{c})" for c in cols))
    assert differ.count() == 0
    # repartitioning changes nothing
    again = payloads.lenient_readings(msgs.repartition(7))
    assert again.exceptAll(lenient).count() == 0 and lenient.exceptAll(again).count() == 0


def _event(spark, ts="2024-01-31 19:30:00.123", voltage=240.0, deviation=None):
    row = ("Equipment Failure", "CRITICAL", ("meter-0001", ts, voltage, 10.0, 25.0, "FAILURE"), None, deviation)
    df = spark.createDataFrame([row], "anomaly_type string, severity string, original_event struct<meter_id:string,"
                                      "timestamp:string,voltage:double,current:double,temperature:double,status:string>,"
                                      " threshold_used double, deviation double")
    return df.withColumn("original_event", F.col("original_event").withField(
        "timestamp", F.to_timestamp(F.col("original_event.timestamp"))))


def test_summary_and_latency(spark, data_root):
    folder = f"{data_root}/sf0.01"
    s = ingest.detection_summary(spark, folder).first()
    assert s.events_processed == s.readings_parsed + s.unreadable
    assert s.readings_parsed == ingest.parse_readings(spark, folder).count()
    q = ingest.ingest_latency_quantiles(spark, folder)
    assert q.agg(F.sum("readings")).first()[0] == s.readings_parsed
    assert q.filter(F.col("p50") > F.col("p99")).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_odd_inputs_parse(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    assert ingest.parse_readings(spark, folder).count() >= ingest.parse_readings_strict(spark, folder).count()


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_latency_quantiles_within_rank_error(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    parsed = payloads.lenient_readings(ingest.read_table(spark, folder, "reading_messages"),
                                       keep=("kafka_partition", "broker_time"))
    values = parsed.select("kafka_partition", F.to_date("broker_time").alias("day"),
                           ((F.unix_micros("broker_time") - F.unix_micros("timestamp")) / 1000.0).alias("v"))
    q = ingest.ingest_latency_quantiles(spark, folder)
    j = values.join(q, ["kafka_partition", "day"])
    checks = j.groupBy("kafka_partition", "day", "readings", "p50", "p99").agg(
        F.count_if(F.col("v") < F.col("p50")).alias("lt50"), F.count_if(F.col("v") <= F.col("p50")).alias("le50"),
        F.count_if(F.col("v") < F.col("p99")).alias("lt99"), F.count_if(F.col("v") <= F.col("p99")).alias("le99"),
        F.count(F.lit(1)).alias("n"))
    for r in checks.collect():
        assert r.n == r.readings
        for lt, le, target in ((r.lt50, r.le50, 0.5), (r.lt99, r.le99, 0.99)):
            assert lt / r.n <= target + 0.001 and le / r.n >= target - 0.001, (r, target)


# Number text as Java's double parser reads it, including its NaN and Infinity spellings.
_NUMBER_TEXT = re.compile(r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)\s*$")


def _reject_constant(name):
    raise ValueError(name)


def _lenient_reference(value):
    """The lenient rules stated directly in Python, one payload at a time."""
    if value is None:
        return None
    try:
        doc = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(doc, dict) or any(k not in doc for k in ("meter_id", "timestamp", "voltage", "current", "temperature")):
        return None

    def number(v):
        if isinstance(v, bool):
            return 1.0 if v else 0.0
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, str) and _NUMBER_TEXT.match(v):
            return float(v)
        return 0.0

    def millis(v):
        if isinstance(v, bool):
            return 1 if v else 0
        if isinstance(v, int):
            return v
        if isinstance(v, float):
            return int(v)
        if isinstance(v, str) and _NUMBER_TEXT.match(v):
            if re.match(r"^\s*[+-]?\d+\s*$", v):
                return int(v)
            f = float(v)
            return int(f) if math.isfinite(f) else 0
        return 0

    mid = doc["meter_id"]
    status = doc.get("status")
    return {
        "meter_id": "null" if mid is None else mid,
        "ms": millis(doc["timestamp"]),
        "voltage": number(doc["voltage"]), "current": number(doc["current"]), "temperature": number(doc["temperature"]),
        "status": status,
    }


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_lenient_parse_matches_reference_decoder(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    msgs = ingest.read_table(spark, folder, "reading_messages").select("seq", "value").collect()
    want = {m.seq: r for m in msgs if (r := _lenient_reference(m.value)) is not None}
    got = {r.seq: r for r in ingest.parse_readings(spark, folder)
           .withColumn("ms", F.unix_millis("timestamp")).collect()}
    assert set(got) == set(want)

    def same(a, b):
        return (a != a and b != b) or a == b

    for seq, w in want.items():
        g = got[seq]
        if isinstance(w["meter_id"], str):
            assert g.meter_id == w["meter_id"], seq
        assert g.ms == w["ms"], seq
        for f in ("voltage", "current", "temperature"):
            assert same(g[f], w[f]), (seq, f, g[f], w[f])
        if w["status"] is None or isinstance(w["status"], str):
            assert g.status == w["status"], seq
        else:
            assert g.status is not None, seq


def _strict_reference(value):
    """(accepted, first failing field) under the strict rules, stated directly in Python."""
    if value is None:
        return False, None
    try:
        doc = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return False, None
    if not isinstance(doc, dict):
        return False, None

    def is_number(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)

    checks = [
        ("meter_id", "meter_id" in doc and isinstance(doc["meter_id"], str)),
        ("timestamp", "timestamp" in doc and isinstance(doc["timestamp"], int) and not isinstance(doc["timestamp"], bool)
         and re.search(r'"timestamp"\s*:\s*-?\d+\s*[,}]', value) is not None),
        ("voltage", "voltage" in doc and is_number(doc["voltage"])),
        ("current", "current" in doc and is_number(doc["current"])),
        ("temperature", "temperature" in doc and is_number(doc["temperature"])),
        ("status", doc.get("status") is None or isinstance(doc["status"], str)),
    ]
    for field, ok in checks:
        if not ok:
            return False, field
    return True, None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_strict_split_matches_reference_validator(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    msgs = ingest.read_table(spark, folder, "reading_messages").select("seq", "value").collect()
    want = {m.seq: _strict_reference(m.value) for m in msgs}
    accepted = {r.seq for r in ingest.parse_readings_strict(spark, folder).select("seq").collect()}
    dead = {r.seq: r.field for r in ingest.dead_letters(spark, folder).select("seq", "field").collect()}
    for seq, (ok, field) in want.items():
        assert (seq in accepted) == ok, (seq, field)
        if not ok:
            assert dead[seq] == field, (seq, dead[seq], field)


def _json_number(v):
    if v is None:
        return None
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    return v


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_payload_encoding_matches_reference_encoder(spark, data_root, sf):
    from decimal import Decimal

    folder = f"{data_root}/{sf}"
    events = {r.seq: r for r in ingest.read_table(spark, folder, "anomaly_events").collect()}
    encoded = {r.seq: r.value for r in ingest.anomaly_payloads(spark, folder).collect()}
    assert set(encoded) == set(events)
    for seq, text in encoded.items():
        e = events[seq]
        ev = e.original_event
        micros = int(round(ev.timestamp.timestamp() * 1_000_000))
        want = {
            "anomalyType": e.anomaly_type, "severity": e.severity,
            "originalEvent": {"meterId": ev.meter_id, "timestamp": Decimal(micros) / Decimal(1_000_000),
                              "voltage": _json_number(ev.voltage), "current": _json_number(ev.current),
                              "temperature": _json_number(ev.temperature), "status": ev.status},
            "thresholdUsed": _json_number(e.threshold_used), "deviation": _json_number(e.deviation),
        }
        got = json.loads(text, parse_float=Decimal)
        assert list(got) == list(want) and list(got["originalEvent"]) == list(want["originalEvent"])
        assert re.search(r'"timestamp":-?\d+\.\d{9}[,}]', text), text
        for key in ("anomalyType", "severity", "thresholdUsed", "deviation"):
            g, w = got[key], want[key]
            assert (g == w) if not isinstance(w, float) else float(g) == w, (seq, key, g, w)
        for key, w in want["originalEvent"].items():
            g = got["originalEvent"][key]
            assert (g == w) if not isinstance(w, float) else float(g) == w, (seq, key, g, w)


def test_text_after_the_object_is_a_dead_letter(spark):
    good = _variant()
    rows = [(1, good), (2, good + " xyz"), (3, good + good), (4, f"{good}, {good}"), (5, f" {good}\n"), (6, "")]
    messages = spark.createDataFrame(rows, "seq long, value string")
    assert sorted(r.seq for r in payloads.lenient_readings(messages).select("seq").collect()) == [1, 5]
    assert sorted(r.seq for r in payloads.dead_letters(messages).select("seq").collect()) == [2, 3, 4, 6]


def test_far_off_timestamps_give_readings(spark):
    # Microseconds sent as milliseconds, and the year 2300.
    millis = [1706729400123000, 10413792000000, -99999999999999]
    messages = spark.createDataFrame([(i, _variant(timestamp=ms)) for i, ms in enumerate(millis)], "seq long, value string")
    for readings in (payloads.lenient_readings(messages), payloads.strict_readings(messages)):
        assert [r[0] for r in readings.orderBy("seq").select(F.unix_millis("timestamp")).collect()] == millis


def test_text_that_closes_the_frame_is_a_dead_letter(spark):
    # Made-up payloads that end the list they are parsed in, or only hold brackets.
    good = _variant(status="[1]],")
    breaking = [good + tail for tail in ('],"z":[0', '],"payload":[' + good, '],"whole":[0', "],[", "}", "]")]
    assert [r.seq for r in payloads.lenient_readings(_msgs(spark, [good, *breaking])).collect()] == [0]
    assert sorted(r.seq for r in payloads.dead_letters(_msgs(spark, [good, *breaking])).collect()) == list(range(1, 7))


def _repaired_reference(value):
    """The payload with the certain repairs made, or as it was."""
    try:
        doc = json.loads(value, parse_constant=_reject_constant)
    except (TypeError, ValueError):
        return value
    if not isinstance(doc, dict):
        return value
    if "meter_id" not in doc and "meterId" in doc:
        doc["meter_id"] = doc["meterId"]
    for field in ("timestamp", "voltage", "current", "temperature"):
        if isinstance(doc.get(field), str) and re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?", doc[field], re.ASCII):
            doc[field] = json.loads(doc[field])
    return json.dumps(doc)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_replayed_letters_equal_strict_readings_of_repaired_payloads(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    letters = ingest.dead_letters(spark, folder).collect()
    repaired = spark.createDataFrame([(r.seq, _repaired_reference(r.value)) for r in letters], "seq long, value string")
    expected = {r.seq: str(r) for r in payloads.strict_readings(repaired).collect()}
    got = ingest.dead_letter_replay(spark, folder)
    assert sorted(r.seq for r in got.collect()) == sorted(r.seq for r in letters)
    assert {r.seq: str(r) for r in got.where("recovered").drop("recovered").collect()} == expected and expected
    assert got.where("not recovered and (meter_id is not null or timestamp is not null or voltage is not null)").count() == 0


def test_landing_twice_adds_nothing(spark, scratch):
    rows = spark.range(10).withColumnRenamed("id", "seq")
    for part in (rows.where("seq < 6"), rows, rows):
        land_once(part, f"{scratch}/table")
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/table").collect()) == list(range(10))

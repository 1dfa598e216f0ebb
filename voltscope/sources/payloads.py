"""Decode raw topic payloads (JSON text) into typed readings.

Each payload is parsed once into a Variant (``try_parse_json``), which keeps
the JSON type of every value; invalid JSON (truncated text, bare NaN) gives
null.  A repeated key resolves to its last occurrence
(``spark.sql.variant.allowDuplicateKeys``, set by :func:`voltscope.config.configure`).

Two modes share the decoding:

* lenient -- the coercions of the original job's JSON reader: numbers sent as
  text are parsed, booleans become 1/0, null and unreadable values become 0,
  a null meter id becomes the text ``null``, fractional timestamps are
  truncated.  Only a payload that is not a JSON object, or lacks one of the
  five required keys, gives no reading.
* strict -- schema validation: meter_id a string, timestamp a JSON integer,
  voltage/current/temperature JSON numbers, status a string or null.  Every
  rejected payload becomes a dead letter naming the first failing field.

All of it is Column expressions, so decoding runs inside whole-stage codegen
and is the same for batch and streaming inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltscope.config import configure
from voltscope.schemas import READING_FIELDS

REQUIRED = ("meter_id", "timestamp", "voltage", "current", "temperature")
NUMERIC = ("voltage", "current", "temperature")
FIELD_ORDER = REQUIRED + ("status",)
DEAD_LETTER_CODE = "VALIDATION_ERROR"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Epoch milliseconds that Spark timestamps can hold: 64 bits of microseconds, about 290,000 years either way.
_MAX_MS = (2**63 - 1) // 1000
_MIN_MS = -_MAX_MS


def _decoded(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed document, its type and each field (as Variant) with its JSON type."""
    configure(messages.sparkSession)
    # The parser ignores text after the first value.  Inside a list with a key after it, such text breaks the
    # list or makes it longer.  Text that closes the list itself has a bracket too many, which an object does not allow.
    framed = F.try_parse_json(F.concat(F.lit('{"payload":['), F.col(value), F.lit('],"whole":1}')))
    balanced = F.when(F.col(value).contains("]"), F.try_parse_json(F.concat(F.lit('{"payload":'), F.col(value), F.lit("}"))).isNotNull()).otherwise(True)
    whole = F.variant_get("_framed", "$.whole", "variant").isNotNull() & F.variant_get("_framed", "$.payload[1]", "variant").isNull() & balanced
    doc = F.when(whole, F.variant_get("_framed", "$.payload[0]", "variant"))
    out = messages.select("*", framed.alias("_framed")).select(*messages.columns, doc.alias("_doc"))
    fields = [F.variant_get(F.col("_doc"), f"$.{f}", "variant").alias(f"_v_{f}") for f in FIELD_ORDER]
    # A parsed document is an object exactly when its text starts with "{".
    is_obj = F.col("_doc").isNotNull() & F.col(value).rlike(r"^[ \t\r\n]*\{")
    out = out.select("*", is_obj.alias("_obj"), *fields)
    return out.select("*", *[F.schema_of_variant(F.col(f"_v_{f}")).alias(f"_t_{f}") for f in FIELD_ORDER])


def _is_object() -> Column:
    return F.coalesce(F.col("_obj"), F.lit(False))


def _present(f: str) -> Column:
    return F.col(f"_v_{f}").isNotNull()


def _type(f: str) -> Column:
    return F.col(f"_t_{f}")


def _is_integer(f: str) -> Column:
    return _type(f).isin(*_INTEGER_TYPES)


def _is_number(f: str) -> Column:
    t = _type(f)
    return t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _as_text(f: str) -> Column:
    return F.variant_get(F.col(f"_v_{f}"), "$", "string")


def _in_range_ms(ms: Column) -> Column:
    return ms.between(F.lit(_MIN_MS), F.lit(_MAX_MS))


def _lenient_double(f: str) -> Column:
    t = _type(f)
    return (
        F.when(_is_number(f), F.variant_get(F.col(f"_v_{f}"), "$", "double"))
        .when(t == "STRING", F.coalesce(_as_text(f).try_cast("double"), F.lit(0.0)))
        .when(t == "BOOLEAN", F.when(F.variant_get(F.col(f"_v_{f}"), "$", "boolean"), 1.0).otherwise(0.0))
        .otherwise(F.lit(0.0))
    )


def _lenient_millis() -> Column:
    f = "timestamp"
    t = _type(f)
    text = _as_text(f)
    whole = F.try_variant_get(F.col(f"_v_{f}"), "$", "double").try_cast("long")
    return (
        F.when(_is_integer(f), F.variant_get(F.col(f"_v_{f}"), "$", "long"))
        .when(_is_number(f), F.coalesce(F.try_variant_get(F.col(f"_v_{f}"), "$", "long"), whole))
        .when(t == "STRING", F.coalesce(text.try_cast("long"), text.try_cast("double").try_cast("long"), F.lit(0)))
        .when(t == "BOOLEAN", F.when(F.variant_get(F.col(f"_v_{f}"), "$", "boolean"), 1).otherwise(0))
        .otherwise(F.lit(0))
        .cast("long")
    )


def _lenient_meter_id() -> Column:
    t = _type("meter_id")
    return (
        F.when(t == "VOID", F.lit("null"))
        .when(t.startswith("ARRAY") | t.startswith("OBJECT"), F.lit(""))
        .otherwise(_as_text("meter_id"))
    )


def _status() -> Column:
    t = _type("status")
    return F.when(t.isNull() | (t == "VOID"), F.lit(None).cast("string")).otherwise(_as_text("status"))


def _rows_where(df: DataFrame, keep: Column, cols: list[Column]) -> DataFrame:
    """Rows of ``cols`` where ``keep`` holds, parsing every payload once.

    All outputs and the condition are computed in one projection, where the
    parsed document is a shared subexpression.  The rows are then emitted by
    a 0-or-1 element generator over those computed columns: unlike a filter,
    it cannot be pushed below the projection, where it would re-parse the
    JSON once per predicate.
    """
    projected = df.select(*cols, keep.alias("_keep"))
    names = [c for c in projected.columns if c != "_keep"]
    rows = F.when(F.col("_keep"), F.array(F.struct(*[F.col(c) for c in names])))
    return projected.select(F.inline(rows))


def _reading(ms: Column, meter_id: Column, numbers: dict[str, Column]) -> list[Column]:
    return [
        meter_id.alias("meter_id"),
        F.timestamp_millis(ms).alias("timestamp"),
        *[numbers[f].alias(f) for f in NUMERIC],
        _status().alias("status"),
    ]


def _readable(ms: Column) -> Column:
    """Whether the lenient reader accepts a payload."""
    return reduce(lambda so_far, f: so_far & _present(f), REQUIRED, _is_object()) & _in_range_ms(ms)


def lenient_readings(messages: DataFrame, keep: tuple[str, ...] = ("seq",), value: str = "value") -> DataFrame:
    """Typed readings from the payloads the lenient reader accepts; others give no row."""
    ms = _lenient_millis()
    numbers = {f: _lenient_double(f) for f in NUMERIC}
    return _rows_where(_decoded(messages, value), _readable(ms), [F.col(c) for c in keep] + _reading(ms, _lenient_meter_id(), numbers))


def reading_times(messages: DataFrame, keep: tuple[str, ...] = ("seq",), value: str = "value") -> DataFrame:
    """Only the ``timestamp`` of each reading that :func:`lenient_readings` gives."""
    ms = _lenient_millis()
    return _rows_where(_decoded(messages, value), _readable(ms), [*[F.col(c) for c in keep], F.timestamp_millis(ms).alias("timestamp")])


def _json_type(value: Column) -> Column:
    """The JSON type of a parsed value; whole numbers written without fraction or exponent are integers."""
    kind = F.schema_of_variant(value)
    beyond_long = kind.startswith("DECIMAL") & kind.endswith(",0)") & (F.abs(F.try_variant_get(value, "$", "double")) >= 2.0**63)
    return (
        F.when(kind.isin(*_INTEGER_TYPES) | beyond_long, "integer")
        .when(kind.isin("DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), "number")
        .when(kind == "VOID", "null")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise(F.lower(kind))
    )


MISSING = "missing"
EXPECTED_TYPES = {
    "meter_id": ("string",), "timestamp": ("integer",), **dict.fromkeys(NUMERIC, ("integer", "number")), "status": ("string", "null", MISSING),
}


def field_types(messages: DataFrame, keep: tuple[str, ...] = ("seq",), value: str = "value") -> DataFrame:
    """Every top-level ``field`` of every payload that is an object, with its JSON ``type``.

    A field of the agreed schema that a payload lacks has the type ``missing``.
    """
    d = _decoded(messages, value)
    document = F.when(_is_object(), F.variant_get("_doc", "$", "map<string,variant>"))
    found = F.transform(F.map_entries(document), lambda e: F.struct(e["key"].alias("field"), _json_type(e["value"]).alias("type")))
    absent = F.array(*[F.when(~_present(f), F.struct(F.lit(f).alias("field"), F.lit(MISSING).alias("type"))) for f in FIELD_ORDER])
    return d.select(*keep, F.inline(F.concat(found, F.array_compact(absent))))


def _failing_field() -> Column:
    """First field that is missing or of the wrong JSON type; null for non-objects."""
    checks = {
        "meter_id": _type("meter_id") == "STRING",
        "timestamp": _is_integer("timestamp")
        & _in_range_ms(F.try_variant_get(F.col("_v_timestamp"), "$", "long")),
        "voltage": _is_number("voltage"),
        "current": _is_number("current"),
        "temperature": _is_number("temperature"),
        "status": _type("status").isNull() | _type("status").isin("VOID", "STRING"),
    }
    expr = None
    for f in FIELD_ORDER:
        ok = F.coalesce(checks[f], F.lit(False))
        expr = F.when(~ok, F.lit(f)) if expr is None else expr.when(~ok, F.lit(f))
    return expr


def _reason(value: str) -> Column:
    field = F.col("_field")
    found = F.coalesce(F.col("_failing_type"), F.lit("missing"))
    expected = (
        F.when(field == "meter_id", F.lit("a JSON string"))
        .when(field == "timestamp", F.lit("a JSON integer of epoch milliseconds"))
        .when(field == "status", F.lit("a JSON string or null"))
        .otherwise(F.lit("a JSON number"))
    )
    return (
        F.when(F.col(value).isNull(), F.lit("payload is null"))
        .when(F.col("_doc").isNull(), F.lit("payload is not valid JSON"))
        .when(~_is_object(), F.concat(F.lit("payload is not a JSON object but "), F.schema_of_variant(F.col("_doc"))))
        .when(F.col("_failing_type").isNull(), F.concat(F.lit("required field "), field, F.lit(" is missing")))
        .otherwise(F.concat(F.lit("field "), field, F.lit(" must be "), expected, F.lit(", got "), found))
    )


def validated(messages: DataFrame, value: str = "value") -> DataFrame:
    """Every message with ``_accepted``, ``_field`` and ``_reason`` plus the strict reading columns."""
    return _judged(_decoded(messages, value), messages.columns, value)


#: A JSON number and nothing else.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def _mended(d: DataFrame) -> DataFrame:
    """Read the key ``meterId`` where ``meter_id`` is missing, and numbers that were sent as text."""
    fields = {"meter_id": F.coalesce("_v_meter_id", F.variant_get("_doc", "$.meterId", "variant"))}
    for f in ("timestamp", *NUMERIC):
        text = F.when(_type(f) == "STRING", _as_text(f))
        fields[f] = F.when(text.rlike(JSON_NUMBER), F.try_parse_json(text)).otherwise(F.col(f"_v_{f}"))
    d = d.withColumns({f"_v_{f}": column for f, column in fields.items()})
    return d.withColumns({f"_t_{f}": F.schema_of_variant(f"_v_{f}") for f in fields})


def repaired(letters: DataFrame, keep: tuple[str, ...] = ("seq",), value: str = "value") -> DataFrame:
    """Judge rejected payloads again after repairing what is certain.

    One row per payload: ``recovered`` and, where it is true, the reading.  The
    documented key ``meterId`` stands in for a missing ``meter_id``, and a text
    that is exactly a number counts as that number.
    """
    v = _judged(_mended(_decoded(letters, value)), letters.columns, value)
    reading = [F.when(F.col("_accepted"), F.col(f"_reading.{c}")).alias(c) for c in READING_FIELDS]
    judged = v.select(*keep, F.col("_accepted").alias("recovered"), "_accepted", F.struct(*READING_FIELDS).alias("_reading"))
    return judged.select(*keep, "recovered", *reading)


def _judged(d: DataFrame, columns: list[str], value: str) -> DataFrame:
    d = d.withColumn("_field", F.when(_is_object(), _failing_field()))
    failing_type = F.lit(None).cast("string")
    for f in FIELD_ORDER:
        failing_type = F.when(F.col("_field") == f, _type(f)).otherwise(failing_type)
    d = d.withColumn("_failing_type", failing_type)
    d = d.withColumn("_accepted", _is_object() & F.col("_field").isNull())
    numbers = {f: F.try_variant_get(F.col(f"_v_{f}"), "$", "double") for f in NUMERIC}
    ms = F.try_variant_get(F.col("_v_timestamp"), "$", "long")
    return d.select(
        *columns, "_accepted", "_field",
        F.when(~F.col("_accepted"), _reason(value)).alias("_reason"),
        *_reading(ms, _as_text("meter_id"), numbers),
    )


def strict_readings(messages: DataFrame, keep: tuple[str, ...] = ("seq",), value: str = "value") -> DataFrame:
    """Typed readings from the payloads that pass schema validation."""
    v = validated(messages, value)
    cols = [F.col(c) for c in (*keep, "meter_id", "timestamp", *NUMERIC, "status")]
    return _rows_where(v, F.col("_accepted"), cols)


def dead_letters(messages: DataFrame, keep: tuple[str, ...] = ("seq",), value: str = "value") -> DataFrame:
    """Every rejected payload, unchanged, with code, first failing field and reason."""
    v = validated(messages, value)
    cols = [*[F.col(c) for c in keep], F.col(value).alias("value"), F.lit(DEAD_LETTER_CODE).alias("code"),
            F.col("_field").alias("field"), F.col("_reason").alias("reason")]
    return _rows_where(v, ~F.col("_accepted"), cols)


def routed(messages: DataFrame, keep: tuple[str, ...] = ("seq",), value: str = "value") -> DataFrame:
    """Every message once, with ``accepted`` and, for rejects, code/field/reason: one pass for both outputs."""
    v = validated(messages, value)
    return v.select(
        *keep, F.col(value).alias("value"), F.col("_accepted").alias("accepted"),
        F.when(~F.col("_accepted"), F.lit(DEAD_LETTER_CODE)).alias("code"),
        F.col("_field").alias("field"), F.col("_reason").alias("reason"),
        "meter_id", "timestamp", *NUMERIC, "status",
    )

"""Field types of payloads against a plain JSON reader."""

import json

import pytest
from voltscope.sources import payloads
from voltscope.sources.tables import read_table

AGREED = {"meter_id": {"string"}, "timestamp": {"integer"}, "voltage": {"integer", "number"}, "current": {"integer", "number"},
          "temperature": {"integer", "number"}, "status": {"string", "null", "missing"}}


def _refuse(name):
    raise ValueError(name)


def _types(text):
    """(field, type) of a payload's fields; nothing for what is no object."""
    if text is None:
        return {}
    try:
        doc = json.loads(text, parse_constant=_refuse, parse_int=lambda t: ("integer",), parse_float=lambda t: ("number",))
    except ValueError:
        return {}
    if not isinstance(doc, dict):
        return {}
    names = {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object"}
    return dict.fromkeys(AGREED, "missing") | {k: v[0] if isinstance(v, tuple) else names[type(v)] for k, v in doc.items()}


def test_odd_fields_keep_their_type(spark):
    # Made-up payloads: escapes, repeated keys, large and fractional whole numbers, names like other paths.
    texts = ['{"a.b": 1, "\\u0061": 1.0, "$": 100.0, "x": 1e2, "x": [1]}', '{"big": 123456789012345678901, "": -0, "meter_id status": "s", "o": {}}', "[1]", "{bad", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "seq long, value string")
    got = {(r.seq, r.field, r.type) for r in payloads.field_types(rows).collect()}
    assert got == {(i, *found) for i, text in enumerate(texts) for found in _types(text).items()}

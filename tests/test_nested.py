"""Nested JSON as parent and child tables, compared with a walk over the parsed text."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from farebox.operators.nested import append_nested, nested_tables, nested_values, table_values


def escape(name):
    return name.replace("~", "~0").replace("/", "~1")


def walk(value, table, row, parent=None, column=""):
    """Table, row, parent row, column, kind and content of every value."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from walk(inner, table, row, parent, f"{column}/{escape(name)}")
    elif isinstance(value, list):
        for number, inner in enumerate(value):
            yield from walk(inner, f"{table}{column}/*", f"{row}{column}/{number}", row)
    else:
        kind = {str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        text = value if kind == "string" else str(value).lower() if kind == "boolean" else None
        yield table, row, parent, column[1:], kind, text, float(value) if kind == "number" else None


def stored(tables):
    return {tuple(r) for name, table in tables.items() for r in table_values(table, name).drop("document").collect()}


# Made-up documents with odd field names and mixed types.
FIRST = [{"title": "a", "by": [{"name": "x", "of": {"born": 1900}}, {"name": None}], "tags": [["u", "v"], [], [1.5]], "e": {}},
         {"Title": "other case", "a/b": 1, "m~n": True, "": "nameless", "_row_path": "taken", "price": "12"}]
SECOND = [{"title": 7, "price": 12.25, "never seen": [[{"deep": [0, -1e300]}]]}]


def test_tables_hold_every_value_and_grow_with_new_fields(spark, tmp_path):
    want = set()
    for start, load in ((0, FIRST), (10, SECOND)):
        rows = [(start + n, "t", f"/{start + n}", json.dumps(r)) for n, r in enumerate(load)]
        records = spark.createDataFrame(rows, "document long, table_name string, row_path string, text string")
        values = nested_values(records.withColumn("value", F.parse_json("text"))).checkpoint()
        tables = append_nested(values, str(tmp_path))
        want |= {v for n, r in enumerate(load) for v in walk(r, "t", f"/{start + n}")}
        assert stored(tables) == want
    assert set(tables) == {"t", "t/by/*", "t/tags/*/*", "t/never seen/*/*/deep/*"}
    assert tables["t"].count() == 3 and "price" in tables["t"].columns
    authors = nested_tables(spark, str(tmp_path))["t/by/*"]
    assert [r._position for r in authors.orderBy("_position").collect()] == [0, 1]

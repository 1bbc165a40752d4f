"""Titles, labels, JSON values and URLs against expected results written out by hand."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from ticketlake.functions.json_text import as_python_text, as_written, marked_fields
from ticketlake.operators.clean import rounded_int, truncated_int


def applied(spark, rule, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(rule(F.col("v")).alias("r")).collect()]


# Made-up message bodies: value text in JSON, as Python prints it, and as written.
JSON_VALUES = [
    ('"5E3"', "5E3", "5E3"),
    ('"true"', "true", "true"),
    ("true", "True", "true"),
    ("null", None, None),
    ("-3", "-3", "-3"),
    ("12.0", "12.0", "12.0"),
    ("12.50", "12.5", "12.50"),
    ("12345678.0", "12345678.0", "12345678.0"),
    ("1.5e-7", "0.00000015", "1.5e-7"),
    ("2E3", "2000.0", "2E3"),
    ('"a \\": 5, b"', 'a ": 5, b', 'a ": 5, b'),
    ('{"x": 1, "y": "z"}', '{"x":1,"y":"z"}', '{"x":1,"y":"z"}'),
]


def test_strings_that_look_like_fields_stay(spark):
    texts = ['\\": 5,', '\\\\": 5,', 'a": 5, "b": true}', "\\", "C:\\\\", '"']
    bodies = [json.dumps({"k": text, "n": 5, "last\\": True}) for text in texts]
    fields = [{"k": text, "n": "5", "last\\": "True"} for text in texts]
    assert applied(spark, lambda v: F.transform_values(marked_fields(v), lambda _, x: as_python_text(x)), bodies) == fields


@pytest.mark.parametrize("rule,column", [(as_python_text, 1), (as_written, 2)])
def test_json_values(spark, rule, column):
    bodies = [f'{{"k": {row[0]}, "n" : 1}}' for row in JSON_VALUES]
    assert applied(spark, lambda v: rule(marked_fields(v)["k"]), bodies) == [row[column] for row in JSON_VALUES]


def test_only_whole_json_objects_count(spark):
    # Made-up broken message bodies.
    bodies = ['{"a":1} trailing', '{"a":1}{"b":2}', "{'a':1}", '{"a":NaN}', '{"a":012}', "[1]", "null", "", "{bad", None]
    assert applied(spark, marked_fields, bodies) == [None] * len(bodies)


def test_numbers_in_texts(spark):
    texts = ["12.0", "241.5", " 7 ", "1e2", "240d", "12f", "0x1", "NaN", "", "240,5", None]
    assert applied(spark, truncated_int, texts) == [12, 241, 7, 100] + [None] * 7
    assert applied(spark, rounded_int, texts) == [12, 242, 7, 100] + [None] * 7

"""Tests comparing strict JSON and CSV parsing with Python's standard library. All malformed inputs are synthetic."""

import csv
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeward.frames import to_struct_type, create_local_df
from lakeward.functions.json_fields import parse_json_page, with_json_object
from lakeward.functions.text import utf8_repaired
from tests.awkward_tables import MALFORMED_JSON

SCHEMA = "s string, n double, i bigint, b boolean"

SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**65), 2**65),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=4),
    st.sampled_from(
        ["1", "-1.5e3", "true", "null", "{}", "[1]", "NaN", "Infinity", '"']
    ),
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.just("s"), children),
    max_leaves=3,
)
OBJECTS = st.dictionaries(
    st.sampled_from(["s", "n", "i", "b", "S", "error", "pair"]), VALUES
)


@st.composite
def damaged(draw, documents):
    """Generate a JSON string that is either intact or has a substring removed or replaced."""
    text = json.dumps(draw(documents), ensure_ascii=False)
    if draw(st.booleans()):
        return text
    start = draw(st.integers(0, len(text)))
    end = draw(st.integers(start, len(text)))
    return (
        text[:start]
        + draw(st.sampled_from(["", " ", ",", "]", "}", '"', "x", "{}"]))
        + text[end:]
    )


def get_expected_fields(document: dict) -> tuple:
    s, n, i, b = (document.get(name) for name in "snib")
    return (
        s if type(s) is str else None,
        float(n) if type(n) in (int, float) else None,
        i if type(i) is int and -(2**63) <= i < 2**63 else None,
        b if type(b) is bool else None,
    )


def loaded(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def evaluated(spark, column_fn, values, data_type="string") -> list:
    df = create_local_df(spark, [(value,) for value in values], f"c {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("c"))).collect()]


def collect_parsed_objects(spark, json_strings, schema: str) -> list:
    df = create_local_df(spark, [(text,) for text in json_strings], "c string")
    parsed_df = with_json_object(df, "fields", F.col("c"), to_struct_type(schema))
    assert parsed_df.columns == ["c", "fields"]
    return [row.fields for row in parsed_df.collect()]


def assert_parsing_matches_python(spark, json_strings):
    documents = map(loaded, json_strings)
    expected = [
        get_expected_fields(document) if isinstance(document, dict) else None
        for document in documents
    ]
    assert collect_parsed_objects(spark, json_strings, SCHEMA) == expected


@settings(max_examples=20, deadline=None)
@given(st.lists(damaged(OBJECTS), min_size=20, max_size=40))
def test_object_parsing_matches_python(spark, json_strings):
    assert_parsing_matches_python(spark, json_strings)


def test_malformed_and_edge_case_object_parsing_matches_python(spark):
    edge_cases = [
        '{"s":"a","s":"b"}',
        '{"\\u0073":1}',
        '{"s":1e999,"n":1e999}',
        '{"i":1.0,"n":01}',
        '\t{"s" : "" }\r\n',
    ]
    assert_parsing_matches_python(spark, MALFORMED_JSON + edge_cases)


def test_schema_supports_nested_fields(spark):
    schema = "tags array<string>, inner struct<n: bigint>, day date"
    json_strings = [
        '{"tags":["a"],"inner":{"n":1},"day":"2025-03-01"}',
        '{"tags":"a","inner":[],"day":1}',
    ]
    valid_row, mistyped_row = collect_parsed_objects(spark, json_strings, schema)
    assert (valid_row.tags, valid_row.inner.n, str(valid_row.day)) == (
        ["a"],
        1,
        "2025-03-01",
    )
    assert mistyped_row == (None, None, None)


def get_expected_page(page) -> list | None:
    if isinstance(page, list) and all(isinstance(row, dict) for row in page):
        return [get_expected_fields(row) for row in page]
    if isinstance(page, dict) and all(
        isinstance(column_values, list) for column_values in page.values()
    ):
        if len({len(column_values) for column_values in page.values()}) <= 1:
            return [
                get_expected_fields(dict(zip(page, row))) for row in zip(*page.values())
            ]
    return None


PAGES = st.one_of(
    st.lists(OBJECTS | SCALARS, max_size=2),
    st.dictionaries(st.sampled_from("snibx"), st.lists(VALUES, min_size=1, max_size=2)),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(damaged(PAGES), min_size=20, max_size=40))
def test_page_parsing_matches_python(spark, json_strings):
    expected = [get_expected_page(loaded(text)) for text in json_strings]
    assert (
        evaluated(
            spark,
            lambda col: parse_json_page(col, to_struct_type(SCHEMA)),
            json_strings,
        )
        == expected
    )


@settings(max_examples=10, deadline=None)
@given(st.lists(st.binary(max_size=6), min_size=20, max_size=50))
def test_invalid_utf8_replacement_matches_python(spark, values):
    assert evaluated(spark, utf8_repaired, values, "binary") == [
        value.decode(errors="replace") for value in values
    ]


def test_parsers_reject_wrapper_injection_and_tolerate_duplicate_keys(spark):
    schema = to_struct_type("id string, category string")
    object_cases = {
        '{"id":"a"},null]} junk': None,
        '{"id":"a"},null],"pair":[{"id":"b"}': None,
        '{"id":"a"},{"end":true}]}': None,
        '{"id":"a","category":{"x":1,"x":2}}': ("a", None),
        '{"id":"a","id":"b"}': ("b", None),
    }
    json_df = create_local_df(spark, zip(object_cases), "text string")
    assert (
        dict(with_json_object(json_df, "record", F.col("text"), schema).collect())
        == object_cases
    )
    page_cases = {
        '[{"id":"a"}],null]}<html>': None,
        '{"id":["a"]},null]}': None,
        '{"id":["a"],"extra":[{"x":1,"x":2}]}': [("a", None)],
        '{"id":["a"],"id":["b"]}': [("b", None)],
    }
    json_df = create_local_df(spark, zip(page_cases), "text string")
    assert (
        dict(json_df.select("text", parse_json_page(F.col("text"), schema)).collect())
        == page_cases
    )

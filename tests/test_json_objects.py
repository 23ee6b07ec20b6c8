"""Tests for strict JSON parsing. The malformed inputs are synthetic."""

import json

from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tapehouse.functions.json_objects import (
    IDENTIFIER,
    NUMBER_ROWS,
    TEXT,
    nested_field,
    number,
    with_json_fields,
)
from tests.support import frame, collect_tuples


def read(spark, texts, **fields):
    df = frame(spark, "n INT, text STRING", enumerate(texts))
    return [
        row[2:]
        for row in sorted(
            collect_tuples(with_json_fields(df, "text", fields)), key=lambda row: row[0]
        )
    ]


def parse_literals(spark, field, literals):
    rows = read(
        spark,
        [f'{{"a": {literal}, "b": 1}}' for literal in literals],
        a=field,
        b=number("INT"),
    )
    assert all(
        is_object and b == 1 for is_object, _, b in rows
    ), "a bad value must cost only its own field"
    return {literal: a for literal, (_, a, _) in zip(literals, rows)}


def test_accepts_only_a_single_well_formed_object(spark):
    valid = [
        "{}",
        ' \n{"a": 1}\r\n',
        '{"a": {"k": 1, "k": 2}}',
        '{"_length": "x", "_rejected": 1, "_whole": 2}',
    ]
    invalid = [
        None,
        "",
        "null",
        "7",
        '"a"',
        "[]",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1,}',
        '{"a": 1}}',
        '{"a": 1} x',
    ]
    invalid += [
        '{"a": 1},{"a": 2}',
        '{"a": 1}]}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"z": 01}',
        '{"z": "\\q"}',
        '{"z": "\t"}',
    ]
    rows = read(spark, valid + invalid, a=number("INT"))
    assert [is_object for is_object, _ in rows] == [True] * len(valid) + [False] * len(
        invalid
    )
    assert all(a is None for _, a in rows[len(valid) :])


def test_number_field_requires_a_number_that_fits_the_type(spark):
    integers = {
        "-7": -7,
        "7.0": 7,
        "7.5": None,
        "2147483648": None,
        '"7"': None,
        "true": None,
        "[7]": None,
        "null": None,
    }
    assert parse_literals(spark, number("INT"), integers) == integers
    doubles = {
        "7": 7.0,
        "1.5e2": 150.0,
        "0.1": 0.1,
        '"NaN"': None,
        '"Infinity"': None,
        '""': None,
        "{}": None,
    }
    assert parse_literals(spark, number("DOUBLE"), doubles) == doubles


def test_text_field_requires_a_string(spark):
    cases = {
        '"x"': "x",
        '""': "",
        '"12"': "12",
        '"true"': "true",
        '"[a]"': "[a]",
        '"\\u00e9"': "é",
    }
    cases |= dict.fromkeys(["12", "-1.5E+3", "true", "[1]", '{"a": "x"}', "null"])
    assert parse_literals(spark, TEXT, cases) == cases


def test_identifier_field_accepts_string_or_integer(spark):
    long_id = "123456789012345678901234"
    cases = {
        "7": "7",
        '"7"': "7",
        '"7.5"': "7.5",
        '"7-1"': "7-1",
        long_id: long_id,
        "7.5": None,
        "false": None,
        "[7]": None,
    }
    assert parse_literals(spark, IDENTIFIER, cases) == cases


def test_invalid_number_row_becomes_null_at_same_index(spark):
    cases = {
        "[[1, null], [], null]": [[1.0, None], [], None],
        '[[1, null], [2, "3"], 4, {"a": 1}, [[5]], [6.5], null]': [
            [1.0, None],
            None,
            None,
            None,
            None,
            [6.5],
            None,
        ],
        '"none"': None,
        "{}": None,
    }
    assert parse_literals(spark, NUMBER_ROWS, cases) == cases


def test_parses_nested_objects(spark):
    parsed = parse_literals(
        spark,
        nested_field({"x": TEXT}),
        ['{"x": "y"}', '{"x": 5}', '{"x": "5"}', '"plain"'],
    )
    assert [nested["x"] for nested in parsed.values()] == ["y", None, "5", None]


def test_duplicate_key_uses_last_value_and_lookup_is_case_sensitive_and_top_level(
    spark,
):
    texts = [
        '{"a": 1, "a": 2}',
        '{"a": 1, "a": "x"}',
        '{"a": "x", "a": 3}',
        '{"a": 1, "a": null}',
        '{"A": 1, "z": {"a": 1}}',
    ]
    assert [a for _, a in read(spark, texts, a=number("INT"))] == [
        2,
        None,
        3,
        None,
        None,
    ]


_JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**70), 2**70)
    | st.floats(-1e9, 1e9)
    | st.text(max_size=5)
)
_JSON_VALUES = st.recursive(
    _JSON_SCALARS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.just("s"), children),
    max_leaves=3,
)
_JSON_TEXTS = st.builds(
    lambda obj, max_length, suffix: json.dumps(obj)[:max_length] + suffix,
    st.dictionaries(st.sampled_from(["s", "d", "z"]), _JSON_VALUES),
    st.none() | st.integers(0, 30),
    st.sampled_from(["", "", "", " ", "}", ",", "]"]),
)


@hypothesis_settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_JSON_TEXTS, min_size=60, max_size=60))
def test_matches_stdlib_json_parser(spark, texts):
    def reference_parse(text):
        try:
            obj = json.loads(text)
        except ValueError:
            return False, None, None
        s, d = obj.get("s"), obj.get("d")
        return (
            True,
            s if isinstance(s, str) else None,
            float(d) if type(d) in (int, float) else None,
        )

    assert read(spark, texts, s=TEXT, d=number("DOUBLE")) == [
        reference_parse(text) for text in texts
    ]

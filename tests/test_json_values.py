"""Tests for strict JSON parsing. Inputs are synthetic, and many are deliberately malformed."""

import json
import random

import pytest
from pyspark.sql.functions import to_json

from tests.support import INVALID, get_final_plan, frame, parse_strict_json, tuples
from wharfline.functions import json_fallback, json_values

VALID_JSON = [
    '{"a": {"b": [1, 2.5, null]}}',
    ' \t\r\n{"a": 1}\n',
    '{"a": 1, "a": 2}',
    '{"a": 1, "A": 2}',
    '"\\u00e9\\ud83d\\udce6\\/"',
    "[]",
    "-1.5e3",
    "true",
    "null",
]

INVALID_JSON = [
    "",
    " ",
    "hello",
    "{'a': 1}",
    '{"a": 1,}',
    "{a: 1}",
    "42 apples",
    '{"a": 1}{"b": 2}',
    "[1]] x",
    "[1],2",
    "1,2]",
    "007",
    "+1",
    "1.",
    "NaN",
    "-Infinity",
    '"a\tb"',
    '"\\q"',
    "1 /* note */",
    "\f1",
    "﻿1",
]


def parse(spark, texts):
    return json_values.with_json(
        frame(spark, "text string", [(text,) for text in texts]), "text"
    )


def mutate_texts(texts, count):
    rng = random.Random(1)
    for _ in range(count):
        text = rng.choice(texts)
        start = rng.randrange(len(text))
        replacement = rng.choice(["", *'{}[]",: 0-.\n'])
        yield text[:start] + replacement + text[start + rng.randrange(3) :]


def test_parser_requires_exactly_one_valid_json_value(spark):
    parsed_df = parse(spark, [*VALID_JSON, *INVALID_JSON, None]).filter(
        "json IS NOT NULL"
    )

    assert [text for (text,) in tuples(parsed_df.select("text"))] == VALID_JSON


def test_parser_matches_python_on_fuzzed_input(spark):
    parsed_df = parse(spark, mutate_texts(VALID_JSON[:4] + VALID_JSON[5:], 3000))

    for text, serialized in tuples(parsed_df.select("text", to_json("json"))):
        assert (
            INVALID if serialized is None else json.loads(serialized)
        ) == parse_strict_json(text), text


def test_accessors_do_not_coerce_types(spark):
    values = ['"12"', "12", "1e400", "true", '"true"', "null", "[12]", "{}"]
    df = parse(spark, [f'{{"v": {value}}}' for value in values] + ["{}", "[1]"])
    accessors = (
        json_values.kind,
        json_values.string,
        json_values.number,
        json_values.boolean,
    )

    assert tuples(df.select(*(accessor("json", "v") for accessor in accessors))) == [
        ("string", "12", None, None),
        ("number", None, 12.0, None),
        ("number", None, float("inf"), None),
        ("boolean", None, None, True),
        ("string", "true", None, None),
        ("null", None, None, None),
        ("array", None, None, None),
        ("object", None, None, None),
        (None, None, None, None),
        (None, None, None, None),
    ]


def test_field_names_are_matched_literally(spark):
    names = ["a.b", "a b", "A", "a", "why?", "it's", 'say "x"', "[0]", "$", "é", ""]
    df = parse(spark, [json.dumps({name: name for name in names})])

    assert tuples(df.select(*(json_values.string("json", name) for name in names))) == [
        (*names,)
    ]


def test_field_name_with_both_quote_types_raises(spark):
    with pytest.raises(ValueError, match="both kinds of quotes"):
        json_values.member("json", "\"'")


def test_error_reason_distinguishes_non_object_from_malformed(spark):
    df = parse(spark, ["{}", "[{}]", "null", "{", None]).select(
        json_values.object_error_reason("json")
    )

    assert tuples(df) == [(None,), *[("not_object",)] * 2, *[("malformed",)] * 2]


def test_json_is_parsed_once_across_multiple_filters(spark):
    df = json_values.with_json(spark.range(3).selectExpr("string(id) AS text"), "text")
    for name in "abc":
        df = df.filter(json_values.string("json", name).isNull())

    assert get_final_plan(df.select("text")).count("parseJson") == 1


def test_parses_valid_json_exceeding_spark_parser_limits(spark):
    long_key = "n" * 50_001
    deep_array = "[" * 30_000 + "]" * 30_000
    texts = [
        f'{{"{long_key}": "found"}}',
        deep_array,
        "1" + "0" * 1000,
        deep_array[1:],
        f"{deep_array},",
        f'"{long_key}',
    ]

    df = parse(spark, texts).select(
        json_values.kind("json"), json_values.string("json", long_key)
    )

    expected_valid = [("object", "found"), ("array", None), ("number", None)]
    assert tuples(df) == expected_valid + [(None, None)] * 3


def test_fallback_parser_matches_native_parser(spark):
    numbers = f"[0, -0.0, 1.50, -{2**63}, {2**63}, {10**38}, 0.{'0' * 40}1, 1E2, 1e400]"
    wide_object = json.dumps(
        {f"{prefix}{n}": n for prefix in "a\uff21\U0001f4e6" for n in range(20)}
    )
    texts = [
        *VALID_JSON,
        *INVALID_JSON,
        numbers,
        wide_object,
        '"\\ud83d"',
        *mutate_texts(VALID_JSON, 300),
    ]

    def parse_with_sibling(sibling):
        df = parse(
            spark, [f'{{"other": {sibling}, "value": {text}}}' for text in texts]
        )
        value = json_values.member("json", "value")
        return tuples(df.select(to_json(value), json_values.number(value, "\uff217")))

    assert parse_with_sibling(sibling="9" * 1001) == parse_with_sibling(sibling="9")


def test_json_text_preserves_literals_and_drops_duplicate_keys(spark):
    unique_keys = f'{{"t": "a\\nb\\ud83d", "n": {"1234567890" * 4}1, "list": [{{"n": 1}}, {{"n": 2}}]}}'
    duplicate_keys = '{"a": 0, "b": [{"c": 1, "\\u0063": 1.50}], "a": "\\ud83d"}'
    df = frame(spark, "text string", [(unique_keys,), (duplicate_keys,), ("{",)])

    texts = tuples(json_values.with_json_and_text(df, "text").select("json_text"))

    assert texts == [
        (unique_keys,),
        ('{"a":"\\ud83d","b":[{"\\u0063":1.50}]}',),
        (None,),
    ]
    assert all(json_fallback.without_repeats(text) is None for text in INVALID_JSON)

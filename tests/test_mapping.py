"""Tests for mapping JSON lines to typed rows and rejects, on valid and malformed synthetic data."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.support import bag, frame, tuples
from wharfline.operators import json_lines
from wharfline.operators.mapping import identity_mapping


def make_raw_orders(spark, lines):
    return frame(
        spark, "raw_orders", [("a.json", n, line) for n, line in enumerate(lines, 1)]
    )


# (source type, target type) -> {JSON input: expected value}
CONVERSIONS = {
    ("string", "string"): {
        '" x\\n"': " x\n",
        "1.50": "1.50",
        "1E2": "1E2",
        "-0": "-0",
        "false": "false",
        "null": None,
        "[1]": None,
        '{"a": 1}': None,
    },
    ("double", "double"): {
        "100": 100.0,
        "1e-2": 0.01,
        '"-12.50"': -12.5,
        '"12,50"': None,
        '"1e3"': None,
        '"NaN"': None,
        '" 1"': None,
        "1e999": None,
        "true": None,
    },
    ("double", "decimal(6,2)"): {
        "2.675": Decimal("2.68"),
        '"-0.005"': Decimal("-0.01"),
        "9999.994": Decimal("9999.99"),
        "9999.995": None,
    },
    ("bigint", "int"): {"7": 7, '"-7"': -7, "7.5": None, "2147483648": None},
    ("string", "date"): {
        '"2024-02-29"': date(2024, 2, 29),
        '"2024-2-29"': None,
        "20240229": None,
    },
    ("boolean", "boolean"): {"true": True, "[]": None},
    ("array<int>", "array<bigint>"): {"[1, 2]": [1, 2], "1": None},
}


@pytest.mark.parametrize(("source_type", "target_type"), CONVERSIONS)
def test_casts_value_to_target_type_or_null(spark, source_type, target_type):
    cases = CONVERSIONS[source_type, target_type]
    raw_df = make_raw_orders(
        spark, [f'{{"note": "3 \\" 4", "v": {value}}}' for value in cases]
    )

    mapped_df = json_lines.parse_and_map_records(
        raw_df, [("v", source_type, "typed", target_type)]
    )

    assert mapped_df.dtypes == [("typed", target_type)]
    assert [value for (value,) in tuples(mapped_df)] == list(cases.values())


def test_maps_fields_by_exact_name_and_drops_unmapped_fields(spark):
    mapping = [
        ("id", "string", "line", "string"),
        ("ID", "string", "json", "string"),
        ("id", "int", "number", "int"),
    ]
    raw_df = make_raw_orders(
        spark, ['{"id": "1", "ID": "b", "extra": 0}', '{"Id": "c"}', "{}"]
    )

    mapped_df = json_lines.parse_and_map_records(raw_df, mapping, keep=["line_no"])

    assert mapped_df.columns == ["line_no", "line", "json", "number"]
    assert tuples(mapped_df) == [
        (1, "1", "b", 1),
        (2, None, None, None),
        (3, None, None, None),
    ]


def test_preserves_numeric_literal_in_record_with_very_long_field(spark):
    raw_df = make_raw_orders(
        spark, ['{"note": "' + 'ab\\"' * 100_000 + '", "id": 1.0}']
    )

    assert tuples(
        json_lines.parse_and_map_records(raw_df, identity_mapping(id="string"))
    ) == [("1.0",)]


def test_splits_non_blank_lines_into_records_and_rejects(spark):
    raw_df = make_raw_orders(
        spark, ['{"id": 1}', "", " \t", "{}", "[{}]", '{"id": 1} x', " "]
    )

    assert tuples(json_lines.parse_and_map_records(raw_df, [], keep=["line_no"])) == [
        (1,),
        (4,),
    ]
    with json_lines.sorted_out(raw_df, [], keep=["line_no"]) as (valid_df, rejects_df):
        assert tuples(valid_df) == [(1,), (4,)]
        assert tuples(rejects_df.select("line_no", "reason")) == [
            (5, "not_object"),
            (6, "malformed"),
            (7, "malformed"),
        ]


def test_rejects_record_missing_required_column(spark):
    raw_df = make_raw_orders(spark, ['{"id": ""}', '{"id": null}', '{"id": []}', "3"])

    with json_lines.sorted_out(
        raw_df, identity_mapping(id="string"), required=["id"]
    ) as (_, rejects_df):
        assert [row[-1] for row in tuples(rejects_df)] == [
            "no_id",
            "no_id",
            "not_object",
        ]


def test_oversized_field_does_not_affect_mapping_of_other_fields(spark):
    extras = ['"x": 1', f'"{"n" * 50_001}": 1', f'"x": {"[" * 1000}{"]" * 1000}']
    raw_df = make_raw_orders(
        spark, [f'{{"id": 1.50, {extra}, "amount": -2.25}}' for extra in extras]
    )

    mapped_df = json_lines.parse_and_map_records(
        raw_df, identity_mapping(id="string", amount="double")
    )

    assert tuples(mapped_df) == [("1.50", -2.25)] * 3


def test_field_profile_counts_json_types_across_all_records(spark):
    raw_df = make_raw_orders(
        spark, ['{"a": 1, "b": null}', '{"a": 1, "a": "1", "b": []}', "{}", "{}", "x"]
    )

    assert set(tuples(json_lines.profile_fields(raw_df))) == {
        ("a", "number", 1, 0.25, True),
        ("a", "string", 1, 0.25, True),
        ("b", "null", 1, 0.25, False),
        ("b", "array", 1, 0.25, False),
    }


def test_mapping_losses_count_dropped_and_nulled_values(spark):
    raw_df = make_raw_orders(
        spark, ['{"n": "12,50", "N": 1}', '{"n": null, "x": null}', '{"N": 2}']
    )

    losses_df = json_lines.count_mapping_losses(raw_df, identity_mapping(n="double"))

    assert bag(losses_df) == Counter(
        [("a.json", "n", "nulled", 1), ("a.json", "N", "dropped", 2)]
    )

"""Strict JSON parsing into variants, and typed accessors for the parsed values.

Spark's built-in readers are lenient: they ignore trailing content after the first value and
implicitly coerce between strings and numbers. These functions do neither. For duplicate keys, the
last value is kept. A path is a sequence of exact keys, and accessors return null when the value
is missing or has a different type.

To detect trailing content in a single parse, the input is wrapped in a two-element array with its
own hash as a sentinel. The sentinel is parsed as the second element only if exactly one value
precedes it.

Input that fails to parse and is long enough to have hit one of Spark's parser limits is retried
with ``json_fallback``. All other input is parsed only in the JVM.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from wharfline.functions import json_fallback
from wharfline.functions.evaluation import evaluate_once
from wharfline.session import configure

# Maps the first two letters of a variant's Spark type name to its JSON type.
_JSON_TYPE_MAP = """map('OB', 'object', 'AR', 'array', 'ST', 'string', 'BO', 'boolean', 'VO', 'null',
                'BI', 'number', 'DE', 'number', 'DO', 'number')"""

# Captures everything up to the next unquoted number, then the number. Assumes valid JSON.
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'
# Matches everything except the colons between keys and values. Assumes valid JSON.
_ALL_BUT_COLONS = r'"(?:[^"\\]++|\\.)*+"|[^":]++'
_MEMBER_NAME = r'"(?=([^"]*+)"\s*+:)'

# Input up to this size cannot hit any of Spark's parser limits.
_MAX_SAFE_BYTES = 1000

_VARIANT_ARROW_TYPE = pa.struct(
    [
        pa.field("value", pa.binary(), nullable=False),
        pa.field("metadata", pa.binary(), nullable=False, metadata={"variant": "true"}),
    ]
)


def with_json(df: DataFrame, text_col: str) -> DataFrame:
    """Parse ``text_col`` into a ``json`` variant column, null unless it is exactly one JSON value."""
    return _apply_fallback(_parse_native(df, text_col), text_col)


def with_valid_json(df: DataFrame, text_col: str) -> DataFrame:
    """Like ``with_json``, but faster, for input that is known to be valid."""
    configure(df.sparkSession)
    return _apply_fallback(
        df.withColumn("json", evaluate_once(try_parse_json(text_col))), text_col
    )


def with_json_and_raw_numbers(df: DataFrame, text_col: str) -> DataFrame:
    """Like ``with_json``, plus a helper column so ``parse_numbers_as_strings`` handles any input."""
    raw_numbers = _parse_fallback(text_col, numbers_as_strings=True)
    return _apply_fallback(_parse_native(df, text_col), text_col, _spelled=raw_numbers)


def with_json_and_text(df: DataFrame, text_col: str) -> DataFrame:
    """Like ``with_json``, but also add ``json_text``, which is null for invalid JSON.

    ``json_text`` is the input with only the last occurrence of each duplicate key, since other
    parsers might pick the wrong one. Numbers and escapes keep their original formatting.
    """

    def count_keys(valid_json: Column | str) -> Column:
        return length(regexp_replace(valid_json, _ALL_BUT_COLONS, ""))

    has_repeated_names = size(array_distinct("_names")) < size("_names")
    may_have_duplicates = has_repeated_names | col(text_col).contains("\\")
    has_duplicates = may_have_duplicates & (
        count_keys(to_json("json")) < count_keys(text_col)
    )
    deduplicate_keys = _make_sparse_udf(
        json_fallback.without_repeats, "string", pa.string()
    )
    parsed_df = (
        _parse_native(df, text_col)
        .withColumn("_names", regexp_extract_all(text_col, lit(_MEMBER_NAME)))
        .withColumn(
            "_unclear",
            evaluate_once(
                when(has_duplicates | _may_be_too_large(text_col), col(text_col))
            ),
        )
    )
    json_text = coalesce(deduplicate_keys("_unclear"), text_col)
    result_df = _apply_fallback(parsed_df, text_col, json_text=json_text).drop(
        "_names", "_unclear"
    )
    return result_df.withColumn("json_text", when(isnotnull("json"), col("json_text")))


def parse_numbers_as_strings(parsed_df: DataFrame, text_col: str) -> Column:
    """Parse valid JSON with every number as a string, so ``1.50`` keeps its trailing zero."""
    quoted = try_parse_json(regexp_replace(text_col, _NEXT_NUMBER, '$1"$2"'))
    return coalesce("_spelled", quoted) if "_spelled" in parsed_df.columns else quoted


def cast(value: Column | str, data_type: str, *path: str) -> Column:
    """Cast the value at the path to ``data_type`` using Spark's lenient coercion rules."""
    return try_variant_get(
        value, "$" + "".join(map(_json_path_segment, path)), data_type
    )


def member(value: Column | str, *path: str) -> Column:
    """Return the variant at the path."""
    return cast(value, "variant", *path)


def kind(value: Column | str, *path: str) -> Column:
    """Return the JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    return try_element_at(
        expr(_JSON_TYPE_MAP), substring(_spark_type(value, path), 1, 2)
    )


def is_object(value: Column | str) -> Column:
    """Check whether the value is a JSON object. Never null, and cheap regardless of value size."""
    return isnotnull(cast(value, "struct<>"))


def object_error_reason(value: Column | str) -> Column:
    """Return ``malformed`` or ``not_object`` if the parsed value is not an object, otherwise null."""
    return when(isnull(value), "malformed").when(~is_object(value), "not_object")


def string(value: Column | str, *path: str) -> Column:
    """Return the decoded string at the path."""
    # Cast via binary: any JSON type casts to string, but only strings cast to binary.
    return cast(value, "binary", *path).cast("string")


def number(value: Column | str, *path: str) -> Column:
    """Return the number at the path as a double. Quoted numbers are strings and return null."""
    return when(kind(value, *path) == "number", cast(value, "double", *path))


def boolean(value: Column | str, *path: str) -> Column:
    """Return the boolean at the path."""
    return when(_spark_type(value, path) == "BOOLEAN", cast(value, "boolean", *path))


def elements(value: Column | str, *path: str) -> Column:
    """Return the array at the path as an array of variants."""
    return cast(value, "array<variant>", *path)


def members(value: Column | str, *path: str) -> Column:
    """Return the object at the path as a map from keys to variants."""
    return cast(value, "map<string,variant>", *path)


def _parse_native(df: DataFrame, text_col: str) -> DataFrame:
    configure(df.sparkSession)
    sentinel = xxhash64(text_col)
    wrapped = concat(lit("["), text_col, lit(","), sentinel.cast("string"), lit("]"))
    is_single_value = try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    value = when(is_single_value, try_variant_get("_sealed", "$[0]", "variant"))
    return (
        df.withColumn("_sealed", try_parse_json(wrapped))
        .withColumn("json", evaluate_once(value))
        .drop("_sealed")
    )


def _apply_fallback(
    parsed_df: DataFrame, text_col: str, **extra_cols: Column
) -> DataFrame:
    """Fill in ``json`` using the fallback parser. ``extra_cols`` share the same Python round trip."""
    reparsed_df = parsed_df.withColumns(
        {"_second": _parse_fallback(text_col), **extra_cols}
    )
    return reparsed_df.withColumn(
        "json", evaluate_once(coalesce("json", "_second"))
    ).drop("_second")


def _may_be_too_large(text_col: str) -> Column:
    return isnull("json") & (octet_length(text_col) > _MAX_SAFE_BYTES)


def _parse_fallback(text_col: str, numbers_as_strings: bool = False) -> Column:
    parse = partial(json_fallback.variant, numbers_as_strings=numbers_as_strings)
    return _make_sparse_udf(parse, "variant", _VARIANT_ARROW_TYPE)(
        when(_may_be_too_large(text_col), col(text_col))
    )


def _make_sparse_udf(
    func: Callable[[str], object], return_type: str, arrow_type: pa.DataType
) -> Callable[[Column | str], Column]:
    """Wrap a function in an Arrow UDF optimized for string columns that are mostly null."""

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), arrow_type)
        return pa.array([text and func(text) for text in texts.to_pylist()], arrow_type)

    return apply


def _spark_type(value: Column | str, path: tuple[str, ...]) -> Column:
    return schema_of_variant(member(value, *path) if path else value)


def _json_path_segment(name: str) -> str:
    for quote in "\"'":
        if quote not in name:
            return f"[{quote}{name}{quote}]"
    raise ValueError(
        f"a JSON path cannot name a member with both kinds of quotes: {name}"
    )

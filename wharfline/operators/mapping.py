"""Declarative mappings from JSON fields to typed columns."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_substr, when

from wharfline.functions import json_values
from wharfline.functions.dates import iso_day

_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"
_INTEGER_TYPES = (
    "tinyint",
    "byte",
    "smallint",
    "short",
    "int",
    "integer",
    "bigint",
    "long",
)
_FLOATING_TYPES = ("float", "real", "double")
_NUMBER_TYPES = (*_INTEGER_TYPES, *_FLOATING_TYPES, "decimal", "dec", "numeric")


class MappedColumn(NamedTuple):
    """A source-to-target column mapping using Spark types. A tuple of four strings also works.

    The source type determines which JSON values are accepted. ``string`` accepts strings
    unchanged, and numbers and booleans as their original text. Numeric types accept numbers and
    plain decimal strings such as ``-12.50``. Other types accept anything Spark can cast to them.
    A ``date`` target requires a valid date in exactly ``yyyy-MM-dd`` format, and a ``decimal``
    target rounds half away from zero.
    """

    source: str
    source_type: str
    target: str
    target_type: str


Mapping = Sequence[MappedColumn | tuple[str, str, str, str]]


def identity_mapping(**types: str) -> list[MappedColumn]:
    """Build a mapping that preserves the name and type of each given field."""
    return [
        MappedColumn(name, data_type, name, data_type)
        for name, data_type in types.items()
    ]


def apply_mapping(
    parsed_df: DataFrame, mapping: Mapping, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``passthrough_cols`` followed by the typed columns defined in ``mapping``.

    ``parsed_df`` holds each record's raw text in ``line`` and its parsed object in ``json``. A
    value that is missing, has the wrong format or overflows its type becomes null; it never drops
    the row or fails the job.
    """
    # Extracting a value from a variant is expensive, so do it once, in a separate projection.
    extracted_cols, mapped_cols = {}, []
    for index, column in enumerate(MappedColumn(*entry) for entry in mapping):
        name = f"_taken_{index}"
        extracted_cols[name] = _extract_source_value(parsed_df, column)
        mapped_cols.append(
            safe_cast(col(name), column.target_type).alias(column.target)
        )
    return parsed_df.withColumns(extracted_cols).select(*passthrough_cols, *mapped_cols)


def extract_numeric_text(value: Column) -> Column:
    """Return the text of a JSON number or plain decimal string, or null for any other value."""
    decimal_string = regexp_substr(json_values.string(value), lit(_DECIMAL_PATTERN))
    is_number = json_values.kind(value) == "number"
    return when(is_number, json_values.cast(value, "string")).otherwise(decimal_string)


def safe_cast(value: Column, data_type: str) -> Column:
    """Cast to ``data_type``, returning null for failed casts, invalid ISO dates and infinities."""
    if _get_base_type(data_type) == "date":
        return iso_day(value.cast("string"))
    converted = value.try_cast(data_type)
    if _get_base_type(data_type) in _FLOATING_TYPES:
        return when(F.abs(converted) < float("inf"), converted)
    return converted


def _extract_source_value(parsed_df: DataFrame, column: MappedColumn) -> Column:
    base_type = _get_base_type(column.source_type)
    value = json_values.member("json", column.source)
    string_value = json_values.string("json", column.source)
    if base_type in _NUMBER_TYPES:
        return extract_numeric_text(value)
    if base_type == "string":
        # A variant keeps a number's value but not its original text, so such lines are reparsed.
        reparsed_json = json_values.parse_numbers_as_strings(parsed_df, "line")
        original_text = json_values.cast(reparsed_json, "string", column.source)
        is_literal = json_values.kind(value).isin("number", "boolean")
        return coalesce(string_value, when(is_literal, original_text))
    if base_type == "date":
        return iso_day(string_value)
    return json_values.cast(value, column.source_type)


def _get_base_type(data_type: str) -> str:
    return re.split(r"[(<]", data_type)[0].strip().lower()

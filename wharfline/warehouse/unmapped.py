"""Load JSON Lines without a mapping by inferring the schema from the records.

A field with a single JSON type gets the corresponding Spark type. A field with mixed types becomes
a variant, so that no value is lost to a type conflict.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    is_variant_null,
    lit,
    struct,
    to_json,
    to_variant_object,
    when,
)
from pyspark.sql.types import StructField

from wharfline.functions import json_values
from wharfline.operators import json_lines
from wharfline.scratch import on_executors
from wharfline.sources.catalog import Database
from wharfline.sources.deliveries import Delivery
from wharfline.warehouse.derived_columns import (
    collect_shape,
    exact_name,
    labelled,
    plain_names,
)

_LINEAGE_COLUMNS = ("file_name", "line_no")
_JSON_TO_SPARK_TYPES = {
    "string": "string",
    "number": "double",
    "boolean": "boolean",
    "array": "array<variant>",
    "object": "map<string,variant>",
    "mixed": "variant",
}


def load(
    database: Database, table: str, sources: Sequence[Delivery], rejects_path: str
) -> DataFrame:
    """Overwrite a table with the source records, with file name and line number columns first."""
    lines = reduce(
        DataFrame.union, (source.numbered_lines(database.spark) for source in sources)
    )
    parsed = json_values.with_json(json_lines.filled(lines), "line").select(
        *_LINEAGE_COLUMNS,
        when(~json_values.is_object("json"), col("line")).alias("line"),
        json_values.object_error_reason("json").alias("reason"),
        json_values.members("json").alias("members"),
    )
    with on_executors(parsed):
        parsed.filter("reason IS NOT NULL").drop("members").write.parquet(
            rejects_path, "overwrite"
        )
        records = parsed.filter("reason IS NULL")
        field_types = _infer_field_types(records)
        columns = (
            labelled(_cast_variant(records["members"][field], json_type), name, field)
            for (field, json_type), name in zip(
                field_types.items(), plain_names(list(field_types), _LINEAGE_COLUMNS)
            )
        )
        return database.publish(table, records.select(*_LINEAGE_COLUMNS, *columns))


def cells(df: DataFrame) -> DataFrame:
    """Unpivot a table created by ``load`` to one row per non-null cell, with typed value columns."""
    spark_to_json_types = {
        data_type: json_type for json_type, data_type in _JSON_TO_SPARK_TYPES.items()
    }

    def build_cell_struct(field: StructField) -> Column:
        json_type = spark_to_json_types[field.dataType.simpleString()]
        value = df[field.name]
        is_nested = json_type in ("array", "object")
        as_variant = to_variant_object(value) if is_nested else value.cast("variant")
        return struct(lit(exact_name(field)), lit(json_type), as_variant)

    cell_array = array(*map(build_cell_struct, df.drop(*_LINEAGE_COLUMNS).schema))
    cell_array = cell_array.cast(
        "array<struct<column_name: string, column_kind: string, value: variant>>"
    )
    is_nested = json_values.kind("value").isin("array", "object")
    return (
        df.select(*_LINEAGE_COLUMNS, inline(cell_array))
        .filter("value IS NOT NULL")
        .withColumn("text_value", json_values.string("value"))
        .withColumn("number_value", json_values.number("value"))
        .withColumn("flag_value", json_values.boolean("value"))
        .withColumn("nested_value", when(is_nested, to_json("value")))
        .drop("value")
    )


def _infer_field_types(records: DataFrame) -> dict[str, str]:
    """Return each field's non-null JSON type if it has exactly one, otherwise ``mixed``."""
    members = records.select(explode("members").alias("field", "value"))
    seen_types = defaultdict(set)
    for field, json_type in collect_shape(
        members.select("field", json_values.kind("value"))
    ):
        seen_types[field] |= {json_type} - {"null"}
    return {
        field: types.pop() if len(types) == 1 else "mixed"
        for field, types in seen_types.items()
    }


def _cast_variant(value: Column, json_type: str) -> Column:
    return when(
        ~is_variant_null(value),
        json_values.cast(value, _JSON_TO_SPARK_TYPES[json_type]),
    )

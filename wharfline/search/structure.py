"""Field mapping inference and flattening of common document fields."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    inline,
    least,
    lit,
    map_entries,
    regexp_count,
    sequence,
    struct,
    transform,
)

from wharfline.functions import json_values
from wharfline.functions.dates import iso_day
from wharfline.functions.json_fallback import MAX_VARIANT_DEPTH
from wharfline.operators.mapping import safe_cast, extract_numeric_text
from wharfline.search.corpus import Corpus


def flatten_documents(corpus: Corpus) -> DataFrame:
    """Return one typed row per document. Missing, mistyped or malformed fields become null."""
    rating = extract_numeric_text(json_values.member("json", "rating"))
    return corpus.current(
        json_values.string("json", "title").alias("title"),
        json_values.string("json", "category").alias("category"),
        safe_cast(rating, "double").alias("rating"),
        iso_day(json_values.string("json", "published")).alias("published"),
        json_values.string("json", "author", "name").alias("author_name"),
        json_values.string("json", "author", "country").alias("author_country"),
        array_size(json_values.elements("json", "tags")).alias("tag_count"),
    ).drop("seq")


def field_mapping(corpus: Corpus) -> DataFrame:
    """Return each index's field paths at any depth, with JSON types and ``documents`` counts.

    Array elements are reported under the array's path, and nulls are ignored. ``conflict`` flags
    paths that have more than one type.
    """
    fields_df = corpus.current(_extract_field_kinds().alias("fields")).select(
        "index_name", inline("fields")
    )
    return (
        fields_df.groupBy("index_name", "path", "kind")
        .agg(count("*").alias("documents"))
        .withColumn(
            "conflict", count("*").over(Window.partitionBy("index_name", "path")) > 1
        )
    )


def _extract_field_kinds() -> Column:
    """Collect a document's distinct (path, kind) pairs by breadth-first traversal."""
    bracket_count = regexp_count("source", lit(r"[\[{]"))
    levels = sequence(lit(1), least(bracket_count, lit(MAX_VARIANT_DEPTH)))
    initial_state = struct(array(_node(lit(None), col("json"))), array()).cast(
        "struct<open: array<struct<path: string, kind: string, value: variant>>,"
        " found: array<struct<path: string, kind: string>>>"
    )

    def visit_level(state: Column, _: Column) -> Column:
        child_nodes = flatten(transform(state["open"], _children))
        return struct(child_nodes.alias("open"), collect_fields(state).alias("found"))

    def is_field_value(node: Column) -> Column:
        return node["path"].isNotNull() & ~node["kind"].isin("array", "null")

    def collect_fields(state: Column) -> Column:
        new_fields = transform(
            F.filter(state["open"], is_field_value),
            lambda node: node.dropFields("value"),
        )
        return array_union(state["found"], new_fields)

    return aggregate(levels, initial_state, visit_level, collect_fields)


def _node(path: Column, value: Column) -> Column:
    return struct(
        path.alias("path"), json_values.kind(value).alias("kind"), value.alias("value")
    )


def _children(node: Column) -> Column:
    members = transform(
        map_entries(json_values.members(node["value"])),
        lambda entry: _node(concat_ws(".", node["path"], entry["key"]), entry["value"]),
    )
    elements = transform(
        json_values.elements(node["value"]),
        lambda element: _node(node["path"], element),
    )
    return coalesce(members, elements, array())

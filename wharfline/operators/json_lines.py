"""Parse JSON Lines input into valid records and rejected lines.

A record is a line containing exactly one JSON object. Blank lines are skipped and all other lines
are rejected, so a bad line neither fails the load nor gets dropped silently.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_keys,
    posexplode_outer,
    regexp_like,
    struct,
    when,
)

from wharfline.functions import json_values
from wharfline.functions.evaluation import evaluate_once
from wharfline.operators.mapping import Mapping, apply_mapping
from wharfline.scratch import checkpoint, on_executors


def filled(lines: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces and tabs."""
    return lines.filter(regexp_like("line", lit(r"[^ \t]")))


def parse_and_map_records(
    lines: DataFrame, mapping: Mapping, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse records into typed columns, preceded by the input columns listed in ``keep``."""
    parsed = json_values.with_json_and_raw_numbers(lines, "line")
    return apply_mapping(parsed.filter(json_values.is_object("json")), mapping, keep)


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Return non-blank lines with a ``reason`` column: ``malformed``, ``not_object`` or null."""
    parsed = json_values.with_json(filled(lines), "line")
    return parsed.select(
        *lines.columns,
        evaluate_once(json_values.object_error_reason("json")).alias("reason"),
    )


@contextmanager
def sorted_out(
    lines: DataFrame,
    mapping: Mapping,
    keep: Sequence[str] = (),
    required: Sequence[str] = (),
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield valid records (as in ``parse_and_map_records``) and rejected lines in a single pass.

    Each rejected line has a ``reason``, which is ``no_<column>`` if a ``required`` column is null
    after mapping. Both outputs are cached on executor disks until the context exits. Partitions
    lost with an executor are reparsed.
    """
    parsed = json_values.with_json_and_raw_numbers(filled(lines), "line").withColumns(
        {
            "_fault": json_values.object_error_reason("json"),
            "_line": struct(*lines.columns),
        }
    )
    reason = coalesce(
        "_fault", *(when(isnull(name), f"no_{name}") for name in required)
    )
    validated = (
        apply_mapping(parsed, mapping, [*keep, "_line", "_fault"])
        .withColumn("_fault", reason)
        .withColumn("_line", when(isnotnull("_fault"), col("_line")))
    )
    with on_executors(validated):
        yield (
            validated.filter("_fault IS NULL").drop("_line", "_fault"),
            validated.filter("_fault IS NOT NULL").selectExpr(
                "_line.*", "_fault AS reason"
            ),
        )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count records by top-level field and JSON type.

    Useful for exploring a source that has no mapping yet. ``share`` is the fraction of all
    records, and ``mixed`` flags fields with more than one non-null type.
    """
    members = _parse_records(lines).select(
        posexplode_outer(json_values.members("json")).alias("place", "field", "value")
    )
    # Each record has exactly one row at position 0 (null if empty), so counting those rows gives
    # the total record count in the same pass.
    counts = checkpoint(
        members.groupBy("field", json_values.kind("value").alias("kind")).agg(
            count("*").alias("records"),
            expr("count_if(coalesce(place, 0) = 0)").alias("first_members"),
        )
    )
    n_records = counts.agg(F.sum("first_members")).scalar()
    n_types = count_if(col("kind") != "null").over(Window.partitionBy("field"))
    return counts.filter(isnotnull("field")).select(
        "field",
        "kind",
        "records",
        (col("records") / n_records).alias("share"),
        (n_types > 1).alias("mixed"),
    )


def count_mapping_losses(lines: DataFrame, mapping: Mapping) -> DataFrame:
    """Count the ``records`` that lose data under a mapping, by file, ``field`` and ``loss`` type.

    Unmapped fields are reported as ``dropped`` and values that fail conversion as ``nulled``. A
    load reports neither, so use this to detect schema drift such as a renamed field or a new
    amount format. JSON nulls do not count as losses.
    """
    mapped_fields = lit([source for source, *_ in mapping])
    non_null = map_filter(
        json_values.members("json"), lambda _, value: ~is_variant_null(value)
    )
    parsed = json_values.with_json_and_raw_numbers(lines, "line")
    records = parsed.filter(json_values.is_object("json")).withColumn(
        "_filled", map_keys(non_null)
    )
    null_fields = array(
        *(when(isnull(target), source) for source, _, target, _ in mapping)
    )
    losses = create_map(
        lit("dropped"),
        array_except("_filled", mapped_fields),
        lit("nulled"),
        array_intersect("_filled", null_fields),
    )
    return (
        apply_mapping(records, mapping, ["file_name", "_filled"])
        .select("file_name", explode(losses).alias("loss", "fields"))
        .withColumn("field", explode("fields"))
        .groupBy("file_name", "field", "loss")
        .agg(count("*").alias("records"))
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    return json_values.with_json(lines, "line").filter(json_values.is_object("json"))

"""Helpers for building inputs and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wharfline.sources import snapshot

INVALID = object()


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or a snapshot table name."""
    struct = StructType.fromDDL(snapshot.SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def fail_on_evaluation(rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises when its rows are evaluated."""
    return rows.where(
        "assert_true(spark_partition_id() < 0, 'stopped on purpose') IS NULL"
    )


def write_lines(path: Path, *lines: str | dict) -> None:
    """Write lines to a text file, serialising dicts as JSON."""
    path.parent.mkdir(parents=True, exist_ok=True)
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    path.write_text("".join(text + "\n" for text in texts), encoding="utf-8")


def parse_strict_json(text: str | None) -> object:
    """Parse text as RFC 8259 JSON, returning ``INVALID`` on failure."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID


def tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order. Timestamps are timezone-aware (UTC)."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns)))


def bag(rows: DataFrame) -> Counter:
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(tuples(rows))


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB over a snapshot's tables."""
    with duckdb.connect() as connection:
        for table in snapshot.SCHEMAS:
            path = Path(snapshot.get_table_path(data_dir, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    assert actual.column_names == expected.column_names
    left_rows, right_rows = (
        sorted(tuples(table), key=_sort_key) for table in (actual, expected)
    )
    for left, right in zip(left_rows, right_rows):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{left} differs from {right}"
    assert len(left_rows) == len(
        right_rows
    ), f"{len(left_rows)} rows instead of {len(right_rows)}"


def get_final_plan(rows: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda cell: isinstance(cell, float))
    return [
        (type(cell).__name__, cell if cell is not None else 0) for cell in floats_last
    ]

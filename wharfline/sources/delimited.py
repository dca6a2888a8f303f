"""Read and write query result exports in CSV or TSV format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CSV = ","
TSV = "\t"

# Values may contain line breaks, so files are not splittable. Cap the row count to bound file size.
ROWS_PER_FILE = 1_000_000

# Use RFC 4180 quoting and disable Spark's default whitespace trimming.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nearly all CSV readers support gzip, and its fastest level gives most of the size reduction.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def cast_to_strings(rows: DataFrame) -> DataFrame:
    """Cast every column to string, replacing nulls with empty strings."""
    temp_columns = [f"cell_{i}" for i in range(len(rows.columns))]
    cast_exprs = [f"coalesce(cast({column} AS string), '')" for column in temp_columns]
    return rows.toDF(*temp_columns).selectExpr(*cast_exprs).toDF(*rows.columns)


def write_export(
    rows: DataFrame, path: str, separator: str = CSV, compressed: bool = False
) -> list[str]:
    """Write delimited files to a path that must not exist yet, and return the header's names.

    Each file starts with a header, and sorting the files by name preserves row order. Duplicate
    column names get a numeric suffix. If ``compressed`` is set, the files are gzipped and have a
    ``.gz`` extension.
    """
    export_df = cast_to_strings(rows).toDF(*_deduplicate_column_names(rows.columns))
    # With a single column, an unquoted empty value would be a blank line, which readers skip.
    empty_value = '""' if len(export_df.columns) == 1 else ""
    codec = _GZIP_OPTIONS if compressed else {}
    export_df.write.options(
        **_CSV_OPTIONS,
        **codec,
        sep=separator,
        emptyValue=empty_value,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)
    return export_df.columns


def read_export(
    spark: SparkSession, path: str, columns: Sequence[str], separator: str = CSV
) -> DataFrame:
    """Read an export with all columns as strings. Row order is not guaranteed."""
    schema = ", ".join(f"cell_{i} string" for i in range(len(columns)))
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, sep=separator, multiLine=True
    )
    return cast_to_strings(reader.csv(path)).toDF(*columns)


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    unique_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in unique_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        unique_names[candidate.lower()] = candidate
    return list(unique_names.values())

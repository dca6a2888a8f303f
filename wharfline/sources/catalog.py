"""Databases of external Parquet tables in the session's catalog.

A database stores its files under one root directory::

    <table>/                              the table as first published
    <table>.revisions/000001/             a rewrite of the whole table
    <table>.revisions/000002-partial/     a rewrite of some partitions

A rewrite goes to a new directory, and the catalog is updated only once the write completes. A job
can therefore read the table it is rewriting, and an interruption loses no data. Superseded
directories are retained for active readers. Each table supports one writer at a time.
"""

import re
import uuid
from collections.abc import Iterable, Mapping
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from wharfline.session import configure
from wharfline.sources import files, parquet

_REVISIONS_DIR = ".revisions"
_PARTIAL_SUFFIX = "-partial"
_ADDITIONS = "_additions"

_INVENTORY_SCHEMA = (
    "table_name string, column_name string, ordinal int, data_type string, "
    "classification string, row_count bigint"
)


def quote_identifier(*parts: str) -> str:
    """Quote a multipart identifier for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    """Quote a string for use in SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_name(name: str) -> bool:
    """Return whether a name is safe both in the case-insensitive catalog and as a directory name."""
    return re.fullmatch(r"[a-z0-9_]+", name) is not None


def validate_name(name: str) -> str:
    """Return the name, or raise ``ValueError`` if ``is_name`` rejects it."""
    if not is_name(name):
        raise ValueError(
            f"a database or table name may hold only a-z, 0-9 and '_': {name!r}"
        )
    return name


class Database:
    """A catalog database, created if it does not exist, and the root directory of its tables.

    A table may be partitioned by one string column.
    """

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        self.spark = configure(spark)
        self.name = validate_name(name)
        self.root = files.qualify_path(spark, root)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {quote_literal(self.root)}"
        )
        files.make_folder(spark, self.root)

    def sql_name(self, table: str) -> str:
        """Return the table's qualified, quoted name."""
        return quote_identifier(self.name, table)

    def has(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.sql_name(table))

    def stores(self, table: str) -> bool:
        """Return whether the table has a committed write under this database's root."""
        return files.glob_exists(
            self.spark, self._folders(table)[0], files.SUCCESS_MARK
        )

    def table(self, table: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.table(self.sql_name(table))

    def folder(self, table: str) -> str:
        """Return the table's current data directory, which may not exist yet."""
        current_paths = self._folders(table)
        if len(current_paths) > 1:
            raise ValueError(
                f"{table} has rewritten partitions elsewhere; republish it instead"
            )
        return current_paths[0]

    def register(
        self,
        table: str,
        location: str,
        schema: StructType,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Create or update an external table over Parquet files, and return the table."""
        name = self.sql_name(table)
        location = files.qualify_path(self.spark, location)
        self._refuse_managed(table)
        if (
            partition_by is None
            and self.has(table)
            and self._is_flat_with(table, schema)
        ):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_literal(location)}")
            self.spark.catalog.refreshTable(name)
            return self.table(table)
        partition_clause = (
            f"PARTITIONED BY ({quote_identifier(partition_by)})" if partition_by else ""
        )
        self.forget(table)
        self.spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
            f"LOCATION {quote_literal(location)} TBLPROPERTIES ('classification' = 'parquet')"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(name)
        return self.table(table)

    def forget(self, table: str) -> None:
        """Drop an external table or a view from the catalog without deleting any files."""
        self._refuse_managed(table)
        object_type = "VIEW" if self._kind(table) == "VIEW" else "TABLE"
        self.spark.sql(f"DROP {object_type} IF EXISTS {self.sql_name(table)}")

    def publish(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table and register it with the DataFrame's schema.

        An existing table keeps its old rows until the write completes.
        """
        return self._store(
            table, df, self._fresh_folder(table), "overwrite", partition_by
        )

    def publish_query(self, table: str, query: str, **inputs: DataFrame) -> DataFrame:
        """Like ``publish``, but using ``CREATE TABLE AS``. Reference inputs as ``{name}``."""
        self._refuse_managed(table)
        staging_table = f"{table}_draft"
        path = self._fresh_folder(table)
        self.forget(staging_table)
        self.spark.sql(
            f"CREATE TABLE {self.sql_name(staging_table)} USING parquet LOCATION {quote_literal(path)} "
            f"OPTIONS ({quote_literal(parquet.SUCCESS_MARKER_SETTING)} 'true') AS {query}",
            **inputs,
        )
        schema = self.table(staging_table).schema
        self.forget(staging_table)
        return self.register(table, path, schema)

    def publish_split(
        self, table: str, df: DataFrame, schemas: Mapping[str, StructType]
    ) -> None:
        """Write the tables in ``schemas`` in one pass, routing each row by its ``part`` column.

        The tables are partitions of one directory, which ``attach`` later registers as ``table``.
        """
        path = self.folder(table)
        self.forget(table)
        parquet.write(df, path, partition_by="part")
        for target_table, schema in schemas.items():
            location = _build_partition_path(path, "part", target_table)
            files.make_folder(self.spark, location)
            self.register(target_table, location, schema)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append to the table's directory and register all its data, even if not yet cataloged."""
        if self._partition_folders(self.folder(table)):
            raise ValueError(f"{table} is partitioned; add a partition instead")
        if self.stores(table):
            existing_dtypes = self.spark.read.parquet(self.folder(table)).dtypes
            if existing_dtypes != df.dtypes:
                raise ValueError(
                    f"{table} has the columns {existing_dtypes}, not {df.dtypes}"
                )
        return self._store(table, df, self.folder(table), "append", None)

    def append_once(self, table: str, df: DataFrame, label: str) -> DataFrame:
        """Append to an unpartitioned table, using ``label`` as the idempotency key.

        Files are written to a staging directory hidden from readers, then moved into the table.
        Retrying after an interruption therefore adds only the missing files.
        """
        staging_dir = f"{self.folder(table)}/{_ADDITIONS}/{validate_name(label)}"
        if not files.glob_exists(self.spark, staging_dir, files.SUCCESS_MARK):
            parquet.write(df.select(*self.table(table).columns), staging_dir)
        return self.finish_appends(table)

    def finish_appends(self, table: str) -> DataFrame:
        """Move all committed files staged by ``append_once`` into the table, and return it."""
        path = self.folder(table)
        for part_file in files.glob(self.spark, path, f"{_ADDITIONS}/*/part-*"):
            staging_dir, _, file_name = part_file.rpartition("/")
            if files.glob_exists(self.spark, staging_dir, files.SUCCESS_MARK):
                files.move(self.spark, part_file, f"{path}/{file_name}")
        self.spark.catalog.refreshTable(self.sql_name(table))
        return self.table(table)

    def republish(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a new revision, then update the table's schema and location to match."""
        return self._store(
            table, df, self._next_revision(table), "overwrite", partition_by
        )

    def add_partition(self, table: str, df: DataFrame, column: str, value: str) -> None:
        """Write one partition of a registered table, overwriting it if it exists."""
        path = _build_partition_path(self.folder(table), column, value)
        parquet.write(df, path)
        self._point_at_partitions(table, [path])

    def replace_partitions(
        self, table: str, df: DataFrame, column: str, values: Iterable[str]
    ) -> DataFrame:
        """Overwrite the given partitions. Any with no rows in ``df`` become empty."""
        revision = self._next_revision(table) + _PARTIAL_SUFFIX
        parquet.write(df, revision, partition_by=column)
        written_values = {
            _parse_partition_path(path)[1] for path in self._partition_folders(revision)
        }
        for value in set(values) - written_values:
            files.make_folder(
                self.spark, _build_partition_path(revision, column, value)
            )
        self._point_at_partitions(table, self._partition_folders(revision))
        return self.table(table)

    def attach(self) -> None:
        """Register stored tables missing from the catalog, e.g. in a session with no metastore."""
        stored_tables = {
            path.removeprefix(f"{self.root}/")
            .partition("/")[0]
            .removesuffix(_REVISIONS_DIR)
            for pattern in ("*", "*/*=*", f"*{_REVISIONS_DIR}/*")
            for path in files.list_committed_folders(self.spark, self.root, pattern)
        }
        for table in sorted(filter(is_name, stored_tables)):
            if not self.has(table) and self._has_files(table):
                self._attach(table)

    def table_names(self) -> list[str]:
        """List the tables and views registered in this database."""
        return _list_table_names(self.spark, self.name)

    def detach(self) -> None:
        """Drop the database and its tables and views from the catalog without deleting any files."""
        for table in self.table_names():
            self.forget(table)
        # Spark deletes a dropped database's directory, so point it at a new, empty location first.
        name = quote_identifier(self.name)
        empty_dir = f"{self.root}/_{uuid.uuid4().hex}"
        self.spark.sql(f"ALTER DATABASE {name} SET LOCATION {quote_literal(empty_dir)}")
        self.spark.sql(f"DROP DATABASE {name}")

    def _has_files(self, table: str) -> bool:
        """Check for Parquet files to infer a schema from. An empty partitioned table has none."""
        paths = self._folders(table)
        return any(
            files.glob_exists(self.spark, path, "{*,*/*}.parquet") for path in paths
        )

    def _attach(self, table: str) -> None:
        data_dirs = self._folders(table)
        base_dir, *partial_revisions = data_dirs
        partitions = [
            path for data_dir in data_dirs for path in self._partition_folders(data_dir)
        ]
        column = _parse_partition_path(partitions[0])[0] if partitions else None
        schema = (
            self.spark.read.option("recursiveFileLookup", True)
            .parquet(*data_dirs)
            .schema
        )
        self.register(
            table, base_dir, schema.add(column, "string") if column else schema, column
        )
        for revision in partial_revisions:
            self._point_at_partitions(table, self._partition_folders(revision))

    def _store(
        self, table: str, df: DataFrame, path: str, mode: str, partition_by: str | None
    ) -> DataFrame:
        self._refuse_managed(table)
        parquet.write(df, path, mode, partition_by)
        return self.register(table, path, df.schema, partition_by)

    def _refuse_managed(self, table: str) -> None:
        """Raise if the table is managed, since dropping it would make Spark delete its files."""
        if self._kind(table) == "MANAGED":
            raise ValueError(
                f"{table} is not an external table; redefining it could lose data"
            )

    def _kind(self, table: str) -> str | None:
        name = self.sql_name(table)
        return self.spark.catalog.getTable(name).tableType if self.has(table) else None

    def _is_flat_with(self, table: str, schema: StructType) -> bool:
        expected_dtypes = [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        # DESCRIBE TABLE returns extra rows for a partitioned table, so it never compares equal.
        describe_rows = self.spark.sql(
            f"DESCRIBE TABLE {self.sql_name(table)}"
        ).collect()
        return [
            (row.col_name, row.data_type) for row in describe_rows
        ] == expected_dtypes

    def _first_folder(self, table: str) -> str:
        return f"{self.root}/{validate_name(table)}"

    def _revisions(self, table: str) -> list[str]:
        return files.list_committed_folders(
            self.spark, self._first_folder(table) + _REVISIONS_DIR, "*"
        )

    def _fresh_folder(self, table: str) -> str:
        """Return a path where the full table can be written without overwriting existing data."""
        initial_path = self._first_folder(table)
        is_new = not files.glob_exists(
            self.spark, initial_path, "*"
        ) and not self._revisions(table)
        return initial_path if is_new else self._next_revision(table)

    def _next_revision(self, table: str) -> str:
        all_revisions = files.glob(
            self.spark, self._first_folder(table) + _REVISIONS_DIR, "*"
        )
        names = map(files.base_name, all_revisions)
        latest_number = max(
            (int(name.removesuffix(_PARTIAL_SUFFIX)) for name in names), default=0
        )
        return f"{self._first_folder(table)}{_REVISIONS_DIR}/{latest_number + 1:06d}"

    def _folders(self, table: str) -> list[str]:
        """Return the path of the latest full write, followed by any later partial revisions."""
        current_paths = [self._first_folder(table)]
        for revision in self._revisions(table):
            current_paths = (
                [*current_paths, revision]
                if revision.endswith(_PARTIAL_SUFFIX)
                else [revision]
            )
        return current_paths

    def _partition_folders(self, path: str) -> list[str]:
        return files.glob(self.spark, path, "*=*")

    def _point_at_partitions(self, table: str, paths: list[str]) -> None:
        name = self.sql_name(table)
        locations = {
            _build_partition_clause(path): f"LOCATION {quote_literal(path)}"
            for path in paths
        }
        partition_clauses = " ".join(" ".join(pair) for pair in locations.items())
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_clauses}")
        for partition, location in locations.items():
            self.spark.sql(f"ALTER TABLE {name} {partition} SET {location}")
        self.spark.catalog.refreshTable(name)


def build_inventory(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per column of each table in a database, with table format and row count."""
    tables = _list_table_names(spark, database)
    if not tables:
        return spark.createDataFrame([], _INVENTORY_SCHEMA)
    return reduce(
        DataFrame.union, (_describe_table(spark, database, table) for table in tables)
    )


def _list_table_names(spark: SparkSession, database: str) -> list[str]:
    tables = spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").collect()
    return [table.tableName for table in tables if not table.isTemporary]


def _describe_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    name = quote_identifier(database, table)
    df = spark.table(name)
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    columns = [
        struct(lit(column), lit(ordinal), lit(data_type))
        for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(count("*").alias("row_count")).select(
        lit(table).alias("table_name"),
        inline(array(*columns)).alias("column_name", "ordinal", "data_type"),
        lit(properties.get("classification")).cast("string").alias("classification"),
        "row_count",
    )


def _build_partition_path(base_dir: str, column: str, value: str) -> str:
    return f"{base_dir}/{column}={quote(value, safe='')}"


def _parse_partition_path(path: str) -> tuple[str, str]:
    column, _, value = files.base_name(path).partition("=")
    return unquote(column), unquote(value)


def _build_partition_clause(path: str) -> str:
    column, value = _parse_partition_path(path)
    return f"PARTITION ({quote_identifier(column)} = {quote_literal(value)})"

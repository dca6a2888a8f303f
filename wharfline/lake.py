"""The data lake root directory, which holds all data for one installation."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wharfline.operators.mapping import Mapping
from wharfline.search.messages import open_message_store
from wharfline.search.store import DocumentStore
from wharfline.sources import files
from wharfline.sources.catalog import Database, validate_name, is_name
from wharfline.sources.deliveries import Delivery, RawZone
from wharfline.sources.queues import Queues
from wharfline.warehouse.ingest import TableSpec

_CONTENTS_SCHEMA = "database_name string, table_name string, row_count bigint"


@dataclass(frozen=True)
class Lake:
    """A data lake on any file system that Spark can access, laid out as::

    raw/<table>/             unparsed source files
    rejects/<table>/         source lines that failed to parse
    warehouse/<database>/    Parquet tables
    queues/                  message queues
    messages/                indexes of consumed messages
    documents/               indexes of documents stored under caller-supplied IDs
    """

    spark: SparkSession
    path: str

    def spec(self, table: str, mapping: Mapping, source: Delivery) -> TableSpec:
        """Build the spec for ingesting a table from a source through this lake's raw zone."""
        raw_zone = RawZone(f"{self.path}/raw/{validate_name(table)}")
        return TableSpec(table, mapping, source, raw_zone, self.rejects_path(table))

    def rejects_path(self, table: str) -> str:
        """Return the path that stores a table's rejected source lines."""
        return f"{self.path}/rejects/{validate_name(table)}"

    def database(self, name: str) -> Database:
        """Return a database with all of its stored tables registered, even without a metastore."""
        database = Database(self.spark, name, f"{self.path}/warehouse/{name}")
        database.attach()
        return database

    def databases(self) -> list[Database]:
        """Discover and register all databases, so SQL queries can join any of their tables."""
        names = map(
            files.base_name, files.glob(self.spark, f"{self.path}/warehouse", "*")
        )
        return [self.database(name) for name in names if is_name(name)]

    def contents(self) -> DataFrame:
        """Return each table's ``row_count``. An empty database gets a row with null table and count."""
        count_dfs = [self.spark.createDataFrame([], _CONTENTS_SCHEMA)]
        for database in self.databases():
            count_dfs += [
                database.table(table).agg(lit(database.name), lit(table), count("*"))
                for table in database.table_names()
            ] or [self.spark.range(1).select(lit(database.name), lit(None), lit(None))]
        return reduce(DataFrame.union, count_dfs)

    def queues(self) -> Queues:
        """Return the lake's message queues."""
        return Queues(self.spark, f"{self.path}/queues")

    def messages(self) -> DocumentStore:
        """Return the store that indexes consumed messages."""
        return open_message_store(self.spark, f"{self.path}/messages")

    def documents(self) -> DocumentStore:
        """Return the store that indexes caller-supplied documents."""
        return DocumentStore(self.spark, f"{self.path}/documents")

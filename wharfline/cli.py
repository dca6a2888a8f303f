"""Load JSON files into tables, query them with SQL, and index and search queue messages."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from wharfline.lake import Lake
from wharfline.operators.mapping import MappedColumn
from wharfline.operators.ordering import sort_by_file_position
from wharfline.operators.profiling import profile
from wharfline.plans import Plan, get_all_plans
from wharfline.search.fields import Field
from wharfline.search.request import SearchRequest
from wharfline.search.store import WRITE_SCHEMA
from wharfline.session import build_session
from wharfline.sources import catalog, delimited
from wharfline.sources.deliveries import SourceFolder
from wharfline.streaming import file_ingest, indexing
from wharfline.warehouse import ingest, quality, sales, shop, sql, unmapped, upkeep

PREVIEW_ROWS = 20

Job = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line, and write or preview its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wharfline").setLevel(logging.INFO)
    try:
        result_df = args.job(SparkSession.getActiveSession() or build_session(), args)
    except sql.StatementFailed as error:
        raise SystemExit(f"the statement failed: {error.reason}") from error
    if result_df is None:
        return
    if args.output is None:
        result_df.show(PREVIEW_ROWS, truncate=120)
    elif args.format == "parquet":
        result_df.write.parquet(args.output)
    else:
        separator = delimited.TSV if args.format == "tsv" else delimited.CSV
        delimited.write_export(result_df, args.output, separator)


def run_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest customers and orders, join them, and write the sales reports."""
    lake = Lake(spark, args.lake)
    specs = _build_shop_specs(lake, args.sources)
    reports = sales.run(
        specs, lake.database(shop.DATABASE), lake.database(shop.REPORTS_DATABASE)
    )
    for name, report_df in reports.items():
        print(name)
        sort_by_file_position(report_df).show(PREVIEW_ROWS)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the joined table from a new delivery, keeping the latest record per customer."""
    lake = Lake(spark, args.lake)
    specs = _build_shop_specs(lake, args.sources)
    for spec in specs:
        spec.land(spark)
    upkeep.refresh_customer_orders(lake.database(shop.DATABASE), *specs)


def validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate the stored orders and return the quarantined rows with their rule violations."""
    database = Lake(spark, args.lake).database(shop.DATABASE)
    quality.validate_orders(
        database, sales.read_all_orders(database), database.table(shop.CUSTOMERS)
    )
    return database.table(quality.QUARANTINED_ORDERS)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of JSON Lines files into a table using a column mapping."""
    lake = Lake(spark, args.lake)
    source = SourceFolder(args.source)
    database = lake.database(args.database)
    spec = lake.spec(args.table, args.mapping, source)
    if args.mode == "rebuild":
        ingest.ingest_table(database, spec)
    elif args.mode == "append":
        ingest.append_delivery(database, spec)
    else:
        file_ingest.land_new_files(database, spec)
        file_ingest.ingest_files(database, spec).drain()


def discover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load folders of JSON Lines files into a table, inferring the schema from the records."""
    lake = Lake(spark, args.lake)
    folders = [SourceFolder(path) for path in args.sources]
    rejects_path = lake.rejects_path(args.table)
    return unmapped.load(
        lake.database(args.database), args.table, folders, rejects_path
    )


def list_databases(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the lake's databases with their tables and row counts."""
    return Lake(spark, args.lake).contents()


def list_tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List a database's tables with their columns, format and row counts."""
    return catalog.build_inventory(
        spark, Lake(spark, args.lake).database(args.database).name
    )


def profile_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute the null count, distinct count, minimum and maximum of each column in a table."""
    return profile(Lake(spark, args.lake).database(args.database).table(args.table))


def run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SELECT statement. Unqualified table names resolve in the given database."""
    query = sql.replace_catalog_alias(args.query, args.catalog)
    return sql.select(spark, query, _register_databases(spark, args))


def run_statements(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run arbitrary SQL statements in order and return the result of the last one."""
    statements = [
        sql.replace_catalog_alias(text, args.catalog) for text in args.statements
    ]
    return sql.run_script(spark, statements, _register_databases(spark, args))[-1]


def send(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Send one message, or each line of the given text files, to a queue and return the new IDs."""
    if args.lines is None:
        df = spark.sql("SELECT :body AS body", args={"body": args.message})
    else:
        df = spark.read.text(args.lines).toDF("body")
    queues = Lake(spark, args.lake).queues()
    return queues.send(df.withColumn("queue_name", lit(args.queue))).drop(
        "correlation_id"
    )


def consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index the queue messages that this index has not yet consumed."""
    lake = Lake(spark, args.lake)
    messages_df = lake.queues().stream().filter(col("queue_name") == args.queue)
    consumer = f"{args.index}/{args.queue}"
    job = indexing.index_messages(messages_df, lake.messages(), args.index, consumer)
    if args.every is None:
        job.drain()
    else:
        job.start(args.every).awaitTermination()


def put(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert JSON documents by caller-supplied ID, keeping the write with the highest seq."""
    writes_df = spark.read.schema(WRITE_SCHEMA).parquet(args.writes)
    Lake(spark, args.lake).documents().apply(writes_df)


def search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search an index by text and filters, then list, rank or count the matching documents."""
    lake = Lake(spark, args.lake)
    corpus = (lake.documents() if args.documents else lake.messages()).corpus()
    field = Field.named(args.field)
    request = SearchRequest(
        args.index, args.text, _build_filter(args), args.all_terms, field
    )
    if args.facet:
        facets = {name: Field.named(name).by_value() for name in args.facet}
        return request.aggregate(corpus, facets).orderBy(
            "facet", desc("hits"), "facet_value"
        )
    if args.text is None:
        return request.hits(corpus, source=col("source"))
    return request.top(corpus, args.size, source=col("source")).orderBy("place")


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the index batches to keep searches fast. Stop all index writers first."""
    lake = Lake(spark, args.lake)
    lake.messages().compact()
    lake.documents().compact()


def run_plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the named job or report on a snapshot of the shop's data."""
    return args.plan(spark, args.snapshot)


def _register_databases(spark: SparkSession, args: argparse.Namespace) -> str:
    """Register all of the lake's databases, and return the name of the default one."""
    lake = Lake(spark, args.lake)
    lake.databases()
    return lake.database(args.database).name


def _build_shop_specs(lake: Lake, source_root: str) -> list[ingest.TableSpec]:
    return [
        lake.spec(table, mapping, SourceFolder(f"{source_root}/{table}"))
        for table, mapping in shop.MAPPINGS.items()
    ]


def _build_filter(args: argparse.Namespace) -> Column:
    conditions = [
        *(Field.named(name).equals(_parse_value(value)) for name, value in args.equals),
        *(
            Field.named(name).between(*map(_parse_value, bounds))
            for name, *bounds in args.between
        ),
        *(Field.named(name).exists() for name in args.exists),
    ]
    return reduce(and_, conditions, lit(True))


def _parse_value(text: str) -> str | float | bool:
    """Parse a JSON number, boolean or quoted string, falling back to the raw text."""
    try:
        value = json.loads(text)
    except ValueError:
        return text
    return value if isinstance(value, (str, int, float)) else text


def _load_mapping(path: str) -> list[MappedColumn]:
    try:
        return [MappedColumn(*entry) for entry in json.loads(Path(path).read_bytes())]
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"cannot read a mapping from {path}: {error}"
        ) from error


def _get_plan(name: str) -> Plan:
    plans = get_all_plans()
    if name not in plans:
        raise argparse.ArgumentTypeError(f"there is no plan named {name}")
    return plans[name]


def _format_plan_list() -> str:
    lines = (
        f"  {name:38}{plan.__doc__.splitlines()[0]}"
        for name, plan in get_all_plans().items()
    )
    return "\n".join(["plans:", *lines])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wharfline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, job: Job, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        command.set_defaults(job=job)
        return command

    lake, database, index, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lake.add_argument(
        "--lake", required=True, help="the folder that holds all stored data"
    )
    database.add_argument("--database", default=shop.DATABASE)
    index.add_argument("--index", default="events")
    output.add_argument(
        "--output", help="a new folder for the whole result; otherwise, a preview"
    )
    output.add_argument("--format", choices=["csv", "tsv", "parquet"], default="csv")

    for command in (
        add_job("sales", run_sales, lake),
        add_job("refresh", refresh, lake),
    ):
        command.add_argument(
            "sources", help="a folder with the subfolders customers and orders"
        )
    add_job("validate", validate, lake, output)

    command = add_job("load", load, lake, database)
    command.add_argument("table")
    command.add_argument("source", help="the folder of .json files")
    command.add_argument(
        "mapping",
        type=_load_mapping,
        help="a JSON file that lists [member, type, column, type]",
    )
    command.add_argument(
        "--mode",
        choices=["rebuild", "append", "new-files"],
        default="rebuild",
        help="rebuild from all files ever landed, add the folder's files, or add only its new ones",
    )

    command = add_job("discover", discover, lake, database, output)
    command.add_argument("table")
    command.add_argument("sources", nargs="+", help="folders of .json files")

    add_job("databases", list_databases, lake, output)
    add_job("tables", list_tables, lake, database, output)
    add_job("profile", profile_table, lake, database, output).add_argument("table")

    query_parser = add_job("sql", run_query, lake, database, output)
    query_parser.add_argument("query")
    script_parser = add_job("script", run_statements, lake, database, output)
    script_parser.add_argument("statements", nargs="+")
    for command in (query_parser, script_parser):
        command.add_argument(
            "--catalog",
            default=sql.SESSION_CATALOG,
            help="what the SQL calls the catalog",
        )

    command = add_job("send", send, lake, output)
    command.add_argument("queue")
    body_group = command.add_mutually_exclusive_group(required=True)
    body_group.add_argument("--message", help="the text of one message")
    body_group.add_argument("--lines", help="text files with one message per line")

    command = add_job("consume", consume, lake, index)
    command.add_argument("queue")
    command.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )

    add_job("put", put, lake).add_argument(
        "writes", help=f"Parquet files of ({WRITE_SCHEMA})"
    )

    command = add_job("search", search, lake, index, output)
    command.add_argument("text", nargs="?")
    command.add_argument(
        "--documents", action="store_true", help="search what was put, not sent"
    )
    command.add_argument(
        "--field", default="content", help="the text's field, such as body.text"
    )
    command.add_argument(
        "--all-terms", action="store_true", help="a hit needs every word"
    )
    repeatable = {"action": "append", "default": []}
    command.add_argument("--equals", nargs=2, metavar=("FIELD", "VALUE"), **repeatable)
    command.add_argument(
        "--between", nargs=3, metavar=("FIELD", "LOW", "HIGH"), **repeatable
    )
    command.add_argument("--exists", metavar="FIELD", **repeatable)
    command.add_argument(
        "--facet", metavar="FIELD", help="count the hits by value", **repeatable
    )
    command.add_argument(
        "--size", type=int, default=10, help="the number of ranked hits"
    )

    add_job("compact", compact, lake)

    command = add_job("plan", run_plan, output)
    command.epilog, command.formatter_class = (
        _format_plan_list(),
        argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument("plan", type=_get_plan, help="one of those listed below")
    command.add_argument("snapshot", help="a folder of Parquet tables")
    return parser

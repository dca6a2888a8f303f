"""Tests for running user-supplied SQL against registered tables."""

import gzip

import pytest
from pyspark.sql import SparkSession

from tests.support import tuples
from wharfline.plans import tables
from wharfline.session import changed_settings
from wharfline.warehouse import shop, sql


@pytest.fixture
def numbers(spark, database):
    database.publish("numbers", spark.range(300))
    return database.name


def test_unqualified_names_resolve_to_database_tables_not_temp_views(spark, numbers):
    spark.range(1).createOrReplaceTempView("numbers")

    result = sql.select(
        spark, 'SELECT max("id") FROM numbers WHERE id < :n; ', numbers, {"n": 9}
    )

    assert tuples(result) == [(8,)]
    assert spark.catalog.currentDatabase() == "default"


def test_qualified_names_resolve_without_default_database(spark, numbers):
    query = f"WITH n AS (FROM spark_catalog.{numbers}.numbers) SELECT count(*) FROM n; -- all"

    assert tuples(sql.select(spark, query)) == [(300,)]


def test_catalog_alias_is_replaced_only_in_table_names():
    unchanged = "SELECT 'hub.a.b', hub.id, my_hub.a.b, t.hub.a.b -- it's hub.a.b\n"

    rewritten = sql.replace_catalog_alias(
        unchanged + 'FROM HUB.a.b JOIN "hub"."a".`c d`', "hub"
    )

    assert (
        rewritten == unchanged + 'FROM spark_catalog.a.b JOIN spark_catalog."a".`c d`'
    )


def test_query_preserves_active_session(spark):
    sql.select(spark, "SELECT 1").collect()

    assert (
        SparkSession.active().conf.get("spark.sql.ansi.doubleQuotedIdentifiers")
        == "false"
    )
    assert SparkSession.builder.getOrCreate() is SparkSession.active()


def test_export_is_cancelled_on_timeout(spark, tmp_path):
    slow_query = "SELECT max(xxhash64(id)) FROM range(1000000000000000)"

    with pytest.raises(sql.StatementFailed, match="cancelled after"):
        sql.export(spark, slow_query, str(tmp_path / "result"), timeout_seconds=0.1)

    assert spark.range(3).count() == 3


def test_select_rejects_write_statements(spark, numbers):
    insert = "INSERT INTO numbers VALUES (-1)"
    embedded = [
        f"WITH t AS (SELECT 1) {insert}",
        f"SELECT 1; {insert}",
        f"BEGIN {insert}; END",
    ]
    for statement in ("DROP TABLE numbers", insert, *embedded):
        with pytest.raises(sql.StatementFailed):
            sql.select(spark, statement, numbers)

    assert tuples(sql.select(spark, "SELECT count(*) FROM numbers", numbers)) == [
        (300,)
    ]


def test_query_reads_rows_inserted_by_calling_session(spark, numbers):
    assert sql.select(spark, "FROM numbers", numbers).count() == 300

    spark.sql(f"INSERT INTO {numbers}.numbers VALUES (-1)")

    assert sql.select(spark, "FROM numbers", numbers).count() == 301
    assert spark.table(f"{numbers}.numbers").count() == 301


@pytest.mark.parametrize(
    ("query", "reason"),
    [
        ("SELEKT 1", "PARSE_SYNTAX_ERROR"),
        ("SELECT * FROM absent", "TABLE_OR_VIEW_NOT_FOUND"),
        ("SELECT 1 / id FROM range(3)", "DIVIDE_BY_ZERO"),
    ],
)
def test_failed_statement_reports_reason(spark, tmp_path, query, reason):
    with pytest.raises(sql.StatementFailed, match=reason) as exc_info:
        sql.export(spark, query, str(tmp_path / "result"))

    assert exc_info.value.statement == query


def test_export_preserves_sort_order_across_part_files(spark, numbers, tmp_path):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sql.export(
            spark, "FROM numbers ORDER BY id DESC", str(tmp_path / "result"), numbers
        )

    parts = [
        path.read_text().split() for path in sorted(tmp_path.glob("result/part-*"))
    ]
    assert len(parts) > 1
    assert {header for header, *_ in parts} == {"id"}
    assert [int(cell) for _, *cells in parts for cell in cells] == list(
        reversed(range(300))
    )


def test_compressed_export_is_smaller_with_identical_content(spark, numbers, tmp_path):
    query = """SELECT id, ' a\t"b"\r\nc ' AS note, NULL AS gap FROM numbers ORDER BY id DESC"""
    plain_dir = tmp_path / "plain"
    gzip_dir = tmp_path / "packed"

    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        expected_df = sql.export(spark, query, str(plain_dir), numbers, "\t")
        actual_df = sql.export(
            spark, query, str(gzip_dir), numbers, "\t", compressed=True
        )

    plain_parts = [path.read_bytes() for path in sorted(plain_dir.glob("part-*"))]
    gzip_parts = [path.read_bytes() for path in sorted(gzip_dir.glob("part-*.gz"))]
    assert (
        len(plain_parts) > 1 and list(map(gzip.decompress, gzip_parts)) == plain_parts
    )
    assert sum(map(len, gzip_parts)) < sum(map(len, plain_parts)) / 2
    assert sorted(tuples(actual_df)) == sorted(tuples(expected_df))


def test_full_joined_table_export_is_compressed(spark, data_dir):
    exported_files = tables.tab_separated_orders(spark, data_dir).inputFiles()

    assert exported_files and all(path.endswith(".gz") for path in exported_files)


def test_script_results_reflect_only_preceding_statements(spark, numbers):
    count = "SELECT count(*) FROM numbers"
    insert = "INSERT INTO numbers VALUES (-1)"
    script = [
        count,
        insert,
        count,
        "SHOW TABLES",
        "DESCRIBE numbers",
        f"EXPLAIN {insert}",
    ]

    before, _, after, table_list, schema, plan = map(
        tuples, sql.run_script(spark, script, numbers)
    )

    assert (before, after) == ([(300,)], [(301,)])
    assert (table_list, schema) == (
        [(numbers, "numbers", False)],
        [("id", "bigint", None)],
    )
    assert "Physical Plan" in plan[0][0]
    assert spark.table(f"{numbers}.numbers").count() == 301


def test_script_stops_at_first_failure(spark, numbers):
    script = ["SELECT 1", "SELECT 1 / id FROM numbers", "DROP TABLE numbers"]

    with pytest.raises(sql.StatementFailed, match="DIVIDE_BY_ZERO") as exc_info:
        sql.run_script(spark, script, numbers)

    assert (exc_info.value.number, exc_info.value.statement) == (2, script[1])
    assert spark.catalog.tableExists(f"{numbers}.numbers")


def test_user_query_does_not_read_stale_joined_table(spark, lake, data_dir):
    lake.database(shop.DATABASE).publish(shop.CUSTOMER_ORDERS, spark.range(1))
    join_count_sql = "SELECT count(*) FROM orders JOIN customers USING (customer_id)"

    query = f"SELECT count(*) = ({join_count_sql}) FROM sales_db.customer_orders"

    assert tuples(tables.user_query(spark, data_dir, query)) == [(True,)]

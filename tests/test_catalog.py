"""Tests for publishing, overwriting and discovering catalog tables."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.support import bag, fail_on_evaluation, frame, tuples
from wharfline.sources import catalog
from wharfline.warehouse import daily_sales


def by_month(spark, *rows):
    return frame(spark, "n int, month string", rows)


def test_publish_overwrites_data_and_schema(spark, database):
    assert database.publish("t", spark.range(3)).count() == 3
    assert database.publish("t", spark.range(2)).count() == 2

    database.publish("t", frame(spark, "name string", [("x",)]))

    assert tuples(spark.sql(f"SELECT name FROM {database.name}.t")) == [("x",)]


def test_append_preserves_files_of_unregistered_table(spark, database):
    original_files = set(database.publish("t", spark.range(2)).inputFiles())
    database.forget("t")

    table = database.append("t", spark.range(1))

    assert bag(table) == Counter([(0,), (0,), (1,)])
    assert original_files < set(table.inputFiles())


def test_append_rejects_schema_or_partitioning_mismatch(spark, database):
    database.publish("flat", spark.range(1))
    database.publish("monthly", by_month(spark, (1, "01")), "month")

    for table, expected_error in (
        ("flat", "has the columns"),
        ("monthly", "is partitioned"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            database.append(table, by_month(spark, (2, "02")))
        assert database.table(table).count() == 1


def test_republish_can_read_from_target_without_breaking_existing_readers(
    spark, database
):
    original_df = database.publish("t", spark.range(2))

    database.republish("t", original_df.selectExpr("id + 10 AS more"))

    assert database.table("t").columns == ["more"]
    assert sorted(tuples(database.table("t"))) == [(10,), (11,)]
    assert sorted(tuples(original_df)) == [(0,), (1,)]


@pytest.mark.parametrize(
    "rewrite", [catalog.Database.publish, catalog.Database.republish]
)
def test_failed_rewrite_leaves_table_unchanged(spark, database, rewrite):
    database.publish("t", spark.range(2))

    with pytest.raises(PySparkException, match="stopped on purpose"):
        rewrite(database, "t", fail_on_evaluation(spark.range(5)))

    assert database.table("t").count() == 2
    assert rewrite(database, "t", spark.range(5)).count() == 5


def test_replace_partitions_preserves_files_in_other_partitions(spark, database):
    df = by_month(spark, (1, "kept"), (2, "a/b: c"), (3, "emptied"))
    old_files = database.publish("t", df, "month").inputFiles()

    updates_df = by_month(spark, (4, "a/b: c"), (5, "new"))
    table = database.replace_partitions(
        "t", updates_df, "month", ["a/b: c", "new", "emptied"]
    )

    assert sorted(tuples(table)) == [(1, "kept"), (4, "a/b: c"), (5, "new")]
    assert set(old_files) & set(table.inputFiles()) == {
        path for path in old_files if "=kept" in path
    }


def test_new_catalog_discovers_latest_state_of_all_tables(spark, lake, database):
    database.publish("plain", spark.range(1))
    database.publish("revised", spark.range(1))
    database.republish("revised", spark.range(2))
    database.republish(
        "patched", by_month(spark, (1, "01"), (2, "02"), (3, "03")), "month"
    )
    database.replace_partitions(
        "patched", by_month(spark, (4, "02")), "month", ["02", "03"]
    )
    expected = {
        name: bag(database.table(name)) for name in ("plain", "revised", "patched")
    }
    database.forget("plain")
    database.forget("revised")
    database.forget("patched")

    reopened_db = lake.database(database.name)

    assert {name: bag(reopened_db.table(name)) for name in expected} == expected


def test_table_without_files_does_not_block_discovery(spark, lake, database):
    database.publish("empty", by_month(spark), "month")
    database.publish("filled", spark.range(1))
    for table in ("empty", "filled"):
        database.forget(table)

    assert lake.database(database.name).has("filled")


def test_publish_does_not_overwrite_managed_table(spark, database):
    spark.range(2).write.saveAsTable(database.sql_name("managed"))

    with pytest.raises(ValueError, match="not an external table"):
        database.publish("managed", spark.range(5))

    assert database.table("managed").count() == 2


@pytest.mark.parametrize("name", ["", "..", "a/b", "t.revisions", "*"])
def test_rejects_path_unsafe_table_name(spark, database, name):
    with pytest.raises(ValueError, match="table name"):
        database.publish(name, spark.range(1))


def test_inventory_lists_tables_and_excludes_temp_views(spark, database):
    assert catalog.build_inventory(spark, database.name).isEmpty()
    database.publish("filled", spark.range(3))
    database.publish("empty", frame(spark, "name string, total decimal(18,2)", []))
    spark.range(1).createOrReplaceTempView("passing_view")

    assert sorted(tuples(catalog.build_inventory(spark, database.name))) == [
        ("empty", "name", 1, "string", "parquet", 0),
        ("empty", "total", 2, "decimal(18,2)", "parquet", 0),
        ("filled", "id", 1, "bigint", "parquet", 3),
    ]


def test_daily_sales_create_is_idempotent(spark, database):
    orders = frame(spark, "warehouse_orders", [("o", "c", "lamp", 2.0, "2023-05-01")])

    for _ in range(2):
        daily_sales.create(database, orders, before=date(2024, 1, 1))

    assert tuples(database.table(daily_sales.TABLE)) == [
        (date(2023, 5, 1), "lamp", 1, 2.0)
    ]


def test_append_once_is_idempotent_per_label(spark, database):
    database.publish("t", spark.range(1))

    for label in ("first", "second", "first"):
        table = database.append_once("t", spark.range(2), label)

    assert table.count() == 5


def test_lake_discovers_unregistered_databases(spark, lake, database):
    database.publish("t", spark.range(2))
    empty_db = lake.database(f"{database.name}_empty")
    for db in (database, empty_db):
        db.detach()
    assert not spark.catalog.databaseExists(database.name)

    assert tuples(lake.contents()) == [
        (database.name, "t", 2),
        (empty_db.name, None, None),
    ]

"""End-to-end tests for the sales job, from source files to stored reports, on synthetic data."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import bag, tuples, write_lines
from wharfline.operators.ordering import sort_by_file_position
from wharfline.sources.deliveries import RawZone, SourceFolder
from wharfline.warehouse import ingest, sales, shop, unmapped


def order(order_id, customer_id, amount, order_date):
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "amount": amount,
        "order_date": order_date,
    }


@pytest.fixture
def specs(lake, tmp_path):
    write_lines(
        tmp_path / "customers/week1.json",
        {
            "customer_id": "1",
            "name": "Ina",
            "email": "ina@example.test",
            "country": "NO",
        },
        {"customer_id": "2", "name": "Ravi", "country": "IN"},
        {"customer_id": "3", "name": "Ina", "country": "NO"},
    )
    write_lines(
        tmp_path / "orders/week1.json",
        order("a", "1", 10, "2025-01-03"),
        "",
        '{"order_id": "cut off',
        order("b", "2", "45.50", None),
        order("c", "3", 20, "2025-01-01"),
        order("d", "nobody", 1, "2025-01-02"),
    )
    return [
        lake.spec(table, mapping, SourceFolder(str(tmp_path / table)))
        for table, mapping in shop.MAPPINGS.items()
    ]


def test_sales_job_writes_sorted_reports_and_is_idempotent(lake, database, specs):
    for _ in range(2):
        reports = sales.run(specs, database, lake.database(f"{database.name}_reports"))

        assert {
            name: tuples(sort_by_file_position(df)) for name, df in reports.items()
        } == {
            "orders_by_date": [
                ("c", "3", "Ina", None, "NO", None, 20.0, "2025-01-01"),
                ("a", "1", "Ina", "ina@example.test", "NO", None, 10.0, "2025-01-03"),
                ("b", "2", "Ravi", None, "IN", None, 45.5, None),
            ],
            "spend_by_customer": [("Ravi", "IN", 1, 45.5), ("Ina", "NO", 2, 30.0)],
            "revenue_by_country": [("IN", 45.5), ("NO", 30.0)],
        }
    assert dict(tuples(sales.count_rows_by_stage(specs, database))) == {
        "customers_read": 3,
        "customers_loaded": 3,
        "customers_rejected": 0,
        "orders_read": 5,
        "orders_loaded": 4,
        "orders_rejected": 1,
        "joined": 3,
        "orders_unmatched": 1,
    }


def test_ingest_rebuilds_table_from_all_landed_files(
    spark, lake, database, specs, tmp_path
):
    ingest.ingest_table(database, specs[1])
    write_lines(tmp_path / "later/week2.json", order("e", "1", 5, "2025-01-09"))
    week2_spec = lake.spec(
        shop.ORDERS, shop.ORDER_MAPPING, SourceFolder(str(tmp_path / "later"))
    )

    assert ingest.ingest_table(database, week2_spec) == ingest.LoadCounts(
        loaded=5, rejected=1
    )
    assert database.table(shop.ORDERS).count() == 5
    assert tuples(spark.read.parquet(week2_spec.rejects_path)) == [
        ("week1.json", '{"order_id": "cut off', "malformed")
    ]


def test_appending_same_delivery_twice_duplicates_rows(database, specs):
    for _ in range(2):
        ingest.append_delivery(database, specs[1])

    assert bag(database.table(shop.ORDERS).select("order_id")) == Counter(
        zip("abcd" * 2)
    )


def test_empty_source_creates_empty_table(lake, database, tmp_path):
    spec = lake.spec(shop.ORDERS, shop.ORDER_MAPPING, SourceFolder(str(tmp_path)))

    assert ingest.ingest_table(database, spec) == ingest.LoadCounts(
        loaded=0, rejected=0
    )
    assert database.table(shop.ORDERS).isEmpty()


def test_failed_load_aborts_job_before_join(lake, database, specs):
    missing_source = SourceFolder(str(Path(lake.path, "absent")))

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        sales.run(
            [specs[0], lake.spec("orders", shop.ORDER_MAPPING, missing_source)],
            database,
            database,
        )

    assert not database.has(shop.CUSTOMER_ORDERS)


def test_quarantine_records_file_name_and_line_number(database, specs):
    quarantined_df = ingest.quarantine(
        database, {spec.name: spec.source for spec in specs}
    )

    assert tuples(quarantined_df) == [
        ("orders", "week1.json", 3, '{"order_id": "cut off', "malformed")
    ]
    assert database.table("readable_lines").count() == 7


def test_all_loaders_reject_line_with_leading_bom(lake, database, tmp_path):
    write_lines(tmp_path / "_a.json", '\ufeff{"order_id": "a"}', {"order_id": "b"})
    spec = lake.spec(shop.ORDERS, shop.ORDER_MAPPING, SourceFolder(str(tmp_path)))

    assert ingest.ingest_table(database, spec) == ingest.LoadCounts(
        loaded=1, rejected=1
    )
    assert ingest.append_delivery(database, spec) == ingest.LoadCounts(
        loaded=1, rejected=1
    )
    assert ingest.quarantine(database, {spec.name: spec.source}).count() == 1


def test_ingest_reads_each_landed_line_once(spark, database, specs, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_lines = RawZone.lines

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_and_count_lines(zone, session):
        return original_lines(zone, session).mapInArrow(
            count_rows, "file_name string, line string"
        )

    monkeypatch.setattr(RawZone, "lines", read_and_count_lines)

    assert ingest.ingest_table(database, specs[1]) == ingest.LoadCounts(
        loaded=4, rejected=1
    )
    assert rows_read.value == 6


def test_unmapped_load_infers_schema_from_records(spark, lake, database, tmp_path):
    write_lines(
        tmp_path / "new/a.json",
        {"sku": "x", "Price": 1, "price": 2, "tags": ["a"]},
        "{",
    )
    write_lines(
        tmp_path / "old/b.json",
        {"sku": None, "price": "2,5", "line_no": True, "it's": {}},
    )
    folders = [SourceFolder(str(tmp_path / name)) for name in ("new", "old")]

    for _ in range(2):
        stock_df = unmapped.load(database, "stock", folders, lake.rejects_path("stock"))

    assert stock_df.dtypes[2:] == [
        ("price_2", "double"),
        ("it_s", "map<string,variant>"),
        ("line_no_2", "boolean"),
        ("price", "variant"),
        ("sku", "string"),
        ("tags", "array<variant>"),
    ]
    assert bag(unmapped.cells(stock_df).select("column_name")) == Counter(
        zip(["sku", "Price", "price", "tags", "price", "line_no", "it's"])
    )
    assert spark.read.parquet(lake.rejects_path("stock")).count() == 1

"""Tests for merging deliveries into tables, with reruns and crashes. All data is synthetic."""

from collections import Counter
from unittest import mock

from functools import partial

import pytest

from tests.support import bag, frame, tuples, write_lines
from wharfline.sources import files
from wharfline.sources.catalog import Database
from wharfline.sources.deliveries import SourceFolder
from wharfline.warehouse import history, sales, shop, upkeep


@pytest.fixture
def deliver(lake, tmp_path_factory):
    def create_delivery(table, file_name, *lines):
        folder = tmp_path_factory.mktemp("delivery")
        write_lines(folder / file_name, *lines)
        return lake.spec(table, shop.MAPPINGS[table], SourceFolder(str(folder)))

    return create_delivery


def customers(spark, *records):
    return frame(spark, "warehouse_customers", [(*row, None, None) for row in records])


def orders(spark, *records):
    rows = [
        (order_id, customer_id, None, None, day)
        for order_id, customer_id, day in records
    ]
    return frame(spark, "warehouse_orders", rows)


def test_merge_customers_reports_outcome_per_row(spark, database, deliver):
    existing = [
        ("same", "A"),
        ("same", "A"),
        ("mixed", "B"),
        ("mixed", None),
        (None, "C"),
    ]
    database.publish(shop.CUSTOMERS, customers(spark, *existing))
    incoming = [
        ("same", "earlier"),
        ("same", "A"),
        ("mixed", "B"),
        ("new", None),
        (None, "D"),
    ]
    lines = [{"customer_id": key, "name": name} for key, name in incoming]
    spec = deliver(shop.CUSTOMERS, "a.json", *lines)

    def run_merge():
        return bag(
            upkeep.merge_customers(database, spec).select(
                "customer_id", "name", "outcome"
            )
        )

    rows = [("same", "A"), ("mixed", "B"), ("new", None), (None, "C")]
    for outcomes in (
        ["confirmed", "updated", "inserted", "kept"],
        ["confirmed"] * 3 + ["kept"],
    ):
        assert run_merge() == Counter(
            (*row, outcome) for row, outcome in zip(rows, outcomes)
        )
    rejects_df = spark.read.parquet(spec.rejects_path)
    assert tuples(rejects_df.select("line_no", "reason")) == [(5, "no_customer_id")]


def test_merge_orders_rewrites_only_changed_partitions(spark, database, deliver):
    existing = [
        ("resent", None, "2024-01-05"),
        ("moved", None, "2024-02-05"),
        (None, None, "soon"),
    ]
    before = upkeep.publish_by_month(
        database, shop.ORDERS, orders(spark, *existing)
    ).inputFiles()
    spec = deliver(
        shop.ORDERS,
        "a.json",
        {"order_id": "resent", "order_date": "2024-01-05"},
        {"order_id": "moved", "order_date": "2024-03-05"},
    )

    merged_df = upkeep.merge_orders(database, spec)

    assert bag(merged_df.select("order_id", "order_month")) == Counter(
        [("resent", "2024-01"), ("moved", "2024-03"), (None, "unknown")]
    )
    after = set(merged_df.inputFiles())
    assert set(before) - after == {path for path in before if "=2024-02" in path}
    assert set(upkeep.merge_orders(database, spec).inputFiles()) == after


def test_merge_recovers_from_crash_before_clearing_partition(
    spark, lake, database, deliver
):
    upkeep.publish_by_month(
        database, shop.ORDERS, orders(spark, ("moved", None, "2024-02-05"))
    )
    spec = deliver(
        shop.ORDERS, "a.json", {"order_id": "moved", "order_date": "2024-03-05"}
    )
    crash_patch = mock.patch.object(files, "make_folder", side_effect=InterruptedError)
    with crash_patch, pytest.raises(InterruptedError):
        upkeep.merge_orders(database, spec)
    database.forget(shop.ORDERS)

    merged_df = upkeep.merge_orders(lake.database(database.name), spec)

    assert tuples(merged_df.select("order_id", "order_month")) == [("moved", "2024-03")]


@pytest.mark.parametrize("stop_at", [upkeep.DELIVERED_ORDERS, shop.CUSTOMERS])
def test_refresh_can_be_retried_after_crash(
    spark, database, deliver, monkeypatch, stop_at
):
    database.publish(shop.CUSTOMERS, customers(spark, ("1", "Old"), ("2", "Steady")))
    database.publish(
        shop.ORDERS, orders(spark, *[(f"o{key}", key, None) for key in "123"])
    )
    sales.publish_customer_orders(database)
    first_specs = (
        deliver(shop.CUSTOMERS, "1.json", {"customer_id": "1", "name": "New"}),
        deliver(shop.ORDERS, "1.json", {"order_id": "early", "customer_id": "3"}),
    )
    second_specs = (
        deliver(shop.CUSTOMERS, "2.json", {"customer_id": "3", "name": "Late"}),
        deliver(shop.ORDERS, "2.json", {"order_id": "more", "customer_id": "1"}),
    )
    upkeep.refresh_customer_orders(database, *first_specs)

    def write_or_crash(write, table, *args):
        if table == stop_at:
            raise InterruptedError
        return write(database, table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            database, "republish", partial(write_or_crash, Database.republish)
        )
        patch.setattr(
            database, "append_once", partial(write_or_crash, Database.append_once)
        )
        upkeep.refresh_customer_orders(database, *second_specs)
    refreshed_df = upkeep.refresh_customer_orders(database, *second_specs)

    expected = [
        ("early", "Late"),
        ("more", "New"),
        ("o1", "New"),
        ("o2", "Steady"),
        ("o3", "Late"),
    ]
    assert sorted(tuples(refreshed_df.select("order_id", "customer_name"))) == expected
    sales.publish_customer_orders(database)
    rebuilt_df = database.table(shop.CUSTOMER_ORDERS)
    assert sorted(tuples(rebuilt_df.select("order_id", "customer_name"))) == expected


def test_new_orders_do_not_rewrite_joined_table_files(spark, database, deliver):
    database.publish(shop.CUSTOMERS, customers(spark, ("1", "Ina")))
    database.publish(shop.ORDERS, orders(spark, ("old", "1", None)))
    original_files = set(sales.publish_customer_orders(database).inputFiles())

    def refresh(order_id):
        customer_spec = deliver(
            shop.CUSTOMERS, "1.json", {"customer_id": "2", "name": "Ravi"}
        )
        order_spec = deliver(
            shop.ORDERS, "1.json", {"order_id": order_id, "customer_id": "1"}
        )
        refreshed_df = upkeep.refresh_customer_orders(
            database, customer_spec, order_spec
        )
        return set(refreshed_df.inputFiles()), sorted(
            tuples(refreshed_df.select("order_id"))
        )

    refreshed_files, rows = refresh("new")

    assert original_files < refreshed_files and rows == [("new",), ("old",)]
    assert refresh("new") == (refreshed_files, rows)
    assert refresh("corrected")[1] == [("corrected",), ("old",)]


def test_repeated_compaction_preserves_duplicate_counts(spark, database):
    database.publish(
        "t", frame(spark, "id string", [("a",), ("a",), (None,), (None,), ("b",)])
    )

    for _ in range(2):
        assert dict(tuples(upkeep.compact(database, "t"))) == {"a": 2, None: 2, "b": 1}


def test_history_adds_version_only_when_record_changes(spark):
    names = ['"A"', '"A"', "null", '"A"']
    lines = [
        (f"{n}.json", 1, f'{{"id": 7, "name": {name}}}') for n, name in enumerate(names)
    ]
    mapping = [("id", "int", "id", "int"), ("name", "string", "name", "string")]

    versions_df = history.build_version_history(
        frame(spark, "raw_customers", lines), mapping, "id"
    )

    assert sorted(tuples(versions_df)) == [
        (7, 1, "A", None, "0.json", "2.json"),
        (7, 2, None, "name", "2.json", "3.json"),
        (7, 3, "A", "name", "3.json", None),
    ]

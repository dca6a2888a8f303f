"""End-to-end CLI tests. All records and messages are synthetic."""

import json
import re
from datetime import UTC, datetime

import pytest

from tests.support import frame, tuples, write_lines
from wharfline.cli import main
from wharfline.warehouse import shop


@pytest.fixture
def run(spark, lake, capsys):
    def run_cli(*args):
        main([*map(str, args), "--lake", lake.path])
        return capsys.readouterr().out

    yield run_cli
    # Unregister the tables: tests share one catalog, whereas each real CLI run gets its own.
    database = lake.database(shop.DATABASE)
    for table in spark.catalog.listTables(database.name):
        database.forget(table.name)


def test_ingests_files_builds_reports_and_exports_query(run, tmp_path):
    write_lines(
        tmp_path / "customers/a.json",
        {"customer_id": "1", "name": "Ina", "country": "NO"},
    )
    write_lines(tmp_path / "orders/a.json", *[{"customer_id": "1", "amount": 2.25}] * 2)
    query = "SELECT customer_name, email, sum(amount) AS spent FROM customer_orders GROUP BY ALL"

    assert "|NO|4.5|" in run("sales", tmp_path).replace(" ", "")
    run("sql", query, "--output", tmp_path / "result", "--format", "tsv")

    (part_file,) = tmp_path.glob("result/part-*")
    assert part_file.read_text() == "customer_name\temail\tspent\nIna\t\t4.5\n"


def test_refreshed_orders_are_validated_and_survive_rebuild_without_duplicates(
    run, lake, tmp_path
):
    for week, amount in (("first", 1), ("second", None)):
        order = {"order_id": week, "customer_id": week, "amount": amount}
        write_lines(tmp_path / week / f"customers/{week}.json", {"customer_id": week})
        write_lines(tmp_path / week / f"orders/{week}.json", order)

    run("sales", tmp_path / "first")
    run("refresh", tmp_path / "second")
    assert "no_amount" in run("validate")
    run("sales", tmp_path / "first")

    joined_df = lake.database(shop.DATABASE).table(shop.CUSTOMER_ORDERS)
    assert sorted(tuples(joined_df.select("order_id"))) == [("first",), ("second",)]
    assert "|amount|2|1|1|" in run("profile", "orders").replace(" ", "")


@pytest.mark.parametrize(
    ("mode", "rows"), [("rebuild", 1), ("append", 2), ("new-files", 1)]
)
def test_repeated_load_respects_mode(run, database, tmp_path, mode, rows):
    mapping = tmp_path / "mapping.json"
    mapping.write_text(json.dumps([["SKU", "string", "sku", "string"]]))
    write_lines(tmp_path / "in/a.json", {"SKU": 12})

    for _ in range(2):
        run(
            "load",
            "stock",
            tmp_path / "in",
            mapping,
            "--mode",
            mode,
            "--database",
            database.name,
        )

    assert tuples(database.table("stock").select("sku")) == [("12",)] * rows
    listing = run("tables", "--database", database.name).replace(" ", "")
    assert "|stock|sku|" in listing and f"|parquet|{rows}|" in listing


def test_consumed_messages_are_searchable(run, tmp_path):
    write_lines(tmp_path / "bodies", {"text": "late parcel", "level": 3}, "plain words")
    run("send", "support", "--lines", tmp_path / "bodies")
    run("send", "support", "--message", '{"text": "late refund", "level": 1}')
    run("send", "other", "--message", '{"text": "late elsewhere", "level": 3}')

    run("consume", "support")
    run("compact")

    assert run("search").count("sqs_message_id") == 3
    output = run(
        "search", "late", "--field", "body.text", "--between", "body.level", 2, 5
    )
    assert output.count("late") == output.count("late parcel") == 1


def test_search_returns_facet_counts_for_indexed_documents(spark, run, tmp_path):
    sources = [
        '{"tags": ["x", "y"], "open": true}',
        '{"tags": "x", "open": true}',
        '{"tags": "z"}',
    ]
    rows = [
        (n, "notes", str(n), source, datetime.now(UTC))
        for n, source in enumerate(sources)
    ]
    frame(spark, "document_writes", rows).write.parquet(str(tmp_path / "writes"))

    run("put", tmp_path / "writes")
    output = run(
        *"search --documents --index notes --equals open true --facet tags".split()
    )

    assert "|notes|tags|x|2|\n|notes|tags|y|1|\n+" in output.replace(" ", "")


def test_failed_sql_exits_with_error_message(run, database):
    with pytest.raises(SystemExit, match="TABLE_OR_VIEW_NOT_FOUND"):
        run("sql", "SELECT * FROM absent", "--database", database.name)


def test_runs_plan_by_name(spark, data_dir, capsys):
    main(["plan", "sales.revenue_by_country", data_dir])
    assert "revenue" in capsys.readouterr().out

    with pytest.raises(SystemExit):
        main(["plan", "sales.absent", data_dir])
    assert "no plan named sales.absent" in capsys.readouterr().err


def test_help_lists_plan_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["plan", "--help"])

    assert re.search(
        r"sales\.revenue_by_country +Revenue per country", capsys.readouterr().out
    )

"""Tests for tables with idempotent writes keyed by batch label."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests.support import bag, fail_on_evaluation, get_final_plan, frame, tuples
from wharfline.session import changed_settings
from wharfline.sources.batch_table import BatchTable, KeyedTable

SCHEMA = "id string, n int"


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, str(tmp_path), "id bigint")


def test_table_without_batches_is_empty(table):
    assert table.read().columns == ["id"]
    assert table.read().isEmpty()


def test_write_is_idempotent_per_label(spark, table):
    table.write(spark.range(1), "first")
    table.write(spark.range(1, 2), "second")

    assert tuples(table.write(spark.range(50), "first")) == [(0,)]
    assert sorted(tuples(table.read())) == [(0,), (1,)]
    assert tuples(table.read(before="second")) == [(0,)]


def test_failed_batch_is_not_committed_and_can_be_retried(spark, table):
    with pytest.raises(PySparkException, match="stopped on purpose"):
        table.write(fail_on_evaluation(spark.range(5)), "first")

    assert table.read().isEmpty()
    assert table.write(spark.range(5), "first").count() == 5


def test_write_stays_idempotent_after_compaction(spark, table):
    for label in ("first", "second"):
        table.write(spark.range(2), label)

    table.compact()
    table.write(spark.range(2), "second")

    assert table.read().count() == 4
    assert all("compacted" in path for path in table.read().inputFiles())


def test_batches_are_readable_when_session_disables_success_markers(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, partition_by="id")
    no_success_marker_conf = {
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }

    with changed_settings(spark, no_success_marker_conf):
        table.write(frame(spark, SCHEMA, [("a", 1)]), "first")

    assert tuples(table.read()) == [("a", 1)]


def test_rejects_path_with_glob_characters(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "odd [1]"), "id bigint")

    with pytest.raises(ValueError, match="pattern"):
        table.write(spark.range(1), "first")

    assert not list(tmp_path.iterdir())


def test_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.write(spark.range(1), "../x")


def test_upserts_and_deletes_apply_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, keys=["id"])

    def write_batch(label, *rows):
        table.write(frame(spark, f"{SCHEMA}, deleted boolean", rows), label)

    write_batch(
        "1", ("a", 1, False), ("b", 1, False), ("c", 1, False), (None, 1, False)
    )
    write_batch("2", ("a", 2, False), ("b", 2, True))
    assert bag(table.read()) == Counter([("a", 2), ("c", 1), (None, 1)])

    table.compact()
    assert table.has_only_current_versions()

    write_batch("3", ("a", 3, True), ("b", 3, False), (None, 3, False))
    assert not table.has_only_current_versions()
    assert bag(table.read()) == Counter([("b", 3), ("c", 1), (None, 3)])


def test_inserted_rows_are_read_without_shuffle_and_can_be_updated(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, keys=["id"])
    for key in ("a", "b", "b"):
        table.insert(frame(spark, SCHEMA, [(key, 1)]), label=key)
    assert sorted(tuples(table.read())) == [("a", 1), ("b", 1)]
    assert "Exchange" not in get_final_plan(table.read())

    table.write(frame(spark, SCHEMA, [("a", 2)]), "change")

    assert sorted(tuples(table.read())) == [("a", 2), ("b", 1)]


def test_version_column_takes_precedence_over_batch_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, keys=["id"], version="n")
    table.write(frame(spark, SCHEMA, [("a", 9), ("b", 1)]), "1")
    table.write(frame(spark, SCHEMA, [("a", 5), ("b", 5)]), "2")

    assert sorted(tuples(table.read())) == [("a", 9), ("b", 5)]


def test_compaction_deduplicates_keys_in_single_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, keys=["id"], version="n")
    table.write(frame(spark, SCHEMA, [("a", 1), ("a", 2)]), "1")

    table.compact()

    assert table.has_only_current_versions()
    assert tuples(table.stored_versions()) == [("a", 2)]

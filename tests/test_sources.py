"""Tests for source folders, the raw zone, queues and delimited exports. All data is synthetic."""

import csv
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import AnalysisException

from tests.support import bag, frame, tuples, write_lines
from wharfline.session import changed_settings, run_concurrently
from wharfline.sources import delimited
from wharfline.sources.deliveries import LineArchive, RawZone, SourceFolder

EDGE_CASE_CELLS = [
    "",
    " x ",
    "a,b",
    "a\tb",
    'say "x"',
    '"',
    "\\",
    "a\nb",
    "a\r\nb\r",
    "NULL",
    "#x",
]


def test_source_folder_reads_only_top_level_json_files(spark, tmp_path):
    json_files = [
        "a.json",
        "re sent 100%+=.json",
        "é.json",
        "_b.json",
        ".c.json",
        "[1]*.json",
    ]
    for name in [
        *json_files,
        "a.JSON",
        "a.json.tmp",
        "a.txt",
        "old/a.json",
        "day=1/a.json",
    ]:
        write_lines(tmp_path / name, "{}")

    lines_df = SourceFolder(str(tmp_path)).lines(spark)

    assert sorted(tuples(lines_df)) == [(name, "{}") for name in sorted(json_files)]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in ("a.json", "b.json"):
        write_lines(tmp_path / name, *map(str, range(1, 1001)))

    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = tuples(SourceFolder(str(tmp_path)).numbered_lines(spark))

    assert len(lines) == 2000
    assert all(int(line) == line_no for _, line_no, line in lines)


def test_relanding_a_file_overwrites_only_that_file(spark, tmp_path):
    zone = RawZone(str(tmp_path / "raw"))
    write_lines(tmp_path / "monday/a b.json", "one", "two")
    write_lines(tmp_path / "monday/c.json", "z", "", "é", "z")
    write_lines(tmp_path / "tuesday/a b.json", "three")

    for day in ("monday", "tuesday"):
        zone.land(SourceFolder(str(tmp_path / day)).lines(spark))

    assert sorted(tuples(zone.manifest(spark))) == [
        ("a b.json", 1, 5),
        ("c.json", 4, 4),
    ]
    (landed_file,) = (tmp_path / "raw/file_name=c.json").glob("part-*")
    assert landed_file.read_bytes() == (tmp_path / "monday/c.json").read_bytes()


def test_landing_preserves_boms_long_names_and_empty_files(spark, tmp_path):
    zone = RawZone(str(tmp_path / "raw"))
    source = SourceFolder(str(tmp_path / "in"))
    long_name = "%" * 245 + ".json"
    bom_lines = ["\ufeff\ufeff{}", "{}", "\ufeff", "\ufdd0"]
    write_lines(tmp_path / "in" / long_name, *bom_lines)
    for lines in (["old"], []):
        write_lines(tmp_path / "in/a.json", *lines)
        zone.land(source.lines(spark), source.empty_files(spark))

    assert bag(zone.lines(spark)) == Counter((long_name, line) for line in bom_lines)
    assert sorted(tuples(zone.manifest(spark))) == [
        (long_name, 4, 16),
        ("a.json", 0, 0),
    ]
    assert zone.file_names(spark) == {long_name, "a.json"}


def test_landing_an_archive_preserves_line_order_across_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wharfline.sources.deliveries._LINES_PER_TASK", 10)
    df = spark.range(35, 0, -1).selectExpr(
        "'a.json' file_name", "id line_no", "string(id) line"
    )
    df.write.parquet(str(tmp_path / "archive"))

    RawZone(str(tmp_path / "raw")).land(
        LineArchive(str(tmp_path / "archive")).lines(spark)
    )

    parts = sorted((tmp_path / "raw/file_name=a.json").glob("part-*"))
    assert len(parts) == 4
    assert [int(line) for part in parts for line in part.open()] == list(range(1, 36))


def test_concurrent_sends_return_stored_message_ids(spark, lake):
    queues = lake.queues()
    messages = [
        ("a", "same"),
        ("a", "same"),
        ("007", "x\ny"),
        ("b/c", ""),
        ("", "nameless"),
    ]
    assert queues.peek().isEmpty()

    send = partial(
        queues.send, frame(spark, "queue_name string, body string", messages)
    )
    receipts = run_concurrently(spark, send, send, send)

    assert sum(map(bag, receipts), Counter()) == bag(queues.peek())
    assert bag(queues.peek().select("queue_name", "body")) == Counter(messages * 3)
    assert len(bag(queues.peek().select("message_id"))) == len(messages) * 3


@pytest.mark.parametrize(
    "separator", [delimited.CSV, delimited.TSV], ids=["csv", "tsv"]
)
@pytest.mark.parametrize("width", [1, 2])
def test_export_round_trips_with_spark_and_csv_readers(
    spark, tmp_path, separator, width
):
    df = frame(spark, "x string", [(cell,) for cell in [*EDGE_CASE_CELLS, None]])
    expected = [(cell,) * width for cell in [*EDGE_CASE_CELLS, ""]]
    folder = tmp_path / "export"

    header = delimited.write_export(
        df.select(["x"] * width).coalesce(1), str(folder), separator
    )

    assert header == ["x", "x_2"][:width]
    assert (
        tuples(delimited.read_export(spark, str(folder), header, separator)) == expected
    )
    with next(folder.glob("part-*")).open(newline="", encoding="utf-8") as file:
        assert list(map(tuple, csv.reader(file, delimiter=separator))) == [
            (*header,),
            *expected,
        ]


def test_export_fails_if_path_exists(spark, tmp_path):
    write_lines(tmp_path / "precious.txt", "keep")

    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        delimited.write_export(spark.range(1), str(tmp_path))

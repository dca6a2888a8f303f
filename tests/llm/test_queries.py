"""Compare queries with their reference SQL, and test the pipeline on synthetic cases."""

import re
import zlib

import duckdb
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    TextGenerator,
    documents,
    preserves_conflicting_columns,
    records,
)
from tests.support import assert_same_rows, frame
from wharfline.llm import queries, queries_sql
from wharfline.llm.workspace import CheckpointWorkspace
from wharfline.sources import files


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
        (queries.removed_repeats, queries_sql.REMOVED_REPEATS),
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()

    assert_same_rows(
        query(spark, sample_dir).select(*expected.column_names).toArrow(), expected
    )


def test_pipeline_removes_toxic_duplicate_and_contaminated_content(spark, tmp_path):
    generator = TextGenerator(1)
    vocabulary = generator.words(400)
    footer = generator.text(9)
    item = generator.text(25)
    clean = {
        doc_id: " ".join(generator.choices(vocabulary, k=60)) for doc_id in range(200)
    }
    # "blargh" is a placeholder for a toxic word.
    toxic = {200 + doc_id: f"{clean[doc_id][:80]} blargh" for doc_id in range(40)}
    test_cases = {
        300: f"first page\n{footer}",
        301: f"second page\n{footer}",
        302: clean[0],
        303: re.sub(r"(\w+ \w+ \w+) ", "\\1\n", clean[1]),
        304: f"{generator.text(30)} {generator.edited(item, 2)}",
        305: None,
        306: "",
    }
    rows = [*(clean | toxic | test_cases).items(), (2, clean[2])]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(230)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark = frame(spark, "item_id long, text string", [(1, item)])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    result = records(corpus_pipeline.run(spark, str(tmp_path)))

    expected = clean | {300: test_cases[300], 301: "second page", 305: None, 306: ""}
    assert sorted((row["doc_id"], row["text"]) for row in result) == sorted(
        expected.items()
    )
    non_empty_rows = [row for row in result if row["text"]]
    assert all(
        row["n_chars"] == len(row["text"]) and row["n_tokens"] > 0
        for row in non_empty_rows
    )
    assert preserves_conflicting_columns(result)


def test_workspace_deletes_only_its_own_checkpoints(spark):
    with CheckpointWorkspace(spark) as outer:
        with CheckpointWorkspace(spark) as inner:
            inner_df = inner.keep(spark.range(3))
            inner_dir = inner_df.inputFiles()[0].rpartition("/")[0]
            outer_df = outer.keep(inner_df)

        assert not files.glob_exists(spark, inner_dir, "*")
        assert outer_df.count() == 3

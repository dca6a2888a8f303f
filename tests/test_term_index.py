"""Tests for building the inverted index with bounded task sizes. All documents are synthetic."""

import json
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, get_final_plan, frame, tuples
from wharfline.search import ranking, term_index
from wharfline.search.corpus import Corpus
from wharfline.search.term_index import TermIndex


def make_corpus(spark, *contents):
    sources = (json.dumps({"content": content}) for content in contents)
    rows = [(seq, "news", str(seq), source, None) for seq, source in enumerate(sources)]
    return Corpus.from_writes(frame(spark, "document_writes", rows))


def stored_terms(database):
    """Return the terms in each Parquet file of the postings table."""
    paths = sorted(database.table("term_postings").inputFiles())
    return [pq.read_table(path)["term"].to_pylist() for path in paths]


@pytest.fixture
def large_corpus(spark, monkeypatch):
    """Build a skewed corpus with postings for 12 tasks, a third of them for a single term."""
    monkeypatch.setattr(term_index, "POSTINGS_PER_TASK", 100)
    return make_corpus(
        spark, *(f"{'late ' * (i % 7 + 1)} a{i % 9} w{i}" for i in range(400))
    )


def test_terms_are_counted_per_document_without_hash_aggregate(
    spark, database, monkeypatch
):
    spool_spy = Mock(wraps=term_index.spool_and_count)
    monkeypatch.setattr(term_index, "spool_and_count", spool_spy)
    index = TermIndex(database)

    index.build(make_corpus(spark, "Zu früh, zu_spät ZU FRÜH", "zu", "?!", "", None))

    entries_df = index.entries().select(
        "doc_id", "term", "frequency", "first_position", "length"
    )
    assert sorted(tuples(entries_df)) == [
        ("0", "früh", 2, 2, 6),
        ("0", "spät", 1, 4, 6),
        ("0", "zu", 3, 1, 6),
        ("1", "zu", 1, 1, 1),
    ]
    assert "HashAggregate" not in get_final_plan(spool_spy.call_args.args[0])


def test_sort_tasks_scale_with_posting_count(database, large_corpus):
    TermIndex(database).build(large_corpus)

    terms_by_file = stored_terms(database)
    all_terms = [term for terms in terms_by_file for term in terms]
    assert max(map(len, terms_by_file)) <= 150
    assert len(all_terms) == 1200 and all_terms == sorted(all_terms)


def test_shuffle_map_tasks_scale_with_posting_count(
    database, large_corpus, monkeypatch
):
    dataframe_cls = type(large_corpus.versions)
    original_repartition = dataframe_cls.repartitionByRange
    row_counts = []

    def counting_repartition(df, *args):
        row_counts.extend(
            count for _, count in tuples(df.groupBy(spark_partition_id()).count())
        )
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartitionByRange", counting_repartition)

    TermIndex(database).build(large_corpus)

    assert sum(row_counts) == 1200
    assert max(row_counts) <= term_index.POSTINGS_PER_TASK


def test_search_finds_term_split_across_partitions(database, large_corpus):
    index = TermIndex(database)
    index.build(large_corpus)

    ranked_df = index.rank("late a3")

    assert sum("late" in terms for terms in stored_terms(database)) >= 4
    assert_same_rows(
        ranked_df.toArrow(), ranking.rank(large_corpus, "late a3").toArrow()
    )

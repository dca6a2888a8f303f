"""Tests for document storage and search. All documents and messages are synthetic."""

import json
import math
from collections import Counter
from datetime import UTC, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, current_timestamp

from tests.support import bag, get_final_plan, frame, tuples
from wharfline.search import (
    customer_documents,
    matching,
    messages,
    ranking,
    request,
    spelling,
)
from wharfline.search.corpus import Corpus
from wharfline.search.fields import Field
from wharfline.search.request import SearchRequest
from wharfline.search.term_index import TermIndex
from wharfline.session import changed_settings

MIDNIGHT = datetime(2024, 1, 1, tzinfo=UTC)
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

REVIEWS = [
    ("a", {"content": "late late late refund", "rating": 1, "tags": "old"}),
    ("a", {"content": "All fine now", "rating": 5, "tags": ["done"]}),
    (
        "b",
        {
            "content": "Late refund, late reply",
            "rating": 2,
            "tags": ["money", "slow", "slow"],
        },
    ),
    (
        "c",
        {"content": "late", "rating": "2", "tags": "slow", "published": "2024-03-09"},
    ),
    (
        "d",
        {
            "rating": [2.5, 9],
            "tags": [],
            "notes": [{"by": "Ina"}, {"by": ["Ravi", True]}],
        },
    ),
    ("e", {"content": "lat refnud", "rating": None, "tags": [None]}),
]


def writes(spark, *rows):
    """Build a DataFrame of writes to the reviews index from ``(seq, doc_id, source)`` tuples."""
    write_rows = [
        (seq, "reviews", doc_id, source, MIDNIGHT) for seq, doc_id, source in rows
    ]
    return frame(spark, "document_writes", write_rows)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (seq, doc_id, json.dumps(source))
        for seq, (doc_id, source) in enumerate(REVIEWS)
    ]
    return Corpus.from_writes(writes(spark, *rows))


def ids(df):
    return "".join(sorted(doc_id for (doc_id,) in tuples(df.select("doc_id"))))


def test_filters_match_any_field_value_in_latest_version(corpus):
    rating = Field("rating")
    tags = Field("tags")
    note_author = Field.named("notes.by")
    cases = [
        (tags.equals("old"), ""),
        (tags.equals("slow"), "bc"),
        (~tags.equals("slow"), "ade"),
        (tags.exists(), "abc"),
        (rating.equals(2), "b"),
        (rating.between(2, 3), "bd"),
        (rating.between("1", "3") | ~rating.exists(), "ce"),
        (note_author.equals("Ravi") & note_author.equals(True), "d"),
    ]

    for condition, expected_ids in cases:
        assert (
            ids(SearchRequest(where=condition).hits(corpus)) == expected_ids
        ), condition


@pytest.mark.parametrize(
    ("search", "wanted"),
    [
        (SearchRequest(), "abcde"),
        (SearchRequest("elsewhere"), ""),
        (SearchRequest("reviews", "REFUND, late"), "bc"),
        (SearchRequest("reviews", "refund late late", all_terms=True), "b"),
        (SearchRequest("reviews", "?!", all_terms=True), ""),
        (SearchRequest("reviews", "2024", field=Field("published")), "c"),
    ],
)
def test_text_query_matches_any_or_all_terms(corpus, search, wanted):
    assert ids(search.hits(corpus)) == wanted


def test_filter_restricts_hits_without_changing_scores(corpus):
    def compute_bm25(tf, doc_length):
        return math.log(2) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * doc_length / 2.5))

    def get_top_hits(search, **pagination):
        return sorted(
            tuples(search.top(corpus, **pagination).select("place", "doc_id", "score"))
        )

    score_b = pytest.approx(compute_bm25(2, 4))
    score_c = pytest.approx(compute_bm25(1, 1))
    assert get_top_hits(SearchRequest(text="late")) == [
        (1, "c", score_c),
        (2, "b", score_b),
    ]
    assert get_top_hits(SearchRequest(text="late"), size=1, offset=1) == [
        (2, "b", score_b)
    ]
    assert get_top_hits(
        SearchRequest(text="late", where=Field("tags").equals("money"))
    ) == [(1, "b", score_b)]


def test_hit_is_counted_once_per_facet_bucket(corpus):
    facets = {
        "tag": Field("tags").by_value(),
        "month": Field("published").by_month(),
        "stars": Field("rating").by_range(5),
    }

    buckets_df = SearchRequest().aggregate(
        corpus, facets, rating=Field("rating").number()
    )

    assert sorted(
        tuples(buckets_df.select("facet", "facet_value", "hits", "max_rating"))
    ) == [
        ("month", "2024-03", 1, None),
        ("stars", "0", 2, 2.0),
        ("stars", "5", 2, 5.0),
        ("tag", "done", 1, 5.0),
        ("tag", "money", 1, 2.0),
        ("tag", "slow", 2, 2.0),
    ]


def test_match_phrase_accepts_any_length_but_requires_a_term(corpus):
    assert tuples(matching.match_phrase(corpus, "refund: LATE reply", context=1)) == [
        ("reviews", "b", 1, 2, "late refund late reply")
    ]
    with pytest.raises(ValueError, match="no terms"):
        matching.match_phrase(corpus, "...")


def test_transposition_counts_as_two_edits(spark, corpus):
    searches_df = frame(
        spark, "saved_searches", [(1, "reviews", "late refund fin", None)]
    )

    assert ids(matching.match_fuzzy(corpus, "Refund", max_distance=1)) == "b"
    assert ids(matching.match_fuzzy(corpus, "Refund", max_distance=2)) == "be"
    assert sorted(tuples(spelling.find_spelling_variants(corpus, searches_df))) == [
        (1, "fin", "fine", 1),
        (1, "late", "lat", 1),
    ]


def test_saved_search_ranking_is_unaffected_by_filter_saturation(
    spark, corpus, monkeypatch
):
    search_rows = [(1, "reviews", "late refund", None), (2, "reviews", "fine late", 1)]
    searches_df = frame(spark, "saved_searches", search_rows)
    expected = Counter([(1, 1, "b"), (1, 2, "c"), (2, 1, "a")])

    for filter_bytes in (2**17, 1):
        monkeypatch.setattr(ranking, "_FILTER_BYTES", filter_bytes)
        assert bag(ranking.rank_saved(corpus, searches_df).drop("score")) == expected


def test_large_max_hits_keeps_window_group_limit_for_other_searches(spark, corpus):
    search_rows = [(1, "reviews", "late", 1), (2, "reviews", "late refund", 5000)]

    with changed_settings(spark, NO_BROADCASTS):
        hits_df = ranking.rank_saved(
            corpus, frame(spark, "saved_searches", search_rows)
        )
        assert "WindowGroupLimit" in get_final_plan(hits_df)

    assert bag(hits_df.drop("score")) == Counter(
        [(1, 1, "c"), (2, 1, "b"), (2, 2, "c")]
    )


def test_pagination_numbers_rows_without_document_text(spark, corpus, monkeypatch):
    with_places_spy = Mock(wraps=request.with_places)
    monkeypatch.setattr(request, "with_places", with_places_spy)

    with changed_settings(spark, NO_BROADCASTS):
        plan = get_final_plan(SearchRequest().pages(corpus))

    assert with_places_spy.call_args.args[0].columns == ["index_name", "doc_id", "seq"]
    assert "Aggregate" not in plan and "parseJson" not in plan


def test_rebuilt_term_index_drops_old_entries_and_pushes_down_filters(
    spark, corpus, database
):
    index = TermIndex(database)
    index.build(corpus)

    index.build(Corpus.from_writes(writes(spark, (1, "z", '{"content": "too late"}'))))

    entries_df = index.entries().filter("term = 'late'")
    assert ids(entries_df) == "z"
    assert get_final_plan(entries_df).count("EqualTo(term,late)") == 2


def test_store_keeps_highest_seq_across_batches_replays_and_compaction(spark, lake):
    store = lake.documents()
    first_batch = writes(
        spark, (5, "a", '{"v": 5}'), (6, "a", "[]"), (1, "b", '{"v": 1}')
    )
    second_batch = writes(spark, (2, "a", '{"v": 2}'), (3, "b", "{}"), (7, "c", None))

    store.apply(first_batch)
    store.compact()
    for batch in (second_batch, first_batch):
        store.apply(batch)

    expected = [("a", '{"v": 5}'), ("b", "{}")]
    assert sorted(tuples(store.documents().select("doc_id", "source"))) == expected
    assert (
        sorted(tuples(store.corpus().current("source").select("doc_id", "source")))
        == expected
    )
    assert sorted(tuples(store.versions())) == [
        ("reviews", "a", 2),
        ("reviews", "b", 2),
    ]
    rejects_df = store.rejects().select("seq", "source", "reason")
    assert sorted(tuples(rejects_df)) == [
        (6, "[]", "not_object"),
        (7, None, "malformed"),
    ]


def test_search_on_compacted_index_prunes_partitions_and_avoids_shuffle(spark, lake):
    store = lake.documents()
    store.apply(writes(spark, (1, "a", "{}")))
    store.compact()

    plan = get_final_plan(SearchRequest("reviews", "late").hits(store.corpus()))

    assert "Exchange" not in plan
    assert "reviews" in plan.partition("PartitionFilters")[2].partition("]")[0]


def test_backfill_uses_supplied_timestamp_and_is_idempotent(spark, lake):
    store = lake.messages()
    bodies = {
        "huge": "[1e999]",
        "tricky": '{"a":1,"sqs_message_id":"x"}',
        "twice": '{"a":1,"a":2}',
    }
    rows = [
        (message_id, "queue", body, MIDNIGHT) for message_id, body in bodies.items()
    ]
    archive_df = frame(spark, "queue_messages", rows * 2)

    for indexed_at in (col("sent_at"), current_timestamp()):
        messages.backfill(store, "events", archive_df, indexed_at)

    envelopes_df = messages.read_envelopes(store, "events")
    assert dict(tuples(envelopes_df.select("sqs_message_id", "body"))) == bodies | {
        "twice": '{"a":2}'
    }
    assert (
        tuples(envelopes_df.select("indexed_at"))
        == [("2024-01-01T00:00:00.000000+00:00",)] * 3
    )


def test_customer_index_rebuild_removes_deleted_customers(spark, lake, database):
    store = lake.documents()
    retained_rows = [("1", "Ina", None, "NO"), ("1", "", None, "NO")]
    store.apply(writes(spark, (1, "a", "{}")))
    order_rows = [
        ("o", "1", product, None, None) for product in (None, "lamp", "mug", "mug")
    ]
    database.publish("orders", frame(spark, "warehouse_orders", order_rows))
    for customer_rows in ([*retained_rows, ("2", "Ravi", None, None)], retained_rows):
        database.publish(
            "customers", frame(spark, "warehouse_customers", customer_rows)
        )
        customer_documents.rebuild_index(database, store)

    sources = dict(tuples(store.corpus().current("source").select("doc_id", "source")))

    assert sources.keys() == {"a", "1"}
    assert json.loads(sources["1"]) == {
        "names": ["", "Ina"],
        "emails": [],
        "countries": ["NO"],
        "purchases": [
            {"product": product, "orders": order_count, "spent": None}
            for product, order_count in (("mug", 2), ("lamp", 1), (None, 1))
        ],
    }

"""Tests for results that a SQL comparison cannot verify: row order, estimates, models and JSON."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import (
    INVALID,
    assert_same_rows,
    bag,
    query_duckdb,
    parse_strict_json,
    tuples,
)
from wharfline.plans import customers, documents, loading, messages, orders, sales
from wharfline.plans.customers_sql import RFM_FEATURES
from wharfline.plans.inputs_sql import DOCUMENTS, JOINED, PURCHASES, day, string


def query_grouped_values(data_dir, query):
    """Run a two-column query and group the second column's values by the first."""
    groups = defaultdict(list)
    for key, value in tuples(query_duckdb(data_dir, query)):
        groups[key].append(value)
    return groups


def iter_paths_and_types(value, path=None):
    if isinstance(value, list):
        for element in value:
            yield from iter_paths_and_types(element, path)
    elif value is not None and path is not None:
        yield path, {dict: "object", str: "string", bool: "boolean"}.get(
            type(value), "number"
        )
    if isinstance(value, dict):
        for name, member in value.items():
            yield from iter_paths_and_types(
                member, name if path is None else f"{path}.{name}"
            )


@pytest.mark.parametrize(
    ("plan", "column", "descending"),
    [
        (sales.orders_by_date, "order_date", False),
        (sales.spend_by_customer, "total_spent", True),
        (sales.revenue_by_country, "revenue", True),
        (sales.orders_per_customer, "orders", True),
    ],
)
def test_sales_report_is_sorted_with_nulls_last(
    spark, data_dir, plan, column, descending
):
    values = plan(spark, data_dir).toArrow()[column].to_pylist()

    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert values[: len(sorted_non_null)] == sorted_non_null


def test_preview_returns_five_source_rows(spark, data_dir):
    preview_rows = bag(sales.preview(spark, data_dir))

    assert preview_rows.total() == 5
    assert preview_rows <= Counter(tuples(query_duckdb(data_dir, f"FROM {JOINED}")))


def test_forecast_matches_least_squares_fit(spark, data_dir):
    days = [date(2023, 1, 1) + timedelta(n) for n in range(731 + 28)]
    design = np.array([[n, *np.eye(7)[day.weekday()]] for n, day in enumerate(days)])
    expected = {}
    for country, dates in query_grouped_values(
        data_dir, f"SELECT country, order_date FROM {JOINED}"
    ).items():
        history = np.array([dates.count(day.isoformat()) for day in days[:731]])
        if history.any():
            predicted = design @ np.linalg.lstsq(design[:731], history, rcond=None)[0]
            rmse = np.sqrt(np.mean((predicted[:731] - history) ** 2))
            expected |= {
                (country, day): (n, rmse) for day, n in zip(days[731:], predicted[731:])
            }

    forecast = tuples(sales.order_volume_forecast(spark, data_dir))

    assert len(forecast) == len(expected)
    for row in forecast:
        assert row[2:] == pytest.approx(expected[row[:2]], abs=1e-9)


def test_estimated_buyers_approximate_exact_counts(spark, data_dir):
    buyers = query_grouped_values(
        data_dir, "SELECT product, customer_id FROM warehouse_orders"
    )

    estimates = tuples(orders.estimated_buyers(spark, data_dir))

    assert len(estimates) == len(buyers)
    for product, count, estimate in estimates:
        assert count == len(buyers[product])
        assert estimate == pytest.approx(len(set(buyers[product]) - {None}), rel=0.05)


def test_estimated_percentiles_are_input_values_within_rank_tolerance(spark, data_dir):
    amounts_by_product = query_grouped_values(
        data_dir, "SELECT product, amount FROM warehouse_orders WHERE amount NOTNULL"
    )

    estimates = tuples(orders.estimated_percentiles(spark, data_dir))

    assert len(estimates) == len(amounts_by_product)
    for product, count, *percentiles in estimates:
        amounts = sorted(amounts_by_product[product])
        assert count == len(amounts)
        for quantile, amount in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = range(
                bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_active_customers_approximate_exact_counts(spark, data_dir):
    buyers = query_grouped_values(
        data_dir, f"SELECT order_day, customer_id FROM {PURCHASES}"
    )

    estimates = tuples(customers.active_customers(spark, data_dir))

    assert len(estimates) == len(buyers)
    for day, count, *approx_counts in estimates:
        trailing_buyers = [buyers[day - timedelta(days_ago)] for days_ago in range(28)]
        exact_counts = [
            len(set().union(*trailing_buyers[:window])) for window in (1, 7, 28)
        ]
        assert count == len(buyers[day])
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, data_dir):
    result = customers.customer_segments(spark, data_dir).toArrow()

    assert_same_rows(
        result.drop_columns("segment"), query_duckdb(data_dir, RFM_FEATURES)
    )
    labels = result["segment"].to_numpy()
    points = np.log1p(
        np.column_stack([result[x] for x in ("recency_days", "orders", "spend")])
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_frequent_terms_includes_common_and_excludes_rare_terms(spark, data_dir):
    terms = query_grouped_values(
        data_dir, f"SELECT index_name, unnest(terms) FROM {DOCUMENTS}"
    )

    actual = {
        row[:2]: row[2:] for row in tuples(documents.frequent_terms(spark, data_dir))
    }

    for index, occurrences in terms.items():
        total = len(occurrences)
        for term, count in Counter(occurrences).items():
            if count >= 0.002 * total or (index, term) in actual:
                estimate = pytest.approx(count, abs=0.001 * total)
                assert actual.pop((index, term)) == (estimate, total)
                assert count >= 0.001 * total
    assert not actual


def test_field_mapping_matches_reference_traversal(spark, data_dir):
    sources = tuples(
        query_duckdb(data_dir, f"SELECT index_name, source FROM {DOCUMENTS}")
    )
    doc_counts = Counter(
        (index, *field)
        for index, source in sources
        for field in set(iter_paths_and_types(json.loads(source)))
    )
    type_counts = Counter(field[:2] for field in doc_counts)

    assert bag(documents.field_mapping(spark, data_dir)) == Counter(
        (*field, count, type_counts[field[:2]] > 1)
        for field, count in doc_counts.items()
    )


def test_composed_search_matches_full_scan(spark, data_dir):
    query = f"""SELECT doc_id, source, terms, strftime({day(string("doc", "published"))}, '%Y-%m')
                FROM {DOCUMENTS} WHERE index_name = 'reviews'"""
    reviews = tuples(query_duckdb(data_dir, query))
    corpus = [terms for _, _, terms, _ in reviews if terms]

    def bm25(term, terms):
        doc_freq = sum(term in doc for doc in corpus)
        term_freq = terms.count(term)
        idf = math.log(1 + (len(corpus) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_ratio = len(terms) / np.mean([len(doc) for doc in corpus])
        return idf * 2.2 * term_freq / (term_freq + 1.2 * (0.25 + 0.75 * length_ratio))

    scores, ratings = {}, defaultdict(list)
    for doc_id, source, terms, month in reviews:
        rating, tags = map(json.loads(source).get, ("rating", "tags"))
        tags = {
            tag
            for tag in (tags if isinstance(tags, list) else [tags])
            if isinstance(tag, str)
        }
        is_low_rating = type(rating) in (int, float) and 1 <= rating <= 3
        if is_low_rating and "draft" not in tags and {"late", "refund"} & set(terms):
            scores[doc_id] = bm25("late", terms) + bm25("refund", terms)
            buckets = [
                ("stars", str(int(rating))),
                ("month", month),
                *(("tag", t) for t in tags),
            ]
            for facet, value in buckets:
                ratings[facet, value].append(rating)

    rows = documents.composed_search(spark, data_dir).collect()

    top_ids = sorted(scores, key=lambda doc_id: (-round(scores[doc_id], 6), doc_id))[
        :10
    ]
    hits = sorted(
        (row.place, row.doc_id, row.score) for row in rows if row.section == "hit"
    )
    assert hits == [
        (rank, key, pytest.approx(scores[key])) for rank, key in enumerate(top_ids, 1)
    ]
    assert len(hits) > 1
    facets = {
        (row.facet, row.facet_value): (row.hits, row.sum_rating)
        for row in rows
        if row.facet
    }
    assert facets == {
        bucket: (len(values), pytest.approx(sum(values)))
        for bucket, values in ratings.items()
        if bucket[1] is not None
    }


def typed(value):
    """Return a (string, number, boolean) tuple with only the value's matching column populated."""
    column_types = ((str,), (int, float), (bool,))
    return tuple(value if type(value) in types else None for types in column_types)


def test_linked_tables_contain_all_document_values(spark, data_dir):
    def flatten(value, table="", positions=(), column=""):
        if isinstance(value, dict):
            for name, member in value.items():
                escaped_name = name.replace("~", "~0").replace("/", "~1")
                yield from flatten(member, table, positions, f"{column}/{escaped_name}")
        elif isinstance(value, list):
            for index, element in enumerate(value):
                yield from flatten(
                    element, f"{table}{column}/*", (*positions, str(index))
                )
        elif value is not None:
            yield table, ".".join(positions), column, *typed(value)

    docs = tuples(
        query_duckdb(data_dir, f"SELECT index_name, doc_id, source FROM {DOCUMENTS}")
    )

    assert bag(documents.linked_cells(spark, data_dir)) == Counter(
        (*key, *cell) for *key, source in docs for cell in flatten(json.loads(source))
    )


def test_unmapped_load_preserves_values_and_types(spark, data_dir):
    type_names = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        float: "number",
    }
    expected, field_types = {}, defaultdict(set)
    for table in ("customers", "orders"):
        query = f"FROM raw_{table} WHERE file_name ~ '^(archive/)?[^/]*[.]json$'"
        for file_name, line_no, line in tuples(query_duckdb(data_dir, query)):
            is_record = isinstance(parse_strict_json(line), dict)
            for field, value in (
                json.loads(line, parse_int=float).items() if is_record else ()
            ):
                if value is not None:
                    expected[table, file_name, line_no, field] = value
                    field_types[table, field].add(type_names[type(value)])

    rows = tuples(loading.unmapped_cells(spark, data_dir))

    assert Counter(row[:4] for row in rows) == Counter(expected.keys())
    for table, file_name, line_no, field, inferred_type, *scalars, nested in rows:
        value = expected[table, file_name, line_no, field]
        seen_types = field_types[table, field]
        assert {inferred_type} == (seen_types if len(seen_types) == 1 else {"mixed"})
        assert tuple(scalars) == typed(value)
        assert (nested and json.loads(nested)) == (
            value if type(value) in (list, dict) else None
        )


def test_message_bodies_parse_as_json_or_fall_back_to_raw_text(spark, data_dir):
    bodies = tuples(
        query_duckdb(data_dir, "SELECT message_id, body FROM queue_messages")
    )
    expected = {
        key: (
            {"raw": body}
            if parse_strict_json(body) is INVALID
            else parse_strict_json(body)
        )
        for key, body in bodies
    }

    parsed = tuples(
        messages.parsed_bodies(spark, data_dir).select("message_id", "body_json")
    )
    indexed = tuples(messages.backfilled_index(spark, data_dir))

    assert {key: json.loads(text) for key, text in parsed} == expected
    assert len(indexed) == len(expected)
    for key, indexed_at, _, document in indexed:
        envelope = {
            "sqs_message_id": key,
            "body": expected[key],
            "indexed_at": indexed_at,
        }
        assert json.loads(document) == envelope

"""Skew tests: when a join cannot be broadcast, Spark must split a key with a third of the rows."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import explode, expr, lit

from tests.support import get_final_plan
from wharfline.operators import cooccurrence, keys
from wharfline.operators.joins import lookup
from wharfline.reports import customers, events, orders, sales
from wharfline.search import matching, ranking
from wharfline.search.corpus import Corpus
from wharfline.search.term_index import TermIndex
from wharfline.session import changed_settings
from wharfline.warehouse import quality

# Simulate a large cluster by scaling its thresholds down to the size of the test tables.
SKEW_TEST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

JOBS = {
    "lookup": lambda o, c: lookup(o, c.groupBy("customer_id").count(), ["customer_id"]),
    "upsert": lambda o, c: keys.upsert(
        c, keys.get_latest_records(c, ["customer_id"], "name"), "customer_id"
    ),
    "customer_orders": sales.customer_orders,
    "spend_by_customer": sales.spend_by_customer,
    "matched_and_unmatched": sales.matched_and_unmatched,
    "with_order_counts": customers.with_order_counts,
    "lapsed_customers": lambda o, c: customers.lapsed_customers(o, c, date.max),
    "unusually_large_orders": lambda o, c: orders.unusually_large_orders(o),
}


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    with changed_settings(spark, SKEW_TEST_CONF):
        yield


def make_skewed_df(spark, *columns):
    skewed_key_expr = "if(id % 3 = 0, 'reseller', string(id)) AS customer_id"
    return spark.range(24_000, numPartitions=6).selectExpr(skewed_key_expr, *columns)


@pytest.fixture
def tables(spark):
    order_columns = [
        "'lamp' AS product",
        "double(id) AS amount",
        "'2024-01-01' AS order_date",
    ]
    return (
        make_skewed_df(spark, "md5(string(id)) AS order_id", *order_columns),
        make_skewed_df(
            spark, "md5(string(id)) AS name", "'' AS email", "'NO' AS country"
        ),
    )


def find_customer_joins(df):
    plan_lines = get_final_plan(df).splitlines()
    return [
        line
        for line in plan_lines
        if "SortMergeJoin" in line and "[customer_id" in line
    ]


@pytest.mark.parametrize("name", JOBS)
def test_all_joins_on_hot_key_use_skew_join(tables, name):
    orders_df, customers_df = tables
    if name in ("customer_orders", "matched_and_unmatched"):
        # These jobs return every matching pair, so give each table a different hot key.
        customers_df = customers_df.replace("reseller", "copied", "customer_id")

    joins = find_customer_joins(JOBS[name](orders_df, customers_df))

    assert joins and all("skew=true" in join for join in joins)


def test_unknown_customer_check_uses_skew_join(tables):
    (join,) = find_customer_joins(quality.check_orders(*tables))

    assert "skew=true" in join


def test_funnel_steps_use_skew_join(spark):
    sent_at_expr = "timestamp_micros(abs(xxhash64(id)) DIV 10000) AS sent_at"
    events_df = make_skewed_df(spark, sent_at_expr).withColumn(
        "event", explode(lit(["view", "cart"]))
    )

    funnel_df = events.get_funnel_step_times(
        events_df, "customer_id", {"viewed": "view", "carted": "cart"}
    )

    (join,) = find_customer_joins(funnel_df)
    assert "skew=true" in join


@pytest.mark.parametrize("job", ["saved searches", "term index", "alerts"])
def test_joins_on_hot_term_use_skew_join(spark, database, job):
    source_expr = "to_json(named_struct('content', concat('common w', id))) AS source"
    writes_df = spark.range(24_000, numPartitions=6).selectExpr(
        "id AS seq", "'news' AS index_name", "md5(string(id)) AS doc_id", source_expr
    )
    corpus = Corpus.from_writes(writes_df)
    searches_df = spark.range(1).selectExpr(
        "id AS search_id",
        "max('news') OVER () AS index_name",
        "'common' query_text",
        "3 max_hits",
    )
    if job == "term index":
        TermIndex(database).build(corpus)
        result_df = TermIndex(database).entries()
    else:
        search_fn = (
            ranking.rank_saved
            if job == "saved searches"
            else matching.satisfied_searches
        )
        result_df = search_fn(corpus, searches_df)

    joins = [
        line
        for line in get_final_plan(result_df).splitlines()
        if "SortMergeJoin" in line
    ]

    term_joins = [join for join in joins if "term#" in join]
    assert term_joins and all("skew=true" in join for join in term_joins)


@pytest.mark.parametrize("unmatched", [0, 2000])
def test_preview_avoids_joining_full_tables(tables, unmatched):
    orders_df, customers_df = tables
    customer_id = expr(f"if(amount < {unmatched}, 'unknown', customer_id)")

    preview_df = sales.preview(
        orders_df.withColumn("customer_id", customer_id), customers_df
    )

    assert preview_df.count() == 5 and "Join" not in get_final_plan(preview_df)


def test_preview_finds_matches_beyond_probed_orders(tables, monkeypatch):
    orders_df, customers_df = tables
    monkeypatch.setattr(sales, "_PROBE_SIZES", (10, 100))

    preview_df = sales.preview(
        orders_df, customers_df.filter("try_cast(customer_id AS int) > 23990")
    )

    assert preview_df.count() == 5


def test_cooccurrence_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "ROWS_PER_SHARD", 100)
    items_df = spark.range(1100).selectExpr("id DIV 2 AS basket", "id % 2 AS item")

    plan = get_final_plan(
        cooccurrence.count_cooccurrences(items_df, at_least=1, tile_size=8)
    )

    assert re.search(r"shufflepartitionidpassthrough\(.*, 11\)", plan)

"""Tests that eagerly evaluated plans handle empty input tables."""

import pyarrow.parquet as pq
import pytest

from wharfline.plans import get_all_plans
from wharfline.sources import snapshot

EAGER_PLANS = [
    "loading.sales_reports",
    "loading.merged_orders",
    "orders.bought_together",
    "customers.rfm_scores",
    "customers.customer_segments",
    "messages.orders_before_support",
    "documents.saved_search_hits",
    "streams.indexed_deliveries",
    "streams.arrived_orders",
]


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("empty"))
    for table in snapshot.SCHEMAS:
        schema = pq.read_schema(snapshot.get_table_path(data_dir, table))
        pq.write_table(schema.empty_table(), snapshot.get_table_path(output_dir, table))
    return output_dir


@pytest.mark.parametrize("name", EAGER_PLANS)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert get_all_plans()[name](spark, empty_dir).collect() == []

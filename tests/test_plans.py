"""Check every plan that has a SQL equivalent against DuckDB, including edge-case rows."""

from importlib import import_module

import pytest

from tests.support import assert_same_rows, query_duckdb
from wharfline.plans import get_all_plans

# A plan's SQL constant is named after the plan in uppercase, except for these overrides.
SQL_NAMES = {
    "user_query": "CREDITS_BY_COUNTRY",
    "best_documents_by_index": "BEST_DOCUMENTS",
}

# Generated IDs, processing timestamps and JSON text, covered by each module's own tests.
COLUMNS_NOT_IN_SQL = {
    "resent_messages": ["message_id"],
    "parsed_bodies": ["body_json"],
    "backfilled_index": ["document"],
    "indexed_deliveries": ["doc_id", "body", "indexed_at"],
    "indexed_messages": ["body"],
    "indexed_customers": ["document"],
}

# Estimates, models and free-form results, checked against brute force in test_free_plans.
PLANS_WITHOUT_SQL = {
    "preview",
    "order_volume_forecast",
    "estimated_buyers",
    "estimated_percentiles",
    "customer_segments",
    "active_customers",
    "field_mapping",
    "composed_search",
    "frequent_terms",
    "unmapped_cells",
    "linked_cells",
}

UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def plans_with_sql():
    for full_name, plan in get_all_plans().items():
        name = plan.__name__
        if name not in PLANS_WITHOUT_SQL:
            sql_module = import_module(f"{plan.__module__}_sql")
            statement = getattr(sql_module, SQL_NAMES.get(name, name.upper()))
            yield pytest.param(plan, statement, id=full_name)


@pytest.mark.parametrize(("plan", "statement"), list(plans_with_sql()))
def test_plan_matches_reference_sql(spark, data_dir, plan, statement):
    # Use a new session so the plan cannot depend on config set by an earlier plan.
    result_df = plan(spark.newSession(), data_dir)
    actual = result_df.toArrow().drop_columns(COLUMNS_NOT_IN_SQL.get(plan.__name__, []))

    assert actual.num_rows > 0
    assert_same_rows(actual, query_duckdb(data_dir, statement))
    physical_plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in physical_plan
    ]

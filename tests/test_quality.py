"""Tests for data quality checks on warehouse orders."""

import random

from tests.support import frame, tuples
from wharfline.warehouse import quality


def test_orders_are_split_into_clean_and_quarantined_with_reasons(spark, database):
    customers_df = frame(spark, "customer_id string", [("known",), ("known",), ("",)])
    valid_row = ("a", "known", "lamp", 1.0, "2024-01-01")
    invalid_rows = [("b", "KNOWN", None, 1.0, "2024-01-01")] * 2 + [
        ("", "", None, None, None)
    ] * 2
    orders_df = frame(spark, "warehouse_orders", [valid_row, *invalid_rows])

    violation_counts = quality.validate_orders(database, orders_df, customers_df)

    assert violation_counts == dict.fromkeys(quality.ORDER_RULES, 2)
    assert tuples(database.table(quality.CLEAN_ORDERS)) == [valid_row]
    assert {row[-1] for row in tuples(database.table(quality.QUARANTINED_ORDERS))} == {
        "repeated_order_id,unknown_customer",
        "no_order_id,no_customer_id,no_amount,bad_date",
    }

    quality.validate_orders(database, orders_df.filter("order_id = 'a'"), customers_df)
    assert database.table(quality.QUARANTINED_ORDERS).isEmpty()


def test_binned_reconciliation_matches_brute_force(spark):
    rng = random.Random(6)

    def generate_amount():
        base = rng.choice([None, 0.0, 0.0, 99.95, 99.95, 3e13, 1e300])
        return None if base is None else base + rng.randrange(-15, 15) / 1000

    order_rows = [(str(rng.randrange(100)), generate_amount()) for _ in range(600)]
    message_rows = [
        (n, str(rng.randrange(110)), generate_amount()) for n in range(2000)
    ] + [(-1, None, 1.0)]

    def compute_expected(order_id, message_amount):
        amounts = [amount for key, amount in order_rows if key == order_id]
        if not amounts:
            return 0, "missing" if order_id else "no_id"
        comparable = [
            amount for amount in amounts if None not in (amount, message_amount)
        ]
        matched = message_amount in amounts or any(
            abs(amount - message_amount) < 0.005 for amount in comparable
        )
        return len(amounts), "matched" if matched else "amount_differs"

    result_df = quality.reconcile(
        frame(spark, "message_id int, order_id string, amount double", message_rows),
        frame(spark, "order_id string, amount double", order_rows),
    )

    assert sorted(tuples(result_df)) == sorted(
        (*row, *compute_expected(*row[1:])) for row in message_rows
    )

"""Synthetic edge-case rows for every table. Some are intentionally malformed."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NOON = datetime(2024, 12, 20, 12, tzinfo=UTC)

CUSTOMERS = [
    (None, None, None, None),
    ("", "", "", ""),
    ("X1", ' tab\there, "quoted" \\ ', "Shared@Example.test ", "DE"),
    ("X1", "line\r\nbreak\r", "second@example.test", None),
    ("X2", "NULL", "shared@example.test", " de\t"),
    ("X2", "NULL", "shared@example.test", " de\t"),
    ("X3", "\\N", "second@example.test", "ß"),
    ("x1", "📦 Ünïcode", "two@at@signs", "DE"),
    ("X4", "#hash", "none@unknown.invalid", "US"),
    ("X5", '"', "none@unknown.invalid", "US\n"),
]

ORDERS = [
    (None, None, None, None, None),
    ("", "", "", 0.0, ""),
    ("P1", "X1", "lamp", -0.0, "2024-02-29"),
    ("P2", "X1", "LAMP", 1000.0, "2023-02-29"),
    ("P2", "X1", None, 999.9999999999999, "2024-10-01"),
    ("P3", "X2", " padded", 2.675, "2024-1-01"),
    ("P4", "X2", "📦", -0.005, "31.01.2024"),
    ("P5", "X2", "￿", None, "2024-01-31T24:00:00"),
    ("P6", "X3", "", 50.0, "2024-03-01\n"),
    ("O" + "9" * 19, None, "big", 1e17, "2024/12/31"),
    *[("P10", "X5", "big", amount, "someday") for amount in (1.0, 2.0, 4e15)],
    ("P7", "x1", "lamp", 0.001, "2024-11-20"),
    ("P8", "x1", "lamp", 7.0, "2024-11-19"),
    *[("P9", "X4", "copied", 12.5, "2024-12-20")] * 2000,
]

ORDER_LINES = [
    "",
    " \t",
    "{}",
    "null",
    '[{"order_id": "in a list"}]',
    '{"order_id": "Q1"} {"order_id": "Q2"}',
    '{"order_id": "Q3",}',
    '{"order_id": "bad\\q, "amount": 1}',
    '{"order_id": "Q4", "amount": NaN}',
    '{"order_id": 1.50, "customer_id": true, "product": {"a": 1}, "amount": "1e3"}',
    '{"order_id": "first", "order_id": "Q5", "amount": 1E2, "order_date": "2025-02-30"}',
    '\t{"order_id": "Q6", "Customer_ID": "X1", "amount": "-12.505", "product": ["x"]} ',
    '{"order_id": "Q7", "customer_id": "X2", "amount": 123456789012345678901234567890}',
    '{"order_id": "P1", "customer_id": "X1", "amount": 0, "order_date": "2025-01-02"}',
    '{"order_id": "P2", "customer_id": "X9", "product": "\\ud83d\\udce6\\n", "amount": " 1"}',
]

CUSTOMER_LINES = [
    "{}",
    '{"customer_id": "X1", "name": "earlier"}',
    '{"customer_id": "X1", "name": "later", "country": null}',
    '{"customer_id": "X2", "name": "NULL", "email": "shared@example.test", "country": " de\\t"}',
    '{"customer_id": "", "name": -0}',
    "{'customer_id': 'X3'}",
]


def _event(event: str, customer_id: object = "x1", **fields: object) -> str:
    return json.dumps({"event": event, "customer_id": customer_id, **fields})


# Pairs of (message body, send time in seconds after NOON).
BODIES = [
    ("", 0),
    ("null", 0),
    ("42 apples", 0),
    ('{"raw": "not a fallback"}', 0),
    ('[{"event": "signup", "customer_id": "in a list"}]', 0),
    ('{"event": "payment",\n "event": "page\\u005fview", "customer_id": "x1"}', 0),
    (
        _event(
            "cart_updated", items=[None, 3, {"product": 1, "qty": "2"}, {"qty": 0.5}]
        ),
        1800,
    ),
    (_event("cart_updated", items=[], context="web"), 3600.000001),
    (_event("payment", order_id="P8", ok=True), 10800),
    (_event("order_placed", order_id="P8", amount=7.004), 7200),
    (_event("order_placed", order_id="P8", amount=7.006), 7199),
    (_event("order_placed", "X2", order_id="P5", amount="3"), 43199.999999),
    (_event("order_placed", 7, order_id=7), 43200),
    (_event("payment", order_id="P5", ok="true"), 43200),
    (_event("support_request"), 0),
    (_event("support_request", None), 0),
    (_event("signup", "self", referred_by="self"), 0),
    (_event("signup", "into a loop", referred_by="self"), 0),
    (_event("signup", "twice", referred_by="stranger"), 0),
    (_event("signup", "twice"), 1),
]

SOURCES = [
    ("odd", "1", '{"content": "late delivery", "title": "replaced"}'),
    (
        "odd",
        "1",
        '{"content": "Late, DELIVERY_late delivery; warrenty refund", "tags": "draft"}',
    ),
    ("odd", "1", '{"content": "cut off'),
    ("odd", "1", None),
    ("odd", "2", "[1]"),
    (
        "odd",
        "3",
        '{"content": 5, "title": [], "rating": "4.5", "author": [{"country": "DE"}]}',
    ),
    (
        "odd",
        "",
        '{"content": "refund", "tags": ["a", "a", null, ["b"], 1], "rating": 1e0}',
    ),
    (
        "odd",
        "4",
        '{"a": [[{"b": [null, 1, {"c": true}]}], []], "a.b": "dotted", "": {"": 1}}',
    ),
    (
        "",
        "1",
        '{"content": "x", "content": "wárranty refund", "published": "2024-02-30"}',
    ),
    ("a/b=c", "1", "{}"),
]


def _build_raw_rows(lines: list[str]) -> list[tuple]:
    names = ("_odd 100%+=.json", "odd.JSON", "folder/odd.json")
    return [
        (name, line_no, line)
        for name in names
        for line_no, line in enumerate(lines, start=1)
    ]


_MESSAGES = [
    (f"odd-{index}", "checkout", body, NOON + timedelta(seconds=seconds))
    for index, (body, seconds) in enumerate(BODIES)
]

TABLES = {
    "warehouse_customers": CUSTOMERS,
    "warehouse_orders": ORDERS,
    "raw_customers": _build_raw_rows(CUSTOMER_LINES),
    "raw_orders": _build_raw_rows(ORDER_LINES),
    "queue_messages": _MESSAGES + _MESSAGES[5:10] * 50,
    "document_writes": [
        (10**9 + index, *write, NOON) for index, write in enumerate(SOURCES)
    ],
    "saved_searches": [
        (-1, "odd", "REFUND late late", 2000),
        (-2, "", "refund", None),
        (-3, "odd", "refund", -1),
        (-4, "odd", "?!", 5),
    ],
}


def write_snapshot(sample_dir: Path, output_dir: Path) -> None:
    """Copy the sample tables to ``output_dir``, appending the edge-case rows to each."""
    for name, rows in TABLES.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.table(list(map(list, zip(*rows))), schema=table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )

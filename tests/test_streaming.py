"""Tests for streaming jobs with late data, redeliveries and crashes. All messages are synthetic."""

import json
import re
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import lit

from tests.support import bag, frame, tuples, write_lines
from wharfline.search.messages import read_envelopes
from wharfline.search.store import WRITE_SCHEMA
from wharfline.sources import daily_table, files
from wharfline.sources.deliveries import SourceFolder
from wharfline.sources.inbox import Inbox
from wharfline.sources.queues import MESSAGE_SCHEMA
from wharfline.streaming import file_ingest, indexing
from wharfline.streaming.job import StreamJob
from wharfline.streaming.metrics import DailyRevenue, QueueRates
from wharfline.streaming.payments import OrderPayments
from wharfline.streaming.replay import replay
from wharfline.streaming.sessions import CustomerSessions
from wharfline.warehouse import shop


def at(minute):
    return datetime(2024, 12, 20, 12, tzinfo=UTC) + timedelta(minutes=minute)


def message(message_id, minute, event, **fields):
    body = json.dumps({"event": event, "customer_id": "c", **fields})
    return message_id, "shop", body, at(minute)


def append_to_inbox(inbox, *rows):
    inbox.append(frame(inbox.spark, inbox.schema, rows).coalesce(1))


def drain_with_crash_and_restart(job):
    """Crash the job between writing a batch and committing its checkpoint, then restart it."""

    def store_and_crash(batch_df, label):
        job.store(batch_df, label)
        raise InterruptedError("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        replace(job, store=store_and_crash).drain()
    job.drain()


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"), MESSAGE_SCHEMA)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_batches_are_bounded_and_reruns_read_only_new_data(inbox, folder):
    sizes = []
    job = StreamJob(
        inbox.stream(batch_bytes=1), folder, lambda df, _: sizes.append(df.count())
    )
    job.drain()
    for count in (1, 2):
        append_to_inbox(inbox, *[message("m", 0, "ping")] * count)

    job.drain()
    job.drain()

    assert sorted(sizes) == [1, 2]


def test_replay_delivers_rows_exactly_once_in_order(spark, folder):
    spark.range(10, numPartitions=1).write.parquet(f"{folder}/archive")
    batches = []

    def record_batch(batch_df, _):
        batches.append(sorted(row_id for (row_id,) in tuples(batch_df)))

    archive_df = spark.read.parquet(f"{folder}/archive")
    replay(
        archive_df,
        lambda stream_df: StreamJob(stream_df, f"{folder}/progress", record_batch),
    )

    assert batches == [[0, 1, 2, 3], [4, 5, 6], [7, 8, 9]]


def test_batch_io_stays_bounded_and_late_duplicates_are_dropped(
    lake, inbox, monkeypatch
):
    path_counts, store = [], lake.messages()
    original_glob = files.glob
    original_parquet = DataFrameReader.parquet

    def counting_glob(*args):
        paths = original_glob(*args)
        path_counts[-1] += len(paths)
        return paths

    def counting_parquet(reader, *paths):
        path_counts[-1] += len(paths)
        return original_parquet(reader, *paths)

    monkeypatch.setattr(files, "glob", counting_glob)
    monkeypatch.setattr(DataFrameReader, "parquet", counting_parquet)
    job = indexing.index_messages(inbox.stream(), store, "events")
    for batch_id in range(50):
        path_counts.append(0)
        rows = [
            message(str(seq), seq * 8 * 60, "ping") for seq in (batch_id, batch_id, 0)
        ]
        job.store(
            frame(lake.spark, MESSAGE_SCHEMA, rows).coalesce(1), f"stream-{batch_id}"
        )

    assert max(path_counts[40:]) <= max(path_counts[5:15]) + 5
    assert store.corpus().versions.count() == 50


@pytest.mark.parametrize("kind", [CustomerSessions, OrderPayments, DailyRevenue])
def test_batch_prunes_unaffected_day_partitions(
    spark, inbox, folder, monkeypatch, kind
):
    customers_df = frame(spark, "customer_id string, country string", [("c", "NO")])
    tracker = (
        kind(spark, folder, customers_df)
        if kind is DailyRevenue
        else kind(spark, folder)
    )
    append_to_inbox(inbox, message("1", 0, "order_placed", order_id="a"))
    tracker.follow(inbox.stream()).drain()
    glob_spy = Mock(wraps=files.glob)
    monkeypatch.setattr(files, "glob", glob_spy)

    append_to_inbox(inbox, message("2", 5 * 24 * 60, "order_placed", order_id="b"))
    tracker.follow(inbox.stream()).drain()

    assert not [
        call
        for call in glob_spy.call_args_list
        if f"day={at(0).date()}" in call.args[1]
    ]
    assert tracker.table.read().count() == 2


def test_day_partition_is_auto_compacted_at_folder_limit(spark, folder, monkeypatch):
    monkeypatch.setattr(daily_table, "MAX_OPEN_FOLDERS", 2)
    day = at(0).date()
    table = daily_table.DailyTable(
        spark, folder, "id string, n int", lit(day), keys=["id"]
    )
    changes = [
        ("a", 1, False),
        ("b", 1, False),
        ("a", 2, False),
        ("b", 2, True),
        (None, 3, False),
    ]
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        batch_df = frame(
            spark, "id string, n int, deleted boolean", [changes[batch_id]]
        )
        table.write(batch_df, [day], f"stream-{batch_id}")

    assert bag(table.read()) == Counter([("a", 2), (None, 3)])
    assert len(table.read().inputFiles()) == 1
    assert tuples(table.read(before="stream-4")) == [("a", 2)]

    for key in ("a", None):
        batch_df = frame(spark, "id string, n int, deleted boolean", [(key, 0, True)])
        table.write(batch_df, [day], f"without-{key}")

    assert table.read().isEmpty()


def test_deliveries_are_indexed_exactly_once_after_crash(lake, inbox):
    store = lake.messages()
    started_at = datetime.now(UTC)
    job = indexing.index_deliveries(inbox.stream(), store, "events")
    for _ in range(2):
        append_to_inbox(
            inbox, message("again", 0, "ping"), ("plain", "shop", "no json", at(0))
        )
        drain_with_crash_and_restart(job)

    documents = read_envelopes(store, "events").collect()

    assert len({document.doc_id for document in documents}) == 4
    assert Counter((document.body, document.raw_text) for document in documents) == {
        ('{"event": "ping", "customer_id": "c"}', None): 2,
        ('{"raw":"no json"}', "no json"): 2,
    }
    for document in documents:
        assert re.fullmatch(r".{19}\.\d{6}\+00:00", document.indexed_at)
        assert (
            started_at
            <= datetime.fromisoformat(document.indexed_at)
            <= datetime.now(UTC)
        )


def test_running_consumer_deduplicates_redelivery_after_restart(lake, inbox):
    store = lake.messages()
    for new_id in ("first", "second"):
        query = indexing.index_messages(inbox.stream(), store, "events").start(
            "0 seconds"
        )
        append_to_inbox(inbox, message("again", 0, "ping"), message(new_id, 0, "ping"))
        query.processAllAvailable()
        query.stop()

    message_ids = tuples(store.documents().select("message_id"))
    assert sorted(message_ids) == [("again",), ("first",), ("second",)]


def test_writes_and_alerts_are_idempotent_on_batch_retry(spark, lake, folder):
    inbox = Inbox(spark, f"{folder}/inbox", WRITE_SCHEMA)
    store = lake.documents()
    searches = frame(
        spark, "saved_searches", [(1, "news", "Late refund", 0), (2, "news", "", 1)]
    )
    alerts = indexing.SearchAlerts(spark, folder, searches)
    sources = ['{"content": "refund is late"}', '{"content": "late"}', "broken"]
    append_to_inbox(
        inbox,
        *[(seq, "news", "a", source, at(0)) for seq, source in enumerate(sources)],
    )

    drain_with_crash_and_restart(indexing.apply_writes(inbox.stream(), store))
    drain_with_crash_and_restart(alerts.follow(inbox.stream()))

    assert tuples(store.documents().select("seq")) == [(1,)]
    assert tuples(store.rejects().select("seq")) == [(2,)]
    assert tuples(alerts.table.read()) == [(1, 0, "news", "a")]


def test_each_new_file_is_ingested_exactly_once(spark, lake, database, tmp_path):
    source = SourceFolder(str(tmp_path))
    spec = lake.spec(shop.ORDERS, shop.ORDER_MAPPING, source)
    for name in ("a.json", "b c.json"):
        write_lines(tmp_path / name, {"order_id": "same"}, "broken")
        spec.land(spark)
        drain_with_crash_and_restart(file_ingest.ingest_files(database, spec))
    database.forget(shop.ORDERS)

    loaded_df = (
        lake.database(database.name).table(shop.ORDERS).select("file_name", "order_id")
    )

    assert sorted(tuples(loaded_df)) == [("a.json", "same"), ("b c.json", "same")]
    assert spark.read.parquet(spec.rejects_path).count() == 2


def test_file_split_across_batches_is_fully_ingested(spark, lake, database):
    spec = lake.spec(shop.ORDERS, shop.ORDER_MAPPING, SourceFolder(lake.path))
    lines_df = spark.range(4, numPartitions=2).selectExpr(
        "'a.json' AS file_name", "'{}' AS line"
    )
    spec.raw_zone.land(lines_df)

    file_ingest.ingest_files(database, spec, batch_bytes=1).drain()

    assert sorted(
        bag(database.table(shop.ORDERS).select(file_ingest.LOAD)).values()
    ) == [2, 2]


def test_streaming_ingest_rejects_table_created_by_full_load(
    spark, lake, database, tmp_path
):
    source = SourceFolder(str(tmp_path))
    spec = lake.spec(shop.ORDERS, shop.ORDER_MAPPING, source)
    database.publish(shop.ORDERS, spark.range(1))

    with pytest.raises(ValueError, match="table of its own"):
        file_ingest.ingest_files(database, spec)


def test_late_message_is_counted_in_its_event_time_windows(spark, inbox, folder):
    rates = QueueRates(spark, folder, length="10 minutes")
    append_to_inbox(inbox, ("1", "shop", "{}", at(4)), ("2", "shop", "{}", at(100_000)))
    rates.follow(inbox.stream()).drain()

    append_to_inbox(inbox, ("3", "shop", "é", at(5)))
    drain_with_crash_and_restart(rates.follow(inbox.stream()))

    assert sorted(tuples(rates.table.read()))[:3] == [
        ("shop", at(-5), 1, 0, 2),
        ("shop", at(0), 2, 1, 4),
        ("shop", at(5), 1, 1, 2),
    ]


def test_revenue_deduplicates_redelivered_orders(spark, inbox, folder):
    customers_df = frame(
        spark, "customer_id string, country string", [("c", "NO"), ("c", None)]
    )
    revenue = DailyRevenue(spark, folder, customers_df)
    first_order = message("1", 0, "order_placed", amount=10)
    append_to_inbox(inbox, first_order)
    revenue.follow(inbox.stream()).drain()

    append_to_inbox(inbox, first_order, message("2", -60, "order_placed", amount=0.5))
    drain_with_crash_and_restart(revenue.follow(inbox.stream()))

    day = at(0).date()
    assert bag(revenue.table.read()) == Counter(
        [("NO", day, 2, 10.5), (None, day, 2, 10.5)]
    )


def test_late_message_merges_two_sessions(spark, inbox, folder, monkeypatch):
    monkeypatch.setattr(daily_table, "MAX_OPEN_FOLDERS", 2)
    sessions = CustomerSessions(spark, folder)
    on_time = [message(str(minute), minute, "page_view") for minute in (0, 60, 90.001)]
    append_to_inbox(inbox, *on_time)
    sessions.follow(inbox.stream()).drain()
    assert sessions.table.read().count() == 3

    append_to_inbox(
        inbox,
        on_time[0],
        message("late", 30, "order_placed"),
        message("start", -1, "signup"),
    )
    drain_with_crash_and_restart(sessions.follow(inbox.stream()))
    append_to_inbox(inbox, message("inside", 59, "page_view"))
    sessions.follow(inbox.stream()).drain()

    assert sorted(tuples(sessions.table.read())) == [
        ("c", at(-1), at(60), 5, 1),
        ("c", at(90.001), at(90.001), 1, 0),
    ]


def test_session_spanning_midnight_moves_to_next_day_partition(spark, inbox, folder):
    sessions = CustomerSessions(spark, folder)
    for minute in (710, 730, 690):
        append_to_inbox(inbox, message(str(minute), minute, "page_view"))
        sessions.follow(inbox.stream()).drain()

    assert tuples(sessions.table.read()) == [("c", at(690), at(730), 3, 0)]


def test_orders_join_payments_regardless_of_arrival_order(spark, inbox, folder):
    def order(order_id):
        return message(f"order {order_id}", 10, "order_placed", order_id=order_id)

    def payment(order_id, minute):
        return message(
            f"pay {order_id}{minute}", minute, "payment", order_id=order_id, ok=True
        )

    payments = OrderPayments(spark, folder)
    append_to_inbox(inbox, order("a"), order("c"), payment("b", 70))
    payments.follow(inbox.stream()).drain()

    append_to_inbox(
        inbox,
        order("b"),
        order("a"),
        payment("a", 10),
        payment("a", 11),
        payment("c", 70.01),
    )
    drain_with_crash_and_restart(payments.follow(inbox.stream()))

    assert bag(payments.table.read().select("order_id", "paid_at")) == Counter(
        [("a", at(10)), ("a", at(11)), ("b", at(70)), ("c", None)]
    )

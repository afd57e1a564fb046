"""Tests for streaming jobs across micro-batch boundaries, interruptions and restarts."""

import os
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    timestamp_at,
    stopping_at_publish,
)
from tillwork.jobs import JOBS, STREAMS
from tillwork.session import configured
from tillwork.sources.tables import SCHEMAS, load
from tillwork.streaming.abandoned_carts import AbandonedCarts
from tillwork.streaming.click_errors import ClickErrors
from tillwork.streaming.event_sink import EventSink
from tillwork.streaming.hourly_counts import HourlyCounts
from tillwork.streaming.order_totals import OrderTotals
from tillwork.streaming.replay import delivery_count
from tillwork.streaming.sessions import Sessions
from tillwork.streaming.sliding_revenue import SlidingRevenue


@pytest.fixture
def deliver(spark, store, empty_shop, tmp_path):
    """Return a helper that writes rows to the inbox and runs a new job on the same store."""
    inbox, file_ids = tmp_path / "inbox", count()
    inbox.mkdir()

    def write_and_run(job_class, *rows):
        arrow_table = make_arrow_table(rows, SCHEMAS[job_class.feed])
        pq.write_table(arrow_table, inbox / f"{next(file_ids)}.parquet")
        job = job_class(spark, store, empty_shop)
        job.query = job.catch_up(str(inbox))
        return job

    return write_and_run


def make_event(event_id, event_type, minute, delay_minutes=0):
    return {
        "event_id": event_id,
        "event_type": event_type,
        "event_ts": timestamp_at(minute),
        "received_ts": timestamp_at(minute + delay_minutes),
        **dict.fromkeys(["account_id", "device_id", "product_id"], 1),
        "value_cents": 100,
    }


def test_event_sink_deduplicates_redelivered_old_events(deliver):
    deliver(EventSink, make_event(1, "view", 0), make_event(2, "view", 9))
    deliver(EventSink, make_event(3, "view", 90_000))
    sink = deliver(EventSink, make_event(1, "view", 0), make_event(4, "view", 5))
    assert_rows_equal(sink.result().select("event_id"), [(1,), (2,), (3,), (4,)])


def test_hourly_counts_accept_max_lateness_and_quarantine_invalid_times(deliver):
    job = deliver(HourlyCounts, make_event(1, "view", 0), make_event(2, "view", 179))
    assert_rows_equal(
        job.result(),
        [
            (timestamp_at(0), timestamp_at(60), "view", 1),
            (timestamp_at(120), timestamp_at(180), "view", 1),
        ],
    )
    too_late = make_event(4, "view", 59, 120) | {
        "event_ts": timestamp_at(59) - timedelta(microseconds=1)
    }
    invalid_events = [
        too_late,
        make_event(5, "view", 180, -1),
        make_event(6, "view", 179) | {"event_ts": None},
    ]
    job = deliver(
        HourlyCounts,
        make_event(2, "view", 179),
        make_event(3, "view", 59, 120),
        *invalid_events,
    )
    assert_rows_equal(
        job.result(),
        [
            (timestamp_at(0), timestamp_at(60), "view", 2),
            (timestamp_at(120), timestamp_at(180), "view", 1),
        ],
    )
    expected_reasons = [(4, "too_late"), (5, "clock_ahead"), (6, "no_time")]
    assert_rows_equal(job.set_aside().select("event_id", "reason"), expected_reasons)


def test_sliding_revenue_deduplicates_purchases_across_batches(deliver):
    deliver(SlidingRevenue, make_event(1, "purchase", 45))
    job = deliver(
        SlidingRevenue,
        make_event(1, "purchase", 45),
        make_event(2, "purchase", 59, 120),
    )
    assert_rows_equal(
        job.result(),
        [
            (timestamp_at(m), timestamp_at(m + 60), None, 2, 200)
            for m in (0, 15, 30, 45)
        ],
    )


def test_most_duplicates_are_dropped_before_stateful_deduplication(deliver):
    job = deliver(
        Sessions, *[make_event(1, "view", 0)] * 50_000, make_event(2, "view", 1)
    )
    assert_rows_equal(job.result(), [(1, timestamp_at(0), timestamp_at(31), 2)])
    state_operators = {
        operator.operatorName: operator
        for operator in job.query.lastProgress.stateOperators
    }
    assert state_operators["dedupe"].customMetrics["numDroppedDuplicateRows"] < 10


def test_replay_delivery_count_scales_with_input_size(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "10000"}):
        assert delivery_count(spark, 0) == 3
        assert delivery_count(spark, 10**12) == 50


def test_rows_older_than_last_replay_are_ingested_or_rejected(spark, shop, store):
    initial_dir = shop(shop_events=[make_event(2, "purchase", 900)])
    updated_dir = shop(
        shop_events=[make_event(1, "purchase", 0), make_event(2, "purchase", 900)]
    )
    EventSink(spark, f"{store}/sink", initial_dir).replay()
    assert EventSink(spark, f"{store}/sink", updated_dir).replay().count() == 2
    SlidingRevenue(spark, store, initial_dir).replay()
    with pytest.raises(RuntimeError, match="before its last replay"):
        SlidingRevenue(spark, store, updated_dir).replay()


def test_replay_ignores_uncommitted_staged_files(spark, shop, store):
    job = HourlyCounts(
        spark, store, shop(shop_events=[make_event(1, "view", 0, 999)] * 2)
    )
    with stopping_at_publish(1):
        job.replay()
    job.replay()
    assert_rows_equal(job.set_aside().select("event_id", "reason"), [(1, "too_late")])


@pytest.mark.parametrize("job_class", STREAMS.values())
def test_only_event_sink_accepts_new_checkpoint(deliver, tmp_path, job_class):
    def make_row(row_id):
        return make_event(row_id, "purchase", row_id) | {
            "change_id": row_id,
            "order_id": 1,
            "op": "I",
        }

    job = deliver(job_class, make_row(1))
    job.checkpoint = str(tmp_path / "new_checkpoint")
    pq.write_table(
        make_arrow_table([make_row(2)], SCHEMAS[job.feed]),
        tmp_path / "inbox" / "more.parquet",
    )
    if job_class is EventSink:
        job.catch_up(str(tmp_path / "inbox"))
        assert_rows_equal(job.result().select("event_id"), [(1,), (2,)])
    else:
        with pytest.raises(RuntimeError, match="another checkpoint"):
            job.catch_up(str(tmp_path / "inbox"))


def test_events_older_than_state_retention_are_quarantined(deliver):
    deliver(HourlyCounts, make_event(1, "view", 0), make_event(2, "view", 900))
    job = deliver(HourlyCounts, make_event(1, "view", 0))
    assert_rows_equal(job.result().select("event_count"), [(1,), (1,)])
    assert_rows_equal(
        job.set_aside().select("event_id", "reason"), [(1, "out_of_order")]
    )


def test_live_stream_resumes_from_backfilled_state(spark, shop, store, deliver):
    Sessions(spark, store, shop(shop_events=[make_event(1, "view", 0)])).replay()
    job = deliver(Sessions, make_event(1, "view", 0), make_event(2, "view", 30))
    assert_rows_equal(job.result(), [(1, timestamp_at(0), timestamp_at(60), 2)])


def test_late_event_merges_two_open_sessions(deliver):
    job = deliver(Sessions, make_event(1, "view", 0), make_event(2, "view", 60))
    assert job.open_sessions().count() == 2
    job = deliver(Sessions, make_event(3, "view", 30, 120), make_event(4, "view", 900))
    assert_rows_equal(
        job.result(),
        [
            (1, timestamp_at(0), timestamp_at(90), 3),
            (1, timestamp_at(900), timestamp_at(930), 1),
        ],
    )
    job = deliver(Sessions, make_event(5, "view", 930))
    assert_rows_equal(
        job.closed_sessions(), [(1, timestamp_at(0), timestamp_at(90), 3)]
    )
    assert_rows_equal(
        job.open_sessions(), [(1, timestamp_at(900), timestamp_at(960), 2)]
    )


def test_error_joins_late_click_and_is_then_evicted_from_state(deliver):
    deliver(ClickErrors, make_event(1, "error", 59), make_event(2, "error", 60))
    deliver(ClickErrors, make_event(3, "click", 0, 120))
    for m in (1000, 2000, 3000):
        job = deliver(
            ClickErrors, make_event(m, "click", m), make_event(-m, "error", m)
        )
    expected_pairs = [
        (3, 1, 1, 59 * 60_000_000),
        *((m, -m, 1, 0) for m in (1000, 2000, 3000)),
    ]
    assert_rows_equal(job.result(), expected_pairs)
    assert_rows_equal(job.recent.read().select("event_id"), [(3000,), (-3000,)])


def test_skewed_click_error_join_is_distributed_across_tasks(spark, shop, deliver):
    events = [
        make_event(n, "click" if n < 3000 else "error", n / 1000) for n in range(6000)
    ]
    batch_df = JOBS["errors_after_click"](spark, shop(shop_events=events))
    streamed_df = deliver(ClickErrors, *events).result()
    for pairs_df, task_key in [
        (batch_df, F.spark_partition_id()),
        (streamed_df, F.input_file_name()),
    ]:
        rows_per_task = [
            row_count for _, row_count in pairs_df.groupBy(task_key).count().collect()
        ]
        assert (
            sum(rows_per_task) == 9_000_000
            and max(rows_per_task) <= sum(rows_per_task) / 4
        )


def test_abandoned_cart_alert_waits_for_late_purchases(deliver):
    job = deliver(
        AbandonedCarts,
        make_event(1, "cart", -1),
        make_event(2, "cart", 0),
        make_event(3, "view", 179),
    )
    assert_rows_equal(job.alerts.read().select("cart_id"), [(1,)])
    assert_rows_equal(job.waiting().select("cart_id"), [(2,)])
    job = deliver(
        AbandonedCarts, make_event(4, "purchase", 59, 120), make_event(5, "view", 900)
    )
    assert_rows_equal(job.result(), [(1, timestamp_at(-1), 1, 1, 100)])
    assert job.recent.read().isEmpty()


def test_order_totals_retract_superseded_values(deliver):
    def make_change(change_id, order_id, op, status=None, cents=None):
        return (
            change_id,
            order_id,
            op,
            timestamp_at(),
            timestamp_at(),
            None,
            status,
            cents,
        )

    job = deliver(
        OrderTotals,
        make_change(1, 1, "I", "placed", 10),
        make_change(2, 2, "I", "placed", 5),
    )
    assert_rows_equal(job.result(), [("placed", 2, 15)])
    job = deliver(OrderTotals, make_change(5, 1, "U"), make_change(6, 2, "D"))
    assert_rows_equal(job.result(), [(None, 1, 0)])
    job = deliver(
        OrderTotals,
        make_change(3, 1, "U", "paid", 10),
        make_change(4, 2, "U", "paid", 5),
    )
    assert_rows_equal(job.result(), [(None, 1, 0)])


def test_job_restores_spark_conf_and_leaves_no_active_streams(spark, deliver):
    original_conf = spark.conf.getAll
    deliver(Sessions, make_event(1, "view", 0))
    assert spark.conf.getAll == original_conf and not spark.streams.active

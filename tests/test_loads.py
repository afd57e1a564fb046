"""Loads recover from failures, are idempotent, and rewrite only the affected data."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    get_executed_plan,
    make_df,
    stopping_at_publish,
)
from tillwork.loads.daily_totals import DailyTotals, daily_totals_refresh
from tillwork.loads.erasure import (
    PERSONAL_TABLES,
    IncompleteErasureError,
    PersonalDataStore,
    account_erasure,
)
from tillwork.loads.event_log import EventLog, event_log_ingest
from tillwork.loads.exports import table_round_trip
from tillwork.loads.order_documents import order_documents
from tillwork.loads.orders import ORDER_RUN_BITS, CurrentOrders, order_upsert
from tillwork.loads.payments import HEADER, PaymentLedger, payment_file_ingest
from tillwork.loads.sales_mart import SalesMart, daily_sales_mart
from tillwork.loads.status_history import StatusHistory, order_status_history
from tillwork.sources.stored import Batch
from tillwork.sources.tables import SCHEMAS, load


def _make_changes_df(spark, *changes):
    rows = [
        (
            change_id,
            order_id,
            op,
            timestamp_at(change_id),
            timestamp_at(change_id),
            None,
            status,
        )
        for change_id, order_id, op, status in changes
    ]
    return make_df(spark, rows, SCHEMAS["order_changes"])


def _list_parquet_files(root):
    return set(Path(root).rglob("*.parquet"))


def _written(files, column):
    return {
        value for path in files for value in pq.read_table(path)[column].to_pylist()
    }


@pytest.mark.parametrize(
    ("job", "stop"),
    [
        (payment_file_ingest, 4),
        (event_log_ingest, 1),
        (order_upsert, 3),
        (order_status_history, 4),
        (daily_totals_refresh, 2),
        (daily_sales_mart, 2),
    ],
)
def test_rerun_recovers_from_failure_and_is_idempotent(
    spark, odd_shop, store, job, stop
):
    with stopping_at_publish(stop):
        job(spark, odd_shop, store)
    assert_matches_sql(job(spark, odd_shop, store), job, odd_shop)
    assert_matches_sql(job(spark, odd_shop, store), job, odd_shop)


def test_exports_are_partitioned_by_month_and_never_overwritten(
    spark, small_shop, store
):
    table_round_trip(spark, small_shop, store)
    assert len(list(Path(store).glob("*/change_month=2024-0[123]-01"))) == 4 * 3
    with pytest.raises(AnalysisException, match="already exists"):
        table_round_trip(spark, small_shop, store)


def test_later_batch_supersedes_stored_payment(spark, store):
    def make_lines_df(text_by_line_no):
        rows = [
            (line_no, "gateway.csv", line_no, text)
            for line_no, text in text_by_line_no.items()
        ]
        return make_df(spark, rows, SCHEMAS["payment_lines"])

    # The payments are synthetic test data.
    format_payment = "P1,7,2024-03-10 00:00:00,{},".format
    ledger = PaymentLedger(spark, store)
    ledger.ingest(make_lines_df({1: HEADER, 3: format_payment("1.00"), 4: "P2,7"}))
    ledger.ingest(
        make_lines_df(
            {
                2: format_payment("0.50"),
                5: format_payment("-2.05"),
                6: format_payment("free"),
            }
        )
    )
    assert_rows_equal(ledger.loaded.read(), [(5, "P1", 7, timestamp_at(0), -205, None)])
    assert_rows_equal(ledger.superseded.read().select("row_id"), [(2,), (3,)])
    bad_shape = (4, "gateway.csv", 4, "P2,7", "bad_shape")
    bad_value = (6, "gateway.csv", 6, format_payment("free"), "bad_value")
    assert_rows_equal(ledger.quarantine.read(), [bad_shape, bad_value])


def test_clean_and_quarantined_events_preserve_all_columns(spark, odd_shop, store):
    events = load(spark, odd_shop, "shop_events")
    event_log = EventLog(spark, store)
    event_log.ingest(events.filter(F.col("received_ts") < timestamp_at(200)))
    event_log.ingest(events.filter(F.col("received_ts") > timestamp_at(100)))
    stored_dfs = [
        df.select(*events.columns) for df in (event_log.clean(), event_log.quarantine())
    ]
    assert_rows_equal(stored_dfs[0].union(stored_dfs[1]), events.distinct().collect())
    assert all("/event_day=20" in path for path in event_log.clean().inputFiles())


def test_results_are_independent_of_batch_boundaries_and_order(spark, odd_shop, store):
    changes = load(spark, odd_shop, "order_changes")
    orders = CurrentOrders(spark, store)
    history = StatusHistory(spark, store)
    for batch_id, remainder in enumerate([2, 0, 2, 1]):
        for table in (orders, history):
            table.apply(
                changes.filter(F.col("change_id") % 3 == remainder),
                Batch("parts", batch_id),
            )
    assert_matches_sql(orders.live(), order_upsert, odd_shop)
    assert_matches_sql(history.read(), order_status_history, odd_shop)


def test_upsert_rewrites_only_affected_buckets_and_respects_newer_deletes(spark, store):
    orders = CurrentOrders(spark, store)
    other_bucket_order_id = 2**ORDER_RUN_BITS
    orders.apply(
        _make_changes_df(
            spark, (1, other_bucket_order_id, "I", "placed"), (5, 1, "D", None)
        )
    )
    files_before = orders.table.read({"1"}).inputFiles()
    orders.apply(_make_changes_df(spark, (4, 1, "U", "paid")))
    assert orders.table.read({"1"}).inputFiles() == files_before != []
    assert_rows_equal(
        orders.live().select("order_id", "status"), [(other_bucket_order_id, "placed")]
    )


def test_late_arriving_change_splits_existing_version(spark, store):
    history = StatusHistory(spark, store)
    on_time_changes = _make_changes_df(
        spark, (1, 1, "I", "paid"), (3, 1, "U", "paid"), (4, 2, "I", "new")
    )
    history.apply(on_time_changes)
    assert history.read().count() == 2
    history.apply(_make_changes_df(spark, (2, 1, "U", "held")))
    expected = [
        (1, 1, 1, "paid", timestamp_at(1), timestamp_at(2), False),
        (1, 2, 2, "held", timestamp_at(2), timestamp_at(3), False),
        (1, 3, 3, "paid", timestamp_at(3), None, True),
        (2, 1, 4, "new", timestamp_at(4), None, True),
    ]
    assert_rows_equal(history.read(), expected)


def test_refresh_rewrites_only_partitions_with_new_events(spark, store):
    event_days = [(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 1, 9), (5, 9, 9)]
    rows = [
        (n, datetime(2024, 1, day), datetime(2024, 1, arrival_day), 7)
        for n, day, arrival_day in event_days
    ]
    events = make_df(spark, rows, SCHEMAS["shop_events"])
    totals = DailyTotals(spark, store)
    totals.build(events.filter(F.col("event_id") < 4))
    files_before = set(totals.table.read().inputFiles())
    totals.refresh(events, since=datetime(2024, 1, 9))
    unchanged_files = files_before & set(totals.table.read().inputFiles())
    assert {Path(path).parent.name[-2:] for path in unchanged_files} == {"02", "03"}
    first_day = totals.table.read({"2024-01-01"})
    assert_rows_equal(first_day, [(date(2024, 1, 1), None, 2, 1, 0, True)])


def test_only_lines_without_order_changes_are_quarantined(spark, shop, store):
    lines = [
        {"line_id": order_id, "order_id": order_id, "placed_ts": timestamp_at()}
        for order_id in (1, 2, 3)
    ]
    changes = [
        (1, 1, "I", timestamp_at(), timestamp_at()),
        (2, 2, "D", timestamp_at(), timestamp_at()),
    ]
    data_dir = shop(order_lines=lines, order_changes=changes)
    for _ in range(2):
        sales = daily_sales_mart(spark, data_dir, store)
        assert_rows_equal(sales, [(timestamp_at().date(), None, None, 1, 1, 0, 0)])
        assert_rows_equal(
            SalesMart(spark, store).quarantine.read().select("line_id"), [(3,)]
        )


@pytest.mark.parametrize("job", [order_upsert, order_status_history])
def test_batches_with_same_month_and_size_are_all_applied(spark, shop, store, job):
    for order_ids in ([1], [2], [3, 4]):
        result = job(
            spark,
            shop(
                order_changes=[
                    (n, n, "I", timestamp_at(), timestamp_at()) for n in order_ids
                ]
            ),
            store,
        )
    assert_rows_equal(result.select("order_id"), [(1,), (2,), (3,), (4,)])


@pytest.mark.parametrize("table_class", [CurrentOrders, StatusHistory])
def test_small_batch_writes_only_affected_orders(spark, data_root, store, table_class):
    changes = load(spark, f"{data_root}/sf0.1", "order_changes")
    table = table_class(spark, store)
    table.apply(changes)
    files_before = _list_parquet_files(store)
    order_ids = {row.order_id for row in changes.take(10)}
    table.apply(
        _make_changes_df(
            spark, *((10**9, order_id, "U", "held") for order_id in order_ids)
        )
    )
    assert _written(_list_parquet_files(store) - files_before, "order_id") == order_ids


def test_small_batch_writes_only_affected_payments(spark, small_shop, store):
    ledger = PaymentLedger(spark, store)
    ledger.ingest(load(spark, small_shop, "payment_lines"))
    files_before = _list_parquet_files(ledger.loaded.path)
    payment_ref = ledger.loaded.read().first().payment_ref
    # The payment is synthetic test data.
    line = (2**62, "gateway.csv", 1, f"{payment_ref},7,2024-03-10 00:00:00,1.00,")
    ledger.ingest(make_df(spark, [line], SCHEMAS["payment_lines"]))
    assert _written(
        _list_parquet_files(ledger.loaded.path) - files_before, "row_id"
    ) == {2**62}


def test_initial_ingest_shuffles_events_once(spark, small_shop, store):
    new_events = EventLog(spark, store).additions(
        load(spark, small_shop, "shop_events")
    )
    plan = get_executed_plan(new_events).partition("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1


def test_order_documents_are_written_as_json_lines(spark, shop, store):
    lines = [
        {"line_id": n, "order_id": 1, "product_id": n, "placed_ts": timestamp_at()}
        for n in (8, 7)
    ]
    data_dir = shop(
        order_changes=[
            (1, 1, "I", timestamp_at(), timestamp_at(), 4, "two\nlines"),
            (2, 2, "I", timestamp_at(), timestamp_at()),
        ],
        order_lines=lines,
        products=[{"product_id": 7, "title": "Hat", "tags": ["red", None]}],
    )
    order_documents(spark, data_dir, store)
    json_lines = "".join(
        path.read_text() for path in Path(store).rglob("*.json")
    ).splitlines()
    hat_line = {"line_id": 7, "product_id": 7, "title": "Hat", "tags": ["red", None]}
    first_order = {"order_id": 1, "status": "two\nlines", "buyer": {"account_id": 4}}
    first_order["lines"] = [hat_line, {"line_id": 8, "product_id": 8}]
    assert list(map(json.loads, sorted(json_lines))) == [
        first_order,
        {"order_id": 2, "lines": []},
    ]


@pytest.mark.parametrize("stop", [2, 5, 6])
def test_interrupted_erasure_resumes_and_physically_deletes_rows(
    spark, odd_shop, store, stop
):
    with stopping_at_publish(stop):
        account_erasure(spark, odd_shop, store)
    result = account_erasure(spark, odd_shop, store)
    assert_matches_sql(result, account_erasure, odd_shop)
    remaining_rows = result.collect()
    files_before_rerun = _list_parquet_files(store)
    for table_name, (key_col, _) in PERSONAL_TABLES.items():
        expected = {
            row.row_id for row in remaining_rows if row.table_name == table_name
        }
        assert (
            _written(_list_parquet_files(f"{store}/{table_name}"), key_col) == expected
        )
    account_erasure(spark, odd_shop, store)
    assert _list_parquet_files(store) == files_before_rerun


def test_erasure_skips_unaffected_partitions_and_reports_folders_left_by_other_runs(
    spark, store, monkeypatch
):
    events = [
        (n, None, timestamp_at(1440 * day), n) for n, day in [(1, 0), (2, 0), (3, 1)]
    ]
    data_store = PersonalDataStore(spark, store)
    data_store.take_in("shop_events", make_df(spark, events, SCHEMAS["shop_events"]))
    files_before = _list_parquet_files(store)
    monkeypatch.setattr("tillwork.sources.files._CLAIMED", set())
    with pytest.raises(IncompleteErasureError) as exc_info:
        data_store.erase(make_df(spark, [(1,)], "account_id BIGINT"))
    assert [Path(path).name for path in exc_info.value.folders] == [
        "folder_day=2024-03-10"
    ]
    assert files_before < _list_parquet_files(store) and _written(
        _list_parquet_files(store) - files_before, "event_id"
    ) == {2}
    assert_rows_equal(
        data_store.inventory().select("row_id", "rewritten"), [(2, True), (3, False)]
    )

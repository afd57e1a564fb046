"""Report tests with hand-computed expected results. All test data is synthetic."""

from datetime import date, datetime

import pytest

from tests.support import assert_rows_equal, timestamp_at, get_executed_plan
from tillwork.plans.audit.keys import orphan_key_audit
from tillwork.plans.catalogue.browsing import product_page_rank
from tillwork.plans.catalogue.products import (
    product_abc_classes,
    smoothed_product_demand,
    trending_tags,
)
from tillwork.plans.catalogue.search import search_word_matches
from tillwork.plans.catalogue.stock import stock_cover
from tillwork.plans.orders.allocation import stock_allocation
from tillwork.plans.orders.buyers import account_value_segments
from tillwork.plans.orders.fulfilment import order_status_durations
from tillwork.plans.orders.pricing import promotion_uplift
from tillwork.plans.orders.settlement import payment_reconciliation
from tillwork.plans.traffic.accounts import cohort_retention, signed_out_event_owners
from tillwork.plans.traffic.experiments import feature_flag_effects
from tillwork.plans.traffic.journeys import campaign_attribution, event_transitions
from tillwork.plans.traffic.props import expand_event_props
from tillwork.plans.traffic.volumes import hourly_error_rates, late_event_audit

MINUTES_PER_DAY = 1440


def _make_order_lines(*lines):
    return [
        {"line_id": n, "order_id": n, "placed_ts": timestamp_at(), **row}
        for n, row in enumerate(lines)
    ]


def _make_events(*events):
    return [
        {"event_id": n, "received_ts": timestamp_at(), **event}
        for n, event in enumerate(events)
    ]


def _make_events_from_tuples(columns, *rows):
    return _make_events(*(dict(zip(columns.split(), row)) for row in rows))


def test_payment_reconciliation_assigns_statuses(spark, shop):
    order_totals = {1: 500, 2: 500, 3: 500, 4: None}
    changes = [
        (n, n, "I", timestamp_at(), timestamp_at(), None, "placed", cents)
        for n, cents in order_totals.items()
    ]
    changes.append((5, 5, "U", timestamp_at(), timestamp_at(), None, "cancelled", 500))
    payments = [
        "A,1,{},9.00,",
        "A,1,{},5.00,",
        "B,2,{},5.00,",
        "C,2,{},-1.00,",
        "D,3,{},five,",
    ]
    payments += ["E,5,{},5.00,", "F,6,{},1.00,"]
    lines = [
        (n, "gateway.csv", n, text.format(timestamp_at()))
        for n, text in enumerate(payments, start=1)
    ]
    expected = [
        (1, 500, 1, 500, "settled"),
        (2, 500, 2, 400, "underpaid"),
        (3, 500, 0, 0, "unpaid"),
        (4, None, 0, 0, "no_total"),
        (5, 0, 1, 500, "refund_due"),
        (6, None, 1, 100, "no_order"),
    ]
    data_dir = shop(order_changes=changes, payment_lines=lines)
    assert_rows_equal(payment_reconciliation(spark, data_dir), expected)


def test_promotion_uplift_only_counts_days_within_data_range(spark, shop):
    def january(day):
        return datetime(2024, 1, day)

    sales = {1: 4, 5: 6, 10: 6}
    lines = _make_order_lines(
        *(
            {"product_id": 1, "placed_ts": january(n), "quantity": sales[n]}
            for n in sales
        )
    )
    promotions = [
        (1, 1, january(5), january(7)),
        (2, 1, january(5), None),
        (3, 1, january(1), january(3)),
    ]
    promotions += [(4, 1, january(20), None), (5, 2, january(5), january(7))]
    expected = [(1, 3.0, 1.0, 2.0), (2, 2.0, 1.0, 1.0), (3, 2.0, None, None)]
    expected += [(4, None, 1.6, None), (5, 0.0, 0.0, None)]
    assert_rows_equal(
        promotion_uplift(spark, shop(order_lines=lines, promotions=promotions)),
        expected,
    )


def test_product_crossing_abc_threshold_gets_higher_class(spark, shop):
    amounts = enumerate([70, 20, 5, 5, 0, -30])
    lines = _make_order_lines(
        *({"product_id": n, "amount_cents": cents} for n, cents in amounts)
    )
    result = product_abc_classes(spark, shop(order_lines=lines)).drop("net_cents")
    assert_rows_equal(
        result,
        [(0, 1, 0.7, "A"), (1, 2, 0.9, "A"), (2, 3, 0.95, "B"), (3, 4, 1.0, "C")],
    )


def test_stock_cover_classifies_stock_levels(spark, shop):
    today = timestamp_at().date()
    snapshots = [
        (today, "North", n, "new", units) for n, units in {1: 13, 2: 14, 4: 5}.items()
    ]
    snapshots += [
        (today, "North", 3, "damaged", 99),
        (date(2024, 1, 1), "North", 3, "new", 99),
    ]
    lines = _make_order_lines(*({"product_id": n, "quantity": 28} for n in (1, 2, 3)))
    expected = [(1, 13, 28, 13.0, "low"), (2, 14, 28, 14.0, "enough")]
    expected += [(3, 0, 28, 0.0, "sold_out"), (4, 5, 0, None, "idle")]
    assert_rows_equal(
        stock_cover(spark, shop(stock_snapshots=snapshots, order_lines=lines)), expected
    )


def test_search_ranks_short_text_first_and_matches_end_of_long_text(spark, shop):
    products = [
        {"product_id": 1, "title": "Scarf", "blurb": "wool " * 20_000 + "hat"},
        {"product_id": 2, "title": "Red HAT"},
    ]
    searches = (
        _make_events({"event_type": "search", "search_text": "hat, Hat & gloves"}) * 2
    )
    result = search_word_matches(spark, shop(products=products, shop_events=searches))
    expected = [("hat", 1, 2, 1, 2), ("hat", 1, 2, 2, 1), ("gloves", 1, 0, None, None)]
    assert_rows_equal(result.drop("score"), expected)


def test_error_spike_requires_baseline_rate_and_minimum_count(spark, shop):
    def make_hourly_events(hour, error_count):
        event_types = ["error"] * error_count + ["view"] * (100 - error_count)
        return [
            {"event_ts": timestamp_at(60 * hour), "event_type": event_type}
            for event_type in event_types
        ]

    events = _make_events(
        *make_hourly_events(0, 0),
        *make_hourly_events(1, 4),
        *make_hourly_events(2, 30),
        *make_hourly_events(200, 90),
    )
    result = hourly_error_rates(spark, shop(shop_events=events))
    expected = [
        (0, None, False),
        (4, 1 / 102, False),
        (30, 5 / 202, True),
        (90, None, False),
    ]
    assert_rows_equal(result.select("error_count", "usual_rate", "is_spike"), expected)


def test_simultaneous_arrivals_do_not_make_each_other_late(spark, shop):
    minutes = [(60, 60), (0, 60), (50, 61), (49, 61)]
    events = _make_events(
        *(
            {"event_ts": timestamp_at(occurred), "received_ts": timestamp_at(received)}
            for occurred, received in minutes
        )
    )
    result = late_event_audit(spark, shop(shop_events=events), allowances=[0, 10, 11])
    assert_rows_equal(result, [(None, 0, 4, 2), (None, 10, 4, 1), (None, 11, 4, 0)])


def test_each_foreign_key_is_checked_against_its_parent_table(spark, shop):
    primary_keys = {
        "accounts": {"account_id": 1},
        "products": {"product_id": 2},
        "order_changes": {"order_id": 3},
        "categories": {"category_id": 4},
        "region": {"r_regionkey": 5},
        "nation": {"n_nationkey": 6},
        "customer": {"c_custkey": 7},
        "orders": {"o_orderkey": 8},
        "part": {"p_partkey": 9},
        "supplier": {"s_suppkey": 10},
    }
    foreign_keys = {
        "shop_events": {"account_id": 1, "product_id": 2},
        "order_changes": {"account_id": 1},
        "order_lines": {"order_id": 3, "product_id": 2},
        "price_changes": {"product_id": 2},
        "promotions": {"product_id": 2},
        "stock_snapshots": {"product_id": 2},
        "products": {"category_id": 4},
        "categories": {"parent_id": 4},
        "erasure_requests": {"account_id": 1},
        "nation": {"n_regionkey": 5},
        "customer": {"c_nationkey": 6},
        "supplier": {"s_nationkey": 6},
        "orders": {"o_custkey": 7},
        "lineitem": {"l_orderkey": 8, "l_partkey": 9, "l_suppkey": 10},
    }
    tables = {name: [primary_key] for name, primary_key in primary_keys.items()}
    for name, valid_ids in foreign_keys.items():
        orphan_ids = dict.fromkeys(valid_ids, 99)
        tables[name] = [
            primary_keys.get(name, {}) | ids
            for ids in (valid_ids, orphan_ids, orphan_ids, {})
        ]
    expected = [
        (name, column, 4, 1, 2, 1, 99)
        for name, ids in foreign_keys.items()
        for column in ids
    ]
    assert_rows_equal(orphan_key_audit(spark, shop(**tables)), expected)


def test_transition_ends_session_only_when_gap_exceeds_30_minutes(spark, shop):
    rows = [
        (1, timestamp_at(0), "view"),
        (1, timestamp_at(0), "view"),
        (1, timestamp_at(30), "cart"),
        (1, timestamp_at(60, 1), "view"),
    ]
    events = _make_events_from_tuples("device_id event_ts event_type", *rows) * 2
    expected = [("view", "view", False, 1, 1 / 3), ("view", "cart", False, 1, 1 / 3)]
    expected += [("view", None, True, 1, 1 / 3), ("cart", None, True, 1, 1.0)]
    assert_rows_equal(event_transitions(spark, shop(shop_events=events)), expected)


def test_signed_out_event_is_attributed_to_last_account_within_30_days(spark, shop):
    signed_in = [(1, timestamp_at(0), 7), (1, timestamp_at(10), 8)]
    signed_out = [
        (1, timestamp_at(-1)),
        (1, timestamp_at(5)),
        (1, timestamp_at(10 + 30 * MINUTES_PER_DAY)),
        (1, timestamp_at(11 + 30 * MINUTES_PER_DAY)),
    ]
    signed_out.append((2, timestamp_at()))
    events = _make_events_from_tuples(
        "device_id event_ts account_id", *signed_in, *signed_out
    )
    expected = [
        (2, 1, None, None),
        (3, 1, 7, timestamp_at(0)),
        (4, 1, 8, timestamp_at(10)),
        (5, 1, None, None),
    ]
    result = signed_out_event_owners(spark, shop(shop_events=events))
    assert_rows_equal(result, [*expected, (6, 2, None, None)])


def test_median_status_duration_excludes_open_and_negative_intervals(spark, shop):
    updates = [(1, 0, "placed"), (1, 30, "placed"), (1, 60, "paid"), (2, 0, "placed")]
    updates += [(2, 240, "paid"), (2, 200, "shipped"), (3, 0, "placed")]
    changes = [
        (n, order_id, "U", timestamp_at(m), timestamp_at(), None, status)
        for n, (order_id, m, status) in enumerate(updates)
    ]
    result = order_status_durations(spark, shop(order_changes=changes))
    assert_rows_equal(result, [(date(2024, 3, 4), "placed", 2, 2.5)])


def test_accounts_are_segmented_by_rfm_scores(spark, shop):
    # Account ID -> (day offset, order count, cents per order).
    buyers = {1: (0, 1, 10), 2: (1, 4, 50), 3: (2, 1, 10), 4: (3, 2, 20), 5: (4, 3, 30)}
    changes = [
        (
            10 * account_id + n,
            10 * account_id + n,
            "I",
            timestamp_at(day * MINUTES_PER_DAY),
            timestamp_at(),
            account_id,
            "paid",
            cents,
        )
        for account_id, (day, order_count, cents) in buyers.items()
        for n in range(order_count)
    ]
    changes.append(
        (
            99,
            99,
            "I",
            timestamp_at(9 * MINUTES_PER_DAY),
            timestamp_at(),
            1,
            "cancelled",
            9999,
        )
    )
    result = account_value_segments(spark, shop(order_changes=changes))
    expected = [
        (1, 1, 1, 1, "lapsed"),
        (2, 2, 5, 5, "at_risk"),
        (3, 3, 1, 1, "promising"),
    ]
    expected += [(4, 4, 3, 3, "promising"), (5, 5, 4, 4, "loyal")]
    assert_rows_equal(
        result.drop("last_order_day", "order_count", "spend_cents"), expected
    )


def test_purchase_is_attributed_to_last_campaign_within_7_days(spark, shop):
    touches = [
        (1, timestamp_at(0), '{"campaign":" Spring"}'),
        (1, timestamp_at(20), '{"campaign":"mail"}'),
    ]
    purchase_specs = [
        (1, 10, 1),
        (1, 20 + 7 * MINUTES_PER_DAY, 2),
        (1, 21 + 7 * MINUTES_PER_DAY, 4),
        (2, 30, 8),
    ]
    purchases = [
        (account_id, timestamp_at(m), None, "purchase", cents)
        for account_id, m, cents in purchase_specs
    ]
    events = _make_events_from_tuples(
        "account_id event_ts props event_type value_cents", *touches, *purchases
    )
    result = campaign_attribution(spark, shop(shop_events=events * 2))
    assert_rows_equal(result, [("spring", 1, 1), ("mail", 1, 2), (None, 2, 12)])


def test_cohorts_start_on_mondays_and_skip_inactive_weeks(spark, shop):
    visits = [(1, 0), (2, -6), (1, 1), (1, 2), (2, 15), (3, 1)]
    events = _make_events_from_tuples(
        "account_id event_ts",
        *(
            (account_id, timestamp_at(day * MINUTES_PER_DAY))
            for account_id, day in visits
        ),
    )
    first_week = date(2024, 3, 4)
    second_week = date(2024, 3, 11)
    expected = [
        (first_week, 0, 2, 2, 1.0),
        (first_week, 1, 1, 2, 0.5),
        (first_week, 3, 1, 2, 0.5),
    ]
    result = cohort_retention(spark, shop(shop_events=events))
    assert_rows_equal(result, [*expected, (second_week, 0, 1, 1, 1.0)])


def test_trending_tags_compares_with_previous_calendar_week(spark, shop):
    products = [(1, None, "Hat", ["Red", " red", "wool"]), (2, None, "Cap", ["red"])]
    views = [(1, 0), (1, 1), (2, 1), (2, 15)]
    rows = (
        (product_id, timestamp_at(day * MINUTES_PER_DAY), "view")
        for product_id, day in views
    )
    events = _make_events_from_tuples("product_id event_ts event_type", *rows)
    expected = [(4, 1, "red", 1, 1), (4, 2, "wool", 1, 1), (11, 1, "red", 2, 1)]
    expected.append((25, 1, "red", 1, 1))
    result = trending_tags(spark, shop(products=products, shop_events=events))
    assert_rows_equal(result, [(date(2024, 3, day), *rest) for day, *rest in expected])


def test_days_without_sales_reduce_smoothed_demand(spark, shop):
    sales = [(1, 0, 10), (1, 2 * MINUTES_PER_DAY, 20), (2, 3 * MINUTES_PER_DAY, -5)]
    lines = _make_order_lines(
        *(
            {"product_id": p, "placed_ts": timestamp_at(m), "quantity": q}
            for p, m, q in sales
        )
    )
    result = smoothed_product_demand(spark, shop(order_lines=lines))
    assert_rows_equal(
        result, [(1, timestamp_at().date(), 4, (10 * 0.7 * 0.7 + 20 * 0.3) * 0.7)]
    )


def test_props_are_parsed_before_shuffle(spark, small_shop):
    plan = get_executed_plan(expand_event_props(spark, small_shop))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanges and not any("props#" in line for line in exchanges)


def test_stock_is_allocated_fifo_in_depot_order(spark, shop):
    today = timestamp_at().date()
    snapshots = [
        (today, depot, 1, "new", units)
        for depot, units in [(None, 4), ("a", 2), ("Z", 3)]
    ]
    snapshots += [(today, "Z", 1, "opened", 9), (date(2024, 1, 1), "Z", 2, "new", 9)]
    demand = [(1, 9, 7), (1, 0, 4), (1, -9, 99), (2, 0, 1)]
    lines = _make_order_lines(
        *(
            {"product_id": p, "placed_ts": timestamp_at(m), "quantity": q}
            for p, m, q in demand
        )
    )
    changes = [
        (n, n, "D" if n == 2 else "I", timestamp_at(), timestamp_at()) for n in range(4)
    ]
    data_dir = shop(stock_snapshots=snapshots, order_lines=lines, order_changes=changes)
    expected = [(1, False, "Z", 1, 3), (1, False, "a", 1, 1), (0, False, "a", 1, 1)]
    expected += [(0, False, None, 1, 4), (0, True, None, 1, 2), (3, True, None, 2, 1)]
    assert_rows_equal(stock_allocation(spark, data_dir), expected)


def test_large_treatment_values_do_not_distort_control_standard_error(spark, shop):
    flag_props = '{"flags":["new",null,"new"]}'
    rows = [
        (1, "purchase", 10**15, flag_props),
        (2, "purchase", 10**15),
        (2, "view", 5, flag_props),
    ]
    rows += [(3, "purchase", -3), (4, "view"), (None, "purchase", 7, flag_props)]
    events = (
        _make_events_from_tuples("device_id event_type value_cents props", *rows) * 2
    )
    expected = [("new", "conversion", 2, 2, 1.0, 0.5, 0.5)]
    expected += [("new", "revenue_cents", 2, 2, 1e15, -1.5, 1.5)]
    assert_rows_equal(feature_flag_effects(spark, shop(shop_events=events)), expected)


def test_page_rank_is_highest_for_product_with_incoming_edge(spark, shop):
    views = [
        (1, "view", *view)
        for view in [
            (timestamp_at(0), 1),
            (timestamp_at(1), 1),
            (timestamp_at(31), 2),
            (timestamp_at(61, 1), 3),
        ]
    ]
    events = _make_events_from_tuples(
        "device_id event_type event_ts product_id", *views
    )
    ranks = sorted(product_page_rank(spark, shop(shop_events=events * 2)).collect())
    assert [row[:3] for row in ranks] == [(1, 0, 1), (2, 1, 0), (3, 0, 0)]
    assert [3.85 * row.rank_score for row in ranks] == pytest.approx(
        [1, 1.85, 1], rel=1e-3
    )

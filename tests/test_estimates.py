"""Approximate aggregates stay within their documented error bounds."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, timestamp_at, connect_duckdb
from tillwork.operators.sketches import frequent_items
from tillwork.plans.traffic.estimates import (
    QUANTILES,
    DeviceSketches,
    approx_distinct_devices,
    approx_frequent_searches,
    approx_load_quantiles,
)
from tillwork.session import configured
from tillwork.sources.tables import load


@pytest.fixture(params=["large", "odd"])
def data_dir(request, data_root, odd_shop):
    return odd_shop if request.param == "odd" else f"{data_root}/sf0.1"


def _assert_frequency_estimates(estimates, exact_counts):
    total = exact_counts.total()
    assert (
        {item for item in exact_counts if exact_counts[item] >= 0.005 * total}
        <= set(estimates)
        != set()
    )
    for item, estimate in estimates.items():
        assert exact_counts[item] >= 0.004 * total
        assert abs(estimate - exact_counts[item]) <= math.ceil(0.0005 * total)


def test_distinct_devices(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT kind, date_trunc(kind, event_ts)::DATE, count(DISTINCT device_id)
        FROM shop_events, unnest(['day', 'week', 'month']) AS kinds(kind)
        WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
        GROUP BY ALL""")
    expected = [
        (*row[:2], pytest.approx(row[2], rel=0.05, abs=2))
        for row in exact_counts.fetchall()
    ]
    assert_rows_equal(approx_distinct_devices(spark, data_dir), expected)


def test_overlapping_sketch_loads_do_not_double_count_devices(spark, odd_shop, store):
    events = load(spark, odd_shop, "shop_events")
    sketches = DeviceSketches(spark, store)
    sketches.add(events.filter(F.col("received_ts") < timestamp_at(200)))
    sketches.add(events.filter(F.col("received_ts") > timestamp_at(100)))
    assert_rows_equal(
        sketches.estimates(), approx_distinct_devices(spark, odd_shop).collect()
    )


def test_load_quantiles(spark, data_dir):
    groups = connect_duckdb(data_dir).sql("""
        SELECT date_trunc('week', event_ts)::DATE, channel, list(load_ms)
        FROM (SELECT DISTINCT * FROM shop_events)
        WHERE event_ts IS NOT NULL AND load_ms IS NOT NULL
        GROUP BY ALL""")
    values_by_group = {
        (week, channel): values for week, channel, values in groups.fetchall()
    }
    for row in approx_load_quantiles(spark, data_dir).collect():
        values = values_by_group.pop((row.week_start, row.channel))
        assert row.value_count == len(values) and row.p50_ms <= row.p95_ms <= row.p99_ms
        for name, quantile in QUANTILES.items():
            estimate = row[name]
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)
    assert not values_by_group


def test_frequent_searches(spark, data_dir):
    searches = connect_duckdb(data_dir).sql(
        """
        SELECT DISTINCT event_id, search_text FROM shop_events WHERE event_type = 'search'"""
    )
    texts = (text or "" for _, text in searches.fetchall())
    phrase_counts = Counter(
        re.sub(r"[ \t\r\n]+", " ", text.lower()).strip(" ") for text in texts
    )
    del phrase_counts[""]
    _assert_frequency_estimates(
        dict(approx_frequent_searches(spark, data_dir).collect()), phrase_counts
    )


def test_frequent_items_with_sketch_overflow_and_empty_partitions(spark):
    # Thirty items with frequencies near the threshold, among 350,000 that occur once.
    item_expr = (
        "if(id % 100 < 30 AND id div 100 < 1400 + 25 * (id % 100), id % 100, id)"
    )
    df = spark.range(400_000, numPartitions=70).selectExpr(
        f"string({item_expr}) AS word"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        estimates = dict(frequent_items(df, "word", 0.005, 0.001).collect())
    _assert_frequency_estimates(estimates, Counter(df.toArrow()["word"].to_pylist()))

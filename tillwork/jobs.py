"""Registry of the jobs available from the CLI."""

from tillwork.loads import (
    daily_totals,
    erasure,
    event_log,
    exports,
    order_documents,
    orders,
    payments,
    sales_mart,
    status_history,
)
from tillwork.models import account_clusters, recommendations, return_risk
from tillwork.plans.audit import keys, profile
from tillwork.plans.catalogue import browsing, categories, products, search, stock
from tillwork.plans.orders import (
    allocation,
    buyers,
    fulfilment,
    pricing,
    quality,
    settlement,
)
from tillwork.plans.sales import customers, regions
from tillwork.plans.traffic import (
    accounts,
    estimates,
    experiments,
    journeys,
    props,
    volumes,
)
from tillwork.streaming import (
    abandoned_carts,
    click_errors,
    event_sink,
    hourly_counts,
    order_totals,
    sessions,
    sliding_revenue,
)

_JOB_FUNCTIONS = (
    customers.customer_rolling_spend,
    customers.top_orders_per_customer,
    customers.customer_year_diff,
    regions.sales_by_region,
    regions.sales_subtotals,
    pricing.list_price_at_order,
    pricing.promotion_sales,
    pricing.promotion_uplift,
    quality.flag_order_lines,
    quality.order_reconciliation,
    settlement.payment_reconciliation,
    fulfilment.order_status_durations,
    buyers.account_value_segments,
    allocation.stock_allocation,
    categories.category_tree_sales,
    products.top_products,
    products.product_abc_classes,
    products.smoothed_product_demand,
    products.products_bought_together,
    products.trending_tags,
    search.search_word_matches,
    browsing.product_page_rank,
    stock.stock_grouping_sets,
    stock.stock_snapshot_diff,
    stock.stock_cover,
    accounts.account_trailing_activity,
    accounts.median_value_per_account,
    accounts.cohort_retention,
    accounts.linked_account_groups,
    accounts.signed_out_event_owners,
    estimates.approx_distinct_devices,
    estimates.approx_load_quantiles,
    estimates.approx_frequent_searches,
    journeys.last_view_before_purchase,
    journeys.errors_after_click,
    journeys.account_sessions,
    journeys.session_funnel,
    journeys.event_transitions,
    journeys.campaign_attribution,
    props.expand_event_props,
    props.daily_props_sum,
    experiments.feature_flag_effects,
    volumes.event_cube,
    volumes.hourly_event_counts,
    volumes.sliding_active_devices,
    volumes.late_event_audit,
    volumes.hourly_error_rates,
    keys.orphan_key_audit,
    profile.column_profile,
    daily_totals.daily_totals_refresh,
    event_log.event_log_ingest,
    exports.table_round_trip,
    orders.order_upsert,
    payments.payment_file_ingest,
    sales_mart.daily_sales_mart,
    status_history.order_status_history,
    order_documents.order_documents,
    erasure.account_erasure,
    abandoned_carts.stream_abandoned_carts,
    click_errors.stream_errors_after_click,
    event_sink.stream_event_sink,
    hourly_counts.stream_hourly_counts,
    order_totals.stream_order_totals,
    sessions.stream_sessions,
    sliding_revenue.stream_sliding_revenue,
    account_clusters.account_clusters,
    recommendations.product_recommendations,
    return_risk.return_risk_model,
)

# Job functions by name. Each takes a SparkSession and a data directory.
JOBS = {job.__name__: job for job in _JOB_FUNCTIONS}

# Streaming job classes by name, for live processing of files from an input directory.
STREAMS = {
    "stream_abandoned_carts": abandoned_carts.AbandonedCarts,
    "stream_errors_after_click": click_errors.ClickErrors,
    "stream_event_sink": event_sink.EventSink,
    "stream_hourly_counts": hourly_counts.HourlyCounts,
    "stream_order_totals": order_totals.OrderTotals,
    "stream_sessions": sessions.Sessions,
    "stream_sliding_revenue": sliding_revenue.SlidingRevenue,
}

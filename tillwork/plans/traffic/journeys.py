"""Event sequence analysis: sessions, funnels, errors and purchase attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.functions.numbers import sum_or_zero
from tillwork.functions.text import canonical_label
from tillwork.functions.times import interval_literal, micros_between
from tillwork.operators.asof import asof_join
from tillwork.operators.intervals import interval_join
from tillwork.operators.json_columns import expand_json, may_contain_field
from tillwork.operators.sessions import compute_funnel, sessionize
from tillwork.operators.slices import SlicedWindow, lead
from tillwork.sources.feeds import deduplicate_events, is_event_type
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import load

SESSION_GAP = timedelta(minutes=30)
ERROR_WINDOW = timedelta(hours=1)


def account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events per account, splitting on inactivity gaps of more than 30 minutes.

    A session ends 30 minutes after its last event and may cross midnight. Every signed-in event
    with a timestamp belongs to exactly one session, regardless of how late it arrived.
    """
    events = load(spark, data_dir, "shop_events").filter(
        F.col("account_id").isNotNull()
    )
    events = deduplicate_events(events, "account_id", "event_ts")
    return sessionize(events, ["account_id"], "event_ts", SESSION_GAP)


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily device sessions at each step of the ordered view, cart, purchase funnel.

    Shows where shoppers drop off. Sessions are split as in `account_sessions` and assigned to
    their start date. Steps may share a timestamp and need not involve the same product.
    """
    events = load(spark, data_dir, "shop_events")
    steps = {
        "viewed": is_event_type("view"),
        "carted": is_event_type("cart"),
        "purchased": is_event_type("purchase"),
    }
    return (
        compute_funnel(events, ["device_id"], "event_ts", SESSION_GAP, steps)
        .groupBy(F.col("session_start").cast("date").alias("session_day"))
        .agg(
            F.count("*").alias("session_count"),
            *(F.count_if(step).alias(step) for step in steps)
        )
    )


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between event types within device sessions, including session exits.

    Timestamp ties are broken by event ID. The last event of a session has `is_exit` set and a
    null `to_type`. `share` is the fraction of all transitions from `from_type`.
    """
    events = load(spark, data_dir, "shop_events").dropna(
        subset=["device_id", "event_ts"]
    )
    transitions = SlicedWindow(
        ["device_id"], ["event_ts", "event_id"], like=events
    ).apply(
        deduplicate_events(events, "device_id", "event_ts", "event_type"),
        next_ts=lead("event_ts"),
        next_type=lead("event_type"),
    )
    is_same_session = (
        F.col("next_ts") <= F.col("event_ts") + interval_literal(SESSION_GAP)
    ).eqNullSafe(True)
    total_transitions = F.sum("step_count").over(Window.partitionBy("from_type"))
    return (
        transitions.groupBy(
            F.col("event_type").alias("from_type"),
            F.when(is_same_session, F.col("next_type")).alias("to_type"),
            (~is_same_session).alias("is_exit"),
        )
        .agg(F.count("*").alias("step_count"))
        .withColumn("share", F.col("step_count") / total_transitions)
    )


def last_view_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the account's latest view of any product at or before the purchase.

    Shows which pages lead to sales. Timestamp ties are broken by the highest event ID. Purchases
    without an account, a timestamp or a prior view are retained with null view columns.
    """
    events = load(spark, data_dir, "shop_events")
    matched = asof_join(
        deduplicate_events(
            events.filter(is_event_type("purchase")), "account_id", "event_ts"
        ),
        events.filter(is_event_type("view")).select(
            "account_id", "event_ts", "event_id", "product_id"
        ),
        ["account_id"],
        "event_ts",
        "event_id",
        into="view",
        like=events.filter(is_event_type("view", "purchase")),
    )
    return matched.select(
        F.col("event_id").alias("purchase_id"),
        "account_id",
        F.col("event_ts").alias("purchase_ts"),
        F.col("view.event_id").alias("view_id"),
        F.col("view.event_ts").alias("view_ts"),
        F.col("view.product_id").alias("view_product_id"),
    )


def campaign_attribution(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Aggregate purchases and revenue by the account's last-touch campaign in a `days` lookback.

    A touch is any event with a campaign in its props, including the purchase itself. Campaign
    names are trimmed and lowercased. Purchases without a touch are grouped under a null campaign.
    """
    events = load(spark, data_dir, "shop_events")
    may_have_campaign = may_contain_field(F.col("props"), "campaign")
    candidate_events = events.dropna(subset=["account_id", "event_ts"]).filter(
        may_have_campaign
    )
    touches = (
        expand_json(candidate_events, "props", {"campaign": ("campaign", "STRING")})
        .withColumn("campaign", canonical_label(F.col("campaign")))
        .filter(F.col("campaign").isNotNull())
        .select("account_id", "event_ts", "event_id", "campaign")
    )
    touches = materialize(touches, "touches")
    purchases = events.filter(is_event_type("purchase"))
    attributed_purchases = asof_join(
        deduplicate_events(purchases, "account_id", "event_ts", "value_cents"),
        touches,
        ["account_id"],
        "event_ts",
        "event_id",
        within=timedelta(days=days),
        into="touch",
        like=touches.unionByName(purchases, allowMissingColumns=True),
    )
    return attributed_purchases.groupBy("touch.campaign").agg(
        F.count("*").alias("purchase_count"),
        sum_or_zero("value_cents").alias("revenue_cents"),
    )


def errors_after_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each click to every error on the same device in the following hour.

    Helps trace errors to their triggers. Equal timestamps match; timestamps exactly an hour apart
    do not. `gap_us` is the delay in microseconds.
    """
    events = load(spark, data_dir, "shop_events")
    clicks, errors = (
        deduplicate_events(
            events.filter(is_event_type(event_type)), "device_id", "event_ts"
        )
        for event_type in ("click", "error")
    )
    return pair_clicks_with_errors(clicks, errors)


def pair_clicks_with_errors(clicks: DataFrame, errors: DataFrame) -> DataFrame:
    """Apply the interval join for `errors_after_click`. Inputs must already be deduplicated."""
    pairs = interval_join(
        clicks.withColumnsRenamed({"event_id": "click_id", "event_ts": "click_ts"}),
        errors.withColumnsRenamed({"event_id": "error_id", "event_ts": "error_ts"}),
        ["device_id"],
        "click_ts",
        "error_ts",
        timedelta(0),
        ERROR_WINDOW,
    )
    gap = micros_between(F.col("click_ts"), F.col("error_ts"))
    return pairs.select("click_id", "error_id", "device_id", gap.alias("gap_us"))

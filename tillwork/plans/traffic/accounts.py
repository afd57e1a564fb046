"""Account activity, cohort retention and identity resolution."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.functions.times import week_start
from tillwork.operators.asof import asof_join
from tillwork.operators.components import connected_components
from tillwork.operators.lookup import lookup
from tillwork.operators.quantiles import exact_median
from tillwork.operators.rolling import trailing_sums
from tillwork.sources.feeds import deduplicate_events, is_event_type
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import load


def account_trailing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its account's event count and spend over the trailing 24 hours.

    The window includes the event and any timestamp ties, but not events exactly 24 hours older.
    """
    events = _load_signed_in_events(spark, data_dir).filter(
        F.col("event_ts").isNotNull()
    )
    spend = F.when(is_event_type("purchase"), F.col("value_cents")).alias("spend")
    sums = {"events_24h": F.lit(1), "purchase_cents_24h": F.col("spend")}
    deduped = deduplicate_events(events, "account_id", "event_ts", spend)
    lookback = timedelta(hours=24)
    activity = trailing_sums(
        deduped, ["account_id"], "event_ts", lookback, sums, like=events
    )
    return activity.select("event_id", "account_id", *sums)


def median_value_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's exact median event value, including refunds.

    Unlike the mean, the median reflects the typical cart or purchase despite outliers. Events
    with a null value are excluded.
    """
    events = _load_signed_in_events(spark, data_dir).filter(
        F.col("value_cents").isNotNull()
    )
    deduped = deduplicate_events(events, "account_id", "value_cents")
    medians = exact_median(deduped, ["account_id"], "value_cents", like=events)
    return medians.withColumnRenamed("median", "median_cents")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of accounts first seen in the same week.

    Weeks start on Monday, and any event counts as activity. Weeks in which a cohort has no
    active accounts are omitted.
    """
    active_weeks = (
        _load_signed_in_events(spark, data_dir)
        .filter(F.col("event_ts").isNotNull())
        .select("account_id", week_start("event_ts").alias("week"))
        .distinct()
    )
    # In both windows, each partition has at most one row per calendar week.
    cohort_week = F.min("week").over(Window.partitionBy("account_id"))
    cohort_size = F.max("active_accounts").over(Window.partitionBy("cohort_week"))
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_accounts"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_accounts") / F.col("cohort_size"))
    )


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively connected through shared devices.

    `group_id` is the group's lowest account id. Each account is linked only to the lowest account
    id on each of its devices, which yields the same connected components as linking every pair.
    """
    account_devices = (
        _load_signed_in_events(spark, data_dir)
        .select("account_id", "device_id")
        .distinct()
    )
    account_devices = materialize(account_devices, "device-uses")
    shared_devices = (
        account_devices.groupBy("device_id")
        .agg(F.min("account_id").alias("first_account"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    edges = lookup(account_devices, shared_devices, "device_id", how="inner")
    components = connected_components(edges, "account_id", "first_account")
    members = materialize(
        components.withColumnRenamed("node", "account_id"), "group-members"
    )
    groups = members.groupBy("component").agg(
        F.min("account_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        account_devices.select("account_id")
        .distinct()
        .join(lookup(members, groups, "component"), "account_id", "left")
        .select(
            "account_id",
            F.coalesce("group_id", "account_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def signed_out_event_owners(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Match each signed-out event to the account most recently signed in on its device.

    This attributes anonymous browsing to a likely account. Signed-in activity more than `days`
    days before the event, or at any time after it, is ignored.
    """
    events = load(spark, data_dir, "shop_events")
    attributed = asof_join(
        deduplicate_events(
            events.filter(F.col("account_id").isNull()), "device_id", "event_ts"
        ),
        events.select("device_id", "event_ts", "event_id", "account_id").dropna(),
        ["device_id"],
        "event_ts",
        "event_id",
        within=timedelta(days=days),
        like=events,
    )
    return attributed.select(
        "event_id",
        "device_id",
        F.col("match.account_id").alias("likely_account_id"),
        F.col("match.event_ts").alias("last_signed_in_ts"),
    )


def _load_signed_in_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "shop_events").filter(F.col("account_id").isNotNull())

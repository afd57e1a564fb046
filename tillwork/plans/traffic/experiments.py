"""A/B analysis of feature flags."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.numbers import sum_or_zero
from tillwork.operators.json_columns import expand_json, may_contain_field
from tillwork.operators.lookup import lookup
from tillwork.sources.feeds import is_event_type
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import load

METRICS = ("conversion", "revenue_cents")


def feature_flag_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion and revenue between devices with and without each feature flag.

    A device has a flag if any of its events lists it in `props`. `conversion` indicates whether it
    made a purchase, and `revenue_cents` is its spend net of refunds. `std_error` is the standard
    error of the difference in means, using unpooled variances.

    The control group is never materialized: its sums are the overall sums minus those of the
    treatment group. The sums are integers, so the subtraction loses no precision.
    """
    events = load(spark, data_dir, "shop_events").filter(F.col("device_id").isNotNull())
    purchase = F.when(
        is_event_type("purchase"), F.struct("event_id", "value_cents")
    ).alias("purchase")
    device_metrics = (
        events.select("device_id", purchase)
        .distinct()
        .groupBy("device_id")
        .agg(
            (F.count("purchase") > 0).cast("long").alias("conversion"),
            sum_or_zero("purchase.value_cents").alias("revenue_cents"),
        )
    )
    device_metrics = materialize(device_metrics, "device-metrics")
    candidate_events = events.filter(may_contain_field(F.col("props"), "flags"))
    flags = (
        expand_json(candidate_events, "props", {"flags": ("flags", "ARRAY<STRING>")})
        .select("device_id", F.explode("flags").alias("flag"))
        .dropna()
        .distinct()
    )
    stats = F.struct(*map(_sufficient_stats, METRICS))
    flag_stats = (
        lookup(flags, device_metrics, "device_id")
        .groupBy("flag")
        .agg(stats.alias("on"))
    )
    flag_stats = flag_stats.withColumn("all", device_metrics.agg(stats).scalar())
    return flag_stats.select(
        "flag", F.inline(F.array(*map(_compare_variants, METRICS)))
    )


def _sufficient_stats(metric: str) -> Column:
    value = F.col(metric).cast("decimal(19, 0)")
    return F.struct(
        F.count("*").alias("n"),
        F.sum(value).alias("sum"),
        F.sum(value * value).alias("squares"),
    ).alias(metric)


def _compare_variants(metric: str) -> Column:
    fields = ("n", "sum", "squares")
    treatment = [F.col("on")[metric][field] for field in fields]
    control = [
        F.col("all")[metric][field] - stat for field, stat in zip(fields, treatment)
    ]
    return F.struct(
        F.lit(metric).alias("metric"),
        treatment[0].alias("on_devices"),
        control[0].alias("off_devices"),
        F.try_divide(treatment[1].cast("double"), treatment[0]).alias("on_mean"),
        F.try_divide(control[1].cast("double"), control[0]).alias("off_mean"),
        F.sqrt(_variance_of_mean(*treatment) + _variance_of_mean(*control)).alias(
            "std_error"
        ),
    )


def _variance_of_mean(n: Column, total: Column, sum_sq: Column) -> Column:
    """Return the variance of the mean, first centering exactly on the mean's integer part."""
    int_mean = F.call_function("div", total, n)
    remainder = total % n
    sum_sq_dev = (sum_sq - int_mean * (total + remainder)).cast("double") - F.pow(
        remainder, 2
    ) / n
    return F.when(n >= 2, sum_sq_dev / (n - 1) / n)

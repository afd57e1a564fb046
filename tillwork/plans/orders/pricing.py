"""Order lines matched to the prices and promotions in effect when they were placed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import (
    MICROSECOND,
    to_day,
    interval_literal,
    micros_between,
)
from tillwork.operators.asof import asof_join
from tillwork.operators.periods import Periods
from tillwork.plans.catalogue.products import filter_demand_lines
from tillwork.sources.tables import load


def list_price_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's list price as of the order time, and its markdown.

    If prices share an effective timestamp, the last one entered is used. A withdrawn price
    matches with a null price; the join never falls back to an older one.
    """
    lines = load(spark, data_dir, "order_lines").select(
        "line_id", "product_id", "placed_ts", "quantity", "amount_cents"
    )
    prices = load(spark, data_dir, "price_changes").withColumnRenamed(
        "valid_ts", "placed_ts"
    )
    priced_lines = asof_join(
        lines, prices, ["product_id"], "placed_ts", "price_id", into="price"
    )
    list_cents = F.col("price.price_cents")
    return priced_lines.select(
        "line_id",
        "price.price_id",
        list_cents.alias("list_cents"),
        (F.col("quantity") * list_cents - F.col("amount_cents")).alias(
            "markdown_cents"
        ),
    )


def promotion_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line count, order count, units and net sales for each promotion.

    Promotions may overlap or be open-ended; a line that matches several counts fully in each.
    """
    promotions = load(spark, data_dir, "promotions")
    lines = load(spark, data_dir, "order_lines")
    periods = Periods(promotions, ["promo_id"], ["product_id"], "start_ts", "end_ts")
    sums = {
        "line_count": F.lit(1),
        "units": F.col("quantity"),
        "net_cents": F.col("amount_cents"),
    }
    totals = periods.totals_with_distinct(lines, "placed_ts", sums, distinct="order_id")
    order_count = F.col("distinct_count").alias("order_count")
    return totals.select("promo_id", "line_count", order_count, "units", "net_cents")


def promotion_uplift(
    spark: SparkSession, data_dir: str, baseline_days: int = 28
) -> DataFrame:
    """Compare each promotion's units per day with its product's pre-promotion baseline.

    Both periods are clipped to the date range of the order lines, and an empty period has a
    null rate. `uplift` is 0.5 for a 50% increase, and null if there are no baseline sales.
    """
    lines = load(spark, data_dir, "order_lines")
    order_day = to_day("placed_ts")
    date_bounds = lines.agg(F.min(order_day), F.date_add(F.max(order_day), 1)).first()
    data_start, data_end = (F.lit(bound).cast("timestamp_ntz") for bound in date_bounds)

    def clip_phase(is_during: bool, start: Column, end: Column) -> Column:
        start = F.greatest(start, data_start)
        end = F.least(end, data_end)
        return F.struct(
            F.lit(is_during).alias("is_during"), start.alias("start"), end.alias("end")
        )

    start = F.col("start_ts")
    lookback = interval_literal(timedelta(days=baseline_days))
    ranges = F.array(
        clip_phase(True, start, F.col("end_ts")),
        clip_phase(False, start - lookback, start),
    )
    days = micros_between(F.col("start"), F.col("end")) / (
        timedelta(days=1) / MICROSECOND
    )
    phases = load(spark, data_dir, "promotions").select(
        "promo_id", "product_id", F.inline(ranges)
    )
    phases = phases.withColumn("days", F.when(days > 0, days))

    periods = Periods(
        phases, ["promo_id", "is_during", "days"], ["product_id"], "start", "end"
    )
    daily_rate = F.col("units") / F.col("days")
    return (
        periods.totals(
            filter_demand_lines(lines), "placed_ts", {"units": F.col("quantity")}
        )
        .groupBy("promo_id")
        .agg(
            F.max(F.when(F.col("is_during"), daily_rate)).alias("units_per_day"),
            F.max(F.when(~F.col("is_during"), daily_rate)).alias(
                "baseline_units_per_day"
            ),
        )
        .withColumn(
            "uplift", F.try_divide("units_per_day", "baseline_units_per_day") - 1
        )
    )

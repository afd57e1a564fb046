"""Product sales rankings, market basket analysis, demand forecasts and trending tags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.functions.numbers import sum_or_zero
from tillwork.functions.text import canonical_label
from tillwork.functions.times import to_day, week_start
from tillwork.operators.baskets import top_cooccurring_items
from tillwork.operators.ranking import top_k
from tillwork.operators.rules import first_matching_label
from tillwork.operators.series import exponential_smoothing
from tillwork.operators.slices import SlicedWindow, key_sum, running_sum
from tillwork.sources.feeds import deduplicate_events, is_event_type
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import load


def sales_per_product(lines: DataFrame) -> DataFrame:
    """Aggregate order lines into `line_count` and `net_cents` per product."""
    return (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero("amount_cents").alias("net_cents"),
        )
    )


def filter_demand_lines(lines: DataFrame) -> DataFrame:
    """Return order lines with a non-null product id and a positive quantity."""
    return lines.filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))


def top_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top `k` products by net sales, with a null title if not in the catalogue.

    Refunds reduce sales and order status is ignored. Ties are broken by lowest product id.
    """
    titles = load(spark, data_dir, "products").select("product_id", "title")
    sales = sales_per_product(load(spark, data_dir, "order_lines"))
    top_sellers = top_k(sales, [], [F.desc("net_cents"), F.asc("product_id")], k)
    # Filter to the top k products first to avoid shuffling the catalogue.
    titles = titles.join(F.broadcast(top_sellers), "product_id", "left_semi")
    with_titles = top_sellers.join(F.broadcast(titles), "product_id", "left")
    return with_titles.select("place", "product_id", "title", "line_count", "net_cents")


def product_abc_classes(
    spark: SparkSession, data_dir: str, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank products with positive net sales and assign each to class A, B or C.

    Class A is the smallest set of top sellers that reaches `a_share` of these sales, and B holds
    the additional products needed to reach `b_share`. The ranking is global but computed in slices.
    """
    sales = sales_per_product(load(spark, data_dir, "order_lines")).filter(
        F.col("net_cents") > 0
    )
    sales = materialize(sales, "product-sales").withColumn(
        "negated", -F.col("net_cents")
    )
    ranked = SlicedWindow([], ["negated", "product_id"], like=sales).apply(
        sales,
        place=running_sum(F.lit(1)),
        so_far=running_sum("net_cents"),
        total=key_sum("net_cents"),
    )
    preceding_share = (F.col("so_far") - F.col("net_cents")) / F.col("total")
    class_rules = {"A": preceding_share < a_share, "B": preceding_share < b_share}
    return ranked.select(
        "product_id",
        "place",
        "net_cents",
        (F.col("so_far") / F.col("total")).alias("cumulative_share"),
        first_matching_label(class_rules, otherwise="C").alias("abc_class"),
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return each product's `k` most frequently co-purchased products, with their lift.

    Used for cross-selling. Only lines with a positive quantity count, and a pair must co-occur
    in at least two orders. A `lift` of 1 indicates statistical independence.
    """
    lines = filter_demand_lines(load(spark, data_dir, "order_lines"))
    pairs = top_cooccurring_items(lines, "order_id", "product_id", k)
    return pairs.withColumnsRenamed(
        {"partner": "partner_id", "shared": "shared_orders"}
    )


def smoothed_product_demand(
    spark: SparkSession, data_dir: str, alpha: float = 0.3
) -> DataFrame:
    """Return exponentially smoothed daily units per product, as of the latest order date overall.

    This is a simple next-day demand forecast. Each series starts on the day of the product's
    first sale, and days without sales count as 0. `alpha` is the weight of the most recent day.
    """
    lines = load(spark, data_dir, "order_lines")
    last_day = lines.agg(F.max("placed_ts").cast("date")).scalar()
    smoothed = exponential_smoothing(
        filter_demand_lines(lines),
        ["product_id"],
        to_day("placed_ts"),
        "quantity",
        last_day,
        alpha,
    )
    return smoothed.withColumnRenamed("level", "smoothed_units")


def trending_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each week's top `k` product tags by week-over-week increase in views.

    Tags are lowercased and trimmed before comparison. Views are pre-aggregated by product and
    week before the tags are exploded.
    """
    views = load(spark, data_dir, "shop_events").filter(is_event_type("view"))
    views = views.filter(
        F.col("event_ts").isNotNull() & F.col("product_id").isNotNull()
    )
    product_views = (
        deduplicate_events(
            views, "product_id", week_start("event_ts").alias("week_start")
        )
        .groupBy("product_id", "week_start")
        .agg(F.count("*").alias("view_count"))
    )
    tags = F.array_distinct(F.array_compact(F.transform("tags", canonical_label)))
    products = load(spark, data_dir, "products").select(
        "product_id", tags.alias("tags")
    )
    tag_views = (
        product_views.join(products, "product_id")
        .withColumn("tag", F.explode("tags"))
        .groupBy("tag", "week_start")
        .agg(F.sum("view_count").alias("view_count"))
    )
    tag_window = Window.partitionBy("tag").orderBy("week_start")
    is_consecutive = F.lag("week_start").over(tag_window) == F.date_sub("week_start", 7)
    prev_views = F.when(is_consecutive, F.lag("view_count").over(tag_window)).otherwise(
        0
    )
    trending = tag_views.withColumn("gain", F.col("view_count") - prev_views).filter(
        F.col("gain") > 0
    )
    top_tags = top_k(trending, ["week_start"], [F.desc("gain"), F.asc("tag")], k)
    return top_tags.select("week_start", "place", "tag", "view_count", "gain")

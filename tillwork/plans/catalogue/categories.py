"""Sales rollups over the category hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.hierarchy import roll_up
from tillwork.plans.catalogue.products import sales_per_product
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import load


def category_tree_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's root, depth, subtree size and subtree sales.

    The hierarchy is maintained manually. Categories disconnected by a missing parent or a cycle
    can be identified by their null root and depth.
    """
    direct_sales = (
        sales_per_product(load(spark, data_dir, "order_lines"))
        .join(load(spark, data_dir, "products"), "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("net_cents").alias("net_cents"),
        )
    )
    categories = (
        load(spark, data_dir, "categories")
        .select("category_id", "parent_id", F.lit(1).cast("long").alias("subtree_size"))
        .join(direct_sales, "category_id", "left")
        .fillna({"line_count": 0, "net_cents": 0})
    )
    measures = ["subtree_size", "line_count", "net_cents"]
    return roll_up(
        materialize(categories, "categories"), "category_id", "parent_id", measures
    )

"""Column profiling for the input tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.profile import profile
from tillwork.sources.tables import load

FEEDS = (
    "shop_events",
    "order_changes",
    "order_lines",
    "payment_lines",
    "stock_snapshots",
    "price_changes",
    "promotions",
    "accounts",
    "products",
    "categories",
    "erasure_requests",
)


def column_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = FEEDS
) -> DataFrame:
    """Report null counts, distinct estimates and min/max per column, to detect broken feeds."""
    profiles = (
        profile(load(spark, data_dir, table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in tables
    )
    return reduce(DataFrame.union, profiles)

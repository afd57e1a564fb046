"""Sales by customer region and nation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.numbers import sum_or_zero, to_cents
from tillwork.functions.times import in_year
from tillwork.operators.subtotals import subtotals
from tillwork.sources.tables import load


def sales_by_region(spark: SparkSession, data_dir: str, year: int = 1997) -> DataFrame:
    """Compute gross sales by customer region for orders placed in `year`.

    Discount and tax are ignored. Lines with no matching region are excluded; lines without a
    valid price are counted but add nothing to sales.

    Sales are pre-aggregated by order, customer and nation before the corresponding join. Each
    join therefore has one row per key and reuses the aggregation's shuffle, regardless of skew.
    """
    orders = load(spark, data_dir, "orders").filter(in_year("o_orderdate", year))
    line_cents = to_cents(F.col("l_extendedprice"))
    agg_exprs = [F.sum(name).alias(name) for name in ("line_count", "gross_cents")]
    return (
        load(spark, data_dir, "lineitem")
        .groupBy(F.col("l_orderkey").alias("o_orderkey"))
        .agg(F.count("*").alias("line_count"), F.sum(line_cents).alias("gross_cents"))
        .join(orders, "o_orderkey")
        .groupBy("o_custkey")
        .agg(*agg_exprs)
        .join(_load_customer_nations(spark, data_dir), "o_custkey")
        .groupBy("n_nationkey")
        .agg(*agg_exprs)
        .join(_load_nation_regions(spark, data_dir), "n_nationkey")
        .groupBy("region")
        .agg(*agg_exprs)
    )


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, distinct customers and sales by nation, by region and overall.

    Orders with no matching region form a group with null names. Each customer belongs to one
    nation, so the distinct counts are additive after aggregating per customer.
    """
    per_customer = (
        load(spark, data_dir, "orders")
        .groupBy("o_custkey")
        .agg(
            F.count("*").alias("orders"),
            F.sum(to_cents(F.col("o_totalprice"))).alias("cents"),
        )
    )
    per_nation = (
        per_customer.join(_load_customer_nations(spark, data_dir), "o_custkey", "left")
        .groupBy("n_nationkey")
        .agg(
            F.sum("orders").alias("order_count"),
            F.count("o_custkey").alias("customer_count"),
            F.sum("cents").alias("sales_cents"),
        )
    )
    return subtotals(
        per_nation.join(_load_nation_regions(spark, data_dir), "n_nationkey", "left"),
        {"nation": ["region", "nation"], "region": ["region"], "all": []},
        {
            name: sum_or_zero(name)
            for name in ("order_count", "customer_count", "sales_cents")
        },
    )


def _load_customer_nations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("o_custkey"), F.col("c_nationkey").alias("n_nationkey")
    )


def _load_nation_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    nations = load(spark, data_dir, "nation")
    regions = load(spark, data_dir, "region")
    return nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey")).select(
        "n_nationkey", F.col("r_name").alias("region"), F.col("n_name").alias("nation")
    )

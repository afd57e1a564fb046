"""Reports on customer order history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.numbers import is_finite, to_cents
from tillwork.functions.times import in_year
from tillwork.operators.diff import diff
from tillwork.operators.ranking import top_k
from tillwork.operators.rolling import add_rolling_metrics
from tillwork.sources.tables import load


def customer_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's running total, rolling 3-order total and spend change.

    Orders are sorted by date, nulls last, and then by order key.
    """
    orders = (
        load(spark, data_dir, "orders")
        .filter(F.col("o_custkey").isNotNull())
        .withColumn("order_cents", to_cents(F.col("o_totalprice")))
        .withColumn("undated", F.col("o_orderdate").isNull())
    )
    sort_cols = ["undated", "o_orderdate", "o_orderkey"]
    return add_rolling_metrics(
        orders, ["o_custkey"], sort_cols, "order_cents", n=3
    ).select(
        "o_orderkey",
        "o_custkey",
        "order_cents",
        F.col("running_total").alias("running_cents"),
        F.col("last_n_total").alias("last3_cents"),
        F.col("change").alias("change_cents"),
    )


def top_orders_per_customer(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return each customer's top `k` orders by total price, breaking ties by lowest order key.

    `place` is the rank, from 1 to `k`. Orders without a customer or a finite price are excluded.
    """
    orders = load(spark, data_dir, "orders").filter(
        F.col("o_custkey").isNotNull() & is_finite(F.col("o_totalprice"))
    )
    top_orders = top_k(
        orders, ["o_custkey"], [F.desc("o_totalprice"), F.asc("o_orderkey")], k
    )
    return top_orders.select("o_custkey", "place", "o_orderkey", "o_totalprice")


def customer_year_diff(
    spark: SparkSession, data_dir: str, year: int = 1997
) -> DataFrame:
    """Label customers with orders as added, removed or kept relative to the previous year.

    This shows customer acquisition and churn. Order frequency is ignored, and orders with a
    null customer key are treated as one additional customer.
    """
    orders = load(spark, data_dir, "orders")
    previous_customers = orders.filter(in_year("o_orderdate", year - 1)).select(
        "o_custkey"
    )
    current_customers = orders.filter(in_year("o_orderdate", year)).select("o_custkey")
    return diff(previous_customers, current_customers, as_sets=True).drop("copies")

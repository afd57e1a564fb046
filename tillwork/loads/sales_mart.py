"""The reporting table of daily sales by region and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.numbers import sum_or_zero
from tillwork.functions.times import to_day
from tillwork.operators.changes import get_latest_records
from tillwork.operators.lookup import lookup, find_missing_keys
from tillwork.sources.feeds import is_sale
from tillwork.sources.scratch import materialize, create_scratch_folder
from tillwork.sources.stored import StoredTable
from tillwork.sources.tables import SCHEMAS, load

MART_SCHEMA = """
    sales_day DATE, sales_region STRING, category_id BIGINT, line_count BIGINT,
    order_count BIGINT, units BIGINT, net_cents BIGINT"""


class SalesMart:
    """Daily sales, and a quarantine for orphan lines whose order is not in the change feed."""

    def __init__(self, spark: SparkSession, store: str):
        self.sales = StoredTable(spark, f"{store}/daily_sales", MART_SCHEMA)
        self.quarantine = StoredTable(
            spark, f"{store}/orphan_lines", SCHEMAS["order_lines"]
        )

    def rebuild(
        self,
        changes: DataFrame,
        lines: DataFrame,
        accounts: DataFrame,
        products: DataFrame,
    ) -> None:
        """Overwrite both tables, excluding orders whose latest change deletes or cancels them."""
        changes = changes.select(
            "order_id", "change_id", "account_id", is_sale().alias("counts")
        )
        orders = lookup(
            get_latest_records(changes, ["order_id"], "change_id"),
            accounts,
            "account_id",
        )
        orders = materialize(
            orders.select("order_id", "sales_region", "counts"), "order-regions"
        )
        missing_order_ids = find_missing_keys(lines, orders, "order_id")
        self.quarantine.replace(
            lookup(lines, missing_order_ids, "order_id", how="left_semi")
        )

        order_totals = (
            lookup(lines, products, "product_id")
            .groupBy("order_id", to_day("placed_ts").alias("sales_day"), "category_id")
            .agg(
                F.count("*").alias("lines"),
                F.sum("quantity").alias("units"),
                F.sum("amount_cents").alias("cents"),
            )
        )
        self.sales.replace(
            lookup(order_totals, orders.filter("counts"), "order_id", how="inner")
            .groupBy("sales_day", "sales_region", "category_id")
            .agg(
                F.sum("lines").alias("line_count"),
                F.count("*").alias("order_count"),
                sum_or_zero("units").alias("units"),
                sum_or_zero("cents").alias("net_cents"),
            )
        )


def daily_sales_mart(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Rebuild daily sales by region and category, quarantining lines with no matching order.

    Dashboards read this table. The region comes from the order's current account. Sales with an
    unknown account or product are kept, with a null region or category.
    """
    mart = SalesMart(spark, store or create_scratch_folder(spark, "sales-mart"))
    input_tables = ("order_changes", "order_lines", "accounts", "products")
    mart.rebuild(*(load(spark, data_dir, name) for name in input_tables))
    return mart.sales.read()

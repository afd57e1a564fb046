"""Allocation of depot stock to order lines, including backorders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.operators.changes import get_latest_records
from tillwork.operators.lookup import lookup
from tillwork.operators.slices import SlicedWindow, running_sum
from tillwork.sources.feeds import is_sale
from tillwork.sources.tables import load


def stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the latest snapshot's new-grade stock to the unshipped lines of active orders.

    Lines are filled in FIFO order from depots sorted by name, nulls last. Each line gets one
    row per supplying depot and an `is_backorder` row for any shortfall, so its `unit_count`
    values sum to its quantity.

    The allocation is set-based rather than iterative. Running sums give each line and depot a
    range of the product's units, and a line draws from the depots whose ranges overlap its own.
    """
    changes = load(spark, data_dir, "order_changes")
    changes = changes.select("order_id", "change_id", is_sale().alias("is_live"))
    active_orders = (
        get_latest_records(changes, ["order_id"], "change_id")
        .filter("is_live")
        .select("order_id")
    )
    unshipped = load(spark, data_dir, "order_lines").filter(
        F.col("shipped_ts").isNull()
        & F.col("product_id").isNotNull()
        & (F.col("quantity") > 0)
    )
    open_lines = lookup(unshipped, active_orders, "order_id", how="left_semi")
    demand = SlicedWindow(
        ["product_id"], ["placed_ts", "line_id"], like=unshipped
    ).apply(
        open_lines.select("product_id", "placed_ts", "line_id", "quantity"),
        wanted_to=running_sum("quantity"),
    )

    backorder = F.struct(
        F.lit(True).alias("is_backorder"),
        F.lit(None).cast("string").alias("depot"),
        F.coalesce("stock", F.lit(0)).alias("held_from"),
        F.col("wanted_to").alias("held_to"),
    )
    supply_ranges = F.inline(F.array_append(F.coalesce("depots", F.array()), backorder))
    demand_start = F.col("wanted_to") - F.col("quantity")
    overlap = F.least("wanted_to", "held_to") - F.greatest(demand_start, "held_from")
    return (
        lookup(
            demand,
            _build_stock_ranges(load(spark, data_dir, "stock_snapshots")),
            "product_id",
        )
        .select("*", supply_ranges)
        .select(
            "line_id",
            "is_backorder",
            "depot",
            "product_id",
            overlap.alias("unit_count"),
        )
        .filter(F.col("unit_count") > 0)
    )


def _build_stock_ranges(pallets: DataFrame) -> DataFrame:
    """Return each product's total `stock` and its `depots` with their cumulative unit ranges."""
    is_latest = F.col("snapshot_date") == pallets.agg(F.max("snapshot_date")).scalar()
    product_window = Window.partitionBy("product_id").orderBy(F.asc_nulls_last("depot"))
    range_start = (F.col("held_to") - F.col("units")).alias("held_from")
    depot_range = F.struct(
        F.lit(False).alias("is_backorder"), "depot", range_start, "held_to"
    )
    return (
        pallets.filter(is_latest & (F.col("grade") == "new") & (F.col("units") > 0))
        .groupBy("product_id", "depot")
        .agg(F.sum("units").alias("units"))
        .withColumn("held_to", F.sum("units").over(product_window))
        .groupBy("product_id")
        .agg(F.sum("units").alias("stock"), F.collect_list(depot_range).alias("depots"))
    )

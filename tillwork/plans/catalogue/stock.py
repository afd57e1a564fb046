"""Stock snapshot reports. Each input row is one pallet, so identical rows are not duplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.functions.numbers import sum_or_zero
from tillwork.functions.times import interval_literal
from tillwork.operators.diff import diff
from tillwork.operators.lookup import lookup
from tillwork.operators.rules import first_matching_label
from tillwork.operators.subtotals import subtotals
from tillwork.plans.catalogue.products import filter_demand_lines
from tillwork.sources.tables import load


def stock_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each snapshot's pallets, units and weight by depot and grade, by category and overall.

    `group_level` identifies the grouping set, distinguishing a null depot in the data from a
    subtotal. A pallet with null units or an unknown weight is excluded from that sum.
    """
    products = load(spark, data_dir, "products").select(
        "product_id", "category_id", "parcel.weight_g"
    )
    per_product = (
        load(spark, data_dir, "stock_snapshots")
        .groupBy("snapshot_date", "depot", "grade", "product_id")
        .agg(F.count("*").alias("pallets"), F.sum("units").alias("units"))
    )
    base_totals = (
        lookup(per_product, products, "product_id")
        .groupBy("snapshot_date", "depot", "grade", "category_id")
        .agg(
            F.sum("pallets").alias("pallet_count"),
            F.sum("units").alias("total_units"),
            F.sum(F.col("units") * F.col("weight_g")).alias("total_weight_g"),
        )
    )
    grouping_sets = {
        "depot_grade": ["snapshot_date", "depot", "grade"],
        "category": ["snapshot_date", "category_id"],
        "all": ["snapshot_date"],
    }
    measures = ("pallet_count", "total_units", "total_weight_g")
    report = subtotals(
        base_totals, grouping_sets, {name: sum_or_zero(name) for name in measures}
    )
    return report.select(
        "snapshot_date", "group_level", "depot", "grade", "category_id", *measures
    )


def stock_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pallets kept, added and removed between consecutive stock snapshots.

    Pallets have no id, so they are matched on depot, product, grade and units with null-safe
    equality. `copies` is the number of such pallets. The first snapshot has no predecessor to
    compare against.
    """
    pallets = load(spark, data_dir, "stock_snapshots")
    # This DataFrame is small: at most one row per calendar day.
    dates = pallets.select("snapshot_date").distinct()
    date_window = Window.orderBy("snapshot_date")
    adjacent_dates = {
        "previous_date": F.lag("snapshot_date").over(date_window),
        "next_date": F.lead("snapshot_date").over(date_window),
    }
    with_dates = pallets.join(
        F.broadcast(dates.withColumns(adjacent_dates)), "snapshot_date"
    )
    previous = with_dates.dropna(subset="next_date").withColumn(
        "snapshot_date", F.col("next_date")
    )
    current = with_dates.dropna(subset="previous_date")
    return diff(previous.select(*pallets.columns), current.select(*pallets.columns))


def stock_cover(
    spark: SparkSession, data_dir: str, demand_days: int = 28, low_days: int = 14
) -> DataFrame:
    """Compute days of stock cover per product as of the latest snapshot.

    Stock is the units on pallets not graded as damaged. It is divided by the product's mean
    daily demand over the `demand_days` up to and including the snapshot date. Products with
    neither stock nor demand are excluded.
    """
    pallets = load(spark, data_dir, "stock_snapshots")
    # Use a literal date so that both scans can prune files for other days.
    latest_date = F.lit(pallets.agg(F.max("snapshot_date")).first()[0]).cast("date")
    demand_end = F.date_add(latest_date, 1).cast("timestamp_ntz")
    demand_start = demand_end - interval_literal(timedelta(days=demand_days))

    is_sellable = (F.col("units") > 0) & ~F.col("grade").eqNullSafe("damaged")
    stock = pallets.filter((F.col("snapshot_date") == latest_date) & is_sellable)
    demand = filter_demand_lines(load(spark, data_dir, "order_lines")).filter(
        (F.col("placed_ts") >= demand_start) & (F.col("placed_ts") < demand_end)
    )
    outlook_rules = {
        "sold_out": F.col("stock_units") == 0,
        "idle": F.col("demand_units") == 0,
        "low": F.col("cover_days") < low_days,
    }
    return (
        stock.unionByName(demand, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(sum_or_zero("units"), sum_or_zero("quantity"))
        .toDF("product_id", "stock_units", "demand_units")
        .withColumn(
            "cover_days",
            F.try_divide(F.col("stock_units") * demand_days, "demand_units"),
        )
        .withColumn("outlook", first_matching_label(outlook_rules, otherwise="enough"))
    )

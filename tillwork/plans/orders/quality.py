"""Data quality and reconciliation checks for the order feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.changes import get_latest_records
from tillwork.operators.lookup import lookup, find_missing_keys
from tillwork.operators.rules import first_matching_label, flag_rows
from tillwork.sources.feeds import is_delete
from tillwork.sources.tables import load


def flag_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with the names of the validation rules it fails.

    A rule also fails when one of its inputs is null, so unshipped lines are flagged.
    """
    lines = load(spark, data_dir, "order_lines")
    missing_products = find_missing_keys(
        lines, load(spark, data_dir, "products"), "product_id"
    )
    lines = lookup(
        lines, missing_products.withColumn("unknown", F.lit(True)), "product_id"
    )
    rules = {
        "amount_not_negative": F.col("amount_cents") >= 0,
        "discount_in_range": F.col("discount_pct").between(0, 100),
        "product_known": F.col("product_id").isNotNull() & F.col("unknown").isNull(),
        "quantity_positive": F.col("quantity") > 0,
        "shipped_after_placed": F.col("shipped_ts") >= F.col("placed_ts"),
    }
    return flag_rows(lines, rules).select("line_id", "failed_rules", "failed_count")


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's billed total with the sum of its lines and assign a `verdict`.

    Orders without lines and lines without orders are also reported. Both feeds are aggregated to
    one row per order first, so the join reuses their shuffle partitioning.
    """
    changes = load(spark, data_dir, "order_changes").select(
        "order_id",
        "change_id",
        is_delete().alias("is_deleted"),
        F.when(~is_delete(), F.col("total_cents")).alias("billed_cents"),
    )
    line_totals = (
        load(spark, data_dir, "order_lines")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("amount_cents").alias("line_cents"),
            F.bool_or(F.col("amount_cents").isNull()).alias("lacks_amount"),
        )
    )
    verdict = first_matching_label(
        {
            "no_order": F.col("change_id").isNull(),
            "deleted": F.col("is_deleted"),
            "no_lines": F.col("line_count") == 0,
            "incomplete": F.col("billed_cents").isNull() | F.col("lacks_amount"),
            "matched": F.col("billed_cents") == F.col("line_cents"),
        },
        otherwise="mismatched",
    )
    return (
        get_latest_records(changes, ["order_id"], "change_id")
        .join(line_totals, "order_id", "full")
        .fillna({"line_count": 0, "line_cents": 0})
        .select(
            "order_id",
            "billed_cents",
            "line_count",
            "line_cents",
            verdict.alias("verdict"),
        )
    )

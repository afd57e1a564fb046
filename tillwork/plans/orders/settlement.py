"""Reconciliation of payments received against amounts billed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.loads.payments import parse_payment_lines
from tillwork.operators.changes import get_latest_records
from tillwork.operators.rules import first_matching_label
from tillwork.sources.feeds import is_sale
from tillwork.sources.tables import load


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's amount owed with its gateway payments and assign a `verdict`.

    The amount owed is the order's current total, or zero if it is cancelled or deleted. Payments
    are deduplicated to their latest valid line, and refunds are negative payments. Both sides are
    aggregated to one row per order before the join.
    """
    lines = parse_payment_lines(load(spark, data_dir, "payment_lines"))
    valid_lines = lines.filter(F.col("verdict") == "valid")
    payment_totals = (
        get_latest_records(valid_lines, ["payment_ref"], "row_id")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.sum("amount_cents").alias("paid_cents"),
        )
    )
    changes = load(spark, data_dir, "order_changes").withColumn(
        "owed_cents", F.when(is_sale(), F.col("total_cents")).otherwise(0)
    )
    balance = F.col("owed_cents") - F.col("paid_cents")
    verdict = first_matching_label(
        {
            "no_order": F.col("change_id").isNull(),
            "no_total": F.col("owed_cents").isNull(),
            "settled": balance == 0,
            "refund_due": balance < 0,
            "unpaid": F.col("payment_count") == 0,
        },
        otherwise="underpaid",
    )
    return (
        get_latest_records(changes, ["order_id"], "change_id")
        .join(payment_totals, "order_id", "full")
        .fillna({"payment_count": 0, "paid_cents": 0})
        .select(
            "order_id",
            "owed_cents",
            "payment_count",
            "paid_cents",
            verdict.alias("verdict"),
        )
    )

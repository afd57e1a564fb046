"""RFM (recency, frequency, monetary value) segmentation of buyers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.numbers import sum_or_zero
from tillwork.operators.quantiles import quantile_scores
from tillwork.operators.rules import first_matching_label
from tillwork.sources.feeds import is_sale
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import load


def account_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and spend, and assign each to a segment.

    Each order uses its current account and total, and is dated by its earliest change. Cancelled
    and deleted orders are excluded. A score of 5 means that at least 80% of all buyers have a
    lower value or, for recency, an earlier last order date.
    """
    latest_cols = {
        "account_id": "account_id",
        "total_cents": "total_cents",
        "is_sale": is_sale(),
    }
    buyers = (
        load(spark, data_dir, "order_changes")
        .groupBy("order_id")
        .agg(
            F.min("changed_ts").cast("date").alias("order_day"),
            *(
                F.max_by(column, "change_id").alias(name)
                for name, column in latest_cols.items()
            ),
        )
        .filter(F.col("is_sale") & F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.max("order_day").alias("last_order_day"),
            F.count("*").alias("order_count"),
            sum_or_zero("total_cents").alias("spend_cents"),
        )
    )
    measures = {
        "recency_score": F.unix_date("last_order_day"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("spend_cents"),
    }
    scored = quantile_scores(
        materialize(buyers, "buyers"), "account_id", measures, bands=5
    )
    is_recent = F.col("recency_score") >= 3
    is_high_value = F.col("frequency_score") + F.col("spend_score") >= 7
    rules = {
        "loyal": is_high_value & is_recent,
        "at_risk": is_high_value,
        "promising": is_recent,
    }
    return scored.withColumn(
        "value_segment", first_matching_label(rules, otherwise="lapsed")
    )

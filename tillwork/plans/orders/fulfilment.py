"""Time-in-status metrics for order fulfilment."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import MICROSECOND, micros_between, week_start
from tillwork.loads.status_history import build_status_history
from tillwork.operators.quantiles import exact_median
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import load


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median time orders spent in each status, by the week they entered it.

    Only completed intervals count, so durations for the most recent weeks are biased low.
    Intervals with a negative duration are caused by source clock errors and are excluded.
    """
    changes = load(spark, data_dir, "order_changes")
    micros = micros_between(F.col("valid_from"), F.col("valid_to"))
    durations = (
        build_status_history(changes, like=changes)
        .filter(F.col("valid_to") >= F.col("valid_from"))
        .select(
            week_start("valid_from").alias("week_start"),
            "status",
            micros.alias("micros"),
        )
    )
    return exact_median(
        materialize(durations, "stays"), ["week_start", "status"], "micros"
    ).select(
        "week_start",
        "status",
        F.col("value_count").alias("stay_count"),
        (F.col("median") / (timedelta(hours=1) / MICROSECOND)).alias("median_hours"),
    )

"""Approximate aggregations using bounded-size sketches that are built per task and merged."""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# A frequent-items sketch with capacity m has a count error of at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_FAN_IN = 64


def group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Group `df` by ranges of partition IDs, for the first stage of a two-stage sketch merge.

    In a plain global aggregation, a single task would receive a sketch from every partition.
    """
    merge_group = F.floor(F.spark_partition_id() / _MERGE_FAN_IN)
    return df.withColumn("_merger", merge_group).groupBy("_merger")


def frequent_items(
    df: DataFrame, item_col: str, support: float, error: float
) -> DataFrame:
    """Return the frequent non-null values of `item_col`, each with a `count_estimate`.

    Given n values, every item with at least `support * n` occurrences is reported, and none with
    fewer than `(support - error) * n`. Estimates are off by at most `error * n / 2`. These bounds
    are deterministic, not probabilistic. Only sketches are shuffled.
    """
    max_tracked = F.lit(math.ceil(2 * _FREQUENT_ITEMS_ERROR / error))
    max_reported = F.lit(math.ceil(1 / (support - error)))
    partials = group_for_partial_merge(df.filter(F.col(item_col).isNotNull())).agg(
        F.call_function("approx_top_k_accumulate", F.col(item_col), max_tracked).alias(
            "_sketch"
        ),
        F.count("*").alias("_total"),
    )
    merged = F.call_function("approx_top_k_combine", F.col("_sketch"), max_tracked)
    # Group by a constant so that empty tasks emit nothing; Spark cannot combine zero sketches.
    top_items = partials.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_estimate", merged, max_reported).alias(
            "_leaders"
        ),
        F.sum("_total").alias("_total"),
    )
    return (
        top_items.select("_total", F.inline("_leaders"))
        .filter(F.col("count") >= (support - error / 2) * F.col("_total"))
        .select(F.col("item").alias(item_col), F.col("count").alias("count_estimate"))
    )

"""Top-k rows, per group or overall."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows per group with a 1-based rank in `place`. `order` must break ties.

    If `by` is empty, all rows form one group. Each partition keeps at most `k` rows per group
    before the shuffle, so a large group is never collected in one task.
    """
    if not by:
        df = df.orderBy(*order).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Above this threshold Spark no longer adds the per-partition limit automatically.
        partitioned = df.withColumn("_share", F.spark_partition_id())
        df = _rank_and_limit(partitioned, [*by, "_share"], order, k).select(*df.columns)
    return _rank_and_limit(df, by, order, k)


def _rank_and_limit(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)

"""Daily time series calculations per key. Days without rows count as 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exponential_smoothing(
    df: DataFrame,
    by: Sequence[str],
    day: Column,
    value_col: str,
    last_day: Column,
    alpha: float,
) -> DataFrame:
    """Exponentially smooth each key's daily totals, returning `first_day`, `day_count` and `level`.

    The level starts as the first day's total. On each later day through `last_day` it is updated
    to `alpha * total + (1 - alpha) * level`. The closed form of this recurrence is a weighted
    sum of the daily totals, so there is no need to sort or to fill in missing days.
    """
    daily = df.groupBy(*by, day.alias("_day")).agg(F.sum(value_col).alias("_total"))
    with_age = daily.withColumn("_age", F.datediff(last_day, "_day"))
    decayed = F.col("_total") * F.pow(F.lit(1 - alpha), "_age")
    return with_age.groupBy(*by).agg(
        F.min("_day").alias("first_day"),
        (F.max("_age") + 1).alias("day_count"),
        (alpha * F.sum(decayed) + (1 - alpha) * F.max_by(decayed, "_age")).alias(
            "level"
        ),
    )

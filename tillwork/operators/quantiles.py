"""Exact order statistics for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.operators.slices import SlicedWindow, key_sum, running_sum


def exact_median(
    df: DataFrame, by: Sequence[str], value_col: str, *, like: DataFrame | None = None
) -> DataFrame:
    """Return one row per group with the `value_count` and `median` of its non-null values.

    Spark's built-in `median` holds all distinct values of a group in one task's memory. This
    ranks the values with a sliced window and selects the middle ones by rank.
    For `like`, see `SlicedWindow`.
    """
    values = df.filter(F.col(value_col).isNotNull()).select(*by, value_col)
    window = SlicedWindow(by, [value_col], like or values)
    ranked = window.apply(
        values, _rank=running_sum(F.lit(1)), value_count=key_sum(F.lit(1))
    )
    twice_rank = 2 * F.col("_rank")
    count = F.col("value_count")
    lower = F.min(F.when(twice_rank >= count, F.col(value_col))).cast("double")
    upper = F.min(F.when(twice_rank > count, F.col(value_col))).cast("double")
    return ranked.groupBy(*by, "value_count").agg(((lower + upper) / 2).alias("median"))


def quantile_scores(
    df: DataFrame, key: str, measures: Mapping[str, Column], bands: int
) -> DataFrame:
    """Add a score from 1 to `bands` per measure, based on the fraction of rows with a lower value.

    Unlike with `ntile`, ties get equal scores and no single task ranks all the rows. `key`
    must be unique and the measures non-null. `df` is scanned several times.
    """
    values = F.posexplode(F.array(*(-measure for measure in measures.values())))
    unpivoted = df.select(key, values.alias("_measure", "_negated"))
    ranked = SlicedWindow(["_measure"], ["_negated"], like=unpivoted).apply(
        unpivoted, _not_less=running_sum(F.lit(1)), _all=key_sum(F.lit(1))
    )
    score = 1 + F.expr(f"int({bands} * (_all - _not_less) div _all)")
    scores = (
        F.max(F.when(F.col("_measure") == index, score)).alias(name)
        for index, name in enumerate(measures)
    )
    return df.join(ranked.groupBy(key).agg(*scores), key)

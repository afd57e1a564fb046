"""Multi-level aggregation in a single pass, using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GroupingSets = Mapping[str, Sequence[str]] | Mapping[int, Sequence[str]]


def subtotals(
    df: DataFrame, levels: GroupingSets, measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate by each grouping set in `levels`, with its label in `group_level`.

    Columns outside a grouping set are null; `group_level` distinguishes these from null data.
    Spark expands each input row once per level, so pre-aggregate to the finest grain.
    """
    dimensions = list(
        dict.fromkeys(name for level in levels.values() for name in level)
    )
    label = F.coalesce(
        *(
            F.when(F.grouping_id() == _grouping_id(dimensions, level), F.lit(name))
            for name, level in levels.items()
        )
    )
    grouped = df.groupingSets([list(level) for level in levels.values()], *dimensions)
    totals = grouped.agg(
        label.alias("group_level"),
        *(measure.alias(name) for name, measure in measures.items())
    )
    return totals.select("group_level", *dimensions, *measures)


def cube_levels(dimensions: Sequence[str]) -> dict[int, list[str]]:
    """Return every subset of `dimensions`, keyed by grouping ID.

    The ID has a bit set for each omitted column; the last column is the least significant bit.
    """
    subsets = [[]]
    for name in dimensions:
        subsets += [[*subset, name] for subset in subsets]
    return {_grouping_id(dimensions, subset): subset for subset in subsets}


def _grouping_id(dimensions: Sequence[str], level: Sequence[str]) -> int:
    return sum(
        2**bit for bit, name in enumerate(reversed(dimensions)) if name not in level
    )

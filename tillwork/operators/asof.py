"""As-of join: look up the latest known value at each row's timestamp."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.times import interval_literal
from tillwork.operators.slices import SlicedWindow, running_max


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    time_col: str,
    tiebreak_col: str | None = None,
    *,
    within: timedelta | None = None,
    into: str = "match",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each `left` row to the latest `right` row with the same key at or before its time.

    The match is stored in the struct column `into`, with all `right` columns except `by`. It is
    null if there is no match or the match is older than `within`. Timestamp ties are broken by
    the highest `tiebreak_col`. Null keys and timestamps never match.

    Both sides are unioned and sorted rather than joined, so the work is linear in their sizes,
    and skewed keys are split into slices. `like` represents both sides; see `SlicedWindow`.
    """
    order_cols = [time_col, tiebreak_col] if tiebreak_col else [time_col]
    value_cols = [name for name in right.columns if name not in (*by, *order_cols)]
    candidates = right.dropna(subset=[*by, time_col]).select(
        *by, time_col, F.struct(*order_cols, *value_cols).alias("_offer")
    )
    window = SlicedWindow(
        by, [time_col], like or left.unionByName(candidates, allowMissingColumns=True)
    )
    matched = window.read_at(left, candidates, _latest=running_max("_offer"))
    match = F.col("_latest")
    if within is not None:
        match = F.when(
            match[time_col] >= F.col(time_col) - interval_literal(within), match
        )
    return matched.select(*left.columns, match.alias(into))

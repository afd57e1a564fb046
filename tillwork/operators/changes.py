"""Current state and history from a change data capture (CDC) feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.operators.slices import SlicedWindow, lag, lead, running_sum
from tillwork.sources.scratch import materialize


def get_latest_records(
    changes: DataFrame, by: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the row with the highest `sequence_col` per key. Tied rows must be exact duplicates.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    value_cols = [name for name in changes.columns if name not in by]
    latest = changes.groupBy(*by).agg(
        *(F.max_by(name, sequence_col).alias(name) for name in value_cols)
    )
    return latest.select(*changes.columns)


def build_scd2_history(
    changes: DataFrame,
    by: Sequence[str],
    sequence_col: str,
    time_col: str,
    tracked_cols: Sequence[str],
    is_delete: Column,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history of `tracked_cols` for each key.

    A change opens a version if it is the first for its key, follows a delete or alters a tracked
    value (using null-safe equality). The version is valid from that change's `time_col`
    (`valid_from`) until the next delete or version (`valid_to`). `sequence_col` must be unique
    within a key. For `like`, see `SlicedWindow`.
    """
    state = F.col("_state")
    is_active = F.col("_state").isNotNull()
    states = changes.select(
        *by,
        sequence_col,
        time_col,
        F.when(~is_delete, F.struct(*tracked_cols)).alias("_state"),
    )
    window = SlicedWindow(by, [sequence_col], like or changes)
    with_previous = window.apply(states, _previous=lag(state))
    transitions = with_previous.filter(~state.eqNullSafe(F.col("_previous"))).drop(
        "_previous"
    )
    if window.cuts:
        # When keys are sliced, the next step scans its input three times.
        transitions = materialize(transitions, "turns")
    versions = window.apply(
        transitions,
        version_no=running_sum(is_active.cast("int")),
        valid_to=lead(time_col),
    )
    return versions.filter(is_active).select(
        *by,
        F.col("version_no").cast("int"),
        sequence_col,
        "_state.*",
        F.col(time_col).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )

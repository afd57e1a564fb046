"""Skew-tolerant window functions: running aggregates, lags and leads.

`Window.partitionBy(key)` sends all rows of a key to one task. This module splits a hot key into
contiguous slices and evaluates the window per slice. The small amount of state a slice needs
from the others (their aggregates and boundary rows) comes from a broadcast table with one row
per slice. Slice boundaries only affect how work is distributed; results are always exact.

    window = SlicedWindow(["account_id"], ["event_ts", "event_id"], like=events)
    window.apply(events, spent=running_sum("value_cents"), before=lag("event_type"))
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwork.operators.cuts import find_slice_boundaries

_SLICE_KEYS = ["_busy", "_slice"]


@dataclass(frozen=True)
class WindowAggregate:
    """A mergeable aggregate over the frame from a key's first row to the upper bound `reach`."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    reach: int = Window.currentRow

    def over(self, window: WindowSpec) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, self.reach)
        return self.aggregate(self.value).over(frame)


@dataclass(frozen=True)
class WindowOffset:
    """The value `offset` rows from the current row: a lead if positive, a lag if negative."""

    value: Column | str
    offset: int

    def over(self, window: WindowSpec) -> Column:
        return F.lead(self.value, self.offset).over(window)


def running_sum(value: Column | str) -> WindowAggregate:
    """Return the sum per key up to the current row, including ties, or 0 if there are no values."""
    return WindowAggregate(value, F.sum, _null_safe_add)


def running_max(value: Column | str) -> WindowAggregate:
    """Return the maximum per key up to the current row, including ties."""
    return WindowAggregate(value, F.max, F.greatest)


def key_sum(value: Column | str) -> WindowAggregate:
    """Return the sum over all rows of the key, or 0 if there are no values."""
    return WindowAggregate(value, F.sum, _null_safe_add, Window.unboundedFollowing)


def lag(value: Column | str, rows: int = 1) -> WindowOffset:
    """Return the value `rows` rows earlier. The ordering must be unique within a key."""
    return WindowOffset(value, -rows)


def lead(value: Column | str, rows: int = 1) -> WindowOffset:
    """Return the value `rows` rows later. The ordering must be unique within a key."""
    return WindowOffset(value, rows)


class SlicedWindow:
    """A window partitioned by `by` and sorted by `order`, nulls first. Null is a valid key.

    `like` is eagerly counted and sampled to detect hot keys. Pass the input itself or, if that is
    expensive to compute, a DataFrame with similar keys and ordering, such as the raw table.
    Without hot keys this is an ordinary window.
    """

    def __init__(self, by: Sequence[str], order: Sequence[str], like: DataFrame):
        self.by = by
        self.order = order
        self.cuts = find_slice_boundaries(like, by, order)

    def apply(
        self, rows: DataFrame, **columns: WindowAggregate | WindowOffset
    ) -> DataFrame:
        """Add or replace `columns`, with one shuffle and one sort of the rows."""
        return self._add(rows, rows, columns).select(
            *dict.fromkeys([*rows.columns, *columns])
        )

    def read_at(
        self, probes: DataFrame, rows: DataFrame, **aggs: WindowAggregate
    ) -> DataFrame:
        """Add `aggs` to `probes`, evaluated over `rows` as of each probe's position."""
        combined = probes.withColumn("_probe", F.lit(True)).unionByName(
            rows, allowMissingColumns=True
        )
        return (
            self._add(combined, rows, aggs)
            .filter("_probe")
            .select(*probes.columns, *aggs)
        )

    def _add(
        self,
        rows: DataFrame,
        value_rows: DataFrame,
        columns: Mapping[str, WindowAggregate | WindowOffset],
    ) -> DataFrame:
        """Add `columns` to `rows`. Only the `value_rows` subset contributes across slices."""
        aggs = {
            name: agg
            for name, agg in columns.items()
            if isinstance(agg, WindowAggregate)
        }
        offsets = {
            name: spec
            for name, spec in columns.items()
            if isinstance(spec, WindowOffset)
        }
        if not self.cuts:
            window = Window.partitionBy(*self.by).orderBy(*self.order)
            rows = rows.withColumns(
                {name: column.over(window) for name, column in columns.items()}
            )
            return rows.withColumns(
                {
                    name: agg.merge(F.lit(None), F.col(name))
                    for name, agg in aggs.items()
                }
            )

        window = Window.partitionBy(*self.by, "_slice", "_lane").orderBy(*self.order)
        slice_exprs = {name: column.over(window) for name, column in columns.items()}
        if offsets:
            max_lead = max(1, *(spec.offset for spec in offsets.values()))
            slice_exprs["_rows_before"] = F.row_number().over(window) - 1
            slice_exprs["_rows_after"] = (
                F.count("*").over(window.rowsBetween(1, max_lead)).cast("int")
            )
        result = self.cuts.locate(rows).withColumns(slice_exprs)

        hot_rows = self.cuts.locate(value_rows).filter(F.col("_busy").isNotNull())
        if aggs:
            result = _merge_slice_aggregates(result, hot_rows, aggs, self.cuts.slices())
        if lags := {name: spec for name, spec in offsets.items() if spec.offset < 0}:
            result = _fill_cross_slice_offsets(
                result, hot_rows, lags, self.order, from_before=True
            )
        if leads := {name: spec for name, spec in offsets.items() if spec.offset > 0}:
            result = _fill_cross_slice_offsets(
                result, hot_rows, leads, self.order, from_before=False
            )
        return result


def _null_safe_add(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def _merge_slice_aggregates(
    result: DataFrame,
    hot_rows: DataFrame,
    aggs: Mapping[str, WindowAggregate],
    all_slices: DataFrame,
) -> DataFrame:
    """Merge each slice's partial aggregates with the totals of the other slices."""
    totals = hot_rows.groupBy(*_SLICE_KEYS).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    key_window = Window.partitionBy("_busy").orderBy("_slice")

    def aggregate_slices(name: str, frame_end: int) -> Column:
        frame = key_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return aggs[name].aggregate(name).over(frame).alias(name)

    slice_state = all_slices.join(F.broadcast(totals), _SLICE_KEYS, "left").select(
        *_SLICE_KEYS,
        F.struct(*(aggregate_slices(name, -1) for name in aggs)).alias("_earlier"),
        F.struct(
            *(aggregate_slices(name, agg.reach) for name, agg in aggs.items())
        ).alias("_whole"),
    )

    def merge_partials(name: str, agg: WindowAggregate) -> Column:
        # Rows tied on a slice boundary share one result, as do all rows of a key in a `key_sum`.
        is_constant = F.col(
            "_lane" if agg.reach == Window.currentRow else "_busy"
        ).isNotNull()
        carried = F.when(is_constant, F.col("_whole")[name]).otherwise(
            F.col("_earlier")[name]
        )
        return agg.merge(carried, F.when(~is_constant, F.col(name)))

    result = result.join(F.broadcast(slice_state), _SLICE_KEYS, "left")
    return result.withColumns(
        {name: merge_partials(name, agg) for name, agg in aggs.items()}
    )


def _fill_cross_slice_offsets(
    result: DataFrame,
    hot_rows: DataFrame,
    offsets: Mapping[str, WindowOffset],
    order: Sequence[str],
    *,
    from_before: bool,
) -> DataFrame:
    """Fill in the lags (if `from_before`) or leads that cross a slice boundary."""
    forward, backward = (F.asc, F.desc) if from_before else (F.desc, F.asc)
    max_offset = max(abs(spec.offset) for spec in offsets.values())
    boundary_rank = F.row_number().over(
        Window.partitionBy(*_SLICE_KEYS).orderBy(*map(backward, order))
    )
    values = {name: spec.value for name, spec in offsets.items()}
    ranked = hot_rows.withColumns({"_from_edge": boundary_rank, **values})

    # Each slice only needs the boundary rows that immediately precede its own in this ordering.
    key_window = Window.partitionBy("_busy").orderBy(*map(forward, order))
    preceding = F.array(
        *(
            F.lag(F.struct(*values), n).over(key_window)
            for n in range(1, max_offset + 1)
        )
    )
    slice_state = (
        ranked.filter(F.col("_from_edge") <= max_offset)
        .withColumn("_beyond", preceding)
        .groupBy(*_SLICE_KEYS)
        .agg(F.max_by("_beyond", "_from_edge").alias("_beyond"))
    )

    def resolve_offset(name: str, spec: WindowOffset) -> Column:
        overrun = abs(spec.offset) - F.col(
            "_rows_before" if from_before else "_rows_after"
        )
        return F.when(overrun > 0, F.get("_beyond", overrun - 1)[name]).otherwise(
            F.col(name)
        )

    result = result.join(F.broadcast(slice_state), _SLICE_KEYS, "left")
    result = result.withColumns(
        {name: resolve_offset(name, spec) for name, spec in offsets.items()}
    )
    return result.drop("_beyond")

"""Aggregation over time periods, which may overlap or be open-ended.

Joining rows to periods would multiply a hot key's rows by its number of periods. Instead each
total is the difference of two running totals, taken just before the period's start and its end.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.numbers import sum_or_zero
from tillwork.functions.times import (
    MICROSECOND,
    interval_literal,
    timestamp_ntz_literal,
)
from tillwork.operators.intervals import range_join
from tillwork.operators.lookup import lookup
from tillwork.operators.slices import SlicedWindow, lag, lead, running_sum
from tillwork.sources.scratch import materialize


@dataclass(frozen=True)
class Periods:
    """A `table` of periods, uniquely identified by `ids` and matched to rows on the key `by`.

    Each period is the half-open interval `[start, end)`. A null `end` means it is open-ended.
    """

    table: DataFrame
    ids: Sequence[str]
    by: Sequence[str]
    start: str
    end: str

    def totals(
        self, df: DataFrame, time_col: str, sums: Mapping[str, Column]
    ) -> DataFrame:
        """Return one row per period with integer `sums` over its rows, or 0 if it has none."""
        cumulative = self._readings(
            self._covered(df, time_col, sums), time_col, list(sums), like=df
        )
        signed = cumulative.withColumns(
            {name: F.col("_sign") * F.col(name) for name in sums}
        )
        return self._added_up(signed, list(sums))

    def totals_with_distinct(
        self, df: DataFrame, time_col: str, sums: Mapping[str, Column], distinct: str
    ) -> DataFrame:
        """Like `totals`, plus the exact `distinct_count` of the non-null values of `distinct`.

        The values in a period are those first seen before its end, minus those last seen before
        its start, minus those seen both before and after the period but not during it.
        """
        visits = self._covered(df, time_col, sums, distinct)
        window = SlicedWindow([*self.by, distinct], [time_col], like=df)
        visits = materialize(
            window.apply(visits, _previous=lag(time_col), _next=lead(time_col)),
            "visits",
        )

        has_value = F.col(distinct).isNotNull()
        sign = F.col("_sign")
        first_last_flags = {
            "_arrived": (has_value & F.col("_previous").isNull()).cast("long"),
            "_left": (has_value & F.col("_next").isNull()).cast("long"),
        }
        flagged = visits.withColumns(first_last_flags)
        cumulative = self._readings(
            flagged, time_col, [*sums, *first_last_flags], like=visits
        ).select(
            *self.ids,
            *((sign * F.col(name)).alias(name) for name in sums),
            F.when(sign > 0, F.col("_arrived"))
            .otherwise(-F.col("_left"))
            .alias("distinct_count"),
        )

        gap_start = (F.col(time_col) + interval_literal(MICROSECOND)).alias("_away")
        gaps = visits.filter(has_value).select(*self.by, gap_start, "_next")
        gap_corrections = (
            range_join(self._valid(), gaps, self.by, self.start, "_away", "_next")
            .filter(F.col("_next") >= F.col(self.end))
            .select(*self.ids, F.lit(-1).alias("distinct_count"))
        )
        terms = cumulative.unionByName(gap_corrections, allowMissingColumns=True)
        return self._added_up(terms, [*sums, "distinct_count"])

    def _valid(self) -> DataFrame:
        periods = self.table.select(*self.ids, *self.by, self.start, self.end)
        return periods.filter(
            F.col(self.start)
            < F.coalesce(self.end, timestamp_ntz_literal(datetime.max))
        )

    def _covered(
        self, df: DataFrame, time_col: str, sums: Mapping[str, Column], *extra_keys: str
    ) -> DataFrame:
        """Aggregate `sums` per key and timestamp, for the keys that have a period."""
        period_keys = self._valid().select(*self.by).distinct()
        return (
            lookup(
                df.filter(F.col(time_col).isNotNull()),
                period_keys,
                *self.by,
                how="left_semi",
            )
            .groupBy(*self.by, *extra_keys, time_col)
            .agg(*(F.sum(expr).alias(name) for name, expr in sums.items()))
        )

    def _readings(
        self, df: DataFrame, time_col: str, sum_cols: Sequence[str], like: DataFrame
    ) -> DataFrame:
        """Return running sums just before each period's start (`_sign` -1) and end (`_sign` 1)."""
        before_start = F.col(self.start) - interval_literal(MICROSECOND)
        before_end = F.coalesce(
            F.col(self.end) - interval_literal(MICROSECOND),
            timestamp_ntz_literal(datetime.max),
        )
        endpoints = F.array(
            F.struct(before_start.alias(time_col), F.lit(-1).alias("_sign")),
            F.struct(before_end.alias(time_col), F.lit(1).alias("_sign")),
        )
        boundaries = self._valid().select(*self.by, *self.ids, F.inline(endpoints))
        like = like.select(*self.by, time_col).union(
            boundaries.select(*self.by, time_col)
        )
        window = SlicedWindow(self.by, [time_col], like)
        return window.read_at(
            boundaries, df, **{name: running_sum(name) for name in sum_cols}
        )

    def _added_up(self, terms: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
        return (
            terms.unionByName(self.table.select(*self.ids), allowMissingColumns=True)
            .groupBy(*self.ids)
            .agg(*(sum_or_zero(name).alias(name) for name in sum_cols))
        )

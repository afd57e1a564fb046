"""Row-level validation against named rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add `failed_rules` (the sorted, comma-separated names of failed rules) and `failed_count`.

    A rule fails if it evaluates to false or null. No rows are dropped.
    """
    failures = {name: ~rules[name].eqNullSafe(True) for name in sorted(rules)}
    failed_rules = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in failures.items())
    )
    failed_count = sum((failed.cast("int") for failed in failures.values()), F.lit(0))
    return df.withColumns({"failed_rules": failed_rules, "failed_count": failed_count})


def first_matching_label(cases: Mapping[str, Column], otherwise: str) -> Column:
    """Return the label of the first true condition in `cases`, or `otherwise` if none match."""
    return F.coalesce(
        *(F.when(cond, label) for label, cond in cases.items()), F.lit(otherwise)
    )

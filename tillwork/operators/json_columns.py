"""Strict parsing of a JSON string column into typed columns.

`from_json` coerces numbers to strings, accepts single quotes and ignores trailing text.
This module uses Spark's VARIANT type instead, which preserves each field's JSON type.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
)

from tillwork.operators.once import with_column_once

JSON_WHITESPACE = " \t\r\n"


def expand_json(
    df: DataFrame, json_col: str, fields: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add `is_object` and one column per entry of `fields`, given as (dotted path, DDL type).

    Input that is not exactly one valid JSON object, or that has duplicate keys, yields false and
    nulls. A missing field or type mismatch yields null in that field's column only.
    Integer types accept only in-range numbers written without a fraction or exponent.
    Array elements of the wrong type become null in place. Malformed input never fails the job.

    Input that exceeds any of Spark's three parser limits is invalid, even if the offending field
    is not requested: 999 nesting levels including the top-level object, 1,000 digits per number,
    and 50,000 characters per field name.
    """
    text = F.col(json_col)
    # The parser stops after the first value. To detect trailing content, wrap the text in an
    # array followed by its own hash, a sentinel that trailing text cannot forge.
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    starts_with_brace = text.startswith("{") | F.ltrim(
        text, F.lit(JSON_WHITESPACE)
    ).startswith("{")
    parsed = with_column_once(
        df, "_parsed", F.when(starts_with_brace, F.try_parse_json(wrapped))
    )

    is_object = F.try_variant_get("_parsed", "$[1]", "bigint").eqNullSafe(sentinel)
    typed_cols = {
        name: F.when(
            F.col("is_object"),
            _extract_field(f"$[0].{path}", DataType.fromDDL(ddl_type)),
        )
        for name, (path, ddl_type) in fields.items()
    }
    return (
        parsed.withColumn("is_object", is_object)
        .withColumns(typed_cols)
        .drop("_parsed")
    )


def may_contain_field(text: Column, field_name: str) -> Column:
    """Cheaply prefilter JSON text for an alphanumeric `field_name`, with no false negatives."""
    return text.contains(f'"{field_name}"') | text.contains("\\u")


def _extract_field(path: str, data_type: DataType) -> Column:
    return _cast_if_type_matches(
        F.try_variant_get("_parsed", path, "variant"), data_type
    )


def _cast_if_type_matches(value: Column, data_type: DataType) -> Column:
    actual_type = F.schema_of_variant(value)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value.try_cast("array<variant>"),
            lambda element: _cast_if_type_matches(element, data_type.elementType),
        )
    if isinstance(data_type, StringType):
        type_matches = actual_type == "STRING"
    elif isinstance(data_type, BooleanType):
        type_matches = actual_type == "BOOLEAN"
    elif isinstance(data_type, IntegralType):
        type_matches = actual_type == "BIGINT"
    elif isinstance(data_type, DoubleType):
        type_matches = actual_type.rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
    else:
        raise TypeError(f"JSON has no counterpart of {data_type.simpleString()}")
    return F.when(type_matches, value.try_cast(data_type))

"""Helpers for building test tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import Row, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillwork.plain_sql import plain_sql
from tillwork.sources.files import Folder
from tillwork.sources.tables import SCHEMAS

# Daylight saving time starts two hours after this in the test session's time zone.
BASE_TIMESTAMP = datetime(2024, 3, 10)


def timestamp_at(minutes=0, micros=0):
    return BASE_TIMESTAMP + timedelta(minutes=minutes, microseconds=micros)


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df):
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def assert_rows_equal(result, expected):
    """Assert that rows match in any order, counting duplicates and allowing float tolerance."""
    actual, expected = collect_sorted_rows(result), sorted(
        map(tuple, expected), key=_sort_key
    )
    assert actual == [tuple(map(_approx_if_float, row)) for row in expected]


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(result, job, data_dir):
    connection = connect_duckdb(data_dir)
    expected = connection.sql(plain_sql(job))
    actual_schema = connection.from_arrow(to_arrow_schema(result.schema).empty_table())
    assert actual_schema.columns == expected.columns
    assert list(map(str, actual_schema.types)) == list(map(str, expected.types))
    assert_rows_equal(
        result, [tuple(map(_structs_to_rows, row)) for row in expected.fetchall()]
    )


def get_executed_plan(df):
    """Execute `df` and return its physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopping_at_publish(number, after=False):
    """Inject a failure just before or after the enclosed job publishes its `number`th write."""
    original_publish, calls = Folder.publish_text, []

    def publish_or_fail(folder, name, text):
        calls.append(name)
        if len(calls) != number or after:
            original_publish(folder, name, text)
        if len(calls) == number:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _structs_to_rows(value):
    """Recursively convert DuckDB structs (dicts) to Spark Rows."""
    if isinstance(value, dict):
        return Row(**{name: _structs_to_rows(field) for name, field in value.items()})
    return list(map(_structs_to_rows, value)) if isinstance(value, list) else value


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=0, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    floats = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    return repr(non_floats), floats

"""Lossless export and import in Parquet, ORC, CSV and JSON Lines."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_TEXT_OPTIONS = {
    # The default patterns truncate timestamps to milliseconds.
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "mode": "FAILFAST",
}
_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {
        **_TEXT_OPTIONS,
        "header": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": _TEXT_OPTIONS,
}
FORMATS = tuple(_OPTIONS)
TEXT_FORMATS = ("csv", "json")

# Characters to percent-encode in CSV strings. Encoding line breaks keeps each record on one line,
# so large files are splittable; encoding backslashes prevents collisions with the null marker.
_CSV_ESCAPES = [
    ("%", "%25"),
    ("\0", "%00"),
    ("\n", "%0A"),
    ("\r", "%0D"),
    ("\\", "%5C"),
]


def write_table(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write `df` to `path`, failing if the path already exists."""
    options = _get_format_options(file_format)
    if file_format == "csv":
        df = _replace_in_string_columns(df, _CSV_ESCAPES)
    writer = df.write.mode("errorifexists").partitionBy(*partition_by)
    writer.format(file_format).options(**options).save(path)


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read `write_table` output. Text formats require a schema because inference changes types."""
    reader = spark.read.format(file_format).options(**_get_format_options(file_format))
    if schema is not None:
        reader = reader.schema(schema)
    elif file_format in TEXT_FORMATS:
        raise ValueError(f"reading {file_format} needs a declared schema")
    df = reader.load(path)
    if file_format == "csv":
        df = _replace_in_string_columns(
            df, [(encoded, raw) for raw, encoded in reversed(_CSV_ESCAPES)]
        )
    return df


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in _OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; use one of {', '.join(FORMATS)}"
        )
    return _OPTIONS[file_format]


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_columns = {
        name: F.col(name) for name, dtype in df.dtypes if dtype == "string"
    }
    for old, new in replacements:
        string_columns = {
            name: F.replace(column, F.lit(old), F.lit(new))
            for name, column in string_columns.items()
        }
    return df.withColumns(string_columns)

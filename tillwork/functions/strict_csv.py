"""Strict CSV record parsing. Unlike `from_csv`, this rejects stray and unclosed quotes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted with inner quotes doubled, or has no commas or quotes. Possessive
# quantifiers keep matching time linear and stack usage constant, regardless of field length.
_FIELD_PATTERN = r'(?:"[^"]*+")++|[^,"]*+'


def split_record(line: Column, num_fields: int) -> Column:
    """Split `line` into unquoted fields; return null unless it is exactly `num_fields` valid fields."""
    is_well_formed = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{num_fields - 1}}}\z"
    )
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(is_well_formed, F.transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)

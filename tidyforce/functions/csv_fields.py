"""Strict parsing of a single CSV line.

``from_csv`` silently repairs stray quotes, so it cannot be used to detect malformed lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching in linear time and constant stack space, regardless of line length.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the line is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"{_FIELD_PATTERN},"), 1
    )
    is_well_formed = line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(is_well_formed, fields)


def parse_field(field: Column, null_token: str) -> Column:
    """Unquote a field. The null token and unquoted empty fields become null; ``""`` is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_null = field.isin("", null_token, f'"{null_token}"')
    return F.when(is_null, None).when(field.startswith('"'), unquoted).otherwise(field)

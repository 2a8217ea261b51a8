"""Strict parsing of a single CSV line.

Spark's CSV reader tolerates malformed quoting, which validation needs to detect.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from cashweir.functions.text import full_match

# Matches a fully quoted field with inner quotes doubled, or a field with no quotes. Possessive
# quantifiers keep matching linear and avoid a stack overflow on long lines.
FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated_line = concat(line, lit(","))
    fields = regexp_extract_all(terminated_line, lit(f"({FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        full_match(terminated_line, f"(?:(?:{FIELD_PATTERN}),)++"), fields
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_fields`, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )

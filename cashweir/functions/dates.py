"""Column expressions for dates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    dayofmonth,
    last_day,
    make_date,
    month,
    substring,
    trunc,
    when,
    year,
)

from cashweir.functions.columns import ColumnOrName, as_column
from cashweir.functions.text import full_match

ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is malformed or invalid.

    A plain cast would also accept ``2026``, ``2026-1-5`` or ``2026-01-05 junk``.
    """
    return when(full_match(text, ISO_DATE), as_column(text).try_cast("date"))


def month_of(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month, a cheaper grouping key than the ``yyyy-MM`` string."""
    return trunc(date_col, "month")


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(as_column(date_col).cast("string"), 1, 7)


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to its date dimension key, the integer ``yyyyMMdd``."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a :func:`date_key` back to a date."""
    key = as_column(key)
    return make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def months_before(date_col: ColumnOrName, months: int) -> Column:
    """Subtract ``months`` from a date. A month end maps to a month end, so windows cover whole months."""
    shifted_date = add_months(date_col, -months)
    return when(
        as_column(date_col) == last_day(date_col), last_day(shifted_date)
    ).otherwise(shifted_date)

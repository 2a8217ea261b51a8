"""Helpers for building and aliasing column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping to its key."""
    return [column.alias(name) for name, column in columns.items()]


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()]
    )


def pass_or_fail(condition: Column) -> Column:
    """Return ``PASS`` if the condition is true, otherwise ``FAIL``. Null is inconclusive, so it fails."""
    return when(condition, "PASS").otherwise("FAIL")


def sum_counts_where(count: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the counts over rows matching ``where``, returning 0 if there are none."""
    return coalesce(
        F.sum(count if where is None else when(where, as_column(count))), lit(0)
    )

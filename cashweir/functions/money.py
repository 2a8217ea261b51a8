"""Monetary sums and ratios. Amounts stay decimal; only unrounded ratios become doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide, when

from cashweir.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY_TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null amounts over rows matching ``where``, returning 0 if there are none."""
    return amount_or_zero(
        F.sum(amount if where is None else when(where, as_column(amount)))
    )


def inflows(where: Column | bool = True) -> Column:
    """Sum the positive posting amounts."""
    return total("amount", (col("amount") > 0) & where)


def outflows(where: Column | bool = True) -> Column:
    """Sum the negative posting amounts and return the absolute value."""
    return -total("amount", (col("amount") < 0) & where)


def is_effective_posting() -> Column:
    """Return whether a posting took effect: ``is_reversed`` must be exactly 0, so null gives false."""
    return col("is_reversed").eqNullSafe(0)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the exact quotient rounded half up to four decimal places. The denominator must not be 0.

    Decimal division rounds at its own scale, which can turn 0.12344999... into 0.12345. Subtracting the
    remainder first makes the division exact and avoids double rounding.
    """
    dividend = as_column(numerator).cast(MONEY_TOTAL_TYPE)
    divisor = as_column(denominator).cast(MONEY_TOTAL_TYPE)
    return F.round((dividend - dividend % (divisor * Decimal("0.00001"))) / divisor, 4)


def affordability_denominator(total_inflows: ColumnOrName) -> Column:
    """Return inflows floored at 1, so the affordability ratio avoids division by zero when there is no income."""
    return greatest(total_inflows, lit(1))

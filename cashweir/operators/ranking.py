"""Exact ranks and running totals, without sorting a whole table or a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    dense_rank,
    greatest,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from cashweir.functions.columns import ColumnOrName, as_column, alias_columns
from cashweir.functions.money import amount_or_zero
from cashweir.operators.skew import with_ordered_slices


def descending_sort_keys(column: str) -> list[Column]:
    """Return ascending sort keys that put a numeric column in descending order, nulls last."""
    return [isnull(column), -coalesce(column, lit(0))]


def rank_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    *,
    score: str | None = None,
    within: Sequence[str] = (),
    amount: str | None = None,
) -> DataFrame:
    """Rank the rows of each ``within`` group by ``score`` descending, then by ``order``, which must break all ties.

    Adds ``position`` (1 to n) and ``population`` (n). Passing ``score`` also adds ``dense_rank``, and passing
    ``amount`` also adds ``running_total`` and ``grand_total``.

    Rows are sorted only within slices that share a group and score; one summary row per slice provides the
    count and sum offsets. The score must be non-null and have a finite set of values, such as 0 to 100 in steps
    of 0.1, so a group has at most one summary per score value and slice boundary, regardless of its row count.
    ``df`` is scanned three times, so pass a materialized table.
    """
    if not (score or within):
        raise ValueError("rank by a score, within groups, or both")
    group_cols = [*within, score] if score else list(within)
    sliced_df = with_ordered_slices(
        df, group_cols, struct(*order), spread_by=struct(*within, *order)
    )
    # Nulls compare equal inside a struct, so a plain equi-join works and shares the window's shuffle.
    sliced_df = sliced_df.withColumn("_cell", struct(*group_cols, "slice")).drop(
        "slice"
    )
    offsets_df = _compute_slice_offsets(sliced_df, score, within, amount)
    if not within:
        # Size is bounded by the score values and slice boundaries. With groups it would be unbounded.
        offsets_df = broadcast(offsets_df)
    running_window = (
        Window.partitionBy("_cell")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    output_cols = {"position": col("_rows_before") + row_number().over(running_window)}
    if amount:
        output_cols["running_total"] = amount_or_zero(
            col("_amount_before") + amount_or_zero(F.sum(amount).over(running_window))
        )
    return (
        sliced_df.join(offsets_df, "_cell")
        .withColumns(output_cols)
        .drop("_cell", "_rows_before", "_amount_before")
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, score: str | None, within: Sequence[str], amount: str | None
) -> DataFrame:
    """Return one row per slice with the totals of the preceding slices in its group and of the whole group."""
    slice_key = col("_cell")
    row_count = count("*")
    group_window = Window.partitionBy(*[slice_key[name] for name in within])
    score_order = [slice_key[score].desc()] if score else []
    ordered_window = group_window.orderBy(*score_order, slice_key["slice"])
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = {
        "_rows_before": coalesce(F.sum(row_count).over(preceding_window), lit(0)),
        "population": F.sum(row_count).over(full_window),
    }
    if score:
        aggregates["dense_rank"] = (
            dense_rank().over(group_window.orderBy(*score_order)).cast("long")
        )
    if amount:
        aggregates["_amount_before"] = amount_or_zero(
            F.sum(F.sum(amount)).over(preceding_window)
        )
        aggregates["grand_total"] = amount_or_zero(
            F.sum(F.sum(amount)).over(full_window)
        )
    return sliced_df.groupBy("_cell").agg(*alias_columns(aggregates))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide with integer arithmetic, which stays exact where a double would lose precision."""
    return call_function("div", as_column(dividend), lit(divisor))


def ntile_bucket(num_buckets: int) -> Column:
    """Compute SQL's ``NTILE`` on :func:`rank_rows` output. Any remainder adds one row to each of the first buckets."""
    index = col("position") - 1
    bucket_size = integer_divide("population", num_buckets)
    remainder = col("population") % num_buckets
    is_in_larger_bucket = index < remainder * (bucket_size + 1)
    smaller_bucket_index = integer_divide(
        index - remainder, greatest(bucket_size, lit(1))
    )
    return (
        when(is_in_larger_bucket, integer_divide(index, bucket_size + 1)).otherwise(
            smaller_bucket_index
        )
        + 1
    )


def is_in_first_ntile(num_buckets: int) -> Column:
    """Return whether a row from :func:`rank_rows` is among the first ``ceil(n / num_buckets)``."""
    return (col("position") - 1) * num_buckets < col("population")

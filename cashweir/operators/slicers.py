"""Grouping sets for every combination of a report's slicers."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from cashweir.functions.columns import alias_columns


def aggregate_grouping_sets(
    df: DataFrame, slicers: Mapping[str, str], measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate ``df`` by every subset of the slicers, given as ``{flag name: column}``.

    The flags distinguish a rolled-up column from a null value. A cube replicates each input row per grouping
    set, so pre-aggregate ``df`` to the slicers' grain. A placeholder row of nulls guarantees a grand total
    row even for empty input, so the measures must ignore nulls, as ``sum`` does.
    """
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_occurs")
    )
    padded_df = df.withColumn("_occurs", lit(True)).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    flags = {flag: grouping(column) == 0 for flag, column in slicers.items()}
    cube_df = padded_df.cube(*slicers.values()).agg(
        *alias_columns({**flags, **measures, "_occurs": bool_or("_occurs")})
    )
    is_grand_total = ~array_contains(array(*flags), True)
    return cube_df.where(col("_occurs") | is_grand_total).select(
        *flags, *slicers.values(), *measures
    )


def expand_grouping_sets(df: DataFrame, slicers: Mapping[str, str]) -> DataFrame:
    """Replicate each row once per subset of the slicers, adding the flags and nulling the rolled-up columns.

    Use this for measures that cannot be rolled up from a finer grain, such as a count of customers above a threshold.
    """
    subsets = product([False, True], repeat=len(slicers))
    flags = [
        struct(*alias_columns(dict(zip(slicers, map(lit, subset), strict=True))))
        for subset in subsets
    ]
    masked_cols = {
        column: when(col(flag), col(column)) for flag, column in slicers.items()
    }
    return df.select("*", inline(array(*flags))).withColumns(masked_cols)


def with_grand_total_placeholder(
    df: DataFrame, slicers: Mapping[str, str]
) -> DataFrame:
    """Add a placeholder row of nulls so that the grand total group exists even for empty input."""
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        *alias_columns(dict.fromkeys(slicers, lit(False)))
    )
    return df.unionByName(placeholder_df, allowMissingColumns=True)

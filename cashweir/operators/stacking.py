"""Helpers to union per-table results into one report."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from cashweir.functions.columns import ColumnOrName
from cashweir.functions.money import total


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(label_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def compute_control_totals(df: DataFrame, amount: ColumnOrName) -> DataFrame:
    """Compute a table's ``row_count`` and ``control_total``, which consumers can use to reconcile a delivery."""
    return df.agg(count("*").alias("row_count"), total(amount).alias("control_total"))

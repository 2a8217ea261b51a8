"""Null-safe joins and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col

# On the order of 100 MB as a hash table, for rows with a few key columns.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Count a narrow DataFrame and broadcast it if it has at most ``max_rows`` rows. Larger ones use a shuffle join.

    Spark's own size check may come too late, after the large side of the join has already been shuffled.
    """
    return broadcast(df) if df.count() <= max_rows else df


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, but treat null keys as equal. The join remains an equi-join."""
    right_aliases = {name: f"_right_{name}" for name in on}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), join_conditions, how)
    if how in ("full", "right"):
        joined_df = joined_df.withColumns(
            {name: coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())

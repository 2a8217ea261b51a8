"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cashweir.functions.columns import ColumnOrName


def first_per_key(
    rows: DataFrame, key: Sequence[ColumnOrName], *order: ColumnOrName
) -> DataFrame:
    """Return the first row per key by ``order``, which must have no ties within a key. Null is a regular key value.

    Spark also applies a top-1 window on the map side (a partial ``WindowGroupLimit``), so at most one row
    per key and input partition is shuffled, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")
    )

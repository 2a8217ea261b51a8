"""Skew-resistant joins, duplicate detection and ordered windows.

The operators sample the input by hash to detect hot keys, and split those keys into slices of about
``spark.cashweir.rowsPerSlice`` rows. The sample only affects partitioning; every row is processed,
and the result is the same for any slice size. Sampling is deterministic, so a retried task sends
its rows to the same partitions.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from cashweir.functions.columns import ColumnOrName
from cashweir.operators.bloom import with_bloom_match_flag
from cashweir.operators.joins import BROADCAST_ROWS, null_safe_join
from cashweir.operators.survivors import first_per_key

ROWS_PER_SLICE_SETTING = "spark.cashweir.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 25_000
SAMPLES_PER_SLICE = 25

# Enough slices per shuffle partition to balance the tasks; more would not help.
SLICES_PER_PARTITION = 16
PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

# Row limits for the hot key and slice boundary broadcasts. A key outside the hottest 10,000 holds
# less than 0.01% of the rows. Once the slice limit is reached, slices get larger instead.
MAX_HOT_KEYS = 10_000
MAX_SLICES = 2**16

# About 100 MB of hash tables, for rows with a few key columns.
KEYS_PER_TASK = 500_000


def salted_lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str,
    *,
    spread_by: str,
    how: str = "inner",
    large: bool = False,
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one row per key, salting hot keys to spread them across tasks.

    Only the lookup rows of hot keys are replicated, once per slice. ``spread_by`` names a high-cardinality
    column of ``df``; if ``df`` was deduplicated by it, the sampling filter is pushed below that shuffle.
    ``how`` is ``inner`` or ``left``. Spark still broadcasts a table it estimates to be small, unless ``large`` is set.
    Passing ``table_rows`` for a narrow table avoids sorting and bounds how much of the table each task holds.

    Adaptive query execution cannot handle this case: it splits a skewed join only if both sides come directly
    from a shuffle, which is not true of a table that was just reduced to one row per key.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    hot_keys_df = broadcast(_find_hot_keys(df, on, spread_by))
    num_slices = coalesce("_slices", lit(1))
    # Null keys never match, so their rows can go to any partition.
    salt = when(isnull(on), F.hash(spread_by)).otherwise(
        pmod(F.hash(spread_by), num_slices)
    )
    salted_df = df.join(hot_keys_df, on, "left").withColumn(
        "_salt", coalesce(salt, lit(0))
    )
    lookup_df = table.join(hot_keys_df, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_slices - 1))
    )
    if table_rows is None:
        lookup_df = lookup_df.hint("shuffle_hash") if large else lookup_df
    elif large or table_rows > KEYS_PER_TASK:
        salted_df = repartition_by_key(salted_df, on, "_salt", count=table_rows)
        lookup_df = repartition_by_key(lookup_df, on, "_salt", count=table_rows).hint(
            "shuffle_hash"
        )
    else:
        lookup_df = broadcast(lookup_df)
    # Always use a left join: an inner join would let Spark broadcast ``df`` whenever it underestimates its size.
    joined_df = salted_df.join(
        lookup_df.withColumn("_found", col("_salt")), [on, "_salt"], "left"
    )
    if how == "inner":
        # With a plain null check on ``_found``, the optimizer would rewrite this as an inner join.
        joined_df = joined_df.where(
            isnotnull(on) & col("_found").eqNullSafe(col("_salt"))
        )
    return joined_df.drop("_slices", "_salt", "_found")


def adaptive_lookup_join(
    df: DataFrame, table: DataFrame, on: str, *, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a narrow, materialized lookup ``table`` that few of its rows match.

    Broadcasts the table if its count is small. Otherwise only rows that pass a Bloom filter are shuffled,
    using :func:`salted_lookup_join`.
    """
    if (count := table.count()) <= BROADCAST_ROWS:
        return df.join(broadcast(table), on, how)
    flagged_df = with_bloom_match_flag(df, table.select(on), "_possible", count)
    joined_df = salted_lookup_join(
        flagged_df.where("_possible"), table, on, spread_by=spread_by, how=how
    )
    if how == "left":
        joined_df = joined_df.unionByName(
            flagged_df.where("NOT _possible"), allowMissingColumns=True
        )
    return joined_df.drop("_possible")


def repartition_by_key(df: DataFrame, *key: str, count: int | None = None) -> DataFrame:
    """Repartition a materialized DataFrame to group by a nearly unique key, scaling the partitions with ``count``.

    Otherwise, map-side aggregation would fill a hash table with every key of an input split and not reduce the shuffle.
    """
    count = df.count() if count is None else count
    min_partitions = min(
        count // DEFAULT_ROWS_PER_SLICE + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(
        max(min(ceil(count / KEYS_PER_TASK), MAX_SLICES), min_partitions), *key
    )


def repartition_with_salt(df: DataFrame, key: str, *, spread_by: str) -> DataFrame:
    """Apply :func:`repartition_by_key` to a materialized DataFrame, adding ``_salt`` to split hot keys across tasks."""
    hot_keys_df = broadcast(_find_hot_keys(df, key, spread_by))
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        "_salt", pmod(F.hash(spread_by), "_slices")
    )
    return repartition_by_key(salted_df, key, "_salt", count=df.count())


def find_duplicate_keys(
    df: DataFrame, key: str, position: str, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Return each duplicate key of a materialized DataFrame with the ``agg_func`` (``min`` or ``max``) of ``position``.

    Hot keys are salted by position and pre-aggregated to one row per slice before the final aggregation.
    """
    return (
        repartition_with_salt(df, key, spread_by=position)
        .groupBy(key, "_salt")
        .agg(agg_func(position).alias(position), F.count("*").alias("_rows"))
        .where((col("_rows") > 1) | isnotnull("_salt"))
        .groupBy(key)
        .agg(agg_func(position).alias(position), F.sum("_rows").alias("_rows"))
        .where(col("_rows") > 1)
        .drop("_rows")
    )


def with_ordered_slices(
    df: DataFrame, group_cols: Sequence[str], order: Column, *, spread_by: ColumnOrName
) -> DataFrame:
    """Add a ``slice`` column that range-partitions each large group by the ascending, non-null ``order``.

    This keeps windows partitioned by group and slice small; values they need from earlier rows can come
    from a per-slice summary. Small groups usually stay entirely in slice 0.
    """
    max_boundaries = _get_max_slices(df.sparkSession) - 1
    sample_df = _sample_by_hash(df, spread_by, _get_rows_per_slice(df.sparkSession))
    # Use one sampled row per hash bucket as a slice boundary, which caps their number without a global sort.
    hashed_df = sample_df.select(
        *group_cols, order.alias("_cut"), F.hash(spread_by).alias("_hash")
    )
    boundary_rows_df = first_per_key(
        hashed_df, [pmod("_hash", lit(max_boundaries))], "_hash", *group_cols, "_cut"
    )
    boundaries_df = boundary_rows_df.groupBy(*group_cols).agg(
        sort_array(collect_list("_cut")).alias("_cuts")
    )
    sliced_df = null_safe_join(
        df, broadcast(boundaries_df), group_cols, "left"
    ).withColumns({"_order": order, "slice": lit(0)})
    # Binary search for the number of boundaries at or before the row, one bit per step.
    for bit in reversed(range(max_boundaries.bit_length())):
        search_step = expr(
            f"slice + IF(get(_cuts, slice + {2**bit - 1}) <= _order, {2**bit}, 0)"
        )
        sliced_df = sliced_df.withColumn("slice", search_step)
    # The explode is an optimizer barrier: inlining the steps would double the expression size with each one.
    return sliced_df.drop("_cuts", "_order").withColumn(
        "slice", explode(array("slice"))
    )


def _get_rows_per_slice(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def _get_max_slices(spark: SparkSession) -> int:
    settings = [spark.conf.get(name) or "" for name in PARTITION_SETTINGS]
    num_partitions = max(
        (int(value) for value in settings if value.isdecimal()), default=MAX_SLICES
    )
    return min(num_partitions * SLICES_PER_PARTITION, MAX_SLICES)


def _sample_by_hash(df: DataFrame, spread_by: ColumnOrName, modulus: int) -> DataFrame:
    return df.where(pmod(xxhash64(spread_by), lit(modulus)) == 0)


def _find_hot_keys(df: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Return the keys estimated to exceed one slice, with the number of slices each needs."""
    rows_per_slice = _get_rows_per_slice(df.sparkSession)
    sample_modulus = max(rows_per_slice // SAMPLES_PER_SLICE, 1)
    num_slices = least(
        F.ceil(F.count("*") * (sample_modulus / rows_per_slice)),
        lit(_get_max_slices(df.sparkSession)),
    )
    return (
        _sample_by_hash(df, spread_by, sample_modulus)
        .groupBy(key)
        .agg(num_slices.cast("int").alias("_slices"))
        .where(col("_slices") > 1)
        .orderBy(desc("_slices"), key)
        .limit(MAX_HOT_KEYS)
    )

"""A Bloom filter built from Spark expressions, for key sets that are too large to broadcast.

It uses four bytes per key and at most 32 MB, so it can always be broadcast. Applied before a join, it keeps most
non-matching rows out of the shuffle. The false positive rate is 1 in 300 for 10 million keys, 1 in 3 for 100 million.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

WORDS = 1 << 22
KEYS_PER_WORD = 2
BITS_PER_KEY = 3

# Each broadcast row has several words of overhead, so pack multiple words into one row.
WORDS_PER_ROW = 16


def with_bloom_match_flag(
    df: DataFrame, keys_df: DataFrame, flag_col: str, count: int | None = None
) -> DataFrame:
    """Add a flag that is true for every row matching ``keys_df`` on its columns, and for a few false positives.

    The filter is sized from ``count``, which defaults to the row count of ``keys_df``.
    """
    size = min(
        (keys_df.count() if count is None else count) // KEYS_PER_WORD + 1, WORDS
    )
    location_cols = _place(keys_df.columns, size)
    bitmask = col("_bits")
    words_sql = ", ".join(
        f"bit_or(IF(_slot = {slot}, _bits, 0))" for slot in range(WORDS_PER_ROW)
    )
    bloom_df = (
        keys_df.withColumns(location_cols)
        .groupBy("_filter_row")
        .agg(expr(f"array({words_sql})").alias("_words"))
    )
    joined_df = df.withColumns(location_cols).join(
        broadcast(bloom_df), "_filter_row", "left"
    )
    return joined_df.select(
        *df.columns,
        get("_words", "_slot").bitwiseAND(bitmask).eqNullSafe(bitmask).alias(flag_col),
    )


def filter_by_bloom(
    df: DataFrame, keys_df: DataFrame, count: int | None = None
) -> DataFrame:
    """Return the rows that :func:`with_bloom_match_flag` flags as possible matches."""
    return (
        with_bloom_match_flag(df, keys_df, "_possible", count)
        .where("_possible")
        .drop("_possible")
    )


def _place(columns: list[str], size: int) -> dict[str, Column]:
    """Return columns for the location of a key's 64-bit word in a filter of ``size`` words, and for its bitmask."""
    key_hash = xxhash64(*columns)
    bitmask = lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit_position = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_position)
        )
    word_index = pmod(shiftright(key_hash, 6 * BITS_PER_KEY), lit(size)).cast("int")
    return {
        "_filter_row": (word_index / WORDS_PER_ROW).cast("int"),
        "_slot": word_index % WORDS_PER_ROW,
        "_bits": bitmask,
    }

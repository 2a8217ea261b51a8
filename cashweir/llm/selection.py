"""Row selection helpers: held-out folds and subsets with a guaranteed maximum size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, floor, lit, log2, pmod, xxhash64


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold of ``n_folds`` held out from training. Null ids are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def hash_sample(df: DataFrame, key: Column, sample_size: int, n_rows: int) -> DataFrame:
    """Sample at most ``sample_size`` distinct rows out of ``n_rows`` by hashing ``key``, regardless of partitioning."""
    key_hash = xxhash64(key, lit("sample"))
    return (
        df.where(pmod(key_hash, lit(max(n_rows, 1))) < 2 * sample_size)
        .distinct()
        .orderBy(key_hash)
        .limit(sample_size)
    )


def approx_most_frequent(df: DataFrame, count_column: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest positive ``count_column`` values, without sorting the data.

    The cutoff comes from a log-scale histogram with four bins per doubling, so tied rows are kept or dropped together.
    """
    count_bin = floor(4 * log2(count_column))
    histogram = df.groupBy(count_bin).count().collect()
    cumulative_rows = 0
    for bin_id, bin_size in sorted(histogram, reverse=True):
        cumulative_rows += bin_size
        if cumulative_rows > limit:
            return df.where(count_bin > bin_id)
    return df

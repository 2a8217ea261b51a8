"""Number rows in file order while still reading large files in parallel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from cashweir.operators.joins import broadcast_if_small
from cashweir.sources.scratch import materialize


def decode_uri_path(path: Column) -> Column:
    """Decode a URI-encoded path reported by Spark, treating plus signs as literals rather than spaces."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add each row's ``file_name``, file path and block offset. Must be applied directly to a file scan or stream."""
    return df.select(
        "*",
        decode_uri_path(col("_metadata.file_name")).alias("file_name"),
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_block"),
    )


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Add a per-file ``line_number`` and a global ``row_id`` to the output of :func:`with_file_metadata`.

    Both start at 1, and files are ordered by path. A single task reads each block sequentially, so the rows
    need no sorting; only a cumulative sum of the per-block row counts is required.
    """
    indexed_df = materialize(df.withColumn("_counter", monotonically_increasing_id()))
    blocks_df = indexed_df.groupBy("_file", "_block").agg(
        count("*").alias("_rows"), F.max("_counter").alias("_last")
    )
    offsets_df = blocks_df.select(
        "_file",
        "_block",
        (
            F.sum("_rows").over(Window.partitionBy("_file").orderBy("_block"))
            - col("_last")
        ).alias("line_number"),
        (F.sum("_rows").over(Window.orderBy("_file", "_block")) - col("_last")).alias(
            "row_id"
        ),
    )
    row_number_cols = {
        name: col(name) + col("_counter") for name in ("line_number", "row_id")
    }
    joined_df = indexed_df.join(
        broadcast_if_small(materialize(offsets_df)), ["_file", "_block"]
    )
    return joined_df.withColumns(row_number_cols).drop("_file", "_block", "_counter")

"""Approximate maximum inner product search using shifted Hilbert curves.

Nearby vectors tend to be close on a Hilbert curve, and a pair that is far apart on one curve is likely to be close on
another. The keys of all curves are range-partitioned and sorted to give every vector a position on each curve. A query
is scored against a window around its position, and the top candidates from each window are merged and reranked.

The required window size depends on the data, so it is calibrated against brute-force results for a sample of queries.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    percentile,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cashweir.llm.arrays import concat_ranges, runs
from cashweir.llm.hilbert import ShiftedCurves
from cashweir.llm.selection import hash_sample
from cashweir.llm.workers import map_batches
from cashweir.sources.scratch import materialize

log = logging.getLogger(__name__)

# Size limits for a tile: the block of items and the slice of queries that a task scores at a time.
MIN_BLOCK, MAX_BLOCK_VALUES = 256, 1 << 21
QUERIES_PER_TILE = 2_048
SCORES_PER_BATCH = 1 << 20

KEYS_SCHEMA = pa.schema(
    {"curve": pa.int64(), "key": pa.int64(), "vec_id": pa.int64(), "row": pa.int64()}
)
SCORES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
TILE_KEYS = ("curve", "block", "slice")


def nearest_neighbours(
    items: DataFrame,
    queries: DataFrame,
    k: int = 20,
    n_curves: int = 8,
    recall: float = 0.95,
    window: int | None = None,
    item_sample_size: int = 4_096,
    query_sample_size: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` items by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``. Every item is indexed; only the scale of the curves is fitted, on at
    most ``item_sample_size`` items. ``window`` is the number of positions searched on either side of a query. It
    defaults to the smallest window that reaches the target ``recall`` on at most ``query_sample_size`` queries.
    Unstructured vectors need windows so wide that the search costs more than brute force; the window size is logged.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact inner product in double precision.
    Ties go to the smaller id, and items with the query's own id are excluded. Rows with a null id are dropped, as are
    vectors that are null, all zero or contain a null or non-finite value. Shorter vectors are zero-padded. Rows with
    the same id are deduplicated, keeping the highest score. Other columns are ignored.
    """
    items, queries = (
        _with_row_ids(filter_valid_vectors(df)) for df in (items, queries)
    )
    norm = sqrt(
        aggregate("embedding", lit(0.0), lambda total, value: total + F.pow(value, 2))
    )
    n_items, item_dim, max_norm = items.agg(
        count("*"), F.max(F.size("embedding")), F.max(norm)
    ).first()
    n_queries, query_dim = queries.agg(count("*"), F.max(F.size("embedding"))).first()
    if not n_items or not n_queries:
        return _rank_top_k(
            items.sparkSession.createDataFrame(SCORES_SCHEMA.empty_table()), k
        )

    size = max(item_dim, query_dim)
    item_sample = hash_sample(items, col("vec_id"), item_sample_size, n_items).toArrow()
    curves = ShiftedCurves(_to_matrix(item_sample, size), max_norm, n_curves, seed)
    positions = _compute_curve_positions(
        _compute_curve_keys(items, curves, False),
        _compute_curve_keys(queries, curves, True),
        n_items,
    )
    item_positions = positions.where("is_item")
    query_positions = positions.where(~col("is_item"))

    if window is None:
        query_sample = hash_sample(
            queries, col("vec_id"), query_sample_size, n_queries
        ).toArrow()
        window = max(
            k + 1,
            _window_for_recall(
                recall,
                _brute_force(items, query_sample, k, size),
                item_positions,
                query_positions,
            ),
        )
        log.info(
            "recall %.2f takes %d of %d positions on either side, on %d curves",
            recall,
            window,
            n_items,
            n_curves,
        )
    block_size = max(MIN_BLOCK, min(window // 2, MAX_BLOCK_VALUES // size))
    item_tiles, query_tiles = _assign_tiles(
        item_positions, query_positions, window, block_size, n_items
    )

    def score_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        results = _search_top_k(tile_queries, tile_items, k, size)
        return pa.Table.from_batches(
            [
                pa.record_batch(list(columns), schema=SCORES_SCHEMA)
                for columns in results
            ],
            SCORES_SCHEMA,
        )

    tiles = (
        query_tiles.join(queries, "row")
        .groupBy(*TILE_KEYS)
        .cogroup(item_tiles.join(items, "row").groupBy(*TILE_KEYS))
    )
    return _rank_top_k(
        tiles.applyInArrow(score_tile, from_arrow_schema(SCORES_SCHEMA)), k
    )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return df.select(col("vec_id").cast("long"), "embedding").where(is_valid)


def _with_row_ids(vectors: DataFrame) -> DataFrame:
    """Add a unique ``row`` id and materialize, so only keys need sorting and the vectors can be joined back."""
    return materialize(vectors.withColumn("row", monotonically_increasing_id()))


def _compute_curve_keys(
    vectors: DataFrame, curves: ShiftedCurves, as_queries: bool
) -> DataFrame:
    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for curve, curve_keys in enumerate(
                curves.keys(_to_matrix(batch, curves.size), as_queries)
            ):
                yield np.full(len(batch), curve), curve_keys, batch["vec_id"], batch[
                    "row"
                ]

    return map_batches(vectors, compute_keys, KEYS_SCHEMA).withColumn(
        "is_item", lit(not as_queries)
    )


def _compute_curve_positions(
    item_keys: DataFrame, query_keys: DataFrame, n_items: int
) -> DataFrame:
    """Count the items preceding each item and query on each curve. Ids let equal keys split across partitions."""
    sort_columns = ("curve", "key", "is_item", "vec_id", "row")
    keys = (
        item_keys.union(query_keys)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop("key")
    )
    with_partition_id = keys.withColumn("range", spark_partition_id())
    schema = pa.schema(
        [
            *KEYS_SCHEMA.remove(1),
            ("is_item", pa.bool_()),
            ("range", pa.int32()),
            ("before", pa.int64()),
        ]
    )
    local_positions = materialize(
        map_batches(with_partition_id, _count_items_before, schema)
    )

    item_counts = dict(
        local_positions.groupBy("range").agg(count_if("is_item")).collect()
    )
    offsets = list(
        accumulate(
            (
                item_counts.get(partition_id, 0)
                for partition_id in range(max(item_counts))
            ),
            initial=0,
        )
    )
    partition_offsets = local_positions.sparkSession.createDataFrame(
        pa.table({"range": range(len(offsets)), "start": offsets})
    )
    position = col("start") + col("before") - col("curve") * n_items
    with_offsets = local_positions.join(broadcast(partition_offsets), "range")
    return with_offsets.select(
        "is_item", "curve", "vec_id", "row", position.alias("position")
    )


def _count_items_before(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    running_count = 0
    for batch in batches:
        is_item = batch["is_item"].to_numpy(zero_copy_only=False)
        yield [*batch.columns, running_count + np.cumsum(is_item) - is_item]
        running_count += is_item.sum()


def _brute_force(items: DataFrame, queries: pa.Table, k: int, size: int) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            columns
            for batch in batches
            for columns in _search_top_k(queries, batch, k, size)
        )

    return _rank_top_k(map_batches(items, score_partition, SCORES_SCHEMA), k)


def _window_for_recall(
    recall: float,
    ground_truth: DataFrame,
    item_positions: DataFrame,
    query_positions: DataFrame,
) -> int:
    """Return the ``recall`` quantile of query-to-neighbour distances, using each pair's minimum across curves."""
    query_origins = query_positions.select(
        "curve", col("vec_id").alias("query_id"), col("position").alias("origin")
    )
    pairs = (
        broadcast(ground_truth)
        .join(query_origins, "query_id")
        .join(item_positions, ["curve", "vec_id"])
    )
    gaps = pairs.groupBy("query_id", "vec_id").agg(
        F.min(F.abs(col("position") - col("origin"))).alias("gap")
    )
    return math.ceil(gaps.agg(percentile("gap", recall)).first()[0] or 0)


def _assign_tiles(
    item_positions: DataFrame,
    query_positions: DataFrame,
    window: int,
    block_size: int,
    n_items: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign item and query ``row`` ids to tiles. Blocks with many queries are replicated to limit skew."""

    def get_block_id(position: Column) -> Column:
        return floor(greatest(lit(0), least(position, lit(n_items - 1))) / block_size)

    window_blocks = sequence(
        get_block_id(col("position") - window), get_block_id(col("position") + window)
    )
    query_blocks = query_positions.select(
        "curve", explode(window_blocks).alias("block"), "row"
    )
    slice_counts = materialize(
        query_blocks.groupBy("curve", "block").agg(
            ceil(count("*") / QUERIES_PER_TILE).alias("slices")
        )
    )
    queries = query_blocks.join(slice_counts, ["curve", "block"]).withColumn(
        "slice", pmod(xxhash64("row"), "slices")
    )
    items = item_positions.withColumn("block", get_block_id(col("position"))).join(
        slice_counts, ["curve", "block"]
    )
    items = items.withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
    # Both sides derive from the same DataFrame, so alias the columns to avoid ambiguous references in the cogroup.
    return tuple(
        df.select(*(col(name).alias(name) for name in (*TILE_KEYS, "row")))
        for df in (items, queries)
    )


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    max_scores = (
        scores.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return max_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch, size: int) -> np.ndarray:
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(lengths), size))
    matrix[np.arange(size) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    ).to_numpy()
    return matrix


def _search_top_k(
    queries: pa.Table, items: pa.Table | pa.RecordBatch, k: int, size: int
) -> Iterator[tuple]:
    """Yield :data:`SCORES_SCHEMA` columns for each query's top ``k`` matches in ``items``."""
    if not len(queries) or not len(items):
        return
    item_ids = items["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    # Over-fetch so that duplicate ids cannot push other ids out of the top k.
    n_candidates = min(len(item_ids), k + len(item_ids) - len(np.unique(item_ids)))
    select_top_k = partial(
        _shortlist_and_rescore, item_ids, _to_matrix(items, size), n_candidates
    )
    query_vectors = _to_matrix(queries, size)
    batch_size = max(1, SCORES_PER_BATCH // len(item_ids))
    for start in range(0, len(query_ids), batch_size):
        yield select_top_k(
            query_ids[start : start + batch_size],
            query_vectors[start : start + batch_size],
        )


def _shortlist_and_rescore(
    item_ids: np.ndarray,
    items: np.ndarray,
    k: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
) -> tuple:
    """Select candidates with a matrix product, then rescore them because its rounding error depends on the tile."""
    approx_scores = queries @ items.T
    ids_differ = query_ids[:, None] != item_ids
    approx_scores[~ids_differ] = -np.inf
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(items, axis=1).max()
    )
    query_idx, item_idx = np.nonzero(
        ids_differ
        & (
            approx_scores
            >= (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
        )
    )

    scores = np.zeros(len(query_idx))
    for query_values, item_values in zip(queries.T, items.T):
        scores += query_values[query_idx] * item_values[item_idx]
    starts, lengths = runs(query_idx)
    top_k = np.lexsort((item_ids[item_idx], -scores, query_idx))[
        concat_ranges(starts, np.minimum(lengths, k))
    ]
    return query_ids[query_idx[top_k]], item_ids[item_idx[top_k]], scores[top_k]

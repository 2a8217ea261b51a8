"""Build each document's set of word shingles, sorted in a global order with the rarest first.

This takes two shuffles. The first groups identical shingles to count them and assign integer ids (tokens). The
second regroups the tokens by document. A singleton shingle, which occurs in only one document, can never match,
so only the number of singletons per document goes through the second shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from cashweir.llm.arrays import lengths_to_offsets, concat_ranges, runs
from cashweir.llm.parcels import PACKED_BLOCK_SCHEMA, pack_by_bucket, pack, map_buckets
from cashweir.llm.selection import approx_most_frequent
from cashweir.llm.words import Words, mix, ngram_hashes
from cashweir.llm.workers import map_batches, rebatch_by_text_size, text_column
from cashweir.sources.scratch import materialize

SHINGLES_PER_BUCKET = 750_000

# Sample one in PROBE_RATE documents to detect hot shingles that would skew a bucket. This only affects partitioning.
PROBE_RATE = 128
HOT_SHINGLE_THRESHOLD = 16
MAX_HOT_SHINGLES = 1 << 20

# Token bit layout, from high to low: the shingle's frequency class, its bucket, and its index within the bucket.
CLASS_SHIFT, BUCKET_SHIFT, HOT_CLASS = 57, 30, 63

OCCURRENCES_SCHEMA = pa.schema({"shingle": pa.int64(), "doc_id": pa.int64()})
ORDERED_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "n_shared": pa.int64(),
        "tokens": pa.binary(),
        "homes": pa.list_(pa.int64()),
    }
)


def build_ordered_sets(
    docs: DataFrame, words_per_shingle: int, threshold: Fraction
) -> DataFrame:
    """Return one :data:`ORDERED_SETS_SCHEMA` row for each ``doc_id`` with at least one word.

    ``tokens`` packs the shared shingles in order, each with its home: the id of one document that contains it.
    Two sets that meet the Jaccard ``threshold`` must share a shingle within the first ``1 - threshold`` of each
    (prefix filtering), and ``homes`` lists the distinct homes in that prefix. Both columns are null if the prefix
    contains only singleton shingles.
    """
    texts = docs.select(col("doc_id").cast("long"), text_column().alias("text")).where(
        col("doc_id").isNotNull()
    )
    partitioner = docs.sparkSession.sparkContext.broadcast(
        _build_partitioner(texts, words_per_shingle)
    )
    by_shingle = map_batches(
        texts,
        partial(_partition_shingles, words_per_shingle, partitioner),
        PACKED_BLOCK_SCHEMA,
    )
    by_document = map_buckets(
        by_shingle, 2, partial(_assign_shingle_tokens, partitioner), PACKED_BLOCK_SCHEMA
    )
    return map_buckets(
        by_document, 3, partial(_assemble_sets, threshold), ORDERED_SETS_SCHEMA
    )


@dataclass(frozen=True)
class _ShinglePartitioner:
    """Assigns shingles and documents to buckets.

    ``hot_shingles`` is sorted. Their tokens are preassigned, so their occurrences need not be co-located.
    """

    buckets: int
    hot_shingles: np.ndarray
    hot_tokens: np.ndarray
    hot_homes: np.ndarray

    def of_documents(self, doc_ids: np.ndarray) -> np.ndarray:
        return (mix(doc_ids.view(np.uint64)) % self.buckets).view(np.int64)

    def of_shingles(self, shingles: np.ndarray) -> np.ndarray:
        return (shingles >> 31) * self.buckets >> 32

    def find_hot(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of hot shingles in the sorted input, and their indices in ``hot_shingles``."""
        starts = np.searchsorted(shingles, self.hot_shingles, "left")
        match_counts = np.searchsorted(shingles, self.hot_shingles, "right") - starts
        return concat_ranges(starts, match_counts), np.repeat(
            np.arange(len(match_counts)), match_counts
        )


def _build_partitioner(texts: DataFrame, words_per_shingle: int) -> _ShinglePartitioner:
    sample = texts.where(pmod(xxhash64("doc_id"), lit(PROBE_RATE)) == 0)
    occurrences = map_batches(
        sample, partial(_extract_shingles, words_per_shingle), OCCURRENCES_SCHEMA
    )
    aggregations = count("*").alias("holders"), F.min("doc_id").alias("home")
    counts = materialize(occurrences.groupBy("shingle").agg(*aggregations))
    estimated_total = PROBE_RATE * (counts.agg(F.sum("holders")).first()[0] or 0)
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(
        max(n_partitions, estimated_total // SHINGLES_PER_BUCKET),
        1 << (CLASS_SHIFT - BUCKET_SHIFT),
    )

    hot_df = approx_most_frequent(
        counts.where(col("holders") >= HOT_SHINGLE_THRESHOLD),
        "holders",
        MAX_HOT_SHINGLES,
    )
    shingles, doc_freqs, homes = (
        column.to_numpy() for column in hot_df.toArrow().sort_by("shingle").columns
    )
    frequency_ranks = np.argsort(np.argsort(doc_freqs, kind="stable"))
    return _ShinglePartitioner(
        n_buckets, shingles, HOT_CLASS << CLASS_SHIFT | frequency_ranks, homes
    )


def _extract_shingles(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct shingles with its document id. Texts shorter than ``n`` words are zero-padded."""
    for batch in rebatch_by_text_size(batches):
        words = Words(batch["text"])
        offsets = lengths_to_offsets(words.counts + n - 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - n + 1, words.counts > 0)
        shingles = ngram_hashes(padded, n)[concat_ranges(offsets[:-1], counts)]
        yield _sort_and_deduplicate(
            shingles, np.repeat(batch["doc_id"].to_numpy(), counts)
        )


def _sort_and_deduplicate(
    shingles: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (shingle, doc_id) pairs. Only the few repeated shingles need the slower two-key sort."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_ids = doc_ids[order]
    _, lengths = runs(shingles)
    repeated = np.flatnonzero(np.repeat(lengths > 1, lengths))
    doc_ids[repeated] = doc_ids[
        repeated[np.lexsort((doc_ids[repeated], shingles[repeated]))]
    ]
    distinct, _ = runs(shingles, doc_ids)
    return shingles[distinct], doc_ids[distinct]


def _partition_shingles(
    n: int, shared_routes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    partitioner: _ShinglePartitioner = shared_routes.value
    for shingles, doc_ids in _extract_shingles(n, batches):
        buckets = partitioner.of_shingles(shingles)
        hot_rows, _ = partitioner.find_hot(shingles)
        buckets[hot_rows] = partitioner.of_documents(doc_ids[hot_rows])
        yield pack_by_bucket(buckets, shingles, doc_ids)


def _assign_shingle_tokens(
    shared_routes: Broadcast, bucket: int, shingles: np.ndarray, doc_ids: np.ndarray
) -> Iterator[tuple]:
    """Yield packed (doc_id, token, home) records. A negative token encodes a count of singleton shingles."""
    partitioner: _ShinglePartitioner = shared_routes.value
    shingles, doc_ids = _sort_and_deduplicate(shingles, doc_ids)
    starts, doc_freqs = runs(shingles)
    starts = starts[doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    frequency_class = np.minimum(2 * np.log2(doc_freqs), HOT_CLASS - 1).astype(np.int64)
    # Assigning ids in home document order gives each document runs of consecutive tokens, which compress well.
    local_ids = np.argsort(np.argsort(doc_ids[starts], kind="stable"))

    tokens, homes = np.zeros((2, len(shingles)), np.int64)
    repeated = concat_ranges(starts, doc_freqs)
    tokens[repeated] = np.repeat(
        frequency_class << CLASS_SHIFT | bucket << BUCKET_SHIFT | local_ids, doc_freqs
    )
    homes[repeated] = np.repeat(doc_ids[starts], doc_freqs)
    hot_rows, hot_indices = partitioner.find_hot(shingles)
    tokens[hot_rows], homes[hot_rows] = (
        partitioner.hot_tokens[hot_indices],
        partitioner.hot_homes[hot_indices],
    )

    singleton_doc_ids, singleton_counts = np.unique(
        doc_ids[tokens == 0], return_counts=True
    )
    shared = np.flatnonzero(tokens)
    shared = shared[np.argsort(doc_ids[shared], kind="stable")]
    output_doc_ids = np.concatenate((singleton_doc_ids, doc_ids[shared]))
    tokens = np.concatenate((-singleton_counts, tokens[shared]))
    homes = np.concatenate((np.zeros_like(singleton_doc_ids), homes[shared]))
    yield pack_by_bucket(
        partitioner.of_documents(output_doc_ids), output_doc_ids, tokens, homes
    )


def _assemble_sets(
    threshold: Fraction,
    _bucket: int,
    doc_ids: np.ndarray,
    tokens: np.ndarray,
    homes: np.ndarray,
) -> Iterator[tuple]:
    order = np.argsort(doc_ids)
    doc_ids = doc_ids[order]
    tokens = tokens[order]
    homes = homes[order]
    starts, lengths = runs(doc_ids)
    n_singletons = -np.add.reduceat(np.minimum(tokens, 0), starts)
    n_shared = np.add.reduceat(tokens > 0, starts, dtype=np.int64)
    min_overlap = -(
        -(n_singletons + n_shared) * threshold.numerator // threshold.denominator
    )
    n_shared_in_prefix = n_shared - min_overlap + 1

    packed = [None] * len(starts)
    prefix_homes = [None] * len(starts)
    for row in np.flatnonzero(n_shared_in_prefix > 0):
        start = starts[row]
        token_order = (
            start + np.argsort(tokens[start : start + lengths[row]])[-n_shared[row] :]
        )
        packed[row] = pack(tokens[token_order], homes[token_order])
        prefix_homes[row] = sorted(
            set(homes[token_order[: n_shared_in_prefix[row]]].tolist())
        )
    yield doc_ids[starts], n_singletons + n_shared, n_shared, packed, prefix_homes

"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a sliding window of words is its minimum k-gram hash. Identical windows have the same fingerprint,
so there are no false negatives. Adjacent windows usually share a fingerprint, so few need to be stored.
Documents are joined to the benchmark on fingerprint. Each match is then expanded to its source windows, which are
compared word for word, so hash collisions add work but never cause false positives.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from cashweir.llm.arrays import lengths_to_offsets, concat_ranges, runs
from cashweir.llm.words import ASCII_NON_ALPHANUMERIC, Words, ngram_hashes
from cashweir.llm.workers import map_text_column
from cashweir.operators.joins import broadcast_if_small
from cashweir.operators.skew import salted_lookup_join
from cashweir.sources.scratch import materialize

# Bloom filter size in 64-bit words (8 MB). The filter drops most document fingerprints before the shuffle.
FILTER_WORDS = 1 << 20

# A fingerprint hash, with the start position and words of the consecutive ``width``-word windows that share it.
FINGERPRINT_TYPE = pa.struct(
    {
        "hash": pa.int64(),
        "width": pa.int32(),
        "start": pa.int32(),
        "words": pa.list_(pa.string()),
    }
)
FINGERPRINTS_SCHEMA = pa.schema(
    {"n_words": pa.int64(), "fingerprints": pa.list_(FINGERPRINT_TYPE)}
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Flag document words that are part of a ``window``-word sequence also found in a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, and ``benchmark`` has ``item_id`` and ``text``; either can be of any size.
    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. An item shorter than the
    window must match in full. ``gram`` is the k-gram size in words; it affects performance but not the result.

    Returns one row per row of ``docs``, including duplicates and null ids: ``doc_id``, ``text_hash``, ``n_words``,
    ``n_hit``, ``spans`` (matched words, end exclusive), ``item_ids`` (distinct, sorted) and ``contaminated``. Null
    text has zero words. Items with a null id still match but are omitted from ``item_ids``. Other columns are ignored.
    """
    if not 1 <= gram <= window:
        raise ValueError("a k-gram needs at least one word and must fit in the window")
    items = map_text_column(
        benchmark.select("item_id", "text"),
        partial(_winnow_items, window, gram),
        FINGERPRINTS_SCHEMA,
    )
    item_fingerprints = materialize(items.select("item_id", inline("fingerprints")))
    widths = sorted(
        row.width for row in item_fingerprints.select("width").distinct().collect()
    )
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints)
    )

    texts = docs.select("doc_id", _text_hash().alias("text_hash"), "text")
    winnowed_docs = map_text_column(
        texts,
        partial(_winnow_documents, widths, gram, bloom_broadcast),
        FINGERPRINTS_SCHEMA,
    )
    winnowed_docs = materialize(
        winnowed_docs.drop("text").withColumn("row", monotonically_increasing_id())
    )

    # Salt both joins to handle skew: a single passage may appear in a large fraction of the documents.
    doc_fingerprints = winnowed_docs.select("row", inline("fingerprints"))
    candidates = salted_lookup_join(
        doc_fingerprints,
        item_fingerprints.select("hash").distinct(),
        "hash",
        spread_by="row",
    )
    item_windows = (
        _expand_to_windows(item_fingerprints).select("window", "item_id").distinct()
    )
    matches = (
        salted_lookup_join(
            _expand_to_windows(candidates), item_windows, "window", spread_by="row"
        )
        .groupBy("row")
        .agg(
            collect_set(struct("start", "width")).alias("windows"),
            collect_set("item_id").alias("items"),
        )
    )
    window_positions = transform(
        "windows", lambda w: sequence(w.start, w.start + w.width - 1)
    )
    matches = matches.select(
        "row",
        "items",
        sort_array(array_distinct(flatten(window_positions))).alias("hit"),
    )

    hit_positions = coalesce("hit", array())
    return winnowed_docs.join(matches, "row", "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        size(hit_positions).cast("long").alias("n_hit"),
        _positions_to_spans(hit_positions).alias("spans"),
        sort_array(coalesce("items", array())).alias("item_ids"),
        (size(hit_positions) > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows not flagged by :func:`find_contamination`, unchanged. Each row is evaluated on its own text."""
    contaminated_df = find_contamination(
        docs, benchmark, window, gram=(window + 1) // 2
    ).where("contaminated")
    contaminated_df = broadcast_if_small(
        materialize(contaminated_df.select("doc_id", "text_hash"))
    )
    join_cond = docs["doc_id"].eqNullSafe(contaminated_df["doc_id"]) & (
        _text_hash() == contaminated_df["text_hash"]
    )
    return docs.join(contaminated_df, join_cond, "left_anti")


def _text_hash() -> Column:
    return xxhash64(col("text").cast("string"))


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per source window, with its ``start`` position and ``window`` text."""
    starts = sequence(lit(1), size("words") - col("width") + 1)
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, col("width")), " ")
    )
    exploded_df = fingerprints.select("*", posexplode(windows).alias("step", "window"))
    return exploded_df.withColumn("start", col("start") + col("step")).drop(
        "words", "step"
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted positions into contiguous, end-exclusive spans."""
    run_starts = F.filter(
        positions,
        lambda position, index: ~get(positions, index - 1).eqNullSafe(position - 1),
    )
    run_ends = F.filter(
        positions,
        lambda position, index: ~get(positions, index + 1).eqNullSafe(position + 1),
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


def _build_bloom_filter(fingerprints: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter that sets two bits per hash within a single word.

    The size is fixed, so a larger benchmark only increases the filter's false positive rate.
    """
    bit_mask = expr(
        "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63))"
    )
    word_index = (shiftright("hash", 12) % FILTER_WORDS).alias("word")
    nonzero_words = (
        fingerprints.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(FILTER_WORDS, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _may_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit_mask = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63)
    return bloom_filter[(hashes >> 12) % len(bloom_filter)] & bit_mask == bit_mask


def _winnow_items(window: int, gram: int, texts: pa.Array) -> Iterator[tuple]:
    winnower = _Winnower(texts, gram)
    widths = np.minimum(winnower.words.counts, window)
    for width in np.unique(widths[widths > 0]).tolist():
        winnower.winnow(width, chosen=widths == width)
    yield winnower.words.counts, winnower.fingerprints


def _winnow_documents(
    widths: Sequence[int], gram: int, known: Broadcast, texts: pa.Array
) -> Iterator[tuple]:
    winnower = _Winnower(texts, gram)
    for width in widths:
        winnower.winnow(width, bloom_filter=known.value)
    yield winnower.words.counts, winnower.fingerprints


class _Winnower:
    """Accumulates a list of :data:`FINGERPRINT_TYPE` records for each text in a block."""

    def __init__(self, texts: pa.Array, gram: int) -> None:
        self.words = Words(texts, ASCII_NON_ALPHANUMERIC)
        self.fingerprints: list[list[tuple]] = [[] for _ in range(len(texts))]
        self._word_hashes = self.words.hashes()
        self._gram = gram

    def winnow(
        self,
        width: int,
        chosen: np.ndarray | bool = True,
        bloom_filter: np.ndarray | None = None,
    ) -> None:
        """Add fingerprints for the ``width``-word windows of the ``chosen`` texts, applying ``bloom_filter`` if set."""
        gram = min(self._gram, width)
        min_hashes = ngram_hashes(self._word_hashes, gram)
        for _ in range(width - gram):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])

        window_counts = np.maximum(self.words.counts - width + 1, 0) * chosen
        min_hashes = min_hashes[concat_ranges(self.words.offsets[:-1], window_counts)]
        text_ids = np.repeat(
            np.arange(len(window_counts), dtype=np.int32), window_counts
        )
        run_starts, lengths = runs(min_hashes, text_ids)
        if bloom_filter is not None:
            is_candidate = _may_contain(bloom_filter, min_hashes[run_starts])
            run_starts, lengths = run_starts[is_candidate], lengths[is_candidate]

        text_ids = text_ids[run_starts]
        starts = run_starts - lengths_to_offsets(window_counts)[text_ids]
        for min_hash, text_id, start, length in zip(
            *(a.tolist() for a in (min_hashes[run_starts], text_ids, starts, lengths))
        ):
            offset = self.words.offsets[text_id] + start
            self.fingerprints[text_id].append(
                (
                    min_hash,
                    width,
                    start,
                    self.words.passage(offset, offset + length + width - 2),
                )
            )

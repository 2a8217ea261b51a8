"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

1. Shingle sets are sorted by a global token order, and identical sets are deduplicated.
2. Each set is replicated to the buckets (``home``) of its prefix tokens (see :mod:`shingles`), so any two similar
   sets share at least one bucket.
3. Buckets are split into chunks of bounded size. Each *tile*, one chunk or a pair, is joined in a :class:`SetTrie`.
4. Tiles emit a star graph per cluster rather than all pairs, and the stars are merged into connected components.

A large cluster of near-duplicates is connected by joins within single chunks, at linear cost. Cross-chunk joins then
run only where the chunks may contain different components, so no edge that would change a component is missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from cashweir.llm.components import connected_components
from cashweir.llm.parcels import unpack
from cashweir.llm.set_trie import SetTrie
from cashweir.llm.shingles import build_ordered_sets
from cashweir.llm.workers import rows_to_batches, batches_to_rows, map_batches
from cashweir.operators.joins import broadcast_if_small
from cashweir.operators.skew import salted_lookup_join
from cashweir.sources.scratch import materialize

# Minimum token count charged per set, which also bounds the number of sets in a chunk.
MIN_LOAD = 256

TILE_KEYS = ("home", "low_chunk", "high_chunk")
TILE_RESULT_SCHEMA = pa.schema(
    {"component": pa.int64(), "root": pa.int64(), "n_links": pa.int64()}
)


def jaccard_groups(
    docs: DataFrame,
    words_per_shingle: int = 5,
    threshold: float = 0.75,
    count_links: bool = False,
    tokens_per_chunk: int = 131_072,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``, directly or transitively.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer words than a shingle forms one shingle.
    Shingles are compared by a 63-bit hash. ``tokens_per_chunk`` bounds task memory and does not affect the result.

    Returns one row per integer ``doc_id``: ``n_shingles``, ``component_id`` (the smallest id in its group) and
    ``n_rows`` (input rows with that id). ``count_links`` adds ``n_links``, the number of directly similar documents;
    this requires pairwise comparison of the distinct texts in each cluster, one tile at a time.

    A text that is null or has no words has no shingles and forms a singleton group. Rows that share an id are treated
    as one document with the union of their shingles. Rows with a null id and all other columns are ignored.
    """
    if not 0 < threshold <= 1 or words_per_shingle < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    threshold_fraction = Fraction(threshold).limit_denominator(1_000_000)
    sets = build_ordered_sets(docs, words_per_shingle, threshold_fraction)
    # A set can only be a duplicate if all of its shingles are shared with other documents.
    dedup_key = when(col("n_shared") == col("n_shingles"), sha2("tokens", 256))
    sets = materialize(
        sets.withColumn("identity", coalesce(dedup_key, col("doc_id").cast("string")))
    )
    candidates = sets.where(col("homes").isNotNull())
    distinct_sets = materialize(_deduplicate_sets(candidates))

    tiling = _Tiling(distinct_sets, threshold_fraction, tokens_per_chunk)
    set_labels = tiling.components_and_links() if count_links else tiling.components()
    labels = salted_lookup_join(
        candidates.select("doc_id", "identity"),
        set_labels,
        "identity",
        spread_by="doc_id",
    )

    ids = (
        docs.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(count("*").alias("n_rows"))
        .dropna()
    )
    joined = ids.join(sets.select("doc_id", "n_shingles"), "doc_id", "left").join(
        labels, "doc_id", "left"
    )
    return joined.select(
        "doc_id",
        _zero_if_null("n_shingles"),
        coalesce("component", "doc_id").alias("component_id"),
        "n_rows",
        *([_zero_if_null("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, words_per_shingle: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_groups` group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id or no words are not grouped and are retained.
    """
    groups = jaccard_groups(docs, words_per_shingle, threshold)
    is_root = col("doc_id") == col("component_id")
    duplicates = materialize(
        groups.where(~is_root | (col("n_rows") > 1)).select(
            "doc_id", is_root.alias("stays")
        )
    )
    deduplicated = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.where("stays").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = docs.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            repeated_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(docs.schema)


def _deduplicate_sets(candidates: DataFrame) -> DataFrame:
    first_values = [
        first(name).alias(name)
        for name in ("n_shingles", "n_shared", "tokens", "homes")
    ]
    by_identity = candidates.groupBy("identity")
    return by_identity.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *first_values
    )


def _zero_if_null(name: str) -> Column:
    return coalesce(name, lit(0)).alias(name)


class _Tiling:
    """Partitions distinct sets into tiles. Tiles are assigned on narrow rows, and the tokens are joined in last."""

    def __init__(
        self, sets: DataFrame, threshold: Fraction, tokens_per_chunk: int
    ) -> None:
        self._sets = sets
        self._threshold = threshold
        self._tokens_per_chunk = tokens_per_chunk
        self._labels = sets.select("identity", col("doc_id").alias("component"))
        self._members = sets.select(
            explode("homes").alias("home"),
            "doc_id",
            col("doc_id").alias("component"),
            greatest("n_shared", lit(MIN_LOAD)).alias("load"),
        )

    def components(self) -> DataFrame:
        """Return the ``identity`` and ``component`` of each set."""
        sizes = self._members.groupBy("home").agg(
            F.sum("load").alias("load"), count("*").alias("sets")
        )
        sizes = materialize(
            sizes.where(col("sets") > 1).select(
                "home", self._chunks(col("load")).alias("chunks")
            )
        )
        roots = self._connect(
            self._single_chunks(_join_members_to_homes(self._members, sizes))
        )

        split_buckets = sizes.where(col("chunks") > 1)
        if split_buckets.isEmpty():
            return _relabel(self._labels, roots)
        split_members = materialize(
            _relabel(_join_members_to_homes(self._members, split_buckets), roots)
        )
        merges = self._connect(self._chunk_pairs(split_members))
        remapped = salted_lookup_join(
            roots, merges.toDF("root", "new_root"), "root", spread_by="node", how="left"
        )
        return _relabel(
            self._labels,
            merges.union(remapped.select("node", coalesce("new_root", "root"))),
        )

    def components_and_links(self) -> DataFrame:
        """Return the ``identity``, ``component`` and ``n_links`` of each set."""
        tile_results = materialize(
            self._join(self._chunk_pairs(self._members), count_links=True)
        )
        link_counts = tile_results.groupBy(col("component").alias("doc_id")).agg(
            F.sum("n_links").alias("n_links")
        )
        n_links = col("copies") - 1 + coalesce("n_links", lit(0))
        sets_with_counts = self._sets.join(link_counts, "doc_id", "left")
        labels = sets_with_counts.select(
            "identity", col("doc_id").alias("component"), n_links.alias("n_links")
        )
        return _relabel(
            labels, connected_components(tile_results.select("component", "root"))
        )

    def _chunks(self, load: Column) -> Column:
        return ceil(load / self._tokens_per_chunk)

    @staticmethod
    def _single_chunks(members: DataFrame) -> DataFrame:
        """Assign single-chunk tiles. Large buckets are split by two independent hashes so that their chunks overlap."""
        salts = sequence(lit(0), (col("chunks") > 1).cast("int"))
        chunk = col("cut") * col("chunks") + pmod(
            xxhash64("home", "doc_id", "cut"), "chunks"
        )
        return members.withColumn("cut", explode(salts)).withColumns(
            dict.fromkeys(("chunk", *TILE_KEYS[1:]), chunk)
        )

    def _chunk_pairs(self, members: DataFrame) -> DataFrame:
        """Assign tiles that cover each pair in a bucket exactly once, except pairs within its largest component."""
        loads = members.groupBy("home", "component").agg(F.sum("load").alias("load"))
        buckets = loads.groupBy("home").agg(
            F.max(struct("load", "component"))["component"].alias("largest"),
            self._chunks(F.max("load")).alias("largest_chunks"),
            self._chunks(F.sum("load") - F.max("load")).alias("other_chunks"),
        )
        n_other = col("other_chunks")
        doc_hash = xxhash64("home", "doc_id")
        in_largest = col("component") == col("largest")
        chunk = when(in_largest, n_other + pmod(doc_hash, "largest_chunks")).otherwise(
            pmod(doc_hash, n_other)
        )
        n_tiles = when(in_largest, n_other).otherwise(n_other + col("largest_chunks"))
        assigned = _join_members_to_homes(
            members, buckets.where(n_other > 0)
        ).withColumn("chunk", chunk)
        paired = assigned.withColumn("met", explode(sequence(lit(0), n_tiles - 1)))
        return paired.withColumns(
            {"low_chunk": least("chunk", "met"), "high_chunk": greatest("chunk", "met")}
        )

    def _connect(self, assignments: DataFrame) -> DataFrame:
        return connected_components(
            self._join(assignments, count_links=False).select("component", "root")
        )

    def _join(self, assignments: DataFrame, count_links: bool) -> DataFrame:
        members = assignments.select(*TILE_KEYS, "chunk", "component", "doc_id").join(
            self._sets, "doc_id"
        )
        tiles = members.select(
            *TILE_KEYS, "chunk", "component", "n_shingles", "copies", "tokens"
        )
        sorted_tiles = tiles.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS)
        return map_batches(
            sorted_tiles,
            partial(_join_tiles, self._threshold, count_links),
            TILE_RESULT_SCHEMA,
        )


def _join_members_to_homes(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join members to the given buckets. The join is salted because one bucket may hold an entire duplicate cluster."""
    return salted_lookup_join(members, buckets, "home", spread_by="doc_id")


def _relabel(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each set's initial ``component``, its own id, with its root if it has one."""
    joined = df.join(roots.withColumnRenamed("node", "component"), "component", "left")
    return joined.withColumn("component", coalesce("root", "component")).drop("root")


def _join_tiles(
    threshold: Fraction, count_links: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    tiles = groupby(batches_to_rows(batches), itemgetter(0, 1, 2))
    return rows_to_batches(
        result
        for tile_key, members in tiles
        for result in _join_tile(
            *tile_key, [member[3:] for member in members], threshold, count_links
        )
    )


def _join_tile(
    bucket: int,
    low_chunk: int,
    high_chunk: int,
    members: list[tuple],
    threshold: Fraction,
    count_links: bool,
) -> Iterator[tuple[int, int, int]]:
    """Run the similarity join on one tile and yield :data:`TILE_RESULT_SCHEMA` rows.

    A pair may share several buckets, so it is counted only in the bucket of its first common token.
    """
    *numeric_columns, packed_tokens = zip(*members)
    chunks, components, sizes, copies = np.array(numeric_columns)
    build_rows = np.flatnonzero(chunks == low_chunk)
    probe_rows = (
        None if low_chunk == high_chunk else np.flatnonzero(chunks == high_chunk)
    )
    if len(members) < 2 or not len(build_rows):
        return
    tokens, buckets = zip(*(unpack(payload, 2) for payload in packed_tokens))
    trie = SetTrie(tokens, sizes, threshold)

    roots = components.copy()
    n_links = np.zeros_like(components)
    for row, matches in trie.join(build_rows, probe_rows):
        matched_roots = np.append(roots[matches], roots[row])
        if matched_roots.min() != matched_roots.max():
            roots[np.isin(roots, np.unique(matched_roots))] = matched_roots.min()
        if count_links:
            counted = matches[
                buckets[row][
                    np.searchsorted(tokens[row], trie.first_common(row, matches))
                ]
                == bucket
            ]
            n_links[row] += copies[counted].sum()
            n_links[counted] += copies[row]
    changed = (roots != components) | (n_links > 0)
    yield from zip(
        components[changed].tolist(), roots[changed].tolist(), n_links[changed].tolist()
    )

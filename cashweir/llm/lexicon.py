"""Doing costly work once per distinct term of a corpus, and adding up the results per document."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    length,
    lit,
    monotonically_increasing_id,
)

from cashweir.llm.arrays import to_list_array, lengths_to_row_indices
from cashweir.llm.selection import approx_most_frequent
from cashweir.llm.workers import (
    map_batches,
    rebatch_by_text_size,
    text_column,
    map_text_column,
)
from cashweir.sources.scratch import materialize

# Splits a block of texts into terms. Returns them as byte strings, and the offset of each text's first term.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

# Bounds on the part of a lexicon that is broadcast.
MAX_COMMON_TERMS = 500_000
COMMON_TERM_BYTES = 48

# Counts of so many blocks are merged before they leave Python.
BLOCKS_PER_MERGE = 8

TERM_COUNTS_SCHEMA = pa.schema(
    {"term": pa.binary(), "occurrences": pa.int64(), "selected": pa.int64()}
)
RARE_TERM_TYPE = pa.struct({"term": pa.binary(), "frequency": pa.int32()})


def count_terms(
    docs: DataFrame, split: Splitter, selected: Column | None = None
) -> DataFrame:
    """Each distinct ``term`` of the texts with its ``occurrences``: in all rows, and in the ``selected`` ones."""
    chosen = lit(True) if selected is None else coalesce(selected, lit(False))
    texts = docs.select(text_column().alias("text"), chosen.alias("selected"))
    counts = map_batches(texts, partial(_count_terms, split), TERM_COUNTS_SCHEMA)
    return counts.groupBy("term").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("selected").alias("selected")
    )


def sum_over_terms(
    docs: DataFrame,
    split: Splitter,
    lexicon: DataFrame,
    values: Sequence[str],
    common_terms: int = MAX_COMMON_TERMS,
) -> DataFrame:
    """Replace each row's ``text`` by ``n_terms`` and the sum over its terms of each of the lexicon's ``values``.

    ``lexicon`` is a stored table of every ``term`` with its ``occurrences``. The join to it has two halves. The
    ``common_terms`` most frequent terms, which would be hot keys, are broadcast. The documents' frequencies of all
    other terms are shuffled to the lexicon, so its size is not limited.
    """
    short = lexicon.where(length("term") <= COMMON_TERM_BYTES)
    common = (
        approx_most_frequent(short, "occurrences", common_terms)
        .select("term", *values)
        .toArrow()
        .combine_chunks()
    )
    schema = pa.schema(
        [
            ("n_terms", pa.int64()),
            ("rare", pa.list_(RARE_TERM_TYPE)),
            *common.select(values).schema,
        ]
    )
    add_common = partial(
        _sum_common_terms, split, docs.sparkSession.sparkContext.broadcast(common)
    )
    begun = map_text_column(docs, add_common, schema).drop("text")
    begun = materialize(begun.withColumn("row", monotonically_increasing_id()))

    rare = begun.select("row", inline("rare")).join(lexicon, "term")
    rest = rare.groupBy("row").agg(
        *(F.sum(col("frequency") * col(name)).alias(f"rare_{name}") for name in values)
    )
    totals = {name: col(name) + coalesce(f"rare_{name}", lit(0)) for name in values}
    return (
        begun.drop("rare")
        .join(rest, "row", "left")
        .withColumns(totals)
        .drop(*rest.columns)
    )


def _count_terms(
    split: Splitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[pa.Array]]:
    tallies = []
    for batch in rebatch_by_text_size(batches):
        terms, offsets = split(batch["text"])
        encoded = terms.dictionary_encode()
        codes, size = encoded.indices.to_numpy(), len(encoded.dictionary)
        selected = np.repeat(
            batch["selected"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        counts = [
            np.bincount(each, minlength=size) for each in (codes, codes[selected])
        ]
        tallies.append(
            pa.record_batch([encoded.dictionary, *counts], schema=TERM_COUNTS_SCHEMA)
        )
        if len(tallies) == BLOCKS_PER_MERGE:
            yield from _merge_partial_counts(tallies)
            tallies = []
    yield from _merge_partial_counts(tallies)


def _merge_partial_counts(tallies: list[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    by_term = pa.Table.from_batches(tallies, TERM_COUNTS_SCHEMA).group_by(
        "term", use_threads=False
    )
    sums = by_term.aggregate([("occurrences", "sum"), ("selected", "sum")])
    return (
        batch.columns
        for batch in sums.select(
            ["term", "occurrences_sum", "selected_sum"]
        ).to_batches()
    )


def _sum_common_terms(
    split: Splitter, shared_common: Broadcast, texts: pa.Array
) -> Iterator[list]:
    common: pa.Table = shared_common.value
    terms, offsets = split(texts)
    encoded = terms.dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct = encoded.dictionary
    # The block has fewer distinct terms than the broadcast, so it is the side that is hashed.
    found = pc.index_in(common["term"], distinct).fill_null(-1).to_numpy()
    entry_of = np.full(len(distinct), -1)
    entry_of[found[found >= 0]] = np.flatnonzero(found >= 0)

    entries = entry_of[codes]
    rows = lengths_to_row_indices(np.diff(offsets))
    is_rare = entries < 0
    sums = []
    for column in common.columns[1:]:
        values = column.to_numpy()
        sums.append(
            np.bincount(rows[~is_rare], values[entries[~is_rare]], len(texts)).astype(
                values.dtype
            )
        )

    pairs, frequencies = np.unique(
        rows[is_rare] << 32 | codes[is_rare], return_counts=True
    )
    fields = [distinct.take(pairs & 0xFFFFFFFF), pa.array(frequencies, pa.int32())]
    firsts = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    yield [
        np.diff(offsets),
        to_list_array(firsts, pa.StructArray.from_arrays(fields, type=RARE_TERM_TYPE)),
        *sums,
    ]

"""Score documents by their marginal likelihood over all segmentations under a subword unigram model.

Pieces never span words, so a document's lattice is the concatenation of its word lattices, and its marginal probability
is the product of the word marginals. The forward algorithm therefore runs once per distinct word in the corpus.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log10

from cashweir.llm.lattice import Lattice, PieceVocabulary
from cashweir.llm.lexicon import MAX_COMMON_TERMS, count_terms, sum_over_terms
from cashweir.llm.words import Words
from cashweir.llm.workers import block_slices, map_batches
from cashweir.sources.scratch import materialize

# Additive smoothing constant for the word-level baseline model.
SMOOTHING = 0.1

# Weight of the prior (the vocabulary's original probabilities), as a total pseudo-count of pieces.
PRIOR_PIECES = 1_000

LATTICE_BYTES = 128 << 10

EXPECTED_COUNTS_SCHEMA = pa.schema({"piece": pa.int64(), "uses": pa.float64()})
WORD_SCORES_SCHEMA = pa.schema(
    {
        "term": pa.binary(),
        "occurrences": pa.int64(),
        "selected": pa.int64(),
        "score": pa.float64(),
    }
)


def score_documents(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    held_out: Column,
    em_steps: int = 1,
    common_terms: int = MAX_COMMON_TERMS,
) -> DataFrame:
    """Compute the log10 probability of each full text, training on all rows where ``held_out`` is false.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. ``score`` marginalises over
    all word segmentations using the vocabulary's piece probabilities. Those probabilities are first fitted to the
    training words with ``em_steps`` iterations of expectation-maximisation (0 leaves them unchanged); the set of
    pieces is fixed. ``base_score`` is a baseline from a word-level unigram model with additive smoothing.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (seen in training), ``train_tokens``, ``base_score`` and ``score``. Null text is treated as empty and
    has only the end token. With no training rows, the original probabilities are used. Other columns are ignored.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(
        "doc_id", coalesce(held_out, lit(True)).alias("held_out"), "text"
    )
    word_counts = materialize(count_terms(texts, _split, selected=~col("held_out")))
    training_words = word_counts.where(col("selected") > 0)
    n_end_tokens = texts.where(~col("held_out")).count()
    n_words, n_distinct_words = training_words.agg(
        coalesce(F.sum("selected"), lit(0)), F.count("*")
    ).first()
    n_train_tokens = n_words + n_end_tokens
    n_distinct_tokens = n_distinct_words + (n_end_tokens > 0)

    vocabulary_bc = broadcast(vocabulary)
    probabilities = vocabulary.probabilities
    n_pieces = n_words
    for _ in range(em_steps):
        expected_counts = _expected_piece_counts(
            training_words, vocabulary_bc, np.log(probabilities)
        )
        n_pieces = expected_counts.sum()
        probabilities = (expected_counts + PRIOR_PIECES * vocabulary.probabilities) / (
            n_pieces + PRIOR_PIECES
        )
    end_probability = (n_end_tokens + 1) / (n_end_tokens + n_pieces + PRIOR_PIECES)

    def compute_base_score(count: Column) -> Column:
        return log10(
            (count + SMOOTHING) / (n_train_tokens + SMOOTHING * (n_distinct_tokens + 1))
        )

    score_words = partial(
        _score_words, vocabulary_bc, np.log(probabilities * (1 - end_probability))
    )
    baseline_columns = {
        "n_known": (col("selected") > 0).cast("long"),
        "base_score": compute_base_score(col("selected")),
    }
    lexicon = materialize(
        map_batches(word_counts, score_words, WORD_SCORES_SCHEMA)
    ).withColumns(baseline_columns)
    doc_totals = sum_over_terms(
        texts, _split, lexicon, [*baseline_columns, "score"], common_terms
    )
    return doc_totals.select(
        "doc_id",
        "held_out",
        (col("n_terms") + 1).alias("n_tokens"),
        (col("n_known") + int(n_end_tokens > 0)).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (col("base_score") + compute_base_score(lit(n_end_tokens))).alias("base_score"),
        (col("score") + math.log10(end_probability)).alias("score"),
    )


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words(texts)
    return words.as_array(), words.offsets


def _expected_piece_counts(
    words: DataFrame, vocabulary: Broadcast, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return each piece's expected count over all training words. Collects one value per piece to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros(len(log_probabilities))
        for block, lattice in _build_lattices(batches, vocabulary.value):
            counts += lattice.expected_counts(
                log_probabilities, block["selected"].to_numpy()
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_batches(words, count_partition, EXPECTED_COUNTS_SCHEMA)
        .groupBy("piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(log_probabilities)
    )


def _score_words(
    vocabulary: Broadcast,
    log_probabilities: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    for block, lattice in _build_lattices(batches, vocabulary.value):
        yield [
            *block.columns,
            lattice.log_likelihoods(log_probabilities) / math.log(10),
        ]


def _build_lattices(
    batches: Iterator[pa.RecordBatch], vocabulary: PieceVocabulary
) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
    for batch in batches:
        for block in block_slices(batch["term"], LATTICE_BYTES):
            yield batch[block], Lattice(batch["term"][block], vocabulary)

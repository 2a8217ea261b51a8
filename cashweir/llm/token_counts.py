"""Count tokens per document without materializing token ids."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from cashweir.llm.lexicon import MAX_COMMON_TERMS, count_terms, sum_over_terms
from cashweir.llm.piece_counters import load_piece_counter
from cashweir.llm.workers import map_batches
from cashweir.sources.scratch import materialize

PIECE_COUNTS_SCHEMA = pa.schema(
    {"term": pa.binary(), "occurrences": pa.int64(), "n_tokens": pa.int64()}
)


def count_tokens(
    docs: DataFrame, vocabulary_path: str, common_terms: int = MAX_COMMON_TERMS
) -> DataFrame:
    """Count the tokens in each full text, using a ``tokenizers`` JSON file or a SentencePiece ``.model``.

    Subword pieces are counted once per distinct pre-token in the corpus, joined to each document's pre-token
    frequencies, and summed. No special tokens are added; any that appear in a text are counted as the tokenizer's
    library would count them. ``common_terms`` limits the broadcast part of the join and does not affect results.

    Returns one row per input row, including duplicates and rows with a null id: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_pretokens`` and ``n_tokens``. Null text is treated as empty and has zero counts. Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        load_piece_counter(vocabulary_path)
    )
    pretokenize = partial(_split, vocabulary)
    pretokens = count_terms(docs, pretokenize).select("term", "occurrences")
    piece_counts = materialize(
        map_batches(pretokens, partial(_count_pieces, vocabulary), PIECE_COUNTS_SCHEMA)
    )

    n_bytes = coalesce(octet_length(col("text").cast("string")), lit(0)).cast("long")
    texts = docs.select("doc_id", n_bytes.alias("n_bytes"), "text")
    doc_counts = sum_over_terms(
        texts, pretokenize, piece_counts, ["n_tokens"], common_terms
    )
    return doc_counts.select(
        "doc_id", "n_bytes", col("n_terms").alias("n_pretokens"), "n_tokens"
    )


def _split(vocabulary: Broadcast, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return vocabulary.value.split(texts)


def _count_pieces(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        yield [
            *batch.columns,
            list(map(vocabulary.value.count, batch["term"].to_pylist())),
        ]

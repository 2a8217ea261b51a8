"""Compression-based language identification: a text compresses best with a dictionary of its own language."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    struct,
    xxhash64,
)

from cashweir.llm.workers import text_column, map_text_column

UNDETERMINED_LANGUAGE = "und"
LETTER = r"\p{L}"

MAX_LANGUAGES = 256
PASSAGE_CHARACTERS = 200

# Compress in independent frames; otherwise a long text mostly matches against itself, which shrinks the margin.
FRAME_BYTES = 4_096

# Short matches provide most of the signal, and every dictionary position must be indexed.
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 2,
    "hash_log": 17,
    "chain_log": 17,
    "window_log": 20,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False,
}

PREDICTIONS_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def train_dictionaries(
    labelled: DataFrame, sample_texts: int = 2_000, max_passages: int = 640
) -> dict[str, bytes]:
    """Build one zstandard raw-content dictionary per ``lang`` value from passages of its ``text``.

    About ``sample_texts`` distinct texts per language are sampled by hash and split into 200-character passages.
    Each dictionary uses at most ``max_passages`` of them, also sampled by hash, so duplicate rows have no effect. Rows
    with a null language or no letters are ignored. Raises ``ValueError`` if there are more than 256 languages.
    """
    texts = labelled.select(col("lang").cast("string"), text_column().alias("text"))
    texts = texts.where(col("lang").isNotNull() & col("text").rlike(LETTER))
    sample_hash = xxhash64("text", lit("sample"))
    text_counts = (
        texts.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not text_counts:
        return {}

    count_by_language = create_map(
        *(lit(value) for row in text_counts for value in row)
    )
    sample = texts.where(
        pmod(sample_hash, count_by_language[col("lang")]) < sample_texts
    )
    passages = regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARACTERS}}}"), 0)
    candidates = sample.select("lang", explode(passages).alias("passage")).distinct()
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("passage"), "passage")
    )
    selected = candidates.select("lang", rank.alias("place"), "passage").where(
        col("place") <= max_passages
    )

    contents = defaultdict(list)
    for language, _, passage in sorted(selected.collect()):
        contents[language].append(passage)
    return {
        language: " ".join(content).lower().encode()
        for language, content in contents.items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Compress each full, lowercased ``text`` with every dictionary and add three prediction columns.

    ``lang_pred`` is the language with the smallest compressed size, with ties broken by name. ``score`` is its margin:
    the fraction of bytes saved relative to the runner-up. A no-dictionary baseline can also be the runner-up, so
    languages unseen in training get a small margin too. Texts scoring below ``min_margin`` are ``rejected``.

    If a text is null or has no letters, or there are no dictionaries, it is labelled ``und``, scores 0 and is rejected.
    All rows and columns are preserved, except that existing columns with the three output names are replaced.
    """
    compressors = docs.sparkSession.sparkContext.broadcast(
        _LanguageCompressors(dictionaries)
    )
    return map_text_column(
        docs, partial(_classify, compressors, min_margin), PREDICTIONS_SCHEMA
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Drop the rows that :func:`identify_languages` rejects and return the rest unchanged."""
    predictions = identify_languages(
        docs.select(struct("*").alias("row"), "text"), dictionaries, min_margin
    )
    return predictions.where(~col("rejected")).select("row.*")


class _LanguageCompressors:
    """One compressor per language, followed by a no-dictionary baseline. They are built once per Python worker."""

    def __init__(self, dictionaries: Mapping[str, bytes]) -> None:
        self.languages = sorted(dictionaries)
        self._contents = [dictionaries[language] for language in self.languages]

    def sizes(self, texts: list[str]) -> np.ndarray:
        """Return compressed sizes in bytes, with one row per compressor and one column per text."""
        encoded = (text.lower().encode() for text in texts)
        framed = [
            [
                text[start : start + FRAME_BYTES]
                for start in range(0, len(text), FRAME_BYTES)
            ]
            for text in encoded
        ]
        compress_fns = [compressor.compress for compressor in self._compressors]
        return np.array(
            [
                [sum(len(fn(frame)) for frame in frames) for frames in framed]
                for fn in compress_fns
            ]
        )

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters(**COMPRESSION_PARAMS)
        dictionaries = [
            zstandard.ZstdCompressionDict(data, zstandard.DICT_TYPE_RAWCONTENT)
            for data in self._contents
        ]
        for dictionary in dictionaries:
            dictionary.precompute_compress(compression_params=params)
        return [
            zstandard.ZstdCompressor(compression_params=params, dict_data=data)
            for data in [*dictionaries, None]
        ]


def _classify(
    shared_coders: Broadcast, min_margin: float, texts: pa.Array
) -> Iterator[tuple]:
    model: _LanguageCompressors = shared_coders.value
    labels = np.full(len(texts), len(model.languages))
    margins = np.zeros(len(texts))
    valid = pc.match_substring_regex(texts, LETTER).to_numpy(
        zero_copy_only=False
    ) & bool(model.languages)
    if valid.any():
        sizes = model.sizes(texts.filter(valid).to_pylist())
        labels[valid] = sizes[:-1].argmin(axis=0)
        margins[valid] = 1 - sizes[:-1].min(axis=0) / np.partition(sizes, 1, axis=0)[1]
    yield pa.array([*model.languages, UNDETERMINED_LANGUAGE]).take(
        labels
    ), margins, ~valid | (margins < min_margin)

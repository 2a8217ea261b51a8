"""Shared fixtures for the corpus operator tests. All texts, turns and identifiers in this directory are synthetic."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cashweir.llm.byte_level import resolve_tokenizer_path
from cashweir.llm.queries import BYTE_VOCABULARY

# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = (
    "row",
    "term",
    "score",
    "rejected",
    "masked",
    "token_ids",
    "decoded",
    "pii_spans",
    "notices",
    "licenses",
    "count",
    "component_id",
    "n_tokens",
    "n_words",
    "text_hash",
    "hash",
    "held_out",
    "stays",
    "section",
    "whole",
    "a.b",
)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory for two-partition DataFrames with extra conflicting columns that every operator must handle."""

    def make_df(rows, schema: str = "doc_id long, text string") -> DataFrame:
        return (
            spark.createDataFrame(list(rows), schema)
            .coalesce(2)
            .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("own")))
        )

    return make_df


@pytest.fixture(scope="session")
def vocabulary_path() -> str:
    return resolve_tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def library_tokenizer(vocabulary_path: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path)

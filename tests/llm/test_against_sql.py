"""Check the reports that have a SQL equivalent against their reference queries in DuckDB."""

import zlib

import duckdb
import pytest

from cashweir.cli import main
from cashweir.crosscheck import SqlCatalog
from cashweir.llm.__main__ import COMMANDS
from cashweir.llm.queries import (
    benchmark_contamination,
    chat_round_trip,
    document_likelihoods,
    near_duplicate_groups,
    read_corpus_table,
)
from tests.comparing import assert_same_rows

REPORTS = {
    "near_duplicate_groups": near_duplicate_groups,
    "benchmark_contamination": benchmark_contamination,
    "word_model_scores": document_likelihoods,
    "conversation_digests": lambda spark, data_dir: chat_round_trip(
        read_corpus_table(spark, data_dir, "conversations")
    ),
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, larger_bank, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "conversations"):
            connection.read_parquet(f"{larger_bank}/{table}.parquet").create_view(table)
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        expected = connection.sql(SqlCatalog()[name])
        assert_same_rows(
            REPORTS[name](spark, larger_bank).select(*expected.columns).collect(),
            expected.fetchall(),
        )


def test_cli_runs_report(spark, sample_bank, out):
    assert (
        main(
            [
                "formatted_chats",
                "--data-dir",
                sample_bank,
                "--save-to",
                out.path,
                "--show",
                "0",
            ],
            COMMANDS,
        )
        == 0
    )
    conv_ids_df = (
        read_corpus_table(spark, sample_bank, "conversations")
        .select("conv_id")
        .distinct()
    )
    assert spark.read.parquet(out.path).count() == conv_ids_df.count()

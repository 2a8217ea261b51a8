"""Tests for duplicate detection when there are too many duplicate keys to broadcast."""

import pytest
from pyspark.sql.functions import col, count_if

from cashweir.commands import discover_commands
from cashweir.crosscheck import SqlCatalog
from cashweir.operators import bloom, skew
from tests.comparing import assert_matches_sql


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "WORDS", bloom.WORDS // 1_000)
    filtered_df = bloom.filter_by_bloom(spark.range(310_000), spark.range(10_000))
    true_positives, false_positives = filtered_df.agg(
        count_if(col("id") < 10_000), count_if(col("id") >= 10_000)
    ).first()
    assert true_positives == 10_000 and false_positives < 1_000


@pytest.mark.parametrize("name", ["duplicate_keys", "rejected_rows"])
def test_results_match_reference_sql_with_saturated_bloom_filter(
    spark, awkward_bank, monkeypatch, name
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(bloom, "WORDS", 4)
    assert_matches_sql(
        discover_commands()[name](spark, awkward_bank), SqlCatalog()[name], awkward_bank
    )

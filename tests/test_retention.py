"""Tests for archiving expired transactions. All data is synthetic."""

from datetime import date
from unittest.mock import patch

import pytest

from cashweir.crosscheck import SqlCatalog
from cashweir.jobs.retention import RetainedTransactions, transaction_retention
from cashweir.plans.reconciliation import balance_reconciliation
from cashweir.sources.location import Location
from tests.comparing import assert_matches_sql, collect_sorted_rows


def test_retention_preserves_reconciliation_results_and_all_rows(
    spark, awkward_bank, out
):
    for cutoff_date in (date(1900, 1, 1), date(2026, 2, 11)):
        positions_df = transaction_retention(spark, awkward_bank, out.path, cutoff_date)
    columns = ["account_id", "difference", "status"]
    assert collect_sorted_rows(
        positions_df.dropna(subset="status"), *columns
    ) == collect_sorted_rows(balance_reconciliation(spark, awkward_bank), *columns)
    retained = RetainedTransactions(out)
    assert_matches_sql(
        retained.live().union(retained.archive()),
        SqlCatalog()["clean_transactions"],
        awkward_bank,
    )


def test_retention_recovers_from_interrupted_renames_without_rewriting_later_partitions(
    spark, bank, out
):
    dates_by_amount = {
        1: "2025-12-31",
        2: "2026-01-14",
        4: "2026-01-15",
        8: "2026-02-01",
        16: None,
    }
    transactions = [
        {"amount": amount, "transaction_date": day}
        for amount, day in dates_by_amount.items()
    ]
    data = bank(
        bank_accounts=[{"opening_balance": 100}], bank_transactions=transactions
    )
    transaction_retention(spark, data, out.path, date(2025, 1, 1))
    february_files = (out / "live" / "month=2026-02-01").children()

    original_move_to = Location.move_to

    def fail_on_move_to_live_table(source: Location, target: Location) -> None:
        if "/live/" in target.path:
            raise InterruptedError
        original_move_to(source, target)

    with patch.object(Location, "move_to", fail_on_move_to_live_table), pytest.raises(
        InterruptedError
    ):
        transaction_retention(spark, data, out.path, date(2026, 1, 15))
    assert collect_sorted_rows(
        transaction_retention(spark, data, out.path, date(2026, 1, 15))
    ) == [("A1", 2, 3, 103, 28, None, None)]

    runs = RetainedTransactions(out).runs
    assert [runs.notes(batch_id)["rows_moved"] for batch_id in runs.batches()] == [
        0,
        2,
        0,
    ]
    assert (out / "live" / "month=2026-02-01").children() == february_files

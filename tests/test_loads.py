"""Tests for incremental loads: replays, interruptions and out-of-order deliveries. All rows are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from cashweir.errors import ChecksFailed
from cashweir.jobs.csv_import import import_extracts
from cashweir.jobs.gated_publish import GatedPublisher, gated_delivery_publish
from cashweir.jobs.incremental import (
    OPEN_PERIOD,
    CashflowStore,
    TransactionStore,
    incremental_cashflow_refresh,
    incremental_transaction_load,
)
from cashweir.jobs.upserts import (
    BalanceHistory,
    CustomerDimension,
    balance_snapshot_upsert,
    customer_dimension_upsert,
)
from cashweir.period import Period
from tests.banks import make_landing_lines, line, write_csv_extracts
from tests.comparing import collect_sorted_rows
from tests.faults import stopped_before_publishing


def counts(table, *metric_names):
    return [
        tuple(table.notes(batch).get(name) for name in metric_names)
        for batch in table.batches()
    ]


def test_transaction_load_inserts_new_ids_once_and_writes_only_affected_partitions(
    spark, bank, out
):
    lines = [
        line("OLD", amount=99),
        line("NEW", "2026-02-03", 1),
        line("NEW", amount=2),
        line("BAD", amount="n/a"),
    ]
    data_dir = bank(
        bank_transactions=[{"transaction_id": "OLD", "amount": 5}],
        landing_lines=make_landing_lines("a.csv", *lines),
    )
    with stopped_before_publishing("rejected_lines"):
        incremental_transaction_load(spark, data_dir, out.path)
    for _ in range(2):
        loaded_df = incremental_transaction_load(spark, data_dir, out.path)
        assert collect_sorted_rows(
            loaded_df, "transaction_id", "amount", "source_file"
        ) == [("NEW", 1, "a.csv"), ("OLD", 5, None)]

    store = TransactionStore(out)
    assert counts(store.table, "inserted", "ignored")[1:] == [(1, 2), (0, 3)]
    assert collect_sorted_rows(store.quarantine.read(), "reject_reason") == [
        ("bad_amount",)
    ]
    partition_dirs = sorted(
        "/".join(Path(file).parts[-3:-1]) for file in loaded_df.inputFiles()
    )
    assert partition_dirs == ["batch=0/month=2026-01-01", "batch=1/month=2026-02-01"]


def test_backdated_transaction_updates_rolling_averages_after_interrupted_refresh(
    spark, bank, out
):
    owners = [
        {"customer_id": "C1", "account_id": "A1"},
        {"customer_id": "C2", "account_id": "A2"},
    ]
    history = [
        {"transaction_date": f"2026-0{month}-01", "amount": 30}
        for month in (1, 2, 3, 4)
    ]
    tables = {
        "bank_customers": owners,
        "bank_accounts": owners,
        "bank_transactions": [*history, {"account_id": "A2", "amount": 1}],
    }
    incremental_cashflow_refresh(spark, bank(**tables), out.path)
    data_dir = bank(
        **tables,
        landing_lines=make_landing_lines(
            "a.csv", line("N1", "2026-01-09", 6), line("N2", "2026-07-03", 30)
        ),
    )
    with stopped_before_publishing("monthly_cashflow"):
        incremental_cashflow_refresh(spark, data_dir, out.path)

    refreshed_df = incremental_cashflow_refresh(spark, data_dir, out.path)
    assert collect_sorted_rows(
        refreshed_df, "customer_id", "year_month", "rolling_3m_avg_net", "change_kind"
    ) == [
        ("C1", "2026-01", 36, "updated"),
        ("C1", "2026-02", 33, "updated"),
        ("C1", "2026-03", 32, "updated"),
        ("C1", "2026-04", 30, "unchanged"),
        ("C1", "2026-07", 30, "inserted"),
        ("C2", "2026-01", 1, "unchanged"),
    ]
    assert CashflowStore(out, OPEN_PERIOD).table.latest().count() == 4


def test_extended_period_includes_previously_loaded_transactions(spark, bank, out):
    data_dir = bank(
        bank_customers=[{}],
        bank_accounts=[{}],
        landing_lines=make_landing_lines("a.csv", line("T1", "2026-08-01", 5)),
    )
    assert incremental_cashflow_refresh(spark, data_dir, out.path).isEmpty()
    extended_df = incremental_cashflow_refresh(
        spark, data_dir, out.path, Period.parse("2025-07-01/2026-08-31")
    )
    assert collect_sorted_rows(extended_df, "year_month", "inflows") == [("2026-08", 5)]


def test_held_file_does_not_block_others_and_is_published_once_checks_pass(
    spark, bank, out
):
    landing_lines = make_landing_lines("good.csv", line("T1")) + make_landing_lines(
        "early.csv", line("T2"), line("T3", account_id="A2")
    )
    result_columns = ["file_name", "status", "published_rows"]
    first_run_df = gated_delivery_publish(
        spark, bank(landing_lines=landing_lines, bank_accounts=[{}]), out.path
    )
    assert collect_sorted_rows(first_run_df, *result_columns) == [
        ("early.csv", "HELD", 0),
        ("good.csv", "PUBLISHED", 1),
    ]
    assert (
        collect_sorted_rows(GatedPublisher(out).held.read(), "failed_checks")
        == [(["unknown_account_lines"],)] * 2
    )

    updated_data_dir = bank(
        landing_lines=landing_lines, bank_accounts=[{}, {"account_id": "A2"}]
    )
    second_run_df = gated_delivery_publish(spark, updated_data_dir, out.path)
    assert collect_sorted_rows(second_run_df, *result_columns) == [
        ("early.csv", "PUBLISHED", 2),
        ("good.csv", "PUBLISHED", 1),
    ]


def test_customer_upsert_preserves_surrogate_keys_and_ignores_stale_and_replayed_rows(
    spark, bank, out
):
    dimension = CustomerDimension(out)
    first_load_dir = bank(
        bank_customers=[
            {"row_id": 10},
            {"row_id": 11, "customer_id": "C2"},
            {"customer_id": None},
        ]
    )
    initial_rows = collect_sorted_rows(
        customer_dimension_upsert(spark, first_load_dir, out.path)
    )
    second_load_dir = bank(
        bank_customers=[
            {"row_id": 20, "region": None},
            {
                "row_id": 5,
                "customer_id": "C2",
                "region": "Stale",
                "load_date": "2025-01-01",
            },
            {"row_id": 21, "customer_id": "C3"},
        ]
    )
    with stopped_before_publishing("customer_dimension"):
        customer_dimension_upsert(spark, second_load_dir, out.path)
    assert collect_sorted_rows(dimension.read()) == initial_rows

    for data_dir in (second_load_dir, first_load_dir):
        merged_df = customer_dimension_upsert(spark, data_dir, out.path)
        assert collect_sorted_rows(
            merged_df, "customer_id", "customer_key", "region", "first_load_date"
        ) == [
            ("C1", initial_rows[0][0], None, date(2026, 1, 16)),
            ("C2", initial_rows[1][0], "North", date(2025, 1, 1)),
            ("C3", 21, "North", date(2026, 1, 16)),
        ]
    assert counts(dimension.table, "inserted", "updated", "rejected") == [
        (2, 0, 1),
        (1, 2, 0),
        (0, 0, 1),
    ]


def test_balance_upsert_handles_out_of_order_and_replayed_loads(spark, bank, out):
    original_dir = bank(
        balance_snapshots=[
            {"row_id": 1, "closing_balance": None},
            {"row_id": 2, "snapshot_date": None},
        ]
    )
    restatement_dir = bank(balance_snapshots=[{"row_id": 3, "closing_balance": 7}])
    for data_dir in (restatement_dir, original_dir, original_dir):
        history_df = balance_snapshot_upsert(spark, data_dir, out.path)
    assert collect_sorted_rows(
        history_df, "closing_balance", "first_reported_balance", "restated", "row_id"
    ) == [(7, None, True, 3)]
    assert collect_sorted_rows(
        BalanceHistory(out).quarantine.read(), "row_id", "reason"
    ) == [(2, "no_date")]


def test_change_kind_is_relative_to_initial_version_after_multiple_refreshes(
    spark, bank, out
):
    tables = {
        "bank_customers": [{}],
        "bank_accounts": [{}],
        "bank_transactions": [{"amount": 30}],
    }
    for run_number in (1, 2):
        refreshed_df = incremental_cashflow_refresh(
            spark,
            bank(
                **tables, landing_lines=make_landing_lines("a", line(f"N{run_number}"))
            ),
            out.path,
        )
    assert collect_sorted_rows(
        refreshed_df, "year_month", "inflows", "change_kind"
    ) == [
        ("2026-01", 30, "unchanged"),
        ("2026-07", 20, "inserted"),
    ]


def test_unstamped_imports_can_be_upserted_sequentially(spark, tmp_path, out):
    deliveries = [
        [{}, {"customer_id": "C2"}],
        [{"customer_id": "C3"}, {"customer_id": "C2", "region": "South"}],
    ]
    for customers in deliveries:
        import_extracts(
            spark,
            write_csv_extracts(tmp_path, bank_customers=customers),
            (out / "raw").path,
            stamped=False,
        )
        merged_df = customer_dimension_upsert(spark, (out / "raw").path, out.path)
    assert collect_sorted_rows(merged_df, "customer_key", "customer_id", "region") == [
        (1, "C1", "North"),
        (2, "C2", "South"),
        (3, "C3", "North"),
    ]


@pytest.mark.parametrize(
    ("upsert", "table", "other_row"),
    [
        (customer_dimension_upsert, "bank_customers", {"customer_id": "C3"}),
        (customer_dimension_upsert, "bank_customers", {"region": None}),
        (balance_snapshot_upsert, "balance_snapshots", {"closing_balance": 7}),
    ],
)
def test_upsert_rejects_load_with_conflicting_row_ids(
    spark, bank, out, upsert, table, other_row
):
    upsert(spark, bank(**{table: [{}]}), out.path)
    with pytest.raises(
        ChecksFailed, match="1 row ids of this load belong to other stored rows"
    ):
        upsert(spark, bank(**{table: [other_row]}), out.path)

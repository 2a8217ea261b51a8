"""Streaming job tests, including recovery from failures between writes in a micro-batch. All data is synthetic."""

import os
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from cashweir.plans.landing import HEADER, landing_schema_enforcement
from cashweir.sources import landed_files
from cashweir.sources.schemas import BALANCE_SNAPSHOTS, LOAN_SNAPSHOTS, TRANSACTIONS
from cashweir.streaming.arrears import ArrearsAlerts, stream_arrears_alerts
from cashweir.streaming.cashflow import stream_daily_cashflow
from cashweir.streaming.landing import (
    BronzeIngest,
    LandingValidator,
    bronze_ingest,
    stream_landing_ingest,
)
from cashweir.streaming.reconciliation import stream_reconciliation
from cashweir.streaming.transactions import (
    TransactionCleaner,
    stream_clean_transactions,
)
from tests.banks import build_arrow_table, make_landing_lines, line
from tests.comparing import collect_sorted_rows
from tests.faults import stopped_before_publishing


class LandingDirectory:
    """A test input directory that assigns an increasing ``row_id`` to delivered rows."""

    def __init__(self, folder):
        self.folder = folder
        self.path = str(folder)
        self.arrived = 0
        folder.mkdir()

    def deliver(self, extract, *rows):
        rows_with_ids = [
            {"row_id": row_id, **row}
            for row_id, row in enumerate(rows, start=self.arrived)
        ]
        self.arrived += len(rows)
        (self.folder / extract.name).mkdir(exist_ok=True)
        pq.write_table(
            build_arrow_table(extract, rows_with_ids),
            self.folder / extract.name / f"{self.arrived}.parquet",
        )

    def reverse_ages(self, extract):
        """Reverse the order of file modification times so Spark reads the last delivery first."""
        for file in (self.folder / extract.name).iterdir():
            os.utime(file, (0, 1_780_000_000 - int(file.stem)))

    def land(self, file_name, *lines):
        (self.folder / file_name).write_text(
            "".join(f"{text}\n" for text in lines), encoding="utf-8"
        )


@pytest.fixture
def inbox(tmp_path):
    return LandingDirectory(tmp_path / "inbox")


def test_duplicates_are_dropped_regardless_of_lateness(spark, inbox, out):
    run_stream = partial(stream_clean_transactions, spark, inbox.path, out.path)
    inbox.deliver(
        TRANSACTIONS,
        {"transaction_id": "T1", "amount": 1},
        {"transaction_id": "T1", "amount": 2},
    )
    run_stream()
    inbox.deliver(
        TRANSACTIONS,
        {"transaction_id": "T1", "amount": 3, "transaction_date": "2031-01-01"},
        {"transaction_id": "T0", "amount": 4, "transaction_date": "2001-01-01"},
        {"transaction_id": " ", "amount": 5},
    )
    with stopped_before_publishing("blank_ids"):
        run_stream()
    assert collect_sorted_rows(run_stream(), "transaction_id", "amount") == [
        ("T0", 4),
        ("T1", 1),
    ]
    assert collect_sorted_rows(TransactionCleaner(out).quarantine.read(), "amount") == [
        (5,)
    ]


def test_running_stream_ingests_file_only_after_final_rename(spark, inbox, out):
    job = LandingValidator(out, unfinished="_*")
    query = job.start(inbox.path)
    try:
        inbox.land("_a.csv", HEADER, line("T1"))
        job.catch_up(query, inbox.path)
        assert not job.accepted.batches()
        assert (out / "unfinished_files.json").read_json() == {"files": ["_a.csv"]}
        (inbox.folder / "_a.csv").rename(inbox.folder / "a.csv")
        job.catch_up(query, inbox.path)
    finally:
        query.stop()
    assert collect_sorted_rows(job.result()) == [("a.csv", "accepted", 1, 10)]


def test_daily_cashflow_deduplicates_and_tracks_late_transactions_separately(
    spark, bank, inbox, out
):
    run_stream = partial(
        stream_daily_cashflow,
        spark,
        bank(bank_customers=[{}], bank_accounts=[{}]),
        inbox.path,
        out.path,
    )
    future_transaction = {
        "transaction_id": "T2",
        "account_id": "unknown",
        "amount": 1,
        "transaction_date": "2099-01-01",
    }
    inbox.deliver(
        TRANSACTIONS, {"transaction_id": "T1", "amount": 10}, future_transaction
    )
    run_stream()
    inbox.deliver(
        TRANSACTIONS,
        {"transaction_id": "T1", "amount": 10},
        {"transaction_id": "T3", "amount": -4, "load_date": "2026-01-22"},
        {"transaction_id": "T4", "amount": -2, "load_date": "2026-01-23"},
    )
    with stopped_before_publishing("late_transactions"):
        run_stream()
    assert collect_sorted_rows(run_stream()) == [
        (date(2026, 1, 15), "North", 2, 10, 4, 1, -2),
        (date(2099, 1, 1), None, 1, 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet((out / "late_transactions").path), "transaction_id"
    ) == [("T4",)]


def test_reconciliation_updates_from_transaction_and_snapshot_streams(
    spark, bank, inbox, out
):
    run_stream = partial(
        stream_reconciliation, spark, bank(bank_accounts=[{}]), inbox.path, out.path
    )
    assert run_stream().isEmpty()
    inbox.deliver(BALANCE_SNAPSHOTS, {"closing_balance": 15})
    assert collect_sorted_rows(run_stream(), "difference", "status") == [(-15, "FAIL")]

    inbox.deliver(TRANSACTIONS, {"transaction_id": "T1", "amount": 10})
    with stopped_before_publishing("account_positions"):
        run_stream()
    inbox.deliver(
        TRANSACTIONS,
        {"transaction_id": "T1", "amount": 10},
        {"transaction_id": "T2", "amount": 5},
    )
    inbox.deliver(
        BALANCE_SNAPSHOTS, {"closing_balance": 1, "snapshot_date": "2026-05-31"}
    )
    assert collect_sorted_rows(run_stream(), "difference", "status") == [(0, "PASS")]


def test_alerts_are_raised_amended_and_withdrawn(spark, inbox, out):
    def make_snapshot(loan_id, month, days_past_due):
        return {
            "loan_id": loan_id,
            "snapshot_date": date(2026, month, 28),
            "days_past_due": days_past_due,
        }

    job = ArrearsAlerts(out)
    job.alerts.full_copy_every = job.snapshots.full_copy_every = 1
    run_stream = partial(job.run, inbox.path)
    inbox.deliver(
        LOAN_SNAPSHOTS,
        *[
            make_snapshot(loan_id, 3, 45)
            for loan_id in ("steady", "restated", "earlier", "preceded")
        ],
    )
    assert stream_arrears_alerts(spark, inbox.path, out.path).count() == 4
    updates = [
        make_snapshot("steady", 4, 75),
        make_snapshot("restated", 3, None),
        make_snapshot("earlier", 2, 30),
        make_snapshot("preceded", 2, 29),
    ]
    inbox.deliver(LOAN_SNAPSHOTS, *updates)
    with stopped_before_publishing("arrears_alerts"):
        run_stream()
    active_alerts = collect_sorted_rows(
        run_stream(), "loan_id", "days_past_due", "previous_days_past_due"
    )
    assert active_alerts == [
        ("earlier", 30, None),
        ("preceded", 45, 29),
        ("steady", 45, None),
    ]
    assert collect_sorted_rows(job.feed.latest(), "loan_id", "change") == [
        ("earlier", "raised"),
        ("earlier", "withdrawn"),
        ("preceded", "amended"),
        ("restated", "withdrawn"),
    ]


def test_bronze_ingests_each_file_exactly_once_and_unchanged(spark, inbox, out):
    run_stream = partial(bronze_ingest, spark, inbox.path, out.path)
    inbox.land("b é+.csv", "header", "", '"open', "")
    initial_rows = collect_sorted_rows(run_stream())
    inbox.land("a.csv", " padded ")
    with stopped_before_publishing("landing_lines.parquet"):
        run_stream()
    assert collect_sorted_rows(BronzeIngest(out).result()) == initial_rows

    run_stream()
    new_row, *existing_rows = collect_sorted_rows(run_stream())
    assert existing_rows == initial_rows and new_row[:3] == ("a.csv", 1, " padded ")
    assert [row[:3] for row in initial_rows] == [
        ("b é+.csv", *numbered_line)
        for numbered_line in enumerate(["header", "", '"open', ""], 1)
    ]
    assert (
        len({row[3] for row in initial_rows}) == 1 and new_row[3] > initial_rows[0][3]
    )
    assert sorted(file.name for file in inbox.folder.iterdir()) == ["a.csv", "b é+.csv"]


def test_each_data_line_is_routed_to_exactly_one_table(spark, inbox, out):
    run_stream = partial(stream_landing_ingest, spark, inbox.path, out.path)
    inbox.land("a.csv", HEADER, line("T1"), "", line("T1"))
    inbox.land("only header.csv", HEADER)
    with stopped_before_publishing("rejected_lines"):
        run_stream()
    inbox.land("b.csv", "another,header", line("T2"))
    assert collect_sorted_rows(run_stream()) == [
        ("a.csv", "accepted", 2, 20),
        ("a.csv", "bad_shape", 1, None),
        ("b.csv", "bad_header", 1, None),
    ]
    assert ("a.csv", 3, "") in collect_sorted_rows(
        LandingValidator(out).quarantine.read(), "file_name", "line_number", "line_text"
    )


def test_bronze_output_dir_is_readable_by_batch_jobs_and_rejects_other_streams(
    spark, inbox, out
):
    for name in ("b.csv", "a.csv"):
        inbox.land(name, HEADER, line(f"T of {name}"))
        bronze_ingest(spark, inbox.path, out.path)
    validated_df = landing_schema_enforcement(spark, out.path)
    assert collect_sorted_rows(validated_df, "row_id", "transaction_id") == [
        (2, "T of b.csv"),
        (4, "T of a.csv"),
    ]
    with pytest.raises(ValueError, match="belongs to BronzeIngest"):
        stream_landing_ingest(spark, inbox.path, out.path)


def test_files_are_ingested_unchanged_regardless_of_name(spark, bank, inbox, out):
    file_names = [
        "_b.csv",
        ".c.csv",
        "tx_2026-07-11T02:00.csv",
        "d[1]*{x}?.csv",
        "e 5%#.csv",
        "f._COPYING_",
        "not packed.gz",
    ]
    files = {name: [HEADER, line(f"T{i}")] for i, name in enumerate(file_names)}
    files |= {
        name: [f"\ufeff{HEADER}", f"\ufeff{line('T')}"]
        for name in ("marked.csv", "_marked.csv")
    }
    for name, lines in files.items():
        inbox.land(name, *lines)

    bronze_df = bronze_ingest(spark, inbox.path, (out / "bronze").path).drop(
        "ingested_at"
    )
    assert collect_sorted_rows(bronze_df) == sorted(
        (name, *numbered_line)
        for name, lines in files.items()
        for numbered_line in enumerate(lines, 1)
    )

    landing_rows = [
        row
        for name, (header, *lines) in files.items()
        for row in make_landing_lines(name, *lines, header=header)
    ]
    batch_df = landing_schema_enforcement(
        spark, bank(landing_lines=landing_rows)
    ).fillna("accepted", "reject_reason")
    streamed_df = stream_landing_ingest(spark, inbox.path, (out / "validated").path)
    assert collect_sorted_rows(
        streamed_df, "file_name", "outcome"
    ) == collect_sorted_rows(batch_df, "file_name", "reject_reason")


def test_backlog_is_processed_in_bounded_batches(spark, inbox, out, monkeypatch):
    monkeypatch.setattr(landed_files, "FILES_PER_PAGE", 2)
    for i in range(5):
        inbox.land(f"{i}.csv", str(i))
    assert collect_sorted_rows(
        bronze_ingest(spark, inbox.path, out.path), "line_text"
    ) == [(str(i),) for i in range(5)]
    assert BronzeIngest(out).bronze.batches() == [0, 1, 2]


def test_duplicate_read_before_original_in_backlog_is_dropped(
    spark, bank, inbox, out, monkeypatch
):
    monkeypatch.setattr("cashweir.streaming.job.BYTES_PER_TRIGGER", 1)
    inbox.deliver(TRANSACTIONS, {"transaction_id": "T1", "amount": 1})
    inbox.deliver(
        TRANSACTIONS,
        {"transaction_id": "T1", "amount": 20},
        {"transaction_id": "T2", "amount": 300},
    )
    inbox.deliver(BALANCE_SNAPSHOTS, {"closing_balance": 301})
    inbox.reverse_ages(TRANSACTIONS)

    cleaner = TransactionCleaner(out / "cleaned")
    assert collect_sorted_rows(cleaner.run(inbox.path), "transaction_id", "amount") == [
        ("T1", 1),
        ("T2", 300),
    ]
    assert [
        collect_sorted_rows(cleaner.silver.read([batch_id]), "amount")
        for batch_id in cleaner.silver.batches()
    ] == [[(300,)], [(1,)]]
    reconciled_df = stream_reconciliation(
        spark, bank(bank_accounts=[{}]), inbox.path, (out / "reconciled").path
    )
    assert collect_sorted_rows(reconciled_df, "net_movement", "status") == [
        (301, "PASS")
    ]


def test_restatement_read_before_original_snapshot_in_backlog_takes_precedence(
    spark, inbox, out, monkeypatch
):
    monkeypatch.setattr("cashweir.streaming.job.BYTES_PER_TRIGGER", 1)
    for dpd_by_loan in ({"cured": 45, "fallen": 0}, {"cured": 0, "fallen": 60}):
        inbox.deliver(
            LOAN_SNAPSHOTS,
            *[
                {"loan_id": loan_id, "days_past_due": dpd}
                for loan_id, dpd in dpd_by_loan.items()
            ],
        )
    inbox.reverse_ages(LOAN_SNAPSHOTS)
    assert collect_sorted_rows(
        stream_arrears_alerts(spark, inbox.path, out.path), "loan_id", "days_past_due"
    ) == [("fallen", 60)]
    assert ArrearsAlerts(out).feed.batches() == [0, 1]


def test_reconciliation_includes_earlier_transactions_for_late_arriving_account(
    spark, bank, inbox, out
):
    inbox.deliver(TRANSACTIONS, {"amount": 10})
    inbox.deliver(BALANCE_SNAPSHOTS, {"closing_balance": 10})
    assert stream_reconciliation(spark, bank(), inbox.path, out.path).isEmpty()
    reconciled_df = stream_reconciliation(
        spark, bank(bank_accounts=[{}]), inbox.path, out.path
    )
    assert collect_sorted_rows(reconciled_df, "net_movement", "status") == [
        (10, "PASS")
    ]

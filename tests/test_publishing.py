"""Test the outputs and rerun behaviour of jobs that write and release full tables."""

import csv
from pathlib import Path

import pytest

from cashweir.crosscheck import SqlCatalog
from cashweir.errors import ChecksFailed
from cashweir.jobs.brief import executive_risk_brief
from cashweir.jobs.gold_views import VIEWS, gold_views_refresh, query_views
from cashweir.jobs.lakehouse import Lakehouse, lakehouse_refresh
from cashweir.jobs.quality_report import data_quality_report
from cashweir.jobs.release import (
    current_release,
    deployment_checks,
    evaluate_release_gates,
    star_reporting_release,
)
from cashweir.jobs.snapshot import silver_snapshot
from cashweir.models.validation import score_backtest
from cashweir.plans.cashflow import customer_monthly_cashflow
from cashweir.plans.executive import get_latest_customer_scores
from cashweir.plans.silver import clean
from cashweir.sources.tables import read_raw, store
from tests.banks import STANDARD_BANDS
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.frames import get_physical_plan

SQL = SqlCatalog()
VALID_TABLES = {
    "bank_customers": [{}],
    "bank_accounts": [{}],
    "loan_snapshots": [{}],
    "risk_bands": STANDARD_BANDS,
}


def read(location):
    return location.spark.read.parquet(location.path)


def test_star_schema_release_excludes_rejected_customers_and_requires_reconciliation(
    spark, bank, out
):
    owners = [
        {},
        {"customer_id": "C2", "account_id": "A2", "loan_id": "L2", "full_name": None},
    ]
    tables = dict.fromkeys(
        ["bank_customers", "bank_accounts", "loan_snapshots"], owners
    )
    tables |= {
        "risk_bands": STANDARD_BANDS,
        "bank_transactions": [{**owner, "amount": 5} for owner in owners],
    }
    session = spark.newSession()
    results_df = star_reporting_release(
        session, bank(**tables, balance_snapshots=[{"closing_balance": 5}]), out.path
    )
    assert collect_sorted_rows(results_df.select("released").distinct()) == [(True,)]
    initial_release = current_release(out)

    with pytest.raises(ChecksFailed, match="^failed_reconciliations: 1$"):
        star_reporting_release(
            session,
            bank(**tables, balance_snapshots=[{}]),
            out.path,
            fail_on_checks=True,
        )
    assert current_release(out) == initial_release
    assert collect_sorted_rows(
        read(out / "checks" / "failed_reconciliations"), "account_id"
    ) == [("A1",)]
    assert collect_sorted_rows(session.table("balance_reconciliation"), "status") == [
        ("PASS",)
    ]
    for view in ("customer_monthly_cashflow", "customer_risk_ranking"):
        assert collect_sorted_rows(session.table(view), "customer_id") == [("C1",)]


def test_views_match_reference_sql_and_reflect_table_updates(spark, awkward_bank, out):
    session = spark.newSession()
    gold_views_refresh(session, awkward_bank, out.path)
    for view in VIEWS:
        assert_matches_sql(
            session.sql(f"SELECT * FROM {view}"), SQL[view], awkward_bank
        )

    store(read(out / "customers").where("customer_id = 'C0'"), out / "customers")
    assert collect_sorted_rows(
        session.table("customer_risk_ranking"), "customer_id", "risk_rank_dense"
    ) == [("C0", 1)]
    store(read(out / "accounts").limit(0), out / "accounts")
    assert session.table("balance_reconciliation").isEmpty()


def test_all_release_gates_fail_on_invalid_data(spark, bank):
    invalid_tables = {
        "bank_transactions": [{}],
        "balance_snapshots": [{"closing_balance": 1}],
        "risk_bands": [],
    }
    raw = read_raw(
        spark,
        bank(
            **VALID_TABLES | invalid_tables | {"bank_accounts": [{"customer_id": None}]}
        ),
    )
    silver = clean(raw)
    silver_with_duplicates = silver.replace(
        transactions=silver.transactions.unionByName(silver.transactions)
    )
    gates_df = evaluate_release_gates(
        silver_with_duplicates, get_latest_customer_scores(silver), raw.risk_bands
    )
    assert (
        collect_sorted_rows(gates_df, "failures", "status", "released")
        == [(1, "FAIL", False)] * 4
    )


def test_failed_gate_leaves_the_previous_release_in_place(spark, bank, out):
    assert current_release(out) is None
    assert all(
        row.released
        for row in deployment_checks(spark, bank(**VALID_TABLES), out.path).collect()
    )
    initial_release = current_release(out)

    orphan_data_dir = bank(
        **VALID_TABLES | {"bank_accounts": [{"customer_id": "nobody"}]}
    )
    with pytest.raises(ChecksFailed, match="^orphan_accounts: 1$"):
        deployment_checks(spark, orphan_data_dir, out.path, fail_on_checks=True)
    assert current_release(out) == initial_release
    assert collect_sorted_rows(read(initial_release / "accounts"), "customer_id") == [
        ("C1",)
    ]
    summary_df = query_views(
        spark.newSession(),
        initial_release.path,
        "SELECT region, customers FROM executive_risk_summary",
    )
    assert collect_sorted_rows(summary_df) == [("North", 1)]
    assert collect_sorted_rows(
        read(out / "deployment_checks").where("status = 'FAIL'")
    ) == [("orphan_accounts", 1, "FAIL", False)]
    assert (
        read(out / "top_50_risk").count()
        == read(out / "band_distribution").count()
        == 1
    )


def test_resumed_refresh_reuses_its_bronze_tables(spark, awkward_bank, empty_bank, out):
    def interrupt_silver_stage(table_name, _):
        if table_name == "clean_transactions":
            raise InterruptedError(table_name)

    lakehouse = Lakehouse(out)
    with pytest.raises(InterruptedError):
        lakehouse.refresh(
            read_raw(spark, awkward_bank), "monday", audit=interrupt_silver_stage
        )
    assert not lakehouse.table("clean_transactions").batches()

    run_log = lakehouse_refresh(spark, empty_bank, out.path, "monday").collect()
    resumed_tables = {row.table_name for row in run_log if row.attempt == 2}
    assert [row.times_published for row in run_log] == [1] * 10
    assert len(resumed_tables) == 4 and "clean_customers" not in resumed_tables
    for table_name in resumed_tables:
        assert_matches_sql(
            lakehouse.table(table_name).latest(), SQL[table_name], awkward_bank
        )

    lakehouse_refresh(spark, empty_bank, out.path, "tuesday")
    assert lakehouse.table("customer_risk_profile").latest().isEmpty()


def test_brief_is_sorted_by_rank_and_excludes_customer_names(
    shuffling_spark, sample_bank, out
):
    extract_df = executive_risk_brief(shuffling_spark, sample_bank, out.path)

    def read_csv_output(name):
        files = sorted(Path(out.path, name).glob("*.csv"))
        return [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]

    ranks = [int(row["risk_rank"]) for row in read_csv_output("top_risk_extract")]
    assert ranks == list(range(1, extract_df.count() + 1)) and len(ranks) > 1
    assert sum(int(row["loans"]) for row in read_csv_output("top_risk_summary")) == len(
        ranks
    )
    assert not any(
        "full_name" in row
        for row in read_csv_output("top_risk_extract")
        + read_csv_output("top_risk_summary")
    )


def test_reports_run_on_a_snapshot_without_deduplicating_again(
    spark, awkward_bank, out
):
    silver_snapshot(spark, awkward_bank, out.path)
    assert "transaction_id" not in get_physical_plan(
        customer_monthly_cashflow(spark, out.path)
    )
    for report in (customer_monthly_cashflow, score_backtest):
        assert_matches_sql(report(spark, out.path), SQL[report.__name__], awkward_bank)


def test_snapshot_rejects_output_directory_containing_raw_tables(spark, empty_bank):
    with pytest.raises(ValueError, match="holds raw tables"):
        silver_snapshot(spark, empty_bank, empty_bank)

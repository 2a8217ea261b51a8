"""Tests for the CSV ingestion jobs, using synthetic bank data with one injected defect of each type."""

import shutil
from decimal import Decimal

import pytest

from cashweir.errors import ChecksFailed
from cashweir.jobs.csv_import import import_extracts
from cashweir.jobs.processed_model import (
    processed_model_build,
    read_processed,
    semantic_model_refresh,
)
from cashweir.jobs.release import deployment_checks
from cashweir.jobs.silver_load import bronze_to_silver
from cashweir.sources.csv_files import store_csv
from cashweir.sources.location import Location
from cashweir.sources.schemas import CORE_EXTRACTS, RISK_BANDS
from cashweir.sources.tables import read_table
from tests.banks import STANDARD_BANDS, build_arrow_table, write_csv_extracts
from tests.comparing import collect_sorted_rows

NAME = ' Made "Up", \\ Ünal\nthe Second '
CUSTOMERS, POSTINGS_EACH = 1000, 60


@pytest.fixture(scope="module")
def extracts(tmp_path_factory):
    """Write CSV extracts with one reconciled account and one loan per customer. Risk increases with customer number."""
    id_rows = [
        {"customer_id": f"C{n}", "account_id": f"A{n}", "loan_id": f"L{n}"}
        for n in range(CUSTOMERS)
    ]
    transactions = [
        {**ids, "transaction_id": f"{ids['account_id']}-{n}", "amount": (3, -1)[n % 2]}
        for ids in id_rows
        for n in range(POSTINGS_EACH)
    ]
    transactions[9]["category"] = ""
    return write_csv_extracts(
        tmp_path_factory.mktemp("extracts"),
        bank_customers=[
            *({**ids, "full_name": NAME} for ids in id_rows),
            {"customer_id": ""},
        ],
        bank_accounts=id_rows,
        bank_loans=[
            {**ids, "utilisation_ratio": Decimal(n) / 500}
            for n, ids in enumerate(id_rows)
        ],
        bank_transactions=[*transactions, {**transactions[4], "amount": 999}],
        balance_snapshots=[
            {**ids, "closing_balance": POSTINGS_EACH} for ids in id_rows
        ],
    )


@pytest.fixture(scope="module")
def processed(spark, extracts, tmp_path_factory):
    processed_dir = Location(spark, str(tmp_path_factory.mktemp("processed")))
    return processed_dir, collect_sorted_rows(
        processed_model_build(spark, extracts, processed_dir.path, stamped=False)
    )


def test_silver_load_writes_five_tables_and_passes_checks(spark, extracts, out):
    reconciliation_df = bronze_to_silver(
        spark, extracts, out.path, CUSTOMERS, stamped=False
    )
    assert collect_sorted_rows(reconciliation_df.groupBy("status").count()) == [
        ("PASS", CUSTOMERS)
    ]
    assert (out / "silver_checks.json").read_json()["passed"]
    assert (
        collect_sorted_rows(
            spark.read.parquet((out / "dim_customer").path), "full_name"
        )
        == [(NAME,)] * CUSTOMERS
    )
    assert {
        "dim_account",
        "fact_transaction",
        "fact_balance_snapshot",
        "balance_reconciliation",
    } < set(out.children())


def test_silver_load_reports_failed_checks_and_retains_output(spark, tmp_path, out):
    input_dir = write_csv_extracts(
        tmp_path, bank_accounts=[{}], balance_snapshots=[{"closing_balance": 1}]
    )
    with pytest.raises(
        ChecksFailed, match="unexpected_customer_count: 2, failed_reconciliations: 1"
    ):
        bronze_to_silver(
            spark, input_dir, out.path, expected_customers=2, stamped=False
        )
    assert collect_sorted_rows(
        spark.read.parquet((out / "balance_reconciliation").path), "difference"
    ) == [(-1,)]


def test_quality_report_counts_injected_defects(processed):
    report = (processed[0] / "data_quality_report.json").read_json()
    assert report.pop("run_timestamp_utc").endswith("+00:00")
    assert report == {
        "raw_customer_rows": 1001,
        "valid_customers": 1000,
        "raw_transaction_rows": 60001,
        "clean_transaction_rows": 60000,
        "blank_transaction_ids": 0,
        "duplicate_transactions_removed": 1,
        "missing_categories_imputed": 1,
        "reconciliation_failures": 0,
        "top_5pct_customers": 50,
    }


def test_processed_model_build_is_idempotent(spark, extracts, processed):
    processed_dir, totals = processed
    assert ("fact_transaction", 60000, 60000) in totals and len(totals) == 8
    assert (
        collect_sorted_rows(
            processed_model_build(spark, extracts, processed_dir.path, stamped=False)
        )
        == totals
    )
    profile = collect_sorted_rows(
        read_processed(processed_dir, "customer_risk_profile"), "risk_rank", "full_name"
    )
    assert profile == [(rank + 1, NAME) for rank in range(CUSTOMERS)]


def test_semantic_model_refresh_writes_measures_and_rejects_duplicate_dimension_keys(
    spark, processed, out
):
    processed_dir = Location(
        spark, shutil.copytree(processed[0].path, (out / "copy").path)
    )
    semantic_model_refresh(spark, processed_dir.path, out.path)
    measures_df = spark.read.parquet((out / "measure_values").path)
    assert collect_sorted_rows(
        measures_df, "total_customers", "inflows", "outflows", "model_status"
    ) == [(1000, 90000, 30000, "PASS")]

    accounts_df = read_processed(processed_dir, "dim_account")
    store_csv(accounts_df.unionByName(accounts_df), processed_dir / "dim_account")
    with pytest.raises(ChecksFailed, match="account_id is not a key"):
        semantic_model_refresh(spark, processed_dir.path, out.path)


def test_imported_extracts_pass_deployment_checks(spark, extracts, out):
    import_extracts(spark, extracts, (out / "raw").path, stamped=False)
    checks_df = deployment_checks(spark, (out / "raw").path, out.path)
    assert collect_sorted_rows(checks_df, "failures", "released") == [(0, True)] * 4
    assert spark.read.parquet((out / "top_50_risk").path).count() == 50
    expected_bands = [
        tuple(band.values())
        for band in build_arrow_table(RISK_BANDS, STANDARD_BANDS).to_pylist()
    ]
    assert (
        collect_sorted_rows(read_table(spark, (out / "raw").path, RISK_BANDS))
        == expected_bands
    )


def test_import_round_trips_except_empty_strings_become_null(spark, awkward_bank, out):
    for extract in CORE_EXTRACTS:
        store_csv(read_table(spark, awkward_bank, extract), out / extract.csv_name)
    import_extracts(spark, out.path, out.path)
    for extract in CORE_EXTRACTS:
        expected_df = read_table(spark, awkward_bank, extract).replace("", None)
        assert collect_sorted_rows(
            read_table(spark, out.path, extract)
        ) == collect_sorted_rows(expected_df)

"""Bronze to Silver: load CSV extracts into cleaned and reconciled Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from cashweir.commands import command
from cashweir.errors import report_check_failures
from cashweir.operators.integrity import duplicated_ids
from cashweir.plans.reconciliation import filter_failures, reconcile
from cashweir.plans.silver import TRANSACTION_COLUMNS, Silver, clean_for_storing
from cashweir.session import run_concurrently
from cashweir.sources.csv_extracts import read_csv_extracts
from cashweir.sources.location import Location, write_run_metrics
from cashweir.sources.schemas import (
    ACCOUNTS,
    BALANCE_SNAPSHOTS,
    CUSTOMERS,
    TRANSACTIONS,
)
from cashweir.sources.tables import store, store_all


@command
def bronze_to_silver(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    expected_customers: int,
    *,
    stamped: bool = True,
    fail_on_checks: bool = True,
) -> DataFrame:
    """Clean four CSV extracts, reconcile every account, write five Parquet tables and validate them.

    The tables and ``silver_checks.json`` are written even if checks fail, so that failures can be
    investigated. Malformed records go to ``bad_records``. Returns the reconciliation, or raises
    ``ChecksFailed`` if a check fails and ``fail_on_checks`` is set.
    """
    output = Location(spark, output_dir)
    raw = read_csv_extracts(Location(spark, input_dir), output, stamped=stamped)
    raw.build(
        spark,
        [
            extract.name
            for extract in (CUSTOMERS, ACCOUNTS, TRANSACTIONS, BALANCE_SNAPSHOTS)
        ],
    )
    cleaned = clean_for_storing(raw)
    tables = store_all(
        output,
        dim_customer=cleaned.customers,
        dim_account=cleaned.accounts,
        fact_transaction=cleaned.transactions.select(*TRANSACTION_COLUMNS),
        fact_balance_snapshot=cleaned.balance_snapshots,
    )
    stored = Silver(
        accounts=tables["dim_account"],
        transactions=tables["fact_transaction"],
        balance_snapshots=tables["fact_balance_snapshot"],
    )
    results = run_concurrently(
        spark,
        reconciliation=lambda: store(
            reconcile(stored, count_reversed=True), output / "balance_reconciliation"
        ),
        customers=tables["dim_customer"].count,
        repeated_ids=duplicated_ids(stored.transactions, "transaction_id").count,
    )
    failure_counts = {
        "unexpected_customer_count": abs(results["customers"] - expected_customers),
        "duplicate_transaction_ids": results["repeated_ids"],
        "failed_reconciliations": filter_failures(results["reconciliation"]).count(),
    }
    write_run_metrics(
        output,
        "silver_checks",
        passed=not any(failure_counts.values()),
        customers=results["customers"],
        **failure_counts,
    )
    report_check_failures(failure_counts, insist=fail_on_checks)
    return results["reconciliation"]

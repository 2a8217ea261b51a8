"""Export processed CSV tables for reporting tools and refresh the measures computed from them."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cashweir.commands import command
from cashweir.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE
from cashweir.functions.scoring import SCORE_TYPE
from cashweir.jobs.quality_report import compute_quality_metrics, write_quality_report
from cashweir.operators.integrity import require_unique
from cashweir.operators.stacking import compute_control_totals, union_with_label
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.calendar import calendar
from cashweir.plans.cashflow import preaggregate_postings_by_account
from cashweir.plans.facts import ReportModel
from cashweir.plans.landing import FIELD_TYPES
from cashweir.plans.measures import evaluate_measures
from cashweir.plans.profile import risk_profile
from cashweir.plans.reconciliation import reconcile
from cashweir.plans.silver import clean_for_storing
from cashweir.session import run_concurrently
from cashweir.sources.csv_extracts import read_csv_extracts
from cashweir.sources.csv_files import read_csv, store_csv
from cashweir.sources.location import Location
from cashweir.sources.schemas import (
    ACCOUNTS,
    BALANCE_SNAPSHOTS,
    CUSTOMERS,
    LOANS,
    RATE_TYPE,
    to_ddl,
)
from cashweir.sources.scratch import materialize
from cashweir.sources.tables import store
from cashweir.sources.warehouse import DIM_DATE


class TableSpec(NamedTuple):
    """A processed table's schema and the column summed for its control total."""

    columns: Mapping[str, str]
    control: str


# CSV files have no type information, so the writer and reader share these schemas.
PROCESSED_TABLES = {
    "dim_customer": TableSpec(CUSTOMERS.columns, "annual_income"),
    "dim_account": TableSpec(ACCOUNTS.columns, "opening_balance"),
    "dim_date": TableSpec(DIM_DATE.columns, "date_key"),
    "fact_loan_snapshot": TableSpec(LOANS.columns, "outstanding_balance"),
    "fact_transaction": TableSpec(FIELD_TYPES, "amount"),
    "fact_balance_snapshot": TableSpec(
        {**BALANCE_SNAPSHOTS.columns, "row_id": "bigint"}, "closing_balance"
    ),
    "customer_risk_profile": TableSpec(
        {
            "customer_id": "string",
            "full_name": "string",
            "region": "string",
            "segment": "string",
            "annual_income": MONEY_TYPE,
            "vulnerability_flag": "int",
            "loan_id": "string",
            "outstanding_balance": MONEY_TYPE,
            "utilisation_ratio": RATE_TYPE,
            "days_past_due": "int",
            "missed_payments_12m": "int",
            "annual_inflows": MONEY_TOTAL_TYPE,
            "annual_outflows": MONEY_TOTAL_TYPE,
            "affordability_ratio": "decimal(24,4)",
            "risk_score": SCORE_TYPE,
            "risk_band": "string",
            "recommended_action": "string",
            "risk_rank": "bigint",
            "top_5pct_flag": "int",
        },
        "risk_score",
    ),
    "balance_reconciliation": TableSpec(
        {
            "account_id": "string",
            "opening_balance": MONEY_TYPE,
            "net_movement": MONEY_TOTAL_TYPE,
            "calculated_closing_balance": MONEY_TOTAL_TYPE,
            "reported_closing_balance": MONEY_TYPE,
            "difference": MONEY_TOTAL_TYPE,
            "status": "string",
        },
        "difference",
    ),
}

# Maps each report model table to its processed source table and, for dimensions, its primary key.
MODEL_TABLES = {
    "customers": ("dim_customer", "customer_id"),
    "accounts": ("dim_account", "account_id"),
    "calendar": ("dim_date", "calendar_date"),
    "profile": ("customer_risk_profile", None),
    "transactions": ("fact_transaction", None),
    "reconciliation": ("balance_reconciliation", None),
    "balance_snapshots": ("fact_balance_snapshot", None),
    "loan_snapshots": ("fact_loan_snapshot", None),
}


def read_processed(folder: Location, table_name: str) -> DataFrame:
    """Read a processed table with its declared schema."""
    return read_csv(folder / table_name, to_ddl(PROCESSED_TABLES[table_name].columns))


def import_model(folder: Location) -> ReportModel:
    """Read the report model from processed tables. Raises on duplicate dimension keys, which would fan out joins."""
    tables = {
        name: read_processed(folder, table_name)
        for name, (table_name, _) in MODEL_TABLES.items()
    }
    checks = {
        name: partial(require_unique, tables[name], key)
        for name, (_, key) in MODEL_TABLES.items()
        if key
    }
    run_concurrently(folder.spark, **checks)
    # The processed loan fact table is a single snapshot, as of the last calendar date.
    snapshot_columns = {
        "snapshot_date": tables["calendar"].agg(F.max("calendar_date")).scalar(),
        "row_id": lit(0),
    }
    loan_snapshots = tables["loan_snapshots"].withColumns(snapshot_columns)
    return ReportModel(
        **tables | {"book": tables["profile"], "loan_snapshots": loan_snapshots}
    )


@command
def processed_model_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    stamped: bool = True,
    period: Period = REPORTING_YEAR,
    compressed: bool = True,
) -> DataFrame:
    """Build eight processed CSV tables and the data quality report from five CSV extracts.

    Returns each table's row count and control total, computed from the written files. Malformed records go to
    ``bad_records``. Output is gzipped; disable ``compressed`` for tools that only read plain CSV.
    """
    output = Location(spark, output_dir)
    raw = read_csv_extracts(Location(spark, input_dir), output, stamped=stamped)
    cleaned = clean_for_storing(raw)
    # Several outputs read these, so materialize them on first use to deduplicate once. Transactions need no copy.
    shared_tables = ("customers", "accounts", "loans")
    silver = cleaned.replace(
        **{name: lambda name=name: materialize(cleaned[name]) for name in shared_tables}
    )
    preaggregated = preaggregate_postings_by_account(silver)

    def export(table_name: str, df: DataFrame) -> DataFrame:
        return store_csv(
            df.select(*PROCESSED_TABLES[table_name].columns),
            output / table_name,
            compressed=compressed,
        )

    written = run_concurrently(
        spark,
        dim_customer=lambda: export("dim_customer", silver.customers),
        dim_account=lambda: export("dim_account", silver.accounts),
        dim_date=lambda: export("dim_date", calendar(spark, period)),
        fact_loan_snapshot=lambda: export("fact_loan_snapshot", silver.loans),
        fact_transaction=lambda: export("fact_transaction", silver.transactions),
        fact_balance_snapshot=lambda: export(
            "fact_balance_snapshot", silver.balance_snapshots
        ),
        customer_risk_profile=lambda: export(
            "customer_risk_profile", risk_profile(preaggregated)
        ),
        balance_reconciliation=lambda: export(
            "balance_reconciliation", reconcile(preaggregated, count_reversed=True)
        ),
    )
    metrics = compute_quality_metrics(
        raw, silver, written["balance_reconciliation"], written["customer_risk_profile"]
    )
    write_quality_report(metrics, output)
    return union_with_label(
        "table_name",
        {
            name: compute_control_totals(df, PROCESSED_TABLES[name].control)
            for name, df in written.items()
        },
    )


@command
def semantic_model_refresh(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Import the processed CSV tables and write the unfiltered values of all seventeen measures."""
    return store(
        evaluate_measures(import_model(Location(spark, input_dir))),
        Location(spark, output_dir) / "measure_values",
    )

"""The four Gold views, defined over stored Silver tables or a stored star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from cashweir.commands import command
from cashweir.functions.dates import date_from_key
from cashweir.jobs.star_load import read_star
from cashweir.operators.joins import broadcast_if_small
from cashweir.operators.stacking import compute_control_totals, union_with_label
from cashweir.operators.survivors import first_per_key
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.cashflow import repartition_postings_by_account, monthly_cashflow
from cashweir.plans.executive import (
    CUSTOMER_SCORE_COLUMNS,
    get_latest_per_customer,
    rank_customers,
    build_regional_summary,
)
from cashweir.plans.history import MONTHLY_SCORE_COLUMNS, monthly_scores
from cashweir.plans.reconciliation import reconcile
from cashweir.plans.silver import (
    Silver,
    read_or_derive_silver,
    read_silver,
    store_silver,
)
from cashweir.sources.location import Location
from cashweir.sources.scratch import resolve_output_dir
from cashweir.sources.tables import Tables, store
from cashweir.sources.views import define_view
from cashweir.sources.warehouse import FACT_TRANSACTION

# Maps each view name to its control total column.
VIEWS = {
    "customer_monthly_cashflow": "net_cashflow",
    "customer_risk_ranking": "risk_score",
    "executive_risk_summary": "exposure",
    "balance_reconciliation": "difference",
}


def write_view_inputs(
    silver: Silver, folder: Location, period: Period = REPORTING_YEAR
) -> Silver:
    """Write the Silver tables that the views read, plus the ``monthly_scores`` derived from them."""
    cleaned_tables = store_silver(
        silver, ["customers", "accounts", "transactions", "balance_snapshots"], folder
    )
    scores_df = monthly_scores(silver.replace(**cleaned_tables), period).select(
        *MONTHLY_SCORE_COLUMNS
    )
    return Silver(
        **cleaned_tables, monthly_scores=store(scores_df, folder / "monthly_scores")
    )


def latest_scores_from_silver(silver: Silver) -> DataFrame:
    """Return each customer's latest stored score, joined with their region and segment."""
    customers_df = silver.customers.select("customer_id", "region", "segment")
    return (
        get_latest_per_customer(silver["monthly_scores"])
        .join(customers_df, "customer_id")
        .select(*CUSTOMER_SCORE_COLUMNS)
    )


def star_as_silver(star: Tables) -> Silver:
    """Adapt star schema tables to the Silver schema expected by the cash-flow and reconciliation plans."""
    snapshot_columns = {
        "snapshot_date": date_from_key("snapshot_date_key"),
        "row_id": col("balance_snapshot_key"),
    }
    return Silver(
        customers=star.star_dim_customer,
        accounts=star.star_dim_account,
        transactions=star.star_fact_transaction.withColumn(
            "transaction_date", date_from_key("date_key")
        ),
        balance_snapshots=star.star_fact_balance_snapshot.withColumns(snapshot_columns),
    )


def latest_scores_from_star(star: Tables) -> DataFrame:
    """Return the score and band of each customer's latest loan snapshot, omitting the customer if it has no band."""
    newest_first = desc("snapshot_date_key"), desc("loan_snapshot_key")
    latest_df = first_per_key(
        star.star_fact_loan_snapshot, ["customer_key"], *newest_first
    )
    customers_df = star.star_dim_customer.select("customer_key", "region", "segment")
    bands_df = broadcast_if_small(
        star.star_dim_risk_band.select("risk_band_key", "risk_band")
    )
    return (
        latest_df.join(customers_df, "customer_key")
        .join(bands_df, "risk_band_key")
        .select(*CUSTOMER_SCORE_COLUMNS)
    )


def create_views(folder: Location, period: Period = REPORTING_YEAR) -> Silver:
    """Create or replace the session's views over a stored star schema or the output of :func:`write_view_inputs`.

    The views are not materialized: each query reads the stored tables, even after this process overwrites one.
    Returns the underlying tables.
    """
    if (folder.settled() / FACT_TRANSACTION.name).exists():
        star = read_star(folder)
        silver = star_as_silver(star)
        latest_scores_df = latest_scores_from_star(star)
        cashflow_inputs = repartition_postings_by_account(silver)
    else:
        silver = cashflow_inputs = read_silver(folder)
        latest_scores_df = latest_scores_from_silver(silver)
    define_view(
        "customer_monthly_cashflow", monthly_cashflow(cashflow_inputs, period), folder
    )
    define_view("customer_risk_ranking", rank_customers(latest_scores_df), folder)
    define_view(
        "executive_risk_summary", build_regional_summary(latest_scores_df), folder
    )
    define_view("balance_reconciliation", reconcile(silver), folder)
    return silver


@command
def gold_views_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Write the Silver tables, create the four Gold views over them, and query each view by name.

    The views are session-scoped; use ``query_views`` to recreate them in a later session. Returns each view's row
    count and control total.
    """
    output_location = resolve_output_dir(spark, output_dir)
    write_view_inputs(read_or_derive_silver(spark, data_dir), output_location, period)
    create_views(output_location, period)
    return union_with_label(
        "view_name",
        {
            view: compute_control_totals(spark.table(view), control_col)
            for view, control_col in VIEWS.items()
        },
    )


@command
def query_views(
    spark: SparkSession, gold_dir: str, sql: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Run Spark SQL over the four views.

    ``gold_dir`` is the output folder of ``gold_views_refresh``, a stored star schema, or a release.
    """
    create_views(Location(spark, gold_dir), period)
    return spark.sql(sql)

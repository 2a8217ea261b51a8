"""Row-level security: report users see only the regions granted to them. A null region is never visible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, greatest, lit, when

from cashweir.commands import command
from cashweir.functions.columns import alias_columns
from cashweir.functions.dates import month_of
from cashweir.functions.money import total
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.facts import ReportModel, Selection, build_report_model
from cashweir.plans.grants import normalise_grants, filter_by_user_access
from cashweir.plans.measures import (
    CASHFLOW_MEASURES,
    MEASURES,
    RISK_MEASURES,
    aggregate_base_measures,
    build_measure_columns,
    get_base_aggregates,
)
from cashweir.plans.profile import build_ranked_profile, build_scored_book
from cashweir.plans.silver import Silver, read_or_derive_silver
from cashweir.sources.schemas import REGION_ACCESS
from cashweir.sources.scratch import materialize
from cashweir.sources.tables import read_table

EXAMPLE_USER = "analyst01@bank.example"
CARD_MEASURES = (
    "total_customers",
    "high_risk_customers",
    "high_risk_rate",
    "total_exposure",
    "exposure_30plus_dpd",
    "exposure_30plus_dpd_pct",
)


def build_cards_per_user(model: ReportModel, region_access_df: DataFrame) -> DataFrame:
    """Build each user's executive cards. Grants are joined to per-region aggregates rather than customer rows."""
    region_totals_df = aggregate_base_measures(
        model, CARD_MEASURES, Selection(["region"])
    )
    return (
        normalise_grants(region_access_df)
        .join(region_totals_df, "region", "left")
        .groupBy("user_principal")
        .agg(*alias_columns(get_base_aggregates(CARD_MEASURES)))
        .select("user_principal", *build_measure_columns(CARD_MEASURES))
    )


def compute_measures_per_user(
    model: ReportModel, region_access_df: DataFrame, period: Period
) -> DataFrame:
    """Compute all measures per user and month, plus a null-month row per user with no date filter."""
    exploded_months = explode(array(*map(lit, [None, *period.month_labels])))
    monthly_selection = Selection(
        ["region", "year_month"], {"year_month": period.month_labels}
    )
    cashflow_df = aggregate_base_measures(
        model, CASHFLOW_MEASURES, monthly_selection
    ).unionByName(
        aggregate_base_measures(model, CASHFLOW_MEASURES, Selection(["region"])),
        allowMissingColumns=True,
    )
    user_risk_df = normalise_grants(region_access_df).join(
        aggregate_base_measures(model, RISK_MEASURES, Selection(["region"])),
        "region",
        "left",
    )
    failure_count = aggregate_base_measures(
        model, ["reconciliation_failures"], Selection()
    ).scalar()
    return (
        user_risk_df.withColumn("year_month", exploded_months)
        .unionByName(
            normalise_grants(region_access_df).join(cashflow_df, "region"),
            allowMissingColumns=True,
        )
        .groupBy("user_principal", "year_month")
        .agg(*alias_columns(get_base_aggregates(RISK_MEASURES + CASHFLOW_MEASURES)))
        .withColumn("reconciliation_failures", failure_count)
        .select("user_principal", "year_month", *build_measure_columns(MEASURES))
    )


def with_monthly_postings(silver: Silver, period: Period) -> Silver:
    """Pre-aggregate postings to one inflow and one outflow per account and month, which suffices for monthly measures."""
    month_date = when(
        period.contains("transaction_date"),
        greatest(month_of("transaction_date"), lit(period.first_day)),
    )
    grain = [
        "account_id",
        month_date.alias("transaction_date"),
        "is_reversed",
        (col("amount") > 0).alias("is_inflow"),
    ]
    postings_df = silver.transactions.groupBy(*grain).agg(
        total("amount").alias("amount")
    )
    return silver.replace(transactions=materialize(postings_df))


@command
def entitled_profile_rows(
    spark: SparkSession, data_dir: str, user: str = EXAMPLE_USER
) -> DataFrame:
    """Return the risk profile rows that a user may see. Ranks remain bank-wide.

    User name matching ignores ASCII case. A user without grants gets no rows.
    """
    scored_book_df = build_scored_book(read_or_derive_silver(spark, data_dir)).select(
        "loan_id",
        "customer_id",
        "region",
        "segment",
        "outstanding_balance",
        "risk_score",
        "risk_band",
    )
    return filter_by_user_access(
        build_ranked_profile(scored_book_df),
        read_table(spark, data_dir, REGION_ACCESS),
        user,
    )


@command
def entitled_executive_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive cards as each report user would see them.

    One row per user, so that the grants can be checked before a report is published.
    """
    model = build_report_model(spark, read_or_derive_silver(spark, data_dir))
    return build_cards_per_user(model, read_table(spark, data_dir, REGION_ACCESS))


@command
def entitled_model_measures(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return all seventeen measures as each report user sees them, per month and with no month filter.

    The month filter affects only cash-flow measures. Scores, the top five percent and reconciliation remain bank-wide.
    Users with no visible data still get all their rows. ``measure_on_demand`` evaluates other groupings for one user.
    """
    model = build_report_model(
        spark,
        with_monthly_postings(read_or_derive_silver(spark, data_dir), period),
        period,
    )
    return compute_measures_per_user(
        model, read_table(spark, data_dir, REGION_ACCESS), period
    )

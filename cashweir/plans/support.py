"""Customer support reports: outreach lists and the customer drill-through view for staff."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct

from cashweir.commands import command
from cashweir.functions.money import (
    affordability_denominator,
    inflows,
    amount_or_zero,
    outflows,
    ratio,
    total,
)
from cashweir.functions.scoring import STRESSED_AFFORDABILITY, in_arrears, is_high_risk
from cashweir.period import REPORTING_YEAR, Period, month_start
from cashweir.plans.cashflow import (
    ROLLING_MONTHS,
    affordability,
    aggregate_customer_totals,
)
from cashweir.plans.profile import (
    rank_loans,
    build_ranked_profile,
    risk_sort_key,
    score_loans,
    build_scored_book,
)
from cashweir.plans.reconciliation import get_latest_snapshots
from cashweir.plans.silver import Silver, read_or_derive_silver
from cashweir.sources.scratch import materialize

ASSESSMENT_COLUMNS = ["risk_score", "risk_band", "recommended_action"]


def find_newly_stressed_borrowers(silver: Silver, as_of: date) -> DataFrame:
    """Find borrowers with no loan in arrears whose affordability ratio rose above 1.1 from one quarter to the next."""
    is_recent = Period.months_ending(as_of, ROLLING_MONTHS).contains("transaction_date")
    is_prior = Period.months_ending(
        month_start(as_of, -ROLLING_MONTHS), ROLLING_MONTHS
    ).contains("transaction_date")
    customers = aggregate_customer_totals(
        silver.replace(transactions=silver.transactions.where(is_recent | is_prior)),
        recent_in=inflows(is_recent),
        recent_out=outflows(is_recent),
        prior_in=inflows(is_prior),
        prior_out=outflows(is_prior),
    )
    borrowers = silver.loans.groupBy("customer_id").agg(
        total("outstanding_balance").alias("exposure"),
        count_if(in_arrears()).alias("loans_in_arrears"),
    )
    # Compare as decimals, because a double cannot represent a ratio of 1.1 exactly.
    is_stressed = (
        col("recent_out")
        > affordability_denominator("recent_in") * STRESSED_AFFORDABILITY
    )
    was_stressed = (
        col("prior_out")
        > affordability_denominator("prior_in") * STRESSED_AFFORDABILITY
    )
    return (
        customers.where(is_stressed & ~was_stressed)
        .join(borrowers.where(col("loans_in_arrears") == 0), "customer_id")
        .select(
            "customer_id",
            "region",
            "segment",
            ratio("prior_out", affordability_denominator("prior_in")).alias(
                "prior_ratio"
            ),
            ratio("recent_out", affordability_denominator("recent_in")).alias(
                "recent_ratio"
            ),
            "exposure",
        )
    )


def build_support_lists(scored_loans: DataFrame) -> DataFrame:
    """List vulnerable high-risk customers with their riskiest loan, ranked within each region."""
    riskiest_loan = min_by(
        struct("loan_id", "outstanding_balance", *ASSESSMENT_COLUMNS), risk_sort_key()
    )
    customers = (
        scored_loans.where(col("vulnerability_flag") == 1)
        .groupBy("customer_id", "region")
        .agg(
            riskiest_loan.alias("riskiest"),
            total("outstanding_balance").alias("exposure"),
        )
        .select("customer_id", "region", "riskiest.*", "exposure")
        .where(is_high_risk())
    )
    return rank_loans(customers, within=["region"]).select(
        "customer_id",
        "region",
        col("position").alias("list_position"),
        "loan_id",
        *ASSESSMENT_COLUMNS,
        "exposure"
    )


def build_customer_records(silver: Silver, as_of: date) -> DataFrame:
    """Build one record per customer. Accounts and loans are aggregated before joining to avoid fan-out."""
    in_last_quarter = Period.months_ending(as_of, ROLLING_MONTHS).contains(
        "transaction_date"
    )
    customers = materialize(
        affordability(silver, rolling_3m_net_cashflow=total("amount", in_last_quarter))
    )
    balances = (
        silver.accounts.join(
            get_latest_snapshots(silver.balance_snapshots), "account_id", "left"
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("account_count"),
            F.sum("closing_balance").alias("total_balance"),
        )
    )
    risk_columns = [
        "risk_score",
        "risk_band",
        "missed_payments_12m",
        "recommended_action",
    ]
    scored_loans = score_loans(silver.loans, customers).select(
        "customer_id", "loan_id", "outstanding_balance", *risk_columns
    )
    loan_summary = (
        build_ranked_profile(scored_loans)
        .groupBy("customer_id")
        .agg(
            count("*").alias("loan_count"),
            F.sum("outstanding_balance").alias("exposure"),
            F.min(struct("risk_rank", *risk_columns)).alias("riskiest"),
        )
    )
    return (
        customers.join(balances, "customer_id", "left")
        .join(loan_summary, "customer_id", "left")
        .fillna(0, ["account_count", "loan_count"])
        .select(
            "customer_id",
            "region",
            "segment",
            "vulnerability_flag",
            "account_count",
            amount_or_zero("total_balance").alias("total_balance"),
            "affordability_ratio",
            "savings_rate",
            "rolling_3m_net_cashflow",
            "loan_count",
            amount_or_zero("exposure").alias("exposure"),
            "riskiest.*",
        )
    )


@command
def emerging_affordability_stress(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_YEAR.last_day
) -> DataFrame:
    """Find borrowers who are not yet in arrears but have newly exceeded the affordability stress threshold.

    Compares the three months up to ``as_of`` with the previous three, so support can be offered before a payment is
    missed.
    """
    return find_newly_stressed_borrowers(read_or_derive_silver(spark, data_dir), as_of)


@command
def vulnerable_support_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build regional contact lists of vulnerable high-risk customers, ranked by support priority.

    Customers are ranked within their region by their riskiest loan; ``exposure`` covers all their scored loans.
    """
    return build_support_lists(
        build_scored_book(read_or_derive_silver(spark, data_dir))
    )


@command
def customer_drillthrough(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_YEAR.last_day
) -> DataFrame:
    """Return one record per customer summarising their accounts, balances, cash flow and riskiest loan.

    Customers without a scored loan are included, with null risk columns.
    """
    return build_customer_records(read_or_derive_silver(spark, data_dir), as_of)

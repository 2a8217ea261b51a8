"""Manual overrides of a customer's computed risk band."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, when

from cashweir.commands import command
from cashweir.functions.columns import first_matching_label
from cashweir.functions.scoring import BAND_NAMES
from cashweir.functions.text import is_blank
from cashweir.operators.skew import salted_lookup_join
from cashweir.operators.survivors import first_per_key
from cashweir.period import REPORTING_YEAR
from cashweir.plans.cashflow import affordability
from cashweir.plans.profile import score_loans
from cashweir.plans.silver import Silver, read_or_derive_silver
from cashweir.sources.schemas import BAND_OVERRIDES
from cashweir.sources.scratch import resolve_output_dir
from cashweir.sources.tables import read_table, store


def _invalid_override_reason() -> Column:
    return first_matching_label(
        {
            "not_approved": is_blank("approved_by"),
            "unknown_band": isnull("override_band")
            | ~col("override_band").isin(BAND_NAMES),
        }
    )


def get_active_overrides(overrides: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's latest valid, unexpired override decided by the end of ``as_of`` (UTC)."""
    end_of_day = datetime.combine(as_of + timedelta(days=1), time.min, UTC)
    is_unexpired = isnull("expires_on") | (col("expires_on") >= as_of)
    valid_overrides = overrides.where(
        _invalid_override_reason().isNull()
        & (col("decided_at") < end_of_day)
        & is_unexpired
    )
    return first_per_key(
        valid_overrides, ["customer_id"], desc("decided_at"), desc("override_id")
    )


def find_invalid_overrides(overrides: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the distinct overrides that fail validation, with the reason in ``defect``."""
    known_customers = customers.select("customer_id", lit(True).alias("known"))
    joined = salted_lookup_join(
        overrides.distinct(),
        known_customers,
        "customer_id",
        spread_by="override_id",
        how="left",
    )
    reason = coalesce(
        _invalid_override_reason(), when(isnull("known"), "unknown_customer")
    )
    return joined.select(*overrides.columns, reason.alias("defect")).dropna(
        subset="defect"
    )


def compute_effective_bands(
    silver: Silver, overrides: DataFrame, as_of: date
) -> DataFrame:
    """Return each scored loan with its model band, its effective band and the approver of any override."""
    borrowers = affordability(silver).join(
        get_active_overrides(overrides, as_of), "customer_id", "left"
    )
    return score_loans(silver.loans, borrowers).select(
        "loan_id",
        "customer_id",
        col("risk_band").alias("model_band"),
        coalesce("override_band", "risk_band").alias("effective_band"),
        "override_id",
        "approved_by",
    )


@command
def override_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the band overrides that need manual review: unapproved, or with an unknown band or customer."""
    return find_invalid_overrides(
        read_table(spark, data_dir, BAND_OVERRIDES),
        read_or_derive_silver(spark, data_dir).customers,
    )


@command
def effective_risk_band(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_YEAR.last_day,
) -> DataFrame:
    """Apply approved overrides and return both the model and effective bands. Write invalid overrides for review.

    Returns one row per scored loan. A customer's latest override active on ``as_of`` applies to all their loans.
    """
    store(
        override_review(spark, data_dir),
        resolve_output_dir(spark, output_dir) / "override_review",
    )
    return compute_effective_bands(
        read_or_derive_silver(spark, data_dir),
        read_table(spark, data_dir, BAND_OVERRIDES),
        as_of,
    )

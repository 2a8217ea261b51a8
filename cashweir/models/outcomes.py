"""Build labelled cases: monthly scores labelled with whether the loan later defaulted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when

from cashweir.commands import command
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.history import monthly_scores
from cashweir.plans.silver import read_or_derive_silver
from cashweir.sources.schemas import LOAN_DEFAULTS
from cashweir.sources.tables import read_table

HORIZON_DAYS = 180


def label_cases(
    scores: DataFrame, defaults: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add ``defaulted`` and ``days_to_default``, dropping snapshots on or after a loan's first default."""
    first_defaults = defaults.groupBy("loan_id").agg(
        F.min("default_date").alias("first_default")
    )
    days_to_default = datediff("first_default", "snapshot_date")
    return (
        scores.join(first_defaults, "loan_id", "left")
        .where(days_to_default.isNull() | (days_to_default > 0))
        .select(
            *scores.columns,
            when(days_to_default <= horizon_days, 1).otherwise(0).alias("defaulted"),
            when(days_to_default <= horizon_days, days_to_default).alias(
                "days_to_default"
            ),
        )
    )


def load_labelled_cases(
    spark: SparkSession, data_dir: str, period: Period, horizon_days: int
) -> DataFrame:
    """Build labelled cases from the raw tables in ``data_dir``, keeping all monthly score columns."""
    scores = monthly_scores(read_or_derive_silver(spark, data_dir), period)
    return label_cases(scores, read_table(spark, data_dir, LOAN_DEFAULTS), horizon_days)


def count_outcomes(cases: DataFrame, *group_cols: str) -> DataFrame:
    """Count the cases (``cases``) and defaults (``default_count``) in each group."""
    return cases.groupBy(*group_cols).agg(
        count("*").alias("cases"),
        count_if(col("defaulted") == 1).alias("default_count"),
    )


@command
def default_outcomes(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Label monthly scores with subsequent defaults, for score validation and model training.

    Returns one row per loan and month before the loan's first default. ``defaulted`` is 1 if that default occurred
    within ``horizon_days`` of the snapshot.
    """
    return load_labelled_cases(spark, data_dir, period, horizon_days).select(
        "loan_id",
        "year_month",
        "customer_id",
        "snapshot_date",
        "risk_score",
        "risk_band",
        "defaulted",
        "days_to_default",
    )

"""Risk band attribution. The score is a sum of points, so it decomposes exactly into its factors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, greatest, lag

from cashweir.commands import command
from cashweir.functions.columns import first_matching_label
from cashweir.functions.money import total
from cashweir.functions.scoring import (
    SCORE_TYPE,
    WEIGHTS,
    risk_band,
    risk_score,
    score_points,
)
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.cashflow import affordability
from cashweir.plans.history import monthly_scores, with_previous_band
from cashweir.plans.profile import score_loans
from cashweir.plans.silver import Silver, read_or_derive_silver

BEHAVIOURAL_FACTORS = [factor for factor in WEIGHTS if factor != "vulnerability"]


def compare_bands_without_vulnerability(silver: Silver) -> DataFrame:
    """Aggregate vulnerable customers' loans by region and risk band, with and without the vulnerability factor."""
    vulnerable_customers = affordability(silver).where(col("vulnerability_flag") == 1)
    return (
        score_loans(silver.loans, vulnerable_customers)
        .withColumn(
            "behaviour_score",
            risk_score([f"{factor}_points" for factor in BEHAVIOURAL_FACTORS]),
        )
        .groupBy(
            "region", risk_band("behaviour_score").alias("behaviour_band"), "risk_band"
        )
        .agg(count("*").alias("loans"), total("outstanding_balance").alias("exposure"))
    )


def find_band_downgrades(scores: DataFrame) -> DataFrame:
    """Return each loan's month-over-month band downgrades, with the factor whose points increased most.

    Ties are broken in favour of the factor with the higher weight.
    """
    loan_window = Window.partitionBy("loan_id").orderBy("snapshot_date")
    points = score_points("affordability_ratio")
    # Cast to decimal so floating-point error cannot break ties between equal increases.
    decimal_points = {
        factor: points[f"{factor}_points"].cast("decimal(18,6)")
        for factor in BEHAVIOURAL_FACTORS
    }
    factor_deltas = {
        factor: value - lag(value).over(loan_window)
        for factor, value in decimal_points.items()
    }
    score_delta = (col("risk_score") - lag("risk_score").over(loan_window)).cast(
        SCORE_TYPE
    )
    max_factor_delta = greatest(*BEHAVIOURAL_FACTORS)
    return (
        with_previous_band(scores)
        .withColumns({**factor_deltas, "score_rise": score_delta})
        .where((col("risk_band") != col("from_band")) & (col("score_rise") > 0))
        .select(
            "loan_id",
            "year_month",
            "customer_id",
            "from_band",
            col("risk_band").alias("to_band"),
            "score_rise",
            first_matching_label(
                {
                    factor: col(factor) == max_factor_delta
                    for factor in BEHAVIOURAL_FACTORS
                }
            ).alias("main_factor"),
            max_factor_delta.cast("double").alias("main_factor_rise"),
        )
    )


@command
def vulnerability_band_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many loans are in a higher risk band only because of the vulnerability flag.

    The flag exists to prioritise support. This shows who would be penalised if bands were used for other decisions.
    """
    return compare_bands_without_vulnerability(read_or_derive_silver(spark, data_dir))


@command
def band_worsening_reasons(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Report why each loan moved into a riskier band, for staff to review before contacting the customer."""
    return find_band_downgrades(
        monthly_scores(read_or_derive_silver(spark, data_dir), period)
    )

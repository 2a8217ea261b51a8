"""The risk profile: loan-level scores and ranks for the current loan book."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from cashweir.commands import command
from cashweir.functions.columns import ColumnOrName
from cashweir.functions.money import affordability_denominator, ratio
from cashweir.functions.scoring import (
    MAX_SCORE,
    SCORE_TYPE,
    SCORE_INPUTS,
    WEIGHTS,
    missing_score_input,
    recommended_action,
    risk_band,
    risk_score,
    score_points,
)
from cashweir.operators.ranking import (
    descending_sort_keys,
    is_in_first_ntile,
    rank_rows,
)
from cashweir.operators.skew import salted_lookup_join
from cashweir.plans.cashflow import affordability
from cashweir.plans.silver import Silver, read_or_derive_silver
from cashweir.sources.schemas import RISK_BANDS
from cashweir.sources.scratch import materialize, resolve_output_dir
from cashweir.sources.tables import read_table, store

# The top 5% is the first of 20 ntile buckets.
VENTILES = 20

LOAN_STATE_COLUMNS = [
    "outstanding_balance",
    "utilisation_ratio",
    "days_past_due",
    "missed_payments_12m",
]
BOOK_COLUMNS = [
    "customer_id",
    "full_name",
    "region",
    "segment",
    "annual_income",
    "vulnerability_flag",
    "loan_id",
    *LOAN_STATE_COLUMNS,
    "annual_inflows",
    "annual_outflows",
    "affordability_ratio",
    "risk_score",
    "risk_band",
    "recommended_action",
]


def with_score(loans: DataFrame, affordability_ratio: ColumnOrName) -> DataFrame:
    """Add each factor's points, ``risk_score`` and ``risk_band``. Score and band are null if any input is null."""
    points = score_points(affordability_ratio)
    return (
        loans.withColumns(points)
        .withColumn(
            "risk_score", when(missing_score_input().isNull(), risk_score(list(points)))
        )
        .withColumn("risk_band", risk_band("risk_score"))
    )


def score_loans(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Score the loans that have all inputs and a matching customer in ``borrowers``, the affordability table."""
    loans = loans.select("loan_id", "customer_id", *LOAN_STATE_COLUMNS)
    scorable_loans = salted_lookup_join(
        loans, borrowers, "customer_id", spread_by="loan_id"
    ).dropna(subset=SCORE_INPUTS)
    scored_loans = with_score(
        scorable_loans,
        ratio("annual_outflows", affordability_denominator("annual_inflows")),
    )
    return scored_loans.withColumn(
        "recommended_action", recommended_action("risk_band")
    )


def build_scored_book(silver: Silver) -> DataFrame:
    """Build the unranked risk profile, avoiding the cost of a ranking that most reports do not need."""
    return score_loans(silver.loans, affordability(silver)).select(*BOOK_COLUMNS)


def find_unscored_loans(silver: Silver) -> DataFrame:
    """Return the current loans excluded from the risk profile, each with the reason."""
    customers = silver.customers.select(
        "customer_id", "vulnerability_flag", lit(True).alias("known")
    )
    loans = salted_lookup_join(
        silver.loans, customers, "customer_id", spread_by="loan_id", how="left"
    )
    missing_input = concat(lit("missing_"), missing_score_input())
    reason = when(isnull("known"), "unknown_customer").otherwise(missing_input)
    return loans.select(
        "loan_id", "customer_id", "outstanding_balance", reason.alias("reason")
    ).dropna(subset="reason")


def risk_sort_key() -> Column:
    """Return an ascending sort key that puts loans in risk profile order, highest risk first."""
    return struct(
        -col("risk_score"),
        *descending_sort_keys("outstanding_balance"),
        "customer_id",
        "loan_id",
    )


def rank_loans(
    loans: DataFrame, within: Sequence[str] = (), amount: str | None = None
) -> DataFrame:
    """Rank scored loans in :func:`risk_sort_key` order; see ``rank_rows`` for the columns this adds."""
    tiebreakers = [
        *descending_sort_keys("outstanding_balance"),
        "customer_id",
        "loan_id",
    ]
    return rank_rows(
        materialize(loans),
        tiebreakers,
        score="risk_score",
        within=within,
        amount=amount,
    )


def build_ranked_profile(scored_loans: DataFrame) -> DataFrame:
    """Add the bank-wide ``risk_rank`` and ``top_5pct_flag`` to scored loans."""
    return rank_loans(scored_loans).select(
        *scored_loans.columns,
        col("position").alias("risk_rank"),
        is_in_first_ntile(VENTILES).cast("int").alias("top_5pct_flag"),
    )


def risk_profile(silver: Silver) -> DataFrame:
    """Build the scored and ranked risk profile."""
    return build_ranked_profile(build_scored_book(silver))


def with_band_from_bounds(scores: DataFrame, bands: DataFrame) -> DataFrame:
    """Add the band whose bounds contain ``risk_score``, using the lowest key if several match and nulls if none do.

    A score has only 1,001 possible values. Precomputing the band for each turns the range join into a hash join
    whose broadcast side has at most that many rows, regardless of the band table's size.
    """
    possible_scores = transform(
        sequence(lit(0), lit(MAX_SCORE * 10)),
        lambda tenths: (tenths / 10).cast(SCORE_TYPE),
    )
    band = struct("risk_band_key", "risk_band", "sort_order")
    band_lookup = (
        bands.withColumn("risk_score", explode(possible_scores))
        .where(col("risk_score").between(col("minimum_score"), col("maximum_score")))
        .groupBy("risk_score")
        .agg(F.min(band).alias("band"))
        .select("risk_score", "band.*")
    )
    return scores.join(broadcast(band_lookup), "risk_score", "left")


@command
def loan_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every current loan and show each factor's points. Write unscored loans to a separate table.

    Returns one row per scored loan. The points are unrounded so that each score can be audited.
    """
    silver = read_or_derive_silver(spark, data_dir)
    store(
        find_unscored_loans(silver),
        resolve_output_dir(spark, output_dir) / "unscored_loans",
    )
    points_cols = [f"{factor}_points" for factor in WEIGHTS]
    scored_loans = score_loans(silver.loans, affordability(silver))
    return scored_loans.select(
        "loan_id", "customer_id", *points_cols, "risk_score", "risk_band"
    )


@command
def unscored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current loans excluded from every risk report, with their exposure and the reason.

    A loan cannot be scored if its customer is unknown or one of the score's inputs is null.
    """
    return find_unscored_loans(read_or_derive_silver(spark, data_dir))


@command
def customer_risk_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ranked risk profile: each scored loan with its customer, band, action and top-5% flag.

    Loans are ranked by descending score, then descending balance, then ID, so ranks are unique. The top 5%
    is rounded up to a whole number of loans.
    """
    profile = risk_profile(read_or_derive_silver(spark, data_dir))
    return store(
        profile, resolve_output_dir(spark, output_dir) / "customer_risk_profile"
    )


@command
def risk_band_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current scores in the band table and flag mismatches with the scoring policy.

    Returns one row per scored loan, even where the table's bounds overlap or leave gaps.
    """
    scored_loans = build_scored_book(read_or_derive_silver(spark, data_dir))
    scores = scored_loans.select(
        "loan_id", "risk_score", col("risk_band").alias("policy_band")
    )
    return with_band_from_bounds(
        scores, read_table(spark, data_dir, RISK_BANDS)
    ).select(
        "loan_id",
        "risk_score",
        "risk_band_key",
        "risk_band",
        "sort_order",
        col("risk_band").eqNullSafe(col("policy_band")).alias("agrees"),
    )

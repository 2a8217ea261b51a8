"""Executive reports based on each customer's latest scored loan snapshot."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, dense_rank, desc, row_number

from cashweir.commands import command
from cashweir.functions.money import ratio, rounded_ratio, total
from cashweir.functions.scoring import in_arrears
from cashweir.operators.ranking import (
    descending_sort_keys,
    is_in_first_ntile,
    rank_rows,
    ntile_bucket,
)
from cashweir.operators.survivors import first_per_key
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.history import (
    get_scorable_customers,
    get_scorable_snapshots,
    with_monthly_score,
)
from cashweir.plans.profile import LOAN_STATE_COLUMNS, VENTILES
from cashweir.plans.silver import Silver, read_or_derive_silver
from cashweir.sources.schemas import RATE_TYPE
from cashweir.sources.scratch import materialize

REVIEW_LIST_LENGTH = 50
CUSTOMER_SCORE_COLUMNS = [
    "customer_id",
    "region",
    "segment",
    *LOAN_STATE_COLUMNS,
    "risk_score",
    "risk_band",
]


def get_latest_per_customer(loan_months: DataFrame) -> DataFrame:
    """Return each customer's latest monthly snapshot or score across all of their loans."""
    return first_per_key(
        loan_months, ["customer_id"], desc("snapshot_date"), desc("row_id")
    )


def get_latest_customer_scores(
    silver: Silver, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return each customer's latest monthly score, deduplicating first so only one snapshot is scored."""
    latest_snapshots = get_latest_per_customer(
        get_scorable_snapshots(silver, period)
    ).join(get_scorable_customers(silver, period), "customer_id")
    return with_monthly_score(latest_snapshots, period).select(*CUSTOMER_SCORE_COLUMNS)


def rank_customers(customer_scores: DataFrame) -> DataFrame:
    """Add the dense rank, ventile and top 5% flag to every customer score."""
    ranked = rank_rows(customer_scores, _tie_breakers(), score="risk_score")
    return _with_rank_columns(ranked).drop("position")


def build_review_list(
    customer_scores: DataFrame, limit: int = REVIEW_LIST_LENGTH
) -> DataFrame:
    """Return up to ``limit`` of the highest-ranked customers in the top 5%.

    Every customer ranked above a listed customer is also listed, so a top-k and a row count reproduce the
    global ranks without a full sort.
    """
    sort_keys = [desc("risk_score"), *_tie_breakers()]
    top_customers = customer_scores.orderBy(*sort_keys).limit(limit)
    ranked = top_customers.withColumns(
        {
            "position": row_number().over(Window.orderBy(*sort_keys)),
            "dense_rank": dense_rank()
            .over(Window.orderBy(desc("risk_score")))
            .cast("long"),
            "population": customer_scores.agg(count("*")).scalar(),
        }
    )
    review_list = _with_rank_columns(ranked.where(is_in_first_ntile(VENTILES)))
    return review_list.withColumnRenamed("position", "list_position")


def _tie_breakers() -> list[Column]:
    return [*descending_sort_keys("outstanding_balance"), col("customer_id")]


def _with_rank_columns(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        "position",
        *CUSTOMER_SCORE_COLUMNS,
        col("dense_rank").alias("risk_rank_dense"),
        ntile_bucket(VENTILES).alias("risk_ventile"),
        is_in_first_ntile(VENTILES).cast("int").alias("top_5pct_flag"),
    )


def build_regional_summary(customer_scores: DataFrame) -> DataFrame:
    """Aggregate customer count, exposure, mean score and arrears by region and risk band."""
    return customer_scores.groupBy("region", "risk_band").agg(
        count("*").alias("customers"),
        F.sum("outstanding_balance").alias("exposure"),
        ratio(F.sum("risk_score"), count("*")).alias("average_risk_score"),
        total("outstanding_balance", in_arrears()).alias("exposure_30plus_dpd"),
        rounded_ratio(count_if(in_arrears()), count("*"))
        .cast(RATE_TYPE)
        .alias("customer_arrears_rate"),
    )


def compute_band_ranges(customer_scores: DataFrame) -> DataFrame:
    """Compute each band's customer count and observed score range, numbering bands from the riskiest."""
    bands = customer_scores.groupBy("risk_band").agg(
        F.min("risk_score").alias("min_score"),
        F.max("risk_score").alias("max_score"),
        count("*").alias("customers"),
    )
    return bands.withColumn(
        "list_position", row_number().over(Window.orderBy(desc("min_score")))
    )


@command
def customer_risk_ranking(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Rank all customers by the score of their latest loan snapshot.

    Returns one row per customer. Equal scores share a dense rank, but the twenty ventiles are evenly sized,
    with ties broken by descending balance. The first ventile is the top five percent.
    """
    return rank_customers(
        materialize(
            get_latest_customer_scores(read_or_derive_silver(spark, data_dir), period)
        )
    )


@command
def top_50_risk(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """List the 50 highest-ranked customers in the top five percent for review at each release.

    Ranks and ventiles match the full ranking.
    """
    return build_review_list(
        materialize(
            get_latest_customer_scores(read_or_derive_silver(spark, data_dir), period)
        )
    )


@command
def executive_risk_summary(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Summarise customer count, exposure, mean score and arrears by region and risk band.

    Only the loan in each customer's latest snapshot is included. ``report_tie_out`` shows what this
    excludes.
    """
    return build_regional_summary(
        get_latest_customer_scores(read_or_derive_silver(spark, data_dir), period)
    )


@command
def band_distribution(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Report the customer count and observed score range of each risk band.

    A sanity check on the ranking: the ranges must not overlap, and no band should be unexpectedly large or small.
    """
    return compute_band_ranges(
        get_latest_customer_scores(read_or_derive_silver(spark, data_dir), period)
    )

"""Data exports for the executive risk brief. No output contains customer names."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cashweir.commands import command
from cashweir.functions.money import ratio, total
from cashweir.operators.ranking import is_in_first_ntile
from cashweir.plans.profile import VENTILES, rank_loans, build_scored_book
from cashweir.plans.silver import read_or_derive_silver
from cashweir.session import run_concurrently
from cashweir.sources.csv_files import store_csv
from cashweir.sources.scratch import materialize, resolve_output_dir

BRIEF_COLUMNS = [
    "loan_id",
    "customer_id",
    "region",
    "segment",
    "outstanding_balance",
    "days_past_due",
    "risk_score",
    "risk_band",
    "recommended_action",
]


def top_risk_extract(scored_loans_df: DataFrame) -> DataFrame:
    """Return the highest-risk five percent of scored loans, with cumulative exposure and its share of the total."""
    ranked_df = rank_loans(
        scored_loans_df.select(*BRIEF_COLUMNS), amount="outstanding_balance"
    )
    return ranked_df.where(is_in_first_ntile(VENTILES)).select(
        col("position").alias("risk_rank"),
        *BRIEF_COLUMNS,
        col("running_total").alias("cumulative_exposure"),
        ratio("running_total", "grand_total").alias("cumulative_share"),
    )


@command
def executive_risk_brief(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the highest-risk five percent in rank order, plus their loan count and exposure by region and band.

    Both outputs are CSV for use in a spreadsheet. The cumulative columns show how concentrated the exposure is.
    """
    output_location = resolve_output_dir(spark, output_dir)
    extract_df = materialize(
        top_risk_extract(build_scored_book(read_or_derive_silver(spark, data_dir)))
    )
    summary_df = extract_df.groupBy("region", "risk_band").agg(
        count("*").alias("loans"), total("outstanding_balance").alias("exposure")
    )
    run_concurrently(
        spark,
        extract=partial(
            store_csv,
            extract_df.orderBy("risk_rank"),
            output_location / "top_risk_extract",
        ),
        summary=partial(store_csv, summary_df, output_location / "top_risk_summary"),
    )
    return extract_df

"""Portfolio reports on the current loan book: arrears buckets, risk scatter bins and outcome rates by group."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
)

from cashweir.commands import command
from cashweir.functions.money import amount_or_zero, ratio, total
from cashweir.functions.scoring import (
    BAND_NAMES,
    DPD_BUCKETS,
    dpd_bucket,
    recommended_action,
)
from cashweir.plans.profile import build_scored_book
from cashweir.plans.silver import read_or_derive_silver

# Ratios at or above this value fall into the scatter plot's last bin.
SCATTER_AXIS_MAX = Decimal("2.0")


def build_arrears_waterfall(scored_loans: DataFrame) -> DataFrame:
    """Aggregate loans, customers and exposure by days-past-due bucket, including empty buckets."""
    bucket_totals = scored_loans.groupBy(
        dpd_bucket("days_past_due").alias("dpd_bucket")
    ).agg(
        count("*").alias("loans"),
        count_distinct("customer_id").alias("customers"),
        total("outstanding_balance").alias("exposure"),
    )
    buckets = scored_loans.sparkSession.tvf.posexplode(lit(DPD_BUCKETS)).toDF(
        "index", "dpd_bucket"
    )
    cumulative_window = Window.orderBy("index")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        buckets.join(bucket_totals, "dpd_bucket", "left")
        .fillna(0, ["loans", "customers"])
        .select(
            "dpd_bucket",
            (col("index") + 1).alias("bucket_order"),
            "loans",
            "customers",
            amount_or_zero("exposure").alias("exposure"),
            amount_or_zero(F.sum("exposure").over(cumulative_window)).alias(
                "cumulative_exposure"
            ),
            ratio(
                amount_or_zero("exposure"), F.sum("exposure").over(total_window)
            ).alias("exposure_share"),
        )
    )


def build_scatter_bins(scored_loans: DataFrame) -> DataFrame:
    """Aggregate loans and exposure per band into 0.1 by 0.1 bins of utilisation and affordability."""

    def bin_ratio(column: str) -> Column:
        return floor(least(column, lit(SCATTER_AXIS_MAX)), 1).cast("decimal(7,1)")

    return scored_loans.groupBy(
        bin_ratio("utilisation_ratio").alias("utilisation_from"),
        bin_ratio("affordability_ratio").alias("affordability_from"),
        "risk_band",
    ).agg(count("*").alias("loans"), total("outstanding_balance").alias("exposure"))


def count_loans_per_band(scores: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per group and band, including empty bands, with its ``loans`` and the total ``group_loans``."""
    band_counts = array(*[count_if(col("risk_band") == band) for band in BAND_NAMES])
    per_group = scores.groupBy(*group_cols).agg(
        count("*").alias("group_loans"),
        map_from_arrays(lit(BAND_NAMES), band_counts).alias("bands"),
    )
    return per_group.select(
        *group_cols, "group_loans", explode("bands").alias("risk_band", "loans")
    )


def compute_outcome_rates(scored_loans: DataFrame) -> DataFrame:
    """Compare each band's share of loans per region and segment with its share of the whole loan book."""
    band_window = Window.partitionBy("risk_band")
    return (
        count_loans_per_band(scored_loans, "region", "segment")
        .select(
            "region",
            "segment",
            "risk_band",
            recommended_action("risk_band").alias("recommended_action"),
            "loans",
            ratio("loans", "group_loans").alias("band_rate"),
            ratio(
                F.sum("loans").over(band_window), F.sum("group_loans").over(band_window)
            ).alias("overall_rate"),
        )
        .withColumn("rate_ratio", ratio("band_rate", "overall_rate"))
    )


@command
def exposure_by_dpd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk profile's exposure waterfall by days-past-due bucket.

    Always returns five rows. A customer with several loans may be counted in several buckets.
    """
    return build_arrears_waterfall(
        build_scored_book(read_or_derive_silver(spark, data_dir))
    )


@command
def risk_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin loans by utilisation and affordability so that the scatter plot scales to any number of loans.

    Each bin is labelled by its lower bounds. Ratios of 2 or more fall into the last bin.
    """
    return build_scatter_bins(build_scored_book(read_or_derive_silver(spark, data_dir)))


@command
def outcome_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of bands and recommended actions per region and segment with the whole loan book.

    A ``rate_ratio`` far from 1 means that a group gets a treatment much more or less often than others.
    """
    return compute_outcome_rates(
        build_scored_book(read_or_derive_silver(spark, data_dir))
    )

"""Approximate metrics from bounded-size sketches and histograms, avoiding large shuffles and sorts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from cashweir.commands import command
from cashweir.functions.columns import sum_counts_where, alias_columns
from cashweir.functions.dates import month_of, year_month
from cashweir.functions.money import MONEY_TYPE, is_effective_posting
from cashweir.functions.text import is_blank
from cashweir.operators.slicers import aggregate_grouping_sets
from cashweir.operators.stacking import union_with_label
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.cashflow import join_accounts_to_customers, get_customer_postings
from cashweir.plans.history import monthly_scores
from cashweir.plans.silver import (
    Silver,
    read_or_derive_silver,
    filter_postings_by_period,
)
from cashweir.sources.schemas import CORE_EXTRACTS, Extract
from cashweir.sources.scratch import resolve_output_dir
from cashweir.sources.tables import read_raw, store

# 2**14 HyperLogLog registers take 8 KB and give a standard error of 0.8 percent.
SKETCH_BITS = 14

# A KLL sketch is exact up to this many values. Above that, the rank error is typically 0.01 percent of the group size.
QUANTILE_SKETCH_SIZE = 12_000

SCORE_QUANTILES = {"median_score": Decimal("0.5"), "cutoff_score": Decimal("0.95")}
PAYMENT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def activity_sketches(silver: Silver, period: Period = REPORTING_YEAR) -> DataFrame:
    """Compute the posting count and a mergeable HyperLogLog sketch of active customers per month and region.

    Postings are pre-aggregated by account and month to avoid skew in the join.
    """
    return (
        filter_postings_by_period(silver.transactions, period)
        .groupBy("account_id", month_of("transaction_date").alias("month"))
        .count()
        .join(join_accounts_to_customers(silver), "account_id")
        .groupBy("month", "region")
        .agg(
            F.sum("count").alias("posting_count"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
        .select(
            year_month("month").alias("year_month"), "region", "posting_count", "sketch"
        )
    )


def build_active_customer_cube(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`activity_sketches` to every combination of the month and region dimensions."""
    measures = {
        "posting_count": sum_counts_where("posting_count"),
        "active_customers": hll_sketch_estimate(hll_union_agg("sketch", True)),
    }
    return aggregate_grouping_sets(
        sketches, {"by_month": "year_month", "by_region": "region"}, measures
    )


def compute_score_cutoffs(scores: DataFrame) -> DataFrame:
    """Compute the median and 95th percentile risk score for each month.

    Uses a histogram of the 1,001 possible scores, which is smaller than a quantile sketch and
    gives exact results.
    """
    month_window = Window.partitionBy("year_month")
    histogram = scores.groupBy("year_month", "risk_score").count()
    cumulative = histogram.withColumns(
        {
            "at_most": F.sum("count").over(month_window.orderBy("risk_score")),
            "loans": F.sum("count").over(month_window),
        }
    )
    cutoffs = {
        name: F.min(when(col("at_most") >= col("loans") * quantile, col("risk_score")))
        for name, quantile in SCORE_QUANTILES.items()
    }
    return cumulative.groupBy("year_month", "loans").agg(*alias_columns(cutoffs))


def estimate_payment_quantiles(silver: Silver) -> DataFrame:
    """Estimate payment amount quantiles for each segment and category.

    The sketch stores integer cents to avoid floating-point error, so each estimate is an actual amount from its group.
    """
    sketch = kll_sketch_agg_bigint(
        (col("amount") * -100).cast("long"), QUANTILE_SKETCH_SIZE
    )
    quantiles = kll_sketch_get_quantile_bigint(
        sketch, lit(list(PAYMENT_QUANTILES.values()))
    )
    quantile_amounts = transform(
        "quantiles", lambda cents: (cents * Decimal("0.01")).cast(MONEY_TYPE)
    )
    return (
        get_customer_postings(silver, (col("amount") < 0) & is_effective_posting())
        .groupBy("segment", "category")
        .agg(count("*").alias("payment_count"), quantiles.alias("quantiles"))
        .withColumns(
            {
                name: quantile_amounts[index]
                for index, name in enumerate(PAYMENT_QUANTILES)
            }
        )
        .drop("quantiles")
    )


def profile_columns(raw: DataFrame, extract: Extract) -> DataFrame:
    """Compute row, blank and approximate distinct counts for each source column in a single scan."""

    def build_column_stats(name: str, data_type: str) -> Column:
        is_missing = is_blank(name) if data_type == "string" else isnull(name)
        sketch = hll_sketch_agg(when(~is_missing, xxhash64(name)), SKETCH_BITS)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(is_missing).alias("blank_count"),
            hll_sketch_estimate(sketch).alias("distinct_values"),
        )

    column_stats = array(
        *[
            build_column_stats(name, data_type)
            for name, data_type in extract.columns.items()
        ]
    )
    return raw.agg(column_stats.alias("columns")).select(inline("columns"))


@command
def approx_active_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Store a sketch per month and region, and estimate distinct transacting customers from the stored sketches.

    Distinct counts are not additive across months or regions, but sketches can be merged. Posting counts are
    exact.
    """
    sketches = activity_sketches(read_or_derive_silver(spark, data_dir), period)
    return build_active_customer_cube(
        store(sketches, resolve_output_dir(spark, output_dir) / "activity_sketches")
    )


@command
def approx_top_5pct_cutoff(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compute each month's median score and top-five-percent cutoff without ranking individual loans."""
    return compute_score_cutoffs(
        monthly_scores(read_or_derive_silver(spark, data_dir), period)
    )


@command
def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment sizes per segment and spending category, as budgeting benchmarks.

    Returns the median, 90th and 99th percentiles, excluding reversed payments.
    """
    return estimate_payment_quantiles(read_or_derive_silver(spark, data_dir))


@command
def approx_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of every column of the five core extracts.

    Row and blank counts are exact; distinct counts are approximate, which saves a shuffle per column.
    """
    raw = read_raw(spark, data_dir)
    return union_with_label(
        "source_table",
        {
            extract.name: profile_columns(raw[extract.name], extract)
            for extract in CORE_EXTRACTS
        },
    )

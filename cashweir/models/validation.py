"""Risk score validation: backtesting, discrimination, stability and fairness."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, ln

from cashweir.commands import command
from cashweir.functions.columns import sum_counts_where
from cashweir.functions.money import ratio, total
from cashweir.functions.scoring import BAND_NAMES, is_high_risk
from cashweir.models.outcomes import HORIZON_DAYS, load_labelled_cases, count_outcomes
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.history import CUSTOMER_ATTRIBUTE_COLUMNS, monthly_scores
from cashweir.plans.portfolio import count_loans_per_band
from cashweir.plans.silver import read_or_derive_silver

# Added to each band's count to avoid log(0) for empty bands.
PSI_SMOOTHING = 0.5


def backtest_bands(cases: DataFrame) -> DataFrame:
    """Compute the observed default rate and defaulted exposure per month and risk band."""
    defaulted = col("defaulted") == 1
    return cases.groupBy("year_month", "risk_band").agg(
        count("*").alias("cases"),
        count_if(defaulted).alias("default_count"),
        ratio(count_if(defaulted), count("*")).alias("default_rate"),
        ratio(F.sum("risk_score"), count("*")).alias("average_risk_score"),
        total("outstanding_balance").alias("exposure"),
        total("outstanding_balance", defaulted).alias("defaulted_exposure"),
    )


def discrimination_metrics(
    cases: DataFrame, score_col: str, *group_cols: str
) -> DataFrame:
    """Compute a score's exact AUC, Gini and KS per group. They are null for groups missing either class.

    All three metrics come from cumulative sums over the score histogram, which avoids pairwise comparisons.
    The score must have a bounded number of distinct values.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(score_col)
    defaults = col("default_count")
    non_defaults = col("cases") - col("default_count")
    default_cdf = ratio(
        F.sum(defaults).over(cumulative_window), F.sum(defaults).over(group_window)
    )
    non_default_cdf = ratio(
        F.sum(non_defaults).over(cumulative_window),
        F.sum(non_defaults).over(group_window),
    )
    histogram = count_outcomes(cases, *group_cols, score_col).withColumns(
        {
            "outranked": F.sum(non_defaults).over(cumulative_window) - non_defaults / 2,
            "gap": F.abs(default_cdf - non_default_cdf),
        }
    )
    auc = ratio(
        F.sum(defaults * col("outranked")),
        F.sum(defaults).cast("double") * F.sum(non_defaults),
    )
    return histogram.groupBy(*group_cols).agg(
        sum_counts_where("cases").alias("cases"),
        sum_counts_where(defaults).alias("default_count"),
        auc.alias("auc"),
        (2 * auc - 1).alias("gini"),
        F.max("gap").alias("ks"),
    )


def population_stability(scores: DataFrame) -> DataFrame:
    """Compute each segment's monthly population stability index (PSI) over risk bands, against its first month."""
    share = (col("loans") + PSI_SMOOTHING) / (
        col("group_loans") + PSI_SMOOTHING * len(BAND_NAMES)
    )
    window = Window.partitionBy("segment", "risk_band").orderBy("year_month")
    baseline = first(share).over(window)
    return (
        count_loans_per_band(scores, "segment", "year_month")
        .withColumns(
            {
                "baseline_month": first("year_month").over(window),
                "term": (share - baseline) * ln(share / baseline),
            }
        )
        .groupBy("segment", "year_month", "baseline_month")
        .agg(F.sum("loans").alias("loans"), F.sum("term").alias("psi"))
    )


def group_error_rates(cases: DataFrame) -> DataFrame:
    """Compute high-risk flag rates and true and false positive rates per region, segment and vulnerability group."""
    attribute_cols = [
        col(name).cast("string").alias(name) for name in CUSTOMER_ATTRIBUTE_COLUMNS
    ]
    confusion_counts = cases.groupBy(
        *CUSTOMER_ATTRIBUTE_COLUMNS, is_high_risk().alias("flagged"), "defaulted"
    ).count()
    flagged = col("flagged")
    defaulted = col("defaulted") == 1
    group_counts = (
        confusion_counts.unpivot(
            ["flagged", "defaulted", "count"],
            attribute_cols,
            "attribute_name",
            "attribute_value",
        )
        .groupBy("attribute_name", "attribute_value")
        .agg(
            sum_counts_where("count").alias("cases"),
            sum_counts_where("count", flagged).alias("flags"),
            sum_counts_where("count", defaulted).alias("defaults"),
            sum_counts_where("count", flagged & defaulted).alias("hits"),
        )
    )
    attribute_window = Window.partitionBy("attribute_name")
    overall_flag_rate = ratio(
        F.sum("flags").over(attribute_window), F.sum("cases").over(attribute_window)
    )
    return group_counts.select(
        "attribute_name",
        "attribute_value",
        "cases",
        ratio("flags", "cases").alias("flag_rate"),
        ratio("defaults", "cases").alias("default_rate"),
        ratio("hits", "defaults").alias("true_positive_rate"),
        ratio(col("flags") - col("hits"), col("cases") - col("defaults")).alias(
            "false_positive_rate"
        ),
        ratio(ratio("flags", "cases"), overall_flag_rate).alias("flag_rate_ratio"),
    )


@command
def score_backtest(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Backtest the risk bands, reporting the default rate and defaulted exposure per band and scoring month.

    If the bands rank risk correctly, the default rate increases from Low to Critical in every month.
    """
    return backtest_bands(load_labelled_cases(spark, data_dir, period, horizon_days))


@command
def score_discrimination(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Measure how well the score separates subsequent defaults from non-defaults, with monthly AUC, Gini and KS.

    The metrics are exact. An AUC of 0.5 is no better than chance.
    """
    return discrimination_metrics(
        load_labelled_cases(spark, data_dir, period, horizon_days),
        "risk_score",
        "year_month",
    )


@command
def score_stability(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Measure how far each segment's risk band distribution has drifted from its first month.

    A population stability index of 0 means no drift; above 0.25 is commonly considered a material shift.
    """
    return population_stability(
        monthly_scores(read_or_derive_silver(spark, data_dir), period)
    )


@command
def score_fairness(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_YEAR,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compare high-risk flag rates and error rates across regions, segments and vulnerability groups.

    ``flag_rate_ratio`` is the group's flag rate divided by the overall flag rate. The error rates show whether the
    group's observed defaults justify the difference.
    """
    return group_error_rates(load_labelled_cases(spark, data_dir, period, horizon_days))

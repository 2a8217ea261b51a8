"""Loan history: monthly scores, exposure trends and risk band migration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    desc,
    get,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from cashweir.commands import command
from cashweir.functions.dates import month_of, year_month
from cashweir.functions.money import affordability_denominator, ratio, total
from cashweir.functions.scoring import LOAN_INPUTS, dpd_bucket, in_arrears
from cashweir.operators.skew import salted_lookup_join
from cashweir.operators.survivors import first_per_key
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.cashflow import (
    aggregate_account_months,
    sum_over_months,
    with_customer_id,
)
from cashweir.plans.profile import LOAN_STATE_COLUMNS, with_score
from cashweir.plans.silver import Silver, read_or_derive_silver
from cashweir.sources.scratch import resolve_output_dir
from cashweir.sources.tables import store

AFFORDABILITY_MONTHS = 12
ABSENT_BUCKET = "absent"

CUSTOMER_ATTRIBUTE_COLUMNS = ["region", "segment", "vulnerability_flag"]
MONTHLY_SCORE_COLUMNS = [
    "loan_id",
    "year_month",
    "customer_id",
    "snapshot_date",
    "row_id",
    *LOAN_STATE_COLUMNS,
    "affordability_ratio",
    "risk_score",
    "risk_band",
]


def get_month_end_snapshots(
    snapshots: DataFrame, period: Period, key: str = "loan_id"
) -> DataFrame:
    """Return the latest snapshot per key and ``month`` in the period, breaking ties by highest ``row_id``."""
    period_snapshots = snapshots.where(period.contains("snapshot_date")).withColumn(
        "month", month_of("snapshot_date")
    )
    return first_per_key(
        period_snapshots, [key, "month"], desc("snapshot_date"), desc("row_id")
    )


def with_trailing_ratios(
    customers: DataFrame, silver: Silver, period: Period
) -> DataFrame:
    """Add ``ratios``, an ordered array of trailing 12-month affordability ratios, one per month of the period.

    Uses two conditional sums per month, since a window function would need gap filling for inactive months. The
    aggregation state is about 1 KB per customer, so rows are rebalanced by customer first. Otherwise every task
    would hold state for most customers.
    """
    trailing_periods = [
        Period.months_ending(month, AFFORDABILITY_MONTHS) for month in period.months
    ]
    ratios = [
        ratio(
            sum_over_months("outflows", trailing_period),
            affordability_denominator(sum_over_months("inflows", trailing_period)),
        )
        for trailing_period in trailing_periods
    ]
    account_months = aggregate_account_months(
        silver.transactions,
        Period(trailing_periods[0].first_day, trailing_periods[-1].last_day),
    )
    rebalanced = with_customer_id(account_months, silver.accounts).hint(
        "rebalance", "customer_id"
    )
    customer_ratios = rebalanced.groupBy("customer_id").agg(
        array(*ratios).alias("ratios")
    )
    return customers.join(customer_ratios, "customer_id", "left")


def get_scorable_customers(silver: Silver, period: Period) -> DataFrame:
    """Return customers whose loans can be scored, with their current attributes and trailing ``ratios``."""
    customers = silver.customers.select(
        "customer_id", *CUSTOMER_ATTRIBUTE_COLUMNS
    ).dropna(subset="vulnerability_flag")
    return with_trailing_ratios(customers, silver, period)


def with_monthly_score(snapshots: DataFrame, period: Period) -> DataFrame:
    """Score each snapshot as of its month, excluding later transactions. Snapshots must be joined to customers."""
    as_of_ratio = coalesce(get("ratios", period.month_index("snapshot_date")), lit(0.0))
    return with_score(
        snapshots.withColumn("affordability_ratio", as_of_ratio).drop("ratios"),
        "affordability_ratio",
    )


def get_scorable_snapshots(silver: Silver, period: Period) -> DataFrame:
    """Return month-end snapshots with no null score inputs, without falling back to earlier snapshots."""
    return get_month_end_snapshots(silver.loan_snapshots, period).dropna(
        subset=LOAN_INPUTS
    )


def monthly_scores(silver: Silver, period: Period = REPORTING_YEAR) -> DataFrame:
    """Return one score per loan and scorable month, with the customer's current attributes."""
    snapshots = get_scorable_snapshots(silver, period)
    customers = get_scorable_customers(silver, period)
    return (
        with_monthly_score(
            salted_lookup_join(
                snapshots, customers, "customer_id", spread_by="loan_id"
            ),
            period,
        )
        .withColumn("year_month", year_month("month"))
        .select(*MONTHLY_SCORE_COLUMNS, *CUSTOMER_ATTRIBUTE_COLUMNS)
    )


def with_previous_band(scores: DataFrame) -> DataFrame:
    """Add ``from_band``, the loan's band in the previous calendar month, or null if that month has no score."""
    loan_window = Window.partitionBy("loan_id").orderBy("snapshot_date")
    is_consecutive = add_months(
        month_of(lag("snapshot_date").over(loan_window)), 1
    ) == month_of("snapshot_date")
    return scores.withColumn(
        "from_band", when(is_consecutive, lag("risk_band").over(loan_window))
    )


def build_migration_matrix(scores: DataFrame) -> DataFrame:
    """Aggregate loans and exposure by month and band transition, with the migration rate from each source band."""
    from_band_total = F.sum("loans").over(Window.partitionBy("year_month", "from_band"))
    return (
        with_previous_band(scores)
        .dropna(subset="from_band")
        .groupBy("year_month", "from_band", col("risk_band").alias("to_band"))
        .agg(count("*").alias("loans"), total("outstanding_balance").alias("exposure"))
        .withColumn("migration_rate", ratio("loans", from_band_total))
    )


def compute_monthly_exposure(
    silver: Silver, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Sum total and overdue exposure by month, region and segment. Unknown customers are grouped under null."""
    snapshots = get_month_end_snapshots(silver.loan_snapshots, period)
    customers = silver.customers.select("customer_id", "region", "segment")
    totals = (
        salted_lookup_join(
            snapshots, customers, "customer_id", spread_by="loan_id", how="left"
        )
        .groupBy("month", "region", "segment")
        .agg(
            count("*").alias("loans"),
            total("outstanding_balance").alias("total_exposure"),
            total("outstanding_balance", in_arrears()).alias("exposure_30plus_dpd"),
        )
    )
    overdue_share = ratio("exposure_30plus_dpd", "total_exposure").alias(
        "exposure_30plus_dpd_pct"
    )
    return totals.select(
        year_month("month").alias("year_month"), "*", overdue_share
    ).drop("month")


def compute_bucket_transitions(
    snapshots: DataFrame, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Aggregate loans and exposure by days-past-due bucket transition, starting in the period's second month.

    Each snapshot emits a transition into its own month. If the loan has no snapshot in the next month, it also
    emits that month's transition to ``absent``, so closing exposure equals the next month's opening exposure.
    """
    state = struct(dpd_bucket("days_past_due").alias("bucket"), "outstanding_balance")
    loan_window = Window.partitionBy("loan_id").orderBy("month")
    next_month = add_months("month", 1)
    is_consecutive = lag("month").over(loan_window) == add_months("month", -1)
    loan_states = get_month_end_snapshots(snapshots, period).select(
        "month",
        state.alias("state"),
        when(is_consecutive, lag(state).over(loan_window)).alias("previous"),
        lead("month").over(loan_window).eqNullSafe(next_month).alias("continues"),
    )
    current_transition = struct(
        "month", col("previous").alias("opening"), col("state").alias("closing")
    )
    exit_transition = struct(
        next_month.alias("month"),
        col("state").alias("opening"),
        lit(None).alias("closing"),
    )
    transitions = (
        loan_states.select(
            inline(array(current_transition, when(~col("continues"), exit_transition)))
        )
        .where((col("month") > period.first_day) & (col("month") <= period.last_day))
        .groupBy(
            "month",
            coalesce("opening.bucket", lit(ABSENT_BUCKET)).alias("from_bucket"),
            coalesce("closing.bucket", lit(ABSENT_BUCKET)).alias("to_bucket"),
        )
        .agg(
            count("*").alias("loans"),
            total("opening.outstanding_balance").alias("opening_exposure"),
            total("closing.outstanding_balance").alias("closing_exposure"),
        )
    )
    return transitions.select(year_month("month").alias("year_month"), "*").drop(
        "month"
    )


@command
def monthly_loan_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Write the monthly point-in-time score history for every loan.

    Writes one row per loan and month, from the month's last snapshot. Affordability covers the trailing twelve
    months. The vulnerability flag has no history, so its current value is used.
    """
    scores = monthly_scores(read_or_derive_silver(spark, data_dir), period).select(
        *MONTHLY_SCORE_COLUMNS
    )
    return store(scores, resolve_output_dir(spark, output_dir) / "monthly_loan_scores")


@command
def band_migration(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Build the month-over-month risk band migration matrix, with loan counts, exposure and transition rates.

    Includes loans that stay in the same band. Excludes loans that lack a score in either month.
    """
    return build_migration_matrix(
        monthly_scores(read_or_derive_silver(spark, data_dir), period)
    )


@command
def exposure_trend(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Report monthly total exposure and exposure in arrears by region and segment.

    Each loan is counted once per month using its last snapshot, whether or not it can be scored.
    """
    return compute_monthly_exposure(read_or_derive_silver(spark, data_dir), period)


@command
def dpd_bucket_flows(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Break down each month's change in exposure into arrears bucket transitions, entries and exits.

    A loan with no snapshot in a month is assigned to the ``absent`` bucket.
    """
    return compute_bucket_transitions(
        read_or_derive_silver(spark, data_dir).loan_snapshots, period
    )

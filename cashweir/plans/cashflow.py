"""Cash inflows and outflows, per customer and over time.

Postings can be heavily skewed towards a single collection account, so they are aggregated per account and
month before any join. At a finer grain, pre-aggregation would cost a shuffle and barely reduce the row count,
so those reports join postings to accounts with a salted lookup join instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
    year,
)

from cashweir.commands import command
from cashweir.functions.columns import alias_columns
from cashweir.functions.dates import month_of, months_before, year_month
from cashweir.functions.money import (
    affordability_denominator,
    inflows,
    is_effective_posting,
    amount_or_zero,
    outflows,
    ratio,
    rounded_ratio,
    total,
)
from cashweir.operators.ranking import rank_rows
from cashweir.operators.skew import salted_lookup_join
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.silver import Silver, read_or_derive_silver
from cashweir.sources.scratch import materialize

ROLLING_MONTHS = 3
ROLLING_DAY_SPANS = range(89, 93)

# Maps each rolling average in the monthly view to its source column and window size in rows.
ROLLING_AVERAGES = {
    "rolling_3m_avg_net": ("net_cashflow", 3),
    "rolling_6m_avg_outflows": ("outflows", 6),
}
MONTHLY_FIGURES = ["inflows", "outflows", "net_cashflow", *ROLLING_AVERAGES]

RISING_OUTGOINGS_MESSAGE = (
    "Your outgoings are rising faster than money in; if it would help, "
    "try our budgeting tools or talk to someone in our support team."
)


def with_customer_id(account_totals_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Add each account's ``customer_id`` to per-account aggregates. Unmatched accounts are dropped."""
    return account_totals_df.join(
        accounts_df.select("account_id", "customer_id"), "account_id"
    )


def join_accounts_to_customers(silver: Silver) -> DataFrame:
    """Return the accounts that belong to a known customer, with that customer's region and segment."""
    accounts_df = silver.accounts.select("account_id", "customer_id")
    customers_df = silver.customers.select("customer_id", "region", "segment")
    return salted_lookup_join(
        accounts_df, customers_df, "customer_id", spread_by="account_id"
    )


def get_customer_postings(silver: Silver, condition: Column) -> DataFrame:
    """Return known customers' postings that match ``condition``, with the customer's id, region and segment."""
    # Spark only learns a join's size from a shuffle. If this result is small, the postings then avoid a shuffle.
    account_holders_df = join_accounts_to_customers(silver).hint("rebalance")
    return salted_lookup_join(
        silver.transactions.where(condition),
        account_holders_df,
        "account_id",
        spread_by="transaction_id",
    )


def repartition_postings_by_account(silver: Silver) -> Silver:
    """Rebalance materialized postings by account to bound task size in monthly aggregations. Hot accounts are split.

    In arrival order, an input split has nearly as many distinct account and month pairs as rows.
    """
    return silver.replace(
        transactions=lambda: silver.transactions.hint("rebalance", "account_id")
    )


def preaggregate_postings_by_account(silver: Silver) -> Silver:
    """Pre-aggregate postings so that reports that only need per-account sums share a single shuffle.

    The result has one credit and one debit per account and reversal flag. Posting counts and dates are lost.
    """

    def aggregate_postings() -> DataFrame:
        grain = ["account_id", "is_reversed"]
        cashflow_df = silver.transactions.groupBy(*grain).agg(
            array(inflows(), -outflows()).alias("amounts")
        )
        return materialize(
            cashflow_df.select(*grain, explode("amounts").alias("amount"))
        )

    return silver.replace(transactions=aggregate_postings)


def aggregate_account_months(transactions_df: DataFrame, period: Period) -> DataFrame:
    """Sum inflows and outflows per account and ``month``, for months in the period with a non-null amount."""
    return (
        transactions_df.where(period.contains("transaction_date") & isnotnull("amount"))
        .groupBy("account_id", month_of("transaction_date").alias("month"))
        .agg(inflows().alias("inflows"), outflows().alias("outflows"))
    )


def sum_over_months(sql_expr: str, period: Period) -> Column:
    """Sum an expression over :func:`aggregate_account_months` rows in a period of full months; null if none match."""
    return expr(
        f"sum({sql_expr}) FILTER (WHERE month BETWEEN DATE '{period.first_day}' AND DATE '{period.last_day}')"
    )


def aggregate_customer_months(silver: Silver, period: Period) -> DataFrame:
    """Sum inflows and outflows per known customer and active ``month``, excluding reversed postings."""
    return (
        with_customer_id(
            aggregate_account_months(
                silver.transactions.where(is_effective_posting()), period
            ),
            silver.accounts,
        )
        .groupBy("customer_id", "month")
        .agg(total("inflows").alias("inflows"), total("outflows").alias("outflows"))
        .join(silver.customers.select("customer_id"), "customer_id")
    )


def aggregate_customer_totals(silver: Silver, **sums: Column) -> DataFrame:
    """Return every customer with the given monetary aggregates, computed over the postings of all their accounts."""
    account_totals_df = silver.transactions.groupBy("account_id").agg(
        *alias_columns(sums)
    )
    customer_totals_df = (
        with_customer_id(account_totals_df, silver.accounts)
        .groupBy("customer_id")
        .agg(*[F.sum(name).alias(name) for name in sums])
    )
    customers_df = silver.customers.join(customer_totals_df, "customer_id", "left")
    return customers_df.withColumns({name: amount_or_zero(name) for name in sums})


def affordability(silver: Silver, **extra_sums: Column) -> DataFrame:
    """Compute each customer's inflows, outflows, affordability ratio and savings rate over all delivered postings.

    ``extra_sums`` are forwarded to :func:`aggregate_customer_totals` to avoid a second pass over the postings.
    """
    annual_inflows = col("annual_inflows")
    annual_outflows = col("annual_outflows")
    totals_df = aggregate_customer_totals(
        silver, annual_inflows=inflows(), annual_outflows=outflows(), **extra_sums
    )
    return totals_df.withColumns(
        {
            "affordability_ratio": rounded_ratio(
                annual_outflows, affordability_denominator(annual_inflows)
            ).cast("decimal(24,4)"),
            "savings_rate": ratio(annual_inflows - annual_outflows, annual_inflows),
        }
    )


def with_rolling_averages(monthly_df: DataFrame) -> DataFrame:
    """Add the month label, net cash-flow and rolling averages to the output of :func:`aggregate_customer_months`.

    Averages skip months with no postings. Each keeps its exact ``_sum`` and ``_rows``, so that a refresh can
    distinguish real changes from rounding noise.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    component_cols = {}
    for name, (column, window_size) in ROLLING_AVERAGES.items():
        component_cols[f"{name}_sum"] = amount_or_zero(
            F.sum(column).over(customer_window.rowsBetween(1 - window_size, 0))
        )
        component_cols[f"{name}_rows"] = least(
            row_number().over(customer_window), lit(window_size)
        )
    averages = {name: ratio(f"{name}_sum", f"{name}_rows") for name in ROLLING_AVERAGES}
    return (
        monthly_df.withColumn(
            "net_cashflow", amount_or_zero(col("inflows") - col("outflows"))
        )
        .withColumns(component_cols)
        .withColumns({"year_month": year_month("month"), **averages})
    )


def monthly_cashflow(silver: Silver, period: Period = REPORTING_YEAR) -> DataFrame:
    """Build the monthly cash-flow view."""
    return with_rolling_averages(aggregate_customer_months(silver, period)).select(
        "customer_id",
        year("month").alias("calendar_year"),
        F.month("month").alias("month_number"),
        "year_month",
        *MONTHLY_FIGURES,
    )


def detect_rising_outgoings(monthly_df: DataFrame) -> DataFrame:
    """Flag outflows rising faster than inflows in :func:`monthly_cashflow`, for consecutive calendar months only."""
    month_index = col("calendar_year") * 12 + col("month_number")
    customer_window = Window.partitionBy("customer_id").orderBy("year_month")
    changes_df = monthly_df.select(
        "customer_id",
        "year_month",
        amount_or_zero(col("inflows") - F.lag("inflows").over(customer_window)).alias(
            "inflow_change"
        ),
        amount_or_zero(col("outflows") - F.lag("outflows").over(customer_window)).alias(
            "outflow_change"
        ),
        (month_index - F.lag(month_index).over(customer_window)).alias("months_apart"),
    )
    is_rising = col("outflow_change") > greatest("inflow_change", lit(0))
    return (
        changes_df.where(col("months_apart") == 1)
        .drop("months_apart")
        .withColumns(
            {
                "outgoings_rising": is_rising,
                "message": when(is_rising, RISING_OUTGOINGS_MESSAGE),
            }
        )
    )


def compute_monthly_rolling_cashflow(
    silver: Silver, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compute net cash-flow over the last three calendar months for every customer and month.

    Monthly sums are pivoted into one array per customer, so months with no postings need no join or window.
    """
    monthly_nets = [
        sum_over_months("inflows - outflows", Period.months_ending(month, 1))
        for month in period.months
    ]
    account_months_df = with_customer_id(
        aggregate_account_months(silver.transactions, period), silver.accounts
    )
    customer_nets_df = account_months_df.groupBy("customer_id").agg(
        array(*monthly_nets).alias("nets")
    )
    trailing_nets = [
        amount_or_zero(get("nets", col("index") - lag)) for lag in range(ROLLING_MONTHS)
    ]
    return (
        silver.customers.join(customer_nets_df, "customer_id", "left")
        .select("*", posexplode(lit(period.month_labels)).alias("index", "year_month"))
        .select(
            "customer_id",
            "region",
            "segment",
            "year_month",
            trailing_nets[0].alias("net_cashflow"),
            amount_or_zero(sum(trailing_nets)).alias("rolling_3m_net_cashflow"),
        )
        .withColumn("improving", col("rolling_3m_net_cashflow") > 0)
    )


def compute_daily_rolling_cashflow(
    silver: Silver, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compute net cash-flow for every region and day, over the three months ending on that day."""
    postings_df = get_customer_postings(
        silver, period.contains("transaction_date")
    ).select("region", col("transaction_date").alias("calendar_date"), "amount")
    exploded_dates = explode(sequence(lit(period.first_day), lit(period.last_day)))
    date_spine_df = (
        silver.customers.select("region")
        .distinct()
        .withColumn("calendar_date", exploded_dates)
    )
    daily_df = (
        postings_df.unionByName(date_spine_df, allowMissingColumns=True)
        .groupBy("region", "calendar_date")
        .agg(total("amount").alias("net_cashflow"))
    )
    # Three months span 89 to 92 days, and a lag offset must be constant, so use one lag per possible length.
    region_window = Window.partitionBy("region").orderBy("calendar_date")
    window_days = datediff(
        "calendar_date", months_before("calendar_date", ROLLING_MONTHS)
    )
    total_before_window = coalesce(
        *[
            when(window_days == n, F.lag("to_date", n).over(region_window))
            for n in ROLLING_DAY_SPANS
        ]
    )
    return daily_df.withColumn(
        "to_date", amount_or_zero(F.sum("net_cashflow").over(region_window))
    ).select(
        *daily_df.columns,
        amount_or_zero(col("to_date") - amount_or_zero(total_before_window)).alias(
            "rolling_3m_net_cashflow"
        ),
    )


def compute_category_mix(silver: Silver, period: Period = REPORTING_YEAR) -> DataFrame:
    """Compute each customer's spending per category, with its share of their total and its rank.

    Categories are free text, so a customer can have nearly as many categories as postings.
    """
    spending_df = (
        get_customer_postings(
            silver, (col("amount") < 0) & period.contains("transaction_date")
        )
        .groupBy("customer_id", "category")
        .agg(count("*").alias("payment_count"), outflows().alias("outflows"))
    )
    sort_keys = [-col("outflows"), "category"]
    return rank_rows(
        materialize(spending_df), sort_keys, within=["customer_id"], amount="outflows"
    ).select(
        *spending_df.columns,
        ratio("outflows", "grand_total").alias("spend_share"),
        col("position").cast("int").alias("spend_rank"),
    )


@command
def customer_monthly_cashflow(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return each customer's monthly inflows, outflows and net cash-flow, with three- and six-row rolling averages.

    One row per customer and month with a posting, across all their accounts. Reversed postings are excluded.
    """
    return monthly_cashflow(read_or_derive_silver(spark, data_dir), period)


@command
def cashflow_insight(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Generate a support message for customers in months when their outflows rise faster than their inflows.

    Only months that follow an active month are compared. The message is advisory and drives no decisions.
    """
    return detect_rising_outgoings(
        monthly_cashflow(read_or_derive_silver(spark, data_dir), period)
    )


@command
def customer_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total inflows and outflows, affordability ratio and savings rate.

    One row per customer. All delivered postings are included, regardless of date or reversal status.
    """
    return affordability(read_or_derive_silver(spark, data_dir)).select(
        "customer_id",
        "annual_inflows",
        "annual_outflows",
        "affordability_ratio",
        "savings_rate",
    )


@command
def rolling_3m_cashflow(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return each customer's net cash-flow over the last three calendar months, including months with no postings.

    One row per customer and month of the period. A customer is ``improving`` while that sum is above 0.
    """
    return compute_monthly_rolling_cashflow(
        read_or_derive_silver(spark, data_dir), period
    ).drop("region", "segment")


@command
def customers_improving(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Count customers with a positive rolling three-month cash-flow, by month, region and segment.

    Customers without postings are included in the rate's denominator.
    """
    return (
        compute_monthly_rolling_cashflow(read_or_derive_silver(spark, data_dir), period)
        .groupBy("year_month", "region", "segment")
        .agg(
            count("*").alias("customers"),
            count_if("improving").alias("customers_improving"),
        )
        .withColumn("improving_rate", ratio("customers_improving", "customers"))
    )


@command
def daily_rolling_3m_cashflow(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return the rolling three-month net cash-flow as a daily time series per region.

    Every day has a row. At month end, the window is exactly the last three calendar months.
    """
    return compute_daily_rolling_cashflow(
        read_or_derive_silver(spark, data_dir), period
    )


@command
def spend_category_mix(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return each customer's spending by category, with its share and rank.

    One row per customer and category. Categories are case-sensitive.
    """
    return compute_category_mix(read_or_derive_silver(spark, data_dir), period)

"""Monthly time series for every combination of two slicers, including months with no data.

Months stay pivoted into conditional sum columns until the last step, so empty months need no calendar join and
rolling sums need no window function.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from cashweir.commands import command
from cashweir.functions.columns import sum_counts_where, alias_columns
from cashweir.functions.dates import month_of
from cashweir.functions.money import amount_or_zero, ratio, total
from cashweir.functions.scoring import in_arrears
from cashweir.operators.skew import salted_lookup_join
from cashweir.operators.slicers import (
    expand_grouping_sets,
    with_grand_total_placeholder,
)
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.cashflow import (
    ROLLING_MONTHS,
    join_accounts_to_customers,
    sum_over_months,
)
from cashweir.plans.history import get_month_end_snapshots
from cashweir.plans.silver import (
    Silver,
    read_or_derive_silver,
    filter_postings_by_period,
    drop_blank_ids,
)
from cashweir.sources.schemas import BALANCE_SNAPSHOTS


def build_posting_cube(silver: Silver, period: Period = REPORTING_YEAR) -> DataFrame:
    """Compute the monthly cash-flow measures for every combination of category and channel."""
    slicers = {"by_category": "category", "by_channel": "channel"}
    account_owners = (
        join_accounts_to_customers(silver)
        .select("account_id", "customer_id")
        .hint("rebalance")
    )
    postings = filter_postings_by_period(silver.transactions, period).dropna(
        subset="amount"
    )
    cashflows = salted_lookup_join(
        postings, account_owners, "account_id", spread_by="transaction_id", how="left"
    ).select(
        "customer_id",
        *slicers.values(),
        month_of("transaction_date").alias("month"),
        "amount",
        when(col("amount") > 0, col("amount")).alias("money_in"),
    )
    monthly_sums = {
        f"{column}_{month:%Y%m}": sum_over_months(
            column, Period.months_ending(month, 1)
        )
        for month in period.months
        for column in ("amount", "money_in")
    }
    per_customer = (
        expand_grouping_sets(cashflows, slicers)
        .groupBy(*slicers, *slicers.values(), "customer_id")
        .agg(*alias_columns(monthly_sums))
    )

    def build_month_aggs(month: date) -> dict[str, Column]:
        window_months = [
            m
            for m in Period.months_ending(month, ROLLING_MONTHS).months
            if m in period.months
        ]
        rolling_net = sum(amount_or_zero(f"amount_{m:%Y%m}") for m in window_months)
        inflows = total(f"money_in_{month:%Y%m}")
        net = total(f"amount_{month:%Y%m}")
        return {
            "inflows": inflows,
            "outflows": amount_or_zero(inflows - net),
            "net_cashflow": net,
            "savings_rate": ratio(net, inflows),
            "rolling_3m_net_cashflow": total(rolling_net),
            "customers_improving": count_if(
                (rolling_net > 0) & isnotnull("customer_id")
            ),
        }

    customer_count = silver.customers.agg(count("*")).scalar()
    return _build_monthly_series(
        per_customer, slicers, period, build_month_aggs
    ).withColumn("total_customers", customer_count)


def build_snapshot_cube(silver: Silver, period: Period = REPORTING_YEAR) -> DataFrame:
    """Compute month-end balances and exposure for every combination of region and segment."""
    slicers = {"by_region": "region", "by_segment": "segment"}
    group_cols = [*slicers.values(), "known"]
    customers = silver.customers.select(
        "customer_id", *slicers.values(), lit(True).alias("known")
    )
    account_owners = join_accounts_to_customers(silver).withColumn("known", lit(True))
    balances = (
        get_month_end_snapshots(
            drop_blank_ids(silver.balance_snapshots, BALANCE_SNAPSHOTS),
            period,
            "account_id",
        )
        .join(account_owners, "account_id", "left")
        .groupBy(*group_cols, "month")
        .agg(count("*").alias("accounts"), F.sum("closing_balance").alias("balance"))
    )
    exposure = col("outstanding_balance")
    loans = get_month_end_snapshots(silver.loan_snapshots, period)
    loans = (
        salted_lookup_join(
            loans, customers, "customer_id", spread_by="loan_id", how="left"
        )
        .groupBy(*group_cols, "month")
        .agg(
            count("*").alias("loans"),
            F.sum(exposure).alias("owed"),
            F.sum(when(in_arrears(), exposure)).alias("overdue"),
        )
    )
    base_totals = customers.select(*group_cols).distinct()
    for fact in (balances, loans):
        base_totals = base_totals.unionByName(fact, allowMissingColumns=True)
    expanded = expand_grouping_sets(base_totals, slicers).where(
        col("known") | ~(col("by_region") | col("by_segment"))
    )

    def build_month_aggs(month: date) -> dict[str, Column]:
        in_month = col("month") == month
        return {
            "reported_accounts": sum_counts_where("accounts", in_month),
            "total_balance": total("balance", in_month),
            "loans": sum_counts_where("loans", in_month),
            "total_exposure": total("owed", in_month),
            "exposure_30plus_dpd": total("overdue", in_month),
        }

    return _build_monthly_series(expanded, slicers, period, build_month_aggs)


def _build_monthly_series(
    expanded: DataFrame,
    slicers: Mapping[str, str],
    period: Period,
    build_month_aggs: Callable[[date], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per slice and month, using the aggregates that ``build_month_aggs`` returns for that month."""
    month_structs = [
        struct(
            lit(f"{month:%Y-%m}").alias("year_month"),
            *alias_columns(build_month_aggs(month)),
        )
        for month in period.months
    ]
    keys = [*slicers, *slicers.values()]
    slices = (
        with_grand_total_placeholder(expanded, slicers)
        .groupBy(*keys)
        .agg(array(*month_structs).alias("months"))
    )
    return slices.select(*keys, inline("months")).select(
        "year_month", *keys, *build_month_aggs(period.months[0])
    )


@command
def measures_by_posting_attribute(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compute the six cash-flow measures by month for every combination of posting category and channel.

    Includes reversed postings and postings with no known customer. Posting attributes never filter customers, so
    ``total_customers`` is the same on every row. The ``by_`` flags distinguish subtotal rows from null-channel groups.
    """
    return build_posting_cube(read_or_derive_silver(spark, data_dir), period)


@command
def snapshot_measures_by_month(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compute month-end account balances and loan exposure for every combination of region and segment.

    Uses the latest snapshot of each account and loan within the month, with no forward fill into later months.
    Accounts and loans with no known customer are included only in the monthly grand totals.
    """
    return build_snapshot_cube(read_or_derive_silver(spark, data_dir), period)

"""Financial control: reconcile the bank's reported balances against its postings."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from cashweir.commands import command
from cashweir.functions.columns import first_matching_label, alias_columns, pass_or_fail
from cashweir.functions.money import (
    MONEY_TOTAL_TYPE,
    is_effective_posting,
    amount_or_zero,
    total,
)
from cashweir.operators.skew import salted_lookup_join, with_ordered_slices
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.silver import Silver, read_or_derive_silver
from cashweir.sources.location import write_run_metrics
from cashweir.sources.scratch import materialize, resolve_output_dir

TOLERANCE = Decimal("0.01")


def aggregate_movements(transactions: DataFrame) -> DataFrame:
    """Count and sum postings per account, both including and excluding those that do not affect the balance."""
    return transactions.groupBy("account_id").agg(
        count("*").alias("posting_count"),
        count_if(~is_effective_posting()).alias("excluded_count"),
        total("amount").alias("gross_movement"),
        total("amount", is_effective_posting()).alias("valid_movement"),
    )


def with_movements(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the :func:`aggregate_movements` columns to accounts, defaulting to 0 for accounts with no postings."""
    return (
        accounts.join(aggregate_movements(transactions), "account_id", "left")
        .fillna(0, ["posting_count", "excluded_count"])
        .withColumns(
            {
                name: amount_or_zero(name)
                for name in ("gross_movement", "valid_movement")
            }
        )
    )


def reported_balance_struct() -> Column:
    """Build a struct whose maximum is the latest snapshot, ordered by date (nulls first) and then by arrival."""
    return struct("snapshot_date", "row_id", "closing_balance")


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest reported balance and the snapshot row count for each account."""
    latest = snapshots.groupBy("account_id").agg(
        F.max(reported_balance_struct()).alias("latest"),
        count("*").alias("snapshot_count"),
    )
    return latest.select(
        "account_id", "latest.snapshot_date", "latest.closing_balance", "snapshot_count"
    )


def balance_check_columns() -> dict[str, Column]:
    """Return the columns that check ``opening_balance`` plus ``net_movement`` against ``closing_balance``."""
    calculated_balance = (col("opening_balance") + col("net_movement")).cast(
        MONEY_TOTAL_TYPE
    )
    difference = (calculated_balance - col("closing_balance")).cast(MONEY_TOTAL_TYPE)
    return {
        "calculated_closing_balance": calculated_balance,
        "reported_closing_balance": col("closing_balance"),
        "difference": difference,
        "status": pass_or_fail(F.abs(difference) <= TOLERANCE),
    }


def reconciled(account_balances: DataFrame) -> DataFrame:
    """Build the reconciliation table from one row per account with the inputs of :func:`balance_check_columns`."""
    return account_balances.select(
        "account_id",
        "opening_balance",
        "net_movement",
        *alias_columns(balance_check_columns())
    )


def reconcile(silver: Silver, *, count_reversed: bool = False) -> DataFrame:
    """Reconcile each account that has a snapshot against its latest one, using postings of any date.

    The control view excludes reversed postings. The file-based loads set ``count_reversed`` to sum every
    delivered amount.
    """
    accounts = with_movements(
        silver.accounts.select("account_id", "opening_balance"), silver.transactions
    )
    accounts = accounts.withColumnRenamed(
        "gross_movement" if count_reversed else "valid_movement", "net_movement"
    )
    return reconciled(
        accounts.join(get_latest_snapshots(silver.balance_snapshots), "account_id")
    )


def filter_failures(reconciliation: DataFrame) -> DataFrame:
    """Return the accounts that fail reconciliation."""
    return reconciliation.where(col("status") == "FAIL")


def explain_failures(silver: Silver) -> DataFrame:
    """Return the accounts that fail reconciliation, each with the first ``cause`` that fully explains the difference."""
    latest_snapshots = get_latest_snapshots(silver.balance_snapshots)
    movement_aggs = {
        "net_movement": total("amount", is_effective_posting()),
        "later_movement": total(
            "amount",
            is_effective_posting() & (col("transaction_date") > col("snapshot_date")),
        ),
        "excluded_movement": total("amount", ~is_effective_posting()),
    }
    postings = salted_lookup_join(
        silver.transactions, latest_snapshots, "account_id", spread_by="transaction_id"
    )
    reconciliation = (
        silver.accounts.join(latest_snapshots, "account_id")
        .join(
            postings.groupBy("account_id").agg(*alias_columns(movement_aggs)),
            "account_id",
            "left",
        )
        .withColumns({name: amount_or_zero(name) for name in movement_aggs})
        .withColumns(balance_check_columns())
    )
    difference = col("difference")
    causes = {
        "missing_balance": difference.isNull(),
        "postings_after_snapshot": F.abs(difference - col("later_movement"))
        <= TOLERANCE,
        "reversals_not_applied": F.abs(difference + col("excluded_movement"))
        <= TOLERANCE,
        "unexplained": lit(True),
    }
    detail_columns = [
        "snapshot_date",
        "difference",
        "later_movement",
        "excluded_movement",
    ]
    return filter_failures(reconciliation).select(
        "account_id", first_matching_label(causes).alias("cause"), *detail_columns
    )


def reconcile_each_snapshot(silver: Silver) -> DataFrame:
    """Reconcile every dated snapshot against the postings up to its own date.

    Postings and snapshots are pre-aggregated to one row per account and day, so the running sum covers at
    most one row per day, even for high-volume accounts.
    """
    postings = silver.transactions.where(is_effective_posting()).select(
        "account_id", col("transaction_date").alias("snapshot_date"), "amount"
    )
    snapshots = silver.balance_snapshots.select(
        "account_id", "snapshot_date", "closing_balance", "row_id"
    )
    daily_totals = (
        postings.unionByName(snapshots, allowMissingColumns=True)
        .where(isnotnull("snapshot_date"))
        .groupBy("account_id", "snapshot_date")
        .agg(
            F.sum("amount").alias("amount"),
            max_by("closing_balance", "row_id").alias("closing_balance"),
            count("row_id").alias("snapshots"),
        )
    )
    running_window = (
        Window.partitionBy("account_id")
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_failure = col("status") == "FAIL"
    return (
        daily_totals.withColumn(
            "net_movement", amount_or_zero(F.sum("amount").over(running_window))
        )
        .where(col("snapshots") > 0)
        .join(silver.accounts.select("account_id", "opening_balance"), "account_id")
        .select("account_id", "snapshot_date", *alias_columns(balance_check_columns()))
        .withColumn(
            "first_failure",
            is_failure & (count_if(is_failure).over(running_window) == 1),
        )
    )


def find_balance_breaks(silver: Silver) -> DataFrame:
    """Find postings whose ``balance_after`` does not reconcile with the previous reported balance.

    Each reported balance resets the baseline, so one missing posting produces one break. High-volume accounts
    are split into slices of consecutive postings, which are checked in parallel. Only a slice's first
    reported balance depends on earlier slices, and it is checked afterwards using one row per slice.
    """
    postings = silver.transactions.where(isnotnull("account_id")).select(
        "transaction_id",
        "account_id",
        "balance_after",
        when(is_effective_posting(), col("amount")).alias("amount"),
    )
    sliced_postings = with_ordered_slices(
        postings, ["account_id"], col("transaction_id"), spread_by="transaction_id"
    )
    candidates = materialize(_get_slice_breaks_and_boundaries(sliced_postings))
    opening_balances = _compute_slice_opening_balances(
        candidates.where("ends_slice"), silver.accounts
    )
    expected_balance = (coalesce("earlier_start", "slice_start") + col("moved")).cast(
        MONEY_TOTAL_TYPE
    )
    return (
        candidates.join(opening_balances, ["account_id", "slice"])
        .select(
            "transaction_id",
            "account_id",
            "balance_after",
            expected_balance.alias("expected_balance"),
        )
        .withColumn(
            "gap",
            (col("balance_after") - col("expected_balance")).cast(MONEY_TOTAL_TYPE),
        )
        .where(F.abs("gap") > TOLERANCE)
    )


def _get_slice_breaks_and_boundaries(sliced_postings: DataFrame) -> DataFrame:
    """Return each slice's balance breaks, first posting with a reported balance, and last row.

    A reported balance minus the slice's running total (``moved``) gives an implied opening balance for the slice.
    A break occurs where this differs from the value implied by the previous reported balance.
    """
    slice_window = Window.partitionBy("account_id", "slice").orderBy("transaction_id")
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = (
        sliced_postings.withColumns(
            {
                "moved": amount_or_zero(F.sum("amount").over(running_window)),
                "ends_slice": lead("slice").over(slice_window).isNull(),
            }
        )
        .withColumn("implied_start", col("balance_after") - col("moved"))
        .withColumn(
            "earlier_start",
            last("implied_start", ignorenulls=True).over(preceding_window),
        )
    )
    is_first_balance = isnotnull("implied_start") & isnull("earlier_start")
    is_break = F.abs(col("implied_start") - col("earlier_start")) > TOLERANCE
    return running_totals.where(col("ends_slice") | is_first_balance | is_break).drop(
        "amount"
    )


def _compute_slice_opening_balances(
    slice_ends: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute the expected opening balance of each slice, for known accounts only."""
    preceding_window = (
        Window.partitionBy("account_id")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    implied_opening = coalesce("implied_start", "earlier_start") - col("moved_before")
    opening_balance = coalesce(
        last(implied_opening, ignorenulls=True).over(preceding_window),
        "opening_balance",
    )
    return (
        slice_ends.join(accounts.select("account_id", "opening_balance"), "account_id")
        .withColumn(
            "moved_before", amount_or_zero(F.sum("moved").over(preceding_window))
        )
        .select(
            "account_id",
            "slice",
            (opening_balance + col("moved_before")).alias("slice_start"),
        )
    )


@command
def balance_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that opening balance plus valid movements equals the latest reported balance within a cent.

    Accounts without a snapshot cannot be checked; their count is written to the run metrics.
    """
    silver = read_or_derive_silver(spark, data_dir)
    snapshot_accounts = silver.balance_snapshots.select("account_id").distinct()
    unmatched_count = silver.accounts.join(
        snapshot_accounts, "account_id", "left_anti"
    ).count()
    write_run_metrics(
        resolve_output_dir(spark, output_dir),
        "balance_reconciliation_report",
        accounts_without_snapshot=unmatched_count,
    )
    return reconcile(silver)


@command
def reconciliation_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts that fail reconciliation, separating timing differences and reversals from real discrepancies.

    ``later_movement`` was posted after the latest snapshot, and ``excluded_movement`` was reversed. If
    neither explains the difference, the cause is ``unexplained`` and the account needs manual review.
    """
    return explain_failures(read_or_derive_silver(spark, data_dir))


@command
def account_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's net movement with and without reversed postings.

    Returns one row per account, with zeros for accounts that have no postings.
    """
    silver = read_or_derive_silver(spark, data_dir)
    excluded_movement = amount_or_zero(col("gross_movement") - col("valid_movement"))
    accounts = with_movements(silver.accounts.select("account_id"), silver.transactions)
    return accounts.withColumn("excluded_movement", excluded_movement)


@command
def latest_balance(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return each account's latest reported balance and its age at period end, to find stale or missing balances.

    Returns one row per account. A late-arriving snapshot with an older date never replaces a newer one.
    """
    silver = read_or_derive_silver(spark, data_dir)
    return (
        silver.accounts.select("account_id")
        .join(get_latest_snapshots(silver.balance_snapshots), "account_id", "left")
        .fillna(0, "snapshot_count")
        .withColumn("age_days", datediff(lit(period.last_day), "snapshot_date"))
    )


@command
def reconciliation_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every reported balance, to find when each account first went out of balance.

    Returns one row per account and snapshot date, using postings dated up to that day. Undated postings are excluded.
    """
    return reconcile_each_snapshot(read_or_derive_silver(spark, data_dir))


@command
def running_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breaks in each account's running balance, which indicate a missing or altered posting.

    Postings are ordered by id, not by date. ``gap`` is the reported balance minus the expected balance.
    """
    return find_balance_breaks(read_or_derive_silver(spark, data_dir))

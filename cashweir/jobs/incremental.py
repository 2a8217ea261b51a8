"""Incrementally load newly landed transactions and refresh the monthly cash-flow table."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, weekofyear, when

from cashweir.commands import command
from cashweir.functions.dates import month_of
from cashweir.functions.money import amount_or_zero
from cashweir.functions.text import clean_category
from cashweir.period import REPORTING_YEAR, Period
from cashweir.plans.cashflow import (
    MONTHLY_FIGURES,
    ROLLING_AVERAGES,
    aggregate_customer_months,
    repartition_postings_by_account,
    with_rolling_averages,
)
from cashweir.plans.landing import (
    FIELDS,
    accepted_lines,
    validate_lines,
    rejected_lines,
)
from cashweir.plans.silver import (
    Silver,
    clean_for_storing,
    read_or_derive_silver,
    deduplicate,
)
from cashweir.session import run_concurrently
from cashweir.sources.batches import COMPACT_CODEC, BatchTable, UpsertTable
from cashweir.sources.location import Location
from cashweir.sources.schemas import LANDING_LINES, TRANSACTIONS
from cashweir.sources.scratch import materialize, resolve_output_dir
from cashweir.sources.tables import read_table

# The reporting year plus the month currently being ingested.
OPEN_PERIOD = Period(REPORTING_YEAR.first_day, date(2026, 7, 31))

EXACT_FIGURES = [
    "inflows",
    "outflows",
    *(f"{name}_{part}" for name in ROLLING_AVERAGES for part in ("sum", "rows")),
]


class TransactionStore:
    """Append-only transaction table. Month partitions with no new rows are left untouched."""

    def __init__(self, folder: Location) -> None:
        self.table = BatchTable(
            folder / "transactions", partition_by=["month"], codec=COMPACT_CODEC
        )
        self.quarantine = BatchTable(folder / "rejected_lines")

    def read(self) -> DataFrame:
        """Return all stored transactions."""
        return self.table.read().drop("month")

    def seed(self, silver: Silver) -> None:
        """Initialise the table from the Silver transactions if it has no batches yet."""
        if not self.table.batches():
            initial_df = silver.transactions.select(
                *FIELDS, lit(None).cast("string").alias("source_file")
            )
            self.table.append(_partition_by_month(initial_df), batch=0)

    def load(self, validated_df: DataFrame) -> None:
        """Insert the first accepted line for each new transaction ID and quarantine the rejected lines.

        Both tables skip existing rows, so a load is idempotent and can be replayed or resumed. The inserted
        and ignored row counts are recorded in the batch metadata.
        """
        accepted_df = accepted_lines(validated_df)
        deduplicated_df = (
            deduplicate(accepted_df, TRANSACTIONS)
            .withColumn("category", clean_category("category"))
            .select(*FIELDS, col("file_name").alias("source_file"))
        )
        results = run_concurrently(
            validated_df.sparkSession,
            staged=lambda: self.table.stage(
                _partition_by_month(
                    self.table.unseen(deduplicated_df, "transaction_id", accepted_df)
                )
            ),
            quarantined=lambda: self.quarantine.append(
                self.quarantine.unseen(rejected_lines(validated_df), "row_id")
            ),
            offered=accepted_df.count,
        )
        inserted_count = results["staged"].rows.count()
        self.table.publish(
            results["staged"],
            inserted=inserted_count,
            ignored=results["offered"] - inserted_count,
        )


def _partition_by_month(transactions_df: DataFrame) -> DataFrame:
    """Add the ``month`` partition column. Rebalancing by week gives well-sized files and keeps parallelism high."""
    dated_df = transactions_df.withColumns(
        {"month": month_of("transaction_date"), "week": weekofyear("transaction_date")}
    )
    return dated_df.hint("rebalance", "month", "week").drop("week")


class CashflowStore:
    """Versioned monthly cash-flow table. Rows present in the first version also retain their original values.

    Each version records the last transaction batch it includes, so no batch is applied twice. Each period has
    its own table, because a processed batch may contain postings that fall within another period.
    """

    def __init__(self, folder: Location, period: Period) -> None:
        period_folder = folder / f"{period.first_day}_{period.last_day}"
        self.table = UpsertTable(
            period_folder / "monthly_cashflow", ["customer_id", "month"]
        )
        self.period = period

    def read(self) -> DataFrame:
        """Return the current rows, with ``change_kind`` relative to the first version."""
        change_kind = (
            when(isnull("first"), "inserted")
            .when(_differs_from("first"), "updated")
            .otherwise("unchanged")
        )
        return self.table.current().select(
            "customer_id",
            "year_month",
            *MONTHLY_FIGURES,
            change_kind.alias("change_kind"),
        )

    def seed(self, silver: Silver, transaction_store: TransactionStore) -> None:
        """Write the first version from the initial transaction batch, unless that version already exists."""
        initial_silver = repartition_postings_by_account(
            silver.replace(transactions=transaction_store.table.read([0]))
        )
        initial_df = with_rolling_averages(
            aggregate_customer_months(initial_silver, self.period)
        )
        self.table.upsert(
            initial_df.withColumn("first", struct(*EXACT_FIGURES)),
            batch=0,
            covers_batch=0,
        )

    def catch_up(self, silver: Silver, transaction_store: TransactionStore) -> None:
        """Apply all transaction batches committed since the last refresh, including those from interrupted runs."""
        last_applied_batch = self.table.notes(self.table.batches()[-1])["covers_batch"]
        if pending_batches := [
            batch
            for batch in transaction_store.table.batches()
            if batch > last_applied_batch
        ]:
            new_flows_df = aggregate_customer_months(
                silver.replace(
                    transactions=transaction_store.table.read(pending_batches)
                ),
                self.period,
            )
            self.table.upsert(
                self._changes(materialize(new_flows_df)),
                covers_batch=pending_batches[-1],
            )

    def _changes(self, new_flows_df: DataFrame) -> DataFrame:
        """Recompute only the customers in ``new_flows_df`` and return their new or changed rows.

        New flows are added to the stored monthly totals, so earlier transactions are not rescanned. All of a
        customer's rolling averages are recomputed, which propagates a backdated posting to later months.
        """
        stored_df = self.table.current(among=new_flows_df.select("customer_id"))
        joined_df = new_flows_df.join(
            stored_df.select(*self.table.key, struct("*").alias("stored")),
            self.table.key,
            "full",
        )
        totals = {
            name: amount_or_zero(
                amount_or_zero(name) + amount_or_zero(f"stored.{name}")
            )
            for name in ("inflows", "outflows")
        }
        recomputed_df = with_rolling_averages(joined_df.withColumns(totals)).withColumn(
            "first", col("stored.first")
        )
        return recomputed_df.where(isnull("stored") | _differs_from("stored")).drop(
            "stored"
        )


def _differs_from(baseline_col: str) -> Column:
    """Return whether a row's metrics differ from those in the ``baseline_col`` struct.

    Averages are compared as exact fractions: as doubles, 0.30 / 3 and 0.20 / 2 would differ.
    """
    baseline = col(baseline_col)
    has_changed = (col("inflows") != baseline["inflows"]) | (
        col("outflows") != baseline["outflows"]
    )
    for average in ROLLING_AVERAGES:
        sum_col = f"{average}_sum"
        count_col = f"{average}_rows"
        has_changed |= col(sum_col) * baseline[count_col] != baseline[sum_col] * col(
            count_col
        )
    return has_changed


def prepare_load(
    spark: SparkSession, data_dir: str, store: TransactionStore
) -> DataFrame:
    """Seed the store from the transactions in ``data_dir`` if needed, and return the validated landing lines."""
    return run_concurrently(
        spark,
        seed=lambda: store.seed(
            read_or_derive_silver(spark, data_dir, clean_for_storing)
        ),
        judged=lambda: materialize(
            validate_lines(read_table(spark, data_dir, LANDING_LINES))
        ),
    )["judged"]


@command
def incremental_transaction_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the landed lines into the transaction table, skipping existing IDs.

    The first run seeds the table from the Silver transactions. Rejected lines are quarantined, and rerunning
    with the same lines inserts nothing.
    """
    store = TransactionStore(resolve_output_dir(spark, output_dir))
    store.load(prepare_load(spark, data_dir, store))
    return store.read()


@command
def incremental_cashflow_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = OPEN_PERIOD,
) -> DataFrame:
    """Load the landed lines and refresh the stored monthly cash-flow for the affected customers.

    ``change_kind`` indicates whether a row is unchanged, inserted or updated relative to the first version.
    """
    output_location = resolve_output_dir(spark, output_dir)
    silver = read_or_derive_silver(spark, data_dir)
    transaction_store = TransactionStore(output_location)
    cashflow_store = CashflowStore(output_location, period)
    validated_df = prepare_load(spark, data_dir, transaction_store)
    run_concurrently(
        spark,
        seed=partial(cashflow_store.seed, silver, transaction_store),
        load=partial(transaction_store.load, validated_df),
    )
    cashflow_store.catch_up(silver, transaction_store)
    return cashflow_store.read()

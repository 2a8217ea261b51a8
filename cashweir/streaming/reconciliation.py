"""Incremental per-account reconciliation of the transaction stream against the reported balance stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull

from cashweir.commands import command
from cashweir.functions.columns import alias_columns
from cashweir.functions.money import is_effective_posting, amount_or_zero, total
from cashweir.operators.skew import repartition_with_salt
from cashweir.plans.reconciliation import (
    balance_check_columns,
    reconciled,
    reported_balance_struct,
)
from cashweir.plans.silver import read_or_derive_silver
from cashweir.sources.batches import BatchTable, UpsertTable
from cashweir.sources.location import Location
from cashweir.sources.schemas import BALANCE_SNAPSHOTS
from cashweir.sources.scratch import materialize
from cashweir.streaming.job import WRITTEN_AT, StreamJob, read_extract_stream
from cashweir.streaming.transactions import admit_first_arrivals, read_posting_stream


class LiveReconciliation(StreamJob):
    """Upserts the positions of the accounts in each micro-batch.

    Per-account state is a sum and a maximum, so it is independent of how the two streams interleave. One query
    reads both streams, so the table has a single writer. Positions are tracked for every account ID, so records
    that arrive before their account are included once the account is known.
    """

    def __init__(self, folder: Location, accounts: DataFrame) -> None:
        super().__init__(folder)
        self.accounts = materialize(accounts.select("account_id", "opening_balance"))
        self.seen = BatchTable(folder / "seen_transactions")
        self.positions = UpsertTable(folder / "account_positions", ["account_id"])

    def source(self, inbox_dir: str) -> DataFrame:
        postings = read_posting_stream(
            self.folder.spark, inbox_dir, "account_id", "amount", "is_reversed"
        )
        balances = read_extract_stream(self.folder.spark, inbox_dir, BALANCE_SNAPSHOTS)
        reported_balances = balances.select(
            "account_id", reported_balance_struct().alias("reported")
        )
        return postings.unionByName(reported_balances, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch: int) -> None:
        postings = admit_first_arrivals(
            self.seen, batch_df.where(isnull("reported")), batch, self.inbox_dir
        )
        reported_balances = materialize(
            batch_df.where(isnotnull("reported")).select("account_id", "reported")
        )
        account_events = (
            postings.where(is_effective_posting())
            .select("account_id", "row_id", "amount")
            .unionByName(
                reported_balances.withColumn("row_id", col("reported.row_id")),
                allowMissingColumns=True,
            )
            .dropna(subset="account_id")
        )
        # Spark uses a sort-based aggregate for the maximum of a struct, so salt the key to bound the rows per task.
        batch_aggregates = (
            repartition_with_salt(account_events, "account_id", spread_by="row_id")
            .groupBy("account_id")
            .agg(
                total("amount").alias("net_movement"),
                F.max("reported").alias("reported"),
            )
        )
        merge_exprs = {
            "net_movement": amount_or_zero(
                col("net_movement") + amount_or_zero("stored.net_movement")
            ),
            "reported": greatest("reported", "stored.reported"),
        }
        positions = (
            self.positions.changes(batch_aggregates, merge_exprs)
            .join(self.accounts, "account_id", "left")
            .withColumn("closing_balance", col("reported.closing_balance"))
        )
        self.positions.upsert(
            positions.select(
                "account_id",
                "opening_balance",
                *merge_exprs,
                *alias_columns(balance_check_columns())
            ),
            batch,
        )

    def result(self) -> DataFrame:
        """Recompute statuses against the current accounts. A stored status is as of the account's last update."""
        with_reported_balance = self.positions.current().where(isnotnull("reported"))
        positions = with_reported_balance.select(
            "account_id", "net_movement", "reported.closing_balance"
        )
        return reconciled(positions.join(self.accounts, "account_id"))


@command
def stream_reconciliation(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    output_dir: str,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update each account's reconciliation status. Accounts are read once, at startup.

    The output matches ``balance_reconciliation``, regardless of how the two streams interleave.
    """
    job = LiveReconciliation(
        Location(spark, output_dir), read_or_derive_silver(spark, data_dir).accounts
    )
    return job.run(inbox_dir, follow=follow)

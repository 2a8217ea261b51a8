"""Archive expired transactions and carry their net movement forward, so that reconciliation is unaffected."""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from cashweir.commands import command
from cashweir.functions.columns import alias_columns
from cashweir.functions.dates import month_of
from cashweir.functions.money import (
    MONEY_TOTAL_TYPE,
    is_effective_posting,
    amount_or_zero,
    total,
)
from cashweir.period import month_start
from cashweir.plans.landing import FIELD_TYPES
from cashweir.plans.reconciliation import (
    balance_check_columns,
    get_latest_snapshots,
    with_movements,
)
from cashweir.plans.silver import TRANSACTION_COLUMNS, Silver, read_or_derive_silver
from cashweir.session import run_concurrently
from cashweir.sources.batches import BatchTable
from cashweir.sources.location import REPLACED_FOLDER, STAGING_FOLDER, Location
from cashweir.sources.schemas import to_ddl
from cashweir.sources.tables import NULL_PARTITION, create, store

STORED_SCHEMA = to_ddl({**FIELD_TYPES, "row_id": "bigint", "load_date": "date"})


class RetainedTransactions:
    """Live and archive tables partitioned by month, plus each account's archived movement as of every run.

    Fully expired partitions are moved to the archive by rename; only the cut-off month is rewritten. A run commits
    when its balances are published together with its list of renames. The renames are then applied, and are replayed
    on initialization in case the run was interrupted partway through them.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.runs = BatchTable(folder / "brought_forward")
        self._finish_last_run()

    def live(self) -> DataFrame:
        """Return the transactions that have not expired."""
        return self._read("live")

    def archive(self) -> DataFrame:
        """Return the archived transactions, which are stored unchanged."""
        return self._read("archive")

    def seed(self, silver: Silver) -> None:
        """Initialize the live table from the cleaned transactions if it does not exist."""
        (self.folder / "archive").create_folder()
        if not (self.folder / "live").exists():
            transactions = silver.transactions.select(
                *TRANSACTION_COLUMNS, month_of("transaction_date").alias("month")
            )
            store(
                transactions.hint("rebalance", "month"), self.folder / "live", ["month"]
            )

    def expire(self, cut_off: date, accounts: DataFrame) -> None:
        """Archive transactions dated before the cut-off. The run metadata records the cut-off and moved row count."""
        self._finish_last_run()
        run_number = len(self.runs.batches())
        dir_names = (self.folder / "live").children()
        months = {
            name.removeprefix("month=")
            for name in dir_names
            if name.startswith("month=")
        }
        boundary_month = month_start(cut_off).isoformat()
        expired_paths = {
            month: f"live/month={month}"
            for month in sorted(months - {NULL_PARTITION})
            if month < boundary_month
        }
        partition_swaps = []
        is_expired = col("transaction_date") < cut_off
        boundary_path = f"live/month={boundary_month}"
        if (
            boundary_month in months
            and not self._read(boundary_path).where(is_expired).isEmpty()
        ):
            boundary_rows = self._read(boundary_path)
            staging_path = f"{STAGING_FOLDER}/{uuid.uuid4().hex}"
            run_concurrently(
                self.folder.spark,
                expired=partial(
                    create,
                    boundary_rows.where(is_expired),
                    self.folder / staging_path / "expired",
                ),
                rest=partial(
                    create,
                    boundary_rows.where(~is_expired),
                    self.folder / staging_path / "rest",
                ),
            )
            expired_paths[boundary_month] = f"{staging_path}/expired"
            partition_swaps = [
                (
                    boundary_path,
                    f"{REPLACED_FOLDER}/live-{boundary_month}-run{run_number}",
                ),
                (f"{staging_path}/rest", boundary_path),
            ]

        expired_rows = self._read(*expired_paths.values())
        archive_moves = [
            (source, f"archive/month={month}/run={run_number}")
            for month, source in expired_paths.items()
        ]
        balances = self._brought_forward(expired_rows, accounts)
        self.runs.append(
            balances,
            run_number,
            cut_off=cut_off,
            rows_moved=expired_rows.count(),
            renames=archive_moves + partition_swaps,
        )
        self._finish_last_run()

    def positions(self, silver: Silver) -> DataFrame:
        """Count each account's live and archived rows, and reconcile it from its stored balance and live rows only."""
        opening_balances = self.runs.latest().select(
            "account_id", col("brought_forward_balance").alias("opening_balance")
        )
        accounts = (
            with_movements(
                silver.accounts.select("account_id").join(
                    opening_balances, "account_id", "left"
                ),
                self.live(),
            )
            .withColumnRenamed("valid_movement", "net_movement")
            .join(get_latest_snapshots(silver.balance_snapshots), "account_id", "left")
            .join(self.archive().groupBy("account_id").count(), "account_id", "left")
        )
        has_snapshot = isnotnull("snapshot_count")
        check_columns = {
            name: when(has_snapshot, balance_check_columns()[name])
            for name in ("difference", "status")
        }
        return accounts.select(
            "account_id",
            coalesce("count", lit(0)).alias("archived_rows"),
            col("posting_count").alias("live_rows"),
            col("opening_balance").alias("brought_forward_balance"),
            col("net_movement").alias("live_movement"),
            *alias_columns(check_columns),
        )

    def _brought_forward(
        self, expired_rows: DataFrame, accounts: DataFrame
    ) -> DataFrame:
        """Compute brought-forward balances. Movement for unknown accounts is kept in case they arrive later."""
        movements = (
            expired_rows.where(is_effective_posting())
            .select("account_id", "amount")
            .dropna()
        )
        if self.runs.batches():
            movements = movements.union(
                self.runs.latest().select("account_id", "archived_movement")
            )
        account_totals = movements.groupBy("account_id").agg(
            total("amount").alias("amount")
        )
        balance = (col("opening_balance") + amount_or_zero("amount")).cast(
            MONEY_TOTAL_TYPE
        )
        return account_totals.join(
            accounts.select("account_id", "opening_balance"), "account_id", "full"
        ).select(
            "account_id",
            amount_or_zero("amount").alias("archived_movement"),
            balance.alias("brought_forward_balance"),
        )

    def _finish_last_run(self) -> None:
        for run_number in self.runs.batches()[-1:]:
            for source, target in self.runs.notes(run_number)["renames"]:
                if (self.folder / source).exists() and not (
                    self.folder / target
                ).exists():
                    (self.folder / source).move_to(self.folder / target)

    def _read(self, *folders: str) -> DataFrame:
        reader = self.folder.spark.read.schema(STORED_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*((self.folder / name).path for name in folders))


@command
def transaction_retention(
    spark: SparkSession, data_dir: str, output_dir: str, cut_off: date
) -> DataFrame:
    """Archive the stored transactions dated before a cut-off, and reconcile every account without them.

    The first run seeds the live table from the cleaned transactions. Transactions with a null date never expire. For
    any cut-off, ``difference`` and ``status`` match ``balance_reconciliation``; both are null without a snapshot.
    """
    silver = read_or_derive_silver(spark, data_dir)
    retained = RetainedTransactions(Location(spark, output_dir))
    retained.seed(silver)
    retained.expire(cut_off, silver.accounts)
    return retained.positions(silver)

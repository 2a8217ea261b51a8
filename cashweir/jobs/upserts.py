"""Upsert incremental loads into stored tables. Each load writes only new or changed rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    struct,
    when,
)

from cashweir.commands import command
from cashweir.errors import ChecksFailed
from cashweir.functions.columns import first_matching_label
from cashweir.functions.text import is_blank
from cashweir.operators.stacking import union_all
from cashweir.plans.silver import get_current_records
from cashweir.session import run_concurrently
from cashweir.sources.batches import BatchTable, UpsertTable
from cashweir.sources.location import Location
from cashweir.sources.schemas import BALANCE_SNAPSHOTS, CUSTOMERS
from cashweir.sources.scratch import materialize, resolve_output_dir
from cashweir.sources.tables import read_table


class CustomerDimension:
    """Customer dimension with a stable surrogate key: the ``row_id`` of each customer's first loaded row."""

    def __init__(self, folder: Location) -> None:
        self.table = UpsertTable(folder / "customer_dimension", CUSTOMERS.key)

    def read(self) -> DataFrame:
        """Return the current row for each customer."""
        return self.table.current()

    def merge(self, load: DataFrame) -> None:
        """Upsert a load, recording the inserted, updated and rejected row counts in the batch metadata."""
        source_columns = [*CUSTOMERS.columns, "row_id"]
        if self.table.batches():
            versions = self.table.versions()
            surrogate_keys = versions.select(
                col("customer_key").alias("row_id"), "customer_id"
            )
            validate_row_ids_not_reused(
                load, surrogate_keys, versions.select(*source_columns)
            )
        incoming = get_current_records(load, CUSTOMERS).select(
            col("first_row_id").alias("customer_key"),
            *source_columns,
            "first_load_date",
            "last_load_date",
        )
        stored = col("stored")
        is_stale = stored["row_id"] >= col("row_id")
        merged_columns = {
            "customer_key": coalesce(stored["customer_key"], "customer_key"),
            **{
                name: when(is_stale, stored[name]).otherwise(col(name))
                for name in source_columns
            },
            "first_load_date": least(stored["first_load_date"], "first_load_date"),
            "last_load_date": greatest(stored["last_load_date"], "last_load_date"),
        }
        changes = materialize(self.table.changes(incoming, merged_columns))
        counts = changes.agg(
            count_if(isnull("stored")).alias("inserted"),
            count("stored").alias("updated"),
        ).withColumn("rejected", load.agg(count_if(is_blank("customer_id"))).scalar())
        self.table.upsert(changes.drop("stored"), **counts.first().asDict())


class BalanceHistory:
    """The first reported and latest restated balance for each account and snapshot date.

    Each key keeps the records with the lowest and highest ``row_id``, so merges are idempotent and order-independent.
    """

    def __init__(self, folder: Location) -> None:
        self.table = UpsertTable(
            folder / "balance_history",
            BALANCE_SNAPSHOTS.key,
            partition_by=["snapshot_date"],
        )
        self.quarantine = BatchTable(folder / "rejected_balances")

    def read(self) -> DataFrame:
        """Return the current row for each account and snapshot date."""
        first_balance = col("first.closing_balance")
        latest_balance = col("last.closing_balance")
        return self.table.current().select(
            *self.table.key,
            latest_balance,
            first_balance.alias("first_reported_balance"),
            (~first_balance.eqNullSafe(latest_balance)).alias("restated"),
            "last.row_id",
            "last.load_date",
        )

    def merge(self, load: DataFrame) -> None:
        """Upsert a load, quarantining rows with a blank account id or a null snapshot date."""
        if self.table.batches() and self.quarantine.batches():
            stored_dfs = [
                self.table.versions().select(*self.table.key, f"{column}.*")
                for column in ("first", "last")
            ]
            validate_row_ids_not_reused(
                load, *stored_dfs, self.quarantine.read().drop("reason")
            )
        rejection_rules = {
            "blank_id": is_blank("account_id"),
            "no_date": isnull("snapshot_date"),
        }
        flagged = load.withColumn("reason", first_matching_label(rejection_rules))
        run_concurrently(
            load.sparkSession,
            history=lambda: self.table.upsert(
                self._changes(flagged.where(isnull("reason")))
            ),
            rejected=lambda: self.quarantine.append(
                self.quarantine.unseen(flagged.dropna(subset="reason"), "row_id")
            ),
        )

    def _changes(self, snapshots: DataFrame) -> DataFrame:
        record = struct("row_id", "closing_balance", "load_date")
        incoming = snapshots.groupBy(*self.table.key).agg(
            F.min(record).alias("first"), F.max(record).alias("last")
        )
        merged_columns = {
            "first": least("first", "stored.first"),
            "last": greatest("last", "stored.last"),
        }
        return self.table.changes(incoming, merged_columns).drop("stored")


def validate_row_ids_not_reused(load: DataFrame, *stored_dfs: DataFrame) -> None:
    """Raise if a load reuses a stored ``row_id`` for a different row, for example after a sequence reset.

    Replaying a load is allowed. Row ids increase across loads, so the range filter skips most stored files.
    """
    min_row_id, max_row_id = load.agg(F.min("row_id"), F.max("row_id")).first()

    def find_conflicts(stored: DataFrame) -> DataFrame:
        record = struct(*(name for name in stored.columns if name != "load_date"))
        overlapping = stored.where(
            col("row_id").between(min_row_id, max_row_id)
        ).select("row_id", record.alias("stored"))
        return (
            load.join(overlapping, "row_id")
            .where(record != col("stored"))
            .select("row_id")
        )

    if reused_count := union_all(map(find_conflicts, stored_dfs)).distinct().count():
        raise ChecksFailed(
            f"{reused_count} row ids of this load belong to other stored rows; number loads consecutively"
        )


def merge_loads(
    table: CustomerDimension | BalanceHistory, loads: Iterable[DataFrame]
) -> DataFrame:
    """Merge loads sequentially, publishing each before starting the next, and return the table's current rows."""
    for load in loads:
        table.merge(load)
    return table.read()


@command
def customer_dimension_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a directory's customer records into the stored dimension, keeping surrogate keys stable.

    An incoming record replaces a stored one only if it arrived later. Customers missing from a load are never deleted.
    """
    return merge_loads(
        CustomerDimension(resolve_output_dir(spark, output_dir)),
        [read_table(spark, data_dir, CUSTOMERS)],
    )


@command
def balance_snapshot_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a directory's balance snapshots, including late-arriving and restated ones, into the stored history.

    ``restated`` flags balances that differ from the first reported value.
    """
    history = BalanceHistory(resolve_output_dir(spark, output_dir))
    return merge_loads(history, [read_table(spark, data_dir, BALANCE_SNAPSHOTS)])

"""Cleaning and deduplicating transactions as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cashweir.commands import command
from cashweir.functions.text import is_blank
from cashweir.plans.silver import (
    TRANSACTION_COLUMNS,
    standardise_transactions,
    deduplicate_stored,
    drop_blank_ids,
)
from cashweir.session import run_concurrently
from cashweir.sources.batches import BatchTable
from cashweir.sources.location import Location
from cashweir.sources.schemas import TRANSACTIONS
from cashweir.sources.scratch import materialize
from cashweir.streaming.job import (
    WRITTEN_AT,
    StreamJob,
    read_extract_stream,
    find_earlier_pending_rows,
)


def read_posting_stream(
    spark: SparkSession, inbox_dir: str, *columns: str
) -> DataFrame:
    """Stream standardised transactions. Columns are selected here because a micro-batch cannot prune its scan."""
    deliveries = standardise_transactions(
        read_extract_stream(spark, inbox_dir, TRANSACTIONS), WRITTEN_AT
    )
    return deliveries.select("row_id", "transaction_id", WRITTEN_AT, *columns)


def admit_first_arrivals(
    table: BatchTable, deliveries: DataFrame, batch: int, inbox_dir: str
) -> DataFrame:
    """Append the first occurrence of each transaction not already in the table, and return the written rows.

    A duplicate read before its original is dropped, and the original is appended when its own batch is processed.
    """
    ids = materialize(
        drop_blank_ids(deliveries, TRANSACTIONS).select("row_id", TRANSACTIONS.id)
    )
    deduplicated = deduplicate_stored(deliveries.drop(WRITTEN_AT), TRANSACTIONS, ids)
    if (
        pending_rows := find_earlier_pending_rows(deliveries, inbox_dir, TRANSACTIONS)
    ) is not None:
        originals = pending_rows.groupBy(col(TRANSACTIONS.id).alias("original")).agg(
            F.min("row_id").alias("first_row_id")
        )
        is_duplicate = (col(TRANSACTIONS.id) == col("original")) & (
            col("row_id") > col("first_row_id")
        )
        deduplicated = deduplicated.join(originals, is_duplicate, "left_anti")
    return table.append(
        table.unseen(deduplicated, TRANSACTIONS.id, drawn_from=ids), batch
    )


class TransactionCleaner(StreamJob):
    """Appends the first occurrence of each transaction to Silver, and quarantines rows with a blank ID."""

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.silver = BatchTable(folder / "clean_transactions")
        self.quarantine = BatchTable(folder / "blank_ids")

    def source(self, inbox_dir: str) -> DataFrame:
        return read_extract_stream(self.folder.spark, inbox_dir, TRANSACTIONS)

    def process(self, batch_df: DataFrame, batch: int) -> None:
        deliveries = standardise_transactions(batch_df, WRITTEN_AT).select(
            *TRANSACTION_COLUMNS, WRITTEN_AT
        )
        run_concurrently(
            batch_df.sparkSession,
            silver=partial(
                admit_first_arrivals, self.silver, deliveries, batch, self.inbox_dir
            ),
            quarantine=partial(
                self.quarantine.append,
                batch_df.where(is_blank("transaction_id")).drop(WRITTEN_AT),
                batch,
            ),
        )

    def result(self) -> DataFrame:
        return self.silver.read()


@command
def stream_clean_transactions(
    spark: SparkSession, inbox_dir: str, output_dir: str, follow: bool = False
) -> DataFrame:
    """Clean and deduplicate incoming transactions into Silver, exactly once across restarts.

    The output matches ``clean_transactions``, regardless of how the input is batched or how late a duplicate
    arrives.
    """
    return TransactionCleaner(Location(spark, output_dir)).run(inbox_dir, follow=follow)

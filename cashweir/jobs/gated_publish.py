"""Write-audit-publish for landed files: each file is published atomically or held."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    size,
    when,
)

from cashweir.commands import command
from cashweir.functions.columns import sum_counts_where
from cashweir.functions.money import amount_or_zero
from cashweir.operators.integrity import repeated_keys
from cashweir.operators.skew import salted_lookup_join
from cashweir.plans.landing import accepted_lines, validate_lines
from cashweir.session import run_concurrently
from cashweir.sources.batches import BatchTable
from cashweir.sources.location import Location
from cashweir.sources.schemas import ACCOUNTS, LANDING_LINES
from cashweir.sources.scratch import materialize, resolve_output_dir
from cashweir.sources.tables import read_table

CHECKS = ["rejected_lines", "repeated_ids", "unknown_account_lines"]


def audit_files(
    lines_df: DataFrame, validated_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    """Return each file's data line count, failure count per check, and list of ``failed_checks``."""
    accepted_df = accepted_lines(validated_df)
    unknown_accounts_df = (
        accepted_df.groupBy("file_name", "account_id")
        .agg(count("*").alias("unknown_account_lines"))
        .join(accounts_df.select("account_id").distinct(), "account_id", "left_anti")
    )
    is_rejected = isnotnull("reject_reason").cast("int")
    line_counts_df = validated_df.select(
        "file_name", lit(1).alias("data_lines"), is_rejected.alias("rejected_lines")
    )
    duplicates_df = repeated_keys(accepted_df, "file_name", "transaction_id").select(
        "file_name", lit(1).alias("repeated_ids")
    )
    # Start from all lines so that header-only files are included.
    counts_df = lines_df.select("file_name")
    for check_df in (
        line_counts_df,
        duplicates_df,
        unknown_accounts_df.drop("account_id"),
    ):
        counts_df = counts_df.unionByName(check_df, allowMissingColumns=True)
    return (
        counts_df.groupBy("file_name")
        .agg(*[sum_counts_where(name).alias(name) for name in ("data_lines", *CHECKS)])
        .withColumn(
            "failed_checks",
            array_compact(array(*[when(col(name) > 0, name) for name in CHECKS])),
        )
    )


class GatedPublisher:
    """Publishes the rows of files that pass the audit and holds the lines of files that fail."""

    def __init__(self, folder: Location) -> None:
        self.published = BatchTable(folder / "published_transactions")
        self.held = BatchTable(folder / "held_lines")

    def offer(self, lines_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
        """Stage and audit files, publish or hold each one, and return the status of each file.

        Files are identified by name, so a file is never appended to the same table twice.
        A held file is published once it is resubmitted and passes the audit.
        """
        staged_df = materialize(validate_lines(lines_df))
        audit_df = materialize(audit_files(lines_df, staged_df, accounts_df))
        passed = size("failed_checks") == 0
        passed_df = audit_df.where(passed).select("file_name")
        failed_df = audit_df.where(~passed).drop("data_lines", *CHECKS)
        run_concurrently(
            lines_df.sparkSession,
            publish=partial(
                _append_new_files, self.published, accepted_lines(staged_df), passed_df
            ),
            hold=partial(
                _append_new_files,
                self.held,
                staged_df.select(*lines_df.columns, "reject_reason"),
                failed_df,
            ),
        )
        published_by_file = self.published.near(audit_df, "file_name").groupBy(
            "file_name"
        )
        published_totals_df = published_by_file.agg(
            count("*").alias("rows"), F.sum("amount").alias("amount")
        )
        return audit_df.join(published_totals_df, "file_name", "left").select(
            "file_name",
            "data_lines",
            *CHECKS,
            when(passed | isnotnull("rows"), "PUBLISHED")
            .otherwise("HELD")
            .alias("status"),
            coalesce("rows", lit(0)).alias("published_rows"),
            amount_or_zero("amount").alias("published_amount"),
        )


def _append_new_files(table: BatchTable, rows: DataFrame, files: DataFrame) -> None:
    """Append the rows of any ``files`` not already in the table, as a single batch."""
    if table.batches():
        files = files.join(
            table.near(files, "file_name").select("file_name").distinct(),
            "file_name",
            "left_anti",
        )
    table.append(salted_lookup_join(rows, files, "file_name", spread_by="row_id"))


@command
def gated_delivery_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage and audit each landed file, then publish it atomically or hold it.

    A file passes if it has no rejected lines, duplicate transaction IDs or unknown accounts. Returns one row
    per file.
    """
    publisher = GatedPublisher(resolve_output_dir(spark, output_dir))
    return publisher.offer(
        read_table(spark, data_dir, LANDING_LINES),
        read_table(spark, data_dir, ACCOUNTS),
    )

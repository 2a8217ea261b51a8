"""Exactly-once ingestion of text files from a landing directory. Source files are never moved or modified."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit

from cashweir.commands import command
from cashweir.plans.landing import accepted_lines, validate_lines, rejected_lines
from cashweir.session import run_concurrently
from cashweir.sources.batches import BatchTable
from cashweir.sources.landed_files import FileRegistry, read_landed_lines
from cashweir.sources.location import Location
from cashweir.sources.schemas import LANDING_LINES
from cashweir.sources.scratch import materialize
from cashweir.streaming.job import StreamJob


class LandingJob(StreamJob):
    """Base class for jobs that process the lines of landed files, using the file registry as the streaming source."""

    def __init__(self, folder: Location, unfinished: str | None = None) -> None:
        super().__init__(folder)
        self.register = FileRegistry(folder, unfinished)

    @abstractmethod
    def take(self, lines: DataFrame, batch: int) -> None:
        """Process the numbered lines of one micro-batch of files. Implementations must be idempotent."""

    def notice_arrivals(self, inbox_dir: str) -> None:
        self.register.enter_new_files(Location(self.folder.spark, inbox_dir))

    def source(self, inbox_dir: str) -> DataFrame:
        return self.register.entries()

    def process(self, batch_df: DataFrame, batch: int) -> None:
        self.take(read_landed_lines(batch_df), batch)


class BronzeIngest(LandingJob):
    """Appends every line to Bronze unchanged.

    Bronze is stored as the raw table ``landing_lines``, with a ``row_id`` that increases monotonically across runs,
    so the job's directory can be used as ``data_dir`` for commands that read landed lines.
    """

    def __init__(self, folder: Location, unfinished: str | None = None) -> None:
        super().__init__(folder, unfinished)
        self.bronze = BatchTable(folder / LANDING_LINES.parquet_name)

    def take(self, lines: DataFrame, batch: int) -> None:
        published_batches = self.bronze.batches()
        if batch in published_batches:
            return
        row_id_offset = (
            self.bronze.notes(published_batches[-1])["last_row_id"]
            if published_batches
            else 0
        )
        audit_columns = {
            "row_id": col("row_id") + row_id_offset,
            "ingested_at": current_timestamp(),
        }
        staged = self.bronze.stage(lines.withColumns(audit_columns))
        self.bronze.publish(
            staged, batch, last_row_id=row_id_offset + staged.rows.count()
        )

    def result(self) -> DataFrame:
        return self.bronze.read().select(
            "file_name", "line_number", "line_text", "ingested_at"
        )


class LandingValidator(LandingJob):
    """Routes each data line of incoming CSV files to the accepted table or the quarantine table."""

    def __init__(self, folder: Location, unfinished: str | None = None) -> None:
        super().__init__(folder, unfinished)
        self.accepted = BatchTable(folder / "accepted_lines")
        self.quarantine = BatchTable(folder / "rejected_lines")

    def take(self, lines: DataFrame, batch: int) -> None:
        validated_lines = materialize(validate_lines(lines).drop("row_id"))
        run_concurrently(
            lines.sparkSession,
            accepted=partial(
                self.accepted.append, accepted_lines(validated_lines), batch
            ),
            rejected=partial(
                self.quarantine.append, rejected_lines(validated_lines), batch
            ),
        )

    def result(self) -> DataFrame:
        accepted = self.accepted.read().select(
            "file_name", lit("accepted").alias("outcome"), "amount"
        )
        rejected = self.quarantine.read().select(
            "file_name", col("reject_reason").alias("outcome")
        )
        return (
            accepted.unionByName(rejected, allowMissingColumns=True)
            .groupBy("file_name", "outcome")
            .agg(count("*").alias("line_count"), F.sum("amount").alias("total_amount"))
        )


@command
def bronze_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    follow: bool = False,
    unfinished: str | None = None,
) -> DataFrame:
    """Append newly landed files to the Bronze table, with line numbers and an ingestion timestamp.

    Every line is stored verbatim, including headers and malformed lines, so it can be reprocessed with new rules.
    """
    return BronzeIngest(Location(spark, output_dir), unfinished).run(
        landing_dir, follow=follow
    )


@command
def stream_landing_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    follow: bool = False,
    unfinished: str | None = None,
) -> DataFrame:
    """Validate incoming CSV files, and count each file's accepted and rejected lines.

    Applies the same rules as ``landing_schema_enforcement``. Each data line is written to exactly one of two tables.
    """
    return LandingValidator(Location(spark, output_dir), unfinished).run(
        landing_dir, follow=follow
    )

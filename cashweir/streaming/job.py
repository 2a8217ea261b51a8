"""Shared infrastructure for streaming jobs: file sources, checkpointing and idempotent writes.

Spark may replay a micro-batch after a restart. Every write is therefore keyed by batch ID, and batches that
are already published are skipped, which gives exactly-once semantics.

State is kept in the job's tables rather than in a watermarked state store, because a duplicate or a restatement
can arrive months later and must still be detected.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from cashweir.sources.batches import NoPublishedBatchError
from cashweir.sources.location import Location
from cashweir.sources.schemas import Extract
from cashweir.sources.scratch import working_space

# By default, a file that is over a week older than the newest one is silently ignored.
SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

# Maximum micro-batch size when processing a backlog. A file above the limit gets its own batch.
BYTES_PER_TRIGGER = 64 << 30

WRITTEN_AT = "written_at"
FILE_TIME = "_metadata.file_modification_time"

POLL_SECONDS = 5


def read_extract_stream(
    spark: SparkSession, inbox_dir: str, extract: Extract
) -> DataFrame:
    """Stream an extract's Parquet files from ``<inbox_dir>/<name>``, adding their modification time as ``written_at``.

    A delivery is a file or a directory. Deliveries must be moved in atomically and arrive in ``row_id`` order.
    Spark batches a backlog by file age, so rows may be read out of order: see :func:`find_earlier_pending_rows`.
    """
    folder = Location(spark, inbox_dir) / extract.name
    # Spark cannot monitor a missing directory, and this one would not exist until the extract's first delivery.
    folder.create_folder()
    reader = spark.readStream.schema(extract.schema).options(
        **SOURCE_OPTIONS, maxBytesPerTrigger=BYTES_PER_TRIGGER
    )
    return reader.parquet(folder.path).withColumn(WRITTEN_AT, col(FILE_TIME))


def find_earlier_pending_rows(
    batch_df: DataFrame, inbox_dir: str, extract: Extract
) -> DataFrame | None:
    """Return a superset of the pending rows whose ``row_id`` is below the micro-batch's maximum.

    Files are processed oldest first, so only those at least as recent as the batch's newest file are scanned.
    Returns None if no rows can be pending.
    """
    folder = Location(batch_df.sparkSession, inbox_dir) / extract.name
    if folder.total_bytes() <= BYTES_PER_TRIGGER:
        return None
    max_mtime_micros, max_row_id = batch_df.agg(
        unix_micros(F.max(WRITTEN_AT)), F.max("row_id")
    ).first()
    if max_mtime_micros is None:
        return None
    inbox_df = folder.spark.read.schema(extract.schema).parquet(
        folder.path, recursiveFileLookup=True
    )
    return inbox_df.where(
        (col(FILE_TIME) >= timestamp_micros(lit(max_mtime_micros)))
        & (col("row_id") < max_row_id)
    )


class StreamJob(ABC):
    """Base class for streaming jobs. Tables and checkpoint are stored under ``folder`` and must be kept together."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.inbox_dir: str | None = None

    @abstractmethod
    def source(self, inbox_dir: str) -> DataFrame:
        """Return the job's input stream."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def notice_arrivals(self, inbox_dir: str) -> None:
        """Register new files with the source, if it does not monitor the inbox itself."""

    def start(self, inbox_dir: str, *, follow: bool = True) -> StreamingQuery:
        """Start or resume the query. Without ``follow``, it stops after processing all available data."""
        self._claim_folder()
        self.inbox_dir = inbox_dir
        self.notice_arrivals(inbox_dir)
        writer = self.source(inbox_dir).writeStream.foreachBatch(self._process_and_tidy)
        writer = writer.option("checkpointLocation", (self.folder / "_checkpoint").path)
        return (writer if follow else writer.trigger(availableNow=True)).start()

    def catch_up(self, query: StreamingQuery, inbox_dir: str) -> None:
        """Block until a running query has processed all available data."""
        self.notice_arrivals(inbox_dir)
        query.processAllAvailable()

    def run(self, inbox_dir: str, *, follow: bool = False) -> DataFrame:
        """Process all available data and return the result. With ``follow``, keep running until stopped."""
        query = self.start(inbox_dir, follow=follow)
        while not query.awaitTermination(POLL_SECONDS):
            if follow:
                self.notice_arrivals(inbox_dir)
        try:
            return self.result()
        except NoPublishedBatchError:
            # No files have arrived yet. Process an empty batch with ID -1 to initialise the table schemas.
            self._process_and_tidy(
                self.folder.spark.createDataFrame([], self.source(inbox_dir).schema), -1
            )
            return self.result()

    def _claim_folder(self) -> None:
        """Record or verify directory ownership. Another job's checkpoint and batch IDs would silently skip rows."""
        owner_file = self.folder / "_job.json"
        job_name = type(self).__name__
        if not owner_file.exists():
            owner_file.write_json({"job": job_name})
        elif (owner := owner_file.read_json()["job"]) != job_name:
            raise ValueError(
                f"{self.folder.path} belongs to {owner}; give {job_name} a folder of its own"
            )

    def _process_and_tidy(self, batch_df: DataFrame, batch: int) -> None:
        with working_space(self.folder.spark):
            self.process(batch_df, batch)

"""Read and write UTF-8 CSV with a header, preserving quotes, commas, backslashes, newlines and whitespace."""

from pyspark.sql import DataFrame

from cashweir.sources.location import Location
from cashweir.sources.schemas import to_ddl

# Follow RFC 4180. By default, Spark escapes with a backslash and trims values on write.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so keep each file small enough for a single task.
MAX_ROWS_PER_FILE = 1_000_000


def read_csv(location: Location, schema: str) -> DataFrame:
    """Read the output of :func:`store_csv`, one task per file. A header or type mismatch fails the job."""
    reader = location.spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(
        location.settled().path, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def store_csv(
    rows: DataFrame,
    location: Location,
    rows_per_file: int = MAX_ROWS_PER_FILE,
    *,
    compressed: bool = False,
) -> DataFrame:
    """Write a directory of plain or gzipped CSV files, replacing the previous version, and read it back."""
    codec = "gzip" if compressed else "none"
    with location.new_version() as staging_dir:
        rows.write.options(
            **CSV_OPTIONS, maxRecordsPerFile=rows_per_file, compression=codec
        ).csv(staging_dir.path)
    return read_csv(location, to_ddl(dict(rows.dtypes)))

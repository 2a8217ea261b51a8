"""Collections of named tables, and helpers to read and write them as Parquet."""

from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, partial
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from cashweir.session import run_concurrently, default_setting
from cashweir.sources.location import Location, FileStatus
from cashweir.sources.schemas import RAW_TABLES, Table
from cashweir.sources.views import refresh_views

Source = DataFrame | Callable[[], DataFrame]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Covers five years of monthly partitions. A task that exceeds the limit falls back to sorting its remaining rows.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 64


class Tables:
    """A thread-safe collection of named DataFrames. Callable sources are evaluated once, on first access."""

    def __init__(self, **sources: Source) -> None:
        self._sources = sources
        self._locks = {name: Lock() for name in sources}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            source = self._sources[name]
            if not isinstance(source, DataFrame):
                source = self._sources[name] = source()
        return source

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._sources:
            raise AttributeError(f"this {type(self).__name__} has no table {name!r}")
        return self[name]

    def build(self, spark: SparkSession, names: Iterable[str]) -> None:
        """Build the named tables concurrently. Each build blocks until its dependencies are ready."""
        run_concurrently(
            spark, **{name: partial(self.__getitem__, name) for name in names}
        )

    def replace(self, **sources: Source) -> Self:
        """Return a copy with the given tables replaced, usually by their materialized versions."""
        existing_sources = {
            name: partial(self.__getitem__, name) for name in self._sources
        }
        return type(self)(**existing_sources | sources)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    location = (Location(spark, data_dir) / table.parquet_name).settled()
    _require_columns(
        location, location.status() if location.exists() else None, *table.layout
    )
    return spark.read.schema(table.schema).parquet(location.path)


@lru_cache(maxsize=128)
def _require_columns(
    location: Location, _version: FileStatus | None, *columns: str
) -> None:
    """Fail on missing columns, which a declared schema would read as null. Cached per version, as it runs a job."""
    location.spark.read.parquet(location.path).select(*columns)


def read_raw(spark: SparkSession, data_dir: str) -> Tables:
    """Return the raw tables in ``data_dir``, keyed by name and loaded lazily."""
    return Tables(
        **{
            table.name: partial(read_table, spark, data_dir, table)
            for table in RAW_TABLES
        }
    )


def create(
    rows: DataFrame,
    location: Location,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Write a Parquet table to a path that does not exist yet and read it back, with partition columns last."""
    _write_files(rows, location, partition_by, codec)
    return location.spark.read.schema(rows.schema).parquet(location.path)


def write_with_quarantine(
    rows: DataFrame,
    quarantine_col: str,
    location: Location,
    quarantine_dir: Location,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split valid and quarantined rows in a single write, and read both back.

    Rows whose ``quarantine_col`` struct is null form a new table at ``location``. The rest stay in ``quarantine_dir``,
    which must be an unused path on the same file system, and are returned as the fields of that struct.
    """
    # Quarantined rows may have arbitrary partition values, so they all go to a single partition.
    partition_exprs = {
        "kept": isnull(quarantine_col),
        **{name: when(isnull(quarantine_col), col(name)) for name in partition_by},
    }
    _write_files(
        rows.withColumns(partition_exprs), quarantine_dir, list(partition_exprs), codec
    )
    if not (quarantine_dir / "kept=true").exists():
        _write(rows.where(lit(False)), quarantine_dir / "kept=true", partition_by)
    (quarantine_dir / "kept=false").create_folder()
    (quarantine_dir / "kept=true").move_to(location)
    valid_df = location.spark.read.schema(rows.drop(quarantine_col).schema).parquet(
        location.path
    )
    return valid_df, location.spark.read.schema(rows.schema).parquet(
        (quarantine_dir / "kept=false").path
    ).select(f"{quarantine_col}.*")


def store(
    rows: DataFrame, location: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite a Parquet table, refresh dependent views, and read the table back."""
    with location.new_version() as version:
        _write(rows, version, partition_by)
    refresh_views(location)
    return location.spark.read.schema(rows.schema).parquet(location.path)


def store_all(folder: Location, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each to ``<folder>/<name>``."""
    writes = {
        name: partial(store, rows, folder / name) for name, rows in tables.items()
    }
    return run_concurrently(folder.spark, **writes)


def _write_files(
    rows: DataFrame,
    location: Location,
    partition_by: Sequence[str],
    codec: str | None = None,
) -> None:
    """Write Parquet with concurrent partition writers. The default per-task sort needs ten times the data size."""
    if not partition_by:
        rows.write.parquet(location.path, compression=codec)
        return
    with default_setting(rows.sparkSession, OPEN_FILES_SETTING, str(OPEN_FILES)):
        rows.write.parquet(
            location.path, partitionBy=list(partition_by), compression=codec
        )


def _write(rows: DataFrame, location: Location, partition_by: Sequence[str]) -> None:
    _write_files(rows, location, partition_by)
    if partition_by and not any(
        name.startswith(f"{partition_by[0]}=") for name in location.children()
    ):
        # Write an empty file so that readers can still infer the schema.
        partition_path = "/".join(f"{name}={NULL_PARTITION}" for name in partition_by)
        rows.drop(*partition_by).where(lit(False)).write.parquet(
            (location / partition_path).path
        )

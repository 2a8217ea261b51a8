"""Helpers for running Arrow and NumPy code on executors in size-limited blocks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

import cashweir
from cashweir.sources.scratch import get_process_scratch_dir

# Intermediate NumPy arrays use roughly 20 times as much memory as the input text.
BLOCK_BYTES = 2 << 20

# Spark's default batches can contain tens of megabytes of text, and the JVM and Python each hold several copies.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20

_shipping_lock = Lock()


def text_column() -> Column:
    """Return ``text`` as normalized for all operators: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def map_text_column(
    df: DataFrame,
    func: Callable[[pa.Array], Iterable[Sequence]],
    schema: pa.Schema,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF. Only the ``text`` column is sent to Python.

    ``func`` takes a block of texts and yields the output columns for all of them, in one or more consecutive chunks.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in block_slices(texts, block_bytes):
                for columns in func(texts[block]):
                    yield pa.record_batch(
                        list(columns), schema=schema
                    ).to_struct_array()
                    _release_unused_memory()

    prepare_session(df.sparkSession)
    # Mark the UDF nondeterministic, or Catalyst would evaluate it again for a filter on its result.
    udf = arrow_udf(process_batches, from_arrow_schema(schema)).asNondeterministic()
    return with_struct_fields(df, udf(text_column()), schema.names)


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named struct fields as top-level columns, replacing any columns with the same names."""
    temp_col = f"record_{uuid.uuid4().hex}"
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield sequences of columns matching ``schema``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=schema)
            _release_unused_memory()

    prepare_session(df.sparkSession)
    return df.mapInArrow(process_batches, from_arrow_schema(schema))


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of about ``block_bytes`` each. Individual texts are never split."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + 1, block_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``block_bytes`` in its ``text`` column."""
    return (
        batch[block]
        for batch in batches
        for block in block_slices(batch["text"], block_bytes)
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def batches_to_rows(
    batches: Iterable[pa.RecordBatch], at_once: int = 1024
) -> Iterator[tuple]:
    """Yield each row as a tuple of Python values, converting ``at_once`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, at_once).columns)
            )


def rows_to_batches(rows: Iterable[tuple], at_once: int = 1024) -> Iterator[list[list]]:
    """Group row tuples into columnar batches of up to ``at_once`` rows, for :func:`map_batches`."""
    buffer = []
    for row in rows:
        buffer.append(row)
        if len(buffer) == at_once:
            yield [list(column) for column in zip(*buffer)]
            buffer = []
    if buffer:
        yield [list(column) for column in zip(*buffer)]


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors, and set the Arrow batch size limit if it is not already configured."""
    _ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors, using one zip per application in the shared scratch directory."""
    package_dir = Path(cashweir.__file__).parent
    with _shipping_lock:
        shipped_paths = _shipped_archives(spark.sparkContext)
        # If the package is not a directory, it was already imported from an archive passed to spark-submit.
        if shipped_paths or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        target = get_process_scratch_dir(spark) / f"cashweir-{uuid.uuid4().hex}.zip"
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.qualified())
        shipped_paths.append(target.path)


def _release_unused_memory() -> None:
    """Return freed memory to the OS. Arrow's allocator otherwise retains it, so NumPy cannot reuse it."""
    pa.default_memory_pool().release_unused()


@cache
def _shipped_archives(application: SparkContext) -> list[str]:
    return []

"""Scratch storage that survives executor loss, in the shared directory set by ``spark.checkpoint.dir``."""

import atexit
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from threading import Lock

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from cashweir.sources.location import Location
from cashweir.sources.tables import create

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_scratch_dir: ContextVar[str | None] = ContextVar("open_space", default=None)
_process_scratch_dirs: dict[str, str] = {}
_lock = Lock()


def new_scratch_dir(spark: SparkSession) -> Location:
    """Return a unique directory, deleted when the active :func:`working_space` exits, or else at process exit."""
    return (
        Location(
            spark, _active_scratch_dir.get() or get_process_scratch_dir(spark).path
        )
        / f"cashweir-{uuid.uuid4().hex}"
    )


def get_process_scratch_dir(spark: SparkSession) -> Location:
    """Return this process's scratch directory under the shared directory. It is deleted at process exit."""
    shared_dir = get_shared_dir(spark)
    with _lock:
        if shared_dir not in _process_scratch_dirs:
            cleanup_stack = ExitStack()
            # The JVM may already have shut down when cleanup runs.
            cleanup_stack.enter_context(suppress(Py4JError, OSError))
            _process_scratch_dirs[shared_dir] = cleanup_stack.enter_context(
                Location(spark, shared_dir).temporary_folder()
            ).path
            atexit.register(cleanup_stack.close)
    return Location(spark, _process_scratch_dirs[shared_dir])


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit. DataFrames backed by them must be consumed inside the block."""
    with Location(spark, get_shared_dir(spark)).temporary_folder() as scratch_dir:
        token = _active_scratch_dir.set(scratch_dir.path)
        try:
            yield
        finally:
            _active_scratch_dir.reset(token)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> Location:
    """Return ``output_dir`` if given, or a scratch directory when only the job's result is needed."""
    return Location(spark, output_dir) if output_dir else new_scratch_dir(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back for reuse. Unlike a cache, this survives executor loss."""
    return create(rows, new_scratch_dir(rows.sparkSession))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    with _lock:
        return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    """Return the per-process temporary directory used in local mode. It is deleted at process exit."""
    return TemporaryDirectory(prefix="cashweir-", ignore_cleanup_errors=True)

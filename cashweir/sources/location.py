"""Path operations for any file system that Spark supports."""

import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Spark's readers ignore names that start with an underscore.
STAGING_FOLDER = "_staging"
REPLACED_FOLDER = "_replaced"


class FileStatus(NamedTuple):
    """Metadata for a file or directory."""

    is_folder: bool
    size: int
    modified_at: datetime


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through the session's Hadoop configuration.

    There is no general delete operation: only directories created by :meth:`temporary_folder` are ever removed.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._hadoop()[1].getName()

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(self.spark, self._hadoop()[1].getParent().toString() or ".")

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark's readers match it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme and authority."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._hadoop()
        return fs.exists(path)

    def status(self) -> FileStatus:
        """Return the type, size and modification time of this path."""
        fs, path = self._hadoop()
        file_status = fs.getFileStatus(path)
        modified_at = datetime.fromtimestamp(
            file_status.getModificationTime() / 1000, UTC
        )
        return FileStatus(file_status.isDirectory(), file_status.getLen(), modified_at)

    def total_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this directory."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def create_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        fs, path = self._hadoop()
        fs.mkdirs(path)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist. Atomic on hierarchical file systems such as HDFS."""
        _, path = self._hadoop()
        fs, destination = target._hadoop()
        if fs.exists(destination):
            raise FileExistsError(target.path)
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def copy_to(self, target: "Location") -> None:
        """Copy this file byte for byte to ``target``, which must not exist."""
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            *self._hadoop(),
            *target._hadoop(),
            False,
            False,
            self.spark._jsc.hadoopConfiguration(),
        )

    @contextmanager
    def new_version(self) -> Iterator["Location"]:
        """Yield a staging location that replaces this directory if the block succeeds.

        Spark's overwrite mode deletes before it writes, so a failed job would lose the table. Instead, the
        previous version stays in place until the new one is complete, and is then archived in ``_replaced``.
        """
        version = (
            f"{self.name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        staging_dir = self.parent / STAGING_FOLDER / version
        yield staging_dir
        if self.settled().exists():
            self.move_to(self.parent / REPLACED_FOLDER / version)
        self._take(staging_dir)

    def settled(self) -> "Location":
        """Recover any :meth:`new_version` commit interrupted between its two renames, and return this location."""
        if not self.exists():
            self.parent.settle_contents()
        return self

    def settle_contents(self) -> None:
        """Commit each staged version in this directory whose previous version has already been archived."""
        for version in set((self / REPLACED_FOLDER).children()) & set(
            (self / STAGING_FOLDER).children()
        ):
            target = self / version.rsplit("-", 2)[0]
            if not target.exists():
                target._take(self / STAGING_FOLDER / version)

    @contextmanager
    def temporary_folder(self) -> Iterator["Location"]:
        """Create a temporary subdirectory and delete it when the block exits."""
        temp_dir = self / f"temporary-{uuid.uuid4().hex}"
        fs, path = temp_dir._hadoop()
        fs.mkdirs(path)
        try:
            yield temp_dir
        finally:
            fs.delete(path, True)

    def write_json(self, record: Mapping[str, Any]) -> None:
        """Write one small record as JSON, overwriting any existing file."""
        self.write_bytes(json.dumps(record, default=str).encode() + b"\n")

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, overwriting it if it exists."""
        fs, path = self._hadoop()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self) -> dict[str, Any]:
        """Read a record written by :meth:`write_json`."""
        return json.loads(self.read_bytes())

    def read_bytes(self, limit: int = 2**31 - 1) -> bytes:
        """Read a small file in full, or the first ``limit`` bytes of any file."""
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readNBytes(limit))
        finally:
            stream.close()

    def _take(self, staging_dir: "Location") -> None:
        try:
            staging_dir.move_to(self)
        except (OSError, Py4JJavaError):
            # A concurrent reader may have raced the writer to complete the rename.
            if staging_dir.exists() or not self.exists():
                raise

    def _hadoop(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        # Hadoop's local file system cannot build a checksum path for a file name that contains a colon.
        if ":" in self.path.rpartition("/")[2] and fs.getUri().getScheme() == "file":
            fs = fs.getRawFileSystem()
        return fs, path


def write_run_metrics(folder: Location, name: str, **metrics: Any) -> Location:
    """Log a run's metrics, write them to ``<name>.json`` in ``folder``, and return that file's location."""
    log.info("%s: %s", name, metrics)
    metrics_file = folder / f"{name}.json"
    metrics_file.write_json(metrics)
    return metrics_file

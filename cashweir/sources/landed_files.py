"""Ingest every file in a landing directory verbatim.

Spark's built-in file sources skip names that start with a dot or an underscore, fail on colons, and strip byte-order
marks. This module therefore lists the directory itself and records new files in a registry, which jobs stream from.
"""

import re
from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    raise_error,
    regexp_replace,
    transform,
    when,
)

from cashweir.sources.location import Location, write_run_metrics
from cashweir.sources.positions import (
    decode_uri_path,
    with_row_numbers,
    with_file_metadata,
)
from cashweir.sources.schemas import LANDING_LINES
from cashweir.sources.scratch import new_scratch_dir

# Each registry page is one micro-batch, so these limits cap the batch size when processing a backlog.
FILES_PER_PAGE = 1_000
BYTES_PER_PAGE = 256 << 30

BYTE_ORDER_MARK = "\ufeff"
UNREADABLE_NAME_PATTERN = re.compile(r"\A[_.]|:|\._COPYING_\Z")
FILE_SYSTEM_PREFIX_PATTERN = "^[^/]*:(?://[^/]*)?"

# Spark infers compression from the file extension. A file without the matching magic bytes is plain text.
ARCHIVE_SIGNATURES = {".gz": b"\x1f\x8b\x08", ".bz2": b"BZh", ".zst": b"\x28\xb5\x2f"}

FILE_REGISTRY_SCHEMA = pa.schema(
    {
        "read_from": pa.string(),
        "path": pa.string(),
        "file_name": pa.string(),
        "landed_at": pa.timestamp("us", "UTC"),
        "marked": pa.bool_(),
    }
)


class FileRegistry:
    """Tracks a job's input files in numbered pages, keyed by path relative to the landing directory.

    Files must be moved in only once complete. If they are written in place instead, set ``unfinished`` to a glob
    matching in-progress file names: those files are deferred and listed in ``unfinished_files.json``.
    """

    def __init__(self, folder: Location, unfinished: str | None = None) -> None:
        self._folder = folder
        self._pages = folder / "file_register"
        self._unfinished = unfinished
        self._known: set[str] = set()
        self._pages_read = 0

    def entries(self) -> DataFrame:
        """Return a stream with the ``path`` of each registered file, one page per micro-batch."""
        self._pages.create_folder()
        reader = self._folder.spark.readStream.schema(
            "folder string, files array<string>"
        )
        pages_df = reader.options(
            maxFilesPerTrigger=1, maxFileAge="36500d", mode="FAILFAST"
        ).json(self._pages.path)
        paths = transform("files", lambda file: concat_ws("/", "folder", file))
        return pages_df.select(explode(paths).alias("path"))

    def enter_new_files(self, landing_dir: Location) -> None:
        """List the landing directory recursively and register any new files."""
        while self._page(self._pages_read).exists():
            self._known.update(self._page(self._pages_read).read_json()["files"])
            self._pages_read += 1

        pages = []
        in_progress_files = []
        remaining_bytes = 0
        for file, size in self._new_files(landing_dir, ""):
            if self._unfinished and fnmatchcase(
                file.rpartition("/")[2], self._unfinished
            ):
                in_progress_files.append(file)
                continue
            if not pages or size > remaining_bytes or len(pages[-1]) == FILES_PER_PAGE:
                pages.append([])
                remaining_bytes = BYTES_PER_PAGE
            pages[-1].append(file)
            remaining_bytes -= size

        for page_number, files in enumerate(pages, self._pages_read):
            temp_file = self._pages / "_draft.json"
            temp_file.write_json({"folder": landing_dir.qualified(), "files": files})
            temp_file.move_to(self._page(page_number))
        if self._unfinished:
            write_run_metrics(self._folder, "unfinished_files", files=in_progress_files)

    def _new_files(self, folder: Location, prefix: str) -> Iterator[tuple[str, int]]:
        for name in folder.children():
            if prefix + name in self._known:
                continue
            status = (folder / name).status()
            if status.is_folder:
                yield from self._new_files(folder / name, f"{prefix}{name}/")
            else:
                yield prefix + name, status.size

    def _page(self, page_number: int) -> Location:
        return self._pages / f"{page_number:010d}.json"


def read_landed_lines(page_df: DataFrame) -> DataFrame:
    """Read the files in one registry page as ``landing_lines`` rows with a ``line_number``.

    Large files are split across tasks. Files with names Spark cannot handle are read from a copy in scratch space.
    """
    spark = page_df.sparkSession
    scratch_dir = new_scratch_dir(spark)
    input_paths = []
    file_metadata = []
    for index, (path,) in enumerate(page_df.collect()):
        file = source = Location(spark, path)
        name, magic_bytes = file.name, file.read_bytes(3)
        has_wrong_suffix = any(
            name.endswith(suffix) and magic_bytes != signature
            for suffix, signature in ARCHIVE_SIGNATURES.items()
        )
        if has_wrong_suffix or UNREADABLE_NAME_PATTERN.search(name):
            suffix = next(
                (
                    suffix
                    for suffix in ARCHIVE_SIGNATURES
                    if name.endswith(suffix) and not has_wrong_suffix
                ),
                "",
            )
            file.copy_to(source := scratch_dir / f"{index}{suffix}")
        input_paths.append(source.pattern)
        read_from = re.sub(FILE_SYSTEM_PREFIX_PATTERN, "", source.qualified())
        has_bom = magic_bytes == BYTE_ORDER_MARK.encode()
        metadata_row = read_from, path, name, file.status().modified_at, has_bom
        file_metadata.append(
            dict(zip(FILE_REGISTRY_SCHEMA.names, metadata_row, strict=True))
        )
    if not file_metadata:
        return spark.createDataFrame([], f"{LANDING_LINES.schema}, line_number bigint")

    lines_df = with_file_metadata(spark.read.text(input_paths)).drop("file_name")
    lines_df = lines_df.withColumn(
        "read_from",
        regexp_replace(decode_uri_path(col("_file")), FILE_SYSTEM_PREFIX_PATTERN, ""),
    )
    lines_df = lines_df.join(
        broadcast(
            spark.createDataFrame(
                pa.Table.from_pylist(file_metadata, FILE_REGISTRY_SCHEMA)
            )
        ),
        "read_from",
        "left",
    )
    original_path = coalesce(
        "path", raise_error(concat("read_from", lit(" is not in the register")))
    )
    numbered_df = with_row_numbers(
        lines_df.withColumn("_file", original_path).drop("read_from", "path")
    )
    bom_prefix = when(
        col("marked") & (col("line_number") == 1), BYTE_ORDER_MARK
    ).otherwise("")
    return numbered_df.withColumn("line_text", concat(bom_prefix, "value")).select(
        *LANDING_LINES.columns, "line_number"
    )

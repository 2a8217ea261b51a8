"""Parquet tables with atomic batch commits, so an interrupted job never exposes a partial write.

A batch is written under ``_staging``, which readers ignore, and then renamed to ``batch=<number>``.
Published files are immutable. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, lit, struct

from cashweir.operators.bloom import filter_by_bloom, with_bloom_match_flag
from cashweir.operators.skew import repartition_by_key
from cashweir.operators.survivors import first_per_key
from cashweir.sources.location import STAGING_FOLDER, Location
from cashweir.sources.schemas import to_ddl
from cashweir.sources.scratch import materialize
from cashweir.sources.tables import create

PREFIX = "batch="
METADATA_FILE = "_notes.json"

# For large, long-lived tables: output is about a third smaller than with Spark's default codec.
COMPACT_CODEC = "zstd"

# A load merges into many tables concurrently and builds every broadcast in one JVM. Larger key sets use a Bloom filter.
BROADCAST_ROWS = 100_000


class NoPublishedBatchError(FileNotFoundError):
    """Raised when a table is read before its first batch is published."""


@dataclass(frozen=True)
class StagedBatch:
    """A batch that has been written and can be audited, but is not yet visible to readers."""

    location: Location
    rows: DataFrame


class BatchTable:
    """An append-only table. Any Parquet reader can read its directory, with ``batch`` as a partition column."""

    def __init__(
        self,
        location: Location,
        partition_by: Sequence[str] = (),
        codec: str | None = None,
    ) -> None:
        self.location = location
        self.partition_by = partition_by
        self.codec = codec

    def batches(self) -> list[int]:
        """Return the published batch ids, oldest first."""
        names = self.location.children()
        return sorted(
            int(name.removeprefix(PREFIX)) for name in names if name.startswith(PREFIX)
        )

    def notes(self, batch: int) -> dict[str, Any]:
        """Return a batch's metadata, which is committed in the same rename as its data."""
        return (self._folder(batch) / METADATA_FILE).read_json()

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all published batches by default."""
        return self._scan(self.batches() if batches is None else batches).drop("batch")

    def latest(self) -> DataFrame:
        """Read the latest batch. Intended for tables in which every batch is a full snapshot."""
        return self.read(self.batches()[-1:])

    def near(self, df: DataFrame, key: str) -> DataFrame:
        """Return the stored rows whose ``key``, a string or integer column, is within its min/max range in ``df``.

        Ids and file names increase over time, so Parquet statistics let the scan skip older data.
        """
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        return self.read().where(col(key).between(min_key, max_key))

    def unseen(
        self, df: DataFrame, key: str, drawn_from: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` is not in the table yet. The key must be unique on both sides.

        The keys of ``df`` are evaluated eagerly. If that is expensive, pass its upstream source as ``drawn_from``.
        """
        if not self.batches():
            return df
        incoming_keys = (df if drawn_from is None else drawn_from).select(key)
        stored_keys, count = _prune_to_key_range(self.read().select(key), incoming_keys)
        if count <= BROADCAST_ROWS:
            # A small key set has few matches, so broadcast both to avoid a shuffle.
            matched_keys = broadcast(
                stored_keys.join(broadcast(incoming_keys), key, "left_semi")
            )
            return df.join(matched_keys, key, "left_anti").select(*df.columns)
        matched_keys = materialize(filter_by_bloom(stored_keys, incoming_keys, count))
        return sparse_join(df, matched_keys, [key], "left_anti").select(*df.columns)

    def stage(self, df: DataFrame) -> StagedBatch:
        """Write ``df`` to a staging directory that readers ignore."""
        location = self.location / STAGING_FOLDER / uuid.uuid4().hex
        return StagedBatch(
            location, create(df, location, self.partition_by, self.codec)
        )

    def publish(
        self, staged: StagedBatch, batch: int | None = None, **metadata: Any
    ) -> DataFrame:
        """Commit staged data as ``batch`` (the next id by default) and return the published rows."""
        if batch is None:
            batch = max(self.batches(), default=-1) + 1
        (staged.location / METADATA_FILE).write_json(
            {"columns": dict(staged.rows.dtypes), **metadata}
        )
        staged.location.move_to(self._folder(batch))
        return self.read([batch])

    def append(
        self, df: DataFrame, batch: int | None = None, **metadata: Any
    ) -> DataFrame:
        """Stage and publish ``df``. An existing ``batch`` is returned unchanged, so replays are idempotent."""
        if batch in self.batches():
            return self.read([batch])
        return self.publish(self.stage(df), batch, **metadata)

    def _folder(self, batch: int) -> Location:
        return self.location / f"{PREFIX}{batch}"

    def _scan(self, batches: Sequence[int]) -> DataFrame:
        if not batches:
            raise NoPublishedBatchError(self.location.path)
        columns = {**self.notes(batches[-1])["columns"], "batch": "bigint"}
        reader = self.location.spark.read.schema(to_ddl(columns)).option(
            "basePath", self.location.path
        )
        return reader.parquet(*[self._folder(batch).path for batch in batches]).select(
            *columns
        )


class UpsertTable(BatchTable):
    """A merge-on-read table: each batch holds only changed rows, and the latest row per key is current.

    Keys must not be null. To bound read cost, every ``full_copy_every``-th batch is compacted into a full
    snapshot, and earlier batches are no longer read. If ``as_of`` is set, later batches are ignored.
    """

    def __init__(
        self,
        location: Location,
        key: Sequence[str],
        full_copy_every: int = 32,
        partition_by: Sequence[str] = (),
        as_of: int | None = None,
    ) -> None:
        super().__init__(location, partition_by)
        self.key = list(key)
        self.full_copy_every = full_copy_every
        self.as_of = as_of

    def batches(self) -> list[int]:
        return [
            batch
            for batch in super().batches()
            if self.as_of is None or batch <= self.as_of
        ]

    def versions(self) -> DataFrame:
        """Read the live batches without deduplicating. Avoids a shuffle, but may include superseded rows."""
        return self.read(self._live_batches())

    def current(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered by ``among``, which holds some or all key columns."""
        live_batches = self._live_batches()
        df = self._scan(live_batches)
        if among is not None:
            for name in set(self.partition_by) & set(among.columns):
                partitions = among.select(col(name).cast("string")).distinct().collect()
                df = df.where(
                    col(name).isin(
                        [_typed_literal(value, df, name) for (value,) in partitions]
                    )
                )
            df, count = _prune_to_key_range(df, among)
            df = filter_by_keys(df, among, count)
        if len(live_batches) > 1:
            df = first_per_key(df, self.key, desc("batch"))
        return df.drop("batch")

    def changes(
        self, incoming_df: DataFrame, merge_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Return the rows a ``MERGE`` would insert or update, with the existing row as ``stored`` (null for new keys).

        Expects one incoming row per key. ``merge_exprs`` computes columns from that row and the ``stored`` struct.
        """
        row_struct = struct(*incoming_df.columns)
        if self.batches():
            # Materialize so that Spark knows when the input is small, and scans the table without shuffling it.
            incoming_df = materialize(incoming_df)
            stored_df = self.current(among=incoming_df.select(*self.key)).select(
                *self.key, row_struct.alias("stored")
            )
            if incoming_df.count() <= BROADCAST_ROWS:
                joined_df = incoming_df.join(stored_df, self.key, "left")
            else:
                joined_df = sparse_join(
                    incoming_df, materialize(stored_df), self.key, "left"
                )
        else:
            joined_df = incoming_df.withColumn(
                "stored", lit(None).cast(incoming_df.schema)
            )
        changed_df = joined_df.withColumns(dict(merge_exprs)).where(
            ~row_struct.eqNullSafe(col("stored"))
        )
        return changed_df.select(*incoming_df.columns, "stored")

    def upsert(
        self, changed_df: DataFrame, batch: int | None = None, **metadata: Any
    ) -> None:
        """Insert or replace one row per key."""
        live_batches = self._live_batches()
        if len(live_batches) >= self.full_copy_every:
            unchanged_df = self.current().join(changed_df, self.key, "left_anti")
            changed_df = changed_df.unionByName(unchanged_df)
            live_batches = []
        self.append(changed_df, batch, builds_on=live_batches, **metadata)

    def _live_batches(self) -> list[int]:
        batches = self.batches()
        return [*self.notes(batches[-1])["builds_on"], batches[-1]] if batches else []


def filter_by_keys(df: DataFrame, keys_df: DataFrame, count: int) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, which has ``count`` rows.

    The join strategy is always hinted, because Spark estimates from file size and could broadcast millions of keys.
    """
    if count <= BROADCAST_ROWS:
        keys_df = broadcast(keys_df)
    else:
        df = filter_by_bloom(df, keys_df, count)
        keys_df = keys_df.hint("merge")
    return df.join(keys_df, keys_df.columns, "left_semi").select(*df.columns)


def sparse_join(df: DataFrame, table: DataFrame, on: list[str], how: str) -> DataFrame:
    """Run a ``left`` or ``left_anti`` join against a stored table, shuffling only the rows that may match.

    Parallelism scales with the table's size, regardless of the session's shuffle partition count.
    """
    if (count := table.count()) <= BROADCAST_ROWS:
        return df.join(broadcast(table), on, how)
    flagged_df = with_bloom_match_flag(df, table.select(*on), "_possible", count)
    left_df, right_df = (
        repartition_by_key(side, *on, count=count)
        for side in (flagged_df.where("_possible"), table)
    )
    joined_df = left_df.join(right_df.hint("merge"), on, how)
    return joined_df.unionByName(
        flagged_df.where("NOT _possible"), allowMissingColumns=True
    ).drop("_possible")


def _prune_to_key_range(
    stored_df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, int]:
    """Return the stored rows within the min/max range of each column of ``keys_df``, and the key count."""
    range_exprs = [
        array(F.min(name), F.max(name)).cast("array<string>")
        for name in keys_df.columns
    ]
    count, *key_ranges = keys_df.agg(F.count("*"), *range_exprs).first()
    for name, bounds in zip(keys_df.columns, key_ranges, strict=True):
        stored_df = stored_df.where(
            col(name).between(
                *(_typed_literal(bound, stored_df, name) for bound in bounds)
            )
        )
    return stored_df, count


def _typed_literal(text: str | None, df: DataFrame, column: str) -> Column:
    """Cast ``text`` to the column's type. Takes a string because not every date round-trips through Python."""
    return lit(text).cast(df.schema[column].dataType)

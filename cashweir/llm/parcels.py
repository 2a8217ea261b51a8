"""Shuffle billions of small integer records as compressed blocks, which is far cheaper than one row per record."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cashweir.llm.arrays import runs
from cashweir.llm.workers import batches_to_rows, map_batches

PACKED_BLOCK_SCHEMA = pa.schema({"bucket": pa.int32(), "parcel": pa.binary()})


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns. Adjacent values share high bytes, so the data is stored by byte plane."""
    values = np.concatenate(columns, dtype="<i8")
    values[1:] ^= values[:-1]
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(block: bytes, n_columns: int) -> np.ndarray:
    """Decompress a block from :func:`pack` into a matrix with one row per original column."""
    byte_planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(8, -1)
    return np.bitwise_xor.accumulate(byte_planes.T.copy().view("<i8").ravel()).reshape(
        n_columns, -1
    )


def pack_by_bucket(
    buckets: np.ndarray, *columns: np.ndarray
) -> tuple[list[int], list[bytes]]:
    """Pack records into one block per non-empty bucket, returned as :data:`PACKED_BLOCK_SCHEMA` columns."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets, columns = buckets[order], [column[order] for column in columns]
    starts, lengths = runs(buckets)
    blocks = [
        pack(*(column[start:stop] for column in columns))
        for start, stop in zip(starts, starts + lengths)
    ]
    return buckets[starts].tolist(), blocks


def map_buckets(
    blocks: DataFrame,
    n_columns: int,
    func: Callable[..., Iterable[Sequence]],
    schema: pa.Schema,
) -> DataFrame:
    """Shuffle packed blocks by bucket and call ``func(bucket, *columns)`` once per bucket with all its records."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for bucket, bucket_rows in groupby(
            batches_to_rows(batches, at_once=64), itemgetter(0)
        ):
            yield from func(
                bucket,
                *np.hstack([unpack(block, n_columns) for _, block in bucket_rows])
            )

    return map_batches(
        blocks.repartition("bucket").sortWithinPartitions("bucket"),
        process_partition,
        schema,
    )

"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lpad

from cashweir.llm.workers import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    map_batches,
    prepare_session,
)


def test_batch_size_is_bounded_for_long_texts(spark):
    texts_df = (
        spark.newSession()
        .range(400, numPartitions=1)
        .select(lpad(col("id").cast("string"), 50_000, "x"))
    )
    sizes_df = map_batches(
        texts_df,
        lambda batches: ([[batch.nbytes]] for batch in batches),
        pa.schema({"n": pa.int64()}),
    )
    assert sizes_df.agg(F.max("n")).first()[0] < 1.1 * BATCH_BYTES


def test_prepare_session_preserves_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1000")
    prepare_session(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "1000"

"""Tests for limiting the size of Arrow batches sent to Python workers."""

import pyarrow as pa

from loanlens.llm.arrow_batches import (
    BATCH_BYTES_CONFIG_KEY,
    SMALL_BATCH_BYTES,
    configure_small_batches,
)


def test_limits_batch_size_without_dropping_rows(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    session = spark.newSession()
    configure_small_batches(session)
    texts_df = session.range(0, 1_000, numPartitions=1).selectExpr(
        "lpad(string(id), 10000) AS text"
    )
    row_counts, sizes = zip(
        *texts_df.mapInArrow(measure_batches, "rows long, size long").collect()
    )
    assert sum(row_counts) == 1_000 and max(sizes) < 1.1 * SMALL_BATCH_BYTES


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "12345")
    configure_small_batches(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "12345"

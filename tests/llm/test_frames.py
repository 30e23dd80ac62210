from __future__ import annotations

from contextlib import ExitStack

import pyarrow as pa

from stintworks.llm.frames import (
    _ARROW_BATCH_BYTES_CONF,
    _SHUFFLE_CLEANUP_CONF,
    BATCH_BYTES,
    _shuffle_cleanup,
    limit_arrow_batch_size,
)
from tests.support import settings


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    with settings(
        spark, {_SHUFFLE_CLEANUP_CONF: "false"}
    ), ExitStack() as first, ExitStack() as second:
        first.enter_context(_shuffle_cleanup(spark))
        second.enter_context(_shuffle_cleanup(spark))
        first.close()
        assert spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
        second.close()
        assert spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"


def test_limits_arrow_batch_size_without_splitting_texts(spark):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [[len(text) for text in batch["text"].to_pylist()]]}
            )

    length_expr = f"if(id = 199, {2 * BATCH_BYTES}, 100000)"
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        f"repeat('x', {length_expr}) AS text"
    )
    spark.conf.unset(_ARROW_BATCH_BYTES_CONF)
    limit_arrow_batch_size(spark)
    batch_lengths = [
        row.lengths
        for row in texts_df.mapInArrow(
            get_text_lengths, "lengths array<bigint>"
        ).collect()
    ]
    assert [length for batch in batch_lengths for length in batch] == [
        100_000
    ] * 199 + [2 * BATCH_BYTES]
    assert max(sum(batch[:-1]) for batch in batch_lengths) <= BATCH_BYTES


def test_preserves_user_configured_batch_limit(spark):
    with settings(spark, {_ARROW_BATCH_BYTES_CONF: "1000"}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(_ARROW_BATCH_BYTES_CONF) == "1000"

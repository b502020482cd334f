import numpy as np
from pyspark.sql.functions import lit, repeat

from relaylens.llm.blocks import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, map_text_blocks

TEXT_BYTES = 1 << 19


def measure_batch_bytes(session):
    """Process 40 long texts in one task and return the byte size of each text's Arrow batch."""
    text_col = repeat(lit("x"), TEXT_BYTES).cast("binary").alias("text")
    sizes_df = map_text_blocks(
        session.range(40, numPartitions=1).select(text_col),
        lambda texts: {"size": np.full(len(texts), len(texts.data))},
        "size BIGINT",
        block_bytes=1 << 30,
    )
    return [row.size for row in sizes_df.collect()]


def test_batch_size_is_bounded_for_long_texts(spark):
    sizes = measure_batch_bytes(spark.newSession())
    assert len(sizes) == 40
    assert max(sizes) <= BATCH_BYTES + TEXT_BYTES


def test_respects_custom_batch_limit_without_splitting_texts(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "1k")
    assert measure_batch_bytes(session) == [TEXT_BYTES] * 40

"""Best-effort deduplication before a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def drop_nearby_duplicates(stream_df: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate rows on ``key_cols`` within each Arrow batch.

    A stateful operator such as ``dropDuplicates`` shuffles every row first, so all duplicates of a
    hot key would land in one task. This step is stateless and keeps one row per key in each batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column("_row", [np.arange(len(batch))])
            first_indices = indexed.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)

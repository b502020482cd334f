"""Utilities for vectorized text processing with NumPy, in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# At this size, arrays with eight bytes per text byte still fit in the CPU cache.
BLOCK_BYTES = 1 << 18
BATCH_BYTES = 1 << 23
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
WHITE_SPACE = b" \t\n\v\f\r"
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

ColumnArrays = Mapping[str, np.ndarray | pa.Array | list]


@dataclass(frozen=True)
class Strings:
    """Byte strings in one contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "Strings":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        buffer = self.data.tobytes()
        return (buffer[start:stop] for start, stop in pairwise(self.offsets.tolist()))

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> "Strings":
        """Return a copy with ASCII letters lowercased."""
        return Strings(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def among(self, byte_set: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in ``byte_set``."""
        lookup_table = np.bincount(np.frombuffer(byte_set, np.uint8), minlength=256) > 0
        return np.frombuffer(
            self.data.tobytes().translate(lookup_table.tobytes()), bool
        )

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each string that are in ``byte_set``."""
        return count_per_list(self.among(byte_set), self.offsets)

    def split(self, separators: bytes) -> tuple["Strings", np.ndarray]:
        """Split on any separator byte; return non-empty tokens and each string's token offsets."""
        in_token = ~self.among(separators)
        is_token_start = in_token.copy()
        is_token_start[1:] &= ~in_token[:-1]
        string_starts = self.offsets[self.offsets < len(in_token)]
        is_token_start[string_starts] = in_token[string_starts]
        data = self.data[in_token]
        tokens = Strings(
            data, np.append(np.flatnonzero(is_token_start[in_token]), len(data))
        )
        return tokens, np.searchsorted(np.flatnonzero(is_token_start), self.offsets)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to about ``BATCH_BYTES`` and return ``df`` unchanged.

    Text columns fill Spark's much larger default, and several copies of each batch are held
    off-heap. The setting must persist after this call because the plan is evaluated lazily. A value
    already set by the caller is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df


def map_text_blocks(
    df: DataFrame,
    func: Callable[..., ColumnArrays],
    output_ddl: str,
    block_bytes: int = BLOCK_BYTES,
    arguments: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each block, replacing binary ``text`` with the columns in ``output_ddl``.

    ``func`` receives the texts as ``Strings``, followed by the columns named in ``arguments``.
    """
    passthrough_schema = df.drop("text", *arguments).schema
    computed_schema = StructType.fromDDL(output_ddl)
    schema = StructType([*passthrough_schema, *computed_schema])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, block_bytes):
            results = func(
                Strings.of(block["text"]), *(block[name] for name in arguments)
            )
            passthrough = {name: block[name] for name in passthrough_schema.names}
            yield pa.record_batch({**passthrough, **results}, schema=arrow_schema)
        # Python workers are reused and would otherwise hold the freed memory in later stages.
        pa.default_memory_pool().release_unused()

    return limit_arrow_batch_size(df).mapInArrow(process_batches, schema)


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of consecutive rows whose ``text`` exceeds ``block_bytes`` by at most one row."""
    for batch in filter(len, batches):
        block_ids = Strings.of(batch["text"]).offsets[:-1] // block_bytes
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(block_ids)).tolist(), len(batch)]
        ):
            yield batch[start:stop]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor; the first is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_list(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each list."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a fixed, bijective 64-bit mixer in which each output bit depends on many input bits."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each list of unsigned integers. Lists must be non-empty."""
    positions = np.arange(1, len(values) + 1) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    element_hashes = mix64(positions.view(np.uint64) * HASH_MULTIPLIER + values)
    return np.diff(np.cumsum(element_hashes)[offsets[1:] - 1], prepend=np.uint64(0))

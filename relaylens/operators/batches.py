"""Rebatch a task's Arrow record batches to bound Python worker memory usage."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

Code = TypeVar("Code")


def portable(code: Code) -> Code:
    """Pickle a function or class by value, so executors do not need to import its module."""
    cloudpickle.register_pickle_by_value(sys.modules[code.__module__])
    return code


@portable
def whole_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``keys`` into blocks without splitting any group.

    A block ends at the first group boundary at or after ``block_rows`` rows, so the caller must
    ensure that group sizes are bounded. If ``keys`` is empty, each row is its own group.
    """
    buffer, n_buffered = [], 0
    for batch in filter(len, batches):
        starts = find_group_starts(batch, keys)
        if (
            buffer
            and len(
                find_group_starts(pa.concat_batches([buffer[-1][-1:], batch[:1]]), keys)
            )
            == 1
        ):
            starts = starts[1:]
        offset = 0
        while (
            next_group := np.searchsorted(starts, offset + block_rows - n_buffered)
        ) < len(starts):
            yield pa.concat_batches([*buffer, batch[offset : starts[next_group]]])
            buffer = []
            n_buffered = 0
            offset = int(starts[next_group])
        buffer.append(batch[offset:])
        n_buffered += len(batch) - offset
    if buffer:
        yield pa.concat_batches(buffer)


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the indices of rows whose ``keys`` differ from the previous row's."""
    is_start = np.full(len(batch), not keys)
    is_start[:1] = True
    for name in keys:
        previous = batch[name][:-1]
        current = batch[name][1:]
        key_changed = pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        )
        is_start[1:] |= key_changed.to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_start)

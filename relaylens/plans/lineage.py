"""Materialize, checkpoint and cache DataFrames for reuse, in ways that tolerate executor loss."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from relaylens.session import scoped_settings
from relaylens.sources.folders import ScratchDirectory, get_shared_root
from relaylens.sources.tables import write_table

# By default, AQE does not coalesce small or split skewed output partitions of a cached plan.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# Shuffle files are never read again once the table has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_dirs: WeakKeyDictionary[DataFrame, ScratchDirectory] = WeakKeyDictionary()
_scoped_dirs: ContextVar[list[ScratchDirectory]] = ContextVar("made_in_scope")


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to a temporary table in shared storage and return a DataFrame that reads it.

    Unlike a checkpoint, the table has accurate size statistics for join planning and supports
    column pruning. It exists until it is released or the process exits; a failed write is
    cleaned up.
    """
    scratch_dir = ScratchDirectory(rows.sparkSession)
    with scratch_dir.removed_on_failure(), scoped_settings(
        rows.sparkSession, _SHUFFLE_CLEANUP_CONF
    ):
        table = write_table(rows, f"{scratch_dir.path}/rows", options)
    _materialized_dirs[table] = scratch_dir
    _scoped_dirs.get([]).append(scratch_dir)
    return table


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all tables materialized inside the ``with`` block when it exits, even on error.

    Useful for jobs that write their output elsewhere and have no handle on the intermediate tables
    that operators create.
    """
    scratch_dirs: list[ScratchDirectory] = []
    token = _scoped_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Call only after all reads have finished.

    Other DataFrames and already released tables are ignored.
    """
    for table in tables:
        if scratch_dir := _materialized_dirs.pop(table, None):
            scratch_dir.remove()


def transfer_ownership(table: DataFrame, view: DataFrame) -> DataFrame:
    """Make ``view``, a query over the materialized ``table``, its release handle and return it."""
    _materialized_dirs[view] = _materialized_dirs.pop(table)
    return view


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, which preserves row order and supports any schema."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    with scoped_settings(rows.sparkSession, _ADAPTIVE_CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

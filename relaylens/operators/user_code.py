"""Apply user-defined Python rules to groups of rows, including groups too large for one task.

Hot groups are split into consecutive slices by sort order; every other group is a single slice. A
rule defines how to summarize a slice and how to merge adjacent summaries, so it fully determines
the result for groups of any size. Rules are pickled and sent to the executors; see ``portable``.
"""

import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, chain, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from relaylens.operators.batches import find_group_starts, portable, whole_groups
from relaylens.operators.skew import Slices
from relaylens.plans.lineage import materialize
from relaylens.plans.sizing import PYTHON_TASK_BYTES, estimate_num_partitions

# Rows in columnar form, with equal-length columns. Rules receive arrays and may return lists.
Group = Mapping[str, np.ndarray | list]

_BLOCK_ROWS = 1 << 14
_SLICE, _TABLE = "_slice", "_table"


@dataclass(frozen=True)
class NextPass:
    """An aggregator's request for another pass over its group, with ``question`` as its state."""

    question: Any


class GroupRule(ABC):
    """Base class for group rules: an output schema (``columns``, as DDL) and a merge function."""

    columns: str

    @abstractmethod
    def merge(self, earlier: Any, later: Any) -> Any:
        """Merge the summaries of two adjacent row ranges. Must not mutate either argument."""


class GroupAggregator(GroupRule):
    """Aggregates a group from one or more tables into a few rows.

    Results that cannot be computed from one small summary, such as an exact median, are refined
    over multiple passes by returning ``NextPass``. ``pass_state`` is None on the first pass and
    the previous ``NextPass.question`` after that.
    """

    @abstractmethod
    def summarize(self, pass_state: Any, *tables: Group) -> Any:
        """Summarize one slice. Any of the tables may have no rows in it."""

    @abstractmethod
    def finish(self, pass_state: Any, summary: Any) -> Group | NextPass:
        """Compute the result from the whole group's summary, or request another pass."""


class GroupScanner(GroupRule):
    """Transforms a group's rows in order, where the output may depend on all preceding rows."""

    @abstractmethod
    def summarize(self, rows: Group) -> Any:
        """Return the state that later slices need from this slice."""

    @abstractmethod
    def apply(self, prefix_summary: Any, rows: Group) -> Group:
        """Transform a slice given the merged summary of all earlier slices (None for the first)."""


def aggregate_groups(
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    order: Sequence[str],
    rule: GroupAggregator,
    only_matched: bool = False,
) -> DataFrame:
    """Aggregate each group with ``rule`` and return the keys and the result columns.

    With ``only_matched``, only groups present in every table are returned. Every table must have
    the ``keys`` and ``order`` columns. Rows that tie on ``order`` fall in the same slice.
    """
    sort_keys_df = reduce(
        DataFrame.union, (table.select(*keys, *order) for table in tables)
    )
    slice_id = Slices.sampled_from(sort_keys_df, keys, order).number()
    sliced_dfs = [table.withColumn(_SLICE, slice_id) for table in tables]
    slice_keys = [*keys, _SLICE]
    output_cols = StructType.fromDDL(rule.columns).names

    def summarize_slice(state_rows: Group, *table_rows: Group) -> Group:
        presence_mask = sum(
            1 << i for i, table in enumerate(table_rows) if len(table[order[0]])
        )
        pass_state = _note(state_rows)
        payload = _serialize((pass_state, rule.summarize(pass_state, *table_rows)))
        return {"_note": [payload], "_present": [presence_mask]}

    def finalize_group(slices: Group) -> Group:
        if only_matched and np.bitwise_or.reduce(slices["_present"]) != all_tables_mask:
            return {}
        pass_states, summaries = zip(*map(pickle.loads, slices["_note"]))
        result = rule.finish(pass_states[0], reduce(rule.merge, summaries))
        if isinstance(result, NextPass):
            return {
                _SLICE: slices[_SLICE],
                "_note": [_serialize(result.question)] * len(summaries),
            }
        return result

    all_tables_mask = (1 << len(tables)) - 1
    result_dfs = []
    pending_df, input_dfs = (
        sliced_dfs[0].select(*slice_keys, lit(b"").alias("_note")).limit(0),
        sliced_dfs,
    )
    while not result_dfs or not pending_df.isEmpty():
        summaries_df = map_groups(
            [pending_df, *input_dfs],
            slice_keys,
            order,
            summarize_slice,
            "_note BINARY, _present INT",
        )
        pass_schema = f"{_SLICE} INT, _note BINARY, {rule.columns}"
        pass_df = materialize(
            map_groups([summaries_df], keys, [_SLICE], finalize_group, pass_schema)
        )
        result_dfs.append(pass_df.where("_note IS NULL").select(*keys, *output_cols))
        pending_df = pass_df.where("_note IS NOT NULL").select(*slice_keys, "_note")
        input_dfs = [
            _filter_to_pieces(table, pending_df, slice_keys) for table in sliced_dfs
        ]
    return reduce(DataFrame.union, result_dfs)


def scan_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rule: GroupScanner
) -> DataFrame:
    """Scan each group with ``rule``, sorted by ``order``, and return the keys and output rows."""
    slices = Slices.sampled_from(df, keys, order)
    sliced_df = df.withColumn(_SLICE, slices.number())
    slice_keys = [*keys, _SLICE]

    def summarize_slice(slice_rows: Group) -> Group:
        return {"_note": [_serialize(rule.summarize(slice_rows))]}

    def compute_prefix_summaries(summaries: Group) -> Group:
        prefixes = accumulate(map(pickle.loads, summaries["_note"][:-1]), rule.merge)
        return {_SLICE: summaries[_SLICE][1:], "_note": list(map(_serialize, prefixes))}

    def scan_slice(prefix_rows: Group, slice_rows: Group) -> Group:
        return rule.apply(_note(prefix_rows), slice_rows)

    # Only hot groups need summaries: other groups have no later slice to consume them.
    summaries_df = map_groups(
        [sliced_df.where(slices.is_hot())],
        slice_keys,
        order,
        summarize_slice,
        "_note BINARY",
    )
    prefixes_df = map_groups(
        [summaries_df],
        keys,
        [_SLICE],
        compute_prefix_summaries,
        f"{_SLICE} INT, _note BINARY",
    )
    return map_groups(
        [prefixes_df, sliced_df], slice_keys, order, scan_slice, rule.columns
    ).drop(_SLICE)


@portable
def map_groups(
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    order: Sequence[str],
    rule: Callable[..., Group],
    columns: str,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Cogroup ``tables`` by ``keys`` and call ``rule`` on each group, sorted by ``order``.

    Groups must be bounded in size. The result contains the keys and ``columns``; any column that
    the rule omits is null. For small groups, Spark's per-group transfer overhead far exceeds the
    rule's run time, so each sorted partition is streamed in batches of about ``block_rows`` rows
    and split into groups in Python.
    """
    key_fields = tables[0].select(*keys).schema
    rule_fields = StructType.fromDDL(columns)
    schema = StructType([*key_fields, *rule_fields]).toNullable()
    arrow_schema = to_arrow_schema(schema)
    value_cols_by_table = [table.drop(*keys).columns for table in tables]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, keys, block_rows):
            group_starts = find_group_starts(batch, keys)
            groups = (
                _iter_groups(batch, group_starts, *table_spec)
                for table_spec in enumerate(value_cols_by_table)
            )
            yield _to_record_batch(
                batch.select(keys).take(group_starts),
                list(map(rule, *groups)),
                arrow_schema,
            )

    tagged_dfs = (
        table.withColumn(_TABLE, lit(index)) for index, table in enumerate(tables)
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    # AQE would coalesce these partitions by byte size, which underestimates the cost of Python code.
    partitioned_df = union_df.repartition(
        estimate_num_partitions(union_df, PYTHON_TASK_BYTES), *keys
    )
    return partitioned_df.sortWithinPartitions(*keys, *order).mapInArrow(
        process_partition, schema
    )


def _iter_groups(
    batch: pa.RecordBatch,
    group_starts: np.ndarray,
    table_index: int,
    column_names: Sequence[str],
) -> Iterator[Group]:
    """Yield one table's rows for each group in the batch."""
    row_indices = np.flatnonzero(batch[_TABLE].to_numpy() == table_index)
    columns = {
        name: batch[name].take(row_indices).to_numpy(zero_copy_only=False)
        for name in column_names
    }
    for start, stop in pairwise(
        [*np.searchsorted(row_indices, group_starts).tolist(), len(row_indices)]
    ):
        yield {name: values[start:stop] for name, values in columns.items()}


def _to_record_batch(
    keys: pa.RecordBatch, results: list[Group], schema: pa.Schema
) -> pa.RecordBatch:
    """Combine per-group results into one batch, repeating each key for every row of its result."""
    row_counts = [len(next(iter(result.values()), ())) for result in results]

    def build_column(field: pa.Field) -> pa.Array:
        name = field.name
        parts = [
            result[name] if name in result else [None] * n
            for result, n in zip(results, row_counts)
            if n
        ]
        if parts and all(isinstance(part, np.ndarray) for part in parts):
            return pa.array(np.concatenate(parts), field.type)
        return pa.array(list(chain.from_iterable(parts)), field.type)

    key_arrays = keys.take(np.repeat(np.arange(len(row_counts)), row_counts)).columns
    return pa.record_batch(
        [*key_arrays, *map(build_column, list(schema)[len(key_arrays) :])],
        schema=schema,
    )


def _filter_to_pieces(
    df: DataFrame, slices_df: DataFrame, slice_keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose slice is in ``slices_df``. The struct join key makes the join null-safe."""
    join_keys_df = slices_df.select(struct(*slice_keys).alias("_piece"))
    return (
        df.withColumn("_piece", struct(*slice_keys))
        .join(join_keys_df, "_piece", "semi")
        .drop("_piece")
    )


def _serialize(value: Any) -> bytes:
    """Serialize with pickle for speed; fall back to cloudpickle for classes shipped with the task."""
    try:
        return pickle.dumps(value)
    except (pickle.PicklingError, AttributeError):
        return cloudpickle.dumps(value)


def _note(rows: Group) -> Any:
    return pickle.loads(rows["_note"][0]) if len(rows["_note"]) else None

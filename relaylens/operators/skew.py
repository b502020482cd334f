"""Detect skewed groups that are too large for one task and split them across tasks.

Hot groups are detected from a bounded sample. ``Slices`` range-partitions them for order-dependent
operations; ``Salts`` hash-partitions them for joins. The sample only affects load balancing, never
the results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    create_map,
    explode,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from relaylens.functions.columns import ColumnOrName, as_column, evaluate_once
from relaylens.session import get_shuffle_partitions

# Approximate row count below which a group is never split.
MIN_PIECE_ROWS_CONF = "spark.relaylens.minPieceRows"
_DEFAULT_MIN_PIECE_ROWS = 4_096

# Maximum number of splits per table, which bounds the sample and everything derived from it.
MAX_PIECES = 65_536
_PIECES_PER_TASK = 4
_SAMPLES_PER_PIECE = 8

_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Slices:
    """Split points that range-partition each hot group by a sort order."""

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    hot_groups: list[int]
    cut_count: int
    cuts: Column

    @classmethod
    def sampled_from(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> "Slices":
        """Choose split points in one pass over the key and order columns of ``df``.

        ``order`` is ascending with nulls first. Tied rows stay in the same slice.
        """

        def select_split_points(points: Column) -> Column:
            def is_slice_end(point: Column, index: Column) -> Column:
                slice_start = get(points, index + 1 - _SAMPLES_PER_PIECE)
                return ((index + 1) % _SAMPLES_PER_PIECE == 0) & (
                    slice_start["group"] == point["group"]
                )

            return F.filter(points, is_slice_end)

        points = sort_array(collect_list("point"))
        splits_df = _sample_split_points(df, keys, order).agg(
            evaluate_once(points, select_split_points).alias("cuts")
        )
        [(hot_groups, n_splits, splits_json)] = splits_df.select(
            array_distinct("cuts.group"),
            size("cuts"),
            to_json("cuts", _MICROSECOND_FORMAT_OPTIONS),
        ).collect()
        splits_literal = from_json(
            lit(splits_json),
            splits_df.schema["cuts"].dataType,
            _MICROSECOND_FORMAT_OPTIONS,
        )
        return cls(keys, order, hot_groups, n_splits, splits_literal)

    def is_hot(self) -> Column:
        """Return whether the row belongs to a hot group, which is split into slices."""
        return _group_hash(self.keys).isin(self.hot_groups)

    def by_size(
        self, df: DataFrame, regular_fn: Transform, skewed_fn: Transform
    ) -> DataFrame:
        """Apply ``regular_fn`` to groups that fit in a task and ``skewed_fn`` to hot groups.

        ``regular_fn`` may process a whole group in one task; ``skewed_fn`` must produce the same
        result without doing so.
        """
        if not self.hot_groups:
            return regular_fn(df)
        return regular_fn(df.filter(~self.is_hot())).unionByName(
            skewed_fn(df.filter(self.is_hot()))
        )

    def number(self) -> Column:
        """Return the row's slice number, non-decreasing in sort order; 0 for unsplit groups."""
        if not self.hot_groups:
            return lit(0)
        step_sizes = lit(
            [1 << bit for bit in reversed(range(self.cut_count.bit_length()))]
        )

        def binary_search(point: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                can_advance = try_element_at(self.cuts, index + step) <= point
                return when(can_advance, index + step).otherwise(index)

            return aggregate(step_sizes, lit(0), advance)

        return when(
            self.is_hot(),
            evaluate_once(_split_point_struct(self.keys, self.order), binary_search),
        ).otherwise(0)


@dataclass(frozen=True)
class Salts:
    """The number of salt buckets for each hot group."""

    keys: Sequence[str]
    identity: Sequence[str]
    pieces: dict[int, int]

    @classmethod
    def sampled_from(
        cls, df: DataFrame, keys: Sequence[str], identity: Sequence[str]
    ) -> "Salts":
        """Estimate salt counts from a sample; ``identity`` distinguishes rows within a group."""
        hot_groups = (
            _sample_split_points(df, keys, identity)
            .groupBy("point.group")
            .count()
            .filter(col("count") >= 2 * _SAMPLES_PER_PIECE)
            .collect()
        )
        # Spark map lookups are linear scans, so put the hottest groups first.
        hot_groups.sort(key=lambda row: -row["count"])
        return cls(
            keys,
            identity,
            {group: count // _SAMPLES_PER_PIECE for group, count in hot_groups},
        )

    def one(self) -> Column:
        """Return the salt for a row on the skewed side of the join."""
        return pmod(F.hash(*self.identity), self._piece_count())

    def each(self) -> Column:
        """Return a generator that replicates a lookup-side row once for each salt of its key."""
        return explode(sequence(lit(0), self._piece_count() - 1))

    def _piece_count(self) -> Column:
        group_hash = _group_hash(self.keys)
        salt_counts = create_map(*map(lit, chain.from_iterable(self.pieces.items())))
        return when(
            group_hash.isin(list(self.pieces)), salt_counts[group_hash]
        ).otherwise(1)


def _sample_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Uniformly sample distinct points, ``_SAMPLES_PER_PIECE`` for each target split.

    Rows are downsampled by hash, then the minimum-hash row is kept in each of a fixed number of
    buckets, so no row count is needed. Duplicates cannot change a minimum, so Spark optimizes away
    a trailing ``distinct`` on ``df`` and reads only the key and order columns.
    """
    spark = df.sparkSession
    min_split_rows = int(
        spark.conf.get(MIN_PIECE_ROWS_CONF, str(_DEFAULT_MIN_PIECE_ROWS))
    )
    downsample_factor = max(min_split_rows // _SAMPLES_PER_PIECE, 1)
    n_buckets = (
        min(_PIECES_PER_TASK * get_shuffle_partitions(spark), MAX_PIECES)
        * _SAMPLES_PER_PIECE
    )
    row_hash = xxhash64(*keys, *order)
    return (
        df.filter(pmod(row_hash, downsample_factor) == 0)
        .groupBy(pmod(shiftright(row_hash, 32), n_buckets))
        .agg(
            F.min(struct(row_hash, _split_point_struct(keys, order).alias("point")))[
                "point"
            ].alias("point")
        )
    )


def _split_point_struct(keys: Sequence[str], order: Sequence[ColumnOrName]) -> Column:
    fields = [
        as_column(column).alias(f"order_{index}") for index, column in enumerate(order)
    ]
    return struct(_group_hash(keys).alias("group"), *fields)


def _group_hash(keys: Sequence[str]) -> Column:
    """Hash the keys to identify a group in the sample. A collision only causes an unneeded split."""
    return xxhash64(lit(0), *keys)

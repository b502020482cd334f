"""Pagination, top-N selection and ranking functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
)

from relaylens.functions.columns import ColumnOrName
from relaylens.functions.numbers import quotient, quotient_up
from relaylens.operators.windows import (
    Lead,
    GroupSum,
    ForwardFill,
    BackwardFill,
    Lag,
    RowNumber,
    RunningSum,
    apply_windows,
)

_BUCKETS_PER_RANK = 4


def page(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    page_size: int,
    offset: int = 0,
    place: str = "row_no",
) -> DataFrame:
    """Return ``page_size`` rows after the first ``offset``, with global row numbers in ``place``.

    Each task keeps only its top rows, which avoids a full sort. The unpartitioned window only
    processes the page itself.
    """
    page_df = rows.orderBy(*order).offset(offset).limit(page_size)
    page_row_no = row_number().over(Window.orderBy(*order)).cast("long")
    return page_df.withColumn(place, page_row_no + offset)


def filter_top_n_candidates(
    rows: DataFrame, sort_col: str, id_col: str, n: int, descending: bool = False
) -> DataFrame:
    """Keep only rows that could be in the top ``n`` by ``sort_col``, which must be non-null.

    Use this before deduplicating for a ``page``, which would otherwise shuffle the whole table.
    IDs are hashed into buckets. The top rows of ``n`` buckets are ``n`` distinct rows, so any row
    that sorts after all of them can be dropped. That threshold is pushed down to the scan.
    """
    best, worst, sort_order = (
        (F.max, F.min, desc) if descending else (F.min, F.max, asc)
    )
    top_buckets_df = (
        rows.groupBy(pmod(F.hash(id_col), _BUCKETS_PER_RANK * max(n, 1)))
        .agg(best(sort_col).alias("best"), worst(sort_col).alias("worst"))
        .orderBy(sort_order("best"))
        .limit(n)
    )
    has_enough_buckets = count("*") == n
    threshold = top_buckets_df.agg(
        when(has_enough_buckets, worst("best")).otherwise(worst("worst"))
    ).scalar()
    return rows.filter(
        col(sort_col) >= threshold if descending else col(sort_col) <= threshold
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark limits each group to
    ``n`` rows per task before the shuffle, which mitigates skew.
    """
    row_no = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = rows.withColumn("place", row_no).filter(col("place") <= n)
    return top_df.withColumn("place", col("place").cast("long"))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order`` for each key, using ``max_by`` for partial aggregation."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*rows.columns)
    )


def with_ranks(
    rows: DataFrame, keys: Sequence[str], score: Column, tie_break: str, tiles: int
) -> DataFrame:
    """Add every SQL ranking function over ascending ``score``, for groups of any size.

    ``row_no`` and ``tile`` (``ntile``) break ties by ``tie_break``. ``rank_no``, ``dense_no``,
    ``rank_share`` (``percent_rank``) and ``cumulative_share`` (``cume_dist``) give tied rows the
    same value. A run of ties may itself span many tasks.
    """
    row_no = col("row_no")
    group_size = col("_size")
    peer_key = struct(score.alias("score"))
    is_run_start = ~peer_key.eqNullSafe(col("_before"))
    is_run_end = ~peer_key.eqNullSafe(col("_after"))
    position_exprs = {
        "row_no": RowNumber(),
        "_size": GroupSum(lit(1)),
        "_before": Lag(peer_key),
        "_after": Lead(peer_key),
    }
    rank_exprs = {
        "rank_no": ForwardFill(when(is_run_start, row_no)),
        "dense_no": RunningSum(is_run_start.cast("long")),
        "_run_end": BackwardFill(when(is_run_end, row_no)),
    }
    return apply_windows(
        rows, keys, [score, tie_break], position_exprs, rank_exprs
    ).select(
        *rows.columns,
        "row_no",
        _tile(row_no, group_size, tiles).alias("tile"),
        "rank_no",
        "dense_no",
        ((col("rank_no") - 1) / greatest(group_size - 1, lit(1))).alias("rank_share"),
        (col("_run_end") / group_size).alias("cumulative_share"),
    )


def _tile(row_no: Column, group_size: Column, tiles: int) -> Column:
    """Compute the ``ntile`` bucket; the first ``group_size % tiles`` buckets get one extra row."""
    base_size = quotient(group_size, tiles)
    n_large_tiles = group_size % tiles
    in_large_tile = row_no <= n_large_tiles * (base_size + 1)
    return when(in_large_tile, quotient_up(row_no, base_size + 1)).otherwise(
        quotient_up(row_no - n_large_tiles, base_size)
    )

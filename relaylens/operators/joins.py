"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

from relaylens.operators.skew import Salts
from relaylens.operators.windows import ForwardFill, apply_windows
from relaylens.plans.sizing import estimate_size_bytes, can_broadcast
from relaylens.session import get_shuffle_partitions

JOIN_STRATEGIES = ("broadcast", "merge", "shuffle_hash")
MAX_REQUESTED_BROADCAST_BYTES = 256 * 1024 * 1024


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``facts_df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise only the hot keys are salted,
    using ``identity``, the columns that distinguish fact rows within a key. AQE skew join handling
    is not sufficient: it does not apply when ``lookup_df`` is itself aggregated on the join key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    if facts_df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"Cast {keys} to the same types on both sides; salts depend on them"
        )
    if can_broadcast(lookup_df):
        return facts_df.join(broadcast(lookup_df), list(keys), how)
    salts = Salts.sampled_from(facts_df, keys, identity)
    if not salts.pieces:
        return facts_df.join(lookup_df, list(keys), how)
    salted_df = facts_df.withColumn("_salt", salts.one())
    return salted_df.join(
        lookup_df.withColumn("_salt", salts.each()), [*keys, "_salt"], how
    ).drop("_salt")


def full_outer_lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
) -> DataFrame:
    """Compute a full outer join as a left lookup join plus the unmatched lookup rows.

    Spark can neither broadcast a native full outer join nor split its skewed partitions.
    """
    unmatched_df = lookup_df.join(
        facts_df.select(*keys).distinct(), list(keys), "left_anti"
    )
    return lookup_join(facts_df, lookup_df, keys, identity).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def join_with_strategy(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    strategy: str | None,
    max_broadcast_bytes: int = MAX_REQUESTED_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join using one of ``JOIN_STRATEGIES``, or let Spark choose if ``strategy`` is None.

    A broadcast larger than ``max_broadcast_bytes`` raises ``ValueError`` instead of falling back.
    """
    if strategy is None:
        return left.join(right, list(keys))
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(
            f"Unknown join strategy {strategy!r}; choose from {JOIN_STRATEGIES}"
        )
    if (
        strategy == "broadcast"
        and (size := estimate_size_bytes(right)) > max_broadcast_bytes
    ):
        raise ValueError(
            f"A side of {size} bytes is too large to broadcast; "
            f"choose another strategy or raise max_broadcast_bytes from {max_broadcast_bytes}"
        )
    return left.join(right.hint(strategy), list(keys))


def join_asof(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    left_id: str,
    right_id: str,
) -> DataFrame:
    """Match each left row to the latest right row with the same key at or before its time.

    Unmatched left rows get nulls. Ties in time are broken by the greatest ``right_id``. Both sides
    are unioned into one timeline and the right rows are forward-filled, so no candidate pairs are
    generated.
    """
    right_cols = [name for name in right.columns if name not in keys]
    right_events_df = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        col(right_time).alias(left_time),
        col(right_id).alias("_offer_id"),
        struct(*right_cols).alias("_offer"),
        lit(False).alias("_is_left"),
    )
    timeline_df = left.withColumn("_is_left", lit(True)).unionByName(
        right_events_df, allowMissingColumns=True
    )
    order = [left_time, "_is_left", "_offer_id", left_id]
    matched_df = apply_windows(
        timeline_df, keys, order, {"_match": ForwardFill("_offer")}
    )
    return matched_df.filter("_is_left").select(*left.columns, "_match.*")


def join_ranges(
    points_df: DataFrame,
    ranges_df: DataFrame,
    value: str,
    low: str,
    high: str,
    cell_of: Callable[[Column], Column],
    identity: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each point to the ranges with the same key that contain it, bounds inclusive.

    ``cell_of`` is an order-preserving mapping from values to integer bins. Each range is exploded
    into every bin it overlaps, which turns a nested loop join into an equi-join and spreads a hot
    key across its bins. Bins about as wide as the ranges work best; a skewed bin is salted using
    the points' ``identity`` columns.
    """
    bins = sequence(cell_of(col(low)), cell_of(col(high)))
    binned_ranges_df = ranges_df.filter(col(low) <= col(high)).withColumn(
        "_cell", explode(bins)
    )
    binned_points_df = points_df.withColumn("_cell", cell_of(col(value)))
    candidates_df = lookup_join(
        binned_points_df, binned_ranges_df, [*keys, "_cell"], identity, "inner"
    )
    return candidates_df.filter(col(value).between(col(low), col(high))).drop("_cell")


def cross_join_options(
    df: DataFrame, options_df: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Cross join ``df`` with ``options_df``, a small table such as the list of regions.

    If small enough to broadcast, the options are sent to every task as a single array. Otherwise
    they are replicated per hash bucket of ``df`` and equi-joined, avoiding an unbounded broadcast.
    """
    if can_broadcast(options_df):
        options_array = options_df.agg(
            collect_list(struct(*options_df.columns))
        ).scalar()
        return df.select("*", inline(options_array))
    n_buckets = get_shuffle_partitions(df.sparkSession)
    replicated_df = options_df.withColumn(
        "_tile", explode(sequence(lit(0), lit(n_buckets - 1)))
    )
    bucketed_df = df.withColumn("_tile", pmod(F.hash(*identity), n_buckets))
    return bucketed_df.join(replicated_df, "_tile").drop("_tile")

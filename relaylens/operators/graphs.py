"""Graph algorithms whose iteration count grows logarithmically with path length."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from relaylens.operators.batches import portable, whole_groups
from relaylens.operators.joins import lookup_join
from relaylens.plans.lineage import transfer_ownership, materialize, release

# Approximate number of edges a Python worker processes at once (about 50 MB of memory).
BLOCK_ROWS = 1 << 19

_PATH_SCHEMA = "start BIGINT, root BIGINT, depth BIGINT, arrived BOOLEAN"


def connected_components(
    edges_df: DataFrame, src_col: str, dst_col: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``(node, component)`` rows, where ``component`` is the component's minimum node ID.

    The minimum node itself is omitted. Node IDs are 64-bit integers. Edges are treated as
    undirected and oriented from the larger ID to the smaller. Each iteration merges connected edges
    within a block, then redirects every edge to its target's minimum parent, until only stars
    remain (the small-star and large-star steps of Kiveris et al., 2014). No step collects a node's
    adjacency list, so high-degree nodes are safe.
    """
    links_df = edges_df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).cast("long").alias("node"),
        F.least(src_col, dst_col).cast("long").alias("parent"),
    )
    materialized_dfs = []
    while True:
        # Merge map-side so each node shuffles at most one edge per block.
        premerged_df = _merge_within_blocks(links_df, [], block_rows)
        shuffled_df = premerged_df.repartition("node").sortWithinPartitions("node")
        links_df = materialize(_merge_within_blocks(shuffled_df, ["node"], block_rows))
        release(*materialized_dfs)
        materialized_dfs = [links_df]
        if _is_star_forest(links_df):
            return transfer_ownership(
                links_df, links_df.distinct().withColumnRenamed("parent", "component")
            )
        min_parents_df = links_df.groupBy(col("node").alias("target")).agg(
            F.min("parent").alias("onward")
        )
        joined_df = lookup_join(
            links_df.withColumnRenamed("parent", "target"),
            min_parents_df,
            ["target"],
            ["node"],
        )
        links_df = joined_df.select(
            "node", coalesce("onward", "target").alias("parent")
        )


def find_roots(
    nodes_df: DataFrame, node: str, parent: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add each node's ``root`` ancestor and its ``depth`` below that root.

    Node IDs are 64-bit integers. A node with a null or unknown parent is a root. Both columns are
    null if the node's path leads into a cycle. Paths are first compressed within ranges of adjacent
    IDs, which contain most of them; pointer jumping then doubles the length of each unresolved
    path on every iteration.
    """
    edges_df = nodes_df.filter(col(parent).isNotNull()).select(
        col(node).cast("long").alias("start"), col(parent).cast("long").alias("root")
    )
    valid_edges_df = lookup_join(
        edges_df,
        nodes_df.select(col(node).alias("root")),
        ["root"],
        ["start"],
        "left_semi",
    )
    sorted_df = (
        valid_edges_df.select("start", "root")
        .repartitionByRange("start")
        .sortWithinPartitions("start")
    )
    paths_df = materialize(_compress_paths_within_blocks(sorted_df, block_rows))
    n_unresolved = paths_df.count()
    prev_n_unresolved = None
    # Each iteration resolves at least one path, as long as any can still reach a root.
    while n_unresolved and n_unresolved != prev_n_unresolved:
        previous_df = paths_df
        extended_df = _extend_paths(paths_df.filter("NOT arrived"), paths_df)
        paths_df = materialize(extended_df.union(paths_df.filter("arrived")))
        release(previous_df)
        n_unresolved, prev_n_unresolved = (
            paths_df.filter("NOT arrived").count(),
            n_unresolved,
        )

    is_root = col("arrived").isNull()
    is_resolved = col("arrived")
    return nodes_df.join(
        paths_df.withColumnRenamed("start", node), node, "left"
    ).select(
        *nodes_df.columns,
        when(is_root, col(node)).when(is_resolved, col("root")).alias("root"),
        when(is_root, 0).when(is_resolved, col("depth")).alias("depth"),
    )


def _extend_paths(unresolved_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Extend each unresolved path with its end node's path; an end node without one is a root."""
    next_paths_df = paths_df.select(
        col("start").alias("root"), struct("root", "depth", "arrived").alias("onward")
    )
    return lookup_join(unresolved_df, next_paths_df, ["root"], ["start"]).select(
        "start",
        coalesce("onward.root", "root").alias("root"),
        (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
        coalesce("onward.arrived", lit(True)).alias("arrived"),
    )


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return True if no node has multiple parents and no parent has a parent of its own."""
    endpoints = array(
        struct("node", "parent"),
        struct(col("parent").alias("node"), lit(None).cast("long").alias("parent")),
    )
    node_flags_df = (
        links_df.select(inline(endpoints))
        .groupBy("node")
        .agg(
            (F.min("parent") != F.max("parent")).alias("two_parents"),
            (count("parent").between(1, count("*") - 1)).alias("parent_and_child"),
        )
    )
    return node_flags_df.filter(col("two_parents") | col("parent_and_child")).isEmpty()


def _merge_within_blocks(
    links_df: DataFrame, keys: Sequence[str], block_rows: int
) -> DataFrame:
    """Replace each block's edges with one from each node to its local component's minimum node."""

    def merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, keys, block_rows):
            nodes, endpoints = np.unique(_block_to_numpy(block), return_inverse=True)
            labels = least_connected(np.arange(len(nodes)), endpoints.reshape(2, -1))
            has_parent = labels != np.arange(len(nodes))
            yield pa.record_batch(
                {"node": nodes[has_parent], "parent": nodes[labels[has_parent]]}
            )

    return links_df.mapInArrow(merge_edges, "node BIGINT, parent BIGINT")


@portable
def least_connected(least: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return each node's minimum connected node after adding edges (vectorized union-find).

    ``least`` holds each node's current minimum; ``ends`` is a 2 x N array of edge endpoints.
    """
    least = least.copy()
    while True:
        ends = least[ends]
        ends = ends[:, ends[0] != ends[1]]
        if not ends.size:
            return least
        np.minimum.at(least, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(grandparents := least[least], least):
            least = grandparents


def _compress_paths_within_blocks(steps: DataFrame, block_rows: int) -> DataFrame:
    """Follow parent pointers, sorted by ``start``, until they exit their block.

    Paths that run into a cycle within the block keep their original single edge.
    """

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, [], block_rows):
            starts, parents = _block_to_numpy(block)
            row_idx = np.arange(len(starts))
            parent_idx = np.searchsorted(starts, parents).clip(max=len(starts) - 1)
            exits_block = starts[parent_idx] != parents
            last_idx = np.where(exits_block, row_idx, parent_idx)
            distance = (~exits_block).astype(np.int64)
            for _ in range(len(starts).bit_length()):
                last_idx, distance = last_idx[last_idx], distance + distance[last_idx]
            roots = parents[np.where(exits_block[last_idx], last_idx, row_idx)]
            depths = np.where(exits_block[last_idx], distance, 0) + 1
            is_resolved = np.zeros(len(starts), bool)
            yield pa.record_batch(
                {
                    "start": starts,
                    "root": roots,
                    "depth": depths,
                    "arrived": is_resolved,
                }
            )

    return steps.mapInArrow(compress_paths, _PATH_SCHEMA)


def _block_to_numpy(block: pa.RecordBatch) -> np.ndarray:
    """Convert a two-column record batch to a 2 x N array."""
    return np.array([column.to_numpy() for column in block.columns])

"""Near-duplicate detection by the Hamming distance between SimHash fingerprints.

If 64 bits are split into ``b`` blocks, two fingerprints that differ in at most ``d`` bits match in
at least ``b - d`` blocks (Manku et al., 2007). Fingerprints are bucketed on every such combination
of blocks, and the distance is verified within each bucket. Oversized buckets are split recursively
in the same way on their varying bits, so every bucket fits in a task and no edge is lost.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    struct,
    transform,
)

from relaylens.llm.blocks import map_text_blocks, offsets_to_parent_indices
from relaylens.llm.documents import IDENTITY_COLUMNS, doc_id, identity, to_utf8_bytes
from relaylens.operators.batches import find_group_starts, whole_groups
from relaylens.operators.graphs import connected_components, least_connected
from relaylens.operators.joins import lookup_join
from relaylens.plans.lineage import materialize, release

SHINGLE_SEED = 42

_BUCKET_KEYS = ["mask", "blocks"]
_EXPECTED_ROWS_PER_BUCKET = 64
_SHINGLES_PER_BATCH = 1 << 15
_ROWS_PER_BLOCK = 1 << 16


def compute_simhashes(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, the identity columns and a 64-bit SimHash ``fingerprint`` for each row.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles, including
    duplicates. Text is split on ASCII whitespace and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle; a null text or one with no words hashes to zero.
    """
    return map_text_blocks(
        docs.select(doc_id(), *identity(), to_utf8_bytes().alias("text")),
        lambda texts: {
            "fingerprint": [_simhash(text, shingle_words) for text in texts]
        },
        "fingerprint BIGINT",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Rows within ``max_distance`` bits of each other are grouped into connected components. A
    component's id is its smallest ``doc_id``, or null if all its ids are null. Texts with no words
    are grouped like any other.
    """
    members = _assign_components(docs, shingle_words, max_distance, bucket_rows)
    components = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("component_size")
    )
    # Materialize before the join; otherwise Spark can neither estimate its size nor split it.
    duplicate_groups = materialize(components.filter("component_size > 1"))
    return lookup_join(
        members, duplicate_groups, ["component"], IDENTITY_COLUMNS
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Keep the first row of each near-duplicate component, preserving all columns.

    Ties on id and text are broken by keeping the row with the smallest string representation.
    """
    members = _assign_components(docs, shingle_words, max_distance, bucket_rows)
    first_members = members.groupBy("component").agg(
        F.min(struct(*IDENTITY_COLUMNS)).alias("first")
    )
    dedup_window = Window.partitionBy(*IDENTITY_COLUMNS).orderBy(
        col("row").dropFields("text").cast("string")
    )
    return (
        docs.select(struct("*").alias("row"), *identity())
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .join(first_members.select("first.*"), IDENTITY_COLUMNS)
        .select("row.*")
    )


def find_near_duplicate_edges(
    simhashes: DataFrame, max_distance: int = 4, bucket_rows: int = 1024
) -> DataFrame:
    """Return ``(one, other)`` edges with the same connectivity as all near-duplicate pairs.

    Each task emits a spanning forest of the pairs it verified, so the output is linear in the
    number of distinct fingerprints. No bucket holds more than ``bucket_rows`` fingerprints.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("Blocks prune nothing at a distance of 16 bits or more")
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in _build_lsh_masks(simhashes.count(), max_distance)
        )
    )
    rows = simhashes.select("fingerprint").distinct().withColumn("mask", explode(masks))
    finalized_dfs, materialized_dfs = [], []
    while True:
        rows = rows.withColumn("blocks", col("fingerprint").bitwiseAND(col("mask")))
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized_buckets = materialize(
            rows.groupBy(*_BUCKET_KEYS)
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter((col("size") > bucket_rows) & (bit_count("varying") > max_distance))
            .select(
                *_BUCKET_KEYS,
                _refine_masks(col("varying"), max_distance + 1).alias("finer"),
            )
        )
        materialized_dfs.append(oversized_buckets)
        if oversized_buckets.isEmpty():
            break
        joined = lookup_join(rows, oversized_buckets, _BUCKET_KEYS, ["fingerprint"])
        finalized_dfs.append(joined.filter("finer IS NULL").select(rows.columns))
        rows = materialize(
            joined.select("fingerprint", explode("finer").alias("mask")).distinct()
        )
        materialized_dfs.append(rows)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets in whole_groups(batches, _BUCKET_KEYS, _ROWS_PER_BLOCK):
            yield _find_spanning_edges(buckets, max_distance)

    buckets = reduce(DataFrame.union, finalized_dfs, rows).repartition(*_BUCKET_KEYS)
    edges = materialize(
        buckets.sortWithinPartitions("blocks", "mask").mapInArrow(
            verify_candidates, "one BIGINT, other BIGINT"
        )
    )
    release(*materialized_dfs)
    return edges


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return the ``compute_simhashes`` rows with a ``component``, labelled by its minimum fingerprint."""
    simhashes = materialize(compute_simhashes(docs, shingle_words))
    edges = find_near_duplicate_edges(simhashes, max_distance, bucket_rows)
    components = connected_components(edges, "one", "other")
    joined = lookup_join(
        simhashes,
        components.toDF("fingerprint", "component"),
        ["fingerprint"],
        IDENTITY_COLUMNS,
    )
    members = materialize(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )
    release(simhashes, edges, components)
    return members


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SHINGLE_SEED))
    bit_counts = np.zeros(64, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(hash_batch, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    majority_bits = np.packbits(2 * bit_counts > len(words) - width + 1)
    return int.from_bytes(majority_bits.tobytes(), "big", signed=True)


def _build_lsh_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build a mask per combination of all but ``max_distance`` blocks, sized to keep collisions rare."""
    n_blocks = max_distance + 2
    while (
        n_fingerprints
        > _EXPECTED_ROWS_PER_BUCKET << 64 * (n_blocks - max_distance) // n_blocks
    ):
        n_blocks += 1
    bits = np.left_shift(1, np.arange(64))
    block_masks = [int(bits[block::n_blocks].sum()) for block in range(n_blocks)]
    return [
        sum(combination)
        for combination in combinations(block_masks, n_blocks - max_distance)
    ]


def _refine_masks(varying_bits: Column, n_blocks: int) -> Column:
    """Build ``n_blocks`` masks, each combining the constant bits with one block of the varying bits."""
    all_bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    bits = F.filter(all_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(bits, lambda _, index: index % n_blocks == block)
        return aggregate(
            block_bits, bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_blocks - 1)), build_mask)


def _find_spanning_edges(buckets: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate pairs in each bucket, comparing one lag at a time."""
    fingerprints = buckets["fingerprint"].to_numpy()
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    offsets = np.append(find_group_starts(buckets, _BUCKET_KEYS), len(fingerprints))
    n_following = (
        offsets[1:][offsets_to_parent_indices(offsets)]
        - np.arange(len(fingerprints))
        - 1
    )
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(nodes))
    rows = np.arange(len(node_ids))
    lag = 1
    while len(rows := rows[n_following[rows] >= lag]):
        matches = rows[np.bitwise_count(bits[rows] ^ bits[rows + lag]) <= max_distance]
        roots = least_connected(roots, node_ids[np.array([matches, matches + lag])])
        lag += 1
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"one": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
    )

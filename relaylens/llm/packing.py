"""Best-fit packing of documents into training sequences, keeping related documents apart.

A document is split into multiple segments only if it exceeds the sequence length. Each sequence, or
*bin*, holds at most one segment per duplicate cluster and ``per_source`` segments per source.
Segments are hash-partitioned into shards of a fixed target size, each a representative sample of
all sources and clusters, and each shard is packed independently.
"""

import bisect
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from relaylens.functions.columns import ColumnOrName, as_column
from relaylens.llm.bpe import Vocabulary, with_token_ids
from relaylens.llm.documents import IDENTITY_COLUMNS, doc_id, identity, to_utf8_bytes
from relaylens.plans.lineage import materialize

_SEGMENT_KEYS = [*IDENTITY_COLUMNS, "token_start"]
_PLACEMENT_COLUMNS = ["bin_id", "bin_offset", "bin_tokens"]


@dataclass(frozen=True)
class PackingConfig:
    """Maximum tokens per bin, maximum same-source segments per bin, and segments per shard."""

    capacity: int = 2048
    per_source: int = 1
    shard_pieces: int = 4096

    def __post_init__(self):
        if min(self.capacity, self.per_source, self.shard_pieces) < 1:
            raise ValueError("Every limit of a bin must be 1 or more")


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
    source: ColumnOrName = "source",
    cluster: ColumnOrName | None = None,
) -> DataFrame:
    """Return one row per document segment, with its bin assignment.

    A segment covers ``n_tokens`` of the document's ``doc_tokens``, starting at ``token_start``. It
    is placed at ``bin_offset`` in ``bin_id``, which holds ``bin_tokens`` in total. If no ``cluster``
    column (e.g. a near-duplicate component) is given, identical texts form a cluster. A null source
    or cluster never conflicts. Null or empty text yields one zero-token segment with no bin. Rows
    with the same id and text are deduplicated, keeping the minimum source and the minimum cluster.
    """
    tokenized = _tokenize_documents(docs, vocabulary, source, cluster)
    return _assign_bins(tokenized, config).drop(*IDENTITY_COLUMNS)


def build_packed_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
    source: ColumnOrName = "source",
    cluster: ColumnOrName | None = None,
) -> DataFrame:
    """Return ``bin_id``, ``ids``, ``doc_ids`` and ``offsets`` for each ``pack_documents`` bin."""
    tokenized = materialize(_tokenize_documents(docs, vocabulary, source, cluster))
    ids = F.slice("ids", col("token_start") + 1, config.capacity).alias("ids")
    starts = _explode_segment_starts(F.size("ids").cast("long"), config)
    segments = (
        tokenized.select("*", starts)
        .select(*_SEGMENT_KEYS, ids)
        .dropDuplicates(_SEGMENT_KEYS)
    )
    sorted_segments = sort_array(collect_list(struct("bin_offset", "doc_id", "ids")))
    return (
        _assign_bins(tokenized, config)
        .filter("bin_id IS NOT NULL")
        .join(segments, _SEGMENT_KEYS)
        .groupBy("bin_id")
        .agg(sorted_segments.alias("pieces"))
        .select(
            "bin_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.bin_offset").alias("offsets"),
        )
    )


def pack_best_fit(
    sizes: list[int],
    sources: list[int | None],
    clusters: list[int | None],
    config: PackingConfig,
) -> list[tuple[int, int]]:
    """Pack segments in the given order and return the bin index and offset of each.

    Sources and clusters are small integer ids, tracked in two bitmaps per bin. Each source has
    ``per_source`` bits, set from the lowest up. Open bins are sorted by remaining capacity. The
    search starts at the first bin with enough space and scans forward to the first one without a
    conflict, which is therefore the tightest valid fit.
    """
    open_bins: list[tuple[int, int]] = []
    source_bitmaps = []
    cluster_bitmaps = []
    placements = []
    for size, source, cluster in zip(sizes, sources, clusters):
        first_bit = 0 if source is None else 1 << source * config.per_source
        last_bit = first_bit << config.per_source - 1
        cluster_bit = 0 if cluster is None else 1 << cluster
        for index in range(bisect.bisect_left(open_bins, (size, 0)), len(open_bins)):
            remaining, bin_index = open_bins[index]
            if not (
                source_bitmaps[bin_index] & last_bit
                or cluster_bitmaps[bin_index] & cluster_bit
            ):
                del open_bins[index]
                break
        else:
            remaining = config.capacity
            bin_index = len(source_bitmaps)
            source_bitmaps.append(0)
            cluster_bitmaps.append(0)
        source_bitmaps[bin_index] |= source_bitmaps[bin_index] + first_bit
        cluster_bitmaps[bin_index] |= cluster_bit
        placements.append((bin_index, config.capacity - remaining))
        if remaining > size:
            bisect.insort(open_bins, (remaining - size, bin_index))
    return placements


def _tokenize_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    source: ColumnOrName,
    cluster: ColumnOrName | None,
) -> DataFrame:
    cluster = xxhash64(to_utf8_bytes()) if cluster is None else as_column(cluster)
    conflict_keys = [as_column(source).alias("source"), cluster.alias("cluster")]
    return with_token_ids(
        docs.select(
            doc_id(), *identity(), *conflict_keys, to_utf8_bytes().alias("text")
        ),
        vocabulary,
    )


def _explode_segment_starts(n_tokens: Column, config: PackingConfig) -> Column:
    last_index = greatest(n_tokens - 1, lit(0))
    return explode(sequence(lit(0), last_index, lit(config.capacity))).alias(
        "token_start"
    )


def _assign_bins(tokenized: DataFrame, config: PackingConfig) -> DataFrame:
    min_aggs = [
        F.min(name).alias(name)
        for name in ("doc_id", "source", "cluster", "doc_tokens")
    ]
    segment_size = least(col("doc_tokens") - col("token_start"), lit(config.capacity))
    segments = materialize(
        tokenized.withColumn("doc_tokens", F.size("ids").cast("long"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(*min_aggs)
        .select("*", _explode_segment_starts(col("doc_tokens"), config))
        .withColumn("n_tokens", segment_size)
    )
    non_empty = segments.filter("n_tokens > 0")
    n_shards = max(math.ceil(non_empty.count() / config.shard_pieces), 1)
    placement_schema = StructType.fromDDL(
        ", ".join(f"{name} BIGINT" for name in _PLACEMENT_COLUMNS)
    )
    schema = StructType([*segments.schema, *placement_schema])
    packed = (
        non_empty.withColumn("shard", pmod(xxhash64(*_SEGMENT_KEYS), n_shards))
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(shard, n_shards, config), schema)
    )
    return packed.unionByName(segments.filter("n_tokens = 0"), allowMissingColumns=True)


def _pack_shard(shard: pa.Table, n_shards: int, config: PackingConfig) -> pa.Table:
    """Pack a shard with best-fit decreasing, starting with the most frequent source's segments.

    That source needs the most bins, and opening them first lets other segments fill them.
    Otherwise its small segments would come last and each open a bin that stays nearly empty.
    """
    shard = shard.sort_by(
        [("n_tokens", "descending"), *((name, "ascending") for name in _SEGMENT_KEYS)]
    )
    source_ids = _dictionary_encode(shard["source"])
    top_source = np.bincount(source_ids.drop_null().to_numpy(), minlength=1).argmax()
    shard = shard.take(
        np.argsort(source_ids.fill_null(-1).to_numpy() != top_source, kind="stable")
    )

    sizes = shard["n_tokens"].to_pylist()
    conflict_keys = (
        _dictionary_encode(shard[name]).to_pylist() for name in ("source", "cluster")
    )
    bin_indices, offsets = np.array(pack_best_fit(sizes, *conflict_keys, config)).T
    bin_totals = np.bincount(bin_indices, sizes).astype(np.int64)
    placement = [
        bin_indices * n_shards + shard["shard"].to_numpy(),
        offsets,
        bin_totals[bin_indices],
    ]
    segments = shard.drop_columns("shard")
    return pa.table(
        [*segments.columns, *placement], [*segments.column_names, *_PLACEMENT_COLUMNS]
    )


def _dictionary_encode(values: pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks().dictionary_encode().indices

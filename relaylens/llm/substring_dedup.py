"""Exact substring deduplication using suffix arrays.

A *window* is ``min_bytes`` consecutive bytes of one document. A window is a duplicate if an
identical one starts earlier in the corpus. Every byte covered by a duplicate window is removed.

1. Documents are split into overlapping chunks and packed into shards. Each shard's suffix array and
   LCP array group its identical windows; all but the earliest are duplicates. Among chunks with the
   same SHA-256, only the earliest is sorted, since the rest contain only duplicates.
2. The remaining windows may have a match in another shard. Each has an *anchor* (a minimizer): the
   minimum hash of its k-grams. Identical windows share an anchor, and it rarely changes between
   adjacent windows. Consecutive windows with the same anchor are shuffled as a *run*: one copy of
   their bytes plus their suffix array order. A corpus-wide count filters out runs whose anchor
   occurs nowhere else before the shuffle.
3. Runs are partitioned by anchor and merged using binary search.

Anchors only determine partitioning. Equality is always checked on the window bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from relaylens.functions.columns import evaluate_once
from relaylens.llm.blocks import (
    HASH_MULTIPLIER,
    Strings,
    to_list_array,
    split_into_blocks,
    map_text_blocks,
    sizes_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
    mix64,
)
from relaylens.llm.documents import (
    IDENTITY_COLUMNS,
    doc_id,
    identity,
    to_utf8_bytes,
    replace_text,
)
from relaylens.llm.suffix_arrays import (
    MAX_TEXT_BYTES,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
    sliding_windows,
)
from relaylens.operators.batches import find_group_starts, whole_groups
from relaylens.operators.joins import lookup_join
from relaylens.plans.lineage import materialize, release

# Each row covers the windows in ``[start, stop)``: duplicates if ``text`` is null, otherwise a run.
_RANGE_SCHEMA = """place BIGINT, variant BIGINT, start BIGINT, stop BIGINT,
    anchor BIGINT, n_salts BIGINT, text BINARY, suffixes BINARY"""
_CHUNK_KEYS = [*IDENTITY_COLUMNS, "offset"]
# Caps the run length, since a run's suffix order is stored as one byte per window.
_RUN_WINDOWS = 256
_RUNS_PER_BLOCK = 1024


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. They do not affect the results.

    A shard holds about ``shard_bytes`` bytes, and at most twice that. An anchor found in more than
    ``merge_runs`` chunks is salted into groups of that size, and the windows that remain in each
    group are then compared across salts.
    """

    shard_bytes: int = 1 << 17
    merge_runs: int = 1024


def find_repeats(
    docs: DataFrame, min_bytes: int = 100, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    Spans are maximal, sorted ``[start, stop)`` ranges of UTF-8 byte offsets. A window may overlap
    its earlier occurrence, never crosses documents, and is matched against the original input. Texts
    that are null or shorter than a window are unchanged. Rows with the same id and text count as one
    document and get the same result. Null ids sort last.
    """
    rows = docs.select(doc_id(), *identity(), to_utf8_bytes().alias("text"))
    deduped_text = evaluate_once(
        col("text"), lambda text: _remove_spans(text, col("spans"))
    )
    return _with_duplicate_spans(rows, docs, min_bytes, sharding).select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        "spans",
        deduped_text.cast("binary").alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text, preserving all rows and columns.

    Characters only partly covered by a span are kept, so texts remain valid UTF-8.
    """
    rows = docs.select(struct("*").alias("row"), *identity())

    def dedup_text(text: Column) -> Column:
        return evaluate_once(
            _align_to_char_boundaries(text, col("spans")),
            lambda spans: _remove_spans(text, spans),
        )

    with_spans = _with_duplicate_spans(rows, docs, min_bytes, sharding)
    return replace_text(
        "row",
        col("kept"),
        with_spans.withColumn(
            "kept", evaluate_once(to_utf8_bytes("row.text"), dedup_text)
        ),
    )


def _with_duplicate_spans(
    rows: DataFrame, docs: DataFrame, min_bytes: int, sharding: ShardingConfig
) -> DataFrame:
    """Add a ``spans`` column with the maximal byte ranges covered by each document's duplicate windows."""
    if not 0 < min_bytes <= MAX_TEXT_BYTES - 2 * sharding.shard_bytes:
        raise ValueError(
            f"Two shards and a window must fit into {MAX_TEXT_BYTES} bytes"
        )
    byte_range = struct("start", (col("stop") + min_bytes - 1).alias("stop"))
    duplicates = _find_duplicate_ranges(docs, min_bytes, sharding)
    doc_ranges = duplicates.groupBy(*IDENTITY_COLUMNS).agg(
        sort_array(collect_list(byte_range)).alias("covered")
    )

    def has_gap_before(index: Column) -> Column:
        has_gap = get("covered", index - 1)["stop"] < get("covered", index)["start"]
        return coalesce(has_gap, lit(True))

    starts = F.filter("covered", lambda _, index: has_gap_before(index))["start"]
    stops = F.filter("covered", lambda _, index: has_gap_before(index + 1))["stop"]
    spans = arrays_zip(starts.alias("start"), stops.alias("stop")).alias("spans")
    # Materialize before the join; otherwise Spark can neither estimate its size nor split it.
    joined = rows.join(
        materialize(doc_ranges.select(*IDENTITY_COLUMNS, spans)),
        IDENTITY_COLUMNS,
        "left",
    )
    return joined.withColumn("spans", coalesce("spans", array()))


def _align_to_char_boundaries(text: Column, spans: Column) -> Column:
    """Shrink spans to UTF-8 character boundaries, dropping any that become empty."""

    def is_continuation_byte(offset: Column) -> Column:
        return substring(text, offset.cast("int") + 1, 1).between(b"\x80", b"\xbf")

    def find_boundary(offset: Column, step: int) -> Column:
        candidates = [offset + distance * step for distance in range(4)]
        return coalesce(
            *(when(~is_continuation_byte(pos), pos) for pos in candidates), offset
        )

    def align_span(span: Column) -> Column:
        start = find_boundary(span["start"], 1)
        stop = find_boundary(span["stop"], -1)
        return struct(start.alias("start"), stop.alias("stop"))

    return F.filter(
        transform(spans, align_span), lambda span: span["start"] < span["stop"]
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside the spans as a string, without UTF-8 validation.

    Pass ``text`` through ``evaluate_once``, or the full text is copied out of its row for every span.
    """
    starts = array_prepend(spans["stop"], lit(0).cast("long"))
    stops = array_append(spans["start"], length(text).cast("long"))

    def slice_text(start: Column, stop: Column) -> Column:
        return substring(text, start.cast("int") + 1, (stop - start).cast("int")).cast(
            "string"
        )

    return concat_ws("", zip_with(starts, stops, slice_text))


def _find_duplicate_ranges(
    docs: DataFrame, width: int, sharding: ShardingConfig
) -> DataFrame:
    """Return disjoint ranges covering the start offset of every duplicate window in the corpus."""
    chunks = _split_into_chunks(docs, width, sharding.shard_bytes)
    summaries = _summarize_chunks(chunks, width, sharding)
    duplicate_chunks = _find_duplicate_chunks(summaries)
    chunk_anchors = materialize(
        summaries.join(duplicate_chunks, _CHUNK_KEYS, "left_anti").select(
            *_CHUNK_KEYS, "anchors"
        )
    )
    release(summaries)
    shared_anchors = _find_shared_anchors(chunk_anchors, sharding)
    release(chunk_anchors)

    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in split_into_blocks(batches, sharding.shard_bytes):
            yield from _find_shard_duplicates(shard, width)

    def merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in whole_groups(batches, ["anchor"], _RUNS_PER_BLOCK):
            yield from _merge_run_groups(runs, width)

    unique_chunks = chunks.dropDuplicates(_CHUNK_KEYS).join(
        duplicate_chunks, _CHUNK_KEYS, "left_anti"
    )
    chunks_with_anchors = unique_chunks.join(shared_anchors, _CHUNK_KEYS, "left")
    shard_ranges = materialize(
        chunks_with_anchors.mapInArrow(process_shards, _RANGE_SCHEMA)
    )
    release(shared_anchors)
    salt = pmod(xxhash64(*IDENTITY_COLUMNS, "start"), col("n_salts"))
    merged = materialize(
        shard_ranges.filter("text IS NOT NULL")
        .withColumn("anchor", col("anchor").bitwiseXOR(salt))
        .repartition("anchor")
        .sortWithinPartitions("anchor", *IDENTITY_COLUMNS, "start")
        .mapInArrow(merge_groups, _RANGE_SCHEMA)
        .union(shard_ranges.filter("text IS NULL"))
    )
    release(shard_ranges)
    cross_salt_duplicates = _find_duplicate_windows(merged.filter("text IS NOT NULL"))
    columns = [*IDENTITY_COLUMNS, "start", "stop"]
    duplicates = (
        merged.filter("text IS NULL")
        .select(columns)
        .union(cross_salt_duplicates.select(columns))
    )
    return duplicates.union(
        duplicate_chunks.withColumnRenamed("offset", "start").select(columns)
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the windows that duplicate an earlier one, without collecting all copies in one task."""
    position_cols = [*IDENTITY_COLUMNS, "start"]
    first_occurrences = windows.groupBy("text").agg(
        F.min(struct(*position_cols)).alias("first")
    )
    return windows.join(first_occurrences.select("first.*"), position_cols, "left_anti")


def _split_into_chunks(
    docs: DataFrame, width: int, windows_per_chunk: int
) -> DataFrame:
    """Split texts into overlapping chunks so that each window falls in exactly one chunk."""
    texts = docs.select(*identity(), to_utf8_bytes().alias("text")).filter(
        length("text") >= width
    )
    offsets = sequence(lit(0), length("text") - width, lit(windows_per_chunk))
    return texts.withColumn("offset", explode(offsets)).select(
        *IDENTITY_COLUMNS,
        "offset",
        substring("text", col("offset") + 1, windows_per_chunk + width - 1).alias(
            "text"
        ),
    )


def _summarize_chunks(
    chunks: DataFrame, width: int, sharding: ShardingConfig
) -> DataFrame:
    """Compute each chunk's ``digest``, distinct ``anchors`` and the ``stop`` of its window range."""

    def compute_distinct_anchors(texts: Strings) -> dict:
        starts, _, anchors = _compute_anchor_runs(texts, width)
        chunk_ids = np.searchsorted(texts.offsets, starts, "right") - 1
        order = np.lexsort([anchors, chunk_ids])
        anchors = anchors[order]
        is_first = is_run_start(chunk_ids) | is_run_start(anchors)
        return {
            "anchors": to_list_array(
                anchors[is_first], sizes_to_offsets(np.bincount(chunk_ids[is_first]))
            )
        }

    stop = col("offset") + length("text") - width + 1
    rows = chunks.withColumns({"stop": stop, "digest": unhex(sha2("text", 256))})
    return materialize(
        map_text_blocks(
            rows,
            compute_distinct_anchors,
            "anchors ARRAY<BIGINT>",
            sharding.shard_bytes,
        )
    )


def _find_duplicate_chunks(summaries: DataFrame) -> DataFrame:
    """Return the chunks that have the same digest as an earlier chunk."""
    chunk_key = struct(*_CHUNK_KEYS)
    groups = summaries.groupBy("digest").agg(
        F.min(chunk_key).alias("first"), count("*").alias("size")
    )
    duplicate_groups = materialize(groups.filter("size > 1"))
    members = lookup_join(summaries, duplicate_groups, ["digest"], _CHUNK_KEYS, "inner")
    duplicates = materialize(
        members.filter(chunk_key != col("first"))
        .select(*_CHUNK_KEYS, "stop")
        .distinct()
    )
    release(duplicate_groups)
    return duplicates


def _find_shared_anchors(
    chunk_anchors: DataFrame, sharding: ShardingConfig
) -> DataFrame:
    """Return each chunk's anchors that also occur in another chunk, with their salt counts."""
    occurrences = chunk_anchors.select(*_CHUNK_KEYS, explode("anchors").alias("anchor"))
    counts = occurrences.groupBy("anchor").count().filter("count > 1")
    n_salts = ceil(col("count") / sharding.merge_runs).alias("n_salts")
    salt_counts = materialize(counts.select("anchor", n_salts))
    shared_anchors = materialize(
        lookup_join(occurrences, salt_counts, ["anchor"], _CHUNK_KEYS, "inner")
        .groupBy(*_CHUNK_KEYS)
        .agg(collect_set(struct("anchor", "n_salts")).alias("shared"))
    )
    release(salt_counts)
    return shared_anchors


def _compute_anchor_runs(
    texts: Strings, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows into runs by anchor and return the starts, stops and anchors."""
    kgram_size = max(2 * width // 5, 1)
    span = 8 if kgram_size >= 8 else 1
    hashes = mix64(sliding_windows(texts.data, f"<u{span}").astype(np.uint64))
    while step := min(span, kgram_size - span):
        hashes = (
            hashes[:-step] * (HASH_MULTIPLIER + np.uint64(2 * span)) + hashes[step:]
        )
        span += step
    span = 1
    while step := min(span, width - kgram_size + 1 - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step

    is_start = is_run_start(hashes)
    limits = texts.offsets[1:] - width + 1
    is_start[::_RUN_WINDOWS] = is_start[texts.offsets[:-1]] = is_start[limits[:-1]] = (
        True
    )
    starts = np.flatnonzero(is_start)
    in_bounds = starts < limits[np.searchsorted(texts.offsets, starts, "right") - 1]
    starts, stops = starts[in_bounds], np.append(starts[1:], len(hashes))[in_bounds]
    return starts, stops, hashes[starts].view(np.int64)


def _find_shard_duplicates(
    chunks: pa.RecordBatch, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate ranges, then the runs of remaining windows that may match elsewhere."""
    chunks = chunks.sort_by([(name, "ascending") for name in _CHUNK_KEYS])
    texts = Strings.of(chunks["text"])
    starts, stops, anchors = _compute_anchor_runs(texts, width)
    is_window = _ranges_to_mask(starts, stops, len(texts.data))

    order = build_suffix_array(texts.data)
    group_ids = np.cumsum(build_lcp_array(texts.data, order, width) < width)
    is_window_sorted = is_window[order]
    order = order[is_window_sorted]
    is_group_start = is_run_start(group_ids[is_window_sorted])
    tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
    members = order[tied]
    is_group_start = is_group_start[tied]
    earliest = np.minimum.reduceat(members, np.flatnonzero(is_group_start))
    duplicates = members[members != earliest[np.cumsum(is_group_start) - 1]]
    yield _build_range_batch(chunks, "offset", *_positions_to_ranges(duplicates, texts))

    n_salts = _get_salt_counts(anchors, chunks["shared"].flatten())
    starts, stops, anchors, n_salts = (
        v[n_salts > 0] for v in (starts, stops, anchors, n_salts)
    )
    is_candidate = _ranges_to_mask(starts, stops, len(texts.data))
    is_candidate[duplicates] = False
    suffixes = order[is_candidate[order]]
    run_ids = offsets_to_parent_indices(np.concatenate([[0], stops]))[suffixes]
    suffixes = suffixes[np.sort(run_ids << 32 | np.arange(len(run_ids))) & 0xFFFFFFFF]
    sizes = np.bincount(run_ids, minlength=len(starts))
    starts, stops, anchors, n_salts, sizes = (
        v[sizes > 0] for v in (starts, stops, anchors, n_salts, sizes)
    )
    relative_suffixes = Strings(
        (suffixes - np.repeat(starts, sizes)).astype(np.uint8), sizes_to_offsets(sizes)
    )
    run_texts = _gather_slices(texts.data, starts, stops + width - 1)
    yield _build_range_batch(
        chunks, "offset", starts, stops, anchors, n_salts, run_texts, relative_suffixes
    )


def _merge_run_groups(runs: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Yield each run group's duplicate ranges, then one row per remaining window in salted groups."""
    texts = Strings.of(runs["text"])
    relative_suffixes = Strings.of(runs["suffixes"])
    suffixes = (
        np.repeat(texts.offsets[:-1], relative_suffixes.lengths())
        + relative_suffixes.data
    )
    group_offsets = np.append(find_group_starts(runs, ["anchor"]), len(runs))
    duplicates = merge_runs(
        texts.data, suffixes, relative_suffixes.offsets, group_offsets, width
    )
    yield _build_range_batch(runs, "start", *_positions_to_ranges(duplicates, texts))

    salted = suffixes[
        np.repeat(runs["n_salts"].to_numpy() > 1, relative_suffixes.lengths())
    ]
    remaining = np.sort(salted[~np.isin(salted, duplicates, kind="table")])
    yield _build_range_batch(
        runs,
        "start",
        remaining,
        remaining + 1,
        text=_gather_slices(texts.data, remaining, remaining + width),
    )


def _get_salt_counts(anchors: np.ndarray, shared_anchors: pa.StructArray) -> np.ndarray:
    """Look up each anchor's salt count, defaulting to 0 if it is not in ``shared_anchors``."""
    indices = pc.index_in(anchors, shared_anchors.field("anchor"))
    return shared_anchors.field("n_salts").take(indices).fill_null(0).to_numpy()


def _ranges_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Convert sorted, disjoint ranges to a boolean mask of length ``size``."""
    boundaries = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _positions_to_ranges(
    positions: np.ndarray, texts: Strings
) -> tuple[np.ndarray, np.ndarray]:
    """Merge distinct positions into range starts and stops, splitting at text boundaries."""
    positions = np.sort(positions)
    is_start = np.append(is_run_start(positions - np.arange(len(positions))), True)
    is_start[np.searchsorted(positions, texts.offsets)] = True
    return positions[is_start[:-1]], positions[is_start[1:]] + 1


def _gather_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Strings:
    offsets = sizes_to_offsets(stops - starts)
    indices = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)
    return Strings(data[indices], offsets)


def _build_range_batch(
    rows: pa.RecordBatch,
    offset_col: str,
    starts: np.ndarray,
    stops: np.ndarray,
    anchors: np.ndarray | None = None,
    n_salts: np.ndarray | None = None,
    text: Strings | None = None,
    suffixes: Strings | None = None,
) -> pa.RecordBatch:
    """Build a ``_RANGE_SCHEMA`` batch from ranges over the concatenated texts of ``rows``.

    Ranges are converted to document offsets using ``offset_col``, each row's start in its document.
    """
    offsets = Strings.of(rows["text"]).offsets
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = rows[offset_col].to_numpy()[row_indices] - offsets[row_indices]
    null_ints = pa.nulls(len(row_indices), pa.int64())
    null_bytes = pa.nulls(len(row_indices), pa.binary())
    return pa.record_batch(
        {name: rows[name].take(row_indices) for name in IDENTITY_COLUMNS}
        | {
            "start": starts + shift,
            "stop": stops + shift,
            "anchor": null_ints if anchors is None else anchors,
            "n_salts": null_ints if n_salts is None else n_salts,
            "text": null_bytes if text is None else text.to_arrow().cast(pa.binary()),
            "suffixes": (
                null_bytes
                if suffixes is None
                else suffixes.to_arrow().cast(pa.binary())
            ),
        }
    )

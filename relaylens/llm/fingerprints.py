"""Document fingerprints that are robust to shifts and edits, based on locally consistent parsing.

A text is split into phrases of a few symbols, and the phrase hashes become the symbols of the next
level, until a single root hash remains. Boundaries are chosen by deterministic coin tossing (Cole
and Vishkin, 1986), which depends on only six neighboring runs of symbols. Two occurrences of a
substring are therefore split and hashed identically at every level, except near their ends,
regardless of position (Sahinalp and Vishkin, 1994).

A fingerprint is a hex string: the root hash followed by ``SKETCH_SLOTS`` MinHash codes, each
derived from the minimum phrase hash in its slot. The probability that two texts match in a slot
approximates the fraction of phrases they share.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    arrow_udf,
    coalesce,
    greatest,
    inline,
    lit,
    sequence,
    size,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from relaylens.functions.columns import ColumnOrName, as_column, evaluate_once
from relaylens.llm.blocks import (
    BLOCK_BYTES,
    Strings,
    to_list_array,
    split_into_blocks,
    hash_lists,
    limit_arrow_batch_size,
    map_text_blocks,
    sizes_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
)
from relaylens.llm.documents import doc_id, to_utf8_bytes

SKETCH_SLOTS = 64

_ROOT_DIGITS, _SLOT_DIGITS = 16, 4
# Each round shrinks the label range: from 64 bits to below 128, then 14, 8 and 6.
_COIN_TOSS_ROUNDS = 4
_EMPTY_SLOT = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class ParseLevel:
    """The phrases of one level: their hashes, first-symbol indices, and per-text offsets into both."""

    names: np.ndarray
    firsts: np.ndarray
    offsets: np.ndarray


def fingerprint(text: ColumnOrName) -> Column:
    """Return the fingerprint of a text's UTF-8 bytes; all zeros for null or empty text."""

    @arrow_udf("string")
    def sketch(texts: pa.Array) -> pa.Array:
        blocks = split_into_blocks([pa.record_batch({"text": texts})], BLOCK_BYTES)
        sketches = [
            digest
            for block in blocks
            for digest in _compute_sketches(Strings.of(block["text"]))
        ]
        return pa.array(sketches, pa.string())

    return sketch(to_utf8_bytes(text))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the fraction of phrases that two fingerprinted texts share, from 0 to 1.

    Identical texts score 1, including two empty texts.
    """

    def extract_slot_codes(digest: Column) -> Column:
        first = _ROOT_DIGITS + 1
        last = first + (SKETCH_SLOTS - 1) * _SLOT_DIGITS
        starts = sequence(lit(first), lit(last), lit(_SLOT_DIGITS))
        return transform(starts, lambda start: substring(digest, start, _SLOT_DIGITS))

    def compare_codes(left_code: Column, right_code: Column) -> Column:
        return when(
            greatest(left_code, right_code) > b"0" * _SLOT_DIGITS,
            left_code == right_code,
        )

    def compute_match_ratio(matches: Column) -> Column:
        return coalesce(
            try_divide(size(array_remove(matches, False)), size(matches)), lit(1.0)
        )

    slot_codes = [
        evaluate_once(as_column(side).cast("binary"), extract_slot_codes)
        for side in (left, right)
    ]
    return evaluate_once(
        array_compact(zip_with(*slot_codes, compare_codes)), compute_match_ratio
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row."""
    return limit_arrow_batch_size(docs).select(
        doc_id(), fingerprint("text").alias("fingerprint")
    )


def phrase_signatures(docs: DataFrame, level: int = 4) -> DataFrame:
    """Return ``doc_id``, byte offset ``start`` and hash ``name`` for each phrase at ``level``.

    Levels start at 1, and phrases grow about threefold with each level. Join on ``name`` to find
    passages shared between documents. A text that is empty, or reduces to a single phrase at a
    lower level, produces no rows.
    """

    def extract_phrases(texts: Strings) -> dict:
        starts = np.arange(len(texts.data))
        for _, parse_level in zip(range(level), parse_levels(texts)):
            starts = starts[parse_level.firsts]
        relative_starts = (
            starts - texts.offsets[offsets_to_parent_indices(parse_level.offsets)]
        )
        phrases = pa.StructArray.from_arrays(
            [relative_starts, parse_level.names.view(np.int64)], ["start", "name"]
        )
        return {"phrases": to_list_array(phrases, parse_level.offsets)}

    if level < 1:
        raise ValueError("Levels are numbered from 1")
    texts_df = docs.select(doc_id(), to_utf8_bytes().alias("text"))
    parsed_df = map_text_blocks(
        texts_df, extract_phrases, "phrases ARRAY<STRUCT<start: BIGINT, name: BIGINT>>"
    )
    return parsed_df.select("doc_id", inline("phrases"))


def parse_levels(texts: Strings) -> Iterator[ParseLevel]:
    """Yield parse levels bottom-up, indefinitely. A text has no phrases above its root hash."""
    symbols = texts.data
    offsets = texts.offsets
    active_indices = None
    while True:
        phrase_starts = _find_phrase_starts(symbols, offsets)
        symbols = hash_lists(symbols, np.append(phrase_starts, len(symbols)))
        offsets = np.searchsorted(phrase_starts, offsets)
        yield ParseLevel(
            symbols,
            phrase_starts if active_indices is None else active_indices[phrase_starts],
            offsets,
        )
        sizes = np.diff(offsets)
        active_indices = np.flatnonzero(np.repeat(sizes > 1, sizes))
        symbols = symbols[active_indices]
        offsets = sizes_to_offsets(sizes * (sizes > 1))


def _find_phrase_starts(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start of each text and of each run of equal symbols whose label is a local maximum.

    Each coin-tossing round relabels a run with the index and value of the lowest bit in which it
    differs from the previous run. Adjacent labels stay distinct, so with only six possible labels
    the gap between local maxima is small.
    """
    text_starts = offsets[offsets < len(symbols)]
    run_start_mask = is_run_start(symbols)
    run_start_mask[text_starts] = True
    run_starts = np.flatnonzero(run_start_mask)
    labels = symbols[run_starts]
    first_runs = np.searchsorted(run_starts, text_starts)
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[first_runs] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = np.bitwise_count(lowest_bit - 1) * np.uint8(2) + (
            labels & lowest_bit != 0
        )
    is_phrase_start = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    is_phrase_start[first_runs - 1] = False
    is_phrase_start[first_runs] = True
    return run_starts[np.flatnonzero(is_phrase_start)]


def _compute_sketches(texts: Strings) -> list[str]:
    root_hashes = np.zeros(len(texts), ">u8")
    min_hashes = np.full(len(texts) * SKETCH_SLOTS, _EMPTY_SLOT)
    for level_index, level in enumerate(parse_levels(texts)):
        if not len(level.names):
            break
        is_root = np.diff(level.offsets) == 1
        root_hashes[is_root] = level.names[level.offsets[:-1][is_root]]
        # Unrelated texts share many lowest-level phrases, so those only fill otherwise empty slots.
        priority = level.names >> np.uint64(8) | np.uint64((level_index == 0) << 60)
        slots = (level.names % np.uint64(SKETCH_SLOTS)).view(np.int64)
        np.minimum.at(
            min_hashes,
            offsets_to_parent_indices(level.offsets) * SKETCH_SLOTS + slots,
            priority,
        )
    slot_codes = np.where(
        min_hashes == _EMPTY_SLOT, 0, min_hashes % np.uint64(0xFFFF) + np.uint64(1)
    ).astype(">u2")
    parts = [
        part.view(np.uint8).reshape(len(texts), -1)
        for part in (root_hashes, slot_codes)
    ]
    return [row.tobytes().hex() for row in np.hstack(parts)]

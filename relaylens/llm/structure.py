"""Exact within-text repetition counts, shared by the quality rules and quality models."""

import numpy as np
import pyarrow as pa

from relaylens.llm.blocks import (
    WHITE_SPACE,
    Strings,
    count_per_list,
    offsets_to_parent_indices,
)

SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def encode_parts_per_text(parts: Strings, offsets: np.ndarray) -> np.ndarray:
    """Dictionary-encode parts in order of first appearance, never sharing a code between texts."""
    return _dictionary_encode(
        offsets_to_parent_indices(offsets) << 32 | _dictionary_encode(parts.to_arrow())
    )


def is_duplicate(codes: np.ndarray) -> np.ndarray:
    """Return a mask of previously seen codes. Codes must be assigned in order of first appearance."""
    return codes <= np.maximum.accumulate(np.concatenate([[-1], codes]))[:-1]


def count_lines(texts: Strings) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines, offsets = texts.split(b"\n")
    is_non_blank = lines.count(WHITE_SPACE) < lines.lengths()
    is_repeated = is_duplicate(encode_parts_per_text(lines, offsets))
    return count_per_list(is_non_blank, offsets), count_per_list(
        is_non_blank & is_repeated, offsets
    )


def repeated_words(words: Strings, offsets: np.ndarray, width: int) -> np.ndarray:
    """Count the words in each text covered by an n-gram of ``width`` words that it repeats."""
    codes = encode_parts_per_text(words, offsets)
    ngram_size = 1
    while step := min(ngram_size, width - ngram_size):
        codes = _dictionary_encode(codes[:-step] << 32 | codes[step:])
        ngram_size = ngram_size + step
    # An n-gram that crosses a text boundary contains codes from both texts, so it is always unique.
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + width] -= 1
    return count_per_list(np.cumsum(coverage_deltas) > 0, offsets)


def _dictionary_encode(values: np.ndarray | pa.Array) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)

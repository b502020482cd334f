"""Suffix array and LCP array construction for a text shard, and merging of sorted suffix runs."""

import numpy as np

from relaylens.llm.blocks import is_run_start, offsets_to_parent_indices

# Two ranks and a position must fit into one 63-bit sort key.
MAX_TEXT_BYTES = (1 << 21) - 1

_COMPARE_BYTES = 32


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of ``text``, sorted in byte order.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes that share their first ``depth``
    bytes form a group, ranked by its position in the array. Sorting a group by the ranks ``depth``
    bytes ahead doubles the depth. Singleton groups are skipped in later iterations.
    """
    size = len(text)
    if size > MAX_TEXT_BYTES:
        raise ValueError(f"A shard holds at most {MAX_TEXT_BYTES} bytes")
    index_bits = size.bit_length()
    keys, depth = _pack_prefix_keys(text, 63 - index_bits)
    suffixes = np.arange(size)
    slots = np.arange(1, size + 1, dtype=np.int32)
    ranks = np.zeros(size + 1, np.int32)
    while len(suffixes):
        keys <<= index_bits
        keys |= suffixes
        keys.sort()
        suffixes = keys & ((1 << index_bits) - 1)
        keys >>= index_bits
        is_group_start = is_run_start(keys)
        group_ranks = np.maximum.accumulate(slots * is_group_start)
        ranks[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        suffixes, slots = suffixes[tied], slots[tied]
        keys = group_ranks[tied].astype(np.int64) << index_bits | ranks.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    order = np.empty(size + 1, np.int64)
    order[ranks] = np.arange(size + 1)
    return order[1:]


def build_lcp_array(text: np.ndarray, order: np.ndarray, max_length: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor.

    Lengths are capped at ``max_length``. In text order, the LCP drops by at most one per position
    (Kasai et al., 2001), so each comparison resumes where the last one stopped. The text is split
    into short lanes that are processed in lockstep, comparing eight bytes at a time.
    """
    size = len(text)
    words = sliding_windows(np.append(text, np.zeros(8, np.uint8)), "<u8").copy()
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    lcp = np.empty(size, np.int32)
    lane_lcp = np.zeros(-(-size // _COMPARE_BYTES), np.int64)
    for step in range(min(_COMPARE_BYTES, size)):
        current = np.arange(step, size, _COMPARE_BYTES)
        previous = predecessors[step::_COMPARE_BYTES].copy()
        max_lcp = np.minimum(size - np.maximum(current, previous), max_length)
        lane_lcp = np.minimum(np.maximum(lane_lcp[: len(current)] - 1, 0), max_lcp)
        active = np.arange(len(current))
        while len(active):
            n_matched = lane_lcp[active]
            diff_bits = (
                words[current[active] + n_matched] ^ words[previous[active] + n_matched]
            )
            n_matched += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            lane_lcp[active] = n_matched
            active = active[(diff_bits == 0) & (n_matched < max_lcp[active])]
        lcp[step::_COMPARE_BYTES] = lane_lcp = np.minimum(lane_lcp, max_lcp)
    return lcp[order]


def merge_runs(
    text: np.ndarray,
    suffixes: np.ndarray,
    run_offsets: np.ndarray,
    group_offsets: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the suffixes whose first ``width`` bytes also occur in an earlier run of their group.

    ``run_offsets`` delimits sorted, duplicate-free runs in ``suffixes``, and ``group_offsets``
    delimits groups of runs. Adjacent runs are merged pairwise until each group is a single run: a
    binary search in the earlier run finds either a match or the insertion point. Each key is
    prefixed with its pair id, so all pairs of runs are searched at once.
    """
    prefixes = sliding_windows(text, f"V{width}")
    group_ids = offsets_to_parent_indices(group_offsets)
    first_run = np.repeat(group_offsets[group_ids], np.diff(run_offsets))
    n_runs = np.repeat(np.diff(group_offsets)[group_ids], np.diff(run_offsets))
    run_index, duplicates = offsets_to_parent_indices(run_offsets) - first_run, [
        suffixes[:0]
    ]
    merged = np.flatnonzero(n_runs > 1)
    while len(merged):
        suffixes, first_run, n_runs, run_index = (
            v[merged] for v in (suffixes, first_run, n_runs, run_index)
        )
        left, right = np.flatnonzero(run_index & 1 == 0), np.flatnonzero(
            run_index & 1 == 1
        )
        n_runs, run_index = (n_runs + 1) >> 1, run_index >> 1
        pair_ids = first_run + run_index
        left_keys, right_keys = (
            _keys(pair_ids[side], prefixes[suffixes[side]]) for side in (left, right)
        )
        insertion_points = np.searchsorted(left_keys, right_keys)
        is_match = left_keys.take(insertion_points, mode="clip") == right_keys
        duplicates.append(suffixes[right[is_match]])
        merged = np.insert(left, insertion_points[~is_match], right[~is_match])
        merged = merged[n_runs[merged] > 1]
    return np.concatenate(duplicates)


def sliding_windows(text: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view with one ``dtype`` value starting at each byte offset."""
    count = max(len(text) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, text, strides=(1,))


def _keys(pair_ids: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    keys = np.empty(len(pair_ids), [("pair", ">u4"), ("prefix", prefixes.dtype)])
    keys["pair"], keys["prefix"] = pair_ids, prefixes
    return keys.view(f"S{keys.itemsize}")


def _pack_prefix_keys(text: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack as many leading bytes of each suffix as fit into a key, after compacting the alphabet."""
    codes = np.cumsum(np.bincount(text, minlength=256) > 0)
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    symbols = codes.take(text)
    keys = symbols.copy()
    depth = key_bits // symbol_bits
    for offset in range(1, depth):
        keys <<= symbol_bits
        keys[:-offset] |= symbols[offset:]
    return keys, depth

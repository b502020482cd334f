"""Default group aggregators and scanners for the queries in ``user_rules``.

Their partial aggregates are tuples of numbers and arrays, bounded in size regardless of group size.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from relaylens.operators.batches import portable
from relaylens.operators.user_code import NextPass, GroupAggregator, GroupScanner

_MICROS_PER_SECOND = 1_000_000


@portable
@dataclass(frozen=True)
class MedianAndDeviation(GroupAggregator):
    """Compute the exact median and median absolute deviation (MAD) of ``rtt_ms``.

    The partial aggregate is a histogram of at most ``max_cells`` bins, formed by dropping as few
    low-order bits from the values as necessary. If any bits were dropped, the next pass refines
    only the bins that contain the two middle values.
    """

    max_cells: int = 4_096
    columns = "n_pings BIGINT, median_ms DOUBLE, mad_ms DOUBLE"

    def __post_init__(self):
        if self.max_cells < 4:
            raise ValueError("It takes four cells to narrow down two")

    def summarize(self, pass_state, pings):
        state, values = pass_state or {}, pings["rtt_ms"]
        if "median" in state:
            values = np.abs(values - state["median"])
        keys = _flip_sortable_bits(values.view(np.int64))
        if "cells" in state:
            keys = keys[np.isin(keys >> state["dropped"], state["cells"])]
        return self._tally(0, keys, np.ones(len(keys), np.int64))

    def merge(self, left, right):
        shift = max(left[0], right[0])
        bins = np.concatenate(
            [bins >> (shift - bin_shift) for bin_shift, bins, _ in (left, right)]
        )
        return self._tally(shift, bins, np.concatenate([left[2], right[2]]))

    def finish(self, pass_state, summary):
        state, (shift, bins, counts) = pass_state or {}, summary
        size = state.get("size", int(counts.sum()))
        n_below = state.get("n_below", 0)
        mid_idx = np.searchsorted(
            n_below + counts.cumsum(), [(size - 1) // 2, size // 2], "right"
        )
        if shift:
            refinement = {"dropped": shift, "cells": bins[mid_idx], "size": size}
            return NextPass(
                state | refinement | {"n_below": n_below + counts[: mid_idx[0]].sum()}
            )
        values = _flip_sortable_bits(bins).view(np.float64)
        median = float((values[mid_idx] / 2).sum())
        if "median" in state:
            return {
                "n_pings": [size],
                "median_ms": [state["median"]],
                "mad_ms": [median],
            }
        if "cells" in state:
            return NextPass({"median": median})
        # The histogram holds every distinct value, so the deviations need no additional pass.
        deviations = _flip_sortable_bits(np.abs(values - median).view(np.int64))
        return self.finish({"median": median}, self._tally(0, deviations, counts))

    def _tally(self, shift: int, bins: np.ndarray, counts: np.ndarray) -> tuple:
        order = bins.argsort()
        bins, counts = bins[order], counts[order]
        while True:
            starts = np.flatnonzero(
                np.concatenate([[True], bins[1:] != bins[:-1]])[: len(bins)]
            )
            bins = bins[starts]
            counts = np.add.reduceat(counts, starts)
            if len(bins) <= self.max_cells:
                return shift, bins, counts
            shift, bins = shift + 1, bins >> 1


@portable
@dataclass(frozen=True)
class SmoothedRtt(GroupScanner):
    """Number the pings and compute an exponentially weighted moving average (EWMA) of ``rtt_ms``.

    The default gain matches TCP's (RFC 6298). The partial aggregate holds the ping count, the first
    value, and the final EWMA when seeded with that value. The recurrence is linear, so a different
    seed only adds a correction term that decays at a known rate.
    """

    gain: float = 1 / 8
    columns = "sent_at TIMESTAMP_NTZ, ping_no BIGINT, smoothed_ms DOUBLE"

    def summarize(self, rows):
        values = rows["rtt_ms"].tolist()
        return len(values), values[0], self._smoothed(values)[-1]

    def merge(self, left, right):
        (n_left, first_ms, left_ewma), (n_right, right_seed, right_ewma) = left, right
        correction = (left_ewma - right_seed) * (1 - self.gain) ** n_right
        return n_left + n_right, first_ms, right_ewma + correction

    def apply(self, prefix_summary, rows):
        n_preceding, _, prev_ewma = prefix_summary or (0, None, None)
        values = rows["rtt_ms"].tolist()
        return {
            "sent_at": rows["sent_at"],
            "ping_no": np.arange(n_preceding + 1, n_preceding + len(values) + 1),
            "smoothed_ms": self._smoothed(values, prev_ewma)[-len(values) :],
        }

    def _smoothed(self, values: list[float], seed: float | None = None) -> list[float]:
        decay, gain = 1 - self.gain, self.gain
        return list(
            accumulate(values, lambda acc, x: decay * acc + gain * x, initial=seed)
        )


@portable
@dataclass(frozen=True)
class ActivityGaps(GroupAggregator):
    """Count read and ping timestamps (``at``) and find the longest gap without and with pings.

    A *span* is ``(first timestamp, last timestamp, longest gap)``, or None if there are no events.
    """

    columns = """n_read_times BIGINT, n_ping_times BIGINT,
        data_silence_us BIGINT, any_silence_us BIGINT"""

    def summarize(self, pass_state, reads, pings):
        def get_span(times: np.ndarray) -> tuple[int, int, int] | None:
            if not len(times):
                return None
            return (
                int(times[0]),
                int(times[-1]),
                int((times[1:] - times[:-1]).max(initial=0)),
            )

        all_times = np.sort(np.concatenate([reads["at"], pings["at"]]))
        return (
            len(reads["at"]),
            len(pings["at"]),
            get_span(reads["at"]),
            get_span(all_times),
        )

    def merge(self, left, right):
        def merge_spans(earlier: tuple | None, later: tuple | None) -> tuple | None:
            if not (earlier and later):
                return earlier or later
            return (
                earlier[0],
                later[1],
                max(earlier[2], later[0] - earlier[1], later[2]),
            )

        return (
            left[0] + right[0],
            left[1] + right[1],
            *map(merge_spans, left[2:], right[2:]),
        )

    def finish(self, pass_state, summary):
        n_reads, n_pings, *spans = summary
        max_read_gap, max_event_gap = (
            span[2] or None if span else None for span in spans
        )
        return {
            "n_read_times": [n_reads],
            "n_ping_times": [n_pings],
            "data_silence_us": [max_read_gap],
            "any_silence_us": [max_event_gap],
        }


@portable
@dataclass(frozen=True)
class ConstantRateBuffer(GroupAggregator):
    """Simulate a leaky-bucket buffer that starts empty and drains at ``bytes_per_second``.

    *Net inflow* is cumulative inflow minus cumulative drain capacity. The buffer level is the net
    inflow minus its running minimum. Amounts are fixed-point integers (fractions of a byte), so
    ties are exact. The partial aggregate holds the total inflow, the minimum net inflow, the
    maximum net inflow and peak level (each paired with its negated timestamp, so ties resolve to
    the earliest), and the net inflow and level when the connection closed.
    """

    bytes_per_second: int = 1_000
    columns = "peak_bytes BIGINT, peak_at TIMESTAMP_NTZ, left_bytes BIGINT"

    def summarize(self, pass_state, connection, chunks):
        units_per_byte, drain_per_us = self._units()
        events = list(zip(chunks["at"].tolist(), chunks["n_bytes"].tolist()))
        for closed_at in connection["at"][connection["closed"]].tolist():
            events.insert(
                np.searchsorted(chunks["at"], closed_at, "right"), (closed_at, 0)
            )
        inflow, min_net, close_state = 0, math.inf, None
        max_net = peak = (-math.inf, 0)
        for ts, n_bytes in events:
            min_net = min(min_net, inflow - ts * drain_per_us)
            inflow += n_bytes * units_per_byte
            net = inflow - ts * drain_per_us
            max_net = max(max_net, (net, -ts))
            peak = max(peak, (net - min_net, -ts))
            if not n_bytes:
                close_state = net, net - min_net
        return inflow, min_net, max_net, peak, close_state

    def merge(self, left, right):
        inflow, min_net, max_net, peak, close_state = left
        (
            right_inflow,
            right_min_net,
            (right_max_net, neg_ts),
            right_peak,
            right_close_state,
        ) = right
        if right_close_state:
            net_at_close = inflow + right_close_state[0]
            close_state = net_at_close, max(
                right_close_state[1], net_at_close - min_net
            )
        return (
            inflow + right_inflow,
            min(min_net, inflow + right_min_net),
            max(max_net, (inflow + right_max_net, neg_ts)),
            max(peak, right_peak, (inflow + right_max_net - min_net, neg_ts)),
            close_state,
        )

    def finish(self, pass_state, summary):
        (*_, (peak, neg_ts), close_state), (units_per_byte, _) = summary, self._units()
        return {
            "peak_bytes": [-(-peak // units_per_byte)],
            "peak_at": [-neg_ts],
            "left_bytes": [
                -(-close_state[1] // units_per_byte) if close_state else None
            ],
        }

    def _units(self) -> tuple[int, int]:
        """Return the fixed-point units per byte and the units drained per microsecond."""
        divisor = math.gcd(_MICROS_PER_SECOND, self.bytes_per_second)
        return _MICROS_PER_SECOND // divisor, self.bytes_per_second // divisor


def _flip_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Convert float bit patterns to order-preserving integer keys, or the keys back to bits."""
    return bits ^ ((bits >> 63) & (2**63 - 1))

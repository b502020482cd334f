"""Default row-level and batch-level user-defined functions for the queries in ``user_rules``."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from relaylens.operators.batches import portable

# WebSocket framing (RFC 6455), in bytes: the maximum payloads for 2- and 4-byte headers, the
# maximum header size, and the masking key, which only clients add.
_SHORT_FRAME = 125
_MEDIUM_FRAME = 65_535
_LONG_HEADER = 10
_MASKING_KEY = 4


@portable
def mask_token(token: str | None) -> str | None:
    """Mask all but the last four characters, or the whole token if it has eight or fewer."""
    if token is None:
        return None
    visible_suffix = token[-4:] if len(token) > 8 else ""
    return visible_suffix.rjust(len(token), "*")


@portable
def wire_bytes(direction: pd.Series, n_bytes: pd.Series) -> pd.Series:
    """Return each chunk's WebSocket frame size, or 0 for empty chunks, which are never sent."""
    header = np.select(
        [n_bytes <= _SHORT_FRAME, n_bytes <= _MEDIUM_FRAME], [2, 4], _LONG_HEADER
    )
    frame_size = n_bytes + header + _MASKING_KEY * (direction == "up")
    return frame_size.where(n_bytes > 0, 0)


@portable
def byte_entropy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute each payload's length, number of distinct byte values and Shannon entropy."""

    def compute_stats(payload_id: int, payload: bytes) -> tuple[int, int, int, float]:
        counts = np.bincount(np.frombuffer(payload, np.uint8))
        probs = counts[counts > 0] / len(payload)
        return payload_id, len(payload), len(probs), probs @ np.log2(1 / probs)

    for batch in batches:
        rows = map(compute_stats, batch["payload_id"], batch["payload"])
        yield pd.DataFrame(
            rows, columns=["payload_id", "n_bytes", "n_symbols", "entropy_bits"]
        )


@portable
class SplitCommands:
    """Split a SQL script on each ``;`` outside single quotes into numbered, non-blank commands."""

    def eval(self, script: str | None) -> Iterator[tuple[int, str]]:
        commands, fragments, in_quotes = [], [], False
        for fragment in (script or "").split(";"):
            fragments.append(fragment)
            in_quotes ^= fragment.count("'") % 2 == 1
            if not in_quotes:
                commands.append(";".join(fragments))
                fragments = []
        commands.append(";".join(fragments))
        yield from enumerate(
            filter(None, (command.strip(" \t\r\n") for command in commands)), 1
        )

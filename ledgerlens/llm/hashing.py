"""Hashes of words, lines and shingles for whole Arrow text columns at once.

A span of bytes is hashed as a polynomial over its lower-cased bytes, modulo 2^64.
One running sum gives the hash of every span, so no Python code runs per word.
Only A-Z are lower-cased; bytes of other letters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A truth table over bytes, true inside the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields the first row, the bytes and the rows' offsets in them. A longer text
    makes a run of its own; NULL texts are empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``inside`` bytes, and each row's range of them."""
    starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low in range(0, len(data), BLOCK_BYTES):
        high = min(low + BLOCK_BYTES, len(data))
        first, last = max(low - 1, 0), min(high + 1, len(data))
        held = np.zeros(high - low + 2, bool)  # with a byte on either side
        held[first - low + 1:last - low + 1] = inside[data[first:last]]
        edge = np.zeros(high - low + 1, bool)
        edge[offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high, "right")] - low] = True
        starts.append(low + np.flatnonzero(held[1:-1] & (edge[:-1] | ~held[:-2])))
        ends.append(low + 1 + np.flatnonzero(held[1:-1] & (edge[1:] | ~held[2:])))
    starts, ends = np.concatenate(starts), np.concatenate(ends)
    return starts, ends, np.searchsorted(starts, offsets)


class SpanHasher:
    """Hashes ascending spans of byte arrays, BLOCK_BYTES at a time, so that long texts need no more memory."""

    def __init__(self, fold: bool = True) -> None:
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        if fold:
            values[65:91] = values[97:123]
        self.values = values
        steps = np.full(BLOCK_BYTES, BASE, np.uint64)
        steps[0] = 1
        self.powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(BASE, -1, 1 << 64)
        self.inverse = np.cumprod(steps, dtype=np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out, at = np.empty(len(starts), np.uint64), 0
        while at < len(starts):
            low = starts[at]
            to = int(np.searchsorted(ends, low + BLOCK_BYTES, "right"))
            if to <= at:
                out[at], at = self._long(data[low:ends[at]]), at + 1
                continue
            part = self.values[data[low:ends[to - 1]]]
            part *= self.powers[:len(part)]
            running = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part, out=running[1:])
            first = np.minimum(starts[at:to] - low, BLOCK_BYTES - 1)  # an empty span may start behind the last byte
            out[at:to] = (running[ends[at:to] - low] - running[starts[at:to] - low]) * self.inverse[first]
            at = to
        return mix(out)

    def _long(self, span: np.ndarray) -> int:
        """The sum of a span that is longer than a block."""
        total = 0
        for low in range(0, len(span), BLOCK_BYTES):
            part = self.values[span[low:low + BLOCK_BYTES]]
            total += int((part * self.powers[:len(part)]).sum(dtype=np.uint64)) * pow(BASE, low, 1 << 64)
        return total % (1 << 64)

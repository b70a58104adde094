"""Words of whole text columns as 64-bit codes, computed on Arrow buffers.

A text is split at separator bytes.  Every word gets a 64-bit code of its
bytes, so windows, shingles and repeats become integer work on numpy arrays.
All code runs block by block: memory depends on the block size and on the
longest single text, not on the size of the column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, and bytes of text handed out per block.
PIECE_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}


def byte_table(separators: bytes, lower: bool = False) -> np.ndarray:
    """For each byte value 0 if it separates words, else the byte it counts as."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators) + [0]] = 0
    return table


#: Words are runs without space, tab, newline, vertical tab, form feed and return.
#: A NUL byte counts as the (otherwise unused) byte 255, so that it stays part of a word.
SPACED = byte_table(b" \t\n\x0b\x0c\r")
SPACED[0] = 255
SPACED_LOWER = byte_table(b" \t\n\x0b\x0c\r", lower=True)
SPACED_LOWER[0] = 255


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (a bijection, so equal only if equal before)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 8 * PIECE_BYTES:
            _powers[base] = known
    return known[:n]


class Words(NamedTuple):
    """Words of a block of texts: ``first[i]:first[i + 1]`` are those of text i.

    ``starts`` are the places of their first bytes in the block.
    """

    codes: np.ndarray
    first: np.ndarray
    starts: np.ndarray

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _piece_codes(piece: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and code of each word of one piece; ``breaks`` also end words."""
    inside = piece != 0
    before = np.empty(len(piece) + 1, dtype=bool)
    before[0] = before[-1] = False
    before[1:-1] = inside[:-1]
    after = np.append(inside, False)
    before[breaks] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after_break = after[1:].copy()
    after_break[breaks[breaks > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after_break) + 1
    sums = np.empty(len(piece) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(piece * powers(_BASE, len(piece)), out=sums[1:])
    back = powers(pow(_BASE, -1, 1 << 64), len(piece))
    codes = mix((sums[ends] - sums[starts]) * back[starts])
    return starts, codes


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and text offsets of a string array; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, table: np.ndarray = SPACED) -> Words:
    """Word codes of every text of a string array."""
    if not len(texts):
        return Words(np.empty(0, np.uint64), np.zeros(1, np.int64), np.empty(0, np.int64))
    data, offsets = buffers(texts)
    all_starts, all_codes, low = [], [], 0
    while low < len(data):
        high = min(low + PIECE_BYTES, len(data))
        piece = table[data[low:high]]
        if high < len(data):
            gaps = np.flatnonzero(piece == 0)
            inner = offsets[np.searchsorted(offsets, high, "right") - 1]
            cut = max(low + gaps[-1] + 1 if len(gaps) else low, inner)
            while cut <= low:  # one word longer than the piece
                high = min(high + PIECE_BYTES, int(offsets[np.searchsorted(offsets, low, "right")]))
                piece = table[data[low:high]]
                gaps = np.flatnonzero(piece == 0)
                ended = high == offsets[np.searchsorted(offsets, low, "right")]
                cut = low + gaps[-1] + 1 if len(gaps) else high if ended else low
            high = cut
            piece = piece[:high - low]
        a, b = np.searchsorted(offsets, [low, high], "left")
        starts, codes = _piece_codes(piece, offsets[a:b] - low)
        all_starts.append(starts + low)
        all_codes.append(codes)
        low = high
    if not all_codes:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64), np.empty(0, np.int64))
    starts = np.concatenate(all_starts)
    return Words(np.concatenate(all_codes), np.searchsorted(starts, offsets, "left"), starts)


def without_words(texts: pa.Array, found: Words, removed: np.ndarray) -> pa.Array:
    """The texts without the removed words and what stands between them and the next word."""
    data, offsets = buffers(texts)
    after = np.append(found.starts[1:], len(data))
    last = found.first[1:][np.diff(found.first) > 0] - 1
    after[last] = offsets[1:][np.diff(found.first) > 0]
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[found.starts[removed]] += 1
    change[after[removed]] -= 1
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep])).cast(pa.string())


def by_block(work: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply ``work`` to slices of the columns; the first column's bytes set their size."""
    batch = pa.RecordBatch.from_arrays(list(columns), [str(i) for i in range(len(columns))])
    parts = [work(*part.columns) for part in blocks(batch, "0")]
    return pa.concat_arrays(parts) if parts else work(*columns)


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Code of the ``width`` words from each word on, where so many follow."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    factor = 1
    for i in range(width):
        out += codes[i:i + n] * np.uint64(factor)
        factor = factor * _WINDOW_BASE % (1 << 64)
    return mix(out)


def covered(starts: np.ndarray, stops: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a span from a start up to its stop; spans may overlap."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(np.minimum(stops, n), minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def blocks(batch: pa.RecordBatch, column: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most about ``most`` bytes of ``column`` each."""
    _, offsets = buffers(batch.column(column)) if len(batch) else (None, np.zeros(1))
    low = 0
    while low < len(batch):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high

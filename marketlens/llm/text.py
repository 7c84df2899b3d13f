"""Vectorised handling of Arrow text columns: words, hashes and sliding windows.

Texts are read as UTF-8 bytes straight from Arrow's buffers, many documents at
a time, so that no Python code runs per word. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts of one chunk hold about this many bytes; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def byte_class(inside) -> np.ndarray:
    """Table over the 256 byte values: is the byte part of a word?"""
    return np.array([inside(b) for b in range(256)])


#: Words are runs of anything but ASCII white space.
NON_SPACE = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words are runs of ASCII letters, digits and characters beyond ASCII.
ALPHANUMERIC = byte_class(lambda b: b >= 0x80 or chr(b).isalnum())

_upper = np.arange(256, dtype=np.uint8)
_upper[ord("A"):ord("Z") + 1] += 32
#: Maps A-Z to a-z and leaves every other byte.
LOWER = _upper


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and the border offsets (one more than texts)."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data if data is not None else b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batches, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with about CHUNK_BYTES of text: (slice, bytes, offsets)."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        low = 0
        while low < batch.num_rows:
            high = int(np.searchsorted(offsets, offsets[low] + CHUNK_BYTES, side="right")) - 1
            high = min(max(high, low + 1), batch.num_rows)
            yield (batch.slice(low, high - low), data[offsets[low]:offsets[high]],
                   offsets[low:high + 1] - offsets[low])
            low = high


def word_spans(data: np.ndarray, offsets: np.ndarray,
               inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and text number of every word; no word crosses two texts."""
    mask = inside[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = mask[:-1], mask[1:]
    starts = np.flatnonzero(mask & ~(before & ~border[:-1]))
    ends = np.flatnonzero(mask & ~(after & ~border[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit hashes evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        grown = []
        for factor in (_MULTIPLIER, _INVERSE):
            table = np.full(n + n // 2, factor, np.uint64)
            table[0] = 1
            grown.append(np.multiply.accumulate(table))
        _powers = grown[0], grown[1]
    return _powers[0][:n], _powers[1][:n]


class SpanHasher:
    """64-bit hashes of any spans of a sequence, from one running sum."""

    def __init__(self, values: np.ndarray):
        power, self._inverse = _power_tables(len(values) + 1)
        self._total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[:-1], out=self._total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = (ends - starts).astype(np.uint64)
        return mix((self._total[ends] - self._total[starts]) * self._inverse[starts]
                   + lengths * np.uint64(0xD6E8FEB86659FD93))

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all windows of one size, by first position."""
        count = max(0, len(self._total) - size)
        return mix((self._total[size:] - self._total[:count]) * self._inverse[:count]
                   + np.uint64(size * 0xD6E8FEB86659FD93 % (1 << 64)))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every window of `width` values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:]) if len(values) > size else values[:0]
        size *= 2
    rest = width - size
    if rest:
        values = np.minimum(values[:-rest], values[rest:]) if len(values) > rest else values[:0]
    return values


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges [start, start + length), one after another."""
    total = np.cumsum(lengths)
    if not len(total):
        return np.zeros(0, np.int64)
    return np.arange(total[-1]) + np.repeat(starts - (total - lengths), lengths)


def covered(starts: np.ndarray, size, length: int) -> np.ndarray:
    """Mask over `length` positions: inside any [start, start + size)?"""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0


def whole_partition(batches) -> pa.Table | None:
    """All rows of a partition, or None if it has none."""
    batches = [batch for batch in batches if batch.num_rows]
    return pa.Table.from_batches(batches) if batches else None

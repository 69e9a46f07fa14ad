"""Words of text columns, hashed in bulk with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All six are single bytes in UTF-8, so words are
found on the raw bytes of an Arrow column, without making Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BREAKS = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
STEP = np.uint64(0x9E3779B97F4A7C15)

_is_break = np.zeros(256, bool)
_is_break[BREAKS] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_any_value = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * STEP)
_byte_value = _any_value.copy()
_byte_value[BREAKS] = 0


class Powers:
    """Powers of an odd base modulo 2**64 and their inverses, extended on demand."""

    base, inverse = 0xD6E8FEB86659FD93, pow(0xD6E8FEB86659FD93, -1, 1 << 64)

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            k = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(self.base, k, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(self.inverse, k, 1 << 64))])
        return self.up, self.down


_powers = Powers()


class Words(NamedTuple):
    """Words of several texts, one after another. Text i has words first[i]:first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


LONG = 64  # bytes; sums of powers take some pairs of longer words for equal, whatever the base


def rehash_long(hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Give long runs of bytes a cryptographic hash in place of the quick one."""
    for i in np.flatnonzero(ends - starts >= LONG).tolist():
        hashes[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return hashes


def find_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Locate and hash the words of texts that lie at data[offsets[i]:offsets[i + 1]]."""
    offsets = offsets.astype(np.int64) - int(offsets[0])
    none = np.zeros(0, np.int64)
    if not len(data):
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    blank = _is_break[data]
    before = np.concatenate([[True], blank[:-1]])
    after = np.concatenate([blank[1:], [True]])
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(before & ~blank)
    ends = np.flatnonzero(after & ~blank) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(data, none, none, none.astype(np.uint64), first)
    up, down = _powers.upto(len(data))
    read = _lower[data] if fold_case else data
    value = _byte_value[read]
    value *= up[: len(data)]
    hashes = mix(np.add.reduceat(value, starts) * down[starts])
    return Words(data, starts, ends, rehash_long(hashes, read, starts, ends), first)


def hash_runs(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the bytes from each start to the next one, blanks included."""
    up, down = _powers.upto(len(data))
    hashes = mix(np.add.reduceat(_any_value[data] * up[: len(data)], starts) * down[starts])
    return rehash_long(hashes, data, starts, np.append(starts[1:], len(data)))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without nulls, and where each text starts and the last one ends."""
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def column_words(column: pa.Array, fold_case: bool = False) -> Words:
    """Words of a string column; null texts have none."""
    return find_words(*column_bytes(pc.fill_null(column, "")), fold_case)


def text_slices(batch: pa.RecordBatch, name: str, limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most limit bytes of text, or a single longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        done = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop

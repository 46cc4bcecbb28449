"""Word hashing over Arrow text columns, shared by the corpus operators.

Texts are hashed as whole byte buffers with NumPy: a table says which bytes
belong to words, and prefix sums of a polynomial hash give every word, and
every run of words, a 64-bit value that depends on its content alone.  UTF-8
bytes above 0x7F are never separators here, so multi-byte letters stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}

ASCII_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    z = values + _ODD
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the odd base and of its inverse modulo 2**64."""
    size = 1 << max(16, n.bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
        tables = []
        for base in (_ODD, inverse):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table))
        _POWERS[size] = (tables[0], tables[1])
    return _POWERS[size]


def runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Content hash of ``values[start:end]`` for every pair of bounds."""
    power, inverse = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


class Words:
    """The words of a text column.

    ``hashes``: one value per word, in order; ``starts`` and ``ends``: byte
    offsets into ``data``; ``bounds``: words of row i are
    ``bounds[i]:bounds[i + 1]``.  A null text has no words.
    """

    def __init__(self, column: pa.Array, separators: bytes = ASCII_SPACE, lower: bool = True):
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        fold = np.arange(256, dtype=np.uint8)
        if lower:
            fold[65:91] += 32
            inside[65:91] = inside[97:123]
        mask = inside[data]
        # A byte begins a word if it is one and the byte before it isn't, or belongs to the row before.
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.concatenate(([False], mask[:-1])) & ~edge[:-1] if len(data) else mask
        after = np.concatenate((mask[1:], [False])) & ~edge[1:] if len(data) else mask
        self.data = fold[data]
        self.starts = np.flatnonzero(mask & ~before)
        self.ends = np.flatnonzero(mask & ~after) + 1
        letters = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))
        self.hashes = runs(letters[self.data], self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """The row each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def left(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its row."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions where n words of one row begin, and the hashes of those n words."""
        at = np.flatnonzero(self.left() >= n)
        return at, runs(self.hashes, at, at + n)

    def text(self, start: int, end: int) -> str:
        """Words ``start:end`` joined by one space, folded as for hashing."""
        return " ".join(self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace") for i in range(start, end))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType | None = None) -> pa.ListArray:
    """Consecutive runs of ``values`` as list rows of the given lengths."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def flat(table: pa.Table, *names: str) -> list[np.ndarray]:
    """List columns as one array each."""
    return [np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table.column(name).chunks]) for name in names]

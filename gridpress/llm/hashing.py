"""Vectorised word splitting and hashing of whole texts, for use inside tasks.

Texts are taken as UTF-8 bytes. A word is a run of bytes other than space,
tab, line feed, vertical tab, form feed and carriage return, so it never
depends on a language's rules. All hashes are 64 bits wide and depend only
on the words, never on their place in a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed together; a longer text is hashed alone.
BLOCK_BYTES = 1 << 20

_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD6E8FEB86659FD93
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_NO_LETTER = _SPACE.copy()
_NO_LETTER[[i for i in range(128) if not chr(i).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Powers:
    """Powers of an odd number and of its inverse modulo 2^64."""

    def __init__(self, base: int) -> None:
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = 1 << (n - 1).bit_length()
            for k, base in enumerate(self.bases):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                self.tables[k] = np.multiply.accumulate(steps)
        return self.tables[0][:n], self.tables[1][:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_STEP), _Powers(_WORD_STEP)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _range_hashes(values: np.ndarray, powers: _Powers, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of values[start:end], each independent of its start."""
    up, down = powers.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


@dataclass
class Words:
    """The words of a block of texts, in order.

    ``bounds[i]:bounds[i + 1]`` are the words of the block's text i;
    ``starts`` and ``ends`` are byte offsets into ``data``.
    """

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all n-word windows, and each text's bounds among them."""
        counts = np.maximum(np.diff(self.bounds) - (n - 1), 0)
        bounds = np.concatenate(([0], np.cumsum(counts)))
        starts = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], counts)
        return mix(_range_hashes(self.hashes, _WORD_POWERS, starts, starts + n)), bounds

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the word sequences [start, end), given as word numbers."""
        return mix(_range_hashes(self.hashes, _WORD_POWERS, starts, ends) + (ends - starts).astype(np.uint64))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string column into blocks of whole texts.

    Gives the number of the block's first text, its bytes, and the texts'
    bounds among them. A null text is empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    _, bounds, buffer = texts.buffers()
    offsets = np.frombuffer(bounds, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, whole[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _long_hash(data: np.ndarray) -> np.uint64:
    """The hash of one byte string longer than a block, added up piece by piece."""
    up, _ = _BYTE_POWERS.get(BLOCK_BYTES)
    total = 0
    for at in range(0, len(data), BLOCK_BYTES):
        piece = data[at : at + BLOCK_BYTES].astype(np.uint64) + np.uint64(1)
        total += int((piece * up[: len(piece)]).sum()) * pow(_BYTE_STEP, at, 1 << 64)
    return np.uint64(total & (1 << 64) - 1)


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings data[start:end], which follow each other.

    They are worked out over a block of bytes at a time, so a very long text
    needs little more memory than its own bytes and words.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = int(np.searchsorted(ends, begin + BLOCK_BYTES, side="right"))
        if last > first:
            values = data[begin : ends[last - 1]].astype(np.uint64) + np.uint64(1)
            out[first:last] = _range_hashes(values, _BYTE_POWERS, starts[first:last] - begin, ends[first:last] - begin)
        else:
            last = first + 1
            out[first] = _long_hash(data[begin : ends[first]])
        first = last
    return mix(out)


def word_blocks(texts: pa.Array, lower: bool = False, letters: bool = False) -> Iterator[Words]:
    """Split an Arrow string column into words, block by block.

    Null texts have no words. ``lower`` maps A-Z to a-z and leaves every
    other character alone. ``letters`` lets ASCII punctuation end words too.
    """
    gap = _NO_LETTER if letters else _SPACE
    for first, data, cuts in text_blocks(texts):
        if lower:
            data = _LOWER[data]
        inside = ~gap[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        heads = cuts[:-1][cuts[:-1] < len(data)]
        begins[heads] = inside[heads]
        tails = cuts[1:][cuts[1:] > 0] - 1
        stops[tails] = inside[tails]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        yield Words(first, data, starts, ends, np.searchsorted(starts, cuts), byte_hashes(data, starts, ends))


class SpanMemory:
    """Remembers what was worked out for byte strings seen before.

    ``work`` gets a list of new byte strings and appends one result row for
    each. ``rows`` gives the row number for every hash of a block. The table
    has one place per hash value; a newcomer takes its place over, and the
    former string is worked out again if it returns. Past ``limit`` rows the
    owner should start anew, so memory stays small whatever the corpus holds.
    """

    def __init__(self, work: Callable[[list[bytes]], None], limit: int = 1_000_000, bits: int = 22) -> None:
        self.work, self.limit, self.count = work, limit, 0
        self.places = np.uint64((1 << bits) - 1)
        self.keys = np.zeros(1 << bits, dtype=np.uint64)
        self.keys[0] = 1
        self.values = np.zeros(1 << bits, dtype=np.int32)

    def full(self) -> bool:
        return self.count > self.limit

    def rows(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        place = hashes & self.places
        rows = self.values[place]
        new = np.flatnonzero(self.keys[place] != hashes)
        if len(new):
            keys, at, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            raw, first = data.tobytes(), new[at]
            self.work([raw[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist(), strict=True)])
            added = np.arange(self.count, self.count + len(keys), dtype=np.int32)
            self.count += len(keys)
            rows[new] = added[back]
            self.keys[keys & self.places] = keys
            self.values[keys & self.places] = added
        return rows

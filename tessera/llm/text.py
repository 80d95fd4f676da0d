"""Vectorised work on Arrow text columns: words, rolling hashes and anchored windows.

Operators read documents in record batches. ``chunks`` cuts a batch into parts of
about a megabyte of text, so that a task's memory depends on its longest document
and not on the size of its partition; the other functions work on such a part with
numpy, over all its documents at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
SYMBOL_VALUES = np.random.default_rng(7).integers(1, 2**63, 257, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES = SYMBOL_VALUES[1:]

# Words between ASCII white space, and words of letters, digits and non-ASCII characters.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def strings(column: pa.Array) -> list[str]:
    """The texts as Python strings, null as the empty text."""
    return pc.fill_null(column, "").to_pylist()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes on end, and where each text starts (with the end of the last)."""
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset:column.offset + len(column) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets.astype(np.int64) - int(offsets[0])


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """An order-sensitive 64-bit hash of two hashes."""
    out = left * _MULTIPLIER
    out += right
    out ^= out >> np.uint64(32)
    out *= _SECOND
    out ^= out >> np.uint64(29)
    return out


@lru_cache(maxsize=2)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        values = np.full(1 << bits, base)
        values[0] = 1
        out.append(np.cumprod(values, out=values))
    return out[0], out[1]


class Words:
    """The words of a part's documents: byte range, document index and 64-bit hash.

    ``first[d]`` is the index of document d's first word, so that document d has
    words ``first[d]`` to ``first[d + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = SPACED):
        inside = kind[data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        filled = offsets[:-1][offsets[1:] > offsets[:-1]]
        before[filled] = False
        after[filled[1:] - 1] = False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.document = np.searchsorted(offsets, self.start, side="right") - 1
        self.first = np.searchsorted(self.start, offsets)
        self.hash = self._hashes(data)

    def __len__(self) -> int:
        return len(self.start)

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        multipliers, inverse = powers(len(data).bit_length())
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * multipliers[:len(data)], out=total[1:])
        return mix((total[self.end] - total[self.start]) * inverse[self.start],
                   (self.end - self.start).astype(np.uint64))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive hashes, by repeated doubling."""
    count = len(values) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, have, power, size = None, 0, values, 1
    while True:
        if width & size:
            out = power if out is None else mix(out[:len(power) - have], power[have:])
            have += size
        if have == width:
            return out[:count]
        power = mix(power[:len(power) - size], power[size:])
        size *= 2


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    count, size = len(values) - width + 1, 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:count], values[width - size:width - size + count])


def anchored_runs(values: np.ndarray, document: np.ndarray, width: int,
                  length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: first window, number of windows, anchor's hash.

    A window is ``width`` consecutive values of one document. Its anchor is the run of
    ``length`` values in it with the least hash (the leftmost of equals), so equal
    windows have equal anchors wherever they stand. A window belongs to one run.
    """
    if len(values) < width:
        empty = np.empty(0, np.int64)
        return empty, empty, np.empty(0, np.uint64)
    anchors = window_hashes(values, length)
    keys = (anchors & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchors), dtype=np.uint64)
    at = (sliding_minimum(keys, width - length + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.flatnonzero(document[:len(at)] == document[width - 1:])
    at = at[inside]
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return inside[first], np.diff(first, append=len(at)), anchors[at[first]]


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a window of ``width`` places that starts at ``starts``."""
    change = np.zeros(length + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0


def per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` over each document's places."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


class Memory:
    """Results for recently seen strings; ``work`` gets all new strings of a batch at once."""

    def __init__(self, work: Callable[[list[str]], list], most: int = 400_000):
        self.work, self.most, self.known = work, most, {}

    def __call__(self, keys: list[str]) -> list:
        new = [key for key in keys if key not in self.known]
        if new:
            self.known.update(zip(new, self.work(new)))
        found = [self.known[key] for key in keys]
        if len(self.known) > self.most:
            for key in list(self.known)[:self.most // 2]:
                del self.known[key]
        return found


def gather(encoded: list[bytes], kind: type, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number lists ``encoded[i]`` for every i of ``chosen``, on end, and each one's length."""
    values = np.frombuffer(b"".join(encoded), kind)
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // np.dtype(kind).itemsize
    starts = np.cumsum(lengths) - lengths
    counts = lengths[chosen]
    places = np.repeat(starts[chosen] - (np.cumsum(counts) - counts), counts)
    places += np.arange(len(places))
    return values[places], counts


def split_words(column: pa.Array, unsafe: str, split: Callable[[str], list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Every text cut at single spaces: the distinct parts, each part's index, and texts' bounds.

    If a text matches ``unsafe``, a regular expression of RE2, or is empty, ``split`` cuts all.
    """
    column = pc.fill_null(column, "")
    if pc.any(pc.match_substring_regex(column, f"{unsafe}|^$")).as_py():
        parts = pa.array(map(split, column.to_pylist()), pa.list_(pa.string()))
    else:
        parts = pc.split_pattern(column, " ")
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))])
    coded = parts.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False), bounds.astype(np.int64)

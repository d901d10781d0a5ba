"""Word and shingle hashes of whole Arrow columns of text, computed with numpy.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``, with
A-Z lower-cased.  Words and shingles are represented by 64-bit hashes; equal
words have equal hashes in every process, and two different ones meet with a
chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xC2B2AE3D27D4EB4F)
_KEEP_BYTES = np.array([2 ** (8 * i) - 1 for i in range(9)], dtype=np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _FINISH
    return values ^ (values >> np.uint64(29))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's bounds in them (nulls are empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_parts(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) for consecutive parts of a text column, of at most ``most_bytes`` or one text each.

    Work on one part at a time is bounded in memory however long the texts are.
    """
    _, bounds = text_bytes(column)
    at = 0
    while at < len(column):
        end = max(int(np.searchsorted(bounds, bounds[at] + most_bytes, side="right")) - 1, at + 1)
        yield at, column.slice(at, end - at)
        at = end


def each_text(column: pa.Array) -> Iterator[str | None]:
    """A text column's values one by one; only a few of them are Python strings at a time."""
    for _, part in text_parts(column):
        yield from part.to_pylist()


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's hash, each text's bounds among them, and each word's last two bytes."""
    data, texts = text_bytes(column)
    if not len(data):
        return np.zeros(0, dtype=np.uint64), texts, np.zeros(0, dtype=np.uint16)
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    np.take(_LOWER, data, out=padded[: len(data)])
    inside = ~_SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[texts] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    start = np.flatnonzero(begins)
    length = np.flatnonzero(ends) + 1 - start
    windows = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    hashes = length.astype(np.uint64) * _MULTIPLIER
    left = np.arange(len(start))
    done = 0
    while len(left):
        taken = np.minimum(length[left] - done, 8)
        hashes[left] = _mix((hashes[left] ^ (windows[start[left] + done] & _KEEP_BYTES[taken])) * _MULTIPLIER)
        done += 8
        left = left[length[left] > done]
    tail = start + length - 1
    endings = padded[tail].astype(np.uint16) << 8 | padded[np.maximum(tail - 1, start)]
    return hashes, np.searchsorted(start, texts), endings


def hash_shingles(column: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order.

    A text with fewer words than ``size``, but not none, has one shingle: all its words.
    """
    words, bounds, _ = hash_words(column)
    rolled = words.copy()
    for k in range(1, min(size, len(words))):
        rolled[: len(words) - k] = _mix(rolled[: len(words) - k] * _MULTIPLIER + words[k:])
    found = []
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - begin >= size:
            own = np.sort(rolled[begin : end - size + 1])
            found.append(own[np.append(True, own[1:] != own[:-1])])
        elif end > begin:
            whole = np.array([end - begin], dtype=np.uint64)
            for word in words[begin:end]:
                whole = _mix(whole * _MULTIPLIER + word)
            found.append(whole)
        else:
            found.append(words[:0])
    return found

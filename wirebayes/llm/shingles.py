"""Hashes of words and word windows, computed for many texts at once on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PART_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def byte_parts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about PART_BYTES: (first row, bytes, text offsets). NULL counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PART_BYTES, side="right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, base, dtype=np.uint64))])


#: Bytes that are part of a word: all but space and the controls 9 to 13, or only letters,
#: digits and what is not ASCII.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, fold_case: bool, word_bytes: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, ...]:
    """(hash, start byte, end byte) of each word, and for each text the index of its first word.

    ``fold_case`` lower-cases A-Z.
    """
    inside = np.empty(len(data) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = word_bytes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    if fold_case:
        data = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    size = 1 << max(20, int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, size)[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * powers(INVERSE, size)[starts])
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words of one text, and the word each starts at."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = (total + words[i : i + n]) * np.uint64(BASE)
    whole = np.ones(len(words) + size, dtype=bool)
    for i in range(1, size):
        crossing = bounds[1:] - i
        whole[crossing[crossing >= 0]] = False
    starts = np.flatnonzero(whole[:n])
    return mix(total[starts]), starts


def rows_of_repeated_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose key is in more than one row. Rows are (key, id), sorted by key; only one is held back."""
    before, keys, ids = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
    names = ["key", "id"]
    for batch in batches:
        names = batch.schema.names
        keys, ids = np.append(keys[-1:], batch.column(0)), np.append(ids[-1:], batch.column(1))
        if not len(keys):
            continue
        same = keys[1:] == keys[:-1]
        repeated = (np.append(before == keys[0], same) | np.append(same, False))[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(keys[:-1][repeated]), pa.array(ids[:-1][repeated])], names)
        before = keys[-2] if len(keys) > 1 else before
    if len(keys) and keys[-1] == before:
        yield pa.RecordBatch.from_arrays([pa.array(keys[-1:]), pa.array(ids[-1:])], names)

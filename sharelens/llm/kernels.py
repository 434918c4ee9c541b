"""NumPy kernels over the UTF-8 bytes of an Arrow text column.

Every kernel works on many documents at once: the bytes of a batch lie next to
each other in one Arrow buffer, and ``slabs`` cuts that buffer into pieces of
bounded size at document borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 1 << 18
_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xC2B2AE3D27D4EB4F)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the ``n + 1`` offsets of its values; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), offsets


def slabs(offsets: np.ndarray, limit: int = SLAB_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents whose bytes together stay under ``limit``; a longer document comes alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(32))) * _MIX_A
    x = (x ^ (x >> np.uint64(29))) * _MIX_B
    return x ^ (x >> np.uint64(32))


def random_words(count: int, seed: int, dtype=np.uint64) -> np.ndarray:
    """``count`` fixed pseudo-random values, the same in every process."""
    bits = np.iinfo(dtype).bits
    return np.random.default_rng(seed).integers(0, 2**bits, count, dtype=dtype)


def window_hashes(data: np.ndarray, width: int, seed: int) -> np.ndarray:
    """A 64-bit hash of each ``width`` bytes of ``data`` (8 at least), one for every start.

    Eight bytes are read as one number. Hashes of larger windows are made from
    two smaller ones until ``width`` is reached; the last step lets them overlap.
    """
    if len(data) < width:
        return np.empty(0, np.uint64)
    data = np.ascontiguousarray(data)
    h = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    h ^= random_words(1, seed)
    size = 8
    while size < width:
        step = min(size, width - size)
        h *= _MIX_A
        h ^= h >> np.uint64(32)
        h, size = h[:-step] - (h[step:] >> np.uint64(1)), size + step
    h *= _MIX_B
    h ^= h >> np.uint64(32)
    return h


def window_slabs(offsets: np.ndarray, width: int, size: int = 1 << 16) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of a text buffer and the windows to look at in each.

    Yields where a piece begins and the starts, counted from there, of all
    windows of ``width`` bytes that lie within one document. Every window of the
    buffer comes once; a piece holds many short documents or part of a long one.
    """
    for first, last in slabs(offsets, size):
        stops = offsets[first + 1 : last + 1] - width + 1
        begins = np.minimum(offsets[first:last], stops)
        begins, stops = begins[stops > begins], stops[stops > begins]
        if not len(begins):
            continue
        for low in range(int(begins[0]), int(stops[-1]), size if last - first == 1 else 1 << 62):
            high = min(int(stops[-1]), low + size) if last - first == 1 else int(stops[-1])
            turns = np.zeros(high - low + 1, np.int8)
            turns[np.maximum(begins - low, 0)] += 1
            turns[np.minimum(stops, high) - low] -= 1
            yield low, np.flatnonzero(np.cumsum(turns[:-1], dtype=np.int8))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the space-separated words of several documents.

    ``offsets`` count from the start of ``data``. Returns the hashes in order and
    the ``n + 1`` positions at which the words of each document begin.
    """
    inside = data != 32
    if not inside.any():
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    lengths = ends - starts
    packed = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(packed, lengths)
    letters = random_words(256, 1)[data[inside]] * (random_words(4096, 2) | np.uint64(1))[place & 4095]
    return mix(np.add.reduceat(letters, packed)), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words within each document, and their bounds.

    A document of one to ``n - 1`` words has one shingle, made of all its words.
    """
    count = len(words)
    if not count:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    sizes = np.diff(bounds)
    end = np.repeat(bounds[1:], sizes)
    at = np.arange(count)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    h = np.zeros(count, np.uint64)
    for j in range(n):
        h = h * _MIX_A + np.where(at + j < end, padded[j : j + count], np.uint64(0))
    whole = (at + n <= end) | ((at == np.repeat(bounds[:-1], sizes)) & (end - at < n))
    before = np.concatenate([[0], np.cumsum(whole)])
    return mix(h[whole]), before[bounds]


def multikey_order(columns: list[np.ndarray]) -> np.ndarray:
    """The order that sorts rows by several columns, by multikey quicksort.

    Rows are split by the first column; only those that tie go on to the next
    one, each run of equals for itself.
    """
    order = np.argsort(columns[0], kind="stable")
    if len(order) < 2:
        return order
    new_run = np.empty(len(order), bool)
    new_run[0] = True
    new_run[1:] = columns[0][order[1:]] != columns[0][order[:-1]]
    for column in columns[1:]:
        tied = ~new_run
        tied[:-1] |= ~new_run[1:]
        tied = np.flatnonzero(tied)
        if not len(tied):
            break
        run, rows = np.cumsum(new_run)[tied], order[tied]
        order[tied] = rows = rows[np.lexsort((column[rows], run))]
        new_run[tied[1:]] |= (run[1:] == run[:-1]) & (column[rows[1:]] != column[rows[:-1]])
    return order


def shared_prefix(columns: list[np.ndarray]) -> np.ndarray:
    """How many leading columns each row after the first has in common with the row before it."""
    equal = np.ones(max(len(columns[0]) - 1, 0), bool)
    shared = np.zeros(len(equal), np.int32)
    for column in columns:
        equal = equal & (column[1:] == column[:-1])
        shared += equal
    return shared

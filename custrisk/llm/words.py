"""Hashes of all words, and of runs of words, in a batch of texts at once."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

BLOCK_BYTES = 1 << 22
PIECE_BYTES = 1 << 17
_random = np.random.default_rng(20_250_701)
_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[[32, *range(9, 14)]] = 0  # what separates words
_LOWER = _VALUES.copy()
_LOWER[65:91] = _VALUES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(batch: pa.RecordBatch, text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each; a longer text stands alone."""
    sizes = np.frombuffer(pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0).cast(pa.int64()).buffers()[1], dtype=np.int64)[: batch.num_rows]
    block = np.cumsum(sizes) // size
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins, with the end; NULL counts as empty."""
    texts = pa.compute.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, first word of each text with the end, first byte and end of each word).

    Words are runs of anything but the space and U+0009 to U+000D; ``lower`` reads A to Z as a to z.
    """
    data, begins = text_bytes(texts)
    table = _LOWER if lower else _VALUES
    inside = (table != 0)[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = begins[1:-1][(begins[1:-1] > 0) & (begins[1:-1] < len(data))]
    first[heads] = inside[heads]
    last[heads - 1] = inside[heads - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    del inside, first, last
    hashes = np.zeros(len(starts), np.uint64)
    pieces = np.flatnonzero(np.diff(starts // PIECE_BYTES)) + 1  # few bytes at a time, as each takes many while it is hashed
    for a, b in itertools.pairwise([0, *pieces.tolist(), len(starts)] if len(starts) else []):
        size = ends[a:b] - starts[a:b]
        before = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(before, size)
        powers = np.cumprod(np.full(int(size.max()), _STEP | np.uint64(1), dtype=np.uint64))
        hashes[a:b] = np.add.reduceat(table[data[place + np.repeat(starts[a:b], size)]] * powers[place], before)
    return mix(hashes), np.searchsorted(starts, begins), starts, ends


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive hashes, also of those that cross from one text to the next."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total += hashes[i : i + n] * np.uint64(pow(int(_STEP), i + 1, 1 << 64))
    return mix(total)


def whole_runs(first: np.ndarray, length: int) -> np.ndarray:
    """Which of the runs of ``run_hashes`` lie within one text, as positions."""
    n = np.maximum(np.diff(first) - length + 1, 0)
    return np.repeat(first[:-1] - (np.cumsum(n) - n), n) + np.arange(n.sum())


def pack(array: np.ndarray, kind: str) -> bytes:
    return np.ascontiguousarray(array, dtype=kind).tobytes()


def unpack(column: pa.Array | pa.ChunkedArray, kind: str) -> np.ndarray:
    """The arrays packed in a binary column, joined."""
    return np.frombuffer(b"".join(x.as_py() for x in column), dtype=kind)


def pack_near(array: np.ndarray) -> bytes:
    """Whole numbers as the bytes of a difference, the smallest number, and all differences from it."""
    base = int(array.min()) if len(array) else 0
    above = (array - base).astype(np.uint64)  # right even where the difference overflows
    size = np.min_scalar_type(int(above.max())) if len(array) else np.dtype("u1")
    return bytes([size.itemsize]) + pack(np.array([base]), "<i8") + pack(above, f"<u{size.itemsize}")


def unpack_near(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    found = [np.zeros(0, np.int64)]
    for x in column:
        data = x.as_py()
        found.append(np.frombuffer(data, f"<u{data[0]}", offset=9).astype(np.uint64).view(np.int64) + np.frombuffer(data, "<i8", 1, 1))
    return np.concatenate(found)

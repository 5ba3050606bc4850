"""Words, lines and shingles of whole Arrow text columns as 64-bit hashes.

Everything works on the column's UTF-8 bytes with numpy: one table lookup
classifies and lower-cases the bytes, and a prefix sum gives the hash of any
stretch of them.  Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U = np.uint64
BASE, MIX, SPREAD = U(0x9E3779B97F4A7C15), U(0xBF58476D1CE4E5B9), U(0x94D049BB133111EB)
BASE_INVERSE = U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# Text bytes worked on at once; bounds the memory of the arrays below.
CHUNK_BYTES = 500_000

SPACES = bytes([0x20, *range(0x09, 0x0E)])


def byte_table(separators: bytes) -> np.ndarray:
    """Lower-cases A-Z and turns every separator into 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


SPACED_WORDS = byte_table(SPACES)  # words are runs of anything but white space
SPACED_WORDS[0] = 10  # NUL is part of a word; the value is free, as line ends are separators
LETTERS_DIGITS = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * MIX
    x = (x ^ (x >> U(27))) * SPREAD
    return x ^ (x >> U(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=U) * BASE)


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=U)
    out[:1] = 1
    return np.cumprod(out, dtype=U)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with at most ``CHUNK_BYTES`` of text (or one
    row): the slice, its text bytes, and each row's offsets in them.  A null
    text counts as empty."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for every pair."""
    size = 1 << max(16, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, dtype=U)
    np.cumsum(BYTE_VALUES[data] * powers(int(BASE), size)[: len(data)], dtype=U, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(int(BASE_INVERSE), size)[starts] + (ends - starts).astype(U))


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row index and hash of every word; ``table`` says what a word is."""
    data = table[data]
    inside = np.concatenate([data != 0, [False]])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside[:-1] & (edge[1:] | ~inside[1:])) + 1
    return np.searchsorted(offsets, starts, "right") - 1, stretch_hashes(data, starts, ends)


def folded(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``length`` consecutive words from each ``first``."""
    out = np.full(len(first), length, dtype=U)
    for i in range(length):
        out = mixed(out * BASE + hashes[first + i])
    return out


def shingles(rows: np.ndarray, hashes: np.ndarray, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row index and hash of every run of ``size`` words; a row with fewer
    words, but not none, has its whole sequence as its only shingle."""
    count = np.bincount(rows, minlength=n_rows)
    first = np.cumsum(count) - count
    full = np.flatnonzero(rows[: len(rows) - size + 1] == rows[size - 1 :]) if len(rows) >= size else np.zeros(0, dtype=np.int64)
    parts = [(rows[full], folded(hashes, full, size))]
    for length in range(1, size):
        short = np.flatnonzero(count == length)
        parts.append((short, folded(hashes, first[short], length)))
    row, value = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(row, kind="stable")
    return row[order], value[order]


def distinct_per_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs sorted by row and value, repeated ones once."""
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    fresh = np.ones(len(rows), dtype=bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[fresh], values[fresh]


def list_column(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.Array:
    """Values sorted by row as one list per row."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n_rows))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64) if values.dtype == U else values))


LOWER_CASE = byte_table(b"")



def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row index, hash and length in characters of every line, without white
    space at its ends and with A-Z lower-cased.  A row has one line more than
    line ends."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    rows = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    rows.sort(kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    solid = np.flatnonzero(SPACED_WORDS[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    solid = np.concatenate([solid, [len(data)]])
    blank = first == last
    starts = np.where(blank, starts, solid[first])
    ends = np.where(blank, starts, solid[last - 1] + 1)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return rows, stretch_hashes(LOWER_CASE[data], starts, ends), characters[ends] - characters[starts]

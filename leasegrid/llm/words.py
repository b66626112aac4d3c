"""Words of whole texts and their hashes, computed on Arrow buffers.

Texts arrive as an Arrow string column. Everything here works on its UTF-8
bytes with numpy, many documents at a time, so no Python object is made per
word. Word classes are sets of bytes: bytes of 0x80 and above only occur
inside non-ASCII characters, so a class that holds all or none of them is
exact on characters too. ``A-Z`` is lower-cased, nothing else.

Hashes have 64 bits and are the same in every process and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; one longer text is handled alone.
CHUNK_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A truth table over bytes, true inside the given closed ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Everything but the ASCII white space characters.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Letters and digits of ASCII and every character beyond it.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class Chunk(NamedTuple):
    """Some rows of a text column: their bytes, and where each row starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a chunk: byte spans, hashes, and each row's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into runs of rows of about ``limit`` bytes; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    rows = len(column)
    if not rows:
        return
    ends = np.frombuffer(ends, np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < rows:
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        last = min(last, rows)
        yield Chunk(row, data[ends[row]:ends[last]], ends[row:last + 1] - ends[row])
        row = last


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, _INVERSE):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random 64-bit value for each byte, equal for upper and lower case."""
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_FOLD]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def spans(chunk: Chunk, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``members`` bytes, and each row's first run."""
    inside = members[chunk.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = chunk.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, chunk.offsets)


def hashed(chunk: Chunk, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte span, from one running sum over the chunk."""
    size = max(2 * CHUNK_BYTES, 1 << int(len(chunk.data) + 1).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(chunk.data) + 1, np.uint64)
    np.cumsum(_byte_values()[chunk.data] * powers[:len(chunk.data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def words(chunk: Chunk, members: np.ndarray) -> Words:
    """All words of the chunk's rows; ``members`` are the bytes words consist of."""
    starts, ends, offsets = spans(chunk, members)
    return Words(starts, ends, hashed(chunk, starts, ends), offsets)


def grams(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` words, and each row's first run.

    A row with fewer than ``k`` words has none.
    """
    counts = np.diff(found.offsets)
    n = len(found.hashes)
    if n < k:
        return np.zeros(0, np.uint64), np.zeros(len(found.offsets), np.int64)
    total = np.zeros(n - k + 1, np.uint64)
    for i in range(k):
        total = (total + found.hashes[i:n - k + 1 + i]) * np.uint64(_BASE)
    whole = np.ones(n, bool)
    for i in range(1, k):
        tails = found.offsets[1:] - i
        whole[tails[tails >= found.offsets[:-1]]] = False
    per_row = np.maximum(counts - (k - 1), 0)
    return mixed(total[whole[:n - k + 1]]), np.concatenate([[0], np.cumsum(per_row)])


def hash_words(text: str, members: np.ndarray) -> np.ndarray:
    """Hashes of one text's words, as :func:`words` gives them."""
    chunk = next(chunks(pa.array([text])))
    return words(chunk, members).hashes

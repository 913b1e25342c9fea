"""Vectorised views of Arrow text columns: documents in pieces, words and their hashes.

All functions work on UTF-8 bytes. A piece is a run of whole documents whose
texts lie one behind another in one byte array, with ``offsets[i]`` and
``offsets[i + 1]`` as the bounds of document ``i``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def byte_class(inside: str | None = None, outside: list[tuple[int, int]] | None = None) -> np.ndarray:
    """A table of 256 booleans: true for bytes that belong to words.

    ``outside`` lists inclusive ranges of bytes that separate words.
    """
    table = np.ones(256, dtype=bool)
    for low, high in outside or []:
        table[low:high + 1] = False
    for c in inside or "":
        table[ord(c)] = True
    return table


# Words end at the space, tab, line feed, vertical tab, form feed and carriage return.
SPACED_WORDS = byte_class(outside=[(0x20, 0x20), (0x09, 0x0D)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, end row, bytes, offsets) pieces of about ``limit`` bytes.

    Null texts count as empty. A document longer than the limit is a piece of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null(b"" if "binary" in str(column.type) else "")
    n = len(column)
    if not n:
        return
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64 if large else np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        end = min(end, n)
        yield first, end, data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each document bound the number of words before it."""
    word = inside[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = word[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(word & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = word[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash multiplier, and those of its inverse modulo 2**64."""
    held = _powers.get(0)
    if held is None or len(held[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        up, down = np.full(size, _MULTIPLIER), np.full(size, _INVERSE)
        up[0] = down[0] = 1
        held = np.cumprod(up), np.cumprod(down)
        if size <= 4 * PIECE_BYTES:
            _powers[0] = held
    return held


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of a sequence of 64-bit values; equal slices hash alike anywhere."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    length = (ends - starts).astype(np.uint64)
    return mixed((total[ends] - total[starts]) * down[starts] + length * np.uint64(0xD6E8FEB86659FD93))


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for each byte."""
    return _BYTE_VALUES[data]


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of a byte array."""
    return span_hashes(_BYTE_VALUES[data], starts, ends)


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` neighbouring values, by doubling the width."""
    out, done = values, 1
    while 2 * done <= width:
        out = best(out[:-done], out[done:])
        done *= 2
    return best(out[:len(values) - width + 1], out[width - done:]) if done < width else out


def list_column(flat: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column whose row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32), pa.int32()), pa.array(flat, kind))

"""Word hashes for whole batches of texts at once, with numpy.

Texts arrive as Arrow arrays. Their UTF-8 bytes are looked at in slices of
bounded size, and every word of a slice is hashed without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text looked at together; a longer text makes a slice of its own.
SLICE_BYTES = 500_000

_ALL = np.arange(256)
#: Space, and tab to carriage return.
WHITE_SPACE = (_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D))
#: Every ASCII character that is neither a letter nor a digit.
NOT_WORD = (_ALL < 128) & ~np.array([chr(b).isalnum() for b in _ALL])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all their bits count."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random number for each byte, the same for A-Z as for a-z.
_BYTE_VALUES = mixed((np.where((_ALL >= 65) & (_ALL <= 90), _ALL + 32, _ALL) + 1).astype(np.uint64) * _BASE)


def powers(n: int) -> np.ndarray:
    """At least ``n`` powers of the hash's base."""
    global _powers
    if len(_powers) < n:
        with np.errstate(over="ignore"):
            _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * n, _BASE)]), dtype=np.uint64)
    return _powers


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for consecutive rows; nulls count as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def joined_parts(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The parts of ``data`` that begin at ``first``, one after another."""
    ends = np.cumsum(length)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + length, length)]


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE,
               prefix: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and for each row the number of its first word.

    A-Z count as a-z. With ``prefix``, only that many bytes of a word count.
    Row i has the words from ``first[i]`` up to ``first[i + 1]``.
    """
    apart = separators[data]
    begins = ~apart
    begins[1:] &= apart[:-1]
    rows = offsets[:-1][np.diff(offsets) > 0]
    begins[rows] = ~apart[rows]
    at = np.flatnonzero(begins)
    first = np.searchsorted(at, offsets)
    if not len(at):
        return np.zeros(0, np.uint64), first
    place = np.arange(at[0], len(data)) - np.repeat(at, np.diff(np.append(at, len(data))))
    values = np.where(separators, np.uint64(0), _BYTE_VALUES)[data[at[0]:]]
    if prefix:
        values[place >= prefix] = 0
        np.minimum(place, prefix, out=place)
    values *= powers(int(place.max()) + 1)[place]
    return mixed(np.add.reduceat(values, at - at[0])), first

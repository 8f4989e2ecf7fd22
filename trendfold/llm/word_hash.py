"""Vectorised word hashing over Arrow string columns.

A word is a run of bytes other than the six ASCII white-space characters, which in
UTF-8 is the same as a run of characters other than those.  Word hashes come from
running sums over the column's byte buffer, so no Python loop touches single words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a longer word is still hashed in one piece.
CHUNK_BYTES = 1 << 15

_RADIX = 0x9E3779B97F4A7C15 | 1
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)

_SPACES = [0x20, *range(0x09, 0x0E)]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower_ascii: bool) -> np.ndarray:
    code = np.arange(256, dtype=np.uint64)
    if lower_ascii:
        code[65:91] += np.uint64(32)
    values = mix(code + np.uint64(0x1234567))
    values[_SPACES] = 0
    return values


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


_BYTE_VALUES = {flag: _byte_values(flag) for flag in (False, True)}


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = (_powers(_RADIX, 2 * CHUNK_BYTES), _powers(_RADIX_INVERSE, 2 * CHUNK_BYTES))


@dataclass
class Words:
    """The words of a column of texts, in order.

    ``hashes``, ``starts`` and ``ends`` have one entry per word (the last two are
    byte positions in ``data``); the words of text ``i`` are ``offsets[i]`` to
    ``offsets[i + 1]``.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def text_ids(self) -> np.ndarray:
        """The row of each word's text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the byte offsets of its rows; null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower_ascii: bool) -> np.ndarray:
    """Hash the spans of one chunk: sum of byte value times radix to the byte's place in the word."""
    if len(starts) == 0:
        return np.zeros(0, dtype=np.uint64)
    n = len(data)
    up, down = _POWERS if n <= 2 * CHUNK_BYTES else (_powers(_RADIX, n), _powers(_RADIX_INVERSE, n))
    sums = np.add.reduceat(_BYTE_VALUES[lower_ascii][data] * up[:n], starts) * down[starts]
    return mix(sums + (ends - starts).astype(np.uint64))


def _closing_marks(piece: np.ndarray, last: np.ndarray, marks: bytes) -> np.ndarray:
    """Where a word ends in one of ``marks`` right after an ASCII letter or digit."""
    found = np.flatnonzero(np.isin(piece, np.frombuffer(marks, dtype=np.uint8)) & last)
    before = piece[found - 1]
    letter = ((before | 0x20) - 97 < 26) | (before - 48 < 10)
    flags = np.zeros(len(piece), dtype=bool)
    flags[found[letter & (found > 0)]] = True
    return flags


def split_words(texts: pa.Array, lower_ascii: bool = False, marks: bytes = b"") -> Words:
    """Find and hash every word of a column of texts.

    ``lower_ascii`` hashes A-Z as a-z.  A closing mark out of ``marks`` that follows
    an ASCII letter or digit counts as a word of its own.  Working memory beside the result is a few
    times ``CHUNK_BYTES`` (or the longest word), however long the texts are.
    """
    data, bounds = text_buffer(texts)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at = 0
    while at < len(data):
        to = min(at + CHUNK_BYTES, len(data))
        while to < len(data) and not (edge[to] or _is_space(data[to])):
            to += 1
        piece = data[at:to]
        word = ~_is_space(piece)
        first = word & ~(np.concatenate(([False], word[:-1])) & ~edge[at:to])
        last = word & ~(np.concatenate((word[1:], [False])) & ~edge[at + 1 : to + 1])
        if marks:
            closing = _closing_marks(piece, last, marks) & ~first
            first |= closing
            last[:-1] |= closing[1:]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        found.append((_hash_spans(piece, starts, ends, lower_ascii), starts + at, ends + at))
        at = to
    if not found:
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none.astype(np.uint64), none, none, np.zeros(len(bounds), dtype=np.int64))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    return Words(data, hashes, starts, ends, np.searchsorted(starts, bounds))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words; runs may span texts, see ``window_mask``."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total *= np.uint64(_RADIX)
        total += hashes[i : i + n]
    return mix(total)


def window_mask(offsets: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` neighbouring words lie inside one text."""
    n = int(offsets[-1]) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=bool)
    return np.repeat(offsets[1:], np.diff(offsets))[:n] >= np.arange(size, n + size)


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most_bytes`` of text, or one longer text each."""
    _, bounds = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def text_keys(words: Words) -> np.ndarray:
    """A 64-bit key of each text's whole word sequence."""
    n = len(words.offsets) - 1
    place = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.offsets[:-1], np.diff(words.offsets)).astype(np.uint64)
    sums = np.zeros(len(words.hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(words.hashes + place * np.uint64(_RADIX)), out=sums[1:])
    return mix(sums[words.offsets[1:]] - sums[words.offsets[:-1]] + np.diff(words.offsets).astype(np.uint64)) if n else sums[:0]

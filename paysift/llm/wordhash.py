"""Hashes of words and word windows for many whole texts at once.

The functions run inside Spark tasks on Arrow string arrays.  The UTF-8 bytes of
a run of documents are hashed together with numpy: a prefix sum of bytes times
powers of an odd number gives the hash of any word in constant time, and a second
prefix sum over word hashes gives the hash of any window of words.  All sums wrap
modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts hashed together: temporary arrays take about 100 times this.
SLICE_BYTES = 1 << 18

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_CHECK_BASE = 0xA0761D6478BD642F
_powers: dict[int, np.ndarray] = {}


def byte_class(separators: bytes, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Table of which bytes belong to words, and the byte each one is read as."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    fold = np.arange(256, dtype=np.uint64) + np.uint64(1)
    if fold_case:
        fold[ord("A") : ord("Z") + 1] = fold[ord("a") : ord("z") + 1]
        inside[ord("A") : ord("Z") + 1] = True
    return inside, fold


#: Words are runs of anything but ASCII white space.
SPACED_WORDS = byte_class(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters and digits and all non-ASCII characters; A-Z count as a-z.
PLAIN_WORDS = byte_class(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), fold_case=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n; kept up to the size of a usual slice."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        size = max(n, SLICE_BYTES) + 1
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n <= SLICE_BYTES:
            _powers[base] = table
    return table


class _Ranges:
    """Hashes of ranges of a sequence of 64-bit values, equal for equal contents wherever they start."""

    def __init__(self, values: np.ndarray, base: int):
        n = len(values)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _power(base, n)[:n], dtype=np.uint64, out=self.sums[1:])
        self.inverse = _power(pow(base, -1, 1 << 64), n)

    def __call__(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        return mix((self.sums[hi] - self.sums[lo]) * self.inverse[lo] + (hi - lo).astype(np.uint64))


class Words:
    """The words of consecutive documents.

    ``data`` holds the documents' bytes, ``offsets`` where each begins (and the
    last ends).  Word i spans bytes ``starts[i]:ends[i]`` of ``data``; document d
    has the words ``first[d]:first[d + 1]``; ``last[i]`` is the end of word i's
    document, as a word number.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, words=SPACED_WORDS):
        inside, fold = words
        self.data, self.offsets = data, offsets
        here = inside[data]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins = here.copy()
        begins[1:] &= ~here[:-1]
        begins[edges] = here[edges]
        closes = here.copy()
        closes[:-1] &= ~here[1:]
        closes[edges - 1] = here[edges - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)
        counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(counts)), counts)
        self.last = np.repeat(self.first[1:], counts)
        self.hashes = _Ranges(fold[data], _BYTE_BASE)(self.starts, self.ends)
        self.range_hash = _Ranges(self.hashes, _WORD_BASE)
        self._check = None

    def check_hash(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """A second, independent hash of word ranges; with the first it makes 128 bits."""
        if self._check is None:
            self._check = _Ranges(mix(self.hashes), _CHECK_BASE)
        return self._check(lo, hi)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all windows of so many words of one document."""
        at = np.flatnonzero(np.arange(len(self.last)) + length <= self.last)
        return at, self.range_hash(at, at + length)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole documents of about max_bytes: first row, bytes, offsets.

    A null counts as an empty text.  A document longer than max_bytes is a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, where, content = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(content, dtype=np.uint8) if content is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop

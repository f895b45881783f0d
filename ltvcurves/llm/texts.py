"""Word hashes of many texts at once, and record batches of bounded text size."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

C_LIBRARY = ctypes.CDLL(None)
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
STRETCH = 1 << 16  # bytes whose words are hashed at once
BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
# Keeps ASCII digits, ASCII letters (A-Z as a-z) and all bytes of other characters; the rest becomes spaces.
LETTERS_AND_DIGITS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take about ``max_bytes`` together, or one longer text.

    Memory that Arrow and the C library keep for later is given back at the end, since workers live on.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = (np.cumsum(sizes) - sizes) // max_bytes
        cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][: len(group)])
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(group)], strict=True):
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()
    if hasattr(C_LIBRARY, "malloc_trim"):
        C_LIBRARY.malloc_trim(0)


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, begin: np.ndarray, stop: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words that lie at the given places of ``data``, in order.

    A word's hash is a polynomial of its bytes, from running sums over all bytes. They
    are taken over a stretch at a time, so memory does not grow with the length of a text.
    """
    hashes = np.zeros(len(begin), np.uint64)
    cuts = np.searchsorted(begin, np.arange(0, len(data) + STRETCH, STRETCH))
    for i, j in zip(cuts.tolist(), cuts[1:].tolist(), strict=False):
        if i == j:
            continue
        first, last = int(begin[i]), int(stop[j - 1])
        powers, inverse = running_powers(BASE, last - first), running_powers(INVERSE, last - first)
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(codes[data[first:last]] * powers, out=sums[1:])
        hashes[i:j] = scramble((sums[stop[i:j] - first] - sums[begin[i:j] - first]) * inverse[begin[i:j] - first])
    return hashes


class Words:
    """The white-space separated words of a column of texts.

    ``hashes`` are 64-bit hashes of all words in order, ``ends`` the number of
    words up to and including each text, ``begin`` and ``stop`` the words' places
    in ``data``, the texts' joined UTF-8 bytes. Null texts have no words.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~WHITE_SPACE[data]
        starts, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        edges = offsets[1:-1]
        joined = edges[inside[edges] & inside[edges + 1]]
        starts[joined] = stops[joined] = True
        self.data, self.begin, self.stop = data, np.flatnonzero(starts), np.flatnonzero(stops)
        self.hashes = word_hashes(data, self.begin, self.stop, FOLDED_CODES if fold_case else BYTE_CODES)
        self.ends = np.searchsorted(self.begin, offsets[1:])

    def windows(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each word on; valid where they lie in one text."""
        n = max(0, len(self.hashes) - size + 1)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * np.uint64(BASE) + self.hashes[i:i + n]
        return scramble(total)


POWERS: dict[int, np.ndarray] = {}


def running_powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared and so on, modulo two to the 64th, built by doubling.

    Those of a stretch are kept, longer ones (for a word longer than that) are not.
    """
    if n <= 2 * STRETCH and base in POWERS:
        return POWERS[base][:n]
    powers = np.ones(max(n, 2 * STRETCH), np.uint64)
    done = 1
    while done < len(powers):
        step = min(done, len(powers) - done)
        powers[done:done + step] = powers[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    if n <= 2 * STRETCH:
        POWERS[base] = powers
    return powers[:n]

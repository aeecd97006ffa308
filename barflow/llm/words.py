"""Word hashes of whole text columns, computed on Arrow batches.

A word is a run of bytes of one class (by default everything but ASCII white
space). Each word gets a 64-bit hash, and a window of consecutive words gets
the hash of its words in order. Two different word sequences share a hash
with a probability near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a single longer text is hashed on its own.
SLICE_BYTES = 1 << 17

SPACES = bytes([0x20, *range(0x09, 0x0E)])
NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
_FIRST, _SECOND, _BASE = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * _SECOND
    return x ^ (x >> np.uint64(29))


_BYTE_VALUE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _FIRST)


def _hashes(data: np.ndarray, bounds: np.ndarray, values: np.ndarray, stem: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data`` and, for each text, the number of words before it."""
    inside = values[data] != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = bounds[bounds < len(data)]
    starts[edges] = inside[edges]
    first = np.flatnonzero(starts)
    before = np.searchsorted(first, bounds)
    if not len(first):
        return np.empty(0, np.uint64), before
    lengths = np.diff(first, append=len(data))
    place = np.arange(first[0], len(data)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    powers[stem or len(powers) :] = 0
    return mix(np.add.reduceat(values[data[first[0] :]] * powers[place], first - first[0])), before


def hashed_slices(texts: pa.Array, lower: bool = False, separators: bytes = SPACES, stem: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' word hashes, some texts at a time, and where each text begins and ends among them.

    A null text has no words. ``lower`` folds A-Z only. With ``stem``, words that
    agree in so many first bytes are equal.
    """
    values = _BYTE_VALUE.copy()
    values[list(separators)] = 0
    if lower:
        values = values[_LOWER]
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield _hashes(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at], values, stem)
        at = end


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each word on; empty if there are fewer words."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    width = 1
    while width < length:
        step = min(width, length - width)
        words = mix(words[:-step] * _FIRST + words[step:] * _BASE)
        width += step
    return words


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def ngram_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct runs of ``length`` words, A-Z folded; a shorter text is one run."""
    for words, bounds in hashed_slices(texts, lower=True):
        grams = window_hashes(words, length)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield distinct(grams[a : b - length + 1] if b - a >= length else window_hashes(words[a:b], b - a))


def long_lists(rows: Iterable[np.ndarray]) -> pa.Array:
    """An Arrow column of lists of 64-bit integers."""
    rows = list(rows)
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))

"""Whole columns of text as numpy byte arrays: word spans, word hashes and shingle hashes.

A column of documents is one run of UTF-8 bytes with document offsets, so splitting and
hashing cost a few vector operations per batch instead of Python work per word. Hashes are
64-bit and depend only on the bytes, so every executor computes the same values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer document is handled alone and whole.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept between calls."""
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_BASE, _BASE_INVERSE):
            p = np.full(n, base, np.uint64)
            p[0] = 1
            made.append(np.multiply.accumulate(p))
        _powers = tuple(made)
    return _powers


def text_chunks(texts: pa.Array, most_rows: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into (first row, end row, bytes, offsets); null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        end = min(end, first + most_rows)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and leave every other byte alone."""
    return _LOWER[data]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of marked bytes within a document, and run offsets by document."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal bytes wherever they stand."""
    power, inverse = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words between white space, and word offsets by document."""
    data = lower_ascii(data)
    starts, ends, by_document = spans(~WHITESPACE[data], offsets)
    return span_hashes(data, starts, ends), by_document


def shingle_hashes(words: np.ndarray, by_document: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and their offsets by document.

    A document of fewer words, but not none, has one shingle: its whole sequence.
    """
    counts = np.diff(by_document)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(runs)))
    document = np.repeat(np.arange(len(counts)), runs)
    first = by_document[document] + np.arange(offsets[-1]) - offsets[document]
    length = np.minimum(counts, size)[document]
    hashes = length.astype(np.uint64)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    for i in range(size):
        hashes = np.where(i < length, mix(hashes * np.uint64(_BASE) + padded[first + i]), hashes)
    return hashes, offsets


def gram_buckets(data: np.ndarray, offsets: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` bytes within a document into 2**bits buckets: (document, bucket)."""
    if len(data) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = np.full(len(data) - size + 1, size, np.uint64)
    for i in range(size):
        grams = grams << np.uint64(8) | data[i : len(data) - size + 1 + i]
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = document[: len(grams)] == document[size - 1 :]
    return document[: len(grams)][inside], (grams[inside] * np.uint64(_BASE) >> np.uint64(64 - bits)).astype(np.int64)

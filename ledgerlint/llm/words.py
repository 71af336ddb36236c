"""Vectorised words, word hashes and shingle sets of text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 19
SHINGLE_WORDS = 5

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(WHITE_SPACE)] = False
_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32
_RNG = np.random.Generator(np.random.PCG64(20240501))
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_ODD = _RNG.integers(1, 2**62, SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def text_chunks(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields first row, end row, the bytes of those rows, and each row's start in them
    (one more entry than rows). A text longer than the limit is a run of its own, so
    memory follows the longest text and never the batch. Null counts as empty.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(ends, ends[first] + limit, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, raw[ends[first] : ends[end]], ends[first : end + 1] - ends[first]
        first = end


def word_bounds(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word of every row (and one past the last)."""
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = _IS_WORD[raw]
    before = np.zeros(len(raw) + 1, bool)
    before[1:] = inside[:-1]
    before[starts] = False  # a row's first byte follows nothing
    begin = np.flatnonzero(inside & ~before)
    after = np.zeros(len(raw) + 1, bool)
    after[:-1] = inside[1:]
    after[starts[1:] - 1] = False
    stop = np.flatnonzero(inside & ~after) + 1
    return begin, stop, np.searchsorted(begin, starts)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, out=out)


_BASE = int(_ODD[SHINGLE_WORDS])
_POWERS = _powers(_BASE, CHUNK_BYTES)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), CHUNK_BYTES)


def _running(values: np.ndarray) -> np.ndarray:
    powers = _POWERS[: len(values)] if len(values) <= CHUNK_BYTES else _powers(_BASE, len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=total[1:])
    return total


def prefix_hashes(raw: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial hashes of bytes, from which :func:`span_hashes` takes that of any span."""
    return _running(_BYTE_VALUES[_ASCII_LOWER[raw] if lower else raw])


# Looking up the hashes of all but rare letters is faster than computing them.
_CODE_HASHES = mix(np.arange(1, (1 << 16) + 1, dtype=np.uint64))


def code_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash per code point."""
    if codes.max(initial=0) < len(_CODE_HASHES):
        return _CODE_HASHES[codes]
    return mix(codes.astype(np.uint64) + np.uint64(1))


def value_prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """The same as :func:`prefix_hashes` for code points."""
    return _running(code_hashes(codes))


def span_hashes(prefix: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A 64-bit hash per span of bytes: equal for equal bytes wherever they stand."""
    n = len(prefix) - 1
    inverses = _INVERSES if n <= CHUNK_BYTES else _powers(pow(_BASE, -1, 1 << 64), n)
    # A span may begin at the very end only if it is empty.
    shift = inverses[np.minimum(begin, len(inverses) - 1)]
    return mix((prefix[stop] - prefix[begin]) * shift + (stop - begin).astype(np.uint64))


def word_hashes(raw: np.ndarray, begin: np.ndarray, stop: np.ndarray, lower: bool) -> np.ndarray:
    """A 64-bit hash per word."""
    return span_hashes(prefix_hashes(raw, lower), begin, stop)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; of fewer words, the whole run as one."""
    if len(words) < SHINGLE_WORDS:
        padded = np.zeros(SHINGLE_WORDS, np.uint64)
        padded[: len(words)] = words
        words = padded
    n = len(words) - SHINGLE_WORDS + 1
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        total += words[k : k + n] * _ODD[k]
    return mix(total)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, its distinct five-word shingles of ASCII-lower-cased words, as sorted hashes."""
    for _, _, raw, starts in text_chunks(texts):
        begin, stop, rows = word_bounds(raw, starts)
        words = word_hashes(raw, begin, stop, lower=True)
        for a, b in zip(rows[:-1], rows[1:], strict=True):
            if a == b:
                yield np.zeros(0, np.uint64)
                continue
            found = shingle_hashes(words[a:b])
            found.sort()
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]

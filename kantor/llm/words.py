"""Words and word shingles of text columns as 64-bit hashes, computed on whole Arrow batches.

A word is a run of digits, ASCII letters and characters beyond ASCII; A-Z count as a-z.
A shingle is five words in a row; a text of one to four words has one shingle of all of
them, a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5
SLICE_BYTES = 4 << 20
WORDS_AT_ONCE = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A value for each byte; 0 for bytes outside words, the same for both cases of a letter."""
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    word = (codes >= 0x80) | ((codes >= 48) & (codes < 58)) | ((codes >= 97) & (codes < 123))
    return np.where(word, mix(codes + np.uint64(1)), np.uint64(0))


_VALUES = _byte_values()


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES, slice_texts: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, starts) of runs of texts of about ``slice_bytes`` and at most ``slice_texts``; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    codes = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    done = 0
    while done < len(texts):
        upto = max(done + 1, int(np.searchsorted(starts, starts[done] + slice_bytes, "right")) - 1)
        upto = min(upto, done + (slice_texts or len(texts)))
        yield codes[starts[done]:starts[upto]], starts[done:upto + 1] - starts[done]
        done = upto


def word_spans(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and for each text the number of words before it (one more at the end)."""
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    inside = _VALUES[codes] != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < len(codes)]
    begins[edges] = inside[edges]
    ends = np.append(inside[:-1] & (~inside[1:] | begins[1:]), inside[-1])
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, starts)


def word_hashes(codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The hash of every word, from one running sum over the bytes of some thousand words."""
    parts = [_hash_words(codes[first[a]:last[min(a + WORDS_AT_ONCE, len(first)) - 1]], first[a:a + WORDS_AT_ONCE] - first[a],
                         last[a:a + WORDS_AT_ONCE] - first[a]) for a in range(0, len(first), WORDS_AT_ONCE)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _hash_words(codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(codes) - 1, _BASE)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_VALUES[codes] * powers, dtype=np.uint64)])
    back = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(codes) - 1, _INVERSE)]))
    return mix((sums[last] - sums[first]) * back[first])


def spread(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, as many as its length, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(begins - before, lengths)


def letter_trigrams(codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of three bytes in a row of each word, its ends marked, and their number per word."""
    n = last - first
    at, end, begin = spread(first - 1, n), np.repeat(last, n), np.repeat(first, n)
    total = np.zeros(len(at), np.uint64)
    for j in range(3):
        inside = (at + j >= begin) & (at + j < end)
        total = total * _STEP + np.where(inside, _VALUES[codes[np.minimum(at + j, len(codes) - 1)]], np.uint64(0))
    return mix(total), n


def shingles(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle, repeated ones included, and the number of shingles before each text."""
    first, last, bounds = word_spans(codes, starts)
    words = word_hashes(codes, first, last)
    lengths = np.diff(bounds)
    upto = np.repeat(bounds[1:], lengths)
    at = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    for j in range(SHINGLE):
        total = total * _STEP + np.where(at + j < upto, padded[j:j + len(words)], np.uint64(0))
    keep = (at + SHINGLE <= upto) | (at == np.repeat(bounds[:-1], lengths))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(keep)])[bounds]

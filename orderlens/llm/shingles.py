"""Hashed words and word shingles of texts, for duplicate search."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

WORDS_PER_SHINGLE = 5


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of a UTF-8 text's words, parted by ASCII white space,
    with A-Z lower-cased."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


STEP = 0x9E3779B97F4A7C15


def _window_sums(words: np.ndarray, length: int) -> np.ndarray:
    """The sum of every run of ``length`` words, each multiplied by ``STEP`` once
    for every word behind it. Long runs are put together from two halves."""
    if length == 1:
        return words
    half = length // 2
    sums = _window_sums(words, half)
    sums = sums[:-half] * np.uint64(pow(STEP, half, 1 << 64)) + sums[half:]
    return sums[:-1] * np.uint64(STEP) + words[2 * half :] if length % 2 else sums


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` words; a shorter text is one run."""
    if not len(words):
        return words
    mixed = _window_sums(words, min(length, len(words)))
    mixed = mixed ^ (mixed >> np.uint64(32))
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles."""
    return np.unique(window_hashes(word_hashes(text), WORDS_PER_SHINGLE))

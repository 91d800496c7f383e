"""Vectorized word splitting and 64-bit hashing of words and n-grams for batches of texts."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np

LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
LONG_WORD = 64


class WordSpans(NamedTuple):
    """Start and end byte offsets of each word, and text boundaries as word indices."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(data: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    """Split concatenated texts on ASCII whitespace and return the word spans."""
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        np.searchsorted(starts, text_offsets),
    )


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Hash all bytes of each word, in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data), "<u8", padded, strides=(1,))
    starts = words.starts
    lengths = words.ends - words.starts
    hashes = mix64(
        chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    pending_idx = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_WORD, 8):
        remaining_bytes = lengths[pending_idx] - offset
        chunk = (
            chunks[starts[pending_idx] + offset]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_idx] = mix64(hashes[pending_idx]) ^ chunk
        pending_idx = pending_idx[remaining_bytes > 8]
    for word_idx in pending_idx:
        digest = hashlib.blake2b(
            data[starts[word_idx] : words.ends[word_idx]], digest_size=8
        ).digest()
        hashes[word_idx] = int.from_bytes(digest, "little")
    return mix64(hashes)


def hash_ngrams(tokens: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` tokens by repeatedly doubling the window size."""
    hashes, window_size = tokens.astype(np.uint64), 1
    for multiplier in MULTIPLIERS[: (ngram_size - 1).bit_length()]:
        step = min(window_size, ngram_size - window_size)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        window_size += step
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


MULTIPLIERS = mix64(np.arange(1, 65, dtype=np.uint64)) | 1

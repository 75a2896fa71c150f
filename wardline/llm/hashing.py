"""Vectorized 64-bit hashing of words and word n-grams."""

from collections.abc import Sequence

import numpy as np
import xxhash

from wardline.llm.batches import lengths_to_offsets

# The odd multiplier closest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix each value into the corresponding hash."""
    mixed = hashes ^ values
    for _ in range(2):
        mixed *= _MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
    return mixed


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of word hashes and each text's offset into it."""
    joined = b" " + b" ".join(texts) + b" " * 8
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # A strided view reads eight bytes at any offset as one uint64, so most words take one or two iterations.
    uint64_view = np.ndarray(len(joined) - 7, np.uint64, joined, strides=1)
    hashes = lengths.astype(np.uint64) * _MULTIPLIER
    pending = np.arange(len(starts))
    for offset in range(0, _LONG_WORD_BYTES, 8):
        bytes_left = lengths[pending] - offset
        hashes[pending] = combine_hashes(
            hashes[pending],
            uint64_view[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(bytes_left, 8)],
        )
        pending = pending[bytes_left > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            joined[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return hashes, np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )


def ngram_hashes(hashed_words: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each word n-gram, indexed by the position of its first word."""
    count = max(len(hashed_words) - n + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for position in range(n):
        hashes = combine_hashes(hashes, hashed_words[position : position + count])
    return hashes

"""Shingle sets, MinHash LSH bands, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit for each MinHash sample. Samples that two documents share cancel in the
XOR of their sketches, so the remaining bits reflect only the differences. This makes a small bitmap
accurate at high similarity, the range that matters for near-duplicate detection.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from wardline.llm.batches import as_lists, lengths_to_offsets
from wardline.llm.hashing import combine_hashes, ngram_hashes, word_hashes

_SHINGLE_BATCH_SIZE = 512
_MARGIN_STDDEVS = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and sketch parameters for near-duplicate detection.

    The number of bands is chosen so that a pair exactly at ``threshold`` has a false negative probability of
    at most ``miss_chance``. More similar pairs are missed far less often.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    band_rows: int = 5
    miss_chance: float = 1e-6
    sketch_bits: int = 1024

    def __post_init__(self):
        if not 0 < self.threshold < 1 or self.sketch_bits % 64:
            raise ValueError(
                "The threshold must lie between 0 and 1, and a sketch must fill 64-bit words"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(self.threshold**self.band_rows))
        )

    @property
    def samples(self) -> int:
        return self.bands * self.band_rows

    @property
    def max_odd_bits(self) -> int:
        """Probabilistic upper bound on the Hamming distance between the sketches of a pair at the threshold."""
        differing_samples = 2 * self.samples * (1 - self.threshold)
        parity_bias = math.exp(-2 * differing_samples / self.sketch_bits)
        sampling_variance = parity_bias**2 * 2 * differing_samples * self.threshold
        collision_variance = (
            self.sketch_bits / 4 * (1 - parity_bias**2)
            - differing_samples * parity_bias**2
        )
        expected_distance = self.sketch_bits / 2 * (1 - parity_bias)
        return math.ceil(
            expected_distance
            + _MARGIN_STDDEVS * math.sqrt(sampling_variance + collision_variance)
        )

    def estimate(self, distance: int) -> float:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        if 2 * distance >= self.sketch_bits:
            return 0.0
        return max(
            0.0,
            1
            + self.sketch_bits
            / (4 * self.samples)
            * math.log1p(-2 * distance / self.sketch_bits),
        )

    def is_met(self, intersection_size, left_size, right_size):
        """Check whether Jaccard similarity meets the threshold, using integer arithmetic. Accepts arrays or columns."""
        threshold = Fraction(str(self.threshold))
        return (
            intersection_size * threshold.denominator
            >= (left_size + right_size - intersection_size) * threshold.numerator
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words, offsets = word_hashes(
            [raw.lower() for raw in texts.cast(pa.large_binary()).to_pylist()]
        )
        shingles = ngram_hashes(words, self.shingle_words)
        sets = []
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            if stop - start < self.shingle_words:
                hashes = ngram_hashes(words[start:stop], max(stop - start, 1))
            else:
                hashes = shingles[start : stop - self.shingle_words + 1]
            hashes = np.sort(hashes.view(np.int64))
            sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        return sets

    def shingle_lists(self, texts: pa.Array) -> list[pa.Array]:
        """Return ``shingle_sets`` as a single Arrow list column."""
        sets = self.shingle_sets(texts)
        return [
            as_lists(
                np.concatenate(sets),
                lengths_to_offsets([len(hashes) for hashes in sets]),
            )
        ]

    def signatures(self, texts: pa.Array) -> list[pa.Array]:
        """Compute the size, 128-bit fingerprint, LSH buckets and odd sketch of each text's shingle set."""
        sets = self.shingle_sets(texts)
        minhashes = self._minima(sets).astype(np.uint64)
        samples = combine_hashes(
            minhashes << np.uint64(32), np.arange(self.samples, dtype=np.uint64)
        )
        buckets = samples.reshape(len(sets), self.bands, self.band_rows).sum(axis=2)

        flip_counts = np.zeros((len(sets), self.sketch_bits), np.uint8)
        np.add.at(
            flip_counts,
            (
                np.arange(len(sets))[:, None],
                (samples % np.uint64(self.sketch_bits)).astype(np.intp),
            ),
            1,
        )
        sketches = np.packbits(flip_counts & 1, axis=1).view(np.uint64)
        return [
            pa.array([len(hashes) for hashes in sets], pa.int64()),
            pa.array(
                [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets],
                pa.binary(),
            ),
            *(
                as_lists(
                    matrix.view(np.int64).ravel(),
                    np.arange(len(sets) + 1) * matrix.shape[1],
                )
                for matrix in (buckets, sketches)
            ),
        ]

    def _minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash samples. Multiplying by an odd number permutes the odd 32-bit integers."""
        multipliers = np.random.default_rng(0).integers(
            1 << 32, size=self.samples, dtype=np.uint32
        ) | np.uint32(1)
        minhashes = np.full((len(sets), self.samples), 0xFFFFFFFF, np.uint32)
        permuted = np.empty((_SHINGLE_BATCH_SIZE, self.samples), np.uint32)
        for signature, hashes in zip(minhashes, sets):
            odd_hashes = hashes.astype(np.uint32)[:, None] | np.uint32(1)
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                batch = odd_hashes[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(
                    signature,
                    np.multiply(batch, multipliers, out=permuted[: len(batch)]).min(
                        axis=0
                    ),
                    out=signature,
                )
        return minhashes


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distance between sketches (the population count of their XOR)."""
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1, dtype=np.int32)

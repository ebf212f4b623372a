"""Shingling and MinHash sketches for tensored LSH band keys.

Standard banding computes independent minhashes for every hash table. Here each document gets a few small collections
of minhashes, each hashed into a *half* key, and every pair of half keys forms the key of one table. With the
defaults, 60 minhashes yield 190 tables of six hashes each, where standard banding would need 1,140. See Andoni and
Indyk, "Near-optimal hashing algorithms for approximate nearest neighbor in high dimensions" (2006).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

SKETCH_SCHEMA = "size bigint, fingerprint binary, halves array<bigint>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash over ``shingle_words``-word shingles, with ``percent`` as the Jaccard threshold for near-duplicates."""

    shingle_words: int = 5
    percent: int = 80
    collections: int = 20
    hashes_per_collection: int = 3

    def __post_init__(self):
        if (
            min(self.shingle_words, self.collections - 1, self.hashes_per_collection)
            < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"{self} needs a word, two collections, a hash in each, and a percent from 1 to 100"
            )

    def miss_chance(self, similarity: float) -> float:
        """Return the false negative probability at this Jaccard similarity, i.e. fewer than two half keys match."""
        match_prob = similarity**self.hashes_per_collection
        return (1 - match_prob) ** (self.collections - 1) * (
            1 + (self.collections - 1) * match_prob
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. Non-blank text shorter than a shingle yields one hash."""
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = max(1, min(self.shingle_words, len(words)))
        shingles = np.sort(
            _combine_hashes(
                [hashes[i : len(words) - width + 1 + i] for i in range(width)]
            ).view(np.int64)
        )
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def sketch(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Compute the ``SKETCH_SCHEMA`` fields. Equal shingle sets share a fingerprint; the empty set has none."""
        shingles = self.shingles(text).view(np.uint64)
        if not len(shingles):
            return 0, None, None
        batches = (
            shingles[start : start + 1024] for start in range(0, len(shingles), 1024)
        )
        minhashes = np.minimum.reduce(
            [(self._permutations * batch).min(axis=1) for batch in batches]
        )
        half_keys = _combine_hashes(
            minhashes.reshape(self.hashes_per_collection, self.collections)
        )
        return len(shingles), xxh3_128_digest(shingles), half_keys.view(np.int64)

    @cached_property
    def _permutations(self) -> np.ndarray:
        """A column vector of odd multipliers, each defining a permutation of the 64-bit hash space."""
        num_hashes = self.collections * self.hashes_per_collection
        return np.array(
            [[xxh3_64_intdigest(b"minhash", seed) | 1] for seed in range(num_hashes)],
            np.uint64,
        )


def _combine_hashes(rows) -> np.ndarray:
    """Combine rows of hashes into one order-dependent hash per column."""
    combined = np.zeros_like(rows[0])
    for row in rows:
        combined ^= row
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
    return combined

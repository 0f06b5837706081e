"""Word shingles and their MinHash signatures."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tallylake.llm.texts import arrow_column

# Maximum false-negative rate of signature verification for a pair exactly at the threshold.
VERIFICATION_RISK = 1e-7
_SHINGLE_BATCH_SIZE = 1024
# Odd 64-bit and 32-bit multipliers derived from the golden ratio.
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B1)


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return sorted, distinct 64-bit hashes of the text's shingles of ``shingle_size`` words.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size`` words yields
    a single shingle, and a text with no words yields none.
    """
    tokens = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    shingles = hashes
    for offset in range(1, min(shingle_size, len(tokens))):
        shingles = shingles[:-1] * _MIX_64 + hashes[offset:]
    shingles = np.sort(shingles.view(np.int64))
    return np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))


def min_shingle_hash(text: Column, shingle_size: int = 5) -> Column:
    """Return a single MinHash value that near-duplicates are likely to share, or null if the text has no words."""

    def compute_min_hashes(texts: pa.Array) -> list[int | None]:
        return [
            int(hashes[0]) if len(hashes) else None
            for hashes in _shingle_sets(texts, shingle_size)
        ]

    return arrow_column(compute_min_hashes, "long", text)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingles of ``words`` words is at least ``similarity``. They
    are a candidate pair if their signatures agree on all ``rows`` values in any of the ``bands``. With the defaults,
    LSH misses three in a million pairs at exactly 0.8, and fewer than one in a hundred million at 0.85.
    """

    words: int = 5
    similarity: float = 0.8
    bands: int = 32
    rows: int = 5
    seed: int = 0

    @cached_property
    def threshold(self) -> Fraction:
        """The similarity threshold as a fraction, so rounding cannot reject a pair exactly on the boundary."""
        return Fraction(self.similarity).limit_denominator(10_000)

    def sketch(self, text: Column) -> Column:
        """Return a struct of ``n_shingles``, the full set's ``set_hash`` and a ``signature`` of two-byte MinHashes."""

        def compute_sketches(texts: pa.Array) -> list[tuple]:
            return [
                (
                    (
                        len(hashes),
                        xxhash.xxh3_128_digest(hashes),
                        self._signature(hashes),
                    )
                    if len(hashes)
                    else (0, None, None)
                )
                for hashes in _shingle_sets(texts, self.words)
            ]

        return arrow_column(
            compute_sketches, "n_shingles long, set_hash binary, signature binary", text
        )

    def shingles(self, text: Column) -> Column:
        """Return the full shingle set as a sorted array of hashes."""
        return arrow_column(
            lambda texts: _shingle_sets(texts, self.words), "array<long>", text
        )

    def signatures_agree(self, left: Column, right: Column) -> Column:
        """Check whether two signatures share enough MinHash values for their texts to be a possible match."""
        size = self.bands * self.rows
        prob = self.similarity
        binomial_pmf = (
            math.comb(size, k) * prob**k * (1 - prob) ** (size - k)
            for k in range(size + 1)
        )
        min_matches = next(
            k
            for k, cdf in enumerate(accumulate(binomial_pmf))
            if cdf > VERIFICATION_RISK
        )

        def compare_signatures(*sides: pa.Array) -> np.ndarray:
            left_sigs, right_sigs = (
                np.frombuffer(b"".join(side.to_pylist()), np.uint16).reshape(-1, size)
                for side in sides
            )
            return (left_sigs == right_sigs).sum(axis=1) >= min_matches

        return arrow_column(compare_signatures, "boolean", left, right)

    def texts_match(self, left: Column, right: Column) -> Column:
        """Check whether the exact Jaccard similarity of two texts' shingle sets meets the threshold."""

        def compare_texts(*sides: pa.Array) -> list[bool]:
            left_texts, right_texts = (
                side.cast(pa.binary()).to_pylist() for side in sides
            )
            sets = {
                text: shingle_set(text, self.words)
                for text in {*left_texts, *right_texts}
            }
            pairs = (
                (sets[left_text], sets[right_text])
                for left_text, right_text in zip(left_texts, right_texts)
            )
            return [
                self.reaches(
                    len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)
                )
                for a, b in pairs
            ]

        return arrow_column(compare_texts, "boolean", left, right)

    def reaches(
        self, overlap: int | np.ndarray, size_sum: int | np.ndarray
    ) -> bool | np.ndarray:
        """Check whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )

    @cached_property
    def _hash_family(self) -> tuple[np.ndarray, np.ndarray]:
        """Coefficients of the universal hashes ``factor * x + offset`` modulo 2 ** 32. Factors are odd."""
        coefficients = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, self.bands * self.rows, 1), dtype=np.uint32
        )
        return coefficients[0] | 1, coefficients[1]

    def _signature(self, shingles: np.ndarray) -> bytes:
        factors, offsets = self._hash_family
        keys = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            values = factors * keys[start : start + _SHINGLE_BATCH_SIZE]
            values += offsets
            np.minimum(min_hashes, values.min(axis=1), out=min_hashes)
        return (min_hashes * _MIX_32 >> 16).astype(np.uint16).tobytes()


def _shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    return [
        shingle_set(text or b"", shingle_size)
        for text in texts.cast(pa.binary()).to_pylist()
    ]

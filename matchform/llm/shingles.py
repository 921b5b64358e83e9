"""Word n-grams as 64-bit hashes, and their MinHash signatures."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from matchform.llm.characters import split_words
from matchform.llm.ragged import Ragged

SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def string_hashes(strings: pa.StringArray) -> np.ndarray:
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def hash_ngrams(tokens: Ragged, n: int) -> Ragged:
    """Hash every n-gram of token hashes. A row shorter than `n` yields one hash of the whole row."""
    ngram_starts = Ragged.ranges(tokens.starts, np.maximum(tokens.sizes - n + 1, 1))
    row_ends = np.repeat(tokens.offsets[1:], ngram_starts.sizes)
    padded = np.append(tokens.values, np.zeros(n, np.uint64))
    hashes = np.full(len(row_ends), n, np.uint64)
    for offset in range(n):
        positions = ngram_starts.values + offset
        hashes = hashes * _GOLDEN_GAMMA + padded[positions] * (positions < row_ends)
    return Ragged(mix64(hashes), ngram_starts.offsets)


def hash_shingles(texts: pa.StringArray, n: int = SHINGLE_WORDS) -> Ragged:
    """Hash each text's `n`-word shingles in order, with duplicates, ignoring case and punctuation.

    No output row is empty. A text with fewer than `n` words yields one shingle of all its words.
    A text with no words falls back to a hash of the raw text, so it only matches identical texts.
    """
    word_lists = split_words(texts)
    tokens = Ragged(string_hashes(word_lists.values), word_lists.offsets.to_numpy())
    shingles = hash_ngrams(tokens, n)
    empty_rows = np.flatnonzero(tokens.sizes == 0)
    shingles.values[shingles.starts[empty_rows]] = string_hashes(texts.take(empty_rows))
    return shingles


def permute_hashes(hashes: np.ndarray, n_permutations: int) -> Iterator[np.ndarray]:
    """Yield `hashes` under each of `n_permutations` fixed pseudorandom 64-bit permutations."""
    odd_factors = (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64) * _GOLDEN_GAMMA) | 1
    )
    return (hashes * factor for factor in odd_factors)


def compute_minhash_signatures(sets: Ragged, n_hashes: int) -> np.ndarray:
    """Return one MinHash signature per set. The share of equal values estimates Jaccard similarity."""
    permutations = permute_hashes(sets.values, n_hashes)
    return np.column_stack(
        [np.minimum.reduceat(hashes, sets.starts) for hashes in permutations]
    )


def required_trials(success_prob: float, recall: float) -> int:
    """Return the number of independent trials needed for a success with probability `recall`."""
    if not (0 < success_prob <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    return (
        1
        if success_prob == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-success_prob))
    )


@dataclass(frozen=True)
class Banding:
    """LSH banding of signatures. Sets that match on all rows of any band are candidate pairs."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves `recall` for pairs at `threshold`."""
        best = None
        for rows in range(1, max_hashes + 1):
            bands = required_trials(threshold**rows, recall)
            if bands * rows > max_hashes:
                break
            best = cls(bands, rows)
        if best is None:
            raise ValueError(f"{max_hashes} hashes can't reach a recall of {recall}.")
        return best

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, sets: Ragged) -> np.ndarray:
        """Return one LSH bucket hash per set and band. Different bands produce different hashes."""
        signatures = compute_minhash_signatures(sets, self.bands * self.rows)
        return (
            mix64(signatures)
            .reshape(len(sets), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )

"""Compute word shingle sets and their MinHash signatures."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from wardcast.llm.batches import to_list_array, hash_words, map_texts, split_words

DIGIT = np.dtype(np.uint16)
"""The dtype that each MinHash value is reduced to in a signature."""

_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)


def with_shingles(df: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``shingles``, the 64-bit hashes of its distinct shingles."""

    def compute_shingles(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts, width)
        return [
            to_list_array(
                np.concatenate(sets).view(np.int64), np.array([len(s) for s in sets])
            )
        ]

    return map_texts(df, compute_shingles, "shingles array<long>")


def with_signatures(df: DataFrame, width: int, num_hashes: int, seed: int) -> DataFrame:
    """Replace ``text`` with its shingle set's ``n_shingles``, ``fingerprint`` and ``signature``.

    Fingerprints match only for identical sets. The probability that two signatures match at a
    given position is the Jaccard similarity of their sets.
    """
    multipliers = (
        np.random.default_rng(seed).integers(0, 2**32, num_hashes, np.uint32) | 1
    )

    def compute_signatures(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts, width)
        sizes = np.array([len(s) for s in sets])
        hashes = (np.concatenate(sets) >> 32).astype(np.uint32)
        nonempty_indices = np.flatnonzero(sizes)
        offsets = (np.cumsum(sizes) - sizes)[nonempty_indices]
        min_hashes = np.zeros((len(sets), num_hashes), np.uint32)
        for i, multiplier in enumerate(multipliers):
            min_hashes[nonempty_indices, i] = np.minimum.reduceat(
                hashes * multiplier, offsets
            )
        signatures = (min_hashes * _HASH_MULTIPLIER_32 >> 16).astype(DIGIT)
        return [
            pa.array(sizes),
            pa.array([xxh3_128_digest(s.tobytes()) for s in sets]),
            pa.array([signature.tobytes() for signature in signatures]),
        ]

    return map_texts(
        df, compute_signatures, "n_shingles long, fingerprint binary, signature binary"
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct ``width``-word shingle hashes of each ASCII-lowercased text.

    A text shorter than ``width`` yields one shingle of all its words, or none if it has no words.
    """
    words, counts = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that short texts still form a full shingle.
    padding = width * np.arange(len(counts))
    positions = np.arange(len(words)) + np.repeat(padding, counts)
    padded = np.zeros(len(words) + width * len(counts), np.uint64)
    padded[positions] = hash_words(words.dictionary_encode())
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ hashes >> 29 ^ padded[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER_64

    sets = []
    lengths = np.maximum(counts - width + 1, counts > 0)
    for start, length in zip(np.cumsum(counts) - counts + padding, lengths):
        sorted_hashes = np.sort(hashes[start : start + length])
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return sets

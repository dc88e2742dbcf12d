"""Word shingling and b-bit MinHash signatures: 128 minimum hashes, reduced to 8 bits each."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from epochlab.llm.tasks import map_column

SIGNATURE_LENGTH = 128

_SKETCH_ARROW_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("digest", pa.binary()),
        ("signature", pa.list_(pa.int64())),
    ]
)
_MULTIPLIERS = np.array(
    [
        xxhash.xxh32_intdigest(b"permutation", seed) | 1
        for seed in range(SIGNATURE_LENGTH)
    ],
    np.uint32,
)
# Fibonacci hashing multiplier for bit mixing: the odd integer nearest to 2**64 / golden ratio.
_MIX_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


def extract_shingles(text: bytes, width: int) -> set[bytes]:
    """Return the ASCII-lowercased ``width``-word shingles; a shorter text forms one shingle."""
    words = text.lower().split()
    return set(
        map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(width, len(words))))),
        )
    )


def _shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return sorted 64-bit hashes, one per distinct shingle (see ``extract_shingles``)."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (hashes + word_hashes[offset : offset + len(hashes)]) * _MIX_MULTIPLIER
        hashes ^= hashes >> 32
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _compute_signature(hashes: np.ndarray) -> np.ndarray:
    hashes32 = hashes.astype(np.uint32)
    min_hashes = np.full(SIGNATURE_LENGTH, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
        permuted = hashes32[start : start + _SHINGLE_BATCH_SIZE, None] * _MULTIPLIERS
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return ((min_hashes * _MIX_MULTIPLIER) >> 56).astype(np.uint8).view("<i8")


def _sketch_texts(width: int, texts: pa.Array) -> pa.Array:
    hash_sets = (_shingle_hashes(text, width) for text in texts.to_pylist())
    return pa.array(
        [
            (len(hashes), xxhash.xxh3_128_digest(hashes), _compute_signature(hashes))
            for hashes in hash_sets
        ],
        _SKETCH_ARROW_TYPE,
    )


def compute_sketch(text: Column, width: int) -> Column:
    """Compute the shingle set's size, digest and MinHash signature for a binary text column."""
    result_type = "struct<n_shingles: bigint, digest: binary, signature: array<bigint>>"
    return map_column(text, lambda: partial(_sketch_texts, width), result_type)


def max_hamming_distance(similarity: float, false_negative_rate: float = 1e-7) -> int:
    """Return the distance cutoff, in symbols, for a given similarity and false negative rate."""
    tail_prob = 0.0
    for distance in range(SIGNATURE_LENGTH, 0, -1):
        match_prob = similarity ** (SIGNATURE_LENGTH - distance)
        tail_prob += (
            math.comb(SIGNATURE_LENGTH, distance)
            * (1 - similarity) ** distance
            * match_prob
        )
        if tail_prob > false_negative_rate:
            return distance
    return 0

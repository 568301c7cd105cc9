"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2017).

The leading bits of a shingle's 64-bit hash select a bucket. A 16-bit register encodes the remaining
bits of each bucket's minimum hash as the number of leading zeros and the ten bits after the first
set bit. Four registers are packed into a long, forming one locality-sensitive hashing (LSH) band.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, expr
from xxhash import xxh3_64_intdigest

REGISTERS_PER_BAND = 4

_REGISTER_BITS = 16
_MANTISSA_BITS = 10
# From the paper: registers of unrelated, equal-sized sets collide at this rate / 2^_MANTISSA_BITS.
_COLLISION_COEFFICIENT = 0.169919487159739
# SplitMix64 generator constants.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


def shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all `width`-word shingles.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than `width`
    words yields a single shingle, or none if it has no words.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    hashes = word_hashes[: len(word_hashes) - width + 1].copy()
    for offset in range(1, width):
        hashes *= _GOLDEN
        hashes += word_hashes[offset : offset + len(hashes)]
    hashes = np.sort(_mix_bits(hashes))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two non-empty sets produced by `shingles`."""
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)


def sketch(hashes: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Compute the sketch of a non-empty set produced by `shingles`, packed into LSH bands.

    Empty buckets are densified with the minimum over all shingles under a bucket-specific hash
    function, so the register match rate still reflects Jaccard similarity for short texts.
    """
    buckets = np.arange(2**bucket_bits, dtype=np.uint64)
    min_hashes = hashes.take(
        hashes.searchsorted(buckets << 64 - bucket_bits), mode="clip"
    )
    is_empty = min_hashes >> 64 - bucket_bits != buckets
    min_hashes <<= bucket_bits
    if is_empty.any():
        salts = (buckets[is_empty, None] + 1) * _GOLDEN
        min_hashes[is_empty] = _mix_bits(hashes + salts).min(axis=1)
    fraction, exponent = np.frexp((min_hashes >> 11 | 1) * 2.0**-53)
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    return (-exponent << _MANTISSA_BITS | mantissa).astype("<u2").view("<i8")


def estimate_jaccard(left_col: str, right_col: str, bucket_bits: int) -> Column:
    """Estimate the Jaccard similarity of two sketches, correcting for random collisions.

    Both columns must be structs containing `bands` and the shingle set's `size`.
    """
    band_matches_sql = " + ".join(
        f"int((difference >> {register * _REGISTER_BITS} & {2**_REGISTER_BITS - 1}) = 0)"
        for register in range(REGISTERS_PER_BAND)
    )
    band_xor_sql = f"zip_with({left_col}.bands, {right_col}.bands, (band, same_band) -> band ^ same_band)"
    n_matches = expr(
        f"aggregate({band_xor_sql}, 0, (total, difference) -> total + {band_matches_sql})"
    )
    size_ratio = col(f"{left_col}.size") / col(f"{right_col}.size")
    collision_prob = (
        _COLLISION_COEFFICIENT
        / 2**_MANTISSA_BITS
        * 4
        * size_ratio
        / (1 + size_ratio) ** 2
    )
    return (n_matches / 2**bucket_bits - collision_prob) / (1 - collision_prob)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_MIXER
    values = (values ^ values >> 27) * _SECOND_MIXER
    return values ^ values >> 31

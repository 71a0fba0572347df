"""HyperMinHash sketches, based on Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017).

Part of each hash selects one of 256 buckets, and the rest is interpreted as a binary fraction. Each bucket's
minimum is stored in a 16-bit register: five bits for the leading zero count and ten bits for the mantissa.
The top bit flags an empty bucket that was filled by densification.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import xxhash

BUCKETS = 256
MANTISSA_BITS = 10
DENSIFIED_FLAG = 1 << 15

_LEADING_ZEROS = np.arange(32)
_FRACTION_BITS = 53
# Entry [d, b] is the rank of bucket d as a donor for empty bucket b, with d stored in the low byte.
_DENSIFICATION_ORDER = np.array(
    [
        [xxhash.xxh32_intdigest(bytes([d, b])) >> 8 << 8 | d for b in range(BUCKETS)]
        for d in range(BUCKETS)
    ],
    np.uint32,
)


def build_sketch(members: Collection[bytes]) -> np.ndarray:
    """Compute the sketch registers for a non-empty set.

    Each empty bucket copies the first filled bucket in its own fixed probe order (Shrivastava, "Optimal
    densification", 2017), so the register match rate reflects Jaccard similarity even for small sets.
    """
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, members), np.uint64, len(members)
    )
    minima = np.ones(BUCKETS)
    np.minimum.at(
        minima,
        (hashes % BUCKETS).astype(np.intp),
        (hashes >> 64 - _FRACTION_BITS) * 2.0**-_FRACTION_BITS,
    )
    fractions, exponents = np.frexp(np.maximum(minima, 2.0 ** -len(_LEADING_ZEROS)))
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = (-exponents << MANTISSA_BITS | mantissas).astype("<u2")
    is_filled = minima < 1
    if is_filled.all():
        return registers
    donor_buckets = _DENSIFICATION_ORDER[is_filled].min(axis=0) % BUCKETS
    return np.where(is_filled, registers, registers[donor_buckets] | DENSIFIED_FLAG)


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions caused by compression for disjoint sets of these sizes."""
    upper_bounds = 2.0**-_LEADING_ZEROS / BUCKETS

    def leading_zero_pmf(size: np.ndarray) -> np.ndarray:
        size = np.asarray(size)[..., None]
        return np.exp(size * np.log1p(-upper_bounds / 2)) - np.exp(
            size * np.log1p(-upper_bounds)
        )

    exponent_match_prob = (leading_zero_pmf(sizes) * leading_zero_pmf(other_sizes)).sum(
        axis=-1
    )
    return BUCKETS * exponent_match_prob / (1 << MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray,
    sizes: np.ndarray,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the occupied bucket count for each pair of sketches."""
    is_filled = registers < DENSIFIED_FLAG
    is_other_filled = other_registers < DENSIFIED_FLAG
    n_matches = np.count_nonzero(is_filled & (registers == other_registers), axis=-1)
    n_occupied = np.count_nonzero(is_filled | is_other_filled, axis=-1)
    return (
        np.maximum(n_matches - expected_collisions(sizes, other_sizes), 0) / n_occupied,
        n_occupied,
    )

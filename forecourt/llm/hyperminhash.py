"""HyperMinHash sketches of shingle sets (Yu and Weber, "HyperMinHash", 2017).

Each shingle is hashed into one of 256 buckets. A bucket's 16-bit register encodes its minimum hash
like a floating-point number: the leading-zero count, then the ten bits after the first set bit.
Zero marks an empty bucket.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import (
    sizes_to_bounds,
    count_flags_per_list,
    deterministic_random,
    mixed,
    parent_indices,
    run_bounds,
)
from forecourt.llm.texts import Shingles, Texts

BUCKET_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 2**BUCKET_BITS

_FLOAT_BITS = 53
# Row `t` holds the donor bucket that each empty bucket probes on densification attempt `t`.
_DONOR_BUCKETS = np.argsort(deterministic_random(BUCKETS, BUCKETS), axis=0).astype(
    np.uint8
)
# Few buckets are still empty after the first attempts, so later attempts are batched.
_ATTEMPT_GROUPS = [1, 3, *range(8, BUCKETS, 8)]


class ShingleSets(NamedTuple):
    """Sorted, distinct shingle hashes for a batch of texts. Set `i` starts at `bounds[i]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of ASCII-lowercased `width`-word shingles. A shorter text is one shingle."""
        words = Texts.of(texts).ascii_lower().words()
        hashes, _, bounds = Shingles.of(
            words.hashes(), words.bounds, width, whole_if_short=True
        )
        for set_hashes in cls(hashes, bounds).each():
            set_hashes.sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[bounds] = True
        return cls(
            hashes[is_first[:-1]],
            sizes_to_bounds(count_flags_per_list(is_first, bounds)),
        )

    def each(self) -> list[np.ndarray]:
        """Return an array view of each set."""
        offsets = self.bounds.tolist()
        return [self.hashes[start:end] for start, end in zip(offsets, offsets[1:])]


def compute_registers(sets: ShingleSets) -> np.ndarray:
    """Compute one row of sketch registers per shingle set."""
    register_ids = parent_indices(sets.bounds) * BUCKETS + (
        sets.hashes >> (64 - BUCKET_BITS)
    ).view(np.int64)
    min_indices = run_bounds(register_ids)[:-1]
    remaining_bits = (sets.hashes[min_indices] << BUCKET_BITS) >> (64 - _FLOAT_BITS)
    fraction, exponent = np.frexp(np.maximum(remaining_bits, 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(sets.bounds) - 1) * BUCKETS, "<u2")
    registers[register_ids[min_indices]] = (
        (_FLOAT_BITS - exponent + 1) << MANTISSA_BITS
    ) | mantissa
    return registers.reshape(-1, BUCKETS)


def choose_band_width(threshold: float, miss_rate: float) -> int:
    """Return the widest LSH band that meets `miss_rate` at `threshold`, or 1 if none does."""
    widths = range(1, BUCKETS + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - threshold**width) ** (BUCKETS // width) <= miss_rate
    ]
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute one 64-bit LSH key per band of `width` registers for each sketch."""
    num_bands = BUCKETS // width
    banded = _densify(registers)[:, : num_bands * width].reshape(-1, width, num_bands)
    keys = np.tile(deterministic_random(num_bands), (len(registers), 1))
    for position in range(width):
        keys = mixed(keys ^ banded[:, position])
    return keys.view(np.int64)


def estimate_jaccard(
    registers: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise Jaccard estimates and the number of buckets each is based on.

    Expects a small number of non-empty sets. The fraction of matching registers is corrected for
    random collisions.
    """
    is_filled = registers != 0
    empty = (~is_filled).astype(np.float32)
    both_empty = empty @ empty.T
    match_counts = np.stack(
        [(registers == row).sum(axis=1, dtype=np.uint16) for row in registers]
    )
    used_buckets = BUCKETS - both_empty
    return (
        match_counts - both_empty - expected_collisions(sizes)
    ) / used_buckets, used_buckets


def expected_collisions(sizes: np.ndarray) -> np.ndarray:
    """Return the expected pairwise register collisions for disjoint sets of the given sizes."""
    limits = 0.5 ** np.arange(BUCKET_BITS, BUCKET_BITS + _FLOAT_BITS)
    survival_probs = np.exp(np.outer(sizes, np.log1p(-limits)))
    leading_zero_probs = survival_probs[:, 1:] - survival_probs[:, :-1]
    return leading_zero_probs @ leading_zero_probs.T * (BUCKETS / 2**MANTISSA_BITS)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from a non-empty one (Shrivastava, "Optimal Densification", 2017).

    Otherwise unrelated short texts would collide on bands that are mostly or entirely empty.
    """
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for donors in np.split(_DONOR_BUCKETS, _ATTEMPT_GROUPS):
        candidates = registers[rows, donors[:, buckets]]
        fill_values = candidates[
            np.argmax(candidates != 0, axis=0), np.arange(len(rows))
        ]
        dense[rows, buckets] = fill_values
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense

"""NumPy helpers for ragged arrays: variable-length lists stored in one flat array.

List `i` holds the elements from `bounds[i]` (inclusive) to `bounds[i + 1]` (exclusive).
"""

from collections.abc import Iterator

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to bounds (cumulative offsets starting at 0)."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def count_flags_per_list(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the flags that are set in each list."""
    offsets = bounds.tolist()
    counts = (
        np.count_nonzero(flags[start:end]) for start, end in zip(offsets, offsets[1:])
    )
    return np.fromiter(counts, np.int64, len(offsets) - 1)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most `limit`. An oversized item gets its own slice."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, end)
        start = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so every output bit depends on every input bit."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def deterministic_random(*shape: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers, reproducible across machines and NumPy versions."""
    return mixed(
        np.arange(1, np.prod(shape) + 1, dtype=np.uint64) * GOLDEN_RATIO
    ).reshape(shape)


class HashIndex:
    """A multimap from well-mixed 64-bit hashes to numbers, optimized for a low probe hit rate."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(hashes, kind="stable")
        self._bounds = run_bounds(hashes[order])
        self._hashes = hashes[order[self._bounds[:-1]]]
        self._values = values[order]
        self._shift = 64 - min(len(self._hashes).bit_length() + 6, 25)
        self._prefixes = np.zeros(2 ** (64 - self._shift), bool)
        self._prefixes[self._hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self._hashes)

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the probes found in the index and their matching entries."""
        positions = np.flatnonzero(
            self._prefixes[(probes >> self._shift).view(np.int64)]
        )
        entries = np.minimum(
            np.searchsorted(self._hashes, probes[positions]), len(self) - 1
        )
        is_match = self._hashes[entries] == probes[positions]
        return positions[is_match], entries[is_match]

    def sizes(self, entries: np.ndarray) -> np.ndarray:
        """Return the number of values in each entry."""
        return self._bounds[entries + 1] - self._bounds[entries]

    def pairs(
        self, labels: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Explode labeled entries into (label, value) pairs, returned as two parallel arrays."""
        sizes = self.sizes(entries)
        return (
            np.repeat(labels, sizes),
            self._values[concat_ranges(self._bounds[entries], sizes)],
        )

"""Exact, memory-efficient longest common subsequence (LCS) of long sequences.

Each row of the dynamic programming (DP) table is stored as a bit vector in one integer (Crochemore
et al., 2001). Sequences too long to store every row are first split in half (Hirschberg, 1975).
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Sequence

import numpy as np

_MOST_CELLS = 2**28
_COLUMNS_AT_ONCE = 2**14


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the ascending indices in `left` of a longest subsequence shared with `right`."""
    common_items = set(left) & set(right)
    indices = [i for i, item in enumerate(left) if item in common_items]
    aligned = _align(
        [left[i] for i in indices], [item for item in right if item in common_items]
    )
    return [indices[i] for i in aligned]


def _align(left: list, right: list) -> list[int]:
    if left == right:
        return list(range(len(left)))
    if len(left) < 2 or len(left) * len(right) <= _MOST_CELLS:
        return _trace_back(left, right)
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[mid:][::-1], right[::-1])
    split = int(np.argmax(forward + backward[::-1]))
    suffix_indices = [mid + i for i in _align(left[mid:], right[split:])]
    return _align(left[:mid], right[:split]) + suffix_indices


def _lcs_rows(left: list, right: list, carries: list[int]) -> Iterator[int]:
    """Yield the DP rows as bit vectors. Bit `j` is 0 where including `right[j]` extends the LCS.

    `carries` holds the carry bits from the previous block of columns, and is updated in place for
    the next block.
    """
    left_items = set(left)
    match_masks = defaultdict(int)
    for i, item in enumerate(right):
        if item in left_items:
            match_masks[item] |= 1 << i
    row = full_mask = (1 << len(right)) - 1
    for i, item in enumerate(left):
        matched = row & match_masks[item]
        total = row + matched + carries[i]
        row, carries[i] = (total | (row - matched)) & full_mask, total >> len(right)
        yield row


def _lcs_lengths(left: list, right: list) -> np.ndarray:
    """Return the LCS length of `left` and each prefix of `right`."""
    carries, increments = [0] * len(left), [0]
    for start in range(0, len(right), _COLUMNS_AT_ONCE):
        columns = right[start : start + _COLUMNS_AT_ONCE]
        (last_row,) = deque(_lcs_rows(left, columns, carries), maxlen=1)
        increments += (bit == "0" for bit in reversed(f"{last_row:0{len(columns)}b}"))
    return np.cumsum(increments)


def _trace_back(left: list, right: list) -> list[int]:
    rows = list(_lcs_rows(left, right, [0] * len(left)))
    num_columns = len(right)
    indices = []
    for i in reversed(range(len(left))):
        mask = (1 << num_columns) - 1
        increments = ~rows[i] & mask
        prev_increments = ~rows[i - 1] & mask if i else 0
        if increments.bit_count() > prev_increments.bit_count():
            indices.append(i)
            num_columns = increments.bit_length() - 1
    return indices[::-1]

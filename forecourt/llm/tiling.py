"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from forecourt.llm.arrays import GOLDEN_RATIO

_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO), -1, 2**64))
_NO_TOKEN = 0


class Tile(NamedTuple):
    """A run of tokens shared by a pattern and a text."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence that tracks which tokens are marked as part of a tile."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self.starts = np.arange(len(tokens))
        powers = np.cumprod(np.full(len(tokens), GOLDEN_RATIO))
        self._running = np.cumulative_sum(tokens * powers, include_initial=True)
        self._inverse_powers = np.cumprod(np.full(len(tokens), _GOLDEN_RATIO_INVERSE))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the `starts` that begin `length` unmarked tokens, and their Karp-Rabin hashes."""
        stops = np.append(np.flatnonzero(self.marked), len(self.tokens))
        starts = self.starts[
            stops[np.searchsorted(stops, self.starts)] - self.starts >= length
        ]
        sums = self._running[starts + length] - self._running[starts]
        return starts, sums * self._inverse_powers[starts]

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a window is still unmarked.

        No existing tile is shorter than the window, so checking its endpoints is sufficient.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens, until none reaches `min_match`.

    Tokens are 64-bit hashes. Each belongs to at most one tile, and tiles may occur in any order.
    Ties in length are broken by earliest position in the pattern, then in the text.
    """
    pattern_seq = _TokenSequence(pattern)
    text_seq = _TokenSequence(text)
    (pattern_starts, pattern_seeds), (text_starts, text_seeds) = _windows(
        pattern_seq, text_seq, min_match
    )
    pattern_seq.starts = pattern_starts[np.isin(pattern_seeds, text_seeds)]
    text_seq.starts = text_starts[np.isin(text_seeds, pattern_seeds)]

    tiles = []
    max_length = len(pattern_seq.starts) + min_match - 1
    while length := _longest_match(pattern_seq, text_seq, min_match, max_length):
        tiles += _mark_matches(pattern_seq, text_seq, length)
        max_length = min(length - 1, int(np.count_nonzero(~pattern_seq.marked)))
    return tiles


def tiles_from_seeds(
    pattern: np.ndarray, text: np.ndarray, seeds: np.ndarray, min_match: int
) -> list[Tile]:
    """Run `greedy_tiles` given `seeds`, all text positions that start a shared run of `min_match`.

    Only the tokens in those runs are examined, so the cost is independent of the text's length.
    """
    positions = np.unique(seeds[:, None] + np.arange(min_match))
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    excerpt, positions = np.insert(text[positions], gaps, _NO_TOKEN), np.insert(
        positions, gaps, -1
    )
    tiles = greedy_tiles(pattern, excerpt, min_match)
    return [tile._replace(text_start=int(positions[tile.text_start])) for tile in tiles]


def _windows(
    pattern_seq: _TokenSequence, text_seq: _TokenSequence, length: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    return [pattern_seq.windows(length), text_seq.windows(length)]


def _longest_match(
    pattern_seq: _TokenSequence, text_seq: _TokenSequence, low: int, high: int
) -> int:
    """Binary search for the longest match length, to avoid listing all matches in repetitive text."""
    longest, length = 0, high
    while low <= high:
        (_, pattern_hashes), (_, text_hashes) = _windows(pattern_seq, text_seq, length)
        if set(pattern_hashes.tolist()).isdisjoint(text_hashes.tolist()):
            high = length - 1
        else:
            longest, low = length, length + 1
        length = (low + high) // 2
    return longest


def _mark_matches(
    pattern_seq: _TokenSequence, text_seq: _TokenSequence, length: int
) -> list[Tile]:
    (pattern_starts, pattern_hashes), (text_starts, text_hashes) = _windows(
        pattern_seq, text_seq, length
    )
    candidates = defaultdict(deque)
    for start, window_hash in zip(text_starts.tolist(), text_hashes.tolist()):
        candidates[window_hash].append(start)

    tiles = []
    for start, window_hash in zip(pattern_starts.tolist(), pattern_hashes.tolist()):
        while candidates[window_hash] and pattern_seq.is_free(start, length):
            text_start = candidates[window_hash].popleft()
            pattern_slice = slice(start, start + length)
            text_slice = slice(text_start, text_start + length)
            if (
                text_seq.is_free(text_start, length)
                and (
                    pattern_seq.tokens[pattern_slice] == text_seq.tokens[text_slice]
                ).all()
            ):
                pattern_seq.marked[pattern_slice] = text_seq.marked[text_slice] = True
                tiles.append(Tile(start, text_start, length))
    return tiles

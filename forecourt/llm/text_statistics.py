"""Word, symbol and repetition counts for detecting obviously low-quality text."""

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import HashIndex, count_flags_per_list, mixed, parent_indices
from forecourt.llm.texts import Shingles, Spans, Texts

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATISTIC_TYPES = {
    **dict.fromkeys(COUNT_COLUMNS, pa.int64()),
    "base_failed": pa.bool_(),
}

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))


def compute_text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute per-text statistics. Words are split on ASCII whitespace and compared exactly.

    n_words: number of words.
    word_chars: number of code points in those words.
    n_symbols: number of characters that are in `SYMBOLS`.
    n_dup_lines: number of non-blank lines that duplicate an earlier line.
    n_repeat_words: number of words covered by a repeated 5-gram, including its first occurrence.
    base_failed: whether the text has fewer than 10 words or more than 20% repeated words.
    """
    in_word = texts.in_word()
    words = texts.runs(in_word)
    is_symbol = np.frombuffer(texts.data.tobytes().translate(_IS_SYMBOL), bool)
    n_words = np.diff(words.bounds)
    n_repeat_words = count_repeated_words(words)
    return {
        "n_words": n_words,
        "word_chars": count_flags_per_list(
            in_word & texts.starts_character(), texts.offsets
        ),
        "n_symbols": count_flags_per_list(is_symbol, texts.offsets),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": n_repeat_words,
        "base_failed": fails_base_rules(n_words, n_repeat_words),
    }


def fails_base_rules(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    """Return a mask of the texts that are too short or too repetitive for further checks."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def count_repeated_words(words: Spans) -> np.ndarray:
    """Count the words covered by a repeated n-gram in each text (`n_repeat_words`)."""
    shingles = Shingles.of(words.hashes(), words.bounds, REPEAT_WINDOW)
    keys = shingles.hashes ^ _text_salts(shingles.bounds)
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    repeated, _ = HashIndex(duplicate_keys, duplicate_keys).find(keys)
    covered = np.zeros(len(words.starts), bool)
    covered[shingles.firsts[repeated, None] + np.arange(REPEAT_WINDOW)] = True
    return count_flags_per_list(covered, words.bounds)


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = texts.runs(texts.data != ord("\n"))
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    _, first_indices = np.unique(
        (lines.hashes() ^ _text_salts(lines.bounds))[has_words], return_index=True
    )
    duplicate_parents = np.delete(
        parent_indices(lines.bounds)[has_words], first_indices
    )
    return np.bincount(duplicate_parents, minlength=len(lines.bounds) - 1)


def _text_salts(bounds: np.ndarray) -> np.ndarray:
    """Return a per-text salt for each item, so equal items in different texts get distinct keys."""
    return np.repeat(mixed(np.arange(len(bounds) - 1)), np.diff(bounds))

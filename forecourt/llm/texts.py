"""Vectorized tokenization, character classification and hashing over batches of UTF-8 text."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import GOLDEN_RATIO, sizes_to_bounds, mixed, concat_ranges

CLASS_NAMES = (
    "lower",
    "upper",
    "mark",
    "digit",
    "space",
    "newline",
    "punctuation",
    "symbol",
    "other",
)
LOWER, UPPER, MARK, DIGIT, SPACE, NEWLINE, PUNCTUATION, SYMBOL, OTHER = range(
    len(CLASS_NAMES)
)

_CLASS_BY_CATEGORY = {
    "L": LOWER,
    "M": MARK,
    "N": DIGIT,
    "Z": SPACE,
    "P": PUNCTUATION,
    "S": SYMBOL,
}
# The lead bytes of U+3000 to U+9FFF: kana and ideographs, three bytes each.
_CJK_LEAD_BYTES = range(0xE3, 0xEA)
_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def classify_character(character: str) -> int:
    """Return a character's class. Caseless letters are classified as lowercase."""
    category = unicodedata.category(character)
    if character in "\t\n\v\f\r":
        return NEWLINE if character == "\n" else SPACE
    if character in "#%&*/@\\_{}":
        return SYMBOL
    return (
        UPPER
        if category in ("Lu", "Lt")
        else _CLASS_BY_CATEGORY.get(category[0], OTHER)
    )


_ASCII_CLASSES = bytes(classify_character(chr(code)) for code in range(128)).ljust(
    256, bytes([OTHER])
)


class Spans(NamedTuple):
    """Byte ranges of `data`, such as words. Text `i` has the spans `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        chunks = _uint64_view(self.data)
        sizes = self.ends - self.starts
        hashes = mixed(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_spans = np.flatnonzero(sizes > 8)
        if len(long_spans):
            counts = (sizes[long_spans] - 1) // 8
            span_indices = np.repeat(long_spans, counts)
            offsets = 8 * concat_ranges(np.ones_like(long_spans), counts)
            tails = chunks[self.starts[span_indices] + offsets]
            tails &= _LOW_BYTE_MASKS[np.minimum(sizes[span_indices] - offsets, 8)]
            hashes[long_spans] += np.add.reduceat(
                mixed(tails ^ mixed(offsets)), sizes_to_bounds(counts)[:-1]
            )
        return hashes ^ (sizes.view(np.uint64) * GOLDEN_RATIO)

    def strings(self) -> pa.Array:
        """Return the spans as an Arrow string array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return (
            Texts(self.data, offsets).to_arrow().take(np.arange(0, len(offsets) - 1, 2))
        )


class Texts(NamedTuple):
    """Valid UTF-8 texts in one contiguous buffer. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Create a view of an Arrow string array, treating nulls as empty strings."""
        strings = strings.cast(pa.large_string()).fill_null("")
        if not len(strings):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow string array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(self.offsets) - 1, buffers)

    def starts_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a code point."""
        return (self.data & 0xC0) != 0x80

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )

    def classes(self) -> np.ndarray:
        """Return the character class for each byte."""
        classes = np.frombuffer(
            bytearray(self.data).translate(_ASCII_CLASSES), np.uint8
        )
        lead_offsets = np.flatnonzero(self.data >= 0xC0)
        characters, char_indices, sizes = self._characters_at(lead_offsets)
        char_classes = np.array(
            [classify_character(character) for character in characters], np.uint8
        )
        classes[concat_ranges(lead_offsets, sizes)] = np.repeat(
            char_classes[char_indices], sizes
        )
        return classes

    def ascii_lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def runs(self, mask: np.ndarray, *breaks: np.ndarray) -> Spans:
        """Return the maximal runs of bytes set in `mask`, split at text boundaries and `breaks`."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[np.concatenate([self.offsets, *breaks])] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        """Split the texts on ASCII whitespace, without normalization."""
        return self.runs(self.in_word())

    def tokens(self, classes: np.ndarray | None = None) -> Spans:
        """Tokenize into lowercase runs of letters and digits, preserving the original offsets.

        Chinese and Japanese are written without spaces, so each of their characters is a token.
        The few letters whose lowercase form has a different byte length are left unchanged.
        """
        classes = self.classes() if classes is None else classes
        lowered = self.ascii_lower()
        lead_offsets = np.flatnonzero((self.data >= 0xC0) & (classes == UPPER))
        characters, char_indices, sizes = self._characters_at(lead_offsets)
        case_pairs = [
            (character.encode(), character.lower().encode()) for character in characters
        ]
        table = b"".join(
            (lower if len(lower) == len(upper) else upper).ljust(4)
            for upper, lower in case_pairs
        )
        lowered.data[concat_ranges(lead_offsets, sizes)] = np.frombuffer(
            table, np.uint8
        )[concat_ranges(4 * char_indices, sizes)]
        cjk_offsets = np.flatnonzero(
            (self.data >= _CJK_LEAD_BYTES[0]) & (self.data <= _CJK_LEAD_BYTES[-1])
        )
        return lowered.runs(classes <= DIGIT, cjk_offsets, cjk_offsets + 3)

    def _characters_at(
        self, lead_offsets: np.ndarray
    ) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Decode the multi-byte characters at `lead_offsets`.

        Return the distinct characters and, for each offset, its index into them and its byte size.
        """
        sizes = (
            2 + (self.data[lead_offsets] >= 0xE0) + (self.data[lead_offsets] >= 0xF0)
        )
        packed = _uint64_view(self.data)[lead_offsets] & _LOW_BYTE_MASKS[sizes]
        distinct = np.unique(packed)
        encoded = (
            value.to_bytes(4, "little").rstrip(b"\0") for value in distinct.tolist()
        )
        return (
            [value.decode() for value in encoded],
            np.searchsorted(distinct, packed),
            sizes,
        )


class Shingles(NamedTuple):
    """Hashes of word n-grams. `firsts` holds the index of each shingle's first word."""

    hashes: np.ndarray
    firsts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        word_hashes: np.ndarray,
        bounds: np.ndarray,
        width: int,
        *,
        whole_if_short: bool = False
    ) -> "Shingles":
        """Build shingles of `width` words from word hashes.

        A shorter text has no shingles, or becomes a single shingle if `whole_if_short` is set.
        """
        sizes = np.diff(bounds)
        counts = np.maximum(
            sizes - width + 1, np.minimum(sizes, 1) if whole_if_short else 0
        )
        starts = concat_ranges(bounds[:-1], counts)
        shingle_bounds = sizes_to_bounds(counts)
        rolling, short_shingles = word_hashes.copy(), []
        for step in range(1, width):
            short_texts = np.flatnonzero((sizes == step) & (counts > 0))
            short_shingles.append(
                (shingle_bounds[short_texts], rolling[bounds[short_texts]])
            )
            rolling ^= rolling >> 29
            rolling *= GOLDEN_RATIO
            rolling[:-step] += word_hashes[step:]
        hashes = rolling[starts]
        for indices, values in short_shingles:
            hashes[indices] = values
        return cls(mixed(hashes), starts, shingle_bounds)


def _uint64_view(data: np.ndarray) -> np.ndarray:
    """Return an array whose entry `i` is the little-endian uint64 starting at `data[i]`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

"""Detect license notices in documents using fuzzy template matching.

Texts are converted to shingles of three lowercase tokens and split into overlapping windows.
MinHash LSH retrieves candidate templates for each window. Candidates are verified by exact
containment: the fraction of the template's shingles present in the window.

Templates of similar length share a window size. A window is at most a few times as long as those
templates, which gives a lower bound on the Jaccard similarity of any true match. The number of
bands is derived from that bound and the accepted miss rate. No shuffle is needed.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, array_distinct, array_sort

from forecourt.errors import SetupError
from forecourt.functions.columns import first_true_name
from forecourt.llm.arrays import (
    HashIndex,
    sizes_to_bounds,
    deterministic_random,
    mixed,
    concat_ranges,
    slice_by_size,
)
from forecourt.llm.batches import to_valid_utf8, with_computed_columns
from forecourt.llm.license_templates import TERMS, Template, build_standard_templates
from forecourt.llm.texts import Shingles, Texts

SHINGLE_TOKENS = 3
ROWS_PER_BAND = 2

_MAX_INDEX_BYTES = 256 * 2**20
_HASH_BATCH_SIZE = 2**20

_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "license": pa.string(),
        "terms": pa.string(),
        "containment": pa.float64(),
    }
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    *,
    text: str = "text",
    min_containment: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Add license `matches`, their sorted distinct `licenses`, and their strictest `terms`.

    Each match has `start` and `end` UTF-8 byte offsets, `license`, `terms` and `containment`. A
    passage that contains `min_containment` of a template's shingles and is at most 25% longer is
    missed with probability at most `miss_rate`. Overlapping matches are resolved by highest
    containment, then most matched shingles, then template order.

    Null or empty text has no matches and null terms. Texts are never truncated, rows are scanned
    independently, and empty input gives empty output. Existing output columns are replaced.
    """
    if not (0 < min_containment <= 1 and 0 < miss_rate < 1):
        raise SetupError("min_containment and miss_rate must lie between 0 and 1")
    templates = list(build_standard_templates() if templates is None else templates)
    scanner = _Scanner(
        templates, list(_build_size_classes(templates, min_containment, miss_rate))
    )
    schema = pa.schema({"matches": pa.list_(_MATCH_TYPE)})
    scanned = with_computed_columns(
        documents, [to_valid_utf8(text)], scanner.scan, schema
    )
    has_terms = {
        terms: array_contains("matches.terms", terms) for terms in reversed(TERMS)
    }
    license_ids = array_sort(array_distinct("matches.license"))
    return scanned.withColumns(
        {"licenses": license_ids, "terms": first_true_name(has_terms)}
    )


def bands_needed(jaccard: float, miss_rate: float) -> int:
    """Return the minimum number of LSH bands that meets `miss_rate` at similarity `jaccard`."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(jaccard**ROWS_PER_BAND)))


class _Match(NamedTuple):
    """A verified template match, with its matched shingle count and first and last positions."""

    template: int
    containment: float
    shingles: int
    first: int
    last: int

    def rank(self) -> tuple:
        return (
            -self.containment,
            -self.shingles,
            self.template,
            self.last - self.first,
            self.first,
        )


class _SizeClass(NamedTuple):
    """Templates that share a window size, with their shingle sets and minimum match counts."""

    stride: int
    width: int
    bands: int
    index: HashIndex
    vocabulary: HashIndex
    shingles: dict[int, frozenset[int]]
    needed: dict[int, int]

    def matches(self, doc_shingles: Shingles) -> Iterator[_Match]:
        starts, sizes = self._windows(doc_shingles)
        for batch in slice_by_size(
            sizes * ROWS_PER_BAND * self.bands, _HASH_BATCH_SIZE
        ):
            hashes = doc_shingles.hashes[concat_ranges(starts[batch], sizes[batch])]
            positions, entries = self.index.find(
                _compute_band_keys(hashes, sizes[batch], self.bands).ravel()
            )
            window_ids, template_ids = self.index.pairs(
                batch.start + positions // self.bands, entries
            )
            for window_id, template_id in set(
                zip(window_ids.tolist(), template_ids.tolist())
            ):
                start = int(starts[window_id])
                template_hashes = self.shingles[template_id]
                window_hashes = doc_shingles.hashes[
                    start : start + sizes[window_id]
                ].tolist()
                if (
                    len(template_hashes.intersection(window_hashes))
                    >= self.needed[template_id]
                ):
                    count, first, last = _find_covering_span(
                        window_hashes, template_hashes
                    )
                    yield _Match(
                        template_id,
                        count / len(template_hashes),
                        count,
                        start + first,
                        start + last,
                    )

    def _windows(self, doc_shingles: Shingles) -> tuple[np.ndarray, np.ndarray]:
        """Return window starts and sizes, pruning those with too few template shingles to match."""
        hit_positions, _ = self.vocabulary.find(doc_shingles.hashes)
        text_starts = doc_shingles.bounds[
            np.searchsorted(doc_shingles.bounds, hit_positions, "right") - 1
        ]
        steps = ((hit_positions - text_starts) // self.stride)[:, None] - np.arange(
            self.width // self.stride
        )
        starts = np.unique(text_starts[:, None] + np.maximum(steps, 0) * self.stride)
        text_ends = doc_shingles.bounds[
            np.searchsorted(doc_shingles.bounds, starts, "right")
        ]
        ends = np.minimum(starts + self.width, text_ends)
        hit_counts = np.searchsorted(hit_positions, ends) - np.searchsorted(
            hit_positions, starts
        )
        is_candidate = hit_counts >= min(self.needed.values())
        return starts[is_candidate], (ends - starts)[is_candidate]


class _Scanner(NamedTuple):
    templates: list[Template]
    classes: list[_SizeClass]

    def scan(self, strings: pa.Array) -> dict:
        texts = Texts.of(strings)
        tokens = texts.tokens()
        shingles = Shingles.of(tokens.hashes(), tokens.bounds, SHINGLE_TOKENS)
        matches_by_row = [[] for _ in range(len(strings))]
        is_covered = np.zeros(len(shingles.hashes), bool)
        verified = {
            match
            for size_class in self.classes
            for match in size_class.matches(shingles)
        }
        for match in sorted(verified, key=_Match.rank):
            if not is_covered[match.first : match.last + 1].any():
                is_covered[match.first : match.last + 1] = True
                row = np.searchsorted(shingles.bounds, match.first, "right") - 1
                start = tokens.starts[shingles.firsts[match.first]]
                end = tokens.ends[shingles.firsts[match.last] + SHINGLE_TOKENS - 1]
                license_id, terms, _ = self.templates[match.template]
                offset = texts.offsets[row]
                matches_by_row[row].append(
                    (start - offset, end - offset, license_id, terms, match.containment)
                )
        return {"matches": [sorted(matches) for matches in matches_by_row]}


def _build_size_classes(
    templates: Sequence[Template], min_containment: float, miss_rate: float
) -> Iterator[_SizeClass]:
    tokens = Texts.of(
        pa.array([template.text for template in templates], pa.string())
    ).tokens()
    hashes, _, bounds = Shingles.of(tokens.hashes(), tokens.bounds, SHINGLE_TOKENS)
    lengths = np.diff(bounds)
    if not lengths.all() or any(template.terms not in TERMS for template in templates):
        raise SetupError(
            f"A template needs {SHINGLE_TOKENS} words or more, and terms of {TERMS}"
        )
    # Windows are three strides wide and one apart, so any two-stride passage fits in one window.
    strides = 2 ** np.ceil(np.log2(np.maximum(1.25 * lengths / 2, 1))).astype(int)
    all_sets = [frozenset(part.tolist()) for part in np.split(hashes, bounds[1:])]
    index_bytes = 0
    for stride in np.unique(strides).tolist():
        template_ids = np.flatnonzero(strides == stride)
        sets = {i: all_sets[i] for i in template_ids.tolist()}
        min_hits = {
            i: math.ceil(round(min_containment * len(sets[i]), 9)) for i in sets
        }
        min_jaccard = min(
            min_hits[i] / (3 * stride + len(sets[i]) - min_hits[i]) for i in sets
        )
        num_bands = bands_needed(min_jaccard, miss_rate)
        class_hashes = hashes[
            concat_ranges(bounds[template_ids], lengths[template_ids])
        ]
        index_bytes += 100 * (num_bands * len(template_ids) + len(class_hashes))
        if index_bytes > _MAX_INDEX_BYTES:
            raise SetupError(
                "Too many templates to send to executors; scan for them in parts"
            )
        index = HashIndex(
            _compute_band_keys(class_hashes, lengths[template_ids], num_bands).ravel(),
            template_ids.repeat(num_bands),
        )
        yield _SizeClass(
            stride,
            3 * stride,
            num_bands,
            index,
            HashIndex(class_hashes, class_hashes),
            sets,
            min_hits,
        )


def _compute_band_keys(
    shingles: np.ndarray, sizes: np.ndarray, num_bands: int
) -> np.ndarray:
    """Compute one LSH key per set and band by viewing two adjacent 32-bit minima as one uint64."""
    multipliers = deterministic_random(num_bands).view(np.uint32) | 1
    permuted = shingles.astype(np.uint32)[:, None] * multipliers
    signatures = np.minimum.reduceat(permuted, sizes_to_bounds(sizes)[:-1])
    return mixed(signatures.view(np.uint64))


def _find_covering_span(
    window_hashes: list[int], template_hashes: frozenset[int]
) -> tuple[int, int, int]:
    """Return the distinct matched shingle count and the bounds of the first span covering them."""
    hits = [
        (shingle, i)
        for i, shingle in enumerate(window_hashes)
        if shingle in template_hashes
    ]
    last = max(dict(reversed(hits)).values())
    last_positions = {shingle: i for shingle, i in hits if i <= last}
    return len(last_positions), min(last_positions.values()), last

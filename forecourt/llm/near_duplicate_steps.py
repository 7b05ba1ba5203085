"""Executor-side Arrow batch functions for `near_duplicates`, and their output schemas."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from forecourt.llm.arrays import sizes_to_bounds, parent_indices, run_bounds
from forecourt.llm.batches import chunk_slices
from forecourt.llm.hyperminhash import (
    BUCKETS,
    ShingleSets,
    compute_band_keys,
    estimate_jaccard,
    compute_registers,
)

# Skip the exact comparison if a pair's estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5

DOCUMENT_KEY = ["doc_id", "text_hash"]
SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "registers": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)
SCREENED_SCHEMA = pa.schema(
    {
        "tile": pa.string(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "group": pa.int64(),
        "place": pa.int64(),
        "partners": pa.binary(),
    }
)
SHINGLE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text_hash": pa.int64(), "shingle": pa.int64()}
)
EDGE_SCHEMA = pa.schema({"high": pa.int64(), "low": pa.int64()})


def sketch(batch: pa.RecordBatch, shingle_words: int, width: int) -> dict:
    """Compute each text's HyperMinHash registers, LSH band keys and shingle set digest."""
    shingle_sets = ShingleSets.of(batch["text"], shingle_words)
    registers = compute_registers(shingle_sets)
    bands = compute_band_keys(registers, width)
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "n_shingles": np.diff(shingle_sets.bounds),
        "set_digest": [
            xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets.each()
        ],
        "registers": [row.tobytes() for row in registers],
        "bands": list(bands),
    }


def list_shingles(batch: pa.RecordBatch, shingle_words: int) -> dict:
    """Explode each text into one row per distinct shingle."""
    shingle_sets = ShingleSets.of(batch["text"], shingle_words)
    doc_keys = batch.select(DOCUMENT_KEY).take(parent_indices(shingle_sets.bounds))
    return {
        **dict(zip(DOCUMENT_KEY, doc_keys.columns)),
        "shingle": shingle_sets.hashes.view(np.int64),
    }


def screen(
    batch: pa.RecordBatch, tiles: np.ndarray, threshold: float
) -> Iterator[dict]:
    """Keep documents with candidate matches in another group, and encode the matches as a bitmap."""
    packed = b"".join(batch["registers"].to_pylist())
    registers = np.frombuffer(packed, "<u2").reshape(-1, BUCKETS)
    all_sizes = batch["n_shingles"].to_numpy()
    all_groups = batch["group"].to_numpy()
    row_indices, positions, bitmaps = [], [], []
    for start, end in zip(tiles, tiles[1:]):
        sizes = all_sizes[start:end]
        groups = all_groups[start:end]
        estimate, buckets = estimate_jaccard(registers[start:end], sizes)
        std_error = np.sqrt(threshold * (1 - threshold) / buckets)
        candidate_mask = (
            estimate >= threshold - _STANDARD_ERRORS * std_error - 1 / buckets
        )
        candidate_mask &= (sizes[:, None] + 1 > threshold * sizes) & (
            groups[:, None] != groups
        )
        candidate_mask &= candidate_mask.T
        paired = np.flatnonzero(candidate_mask.any(axis=1))
        row_indices.extend(start + paired)
        positions.extend(range(len(paired)))
        bitmaps.extend(
            map(bytes, np.packbits(candidate_mask[paired][:, paired], axis=1))
        )
    candidates = batch.take(pa.array(row_indices, pa.int64()))
    yield {
        **dict(zip(candidates.schema.names, candidates.columns)),
        "place": positions,
        "partners": bitmaps,
    }


def verify(
    batch: pa.RecordBatch, tiles: np.ndarray, threshold: Fraction, shingle_words: int
) -> Iterator[dict]:
    """Merge each tile's groups by exact Jaccard similarity and emit edges to the lowest merged ID."""
    texts = batch["text"]
    old_groups = batch["group"].to_numpy()
    shingled = (
        ShingleSets.of(texts[chunk], shingle_words) for chunk in chunk_slices(texts)
    )
    shingle_sets = [shingles for chunk in shingled for shingles in chunk.each()]
    bitmaps = batch["partners"].to_pylist()
    new_groups = old_groups.copy()
    for start, end in zip(tiles, tiles[1:]):
        tile_bitmap = np.frombuffer(b"".join(bitmaps[start:end]), np.uint8).reshape(
            end - start, -1
        )
        candidate_mask = np.unpackbits(tile_bitmap, axis=1, count=end - start).view(
            bool
        )
        new_groups[start:end] = _merge_similar_groups(
            old_groups[start:end],
            shingle_sets[start:end],
            np.triu(candidate_mask),
            threshold,
        )
    yield {
        "high": old_groups[new_groups != old_groups],
        "low": new_groups[new_groups != old_groups],
    }


def _merge_similar_groups(
    groups: np.ndarray,
    shingle_sets: list[np.ndarray],
    candidate_mask: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    groups = groups.copy()
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bitsets = _shared_shingle_bitsets(shingle_sets, sizes)
    for i, row_mask in enumerate(candidate_mask):
        candidates = np.flatnonzero(row_mask & (groups != groups[i]))
        if len(candidates):
            intersection = np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(
                axis=1, dtype=np.int64
            )
            union = sizes[i] + sizes[candidates] - intersection
            matches = candidates[
                intersection * threshold.denominator >= union * threshold.numerator
            ]
            merged_ids = np.append(groups[matches], groups[i])
            groups[(groups[:, None] == merged_ids).any(axis=1)] = merged_ids.min()
    return groups


def _shared_shingle_bitsets(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Encode each set as a bitset over the shingles that occur in at least two sets."""
    hashes = np.concatenate(shingle_sets)
    order = np.argsort(hashes, kind="stable")
    doc_freqs = np.diff(run_bounds(hashes[order]))
    is_shared = doc_freqs > 1
    row_indices = parent_indices(sizes_to_bounds(sizes))[
        order[np.repeat(is_shared, doc_freqs)]
    ]
    bit_indices = parent_indices(sizes_to_bounds(doc_freqs[is_shared]))
    bitsets = np.zeros(
        (len(shingle_sets), np.count_nonzero(is_shared) // 64 + 1), np.uint64
    )
    flat_indices = row_indices * bitsets.shape[1] + (bit_indices >> 6)
    np.add.at(
        bitsets.ravel(),
        flat_indices,
        np.uint64(1) << (bit_indices & 63).view(np.uint64),
    )
    return bitsets

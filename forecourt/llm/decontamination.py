"""Detect documents that leak benchmark items, even when the passages are reordered.

Texts are tokenized into lowercase alphanumeric runs, and every token n-gram is a seed. Documents
are matched to items on their seeds, and pairs with enough shared seeds go through greedy string
tiling. A pair is a leak if the tiles cover a large enough fraction of the item, or if long passages
contain enough matched tokens in total.

The benchmark is measured and sent to the executors in blocks of bounded size. If it fits in one
block, documents are checked map-side, without a join. Otherwise each block requires a scan of the
corpus, and the leaks are joined back to the documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)

from forecourt.errors import SetupError
from forecourt.functions.columns import named, unique_column_name
from forecourt.llm.arrays import (
    HashIndex,
    deterministic_random,
    run_bounds,
    slice_by_size,
)
from forecourt.llm.batches import compute_struct, to_valid_utf8
from forecourt.llm.texts import Shingles, Spans, Texts
from forecourt.llm.tiling import Tile, tiles_from_seeds
from forecourt.operators.lookup import Lookup
from forecourt.storage.scratch import stage

_TILE_TYPE = pa.struct(
    dict.fromkeys(("start", "end", "item_token", "tokens"), pa.int64())
)
_LEAK_TYPE = pa.struct(
    {"item_id": pa.int64(), "coverage": pa.float64(), "tiles": pa.list_(_TILE_TYPE)}
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a document leaks a benchmark item.

    Attributes:
        min_match: minimum tile length in tokens. Shorter items never match, since they are
            indistinguishable from chance overlap.
        min_coverage: minimum fraction of the item's tokens that tiles must cover.
        min_tokens: minimum number of covered tokens, unless the entire item is covered.
        long_match: number of tokens in passages that counts as a leak regardless of item length. A
            passage is a span of the item, longer than `min_tokens`, that tiles cover in any order.
        block_bytes: how much benchmark text is broadcast at a time. Does not affect the results.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_tokens: int = 10
    long_match: int = 50
    block_bytes: int = 16 * 2**20

    def __post_init__(self) -> None:
        sizes = self.min_match, self.long_match, self.block_bytes
        if not 0 < self.min_coverage <= 1 or min(sizes) < 1:
            raise SetupError(
                "Coverage must be above 0 and at most 1, and sizes must be positive"
            )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document row (`doc_id`, `text`) and item (`item_id`, `text`) it leaks.

    The output columns are `doc_id`, `text_hash`, `item_id`, `coverage` and `tiles`. Each tile holds
    its `start` and `end` UTF-8 byte offsets in the document, its first token position in the item
    (`item_token`) and its length (`tokens`).

    IDs must be integers or null. Null and empty texts never match, long texts are not truncated,
    and items are deduplicated. Other columns are ignored. The result is empty if either input is
    empty.
    """
    return _find_leaks_by_block(documents, _split_benchmark(benchmark, rule), rule)


def flag_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add `contaminated`, plus `item_id`, `coverage` and `tiles` of the highest-coverage leak.

    Ties are broken by lowest item ID. Clean rows have coverage 0 and a null item. Each row is
    evaluated on its own text, regardless of ID. Existing columns with these names are overwritten.
    """
    df, leak_col = _with_worst_leak(documents, benchmark, rule)
    new_columns = {
        "contaminated": isnotnull(leak_col),
        "item_id": col(leak_col)["item_id"],
        "coverage": coalesce(col(leak_col)["coverage"], lit(0.0)),
        "tiles": col(leak_col)["tiles"],
    }
    return df.withColumns(new_columns).drop(leak_col)


def drop_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that leak a benchmark item, leaving all columns unchanged."""
    df, leak_col = _with_worst_leak(documents, benchmark, rule)
    return df.where(isnull(leak_col)).drop(leak_col)


def _with_worst_leak(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> tuple[DataFrame, str]:
    join_key = unique_column_name("key", documents)
    leak_col = unique_column_name("leak", documents)
    blocks = _split_benchmark(benchmark, rule)
    if len(blocks) == 1:
        df = documents.withColumn(leak_col, _find_leaks_in_text(blocks[0], rule))
        return (
            df.withColumn(leak_col, array_min(transform(leak_col, _leak_sort_key))),
            leak_col,
        )

    worst_leak = F.min(_leak_sort_key(struct(*_LEAK_TYPE.names))).alias(leak_col)
    leaks = _find_leaks_by_block(documents, blocks, rule)
    # Wrap the key columns in a struct to make the join null-safe.
    leak_lookup = Lookup.of(
        leaks.groupBy(struct("doc_id", "text_hash").alias(join_key)).agg(worst_leak)
    )
    df = leak_lookup.join_to(
        documents.withColumn(join_key, struct(*_document_key_columns())), [join_key]
    )
    return df.select(*map(named, documents.columns), leak_col), leak_col


def _split_benchmark(benchmark: DataFrame, rule: LeakRule) -> list[DataFrame]:
    items = benchmark.select(col("item_id").cast("bigint"), to_valid_utf8("text"))
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / rule.block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return [
        items.where(isnotnull("text") & (block_id == i)).distinct()
        for i in range(num_blocks)
    ]


def _find_leaks_by_block(
    documents: DataFrame, blocks: list[DataFrame], rule: LeakRule
) -> DataFrame:
    def find_block_leaks(block: DataFrame) -> DataFrame:
        leaks_df = documents.select(
            *_document_key_columns(), _find_leaks_in_text(block, rule).alias("leaks")
        )
        return stage(leaks_df.select("doc_id", "text_hash", inline("leaks")))

    return reduce(DataFrame.unionByName, map(find_block_leaks, blocks))


def _find_leaks_in_text(block: DataFrame, rule: LeakRule) -> Column:
    """Return an array column of the items in `block` that each row's `text` leaks."""
    items = _Items.of(block.toArrow(), rule)
    schema = pa.schema({"leaks": pa.list_(_LEAK_TYPE)})
    return compute_struct([to_valid_utf8("text")], items.leaks, schema)["leaks"]


def _document_key_columns() -> tuple[Column, Column]:
    return col("doc_id").cast("bigint").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )


def _leak_sort_key(leak: Column) -> Column:
    fields = (leak[name].alias(name) for name in _LEAK_TYPE.names)
    return struct((-leak["coverage"]).alias("order"), *fields)


class _Items(NamedTuple):
    """An indexed benchmark block. `needed` holds each item's leak threshold in covered tokens."""

    ids: list[int | None]
    tokens: np.ndarray
    bounds: np.ndarray
    needed: np.ndarray
    seeds: Shingles
    places_by_seed: HashIndex
    min_match: int
    min_passage: int
    long_match: int

    @classmethod
    def of(cls, items: pa.Table, rule: "LeakRule") -> "_Items":
        spans = Texts.of(items["text"].combine_chunks()).tokens()
        tokens = spans.hashes()
        sizes = np.diff(spans.bounds)
        coverage_thresholds = np.ceil(np.round(rule.min_coverage * sizes, 9))
        thresholds = np.maximum(coverage_thresholds, np.minimum(sizes, rule.min_tokens))
        seeds = Shingles.of(tokens, spans.bounds, rule.min_match)
        index = HashIndex(seeds.hashes, seeds.firsts)
        ids = items["item_id"].to_pylist()
        min_lengths = (
            rule.min_match,
            min(rule.min_tokens + 1, rule.long_match),
            rule.long_match,
        )
        return cls(ids, tokens, spans.bounds, thresholds, seeds, index, *min_lengths)

    def leaks(self, documents: pa.Array) -> dict:
        texts = Texts.of(documents)
        spans = texts.tokens()
        tokens = spans.hashes()
        seeds = Shingles.of(tokens, spans.bounds, self.min_match)
        positions, entries = self.places_by_seed.find(seeds.hashes)
        rows = np.searchsorted(seeds.bounds, positions, "right") - 1
        row_salts = deterministic_random(len(documents))
        hit_index = HashIndex(
            seeds.hashes[positions] ^ row_salts[rows], seeds.firsts[positions]
        )

        leaks_by_row = [[] for _ in range(len(documents))]
        for row, item in self._candidates(rows, entries):
            item_seeds = self.seeds.hashes[
                self.seeds.bounds[item] : self.seeds.bounds[item + 1]
            ]
            _, seed_starts = hit_index.pairs(
                *hit_index.find(np.unique(item_seeds) ^ row_salts[row])
            )
            pattern = self.tokens[self.bounds[item] : self.bounds[item + 1]]
            tiles = tiles_from_seeds(pattern, tokens, seed_starts, self.min_match)
            num_covered = sum(tile.length for tile in tiles)
            if (
                num_covered >= self.needed[item]
                or self._in_passages(tiles) >= self.long_match
            ):
                tile_spans = _tiles_to_byte_offsets(tiles, spans, texts.offsets[row])
                leaks_by_row[row].append(
                    (self.ids[item], num_covered / len(pattern), tile_spans)
                )
        return {"leaks": leaks_by_row}

    def _in_passages(self, tiles: list[Tile]) -> int:
        """Count the tiled tokens in passages. A gap shorter than `min_match` does not end one."""
        sizes, end = [], -self.min_match
        for start, _, length in sorted(tiles):
            if start - end >= self.min_match:
                sizes.append(0)
            sizes[-1] += length
            end = start + length
        return sum(size for size in sizes if size >= self.min_passage)

    def _candidates(
        self, rows: np.ndarray, entries: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (document, item) pairs with enough seed coverage, an upper bound on tile coverage."""
        if not len(rows):
            return
        index = self.places_by_seed
        rows, entries = np.divmod(np.unique(rows * len(index) + entries), len(index))
        row_bounds = run_bounds(rows)
        # A common phrase can be a seed of most items, so expand matches in chunks to bound memory.
        for chunk in slice_by_size(
            np.add.reduceat(index.sizes(entries), row_bounds[:-1]), 2**20
        ):
            hits = slice(row_bounds[chunk.start], row_bounds[chunk.stop])
            row, position = index.pairs(rows[hits], entries[hits])
            keys = np.sort(row * len(self.tokens) + position)
            newly_covered = np.minimum(
                np.diff(keys, prepend=-self.min_match), self.min_match
            )
            row, position = np.divmod(keys, len(self.tokens))
            item = np.searchsorted(self.bounds, position, "right") - 1
            pair_starts = run_bounds(row * len(self.ids) + item)[:-1]
            thresholds = np.minimum(self.needed[item[pair_starts]], self.long_match)
            candidates = pair_starts[
                np.add.reduceat(newly_covered, pair_starts) >= thresholds
            ]
            yield from zip(row[candidates].tolist(), item[candidates].tolist())


def _tiles_to_byte_offsets(
    tiles: list[Tile], tokens: Spans, text_offset: int
) -> list[tuple]:
    starts, ends = tokens.starts, tokens.ends
    return sorted(
        (
            starts[doc_token] - text_offset,
            ends[doc_token + length - 1] - text_offset,
            item_token,
            length,
        )
        for item_token, doc_token, length in tiles
    )

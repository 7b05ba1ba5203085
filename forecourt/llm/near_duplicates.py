"""Cluster near-duplicate documents using LSH banding of HyperMinHash sketches.

1. Sketch each text once, and deduplicate texts with identical shingle sets.
2. Group documents that share a band under their lowest ID, the hub, to form a star graph. Every
   candidate pair then belongs to some star, so pairs are never materialized as rows.
3. Partition stars into tiles of bounded size. Within each tile, use the sketches to filter
   candidate pairs. Fetch the text of only those documents and compare their full shingle sets.
4. For stars that span several tiles, compare the members still outside the largest group with all
   other members, again tile by tile. First prune members with too many unique shingles to reach
   the threshold with any other. This skips no possible edge, and avoids quadratic cost for large
   numbers of duplicates or of texts based on the same template.
"""

from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from forecourt.errors import SetupError
from forecourt.functions.columns import most_frequent, named, unique_column_name
from forecourt.llm import near_duplicate_steps as steps
from forecourt.llm.batches import map_groups, map_chunks, to_valid_utf8
from forecourt.llm.hyperminhash import choose_band_width
from forecourt.llm.near_duplicate_steps import DOCUMENT_KEY
from forecourt.operators.components import connected_components
from forecourt.operators.lookup import Lookup
from forecourt.storage.scratch import stage


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching and partitioning settings for near-duplicate detection.

    Attributes:
        threshold: minimum Jaccard similarity (inclusive) for two shingle sets to match.
        shingle_words: words per shingle. Words are split on ASCII whitespace, and ASCII letters
            are lowercased. Shingles are compared by 64-bit hashes.
        miss_rate: acceptable probability that a pair exactly at the threshold shares no band.
        block_documents, block_shingles: upper bounds on the average block size. A tile is one or
            two blocks. These limit memory per task without dropping candidates.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5
    block_documents: int = 512
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise SetupError("The threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.block_documents, self.block_shingles) < 1:
            raise SetupError("Shingles and blocks must not be empty")

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6)


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    The input needs an integer `doc_id` column and a `text` column. Other columns are ignored.
    `component_id` is the lowest ID in the connected component, and that document is kept.

    A text shorter than one shingle is treated as a single shingle. Null and blank texts have no
    shingles and never match. Rows with the same ID are one document, which can match on any of its
    texts. Rows with a null ID never match, have a null component and are kept. Texts are never
    truncated, and empty input returns an empty result.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_hash"),
        to_valid_utf8("text"),
    )
    band_width = choose_band_width(config.threshold, config.miss_rate)
    sketch = partial(steps.sketch, shingle_words=config.shingle_words, width=band_width)
    sketches = stage(map_chunks(texts, "text", sketch, steps.SKETCH_SCHEMA))

    exact_edges, unique_sketches = _split_exact_duplicates(
        sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    )
    search = _Search.of(unique_sketches, texts, config)
    components = connected_components(
        exact_edges.unionByName(search.links_within_blocks())
    )
    if search.has_large_stars():
        cross_block_edges = stage(
            search.of_large_stars().links_across_blocks(components)
        )
        if not cross_block_edges.isEmpty():
            components = connected_components(
                components.toDF("high", "low").unionByName(cross_block_edges)
            )

    joined = sketches.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    component_id = coalesce("root", "doc_id").alias("component_id")
    return joined.select(
        "doc_id", "n_shingles", component_id, isnull("root").alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns.

    Rows with the same ID and text are deduplicated.
    """
    results = find_near_duplicates(documents, config).where("doc_id IS NOT NULL")
    kept_col = unique_column_name("kept", documents)
    by_id = results.groupBy("doc_id").agg(
        F.min("kept").alias(kept_col), count("*").alias("rows")
    )
    duplicate_ids = Lookup.of(
        by_id.where(~col(kept_col) | (col("rows") > 1)).drop("rows")
    )
    retained = duplicate_ids.join_to(documents, ["doc_id"], "anti")

    repeated_kept_ids = duplicate_ids.narrowed_to(duplicate_ids.table.where(kept_col))
    if not repeated_kept_ids.table.isEmpty():
        deduplicated = repeated_kept_ids.join_to(
            documents, ["doc_id"], "semi"
        ).dropDuplicates(["doc_id", "text"])
        retained = retained.unionByName(deduplicated)
    return retained.select(*map(named, documents.columns))


def _split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges to the lowest ID with the same shingle set, and the deduplicated sketches."""
    with_min_id = _min_id_by_key(sketches, "set_digest").join_to(
        sketches, ["set_digest"]
    )
    is_duplicate = coalesce(col("doc_id") > col("low"), lit(False))
    edges = with_min_id.where(is_duplicate).select(col("doc_id").alias("high"), "low")
    return edges, with_min_id.where(~is_duplicate)


def _min_id_by_key(df: DataFrame, key: str) -> Lookup:
    """Build a lookup of the lowest ID (`low`) for each key shared by multiple documents."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    )
    return Lookup.of(id_ranges.where("low < high").drop("high"))


@dataclass(frozen=True)
class _Search:
    """Candidate documents and the data needed to compare them.

    Attributes:
        stars: `hub`, `doc_id` and `load`, the fraction of a block's capacity the document uses.
        blocks: the block count per hub, for stars that span more than one block.
        sketches, texts: the sketches and texts of documents that belong to any star.
    """

    similarity: SimilarityConfig
    stars: DataFrame
    blocks: Lookup
    sketches: DataFrame
    texts: DataFrame

    @classmethod
    def of(
        cls, sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
    ) -> "_Search":
        banded = sketches.select("doc_id", "n_shingles", explode("bands").alias("band"))
        band_matches = _min_id_by_key(banded, "band").join_to(banded, ["band"], "inner")
        load = greatest(
            lit(1 / config.block_documents),
            least(col("n_shingles") / config.block_shingles, lit(0.5)),
        )
        stars = band_matches.select(
            col("low").alias("hub"), "doc_id", load.alias("load")
        )
        stars = stage(stars.distinct())
        block_counts = stars.groupBy("hub").agg(ceil(F.sum("load")).alias("blocks"))

        member_ids = Lookup.of(stars.select("doc_id").distinct())
        sketches = sketches.select(*DOCUMENT_KEY, "n_shingles", "registers")
        sketches, texts = (
            stage(
                member_ids.join_to(df, ["doc_id"], "semi").dropDuplicates(DOCUMENT_KEY)
            )
            for df in (sketches, texts)
        )
        return cls(
            config, stars, Lookup.of(block_counts.where("blocks > 1")), sketches, texts
        )

    def has_large_stars(self) -> bool:
        return self.blocks.rows > 0

    def of_large_stars(self) -> "_Search":
        """Return a search restricted to multi-block stars and their sketches and texts."""
        stars = self.blocks.join_to(self.stars, ["hub"], "semi")
        member_ids = Lookup.of(stars.select("doc_id").distinct())
        sketches, texts = (
            member_ids.join_to(df, ["doc_id"], "semi", skewed=False)
            for df in (self.sketches, self.texts)
        )
        return replace(self, stars=stars, sketches=sketches, texts=texts)

    def links_within_blocks(self) -> DataFrame:
        """Find edges within each block. The hub is replicated to every block of its star."""
        members = self.blocks.join_to(self.stars, ["hub"]).fillna({"blocks": 1})
        block_ids = when(col("doc_id") == col("hub"), _all_blocks("blocks")).otherwise(
            _assigned_block("blocks")
        )
        members = members.withColumn("block", explode(block_ids))
        return self._links(members.withColumn("group", col("doc_id")), ["hub", "block"])

    def links_across_blocks(self, components: DataFrame) -> DataFrame:
        """Compare each block of members outside a star's largest group with every block of the star."""
        members = self._members_with_any_chance()
        members = members.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        members = stage(members.withColumn("group", coalesce("root", "doc_id")))
        group_loads = members.groupBy("hub", "group").agg(F.sum("load").alias("load"))
        star_stats = group_loads.groupBy("hub").agg(
            most_frequent("group", "load").alias("largest"),
            ceil(F.sum("load")).alias("blocks"),
            ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
        )
        members = Lookup.of(star_stats.where("stray_blocks > 0")).join_to(
            members, ["hub"], "inner"
        )

        def assign_tiles(
            df: DataFrame, row_blocks: Column, col_blocks: Column
        ) -> DataFrame:
            return df.withColumn("down", explode(row_blocks)).withColumn(
                "across", explode(col_blocks)
            )

        outside_largest = assign_tiles(
            members.where("group != largest"),
            _assigned_block("stray_blocks"),
            _all_blocks("blocks"),
        )
        all_members = assign_tiles(
            members, _all_blocks("stray_blocks"), _assigned_block("blocks")
        )
        return self._links(
            outside_largest.unionByName(all_members), ["hub", "down", "across"]
        )

    def _members_with_any_chance(self) -> DataFrame:
        """Return members whose Jaccard upper bound within their star reaches the threshold.

        A shingle unique to one text counts toward every union but no intersection. The upper bound
        therefore assumes a match that contains all the text's other shingles and is as small as
        possible, but no smaller than the star's smallest member.
        """
        list_shingles = partial(
            steps.list_shingles, shingle_words=self.similarity.shingle_words
        )
        by_shingle = map_chunks(
            self.texts, "text", list_shingles, steps.SHINGLE_SCHEMA
        ).groupBy("shingle")
        by_shingle = by_shingle.agg(
            count("*").alias("texts"), *(F.min(c).alias(c) for c in DOCUMENT_KEY)
        )
        unique_counts = (
            by_shingle.where("texts = 1")
            .groupBy(*DOCUMENT_KEY)
            .agg(count("*").alias("own"))
        )

        members = self.stars.join(self.sketches.drop("registers"), "doc_id")
        min_sizes = Lookup.of(
            members.groupBy("hub").agg(F.min("n_shingles").alias("smallest"))
        )
        members = min_sizes.join_to(members, ["hub"]).join(
            unique_counts, DOCUMENT_KEY, "left"
        )
        n_unique = coalesce("own", lit(0))
        n_shared = col("n_shingles") - n_unique
        numerator, denominator = self.similarity.exact_threshold.as_integer_ratio()
        can_match = (
            n_shared * denominator
            >= (n_unique + greatest(n_shared, "smallest")) * numerator
        )
        return members.where(can_match).select("hub", "doc_id", "load")

    def _links(self, members: DataFrame, tile_by: list[str]) -> DataFrame:
        """Return edges between groups that have matching documents in the same tile."""
        tiles = members.select(
            concat_ws(":", *tile_by).alias("tile"), "doc_id", "group"
        )
        screen = partial(steps.screen, threshold=self.similarity.threshold)
        with_sketches = tiles.join(self.sketches, "doc_id")
        screened = map_groups(
            with_sketches, "tile", DOCUMENT_KEY, screen, steps.SCREENED_SCHEMA
        )
        verify = partial(
            steps.verify,
            threshold=self.similarity.exact_threshold,
            shingle_words=self.similarity.shingle_words,
        )
        with_texts = screened.join(self.texts, DOCUMENT_KEY)
        return map_groups(with_texts, "tile", ["place"], verify, steps.EDGE_SCHEMA)


def _assigned_block(block_count_col: str) -> Column:
    return array(pmod(xxhash64("hub", "doc_id"), col(block_count_col)))


def _all_blocks(block_count_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(block_count_col) - 1)

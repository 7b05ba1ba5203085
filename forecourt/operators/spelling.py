"""Cluster case variants and typos of model names without pairwise comparison."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    sequence,
    sqrt,
    substr,
    translate,
    unhex,
)

from forecourt.functions.columns import most_frequent
from forecourt.operators.catalog import count_models
from forecourt.operators.components import connected_components
from forecourt.operators.lookup import Lookup
from forecourt.storage.scratch import checkpoint

# Shorter names can legitimately differ by one character, such as Q3 and Q5.
MIN_LENGTH_FOR_TYPOS = 5

_MIN_BLOCK = 32


def spelling_groups(listings: DataFrame) -> DataFrame:
    """Map each company and model to its group's most frequent spelling and number of spellings.

    Two models of a company share an edge if they are equal ignoring ASCII case, or if both meet
    `MIN_LENGTH_FOR_TYPOS` and their edit distance is 1. Each group is a connected component.
    """
    # Frequent spellings get low node IDs, so most typos link directly to their component's root.
    by_frequency = count_models(listings).orderBy(desc("listings"), "company", "model")
    spellings = checkpoint(
        by_frequency.withColumn("node", monotonically_increasing_id())
    )
    roots = connected_components(_links(spellings))
    grouped = spellings.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    canonical_models = grouped.groupBy("root").agg(
        most_frequent("model", "listings").alias("standard_model"),
        count("*").alias("spellings"),
    )
    return (
        Lookup.of(canonical_models)
        .join_to(grouped, ["root"])
        .select("company", "model", "listings", "standard_model", "spellings")
    )


def _links(spellings: DataFrame) -> DataFrame:
    """Build edges from each name to the lowest matching node ID, which preserves connectivity."""
    word = translate("model", string.ascii_uppercase, string.ascii_lowercase)
    lowercased = spellings.select(
        "company", word.alias("word"), col("node").alias("high")
    )
    words = lowercased.groupBy("company", "word").agg(F.min("high").alias("low"))
    case_edges = lowercased.join(words, ["company", "word"]).select("high", "low")

    long_words = words.where(length("word") >= MIN_LENGTH_FOR_TYPOS)
    # Words sharing a pattern differ by one character, so the alphabet size bounds each window.
    min_node = F.min("node").over(Window.partitionBy("pattern"))
    patterns = wildcard_patterns(long_words.withColumnRenamed("low", "node"))
    typo_edges = patterns.select(col("node").alias("high"), min_node.alias("low"))
    return case_edges.union(typo_edges).where(col("high") != col("low"))


def wildcard_patterns(words: DataFrame) -> DataFrame:
    """Hash each word with a wildcard at every position, covering zero or one character.

    Takes columns `node`, `company` and `word`, and returns `node` and `pattern`. Two distinct words
    of a company share a pattern if and only if their edit distance is 1. Positions are processed in
    blocks whose prefix and suffix are hashed once, avoiding quadratic cost in the word length.
    """
    word = col("word")
    skip = col("skip")
    start = col("start")
    gap = col("gap")
    literal_length = col("kept")
    block_size = greatest(ceil(sqrt(literal_length)).cast("int"), lit(_MIN_BLOCK))
    affixes = [left(word, start), substr(word, start + block_size + skip + 1)]
    blocks = (
        words.withColumn("skip", explode(lit([0, 1])))
        .withColumn("kept", length(word) - skip)
        .withColumn("start", explode(sequence(lit(0), literal_length, block_size)))
        .select(
            "node",
            "skip",
            _digest(md5("company"), literal_length, start, *affixes).alias("outside"),
            substr(word, start + 1, block_size + skip).alias("word"),
            least(block_size - 1, literal_length - start).alias("last_gap"),
        )
    )
    pattern = _digest(
        col("outside"), gap, left(word, gap), substr(word, gap + skip + 1)
    )
    positions = blocks.withColumn("gap", explode(sequence(lit(0), "last_gap")))
    return positions.select("node", unhex(pattern).alias("pattern"))


def _digest(*parts: Column) -> Column:
    return md5(concat_ws(":", *(part.cast("string") for part in parts)))

"""Segment titles into maker, model and trim using word statistics from the titles themselves.

A title has the form `maker model trim...`. A maker has one or two words and a model any number.
Cleaning takes the model from a fixed position, so every Land Rover gets the model "Rover". Three
heuristics find the boundaries without a reference list of names:

* a trim word follows many different words and rarely follows a maker;
* an incomplete name, such as "Land Rover" or "Hyundai Grand", is nearly always followed by a
  word that is not a trim word;
* a maker's second word, unlike the first word of a model, is in nearly all the maker's titles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    avg,
    bool_or,
    col,
    count_if,
    least,
    lit,
    lower,
    md5,
    nullif,
    posexplode,
    regexp_replace,
    size,
    split,
    substring_index,
    unhex,
    when,
)

from forecourt.functions import parsing
from forecourt.operators.lookup import Lookup
from forecourt.storage.scratch import checkpoint, stage

# A title prefix is keyed by its maker, word count and last word.
_PREFIX_KEY = ["maker", "depth", "last_word"]
# The share of titles that counts as "nearly all", allowing for typos and omissions.
_DOMINANT_SHARE = 0.75
# Minimum support for a prefix, to filter out typos: title count and share of its maker's titles.
_ESTABLISHED_TITLES, _ESTABLISHED_SHARE = 2, 0.002
# A trim word must follow this many distinct words, plus this many more per maker that it follows.
_TRIM_CONTEXTS = 4


def split_titles(listings: DataFrame) -> DataFrame:
    """Split `title` into added `maker`, `full_model` and `trim` columns, each null if empty."""
    title_words = parsing.words(col("title"))
    staged = stage(
        listings.withColumn(
            "_plain", lower(_strip_trailing_punctuation(_join_words(title_words)))
        )
    )
    lengths = Lookup.of(
        _name_lengths(staged.dropna(subset="_plain").groupBy("_plain").count())
    )
    with_lengths = lengths.join_to(
        staged.withColumn("_title", _title_key()), ["_title"]
    )
    with_lengths = with_lengths.withColumn("_words", title_words)
    words = col("_words")
    maker_len = col("_maker_words")
    model_len = col("_model_words")
    return with_lengths.select(
        *listings.columns,
        _join_words(F.slice(words, 1, maker_len)).alias("maker"),
        _strip_trailing_punctuation(
            _join_words(F.slice(words, maker_len + 1, model_len))
        ).alias("full_model"),
        _join_words(F.slice(words, maker_len + model_len + 1, size(words))).alias(
            "trim"
        ),
    )


def _name_lengths(counts: DataFrame) -> DataFrame:
    """Compute the maker and model word counts for each distinct title."""
    prefixes = _explode_prefixes(checkpoint(counts))
    transitions = _steps(prefixes)
    trim_words = Lookup.of(_find_trim_words(transitions))
    incomplete_names = Lookup.of(
        _find_incomplete_names(trim_words.join_to(transitions, ["word"]))
    )

    depth = col("depth")
    is_name = col("word").isNotNull() & col("is_trim").isNull()
    is_boundary = ~is_name | col("is_unfinished").isNull()

    def count_model_words(maker_len: int) -> Column:
        end = F.min(when((depth > maker_len) & is_boundary, depth))
        return when(bool_or((depth == maker_len) & is_name), end - maker_len).otherwise(
            0
        )

    flagged = incomplete_names.join_to(
        trim_words.join_to(prefixes, ["word"]), _PREFIX_KEY
    )
    has_two_word_maker = bool_or("is_maker")
    return flagged.groupBy("_title").agg(
        when(has_two_word_maker, 2).otherwise(1).alias("_maker_words"),
        when(has_two_word_maker, count_model_words(2))
        .otherwise(count_model_words(1))
        .alias("_model_words"),
    )


def _explode_prefixes(counts: DataFrame) -> DataFrame:
    """Return one row per title prefix with the next `word`, which is null at the end of a title."""
    words = split("_plain", " ")
    bigrams = arrays_zip(
        words.alias("last_word"), F.slice(words, 2, size(words)).alias("word")
    )
    title_cols = _title_key().alias("_title"), substring_index("_plain", " ", 1).alias(
        "maker"
    )
    exploded = counts.select(*title_cols, "count", bigrams.alias("pairs")).select(
        "*", posexplode("pairs")
    )
    return exploded.select(
        "_title", "maker", "count", (col("pos") + 1).alias("depth"), "col.*"
    )


def _steps(prefixes: DataFrame) -> DataFrame:
    """Count `titles` per transition from a prefix to the next `word`, with prefix and maker totals."""
    transitions = checkpoint(
        prefixes.groupBy(*_PREFIX_KEY, "word").agg(F.sum("count").alias("titles"))
    )
    prefix_totals = Lookup.of(
        transitions.groupBy(*_PREFIX_KEY).agg(F.sum("titles").alias("opening_titles"))
    )
    maker_totals = prefix_totals.table.where("depth = 1").selectExpr(
        "maker", "opening_titles AS maker_titles"
    )
    return checkpoint(
        prefix_totals.narrowed_to(maker_totals).join_to(
            prefix_totals.join_to(transitions, _PREFIX_KEY), ["maker"]
        )
    )


def _find_trim_words(transitions: DataFrame) -> DataFrame:
    """Find words that follow many distinct name words but rarely follow a maker."""
    after_maker = (col("depth") == 1) & _has_min_support(col("titles"))
    after_later_word = (col("depth") > 1) & _has_min_support(col("opening_titles"))
    contexts = (
        transitions.where(col("word").isNotNull() & (after_maker | after_later_word))
        .select("word", "last_word", after_maker.alias("after_maker"))
        .distinct()
    )
    maker_count = count_if(col("after_maker"))
    other_count = count_if(~col("after_maker"))
    is_trim = other_count >= _TRIM_CONTEXTS * (maker_count + 1)
    return contexts.groupBy("word").agg(is_trim.alias("is_trim")).where("is_trim")


def _find_incomplete_names(transitions: DataFrame) -> DataFrame:
    """Find prefixes usually followed by another name word, and flag two-word makers among them."""
    continues_name = col("word").isNotNull() & col("is_trim").isNull()
    incomplete = checkpoint(
        transitions.where((col("depth") > 1) & continues_name)
        .groupBy(*_PREFIX_KEY, "opening_titles", "maker_titles")
        .agg(F.sum("titles").alias("continued"))
        .where(col("continued") >= _DOMINANT_SHARE * col("opening_titles"))
    )
    # A single two-word model can dominate a maker's titles. Treat the second word as part of the
    # model if its share across all makers that use it is low, either weighted or unweighted.
    prefix_share = col("opening_titles") / col("maker_titles")
    overall_share = least(
        F.sum("opening_titles") / F.sum("maker_titles"), avg(prefix_share)
    )
    second_words = (
        incomplete.where((col("depth") == 2) & _has_min_support(col("opening_titles")))
        .groupBy("last_word")
        .agg(overall_share.alias("usual_share"))
    )
    is_maker = (col("depth") == 2) & (
        least(prefix_share, "usual_share") >= _DOMINANT_SHARE
    )
    with_shares = incomplete.join(second_words, "last_word", "left")
    return with_shares.select(
        *_PREFIX_KEY, lit(True).alias("is_unfinished"), is_maker.alias("is_maker")
    )


def _has_min_support(count: Column) -> Column:
    return (count >= _ESTABLISHED_TITLES) & (
        count >= _ESTABLISHED_SHARE * col("maker_titles")
    )


def _title_key() -> Column:
    return unhex(md5("_plain"))


def _strip_trailing_punctuation(text: Column) -> Column:
    """Remove a comma or full stop at the end of a word, where it introduces a free-text remark."""
    return regexp_replace(text, r"[.,](?<=[^ ].)(?= |\z)", "")


def _join_words(words: Column) -> Column:
    return nullif(array_join(words, " "), lit(""))

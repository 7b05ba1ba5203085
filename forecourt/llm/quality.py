"""Document quality filtering by distance from per-language character and word distributions.

Each document has two histograms: its character classes, and its counts of the language's most
common words, with an extra bin for all other words. Each is compared with the language profile by
Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint). The first detects
symbol-heavy and all-caps text, and the second detects keyword lists.

Profiles are fitted on the whole corpus in one pass, with partial aggregation in each task, and are
stored in a table. If they fit in one block, scoring is a second pass without a shuffle. Otherwise
each document is joined to its language's profile, and documents that do not match it are scored
against the other profiles block by block.
"""

from collections.abc import ItemsView, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.functions.columns import unique_column_name
from forecourt.llm.arrays import HashIndex, parent_indices
from forecourt.llm.batches import (
    compute_struct,
    chunk_slices,
    to_valid_utf8,
    with_computed_columns,
)
from forecourt.llm.text_statistics import (
    STATISTIC_TYPES,
    fails_base_rules,
    count_repeated_words,
    compute_text_statistics,
)
from forecourt.llm.texts import CLASS_NAMES, Spans, Texts
from forecourt.operators import ordering
from forecourt.operators.lookup import Lookup
from forecourt.storage.scratch import release, stage

# Number of profiles sent to the executors at a time. Does not affect results.
_PROFILES_PER_BLOCK = 10_000
_SHARE_BINS = 2000
_TALLIES_HELD = 500_000

# Each row counts either occurrences of a `word`, or documents in which a character `class` has a
# given `share`.
_COUNT_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "word": pa.string(),
        "class": pa.int32(),
        "share": pa.int32(),
        "count": pa.int64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        **STATISTIC_TYPES,
        "kept": pa.bool_(),
        "profile": pa.string(),
        "class_distance": pa.float64(),
        "word_distance": pa.float64(),
    }
)
# Intermediate verdicts also record how far the best match so far exceeds the tolerance.
_INTERIM_SCHEMA = _RESULT_SCHEMA.append(pa.field("excess", pa.float64()))


class LanguageProfile(NamedTuple):
    """The typical share of each character class and the relative frequency of each common word."""

    classes: Mapping[str, float]
    words: Mapping[str, float]


@dataclass(frozen=True, eq=False)
class ProfileTable(Mapping[str, LanguageProfile]):
    """Table-backed profiles: one row per `lang`, with name-share pairs in `classes` and `words`."""

    lookup: Lookup

    def __len__(self) -> int:
        return self.lookup.rows

    def __iter__(self) -> Iterator[str]:
        return (lang for block in self.blocks() for lang in block)

    def __getitem__(self, lang: str) -> LanguageProfile:
        return self._first_block(col("lang") == lang)[lang]

    def items(self) -> ItemsView[str, LanguageProfile]:
        """Load all profiles into memory, avoiding one query per profile."""
        return {lang: block[lang] for block in self.blocks() for lang in block}.items()

    def blocks(self) -> Iterator[dict[str, LanguageProfile]]:
        """Yield all profiles in blocks of bounded size, ordered by language."""
        page_filter = lit(True)
        for _ in range(0, len(self), _PROFILES_PER_BLOCK):
            block = self._first_block(page_filter)
            page_filter = col("lang") > max(block)
            yield block

    def _first_block(self, condition: Column) -> dict[str, LanguageProfile]:
        block_df = (
            self.lookup.table.where(condition)
            .orderBy("lang")
            .limit(_PROFILES_PER_BLOCK)
        )
        return _rows_to_profiles(block_df.toArrow().to_pylist())


@dataclass(frozen=True)
class Tolerance:
    """Thresholds for how far a document may deviate from a profile.

    Attributes:
        class_distance, word_distance: the maximum distances for a long document. Short documents
            get an extra allowance for sampling noise.
        min_characters, min_words: below these lengths the corresponding check is skipped.
    """

    class_distance: float = 0.18
    word_distance: float = 0.2
    min_characters: int = 100
    min_words: int = 50


def fit_profiles(
    documents: DataFrame, *, common_words: int = 20, min_documents: int = 5
) -> ProfileTable:
    """Fit a profile for each `lang` from every `text` that passes the base rules.

    A class's share is its median across documents, which makes it robust to outliers. Common words
    are lowercase runs of letters and digits, with frequency ties broken by sort order. A language
    gets a profile if it has at least `min_documents`, regardless of the size of other languages.
    Rows with a null language are skipped, and duplicate rows are counted each time.
    """
    texts = documents.select(to_valid_utf8("text"), to_valid_utf8("lang")).dropna()
    group_keys = _COUNT_SCHEMA.names[:-1]
    counts = texts.mapInArrow(_aggregate_counts, from_arrow_schema(_COUNT_SCHEMA))
    counts = stage(counts.groupBy(*group_keys).agg(F.sum("count").alias("count")))

    class_window = Window.partitionBy("lang", "class")
    running_count = F.sum("count").over(class_window.orderBy("share"))
    total_count = F.sum("count").over(class_window)
    shares = counts.where(isnull("word")).withColumns(
        {"so_far": running_count, "size": total_count}
    )
    shares = shares.where(col("size") >= min_documents)
    upper_half = shares.where(2 * col("so_far") >= col("size"))
    medians = upper_half.groupBy("lang", "class").agg(F.min("share").alias("share"))
    class_name = get(lit(list(CLASS_NAMES)), col("class"))
    class_shares = _collect_shares("class", class_name, col("share") / _SHARE_BINS)
    classes = medians.groupBy("lang").agg(class_shares.alias("classes"))

    word_counts = counts.where(isnotnull("word"))
    totals = word_counts.groupBy("lang").agg(F.sum("count").alias("total"))
    top_words = ordering.top_per_group(
        word_counts, ["lang"], [desc("count"), "word"], common_words
    )
    word_shares = _collect_shares("place", col("word"), col("count") / col("total"))
    words = (
        top_words.join(totals, "lang").groupBy("lang").agg(word_shares.alias("words"))
    )
    return ProfileTable(Lookup.of(classes.join(words, "lang", "left")))


def assess_quality(
    documents: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Add the `compute_text_statistics` columns, `kept`, the `profile` used and both distances.

    A document is kept if it passes the base rules and matches a profile. The profile for its `lang`
    is tried first, then all others, so a null or wrong label does not reject good text. A label
    without a profile is treated as null. The base rules alone decide only when there are no
    profiles at all. A distance is null if the text is too short for that check.

    Null text is treated as empty, so it has no words and fails. Texts are never truncated, rows are
    scored independently, and empty input gives empty output. Existing columns with the same names
    are replaced.
    """
    if isinstance(profiles, ProfileTable) and len(profiles) > _PROFILES_PER_BLOCK:
        return _assess_in_blocks(documents, profiles, tolerance)
    assess = partial(
        _assess_batch, profiles=dict(profiles.items()), tolerance=tolerance
    )
    return with_computed_columns(
        documents,
        [to_valid_utf8("text"), to_valid_utf8("lang")],
        assess,
        _RESULT_SCHEMA,
    )


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance from each row of `counts` to `expected`."""
    observed_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected_probs = expected / (expected.sum() or 1)

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    divergence = (
        entropy((observed_probs + expected_probs) / 2)
        - (entropy(observed_probs) + entropy(expected_probs)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _collect_shares(order_by: str, name: Column, share: Column) -> Column:
    """Collect a group's name-share pairs into an array sorted by the `order_by` column."""
    pair = struct(name.alias("name"), share.alias("share")).alias("pair")
    return sort_array(collect_list(struct(order_by, pair)))["pair"]


def _rows_to_profiles(rows: Iterable[dict]) -> dict[str, LanguageProfile]:
    def to_dict(pairs: list[dict] | None) -> dict[str, float]:
        return {pair["name"]: pair["share"] for pair in pairs or ()}

    return {
        r["lang"]: LanguageProfile(to_dict(r["classes"]), to_dict(r["words"]))
        for r in rows
    }


def _assess_in_blocks(
    documents: DataFrame, profiles: ProfileTable, tolerance: Tolerance
) -> DataFrame:
    label_col, profile_col, verdict_col = (
        unique_column_name(name, documents) for name in ("label", "own", "verdict")
    )
    text = to_valid_utf8("text")
    verdict = col(verdict_col)
    profiles_df = profiles.lookup.table.select(
        col("lang").alias(label_col), struct("*").alias(profile_col)
    )
    labelled_df = documents.withColumn(label_col, to_valid_utf8("lang"))
    df = replace(profiles.lookup, table=profiles_df).join_to(labelled_df, [label_col])
    score_joined = partial(_score_joined_profiles, tolerance=tolerance)
    df = df.withColumn(
        verdict_col,
        compute_struct(
            [text, col(label_col), col(profile_col)], score_joined, _INTERIM_SCHEMA
        ),
    )
    df = stage(df.drop(label_col, profile_col), "zstd")

    is_resolved = verdict["kept"] | verdict["base_failed"]
    unmatched_df = df.where(~is_resolved)
    for block in profiles.blocks():
        score_block = partial(_score_profile_block, profiles=block, tolerance=tolerance)
        rescored_df = unmatched_df.withColumn(
            verdict_col, compute_struct([text, verdict], score_block, _INTERIM_SCHEMA)
        )
        previous_df = unmatched_df
        unmatched_df = stage(rescored_df, "zstd")
        release(previous_df)
    scored_df = df.where(is_resolved).union(unmatched_df)
    return scored_df.withColumns(
        {name: verdict[name] for name in _RESULT_SCHEMA.names}
    ).drop(verdict_col)


def _assess_batch(
    strings: pa.Array,
    langs: pa.Array,
    profiles: dict[str, LanguageProfile],
    tolerance: Tolerance,
) -> dict:
    verdicts = _score_labelled_profiles(strings, langs, profiles, tolerance)
    if not profiles:
        return _nan_to_null(verdicts | {"kept": ~verdicts["base_failed"]})
    unmatched_rows = np.flatnonzero(~verdicts["kept"] & ~verdicts["base_failed"])
    _update_best_profile(strings, unmatched_rows, profiles, tolerance, verdicts)
    return _nan_to_null(verdicts)


def _score_joined_profiles(
    strings: pa.Array, langs: pa.Array, own: pa.Array, tolerance: Tolerance
) -> dict:
    distinct_profiles = own.take(pc.index_in(pc.unique(langs), langs)).drop_null()
    return _nan_to_null(
        _score_labelled_profiles(
            strings, langs, _rows_to_profiles(distinct_profiles.to_pylist()), tolerance
        )
    )


def _score_profile_block(
    strings: pa.Array,
    so_far: pa.Array,
    profiles: dict[str, LanguageProfile],
    tolerance: Tolerance,
) -> dict:
    columns = (
        field.to_numpy(zero_copy_only=False, writable=True)
        for field in so_far.flatten()
    )
    verdicts = dict(zip(_INTERIM_SCHEMA.names, columns))
    _update_best_profile(
        strings, np.arange(len(strings)), profiles, tolerance, verdicts
    )
    return _nan_to_null(verdicts)


def _score_labelled_profiles(
    strings: pa.Array,
    langs: pa.Array,
    profiles: dict[str, LanguageProfile],
    tolerance: Tolerance,
) -> dict:
    """Score each text against its language's profile, if any, and return intermediate verdicts."""
    labels = langs.to_numpy(zero_copy_only=False)
    verdicts = {
        **compute_text_statistics(Texts.of(strings)),
        "kept": np.zeros(len(labels), bool),
        "profile": np.full(len(labels), None),
        "class_distance": np.full(len(labels), np.nan),
        "word_distance": np.full(len(labels), np.nan),
        "excess": np.full(len(labels), np.inf),
    }
    for lang in profiles.keys() & set(labels):
        rows = np.flatnonzero(labels == lang)
        _update_best_profile(strings, rows, {lang: profiles[lang]}, tolerance, verdicts)
    return verdicts


def _update_best_profile(
    strings: pa.Array,
    rows: np.ndarray,
    profiles: dict[str, LanguageProfile],
    tolerance: Tolerance,
    verdicts: dict,
) -> None:
    """Score `rows` against `profiles` and update `verdicts` in place with each row's best match."""
    features = _MakeUp.of(Texts.of(strings.take(rows)))
    for name in profiles if len(rows) else ():
        distances, excess = features.distances(profiles[name], tolerance)
        is_better = excess < verdicts["excess"][rows]
        improved_rows = rows[is_better]
        verdicts["excess"][improved_rows], verdicts["profile"][improved_rows] = (
            excess[is_better],
            name,
        )
        (
            verdicts["class_distance"][improved_rows],
            verdicts["word_distance"][improved_rows],
        ) = distances[:, is_better]
    verdicts["kept"] = ~verdicts["base_failed"] & (verdicts["excess"] <= 0)


def _nan_to_null(verdicts: dict) -> dict:
    distance_cols = ("class_distance", "word_distance")
    return verdicts | {
        name: pa.array(verdicts[name], from_pandas=True) for name in distance_cols
    }


class _MakeUp(NamedTuple):
    """Features of a batch of texts: character class counts, words and word hashes."""

    classes: np.ndarray
    words: Spans
    word_hashes: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_MakeUp":
        classes = texts.classes()
        words = texts.tokens(classes)
        return cls(_class_counts(texts, classes), words, words.hashes())

    def distances(
        self, profile: LanguageProfile, tolerance: Tolerance
    ) -> tuple[np.ndarray, ...]:
        """Return the class and word distances, and each text's largest excess over tolerance."""
        class_shares = [profile.classes.get(name, 0.0) for name in CLASS_NAMES]
        word_shares = [*profile.words.values(), max(1 - sum(profile.words.values()), 0)]
        checks = (
            (
                self.classes,
                class_shares,
                tolerance.class_distance,
                tolerance.min_characters,
            ),
            (
                self._word_counts(profile),
                word_shares,
                tolerance.word_distance,
                tolerance.min_words,
            ),
        )
        distances = []
        excess = np.full(len(self.classes), -1.0)
        for counts, shares, threshold, min_length in checks:
            length = counts.sum(axis=1)
            distance = jensen_shannon_distance(counts, np.array(shares))
            distances.append(np.where(length >= max(min_length, 1), distance, np.nan))
            excess = np.fmax(
                excess,
                distances[-1] ** 2
                - threshold**2
                - _sampling_noise_bound(len(shares), length),
            )
        return np.stack(distances), excess

    def _word_counts(self, profile: LanguageProfile) -> np.ndarray:
        common_tokens = Texts.of(pa.array(list(profile.words), pa.string())).tokens()
        index = HashIndex(common_tokens.hashes(), parent_indices(common_tokens.bounds))
        positions, bins = index.pairs(*index.find(self.word_hashes))
        num_rows = len(self.classes)
        num_bins = len(profile.words) + 1
        flat_indices = (
            parent_indices(np.searchsorted(positions, self.words.bounds)) * num_bins
            + bins
        )
        counts = np.bincount(flat_indices, minlength=num_rows * num_bins).reshape(
            num_rows, num_bins
        )
        counts[:, -1] = np.diff(self.words.bounds) - counts.sum(axis=1)
        return counts


def _sampling_noise_bound(bins: int, length: np.ndarray) -> np.ndarray:
    """Return a squared distance that sampling noise alone rarely exceeds at this sample length.

    For a sample drawn from the profile, the squared distance is a chi-squared variable divided by
    `8 ln 2` times the length. The bound is its mean plus four standard deviations.
    """
    return (bins - 1 + 4 * np.sqrt(2 * (bins - 1))) / (
        8 * np.log(2) * np.maximum(length, 1)
    )


def _class_counts(texts: Texts, classes: np.ndarray) -> np.ndarray:
    num_bins = len(CLASS_NAMES) + 1
    byte_bins = np.where(texts.starts_character(), classes, np.uint8(num_bins - 1))
    counts = [
        np.bincount(text, minlength=num_bins)
        for text in np.split(byte_bins, texts.offsets[1:])
    ]
    return np.stack(counts)[:-1, :-1]


def _aggregate_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partially aggregate counts within a task, flushing whenever the buffer exceeds its limit."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            buffer += _count_by_language(batch[chunk])
            if sum(map(len, buffer)) > _TALLIES_HELD:
                yield from _sum_counts(buffer)
                buffer = []
    yield from _sum_counts(buffer)


def _sum_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    groups = pa.Table.from_batches(partial_counts, _COUNT_SCHEMA).group_by(
        _COUNT_SCHEMA.names[:-1], False
    )
    summed = groups.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})
    return summed.select(_COUNT_SCHEMA.names).to_batches()


def _count_by_language(documents: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = Texts.of(documents["text"]).words()
    documents = documents.filter(
        ~fails_base_rules(np.diff(words.bounds), count_repeated_words(words))
    )
    for lang in pc.unique(documents["lang"]):
        texts = Texts.of(documents["text"].filter(pc.equal(documents["lang"], lang)))
        classes = texts.classes()
        word, count = pc.value_counts(texts.tokens(classes).strings()).flatten()
        class_counts = _class_counts(texts, classes)
        shares = np.rint(
            _SHARE_BINS * class_counts / class_counts.sum(axis=1, keepdims=True)
        ).ravel()
        class_ids = np.tile(np.arange(len(CLASS_NAMES)), len(class_counts))
        for columns in (
            {"word": word, "count": count},
            {"class": class_ids, "share": shares, "count": np.ones_like(class_ids)},
        ):
            num_rows = len(columns["count"])
            columns["lang"] = pa.repeat(lang, num_rows)
            null_columns = {
                field.name: pa.nulls(num_rows, field.type) for field in _COUNT_SCHEMA
            }
            yield pa.record_batch(null_columns | columns, schema=_COUNT_SCHEMA)

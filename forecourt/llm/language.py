"""Language identification with a byte-level recurrent network.

Each text is split into windows, and the network predicts language probabilities for every byte.
Document probabilities are the mean over letter bytes only, so digits, markup and whitespace
provide context but are excluded from the mean.

To support rejection, the network can learn an extra "other" class from random letters. It absorbs
the probability of gibberish and unseen scripts, which would otherwise go to the known languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_instr,
    substring,
)

from forecourt.functions.draws import hash_to_uniform
from forecourt.llm.arrays import (
    sizes_to_bounds,
    parent_indices,
    concat_ranges,
    run_bounds,
)
from forecourt.llm.batches import compute_struct, to_valid_utf8, with_computed_columns
from forecourt.llm.gru import (
    PAD,
    Adam,
    Weights,
    predict_probabilities,
    compute_loss_and_gradient,
)
from forecourt.llm.texts import UPPER, Texts
from forecourt.operators import ordering
from forecourt.operators.lookup import Lookup

UNDETERMINED = "und"

_WINDOW_BATCH_SIZE = 512
_EXCERPT_CHARACTERS = 512
_LETTER = r"\p{L}"

_PREDICTION_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    Attributes:
        sample_rows: maximum number of training documents, split evenly across languages with at
            least one each. Each document contributes an excerpt of at most 512 characters.
        window: sequence length in bytes, for both training and inference.
        hidden, embedded: hidden state size per direction, and byte embedding size.
        steps, batch, learning_rate: number of Adam steps, windows per step, and initial rate.
        other_windows: number of extra random-letter windows per step, used to train the "other"
            class. 0 disables that class.
    """

    sample_rows: int = 8000
    window: int = 128
    hidden: int = 12
    embedded: int = 8
    steps: int = 300
    batch: int = 32
    learning_rate: float = 0.03
    seed: int = 0
    other_windows: int = 0


class LanguageModel(NamedTuple):
    """A trained network and the language of each label. Any extra label is the "other" class."""

    languages: tuple[str, ...]
    weights: Weights
    window: int

    def predict(self, strings: pa.Array) -> dict:
        """Compute the `identify_languages` output columns for a batch of texts."""
        windows = _Windows.of(Texts.of(strings), self.window)
        totals = np.zeros((len(strings), self.weights.output.shape[1] + 1))
        for batch, probabilities in self._probabilities(windows):
            sums = np.einsum(
                "plw,wp->wl", probabilities, windows.is_letter[batch].astype("f")
            )
            np.add.at(totals[:, 1:], windows.owners[batch], sums)
        lang_totals = totals[:, : len(self.languages) + 1]
        return {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                lang_totals.argmax(axis=1)
            ),
            "score": lang_totals.max(axis=1) / np.maximum(totals.sum(axis=1), 0.5),
        }

    def spans(self, strings: pa.Array) -> dict:
        """Compute the `segment_languages` output column for a batch of texts."""
        windows = _Windows.of(Texts.of(strings), self.window)
        labels = np.zeros(windows.symbols.shape, np.int32)
        for batch, probabilities in self._probabilities(windows):
            labels[batch] = (probabilities.argmax(axis=1).T + 1) % (
                len(self.languages) + 1
            )
        # Label each letter by its first byte so that spans never split a multi-byte character.
        window_idx, position = np.nonzero(
            windows.is_letter & ((windows.symbols & 0xC0) != 0x80)
        )
        text_idx = windows.owners[window_idx]
        label = labels[window_idx, position]
        start = (
            window_idx - np.searchsorted(windows.owners, text_idx)
        ) * self.window + position
        end = start + np.digitize(
            windows.symbols[window_idx, position], [0, 0xC0, 0xE0, 0xF0]
        )
        runs = run_bounds(text_idx * (len(self.languages) + 1) + label)
        first, last = runs[:-1], runs[1:] - 1
        names = pa.array([UNDETERMINED, *self.languages]).take(label[first])
        spans = pa.StructArray.from_arrays(
            [start[first], end[last], names], fields=list(_SPAN_TYPE)
        )
        bounds = np.searchsorted(text_idx[first], np.arange(len(strings) + 1))
        return {"spans": pa.ListArray.from_arrays(bounds, spans)}

    def _probabilities(self, windows: "_Windows") -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(
            0, len(windows.symbols) if self.languages else 0, _WINDOW_BATCH_SIZE
        ):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            yield batch, predict_probabilities(self.weights, windows.symbols[batch].T)


def train_language_model(
    labeled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on a seeded, bounded-size sample of the `text` and `lang` columns.

    Rows with no language or no letters are skipped, and duplicate rows count once. The model does
    not depend on row order or partitioning.
    """
    sample = _sample_excerpts(labeled_df, config).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("place", "ascending")])
    encoded = sample["lang"].combine_chunks().dictionary_encode()
    languages = tuple(encoded.dictionary.to_pylist())
    rng = np.random.default_rng(config.seed)
    num_labels = len(languages) + bool(config.other_windows)
    weights = Weights.random(num_labels, config.hidden, config.embedded, rng)
    if num_labels > 1:
        windows = _Windows.of(
            Texts.of(sample["excerpt"].combine_chunks()), config.window
        )
        _fit(weights, windows, encoded.indices.to_numpy()[windows.owners], config, rng)
    return LanguageModel(languages, weights, config.window)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, using only the full text.

    Text that is null or has no letters gets `und` with score 0, as does all text if the model has
    no languages. Ties go to the language that sorts first. Rows are scored independently, empty
    input gives empty output, and existing columns with either name are replaced.
    """
    return with_computed_columns(
        documents, [to_valid_utf8(text)], model.predict, _PREDICTION_SCHEMA
    )


def segment_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `spans`: runs of same-language letters, with `start`/`end` byte offsets and `lang`."""
    schema = pa.schema({"spans": pa.list_(_SPAN_TYPE)})
    return with_computed_columns(documents, [to_valid_utf8(text)], model.spans, schema)


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose `text` scores above `min_score`, leaving all columns unchanged.

    The default threshold accepts text that is evenly split between two known languages. A model
    with no languages has no basis for rejecting text, so it keeps every row that has a letter.

    Train the model with `other_windows`. Otherwise all probability goes to the known languages, so
    with only one or two of them no score falls below 0.5.
    """
    if not model.languages:
        return documents.where(to_valid_utf8("text").rlike(_LETTER))
    score = compute_struct([to_valid_utf8("text")], model.predict, _PREDICTION_SCHEMA)[
        "score"
    ]
    return documents.where(score > min_score)


def _sample_excerpts(labeled_df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample excerpts stratified by language, prefiltering so few extra rows are shuffled."""
    valid_df = labeled_df.select(to_valid_utf8("lang"), to_valid_utf8("text"))
    valid_df = valid_df.where(isnotnull("lang") & col("text").rlike(_LETTER))
    sample_key = hash_to_uniform(lit(f"language:{config.seed}"), col("text"))
    counts = Lookup.of(
        valid_df.groupBy("lang").agg(approx_count_distinct(sample_key).alias("texts"))
    )
    quota = max(config.sample_rows // max(counts.rows, 1), 1)

    candidates = counts.join_to(valid_df, ["lang"]).where(
        sample_key * col("texts") < 2 * quota + 30
    )
    first_letter = regexp_instr("text", lit(_LETTER))
    offset_limit = greatest(length("text") - first_letter - _EXCERPT_CHARACTERS, lit(1))
    excerpt = substring(
        "text", first_letter + pmod(F.hash("text"), offset_limit), _EXCERPT_CHARACTERS
    )
    excerpts = candidates.select(
        "lang", sample_key.alias("draw"), excerpt.alias("excerpt")
    ).distinct()
    return ordering.top_per_group(excerpts, ["lang"], ["draw", "excerpt"], quota)


def _fit(
    weights: Weights,
    windows: "_Windows",
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Train on windows sorted by label, oversampling rare languages."""
    label_bounds = run_bounds(labels)
    optimizer = Adam(weights)
    sampling_weights = np.sqrt(np.diff(label_bounds))
    position = np.arange(config.window)[:, None]
    for step in range(config.steps):
        sampled_labels = rng.choice(
            len(sampling_weights),
            (2, config.batch),
            p=sampling_weights / sampling_weights.sum(),
        )
        window_pairs = rng.integers(
            label_bounds[sampled_labels], label_bounds[sampled_labels + 1]
        )
        # Augmentation: one window in four is spliced with another, and one in four is truncated.
        splice_at, end = rng.integers(1, 4 * config.window, (2, config.batch))
        window_idx = np.where(position < splice_at, window_pairs[0], window_pairs[1])
        symbols = np.where(position < end, windows.symbols[window_idx, position], PAD)
        loss_mask = (windows.is_letter[window_idx, position] & (position < end)).astype(
            "f"
        )
        batch = symbols, labels[window_idx], loss_mask
        if config.other_windows:
            noise = _random_letter_windows(
                symbols, loss_mask, len(sampling_weights), config.other_windows, rng
            )
            batch = map(np.hstack, zip(batch, noise))
        symbols, targets, loss_mask = batch
        _, gradient = compute_loss_and_gradient(
            weights, symbols, targets, loss_mask / (loss_mask.sum() + 1)
        )
        optimizer.step(gradient, config.learning_rate * (1 - step / config.steps))


def _random_letter_windows(
    symbols: np.ndarray,
    loss_mask: np.ndarray,
    label: int,
    count: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, ...]:
    """Sample windows, randomize their letters, and return their symbols, labels and loss mask.

    Windows alternate between letters from a to z and non-ASCII bytes that simulate other scripts.
    """
    indices = rng.integers(symbols.shape[1], size=count)
    low, high = np.array([[ord("a"), ord("z") + 1], [0x80, 0xF5]])[
        np.arange(count) % 2
    ].T
    random_bytes = rng.integers(low, high, (len(symbols), count))
    noise = np.where(loss_mask[:, indices] > 0, random_bytes, symbols[:, indices])
    return noise, np.full(noise.shape, label), loss_mask[:, indices]


class _Windows(NamedTuple):
    """Fixed-length byte windows. Each text starts a new window, and its last window is padded."""

    symbols: np.ndarray
    is_letter: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: Texts, window: int) -> "_Windows":
        sizes = np.diff(texts.offsets)
        counts = -(-sizes // window)
        bounds = sizes_to_bounds(counts)
        is_text = np.ones(bounds[-1] * window, bool)
        is_text[
            concat_ranges(bounds[:-1] * window + sizes, counts * window - sizes)
        ] = False
        symbols = np.full(len(is_text), PAD, np.int16)
        is_letter = np.zeros_like(is_text)
        symbols[is_text], is_letter[is_text] = texts.data, texts.classes() <= UPPER
        return cls(
            symbols.reshape(-1, window),
            is_letter.reshape(-1, window),
            parent_indices(bounds),
        )

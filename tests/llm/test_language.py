"""Tests for GRU gradients and language identification on unseen text."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from forecourt.llm import gru, jobs
from forecourt.llm.language import (
    TrainingConfig,
    identify_languages,
    filter_by_language_score,
    segment_languages,
    train_language_model,
)
from tests.helpers import column, physical_plan, records
from tests.llm import made_up

FAST_TRAINING = TrainingConfig(sample_rows=60, steps=5)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(made_up.table(spark, "documents", made_up.corpus(40)))


def predictions(spark, model, texts) -> list[tuple]:
    predictions_df = identify_languages(made_up.documents(spark, texts), model)
    return [
        row[1:]
        for row in sorted(
            predictions_df.select("doc_id", "lang_pred", "score").collect()
        )
    ]


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(param.astype(float) for param in gru.Weights.random(3, 4, 2, rng))
    )
    batch = (
        rng.choice([1, 2, gru.PAD], (6, 5)),
        rng.integers(3, size=(6, 5)),
        rng.random((6, 5)),
    )
    _, gradients = gru.compute_loss_and_gradient(weights, *batch)
    for name, gradient in gradients._asdict().items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            gru.compute_loss_and_gradient(
                weights._replace(**{name: getattr(weights, name) + step}), *batch
            )[0]
            for step in (perturbation, -perturbation)
        )
        assert (gradient * perturbation).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_predictions_use_bidirectional_context():
    weights = gru.Weights.random(2, 4, 2, np.random.default_rng(0))
    middle_probs = gru.predict_probabilities(
        weights, np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9]])
    )[1]
    assert (
        middle_probs.sum(axis=0) == pytest.approx(1) and len(set(middle_probs[0])) == 3
    )


def test_classifies_unseen_short_texts(spark, model):
    langs = list(made_up.LANGUAGES) * 50
    texts = [
        made_up.generate_text(f"unseen {i}", 4, lang) for i, lang in enumerate(langs)
    ]
    assert [lang for lang, _ in predictions(spark, model, texts)] == langs


def test_score_aggregates_over_entire_text(spark, model):
    prefix = made_up.generate_text(1, 10_000, "aa")
    body = made_up.generate_text(2, 30_000, "bb")
    ((lang, score),) = predictions(spark, model, [f"{prefix} {body}"])
    assert lang == "bb" and 0.7 < score < 0.85


def test_score_filter_keeps_bilingual_and_drops_trilingual_text(spark, model):
    segments = [
        made_up.generate_text(0, 2000, lang).encode()[:6000]
        for lang in made_up.LANGUAGES
    ]
    texts = [b" ".join(segments[:count]).decode(errors="ignore") for count in (1, 2, 3)]
    filtered_df = filter_by_language_score(made_up.documents(spark, texts), model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]


def test_spans_mark_language_boundaries(spark, model):
    first = made_up.generate_text(1, 50, "cc")
    second = made_up.generate_text(2, 50, "aa")
    docs_df = made_up.documents(spark, [None, f"{first} {second}", "1 é!"])
    spans = column(segment_languages(docs_df, model), "spans", by="doc_id")
    assert spans[0] == [] and spans[2][0][:2] == (2, 4)
    assert [span.lang for span in spans[1]] == ["cc", "aa"]
    assert spans[1][1].start == pytest.approx(len(first.encode()), abs=10)


def test_handles_edge_case_texts_duplicates_and_extra_columns(spark, model):
    actual = predictions(spark, model, made_up.EDGE_CASE_TEXTS * 2)
    for text, (lang, score), duplicate_pred in zip(
        made_up.EDGE_CASE_TEXTS, actual, actual[len(actual) // 2 :]
    ):
        assert (
            (lang in model.languages)
            == (0 < score <= 1)
            == any(map(str.isalpha, text or ""))
        )
        assert duplicate_pred == (lang, pytest.approx(score, abs=1e-6))

    docs_df = made_up.with_extra_columns(
        made_up.documents(spark, [made_up.generate_text(0), "42", None]), "score"
    )
    predictions_df = identify_languages(docs_df, model)
    assert made_up.extra_columns_preserved(records(predictions_df))
    assert (
        physical_plan(predictions_df.where("score > 0.5")).count("ArrowEvalPython") == 1
    )
    assert records(filter_by_language_score(docs_df, model)) == records(
        docs_df.where("doc_id = 0")
    )
    assert not identify_languages(docs_df.limit(0), model).collect()


def test_training_ignores_row_order_duplicates_and_invalid_rows(spark):
    rows = made_up.corpus(40)
    noisy_rows = [
        *rows[::-1],
        *rows[:9],
        (1, "no label"),
        (2, None, "xx"),
        (3, "123", "yy"),
    ]
    clean_model = train_language_model(
        made_up.table(spark, "documents", rows).coalesce(1), FAST_TRAINING
    )
    noisy_model = train_language_model(
        made_up.table(spark, "documents", noisy_rows).repartition(5), FAST_TRAINING
    )
    assert clean_model.languages == noisy_model.languages == ("aa", "bb", "cc")
    assert all(map(np.array_equal, clean_model.weights, noisy_model.weights))


def test_training_handles_zero_or_one_language(spark):
    docs_df = made_up.table(spark, "documents", made_up.corpus(2))
    empty_model, monolingual_model = (
        train_language_model(docs_df.where(col("lang") == lang))
        for lang in ("zz", "bb")
    )
    assert predictions(spark, empty_model, ["word"]) == [("und", 0.0)]
    assert predictions(spark, monolingual_model, ["word", "7"]) == [
        ("bb", 1.0),
        ("und", 0.0),
    ]


def test_job_excludes_held_out_labels_from_training(spark, tmp_path):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(60)
    }
    rows = [
        (doc_id, text, "xx" if held_out[doc_id] else lang)
        for doc_id, text, lang, _ in made_up.corpus(20)
    ]
    actual = records(
        jobs.predict_languages(
            spark, made_up.write_data_folder(tmp_path, documents=rows)
        )
    )
    assert {row["doc_id"]: row["held_out"] for row in actual} == held_out
    assert {row["lang_pred"] for row in actual} == set(made_up.LANGUAGES)


def test_held_out_accuracy_on_sample_data(spark, samples):
    docs = made_up.sample_rows(samples / "sf0.01", "documents")
    labels = {row["doc_id"]: row["lang"] for row in docs}
    held_out_rows = (
        jobs.predict_languages(spark, str(samples / "sf0.01"))
        .where("held_out")
        .collect()
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows]) >= 0.99
    )

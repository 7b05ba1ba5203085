"""Tests for exact text statistics and profile-based quality filtering on synthetic documents."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from forecourt.llm import jobs, quality
from forecourt.llm.quality import fit_profiles, jensen_shannon_distance, assess_quality
from forecourt.llm.text_statistics import compute_text_statistics
from forecourt.llm.texts import Texts
from tests.helpers import records
from tests.llm import made_up

TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a ", "b ", "A\t", "é#", "<|", "\n", "\n", "\r", " ", "🙂 "]
)


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_profiles(made_up.table(spark, "documents", made_up.corpus(30)))


def reference_counts(text: str) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "base_failed": len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words),
    }


def run_quality_check(spark, profiles, rows) -> list[dict]:
    docs_df = made_up.table(
        spark, "documents", [(i, *row) for i, row in enumerate(rows)]
    )
    return sorted(
        records(assess_quality(docs_df, profiles)), key=lambda row: row["doc_id"]
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=60).map("".join),
        min_size=1,
        max_size=5,
    )
)
@example(made_up.EDGE_CASE_TEXTS)
@example(
    [
        " ".join(["a b c d e"] * 2 + [f"w{n}" for n in range(count)])
        for count in (39, 40)
    ]
)
def test_text_statistics_match_reference(texts):
    actual = pa.table(
        compute_text_statistics(Texts.of(pa.array(texts, pa.string())))
    ).to_pylist()
    assert actual == [reference_counts(text or "") for text in texts]


def test_jensen_shannon_distance():
    actual = jensen_shannon_distance(
        np.array([[3, 3, 0], [0, 0, 7], [5, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert actual == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_profiles_include_every_valid_document(spark, monkeypatch):
    monkeypatch.setattr(quality, "_TALLIES_HELD", 10)
    clean_rows = made_up.corpus(20)
    rows = [
        *clean_rows,
        (1, "spam " * 5000, "aa"),
        (2, None, "aa"),
        (3, made_up.generate_text(3)),
    ]
    rows += [(4, made_up.generate_text(4), "rare")]
    fitted_profiles = fit_profiles(
        made_up.table(spark, "documents", rows).repartition(3), common_words=8
    )
    assert list(fitted_profiles) == list(made_up.LANGUAGES)
    for lang, profile in fitted_profiles.items():
        texts = [text for _, text, label, _ in clean_rows if label == lang]
        counts = Counter(re.findall(r"\w+", " ".join(texts).lower()))
        top_words = sorted(counts, key=lambda word: (-counts[word], word))[:8]
        assert list(profile.words) == top_words
        assert profile.words == {
            word: counts[word] / counts.total() for word in top_words
        }
        space_ratios = sorted(text.count(" ") / len(text) for text in texts)
        assert profile.classes["space"] == pytest.approx(space_ratios[9], abs=1 / 4000)


def test_rejects_low_quality_text_and_retains_prose_of_any_length(spark, profiles):
    words = made_up.words("junk", 200)
    low_quality_texts = [
        " ".join(words).upper(),
        " ".join(f"{word}$$$" for word in words),
        " ".join(word for word in words if len(word) > 3),
        " ".join(str(i * 7919) for i in range(200)),
        made_up.generate_text("start", 2000)
        + " "
        + made_up.generate_text("rest", 20_000).upper(),
    ]
    rows = run_quality_check(
        spark, profiles, [(text, "aa") for text in low_quality_texts]
    )
    assert [(row["base_failed"], row["kept"]) for row in rows] == [
        (False, False)
    ] * len(low_quality_texts)

    lengths = [10, 12, 20, 50, 60, 100, 300] * 20 + [30_000]
    clean_rows = [
        (made_up.generate_text(f"new {i}", length, "bb"), "bb")
        for i, length in enumerate(lengths)
    ]
    assert all(row["kept"] for row in run_quality_check(spark, profiles, clean_rows))


def test_short_texts_skip_distance_checks(spark, profiles):
    (row,) = run_quality_check(spark, profiles, [("A B C D E F G H I J", "aa")])
    assert (row["kept"], row["class_distance"], row["word_distance"]) == (
        True,
        None,
        None,
    )


def test_handles_null_incorrect_and_unknown_labels(spark, profiles):
    text = made_up.generate_text("unseen", 300, "cc")
    rows = run_quality_check(
        spark,
        profiles,
        [(text, None), (text, "aa"), (text.upper(), None), (text, "zz")],
    )
    assert [row["kept"] for row in rows] == [True, True, False, True]
    assert [rows[i]["profile"] for i in (0, 1, 3)] == ["cc", "cc", "cc"]


def test_rejects_low_quality_text_when_label_has_no_profile(spark, profiles):
    words = made_up.words("junk", 200)
    low_quality_texts = [
        " ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(w for w in words if len(w) > 3),
    ]
    rows = run_quality_check(
        spark, profiles, [(text, "zz") for text in low_quality_texts]
    )
    assert [(row["base_failed"], row["kept"]) for row in rows] == [
        (False, False)
    ] * len(low_quality_texts)


def test_rare_language_profile_is_unaffected_by_skew(spark):
    rows = [(i, made_up.generate_text(i, lang="cc"), "cc") for i in range(5)]
    small_df = made_up.table(spark, "documents", rows)
    large_df = made_up.table(
        spark, "documents", [(9, made_up.generate_text(9, 12), "aa")] * 60_000
    )
    fitted_profiles = fit_profiles(small_df.union(large_df))
    assert (
        list(fitted_profiles) == ["aa", "cc"]
        and fitted_profiles["cc"] == fit_profiles(small_df)["cc"]
    )


def test_results_do_not_depend_on_profile_block_size(
    spark, profiles, at_any_size, monkeypatch
):
    texts = [made_up.generate_text("unseen", 200, lang) for lang in made_up.LANGUAGES]
    texts += [texts[0].upper(), "A B C D E F G H I J", None]
    rows = [(text, lang) for text in texts for lang in ("aa", "cc", "zz", None)]
    expected = run_quality_check(spark, profiles, rows)
    monkeypatch.setattr(quality, "_PROFILES_PER_BLOCK", 2)
    assert [list(block) for block in profiles.blocks()] == [["aa", "bb"], ["cc"]]
    assert run_quality_check(spark, profiles, rows) == expected


def test_handles_edge_case_rows_extra_columns_and_empty_tables(spark, profiles):
    docs_df = made_up.table(
        spark, "documents", [(None, text, "aa") for text in made_up.EDGE_CASE_TEXTS] * 2
    )
    actual = records(
        assess_quality(made_up.with_extra_columns(docs_df, "kept", "n_words"), profiles)
    )
    assert len(actual) == 2 * len(
        made_up.EDGE_CASE_TEXTS
    ) and made_up.extra_columns_preserved(actual)
    assert not any(row["kept"] for row in actual)
    assert fit_profiles(docs_df) == fit_profiles(docs_df.limit(0)) == {}
    assert not assess_quality(docs_df.limit(0), profiles).collect()
    assert run_quality_check(spark, {}, [(made_up.generate_text(0), None)])[0]["kept"]


def test_job_output_agrees_with_sample_labels(spark, samples):
    labels = made_up.sample_rows(samples / "sf0.1", "labels")
    results = records(jobs.assess_document_quality(spark, str(samples / "sf0.1")))
    results_by_id = {row["doc_id"]: row for row in results}

    def compute_retention_rate(label):
        rows = [
            results_by_id[row["doc_id"]] for row in labels if row["quality"] == label
        ]
        return np.mean([row["kept"] for row in rows if not row["base_failed"]])

    assert compute_retention_rate(1) >= 0.99 and compute_retention_rate(0) <= 0.1

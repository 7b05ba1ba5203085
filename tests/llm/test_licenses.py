"""Tests that license notices are detected at any offset and distinguished from similar licenses."""

import random

import pytest

from forecourt.errors import SetupError
from forecourt.llm import jobs
from forecourt.llm.license_templates import (
    PERMISSIVE,
    Template,
    build_standard_templates,
)
from forecourt.llm.licenses import bands_needed, scan_licenses
from tests.helpers import column, records
from tests.llm import made_up


def run_license_scan(spark, texts, *args, **kwargs) -> list[dict]:
    result_df = scan_licenses(made_up.documents(spark, texts), *args, **kwargs)
    return sorted(records(result_df), key=lambda row: row["doc_id"])


def shingles(words: list[str]) -> set[tuple]:
    return set(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize("jaccard", [0.1, 0.25, 0.6])
def test_band_count_is_minimal_for_target_miss_rate(jaccard):
    bands = bands_needed(jaccard, 1e-6)
    assert (1 - jaccard**2) ** bands <= 1e-6 < (1 - jaccard**2) ** (bands - 1)


def test_identifies_every_standard_template_at_any_offset(spark):
    cases = [
        (template, padding_words)
        for template in build_standard_templates()
        for padding_words in (0, 1, 7, 33)
    ]
    texts = [
        f"{made_up.generate_text(0, padding_words, 'bb')}\n{template.text.upper()}.\n{made_up.generate_text(1, padding_words)}"
        for template, padding_words in cases
    ]
    for (template, _), row in zip(cases, run_license_scan(spark, texts), strict=True):
        (match,) = row["matches"]
        assert (row["licenses"], row["terms"]) == ([template.license], template.terms)
        assert (
            row["text"].encode()[match["start"] : match["end"]].decode()
            == template.text.upper()
        )
        assert match["containment"] == 1


def test_scan_matches_brute_force_on_edited_notices(spark):
    rng = random.Random(6)
    notices = [
        [f"t{size}w{pos}" for pos in range(size)]
        for size in (3, 9, 14, 27, 53, 150, 600)
    ]
    texts, expected = [], []
    for seed in range(400):
        words = list(notice := rng.choice(notices))
        for _ in range(rng.randint(0, 1 + len(words) // 9)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["changed"]
        containment = len(shingles(words) & shingles(notice)) / len(shingles(notice))
        expected.append([(notice[0], containment)] if containment >= 0.8 else [])
        texts.append(
            " ".join([*made_up.words(seed, rng.randint(0, 700)), *words, "end"])
        )

    templates = [Template(words[0], PERMISSIVE, " ".join(words)) for words in notices]
    rows = run_license_scan(spark, texts, templates)
    assert [
        [(m["license"], m["containment"]) for m in row["matches"]] for row in rows
    ] == expected
    assert 100 < sum(map(bool, expected)) < 350


def test_multiple_notices_resolve_to_most_restrictive_terms(spark):
    long_text = made_up.generate_text("long", 60_000)
    text = f"Released under the MIT License. {long_text} All rights reserved. All rights reserved."
    (row,) = run_license_scan(spark, [text])
    assert row["licenses"] == ["LicenseRef-all-rights-reserved", "MIT"]
    assert row["terms"] == "restricted" and len(row["matches"]) == 3


def test_returns_no_matches_without_notices_or_templates(spark):
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        "At MIT, under the license desk.",
        "all rights",
        "reserved",
    ]
    assert {
        (*row["licenses"], row["terms"]) for row in run_license_scan(spark, texts)
    } == {(None,)}
    assert run_license_scan(spark, ["All rights reserved"], [])[0]["matches"] == []
    assert run_license_scan(spark, []) == []


def test_handles_ties_duplicates_and_extra_columns(spark):
    templates = [
        Template(name, PERMISSIVE, "do as you like") for name in ("first", "second")
    ]
    docs_df = made_up.table(spark, "documents", [(None, "Do as you like!")] * 2)
    actual = records(
        scan_licenses(
            made_up.with_extra_columns(docs_df, "matches", "terms"), templates
        )
    )
    assert [row["licenses"] for row in actual] == [["first"]] * 2
    assert made_up.extra_columns_preserved(actual)
    with pytest.raises(SetupError):
        scan_licenses(docs_df, [Template("short", PERMISSIVE, "two words")])


def test_job_matches_substring_search_on_sample_data(spark, samples):
    notices = {
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-all-rights-reserved",
        "MIT License": "MIT",
    }
    expected = {
        row["doc_id"]: sorted(
            license_id
            for notice, license_id in notices.items()
            if notice in row["text"]
        )
        for row in made_up.sample_rows(samples / "sf0.1", "documents")
    }
    result_df = jobs.scan_for_licenses(spark, str(samples / "sf0.1"))
    assert column(result_df, "licenses", by="doc_id") == expected

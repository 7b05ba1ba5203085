"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import hyperminhash, jobs, near_duplicates
from forecourt.llm.hyperminhash import (
    ShingleSets,
    compute_band_keys,
    choose_band_width,
    compute_registers,
)
from forecourt.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import assert_tables_equal, column, records
from tests.llm import made_up


def build_sketches(*texts: str) -> tuple[np.ndarray, np.ndarray]:
    shingle_sets = ShingleSets.of(pa.array(texts), 1)
    return compute_registers(shingle_sets), np.diff(shingle_sets.bounds)


def make_number_text(start: int, count: int) -> str:
    return " ".join(map(str, range(start, start + count)))


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return words


def test_register_encodes_leading_zeros_and_mantissa_of_bucket_minimum():
    shingle_sets = ShingleSets.of(pa.array([make_number_text(0, 300)]), 1)
    expected = [0] * 256
    for hash_value in sorted(shingle_sets.hashes.tolist(), reverse=True):
        bits = f"{hash_value:064b}"
        zeros = bits[8:].index("1")
        expected[int(bits[:8], 2)] = (zeros + 1) << 10 | int(
            bits[9 + zeros : 19 + zeros], 2
        )
    assert compute_registers(shingle_sets)[0].tolist() == expected


@pytest.mark.parametrize("size", [20, 400, 20_000])
def test_jaccard_estimate_is_unbiased(size):
    starts = [trial * 10**6 + shift for trial in range(20) for shift in (0, size // 4)]
    estimate, _ = hyperminhash.estimate_jaccard(
        *build_sketches(*(make_number_text(start, size) for start in starts))
    )
    assert np.diag(estimate, 1)[::2].mean() == pytest.approx(0.6, abs=0.025)


def test_jaccard_estimate_corrects_for_random_collisions():
    registers, sizes = build_sketches(
        *(make_number_text(i * 10**4, 3000) for i in range(120))
    )
    estimate, _ = hyperminhash.estimate_jaccard(registers, sizes)
    pairs = np.triu_indices(120, 1)
    collision_rate = (registers[:, None] == registers).mean(axis=2)[pairs].mean()
    assert collision_rate > 1e-4 and abs(estimate[pairs].mean()) < collision_rate / 5


@pytest.mark.parametrize("union", [10, 40, 1000])
def test_lsh_bands_match_pairs_at_threshold_with_few_false_positives(union):
    def compute_candidate_rate(intersection):
        size = (union + intersection) // 2
        starts = [
            trial * 10**4 + shift
            for trial in range(500)
            for shift in (0, size - intersection)
        ]
        registers, _ = build_sketches(
            *(make_number_text(start, size) for start in starts)
        )
        band_keys = compute_band_keys(registers, choose_band_width(0.8, 1e-5))
        return (band_keys[::2] == band_keys[1::2]).any(axis=1).mean()

    assert compute_candidate_rate(union * 8 // 10) == 1
    assert compute_candidate_rate(union * 2 // 10) < 0.02


def test_job_matches_reference_sql_on_sample_data(spark, samples):
    result_df = jobs.group_near_duplicates(spark, str(samples / "sf0.01"))
    expected = made_up.run_reference_sql(
        samples / "sf0.01", "documents", "near_duplicate_groups"
    )
    assert_tables_equal(result_df, expected)


def test_handles_edge_case_texts_transitive_matches_and_threshold_boundary(
    spark, tmp_path, at_any_size
):
    long_doc = made_up.words("long", 30_000)
    texts = [
        *(make_number_text(0, 24), make_number_text(0, 21)),
        *(make_number_text(100, 104), make_number_text(100, 88)),
        *(make_number_text(1000 + 6 * step, 104) for step in (3, 0, 5, 1, 4, 2)),
        *(
            "One two",
            "ONE\ttwo",
            "one two three",
            "É",
            "é",
            "a a a a a",
            "a " * 50,
            "a a a a",
        ),
        *(
            " ".join(long_doc),
            " ".join(long_doc[1000:]),
            " ".join(long_doc[:15_000] + long_doc[:14_999:-1]),
        ),
        *made_up.EDGE_CASE_TEXTS * 2,
    ]
    data_dir = made_up.write_data_folder(tmp_path, documents=enumerate(texts))
    actual = jobs.group_near_duplicates(spark, data_dir).toArrow()
    assert_tables_equal(
        actual,
        made_up.run_reference_sql(data_dir, "documents", "near_duplicate_groups"),
    )
    components = actual.sort_by("doc_id")["component_id"].to_pylist()
    assert components[:21] == [
        0,
        0,
        2,
        3,
        *[4] * 6,
        10,
        10,
        12,
        13,
        14,
        15,
        15,
        17,
        18,
        18,
        20,
    ]


def test_preserves_edges_when_large_bucket_spans_multiple_blocks(spark, tmp_path):
    rng = random.Random(3)
    base = made_up.words("base", 300)
    distant_variants = [apply_random_edits(base, 7, rng) for _ in range(60)]
    variants = [apply_random_edits(base, rng.randint(0, 2), rng) for _ in range(100)]
    variants += distant_variants + [
        apply_random_edits(words, 4, rng) for words in distant_variants
    ]
    rng.shuffle(variants)
    data_dir = made_up.write_data_folder(
        tmp_path, documents=enumerate(map(" ".join, [base, *variants]))
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected = made_up.run_reference_sql(data_dir, "documents", "near_duplicate_groups")
    assert_tables_equal(
        find_near_duplicates(docs_df, SimilarityConfig(0.85, block_documents=8)),
        expected,
    )


def test_matches_pairs_that_share_only_an_oversized_bucket(spark):
    # With one-word shingles, hundreds of shared words and narrow bands, few bands contain a rare word.
    rng = random.Random(5)
    shared_text = make_number_text(0, 2000)
    texts = [f"{shared_text} own{pair}" for pair in range(30)]
    texts += [f"{shared_text} own{pair} more{pair}" for pair in range(30)]
    doc_ids = rng.sample(range(60), 60)
    docs_df = made_up.table(spark, "documents", zip(doc_ids, texts))
    config = SimilarityConfig(
        2001 / 2002, shingle_words=1, miss_rate=1e-30, block_documents=4
    )
    actual = column(find_near_duplicates(docs_df, config), "component_id", by="doc_id")
    assert actual == {
        doc_ids[i]: min(doc_ids[i % 30], doc_ids[i % 30 + 30]) for i in range(60)
    }


def test_skips_cross_block_comparison_for_texts_sharing_only_boilerplate(
    spark, monkeypatch
):
    def spy_links(search, members, tile_by):
        member_counts.append(members.count())
        return original_links(search, members, tile_by)

    member_counts = []
    original_links = near_duplicates._Search._links
    monkeypatch.setattr(near_duplicates._Search, "_links", spy_links)
    texts = [
        f"{make_number_text(0, 200)} {make_number_text(1000 * i, 30)}"
        for i in range(1, 100)
    ]
    result_df = find_near_duplicates(
        made_up.documents(spark, texts), SimilarityConfig(block_documents=8)
    )
    assert (
        result_df.where("kept").count() == len(texts)
        and member_counts[0] > 0
        and member_counts[1:] == [0]
    )


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    text_a, text_b, text_c = (made_up.generate_text(seed) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, text_a + " more"),
        (9, text_b),
        (7, text_b),
        (8, text_c),
    ]
    docs_df = made_up.with_extra_columns(
        made_up.table(spark, "documents", rows), "kept", "root", "rows"
    )
    actual = set(find_near_duplicates(docs_df).drop("n_shingles").collect())
    assert actual == {
        (5, 5, True),
        (None, None, True),
        (9, 5, False),
        (7, 5, False),
        (8, 8, True),
    }

    deduplicated_df = drop_near_duplicates(docs_df)
    deduplicated_rows = records(deduplicated_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and made_up.extra_columns_preserved(deduplicated_rows)
    )
    assert sorted(str(row["doc_id"]) for row in deduplicated_rows) == ["5", "8", "None"]


def test_empty_input_returns_no_rows(spark):
    assert not drop_near_duplicates(made_up.documents(spark, [])).collect()

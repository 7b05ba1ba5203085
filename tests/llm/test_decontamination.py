"""Tests that benchmark leaks are detected in any arrangement without flagging clean documents."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import jobs
from forecourt.llm.arrays import mixed
from forecourt.llm.decontamination import LeakRule, drop_leaks, find_leaks, flag_leaks
from forecourt.llm.tiling import greedy_tiles
from tests.helpers import assert_tables_equal, column, physical_plan, records
from tests.llm import made_up

BENCHMARK_WORDS = [f"q{i}é" for i in range(40)]


def brute_force_tiles(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = list(pattern), list(text), []

    def get_match_length(pattern_pos, text_pos):
        pairs = [*zip(pattern[pattern_pos:], text[text_pos:]), (None, None)]
        return next(
            i for i, (left, right) in enumerate(pairs) if left is None or left != right
        )

    while pattern and text:
        starts = [
            (pattern_pos, text_pos)
            for pattern_pos in range(len(pattern))
            for text_pos in range(len(text))
        ]
        pattern_pos, text_pos = max(starts, key=lambda start: get_match_length(*start))
        if (size := get_match_length(pattern_pos, text_pos)) < min_match:
            break
        pattern[pattern_pos : pattern_pos + size] = text[text_pos : text_pos + size] = [
            None
        ] * size
        tiles.append((pattern_pos, text_pos, size))
    return tiles


def embed_in_text(*passages: list[str]) -> str:
    return " ".join(
        f"{made_up.generate_text(i, 30)} {' '.join(passage)}"
        for i, passage in enumerate(passages)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=25)] * 2, st.integers(1, 4))
def test_tiling_matches_brute_force(pattern, text, min_match):
    hashed = (mixed(np.array(tokens, np.int64)) for tokens in (pattern, text))
    assert greedy_tiles(*hashed, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_tiling_handles_long_runs_of_one_token():
    pattern = mixed(np.ones(3000, np.int64))
    text = mixed(1 + (np.arange(300_000) % 1001 == 0))
    assert [tile.length for tile in greedy_tiles(pattern, text, 4)] == [1000] * 3


def test_flags_reordered_fragmented_and_reformatted_passages(spark, at_any_size):
    cases = [
        (embed_in_text(BENCHMARK_WORDS, []), 1.0),
        (
            embed_in_text(
                BENCHMARK_WORDS[30:] + BENCHMARK_WORDS[10:30] + BENCHMARK_WORDS[:10]
            ),
            1.0,
        ),
        (embed_in_text(*(BENCHMARK_WORDS[i : i + 5] for i in range(35, -1, -5))), 1.0),
        ("“" + ",\n".join(BENCHMARK_WORDS).upper() + "”", 1.0),
        (made_up.generate_text("long", 50_000) + " " + " ".join(BENCHMARK_WORDS), 1.0),
        (embed_in_text(BENCHMARK_WORDS[:20]), 0.5),
        (embed_in_text(BENCHMARK_WORDS[:19]), 0.0),
        (embed_in_text(*[BENCHMARK_WORDS[:15]] * 5), 0.0),
        (embed_in_text(*(BENCHMARK_WORDS[i : i + 3] for i in range(0, 40, 3))), 0.0),
        (" ".join(reversed(BENCHMARK_WORDS)), 0.0),
        *((text, 0.0) for text in made_up.EDGE_CASE_TEXTS),
    ]
    docs_df = made_up.documents(spark, [text for text, _ in cases])
    flagged_df = flag_leaks(
        docs_df, made_up.table(spark, "benchmark", [(7, " ".join(BENCHMARK_WORDS))])
    )
    rows = sorted(records(flagged_df), key=lambda row: row["doc_id"])
    assert [row["coverage"] for row in rows] == [coverage for _, coverage in cases]
    assert all(row["contaminated"] == (row["coverage"] > 0) for row in rows)

    encoded = rows[1]["text"].encode()
    passages = [
        encoded[tile["start"] : tile["end"]].decode().split()
        for tile in rows[1]["tiles"]
    ]
    assert passages == [
        BENCHMARK_WORDS[30:],
        BENCHMARK_WORDS[10:30],
        BENCHMARK_WORDS[:10],
    ]


def test_flags_long_passage_despite_low_coverage(spark):
    item = [f"w{i}" for i in range(1000)]
    fragments = (item[i : i + 10] for i in range(0, 1000, 100))
    texts = [
        embed_in_text(*passages)
        for passages in ([item[300:350]], [item[300:349]], fragments)
    ]
    benchmark_df = made_up.table(spark, "benchmark", [(1, " ".join(item))])
    flagged_df = flag_leaks(made_up.documents(spark, texts), benchmark_df)
    assert column(flagged_df, "coverage", by="doc_id") == {0: 0.05, 1: 0, 2: 0}


def test_flags_long_passages_when_reordered_or_split(spark):
    item = [f"w{i}" for i in range(1000)]
    cases = [
        ([item[i : i + 20] for i in range(300, 700, 20)], 0.4),
        ([item[i : i + 5] for i in range(300, 700, 5)], 0.4),
        ([item[i : i + 5] for i in range(300, 700, 8)], 0.25),
        ([item[100:125], item[800:825]], 0.05),
        ([item[100:125], item[800:824]], 0),
    ]
    docs_df = made_up.documents(
        spark, [embed_in_text(*reversed(passages)) for passages, _ in cases]
    )
    flagged_df = flag_leaks(
        docs_df, made_up.table(spark, "benchmark", [(1, " ".join(item))])
    )
    assert column(flagged_df, "coverage", by="doc_id") == dict(
        enumerate(coverage for _, coverage in cases)
    )


def test_find_leaks_matches_brute_force_regardless_of_block_size(spark):
    rng = random.Random(2)
    items, texts = (
        [rng.choices("abcd", k=rng.randint(0, 30)) for _ in range(n)] for n in (12, 90)
    )
    expected = {}
    for item_id, item in enumerate(items):
        for doc_id, text in enumerate(texts):
            matched_tokens = sum(size for *_, size in brute_force_tiles(item, text, 3))
            if matched_tokens and matched_tokens >= max(
                len(item) / 2, min(len(item), 10)
            ):
                expected[doc_id, item_id] = matched_tokens / len(item)
    assert len(expected) > 20

    docs_df = made_up.documents(spark, map(" ".join, texts))
    benchmark_df = made_up.table(spark, "benchmark", enumerate(map(" ".join, items)))
    for rule in (LeakRule(min_match=3), LeakRule(min_match=3, block_bytes=200)):
        leaks = find_leaks(docs_df, benchmark_df, rule).collect()
        assert {(row.doc_id, row.item_id): row.coverage for row in leaks} == expected


def test_handles_edge_case_items_null_and_duplicate_ids_and_extra_columns(spark):
    leak = " ".join(BENCHMARK_WORDS)
    items = [
        (4, leak),
        (3, leak),
        (3, leak),
        (5, None),
        (6, ""),
        (7, "Yes."),
        (None, "a b c d e"),
    ]
    benchmark_df = made_up.table(spark, "benchmark", items)
    rows = [
        (1, leak),
        (1, leak),
        (1, "Yes."),
        (None, leak),
        (None, None),
        (2, "a b c d e"),
    ]
    docs_df = made_up.with_extra_columns(
        made_up.table(spark, "documents", rows), "coverage", "text_hash"
    )

    flagged_rows = records(flag_leaks(docs_df, benchmark_df))
    assert len(flagged_rows) == 6 and made_up.extra_columns_preserved(flagged_rows)
    assert {
        (row["text"], row["contaminated"], row["item_id"]) for row in flagged_rows
    } == {
        (leak, True, 3),
        ("Yes.", False, None),
        (None, False, None),
        ("a b c d e", True, None),
    }
    clean_df = drop_leaks(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert column(clean_df, "text", by="doc_id") == {1: "Yes.", None: None}


def test_single_block_runs_in_one_pass_and_matches_multi_block_result(
    spark, at_any_size
):
    items = [
        (3, " ".join(BENCHMARK_WORDS)),
        (2, " ".join(BENCHMARK_WORDS)),
        (1, " ".join(BENCHMARK_WORDS[10:] + ["more"] * 9)),
    ]
    benchmark_df = made_up.table(spark, "benchmark", items)
    texts = [
        embed_in_text(BENCHMARK_WORDS),
        embed_in_text(BENCHMARK_WORDS[15:]),
        made_up.generate_text(1),
        None,
    ]
    docs_df = made_up.table(
        spark,
        "documents",
        [(doc_id, text) for doc_id in (1, 1, None) for text in texts],
    )

    flagged_df = flag_leaks(docs_df, benchmark_df)
    plan = physical_plan(flagged_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert column(flagged_df, "item_id", by="text") == dict(
        zip(texts, [2, 1, None, None])
    )
    assert_tables_equal(
        flagged_df,
        flag_leaks(docs_df, benchmark_df, LeakRule(block_bytes=300)).toArrow(),
    )


def test_flags_leaks_in_text_without_spaces(spark):
    benchmark_df = made_up.table(spark, "benchmark", [(1, "甲乙丙丁戊己庚辛壬癸子丑")])
    docs_df = made_up.documents(spark, ["前庚辛壬癸子丑中甲乙丙丁戊己后", "前甲乙丙中"])
    assert column(flag_leaks(docs_df, benchmark_df), "coverage", by="doc_id") == {
        0: 1,
        1: 0,
    }


def test_handles_empty_inputs(spark):
    benchmark_df = made_up.table(spark, "benchmark", [(1, " ".join(BENCHMARK_WORDS))])
    docs_df = made_up.documents(spark, [" ".join(BENCHMARK_WORDS)])
    assert not flag_leaks(docs_df.limit(0), benchmark_df).collect()
    assert drop_leaks(docs_df, benchmark_df.limit(0)).count() == 1


def test_job_matches_substring_search_on_sample_data(spark, samples):
    items = [
        row["text"] for row in made_up.sample_rows(samples / "sf0.01", "benchmark")
    ]
    docs = made_up.sample_rows(samples / "sf0.01", "documents")
    expected = {
        row["doc_id"]: any(item in row["text"] for item in items) for row in docs
    }
    flagged_df = jobs.flag_benchmark_leaks(spark, str(samples / "sf0.01"))
    assert (
        any(expected.values())
        and column(flagged_df, "contaminated", by="doc_id") == expected
    )

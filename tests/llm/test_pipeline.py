"""Tests that every pipeline stage takes effect and retains clean documents."""

import random
from collections import Counter
from string import ascii_lowercase

import pytest

import corpus_pipeline
from forecourt.llm.__main__ import main
from forecourt.storage.scratch import stage
from tests.helpers import records, read_output_table
from tests.llm import made_up
from tests.llm.test_sharding import assert_contiguous_slots

BENCHMARK_TEXT = made_up.generate_text("item", 30)
CLEAN_ROWS = made_up.corpus(20)
BAD_ROWS_BY_STAGE = {
    "language": [(100, None, "aa", "s0"), (101, "12 345 !", "aa", None)],
    "near_duplicates": [
        CLEAN_ROWS[0],
        (102, *CLEAN_ROWS[1][1:]),
        (103, CLEAN_ROWS[2][1] + " more", None, "s1"),
    ],
    "decontamination": [
        (104, f"{made_up.generate_text('before')} {BENCHMARK_TEXT}", "aa", "s2")
    ],
}
EDGE_CASE_ROWS = [
    (105, made_up.generate_text("long", 20_000), None, None),
    (106, made_up.generate_text(106), "bb", "s3"),
]
ROWS = [
    *CLEAN_ROWS,
    *EDGE_CASE_ROWS,
    *(row for rows in BAD_ROWS_BY_STAGE.values() for row in rows),
]


def ids(docs_df) -> Counter:
    return Counter(row["doc_id"] for row in docs_df.select("doc_id").collect())


def test_each_stage_removes_only_its_expected_bad_rows(spark, tmp_path):
    data_dir = made_up.write_data_folder(
        tmp_path, documents=ROWS, benchmark=[(1, BENCHMARK_TEXT)]
    )
    docs_df = made_up.with_extra_columns(
        made_up.table(spark, "documents", ROWS), "score", "kept", "size"
    )
    for stage_name, run_stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = stage(run_stage(spark, docs_df, data_dir))
        assert docs_df.dtypes[: len(input_df.columns)] == input_df.dtypes
        if stage_name in BAD_ROWS_BY_STAGE:
            assert ids(input_df) - ids(docs_df) == Counter(
                row[0] for row in BAD_ROWS_BY_STAGE[stage_name]
            )
        assert (docs_df.columns == input_df.columns) == (stage_name != "sharding")

    sharded_rows = records(docs_df)
    assert (counts_by_id := ids(docs_df)) == ids(input_df)
    # The long document accounts for most of the budget, but its target is less than half its length.
    copies_by_source = {
        (row["source"], counts_by_id[row["doc_id"]]) for row in sharded_rows
    }
    assert copies_by_source == {("s0", 3), ("s1", 3), ("s2", 2), ("s3", 3)}
    assert {tuple(row.values())[:4] for row in sharded_rows} <= set(ROWS)
    assert made_up.extra_columns_preserved(sharded_rows)
    assert_contiguous_slots(sharded_rows)

    assignment_cols = ("doc_id", "shard", "slot")
    end_to_end_df = corpus_pipeline.run(spark, data_dir).select(*assignment_cols)
    assert sorted(end_to_end_df.collect()) == sorted(
        docs_df.select(*assignment_cols).collect()
    )


def test_language_filter_retains_valid_text_in_unlabelled_corpus(spark, tmp_path):
    docs_df = made_up.documents(
        spark,
        [made_up.generate_text(0), made_up.generate_text(1, lang="cc"), "12 3", None],
    )
    assert ids(
        corpus_pipeline.keep_known_languages(spark, docs_df, str(tmp_path))
    ) == Counter([0, 1])


@pytest.mark.parametrize("langs", [("aa",), ("aa", "bb")])
def test_rejects_gibberish_and_unseen_scripts_with_few_languages(
    spark, tmp_path, langs
):
    # The gibberish and unknown-language texts are synthetic.
    gibberish = "".join(random.Random(1).choices(ascii_lowercase + " " * 4, k=600))
    unknown_texts = [
        gibberish,
        made_up.generate_text(1, lang="cc"),
        "αβγ δεζη θικλμ " * 40,
        "甲乙丙丁戊" * 60,
    ]
    valid_rows = [
        *(row for row in CLEAN_ROWS if row[2] in langs),
        (100, made_up.generate_text("unlabelled")),
    ]
    docs_df = made_up.table(
        spark, "documents", [*valid_rows, *enumerate(unknown_texts, 200)]
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, str(tmp_path))
    assert ids(filtered_df) == Counter(row[0] for row in valid_rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = made_up.write_data_folder(tmp_path, documents=[], benchmark=[])
    assert not corpus_pipeline.run(spark, data_dir).collect()


def test_job_runs_from_cli(spark, tmp_path, capsys):
    data_dir = made_up.write_data_folder(
        tmp_path, documents=[(1, "All rights reserved.")]
    )
    main(["scan_for_licenses", data_dir, "--result-dir", str(tmp_path / "result")])
    assert "restricted" in capsys.readouterr().out
    assert read_output_table(spark, tmp_path, "result").count() == 1

"""Tests that source targets match a water-filling allocation and that sampling meets them."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from forecourt.errors import SetupError
from forecourt.llm import jobs
from forecourt.llm.mixing import MeasuredCorpus, Mix
from tests.helpers import physical_plan, records
from tests.llm import made_up


def reference_allocation(sizes: dict, weights: dict, max_epochs: int) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        level = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(uncapped.values())
        )
        over_cap = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if level * uncapped[s] > max_epochs * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: float(level * weight) for source, weight in uncapped.items()
            }
        capped |= over_cap


def make_documents(counts: dict) -> list[tuple]:
    rng = random.Random(1)
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, "w " * rng.randint(1, 60), None, source)
        for doc_id, source in enumerate(sources)
    ]


def plan_mix(spark, docs_df, weights, seed=0, **kwargs) -> Mix:
    corpus = MeasuredCorpus.of(docs_df, seed)
    weights_df = spark.createDataFrame(weights, "source string, weight double")
    return Mix.plan(corpus, weights_df, **kwargs)


def test_redistributes_excess_until_no_source_exceeds_cap(spark, tmp_path, at_any_size):
    # Code point order: Z, a, b, é, U+FF5E, emoji, null. "é" exceeds its cap only after redistribution.
    counts = {"Z": 3, "a": 500, "b": 300, "é": 95, "～": 100, "🙂": 60, None: 8}
    data_dir = made_up.write_data_folder(tmp_path, documents=make_documents(counts))
    rows_by_source = defaultdict(list)
    for row in records(jobs.mix_sources(spark, data_dir)):
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    targets = reference_allocation(sizes, dict(zip(counts, [5, 2, 1] * 3)), 3)
    assert {source for source in sizes if targets[source] == 3 * sizes[source]} == {
        "Z",
        "é",
        None,
    }

    for source, rows in rows_by_source.items():
        assert len(rows) == counts[source] and rows[0]["source_size"] == sizes[source]
        assert rows[0]["target"] == pytest.approx(targets[source], rel=1e-12)
        assert abs(sum(row["taken"] for row in rows) - targets[source]) <= 60 / 2
        full_epochs = int(targets[source] // sizes[source])
        assert {row["copies"] for row in rows} <= {full_epochs, min(full_epochs + 1, 3)}
        assert all(row["taken"] == row["copies"] * row["size"] for row in rows)


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = made_up.table(spark, "documents", make_documents({"a": 200, "b": 200}))

    def get_copy_counts(num_partitions, seed):
        mix = plan_mix(
            spark, docs_df.repartition(num_partitions), [("a", 3.0), ("b", 1.0)], seed
        )
        return sorted(mix.repetitions().select("doc_id", "copies").collect())

    assert (
        get_copy_counts(1, seed=0)
        == get_copy_counts(5, seed=0)
        != get_copy_counts(5, seed=1)
    )


def test_handles_budget_above_all_caps_and_sources_without_weight(spark):
    docs_df = made_up.table(
        spark, "documents", make_documents(dict.fromkeys("abcde", 5))
    )
    weights = [
        ("a", 1.0),
        ("b", 0.0),
        ("c", float("nan")),
        ("d", None),
        ("absent", 9.0),
    ]
    mix = plan_mix(spark, docs_df, weights, max_epochs=2, budget_share=10)
    source_copies = {
        (row["source"], row["copies"]) for row in records(mix.repetitions())
    }
    assert source_copies == {("a", 2), ("b", 0), ("c", 0), ("d", 0), ("e", 0)}
    with pytest.raises(SetupError):
        Mix.plan(mix.corpus, docs_df, max_epochs=0)


def test_replicates_edge_case_rows_as_planned_and_preserves_columns(spark, at_any_size):
    edge_case_rows = [
        (900 + i, text, None, "odd") for i, text in enumerate(made_up.EDGE_CASE_TEXTS)
    ]
    edge_case_rows += [(None, "no id", None, None)] * 2 + [
        (999, None, None, "wordless")
    ]
    docs_df = made_up.table(
        spark, "documents", make_documents({"a": 10, "b": 90}) + edge_case_rows
    )
    docs_df = made_up.with_extra_columns(docs_df, "size", "draw", "target")
    mix = jobs.build_production_mix(docs_df)
    plan_rows = records(mix.repetitions())
    mixed_df = mix.documents()

    sizes = {row["doc_id"]: row["size"] for row in plan_rows}
    assert [sizes[doc_id] for doc_id, *_ in edge_case_rows] == [
        0,
        0,
        0,
        1,
        4,
        3,
        1,
        9,
        1,
        10,
        2,
        2,
        0,
    ]
    expected = Counter(row["doc_id"] for row in plan_rows for _ in range(row["copies"]))
    assert mixed_df.columns == docs_df.columns and made_up.extra_columns_preserved(
        actual := records(mixed_df)
    )
    assert Counter(row["doc_id"] for row in actual) == expected
    assert "Python" not in physical_plan(mixed_df)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_corpus_produces_empty_mix(spark, rows):
    mix = jobs.build_production_mix(made_up.table(spark, "documents", rows))
    assert [(row.target, row.taken) for row in mix.repetitions().collect()] == [
        (0, 0)
    ] * len(rows)
    assert not mix.documents().collect()

"""Round-trip tests for conversation formatting and parsing. All turns are synthetic."""

import hashlib
import random

import pytest

from forecourt.errors import SetupError
from forecourt.llm import jobs
from forecourt.llm.chat import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
    parse_conversations,
)
from tests.helpers import assert_tables_equal, column, records, session_settings
from tests.llm import made_up

CUSTOM_TEMPLATE = ChatTemplate(
    "«from ", "«:\n", "«end\n", "^", trained_roles=("user", "tool")
)


def test_formats_text_and_loss_spans(spark):
    rows = [(1, 1, "assistant", r"é\ </turn>"), (1, 0, "user", "Hi")]
    (actual,) = records(
        format_conversations(made_up.table(spark, "conversations", rows))
    )
    assert (
        actual["text"]
        == r"<turn>user<says>Hi</turn><turn>assistant<says>é\\ <\/turn></turn>"
    )
    assert actual["loss_spans"] == [{"start": 46, "end": 59}]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CUSTOM_TEMPLATE], ids=["default", "other"]
)
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(4)
    fragments = [
        *template.controls,
        *"".join(template.controls),
        *[template.escape] * 4,
        "🙂",
        "$1",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(length)
        ]
        for conv_id, length in enumerate(
            [1, 500, *(rng.randint(1, 6) for _ in range(200))]
        )
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id in conversations
        for i, turn in enumerate(conversations[conv_id])
    ]
    turns_df = made_up.table(spark, "conversations", rng.sample(rows, len(rows)))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = records(
            parse_conversations(format_conversations(turns_df, template), template)
        )

    assert len(actual) == len(conversations)
    for row in actual:
        expected = conversations[row["conv_id"]]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == expected
        loss_texts = [text for role, text in expected if role in template.trained_roles]
        assert row["loss_texts"] == loss_texts
        assert {row["text"].count(control) for control in template.controls} == {
            len(expected)
        }


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = "é" * 1_000_000
    rows = [
        *[
            (1, None, "user", "last"),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 0, None, None),
        ],
        *[(2, 0, "assistant", "twice")] * 2,
        *[(None, 1, "user", "y"), (None, 0, "user", "x")],
        *(
            (3, i, "assistant", text)
            for i, text in enumerate([*made_up.EDGE_CASE_TEXTS, long_text])
        ),
    ]
    turns_df = made_up.with_extra_columns(
        made_up.table(spark, "conversations", rows), "loss_spans"
    )
    actual = column(
        parse_conversations(format_conversations(turns_df)), "turns.text", by="conv_id"
    )
    assert actual == {
        1: ["", "a", "b", "last"],
        2: ["twice", "twice"],
        None: ["x", "y"],
        3: [*(text or "" for text in made_up.EDGE_CASE_TEXTS), long_text],
    }


def test_splits_long_conversations_losslessly(spark, at_any_size):
    roles = ("user", "assistant")
    rows = [
        *((1, i // 2, roles[i % 2], f"é </turn> {i}") for i in range(900)),
        *((None, None, roles[i % 2], f"unnumbered {i}") for i in range(300)),
        *[(1, None, None, None), (1, 7, "user", "twice"), (1, 7, "user", "twice")],
        *((conv_id, 0, "assistant", "short") for conv_id in range(2, 30)),
    ]
    turns_df = made_up.table(
        spark, "conversations", random.Random(5).sample(rows, len(rows))
    )
    unsplit_df = format_conversations(turns_df)
    split_df = format_conversations(turns_df, part_bytes=1000)

    parts = sorted(records(split_df), key=lambda row: row["part"] or 0)
    assert max(len(row["text"].encode()) for row in parts) < 1200
    assert {row["conv_id"] for row in parts if row["part"] is not None} == {1, None}
    for conv_id, text in column(unsplit_df, "text", by="conv_id").items():
        assert (
            "".join(row["text"] for row in parts if row["conv_id"] == conv_id) == text
        )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_tables_equal(
            audit_conversations(split_df), audit_conversations(unsplit_df).toArrow()
        )


def test_splits_conversations_with_duplicate_turns_or_shared_prefixes(
    spark, at_any_size
):
    rows = [
        *[
            (1, 0, "user", "first"),
            *[(1, 1, "assistant", "é again")] * 500,
            (1, 2, "user", "last"),
        ],
        *((None, None, "user", f"{'same opening ' * 6}{i % 150}") for i in range(200)),
    ]
    turns_df = made_up.table(
        spark, "conversations", random.Random(6).sample(rows, len(rows))
    )
    split_df = format_conversations(turns_df, part_bytes=1000)
    parts = sorted(records(split_df), key=lambda row: row["part"])
    assert max(len(row["text"].encode()) for row in parts) < 1200
    for conv_id, text in column(
        format_conversations(turns_df), "text", by="conv_id"
    ).items():
        assert (
            "".join(row["text"] for row in parts if row["conv_id"] == conv_id) == text
        )


def test_audit_matches_source_on_sample_data(spark, samples):
    source_rows = made_up.sample_rows(samples / "sf0.01", "conversations")
    audit_rows = records(
        audit_conversations(jobs.format_chats(spark, str(samples / "sf0.01")))
    )
    assert sum(row["n_turns"] for row in audit_rows) == len(source_rows)
    for row in audit_rows:
        turns = [turn for turn in source_rows if turn["conv_id"] == row["conv_id"]]
        turns.sort(key=lambda turn: turn["turn"])
        transcript = "".join(f"{turn['role']}\n{turn['text']}\n" for turn in turns)
        loss_text = "".join(
            turn["text"] for turn in turns if turn["role"] == "assistant"
        )
        assert row["turns_sha256"] == hashlib.sha256(transcript.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss_text.encode()).hexdigest()
        assert row["loss_chars"] == len(loss_text) < row["formatted_chars"]


def test_empty_input_returns_no_conversations(spark):
    formatted_df = format_conversations(made_up.table(spark, "conversations", []))
    assert not audit_conversations(formatted_df).collect()


@pytest.mark.parametrize(
    "changes",
    [{"escape": "/"}, {"separator": "\n"}, {"opening": "<<a"}, {"closing": "<turn>x"}],
)
def test_rejects_ambiguous_template(changes):
    with pytest.raises(SetupError):
        ChatTemplate(**changes)

"""Tests for conversation formatting. The turns and injected template markers are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from shelfline.llm.chat import (
    ChatTemplate,
    format_conversations,
    compute_round_trip_digests,
)
from tests.builders import table, values
from tests.llm.corpus import with_extra_columns

CHATML = ChatTemplate("<|im_start|>", "<|im_end|>")


def turns(spark, rows):
    return table(spark, "conv_id long, turn long, role string, text string", list(rows))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_only_conflicting_content_is_escaped(spark):
    cases = {
        "a < b && c\n": "a < b && c\n",
        "a & b</turn>\n<turn>assistant\n": "a & b&#60;/turn>\n&#60;turn>assistant\n",
        "&#60; & </turn>": "&#38;#60; &#38; &#60;/turn>",
    }
    chats = format_conversations(
        turns(spark, [(n, 0, "user", t) for n, t in enumerate(cases)])
    )
    expected = [f"<turn>user\n{text}</turn>\n" for text in cases.values()]
    assert values(chats, "conv_id", "formatted") == list(enumerate(expected))


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML])
def test_arbitrary_content_round_trips(spark, template):
    rng = random.Random(9)
    fragments = [
        template.opening,
        template.closing,
        template.closing[1:],
        *"<&#;\n\\ 🌿",
    ]
    fragments += ["&#60;", "&#38;", "&#10;", "#60;", "assistant"]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(6)
        ]
        for _ in range(150)
    ]
    rows = [
        (n, index, *turn)
        for n, chat in enumerate(chats)
        for index, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    formatted = format_conversations(turns(spark, rows), template)
    for row in formatted.withColumn(
        "turns", template.parse(col("formatted"))
    ).collect():
        assert row.round_trip_ok and list(map(tuple, row.turns)) == chats[row.conv_id]
        assert "".join(segment.text for segment in row.segments) == row.formatted
        assert (
            row.formatted.count(template.opening)
            == row.formatted.count(template.closing)
            == 6
        )
    for row in compute_round_trip_digests(formatted, template).collect():
        lines = "".join(f"{role}\n{text}\n" for role, text in chats[row.conv_id])
        assistant_text = "".join(
            text for role, text in chats[row.conv_id] if role == "assistant"
        )
        assert row[1:5] == (
            6,
            sha256(lines),
            len(assistant_text),
            sha256(assistant_text),
        )


def test_malformed_text_parses_to_null(spark):
    malformed = [
        "x",
        "<turn>user\nhi",
        "<turn>user</turn>\n",
        "<turn>a\n<turn>b\n</turn>\n",
        None,
    ]
    df = table(spark, "text string", [(text,) for text in malformed])
    assert (
        values(df.select(ChatTemplate().parse(col("text")).alias("t")), "t")
        == [None] * 5
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "user", "last"), (1, 2, "user", "b"), *[(1, 2, "user", "a")] * 2]
    rows += [(1, -1, None, None), (None, 0, "assistant", "</turn>" * 300_000)]
    chats = format_conversations(
        with_extra_columns(turns(spark, rows), "formatted", "part", "entry")
    )
    digests = {row.conv_id: row for row in compute_round_trip_digests(chats).collect()}
    assert digests[1].turns_sha256 == sha256(
        "\n\nuser\na\nuser\na\nuser\nb\nuser\nlast\n"
    )
    assert (digests[1].loss_chars, digests[1].loss_sha256) == (0, sha256(""))
    assert digests[None].loss_sha256 == sha256("</turn>" * 300_000)
    assert (
        compute_round_trip_digests(format_conversations(turns(spark, []))).collect()
        == []
    )


def test_long_conversation_parts_concatenate_to_full_text(spark):
    df = turns(spark, [(1, n, "user", f"<turn>{n}") for n in range(1000)])
    parts = values(format_conversations(df, turns_per_part=64), "part", "formatted")
    assert len(parts) == 16
    assert ["".join(text for _, text in parts)] == values(
        format_conversations(df), "formatted"
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, capsys):
    compute_round_trip_digests(
        format_conversations(turns(spark, [(1, 0, "user", "hi")]))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan

"""Tests that chat formatting round-trips losslessly. All conversations are synthetic."""

import hashlib
import random

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, make_df
from tillwork.llm.chat import audit_chats, format_chats
from tillwork.llm.chat_template import ChatSyntaxError, ChatTemplate, Turn

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
FRAGMENTS = [
    "### ",
    "#",
    " ",
    "User",
    "Assistant",
    ":",
    ": ",
    "</turn>",
    "</",
    "\\",
    "\n",
    "|",
    "📦",
]


def expected_audit(conv_id, turns):
    content = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    content_digest, loss_digest = (
        hashlib.sha256(s.encode()).hexdigest() for s in (content, loss_text)
    )
    return conv_id, len(turns), content_digest, len(loss_text), loss_digest


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate(opener="##", separator="\n", closer="||", between=""),
    ],
)
def test_arbitrary_content_round_trips(template):
    rng = random.Random(1)

    def random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    for _ in range(1000):
        turns = [
            Turn(rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(3)
        ]
        assert (
            template.parse("".join(part for t in turns for part in template.render(t)))
            == turns
        )


@pytest.mark.parametrize(
    "text", ["hi", "### User: hi", "### User: ### </turn>\n", "### User: \\"]
)
def test_rejects_invalid_syntax(text):
    with pytest.raises(ChatSyntaxError):
        ChatTemplate().parse(text)


def test_escapes_only_conflicts_and_loss_mask_covers_assistant_text(spark):
    rows = [(1, 1, "assistant", "a: </turn>\\"), (1, 0, "user", "# hi: you")]
    (row,) = format_chats(make_df(spark, rows, SCHEMA)).collect()
    assert (
        row.text
        == "### User: # hi: you</turn>\n### Assistant: a: \\</turn>\\\\</turn>\n"
    )
    assert [row.text[start:stop] for start, stop in row.loss_spans] == [
        "a: \\</turn>\\\\"
    ]


def test_edge_case_rows(spark):
    long_text = "</turn>\n### Assistant: 📦" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "assistant", None),
        (1, -1, None, "first"),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (None, 0, "user", ""),
    ]
    rows += [(3, 0, "assistant", long_text), (3, 1, "Assistant", "not trained on")]
    audit_df = audit_chats(
        format_chats(with_conflicting_columns(make_df(spark, rows, SCHEMA)))
    )
    expected = [
        expected_audit(1, [("", "first"), ("assistant", ""), ("user", "last")]),
        expected_audit(2, [("user", "a"), ("user", "a"), ("user", "b")]),
        expected_audit(3, [("assistant", long_text), ("Assistant", "not trained on")]),
    ]
    assert_rows_equal(audit_df.drop("formatted_chars"), expected)


def test_splits_large_conversation_into_bounded_parts(spark):
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(5000)]
    turns_df = make_df(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], SCHEMA
    ).repartition(3)
    formatted_df = format_chats(turns_df, part_chars=1000)
    sizes = [len(row.text) for row in formatted_df.collect()]
    assert max(sizes) < 2500
    assert_rows_equal(
        audit_chats(formatted_df), [(*expected_audit(1, turns), sum(sizes))]
    )


def test_no_rows(spark):
    assert audit_chats(format_chats(make_df(spark, [], SCHEMA))).collect() == []

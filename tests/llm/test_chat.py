"""Test message reconstruction from event logs and the chat template round trip. All turns are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tests.comparison import to_row_multiset
from tests.llm.corpus import make_df
from ticketlake.llm.chat import (
    fold_events,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from ticketlake.llm.queries import conversation_digests


def make_events_df(spark, events):
    int_columns = dict.fromkeys(["conv_id", "turn", "message_id", "seq"], "int64")
    return make_df(
        spark, events, **int_columns, kind="string", role="string", text="string"
    )


def test_fold_events_applies_deltas_edits_and_regenerations(spark):
    events = [
        (1, 0, 10, 1, "message", "user", "Wat is 2+2?"),
        (1, 1, 11, 2, "message", "assistant", None),
        (1, 1, 11, 3, "delta", None, "Five"),
        (1, 0, 10, 4, "edit", None, "What is 2+2?"),
        (1, 1, 11, 5, "regenerate", None, "It"),
        (1, 1, 11, 6, "delta", None, " is"),
        (1, 1, 11, 6, "delta", None, " is"),
        (1, 1, 11, 7, "delta", None, " four."),
        (1, 1, 11, 8, "rating", None, "good"),
        (1, 2, 12, 9, "message", "user", "Oops"),
        (1, 2, 12, 10, "delete", None, None),
        (1, 2, 12, 11, "delta", None, "late"),
        (2, 0, 10, 2, "delta", None, "no start"),
        (None, None, None, None, None, None, None),
    ]
    random.Random(0).shuffle(events)
    events_df = make_events_df(spark, events)
    assert set(
        to_row_multiset(fold_events(events_df), "conv_id", "turn", "role", "text")
    ) == {
        (1, 0, "user", "What is 2+2?"),
        (1, 1, "assistant", "It is four."),
        (2, 0, "", "no start"),
        (None, None, "", ""),
    }
    row = format_conversations(events_df).filter("conv_id = 1").first()
    assert row.formatted == "<s>[INST]What is 2+2?[/INST][ASST]It is four.</s>"
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "It is four."
    ]


def test_template_round_trip_preserves_arbitrary_text_and_roles(spark):
    rng = random.Random(1)
    fragments = [
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "[ASST]",
        "[TEXT]",
        "[/ROLE]",
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "$1",
    ]
    fragments += ["\n", " ", "é", "\U0001f600"]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "assistant", "system"]
    chats = [
        [
            (rng.choice([*roles, make_random_text()]), make_random_text())
            for _ in range(5)
        ]
        for _ in range(200)
    ]
    chats.append([("assistant", "<\\" * 100_000)])
    events = [
        (conv_id, turn, turn, 0, None, *message)
        for conv_id, turns in enumerate(chats)
        for turn, message in enumerate(turns)
    ]
    formatted_col = F.col("formatted")
    formatted_df = format_conversations(make_events_df(spark, events))
    rows = formatted_df.select(
        "conv_id",
        parse_turns(formatted_col),
        extract_loss_text(formatted_col, F.col("loss_spans")),
        formatted_col,
    ).collect()
    assert len(rows) == len(chats)
    for conv_id, turns, loss_text, rendered in rows:
        responses = [text for role, text in chats[conv_id] if role == "assistant"]
        assert list(map(tuple, turns)) == chats[conv_id]
        assert (loss_text, rendered.count("</s>")) == (
            "".join(responses),
            len(responses),
        )


def test_long_conversation_is_split_into_parts_with_single_shuffle(spark, capsys):
    events_df = make_events_df(
        spark,
        [(7, turn, turn, turn, "message", "user", str(turn)) for turn in range(5)],
    )
    formatted_df = format_conversations(events_df, turns_per_part=2)
    for df in (formatted_df, conversation_digests(events_df)):
        df.explain()
        plan = capsys.readouterr().out
        assert plan.count("Exchange") == 1 and "Python" not in plan
    assert sorted(to_row_multiset(formatted_df, "part", "formatted")) == [
        (0, "<s>[INST]0[/INST][INST]1[/INST]"),
        (1, "<s>[INST]2[/INST][INST]3[/INST]"),
        (2, "<s>[INST]4[/INST]"),
    ]


def test_tied_and_null_turns_are_ordered_deterministically(spark):
    turns = [
        (None, "user", "z"),
        (0, "user", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "assistant", "é"),
    ]
    events_df = make_events_df(
        spark,
        [
            (1, turn, message_id, 0, "message", *message)
            for message_id, (turn, *message) in enumerate(turns)
        ],
    )
    expected = "assistant\né\nuser\na\nuser\na\nuser\nb\nuser\nz\n"
    digests = [sha256(text.encode()).hexdigest() for text in (expected, "é")]
    assert conversation_digests(events_df).first()[:5] == (
        1,
        5,
        digests[0],
        1,
        digests[1],
    )


def test_empty_event_log_produces_no_conversations(spark):
    assert conversation_digests(make_events_df(spark, [])).isEmpty()

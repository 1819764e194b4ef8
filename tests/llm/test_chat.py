"""Tests for replaying event logs into final messages and round-tripping transcripts. All turns are synthetic."""

import random
import re

from pyspark.sql import functions as F

from soletra.llm import chat
from soletra.schema import LONG, TEXT, table_schema
from soletra.session import small_frame
from tests.helpers import collect_by_key, explain_plan, collect_sorted_values
from tests.llm.helpers import EDGE_CASE_TEXTS, with_clashing_columns

EVENT_SCHEMA = table_schema(
    conv_id=LONG, turn=LONG, message_id=LONG, seq=LONG, kind=TEXT, role=TEXT, text=TEXT
)


def create_events_df(spark, events):
    return with_clashing_columns(
        small_frame(
            spark,
            [dict(zip(EVENT_SCHEMA.names, event)) for event in events],
            EVENT_SCHEMA,
        )
    )


def flatten_transcripts(transcripts_df):
    turns = chat.parse_turns(F.col("text")).alias("turns")
    loss_span_texts = chat.extract_loss_span_texts(
        F.col("text"), F.col("loss_spans")
    ).alias("trained")
    parts = (
        transcripts_df.orderBy("conv_id", F.asc_nulls_last("part"))
        .select(turns, loss_span_texts)
        .collect()
    )
    return [tuple(turn) for part in parts for turn in part.turns], [
        text for part in parts for text in part.trained
    ]


def test_replay_handles_out_of_order_and_duplicate_events(spark):
    rng = random.Random(0)
    events = []
    expected_texts = {}
    for seq in range(600):
        key, text = (rng.randrange(4), rng.randrange(12), rng.randrange(2)), f"<{seq}>"
        kind = rng.choices(chat.EVENT_KINDS, [1, 1, 1, 6, 1])[0]
        events.append((*key, seq, kind, "assistant", text))
        if kind != "delta":
            expected_texts[key] = None if kind == "delete" else text
        elif expected_texts.get(key, "") is not None:
            expected_texts[key] = expected_texts.get(key, "") + text
    events += rng.choices(events, k=100) + events[:1] * 300
    rng.shuffle(events)
    actual = collect_sorted_values(
        chat.replay_events(create_events_df(spark, events)).drop("role"), "*"
    )
    assert actual == sorted(
        (*key, text) for key, text in expected_texts.items() if text is not None
    )


def test_format_chats_matches_replay_then_render_with_one_shuffle(spark):
    rng = random.Random(2)
    keys = [
        (rng.choice([1, 2, None]), rng.choice([*range(9), None]), rng.choice([0, None]))
        for _ in range(400)
    ]
    kinds_and_roles = [
        (rng.choice(chat.EVENT_KINDS), rng.choice(["user", "assistant", None]))
        for _ in keys
    ]
    events_df = create_events_df(
        spark,
        [
            (*key, seq, *kinds_and_roles[seq], f"<|{seq}")
            for seq, key in enumerate(keys)
        ],
    )
    formatted_df = chat.format_chats(events_df, 4, "user")
    expected_df = chat.render_transcripts(chat.replay_events(events_df), 4, "user")
    assert len(re.findall(r"\) Exchange", explain_plan(formatted_df))) == 1
    assert collect_by_key(formatted_df, "conv_id", "part") == collect_by_key(
        expected_df, "conv_id", "part"
    )


def test_renders_chat_template_with_loss_spans(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "Helo"),
        (1, 1, 0, 1, "delta", "assistant", "What?"),
        (1, 0, 0, 2, "edit", None, "Hello"),
        (1, 1, 0, 3, "regenerate", None, None),
        (1, 1, 0, 4, "delta", None, "Hi <"),
        (1, 1, 0, 5, "delta", None, "|x"),
    ]
    formatted_df = chat.format_chats(create_events_df(spark, events))
    ((text, ((start, end),)),) = collect_sorted_values(
        formatted_df, "text", "loss_spans"
    )
    assert (
        text
        == "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi <\\|x<|im_end|>\n"
    )
    assert text[start:end] == "Hi <\\|x" and not re.search(
        "Python|Arrow", explain_plan(formatted_df)
    )


def test_adversarial_turns_round_trip_across_parts(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "%",
        "+",
        "😀",
        "\ufeff",
        chat.TURN_START,
        chat.TURN_END,
        "assistant",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(300)
    ] + EDGE_CASE_TEXTS[1:]
    turns = [
        (rng.choice(["assistant", "user", rng.choice(texts[:300])]), text)
        for text in texts
    ]
    transcripts_df = chat.format_chats(
        create_events_df(
            spark, [(1, i, 0, 0, "message", *turn) for i, turn in enumerate(turns)]
        ),
        50,
    )
    assert transcripts_df.count() == 7
    assert flatten_transcripts(transcripts_df) == (
        turns,
        [text for role, text in turns if role == "assistant"],
    )


def test_handles_nulls_ties_and_empty_input(spark):
    events = [
        (None, None, None, None, "message", None, None),
        (None, -3, 2, 1, "delta", "assistant", "b"),
        (None, -3, 2, 1, "delta", "assistant", "a"),
        (None, -3, 2, 1, "message", "assistant", ">"),
        (None, -3, 1, 9, "message", "user", "same turn"),
        (None, 5, 1, 9, None, "user", "no kind"),
        (None, 6, 1, 9, "typing", "user", "unknown kind"),
    ]
    expected_turns = [("user", "same turn"), ("assistant", ">ab"), ("", "")]
    assert flatten_transcripts(chat.format_chats(create_events_df(spark, events))) == (
        expected_turns,
        [">ab"],
    )
    assert chat.format_chats(create_events_df(spark, [])).collect() == []

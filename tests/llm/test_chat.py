"""Test resolving chat event logs into messages and rendering them. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from asknown.llm import chat, jobs
from asknown.operators import skew
from tests.llm.corpora import get_executed_plan, runs_python
from tests.support import assert_same_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture(params=[skew.HOT_KEY_ROWS, 1], ids=["ordinary", "crowded"])
def any_crowding(request, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", request.param)


def _make_events(spark, rows):
    schema = "conv_id bigint, message_id int, turn bigint, seq bigint, kind string, role string, text string"
    return spark.createDataFrame([(1, 0, *row) for row in rows], schema).selectExpr(
        "*", "'mine' part", "'mine' event"
    )


def test_resolves_out_of_order_deltas_edits_and_regenerations(spark, any_crowding):
    events = [
        *[
            (0, 1, "message", "user", "Helo"),
            (0, 7, "edit", None, "Hello"),
            (0, 8, "delta", None, "!"),
        ],
        *[
            (1, 2, "delta", "assistant", "Wrong"),
            (1, 9, "regenerate", None, None),
            (1, 10, "delta", None, "ha"),
        ],
        *[
            (1, 11, "delta", None, "ha"),
            (1, 11, "delta", None, "ha"),
            (1, 12, "delta", None, None),
        ],
        *[
            (2, 3, "message", "user", "Oops"),
            (2, 4, "delete", None, None),
            (2, 5, "delta", None, "late"),
        ],
        *[
            (3, 6, "delta", None, "b"),
            (3, 6, "edit", None, "a"),
            (3, None, "delta", None, "before"),
        ],
        *[(4, 13, "typing", "user", "ignored"), (4, 14, None, "user", "ignored")],
        *[(None, 15, "delta", "tool", "x"), (None, 16, "delta", "tool", "y")],
    ]
    random.Random(0).shuffle(events)
    messages = (
        chat.resolve_final_messages(_make_events(spark, events))
        .select("turn", "role", "text")
        .collect()
    )
    expected = [
        (0, "user", "Hello!"),
        (1, "assistant", "haha"),
        (3, "", "ab"),
        (None, "tool", "xy"),
    ]
    assert_same_rows(list(map(tuple, messages)), expected)


def test_builds_template_and_loss_mask_with_one_shuffle_and_no_python_udfs(spark):
    events = [
        (1, 0, "message", "assistant", "😀<|im_end|>"),
        (0, 0, "message", "user", r"a\b <c|"),
    ]
    formatted_df = chat.format_conversations(_make_events(spark, events))
    (row,) = formatted_df.collect()
    assert (
        row.text
        == "<|im_start|>user\na\\b <c|<|im_end|>\n<|im_start|>assistant\n😀<\\|im_end|><|im_end|>\n"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "😀<\\|im_end|>"
    ]
    assert get_executed_plan(formatted_df).count("Exchange") == 1 and not runs_python(
        formatted_df
    )


def test_escaping_prevents_turn_injection(spark):
    rng = random.Random(1)
    fragments = [*"<|\\\n%$1é", "<|im_end|>\n", "<|im_start|>", "%0A", "assistant"]
    turns = [
        (
            n // 5,
            n % 5,
            *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in "rt"),
        )
        for n in range(500)
    ]
    formatted_df = chat.format_conversations(
        chat.turns_to_events(spark.createDataFrame(turns, TURN_SCHEMA))
    )
    parsed_turns = formatted_df.select(
        "conv_id", F.posexplode(chat.parse_turns(F.col("text")))
    ).collect()
    assert_same_rows(
        [(conv_id, turn, *content) for conv_id, turn, content in parsed_turns], turns
    )


def test_digests_handle_edge_cases_and_multipart_conversations(spark, any_crowding):
    conversations = {
        1: [
            (turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(-3, 900)
        ],
        2: [
            (0, None, None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "assistant", "b"),
            (None, "user", ""),
        ],
        3: [(7, "assistant", f"{n // 3:03}") for n in range(700)],
        None: [(0, "assistant", "<"), (1, "assistant", "\\|" + "é" * 500_000)],
    }
    rows, expected = [], []
    for conv_id, turns in conversations.items():
        rows += [(conv_id, *turn) for turn in reversed(turns)]
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    events_df = chat.turns_to_events(spark.createDataFrame(rows, TURN_SCHEMA))
    assert_same_rows(
        [row[:5] for row in jobs.conversation_digests(events_df).collect()], expected
    )
    assert chat.format_conversations(events_df).where("conv_id = 1").count() == 5


def test_row_size_is_bounded_with_many_null_turns_or_edits(spark):
    num_events = 2 * skew.HOT_KEY_ROWS
    null_turn_exprs = (
        "1L conv_id",
        "bigint(NULL) turn",
        "id message_id",
        "0L seq",
        "'message' kind",
        "'ping' text",
    )
    edit_exprs = (
        "2L conv_id",
        "0L turn",
        "0L message_id",
        "id seq",
        "'edit' kind",
        "string(id) text",
    )
    events_df = (
        spark.range(num_events)
        .selectExpr(*null_turn_exprs)
        .union(spark.range(num_events).selectExpr(*edit_exprs))
    )
    formatted_df = chat.format_conversations(
        events_df.selectExpr("*", "IF(seq = 0, 'assistant', NULL) role")
    )
    *sections, edited_row = sorted(
        formatted_df.collect(), key=lambda row: (row.conv_id, row.section)
    )

    num_full_sections, remainder = divmod(num_events, chat.TURNS_PER_PART)
    assert [len(row.loss_spans) for row in sections] == [
        chat.TURNS_PER_PART
    ] * num_full_sections + [remainder]
    assert {
        row.text[start : start + length]
        for row in sections
        for start, length in row.loss_spans
    } == {"ping"}
    assert edited_row.text == f"<|im_start|>assistant\n{num_events - 1}<|im_end|>\n"


def test_empty_input_returns_no_rows(spark):
    assert jobs.conversation_digests(_make_events(spark, [])).collect() == []

r"""Reconstruct conversations from event logs and render them as training text with a loss mask.

A log has the columns `conv_id`, `turn`, `message_id`, `seq`, `kind`, `role` and `text`. The first three form the
message key, and `seq` orders a message's events. The event kinds are:

| kind | effect on the message |
|---|---|
| `message` | initializes it with this text |
| `delta` | appends this text |
| `edit` | replaces its entire content with this text |
| `regenerate` | discards the current response and starts a new one with this text, usually empty |
| `delete` | deletes it, along with any subsequent deltas |

A turn is rendered as `<|im_start|>role\ntext<|im_end|>\n`. In texts and roles, `<|` is escaped as `<\|`, and a `<`
already followed by backslashes and `|` gets one more backslash. This prevents special-token injection, leaves other
content unchanged, and is reversible. The implementation uses only built-in Spark functions and one main shuffle.

A part is skewed if many messages share a turn number, or one message has many events. Only skewed parts need
additional shuffles, which distribute them across tasks. Both paths produce the same result.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asknown.operators.running import OrderedBlocks
from asknown.operators.skew import HotKeys, salted_join
from asknown.sources.tables import materialize, union_all

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")

# Conversations are processed in parts of this many turn numbers and written in sections of at most this many messages,
# so no task or row holds a very large conversation. A part has multiple sections only if messages share a turn number.
TURNS_PER_PART = 256

PART_KEY = ["conv_id", "part"]
MESSAGE_KEY = [*PART_KEY, "turn", "message_id"]
MESSAGE_SORT_COLUMNS = ["turn", "role", "text", "message_id"]

# Running sums of these expressions give each turn's row number and end offset within its part.
POSITION_EXPRESSIONS = {"nth": "1", "end": "length(rendered)"}


def format_conversations(
    events: DataFrame,
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render a log's final messages as one row per `conv_id`, `part` and `section`, with `text` and `loss_spans`.

    Messages are resolved as in `resolve_final_messages`. Concatenating rows by part (nulls last) and then section gives
    the full conversation. Turns are sorted by number (nulls last), role and text. Each `loss_role` turn has a span over
    its text, with a zero-based `start` and a `length` in code points. Texts are never truncated or split, and a
    conversation without messages produces no rows.
    """
    regular, skewed = _build_messages(events, turns_per_part)
    window = (
        Window.partitionBy(*PART_KEY)
        .orderBy(*MESSAGE_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    positioned_dfs = [
        _render_turns(regular).withColumns(
            {
                name: F.sum(F.expr(expr)).over(window)
                for name, expr in POSITION_EXPRESSIONS.items()
            }
        )
    ]
    if skewed is not None:
        turns = _render_turns(skewed).withColumn("key", F.struct(*PART_KEY))
        positioned_dfs.append(
            OrderedBlocks.of_even_size(
                turns, ["key"], MESSAGE_SORT_COLUMNS
            ).running_sum(POSITION_EXPRESSIONS)
        )
    return union_all(
        _build_sections(turns, loss_role, turns_per_part) for turns in positioned_dfs
    )


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (`conv_id`, `turn`, `role`, `text`) to one message event each, keeping duplicates."""
    event_exprs = (
        "monotonically_increasing_id() AS message_id",
        "0L AS seq",
        "'message' AS kind",
    )
    return turns.selectExpr("conv_id", "turn", *event_exprs, "role", "text")


def find_split_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the `conv_id` of each conversation with multiple parts, or enough events for multiple sections."""
    parts = events.groupBy("conv_id", _part_index(turns_per_part)).count()
    sizes = parts.groupBy("conv_id").agg(
        F.count("*").alias("parts"), F.sum("count").alias("events")
    )
    return sizes.where(
        (F.col("parts") > 1) | (F.col("events") > turns_per_part)
    ).select("conv_id")


def resolve_final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the final state of each message: `conv_id`, `part`, `turn`, `message_id`, `role` and `text`.

    Redelivered events are deduplicated. Events are sorted by `seq` (nulls first); ties put deltas last, then sort by
    kind, text and role. The latest non-null role is used. Null texts and roles become empty strings, and null is a
    valid value in the three key columns. Events of unknown or null kind are ignored, as are extra columns.
    """
    return union_all(
        messages
        for messages in _build_messages(events, turns_per_part)
        if messages is not None
    )


def parse_turns(text: Column) -> Column:
    """Invert the chat template, returning an array of each turn's original `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = _unescape_text(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.struct(
            F.replace(
                F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")
            ).alias("role"),
            _unescape_text(F.substr(turn, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without a separator."""
    span_texts = F.transform(
        loss_spans,
        lambda span: _unescape_text(F.substr(text, span["start"] + 1, span["length"])),
    )
    return F.array_join(span_texts, "")


def _build_messages(
    events: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the messages of regular parts, partitioned by part, and of skewed parts (None if there are none)."""
    is_reset = F.col("kind").isin(*RESET_EVENT_KINDS)
    event = F.struct("seq", (~is_reset).alias("appends"), "kind", "text", "role")
    valid_events = events.where(is_reset | (F.col("kind") == "delta")).select(
        "conv_id",
        _part_index(turns_per_part),
        "turn",
        "message_id",
        event.alias("event"),
    )
    if not (hot_keys := HotKeys.of(valid_events, *PART_KEY)):
        return _merge_message_events(valid_events.repartition(*PART_KEY)), None
    regular = valid_events.where(~hot_keys.matches()).repartition(*PART_KEY)
    return _merge_message_events(regular), _merge_message_events(
        _drop_superseded_events(valid_events.where(hot_keys.matches()))
    )


def _drop_superseded_events(events: DataFrame) -> DataFrame:
    """Drop superseded events without collecting them into an array, so a message can have any number of edits."""
    keyed_events = materialize(events.withColumn("key", F.struct(*MESSAGE_KEY)))
    latest_events = materialize(
        keyed_events.groupBy("key").agg(
            F.expr("max(IF(event.appends, NULL, event)) AS last_restart"),
            F.expr("max(IF(event.role IS NULL, NULL, event)) AS last_with_role"),
            F.expr("count(*) AS events"),
        )
    )
    keep_condition = (
        "last_restart IS NULL OR event >= last_restart OR event = last_with_role"
    )
    hot_keys = HotKeys.of_counts(latest_events, F.col("events"), "key")
    return salted_join(
        keyed_events, latest_events, hot_keys, "left_semi", keep_condition
    ).drop("key")


def _merge_message_events(events: DataFrame) -> DataFrame:
    histories = events.groupBy(*MESSAGE_KEY).agg(
        F.array_sort(F.collect_set("event")).alias("log")
    )
    active_count = F.expr(
        "coalesce(nullif(array_position(reverse(log.appends), false), 0), size(log))"
    ).cast("int")
    active_events = histories.withColumn(
        "in_force", F.slice("log", -active_count, active_count)
    )
    return active_events.where("in_force[0].kind <> 'delete'").select(
        *MESSAGE_KEY,
        F.expr("coalesce(try_element_at(array_compact(log.role), -1), '') AS role"),
        F.array_join("in_force.text", "").alias("text"),
    )


def _render_turns(messages: DataFrame) -> DataFrame:
    """Add the templated message as `rendered`, and the length of its escaped text as `length`."""
    encoded_role = F.replace(
        F.replace("role", F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")
    )
    header = F.concat(F.lit(TURN_START), _escape_text(encoded_role), F.lit("\n"))
    body = _escape_text(F.col("text"))
    return messages.withColumns(
        {"rendered": F.concat(header, body, F.lit(TURN_END)), "length": F.length(body)}
    )


def _build_sections(turns: DataFrame, loss_role: str, section_size: int) -> DataFrame:
    """Concatenate turns into sections of up to `section_size`, with loss spans relative to the section start.

    `turns` must have the columns named in `POSITION_EXPRESSIONS`.
    """
    start = (F.col("end") - len(TURN_END) - F.col("length")).alias("start")
    sections = turns.groupBy(
        *PART_KEY, F.floor((F.col("nth") - 1) / section_size).alias("section")
    ).agg(
        F.expr(
            "array_join(array_sort(collect_list(struct(nth, rendered))).rendered, '') AS text"
        ),
        F.expr("min(end - length(rendered)) AS origin"),
        F.array_sort(
            F.collect_list(
                F.when(F.col("role") == loss_role, F.struct(start, "length"))
            )
        ).alias("spans"),
    )
    relative_spans = "transform(spans, span -> struct(int(span.start - origin) AS start, span.length AS length))"
    return sections.selectExpr(
        *PART_KEY, "section", "text", f"{relative_spans} AS loss_spans"
    )


def _part_index(turns_per_part: int) -> Column:
    return F.floor(F.col("turn") / turns_per_part).alias("part")


def _escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def _unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")

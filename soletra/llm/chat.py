"""Chat transcripts for training, rebuilt from the event logs of a chat service.

Each event has a `conv_id`, an integer `turn`, a `message_id` that distinguishes messages within the same
turn, a `seq` number that orders the events, a `kind`, a `role` and a `text`. The kinds are:

- `message` starts a message, and `edit` replaces its text;
- `delta` appends a streamed chunk to it;
- `regenerate` discards its content and restarts it with the event's own text, if any;
- `delete` removes it until a later event recreates it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soletra.errors import InvalidRequestError, require_columns
from soletra.llm.corpus import to_non_null_text
from soletra.llm.expressions import to_code_points, let, prefix_scan, slice_code_points

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")
TURNS_PER_PART = 256


def escape(text: Column) -> Column:
    r"""Escape all control tokens by adding a backslash inside `<|`, `<\|` and so on. Other text is unchanged."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text exactly."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def part_number(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the index of the conversation part containing the row's `turn`, or null if `turn` is null."""
    if turns_per_part < 1:
        raise InvalidRequestError("a part needs at least one turn")
    return F.floor(F.col("turn") / turns_per_part)


def _resolve_message(history: Column) -> Column:
    """Replay one message's sorted events and return its final state, or null if it was deleted."""
    role = F.coalesce(
        F.try_element_at(F.array_compact(history.role), F.lit(-1)), F.lit("")
    )
    last_reset_index = F.array_max(
        F.transform(
            history, lambda event, i: F.when(event.kind != "delta", i).otherwise(0)
        )
    )

    def build_message(active_events: Column) -> Column:
        first = active_events[0]
        text = F.array_join(active_events.text, "")
        fields = (
            first.turn.alias("turn"),
            first.message_id.alias("message_id"),
            role.alias("role"),
            text.alias("text"),
        )
        return F.when(first.kind != "delete", F.struct(*fields))

    return let(F.slice(history, last_reset_index + 1, F.size(history)), build_message)


def _resolve_messages(event_log: Column) -> Column:
    """Return the non-deleted messages from a sorted log in which each message's events are contiguous."""

    def mark_message_start(event: Column, i: Column) -> Column:
        previous = F.get(event_log, i - 1)
        is_same_message = (
            (i > 0)
            & event.turn.eqNullSafe(previous.turn)
            & event.message_id.eqNullSafe(previous.message_id)
        )
        return F.when(~is_same_message, i)

    def resolve_groups(start_indices: Column) -> Column:
        def resolve_group(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(start_indices, i + 1), F.size(event_log))
            return let(F.slice(event_log, start + 1, end - start), _resolve_message)

        return F.array_compact(F.transform(start_indices, resolve_group))

    return let(
        F.array_compact(F.transform(event_log, mark_message_start)), resolve_groups
    )


def _replay_events_by_part(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the final ordered `messages` per `conv_id` and `part`, dropping parts with no remaining messages."""
    require_columns(
        events, ["conv_id", "turn", "message_id", "seq", "kind", "role", "text"]
    )
    rank = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind"))
    event = F.struct(
        "turn",
        "message_id",
        "seq",
        rank.alias("rank"),
        "kind",
        "role",
        to_non_null_text().alias("text"),
    )
    parts = events.filter(rank > 0).groupBy(
        "conv_id", part_number(turns_per_part).alias("part")
    )
    event_logs = parts.agg(F.sort_array(F.collect_set(event)).alias("log"))
    non_empty_parts = F.filter(
        F.array(_resolve_messages(F.col("log"))), lambda messages: F.size(messages) > 0
    )
    return event_logs.select(
        "conv_id", "part", F.explode(non_empty_parts).alias("messages")
    )


def _render_parts(parts: DataFrame, trained_role: str) -> DataFrame:
    turns = F.col("turns")

    def format_turn(message: Column) -> Column:
        header = F.concat(F.lit(TURN_START), F.url_encode(message.role), F.lit("\n"))
        is_trained_role = message.role == trained_role
        return F.struct(
            header.alias("head"),
            escape(message.text).alias("body"),
            is_trained_role.alias("loss"),
        )

    def build_loss_span(end_offset: Column, i: Column) -> Column:
        end = end_offset - len(TURN_END)
        return F.when(
            turns[i].loss,
            F.struct((end - F.length(turns[i].body)).alias("start"), end.alias("end")),
        )

    end_offsets = prefix_scan(
        F.transform(
            turns,
            lambda turn: F.length(turn.head) + F.length(turn.body) + len(TURN_END),
        )
    )
    text = F.array_join(
        F.transform(
            turns, lambda turn: F.concat(turn.head, turn.body, F.lit(TURN_END))
        ),
        "",
    )
    return parts.withColumn("turns", F.transform("messages", format_turn)).select(
        "conv_id",
        "part",
        text.alias("text"),
        F.array_compact(F.transform(end_offsets, build_loss_span)).alias("loss_spans"),
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Return the final `role` and `text` of each non-deleted message, keyed by (conv_id, turn, message_id).

    The log is partitioned by conversation and `part_number`, so no task has to hold an entire long conversation.
    Redelivered events are deduplicated before the shuffle. Ties in `seq` are broken by `EVENT_KINDS` order and
    then by content; a null `seq` sorts first. Key comparison is null-safe, null text is treated as empty, and the
    role is the last non-null one, or empty. Events with a null or unknown kind are ignored, as are extra columns.
    """
    return _replay_events_by_part(events, TURNS_PER_PART).select(
        "conv_id", F.inline("messages")
    )


def render_transcripts(
    messages: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    trained_role: str = "assistant",
) -> DataFrame:
    """Render transcripts as (conv_id, part, text, loss_spans). A conversation is its parts concatenated in order.

    Each turn consists of `TURN_START`, the URL-encoded role, a newline, the escaped text and `TURN_END`.
    `loss_spans` holds the (start, end) code point offsets of each `trained_role` message's text. A part covers
    `turns_per_part` turn numbers, which bounds row size regardless of conversation length. Messages with a null
    turn go into a final part whose `part` is null.
    """
    message = F.struct(
        "turn",
        "message_id",
        to_non_null_text("role").alias("role"),
        to_non_null_text().alias("text"),
    )
    parts = messages.groupBy("conv_id", part_number(turns_per_part).alias("part"))
    return _render_parts(
        parts.agg(F.sort_array(F.collect_list(message)).alias("messages")), trained_role
    )


def format_chats(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    trained_role: str = "assistant",
) -> DataFrame:
    """Combine `replay_events` and `render_transcripts` in a single shuffle. An empty log produces no rows."""
    return _render_parts(_replay_events_by_part(events, turns_per_part), trained_role)


def parse_turns(transcript: Column) -> Column:
    """Parse a rendered transcript back into the original (role, text) of each turn."""

    def parse_turn(role_and_body: Column) -> Column:
        body = F.left(role_and_body[1], F.length(role_and_body[1]) - len(TURN_END))
        return F.struct(
            F.url_decode(role_and_body[0]).alias("role"), unescape(body).alias("text")
        )

    rendered_turns = F.filter(
        F.split(transcript, rf"\Q{TURN_START}\E"), lambda _, i: i > 0
    )
    return F.transform(
        rendered_turns, lambda turn: let(F.split(turn, "\n", 2), parse_turn)
    )


def extract_loss_span_texts(transcript: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span from a rendered transcript."""

    def extract_spans(code_points: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: unescape(slice_code_points(code_points, span.start, span.end)),
        )

    return let(to_code_points(transcript), extract_spans)

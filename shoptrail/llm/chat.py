"""Turning logs of chat events into training text, with built-in functions only.

An event has ``conv_id``, the ``turn`` and ``message_id`` of its message, a ``seq`` that orders the
log, a ``kind``, a ``role`` and a ``text``. A ``delta`` appends to its message. A ``message``,
``edit`` or ``regenerate`` starts the message anew, and a ``delete`` withdraws it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    floor,
    length,
    lit,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from shoptrail.llm.expressions import (
    let,
    null_to_empty,
    array_cumsum,
    extract_substrings,
)
from shoptrail.llm.steps import broadcast_if_small
from shoptrail.sources.scratch import stored

RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Writes a turn as ``turn_start``, its role, ``text_start``, its text and ``turn_end``.

    Within roles and texts, a backslash is doubled and one is put after the first character of each
    marker and ``reserved`` string. So no text can pose as a turn, and every text can be restored.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        openers = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or openers & set(control[1:]):
                raise ValueError(
                    f"{control!r} is too short, or could overlap another marker"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        openers = (
            f"{re.escape(own[0])}(?={re.escape(own[1:])})" for own in self.controls
        )
        return regexp_replace(text, "|".join((r"\\", *openers)), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn in a formatted text."""

        def turn(fields: Column) -> Column:
            role = fields[0].substr(lit(len(self.turn_start) + 1), length(fields[0]))
            role, text = map(self.unescape, (role, fields[1]))
            return struct(role.alias("role"), text.alias("text"))

        turns = array_remove(split(formatted, re.escape(self.turn_end)), "")
        return transform(
            turns, lambda own: let(split(own, re.escape(self.text_start)), turn)
        )

    def read_trained(self, formatted: Column, loss_spans: Column) -> Column:
        """The original texts under a loss mask."""
        return transform(
            extract_substrings(formatted, loss_spans), lambda text: self.unescape(text)
        )


def _part_index(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Which stretch of its conversation a row's ``turn`` lies in. Null turns come last."""
    return coalesce(floor(col("turn") / turns_per_part), lit(2**63 - 1))


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Log each finished row of ``conv_id``, ``turn``, ``role`` and ``text`` as one message.

    Rows that share a turn, repeated ones too, stay apart and are numbered by role and text. The
    events come partitioned as ``format_log`` needs them, so that it does not shuffle them again.
    """
    within_turn = Window.partitionBy("conv_id", _part_index(), "turn").orderBy(
        "role", "text"
    )
    return turns.repartition("conv_id", _part_index()).select(
        "conv_id",
        "turn",
        row_number().over(within_turn).alias("message_id"),
        lit(0).alias("seq"),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Replay a log into its final messages: ``conv_id``, ``turn``, ``message_id``, role and text.

    Each conversation's log is split by message, so only one message's events are ever gathered. An
    event that was logged twice counts once, ties in ``seq`` put restarts first and then go by
    content, and a null ``seq`` comes first. Events of a null or unknown kind are ignored. A null
    text is empty, the role is the last one given, and null ids are ids like any other. Further
    columns are ignored, and an empty log has no messages.
    """
    is_delta = col("kind") == "delta"
    event = struct("seq", is_delta.alias("appends"), "kind", "role", "text")
    logs = (
        events.filter(is_delta | col("kind").isin(*RESET_EVENT_TYPES))
        .groupBy("conv_id", _part_index(), "turn", "message_id")
        .agg(sort_array(collect_set(event)).alias("log"))
    )
    restarts = transform(
        "log", lambda own, at: when(~own["appends"], at + 1).otherwise(1)
    )
    live = logs.withColumn("live", F.slice("log", array_max(restarts), size("log")))
    return live.filter(col("live")[0]["kind"] != "delete").select(
        "conv_id",
        "turn",
        "message_id",
        try_element_at(array_compact("log.role"), lit(-1)).alias("role"),
        array_join("live.text", "").alias("text"),
    )


def render(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format final messages as rows of ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    A conversation is cut into parts of ``turns_per_part`` turn numbers, so that an endless one is
    spread over many tasks. Joined in order, the parts are the whole conversation. The spans give
    ``start`` and exclusive ``end``, in code points of their part, of the texts to train on.

    Messages go by ``turn`` and then ``message_id``, with null turns last in a part of their own. A
    null role or text is written as empty. Further columns are ignored.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    head = concat(
        lit(template.turn_start), template.escape(role), lit(template.text_start)
    )
    message = struct(
        "turn",
        "message_id",
        head.alias("head"),
        template.escape(text).alias("body"),
        role.isin(list(template.trained_roles)).alias("trained"),
    )
    parts = messages.groupBy("conv_id", _part_index(turns_per_part).alias("part")).agg(
        sort_array(collect_list(message)).alias("messages")
    )

    def written(own: Column) -> Column:
        return concat(own["head"], own["body"], lit(template.turn_end))

    def span(own: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.turn_end)
        start = end - length(own["body"])
        return when(own["trained"], struct(start.alias("start"), end.alias("end")))

    turn_ends = array_cumsum(transform("messages", lambda own: length(written(own))))
    return parts.select(
        "conv_id",
        "part",
        array_join(transform("messages", written), "").alias("formatted"),
        array_compact(zip_with("messages", turn_ends, span)).alias("loss_spans"),
    )


def format_log(events: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Fold a log and render its final messages, in one shuffle by conversation and part."""
    return render(replay_events(events.repartition("conv_id", _part_index())), template)


def digest_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Digest each conversation from its formatted parts alone, to compare it with its source.

    Parts are parsed where they lie, and a conversation that is all in part 0 is digested there too.
    A digest needs its input in one piece, so the text of any other conversation is brought
    together. ``turns_sha256`` covers each role and text, followed by a line break each, and
    ``loss_sha256`` the texts under the mask with nothing between them.
    """

    def line(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    formatted = col("formatted")
    # The filter reaches the log's scan, so finding the long conversations formats only their tails.
    tails = parts.filter("part != 0").selectExpr(
        "conv_id AS long_id", "true AS is_long"
    )
    long_ones = broadcast_if_small(stored(tails.distinct()))
    own = parts.select("conv_id", "part", "formatted", "loss_spans")
    parsed = own.join(long_ones, expr("conv_id <=> long_id"), "left").select(
        "conv_id",
        "part",
        "is_long",
        transform(template.read_turns(formatted), line).alias("turns"),
        array_join(template.read_trained(formatted, col("loss_spans")), "").alias(
            "trained"
        ),
        length(formatted).alias("chars"),
    )

    def digest(text: Column) -> Column:
        sent = when(col("is_long"), text).otherwise(sha2(text, 256))
        ordered = sort_array(collect_list(struct("part", sent.alias("sent"))))
        joined = array_join(ordered["sent"], "")
        return when(bool_or("is_long"), sha2(joined, 256)).otherwise(joined)

    return parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        digest(array_join("turns", "")).alias("turns_sha256"),
        F.sum(length("trained")).alias("loss_chars"),
        digest(col("trained")).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )

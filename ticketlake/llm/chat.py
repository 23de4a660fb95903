"""Reconstruct conversations from event logs and render them for training, using only DataFrame functions.

Each event has a `conv_id`, a `message_id`, that message's `turn` in the conversation, a sequence number `seq`, a
`kind`, a `role` and a `text`. The event kinds are:

    message     creates the message with its initial text
    delta       appends text, as in a streamed response
    edit        replaces the current text
    regenerate  discards the current response and starts a new one with its text
    delete      removes the message, unless a later message, edit or regenerate event restores it

The template is `<s>[SYS]…[/SYS][INST]…[/INST][ASST]…</s>`, with `[ROLE]name[TEXT]…[/ROLE]` for any other role.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
TRAINED_ROLE = "assistant"

# Control tokens of the chat template.
BOS_TOKEN = "<s>"
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("[ASST]", "</s>"),
}
ROLE_OPENER = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_CLOSER = "[/ROLE]"

_OPENING_MARKERS = [opener for opener, _ in TURN_MARKERS.values()]
_CLOSING_MARKERS = [closer for _, closer in TURN_MARKERS.values()] + [ROLE_CLOSER]
_CONTROL_SUFFIX_PATTERN = "|".join(
    re.escape(token[1:])
    for token in (
        BOS_TOKEN,
        ROLE_OPENER,
        ROLE_TEXT,
        *_OPENING_MARKERS,
        *_CLOSING_MARKERS,
    )
)
_OPENING_MARKER_PATTERN = "|".join(
    [
        *map(re.escape, _OPENING_MARKERS),
        f"{re.escape(ROLE_OPENER)}(.*?){re.escape(ROLE_TEXT)}",
    ]
)
_PART_KEYS = ["conv_id", "part"]
_UNBOUNDED = 10**19


def format_conversations(
    events: DataFrame, turns_per_part: int | None = 4096
) -> DataFrame:
    """Fold and render events, returning `conv_id`, `part`, `formatted` and the `loss_spans` of assistant messages.

    The log is shuffled once. Turns 0 to `turns_per_part` - 1 form part 0 and so on, which splits very long
    conversations across tasks and rows. Null turns go to part 0. Pass None for one row per conversation.
    """
    return render_messages(fold_events(events, turns_per_part))


def fold_events(events: DataFrame, turns_per_part: int | None = 4096) -> DataFrame:
    """Return the final state of each message: `conv_id`, `part`, `turn`, `message_id`, `role` and `text`.

    Duplicate events are applied once. Ties on `seq` are broken by `EVENT_KINDS` order, then by text, and a null `seq`
    sorts first. A null kind defaults to `message` and unknown kinds are ignored. Null text is treated as empty, and
    null ids and turns are grouped like any other value. The role is the latest non-null one, or an empty string.
    """
    kind = F.coalesce(F.col("kind").cast("string"), F.lit("message"))
    # A constant part would be optimised out of the windows but not the repartition, causing a second shuffle.
    part = F.coalesce(F.expr(f"turn DIV {turns_per_part or _UNBOUNDED}"), F.lit(0))
    valid_events = events.filter(kind.isin(*EVENT_KINDS)).select(
        "conv_id",
        part.alias("part"),
        "turn",
        "message_id",
        F.struct(
            "seq",
            F.array_position(F.lit(list(EVENT_KINDS)), kind).alias("precedence"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
            F.col("role").cast("string").alias("role"),
            kind.alias("kind"),
        ).alias("event"),
    )
    message_keys = [*_PART_KEYS, "turn", "message_id"]
    newest_first = Window.partitionBy(*message_keys).orderBy(F.desc("event"))
    later_events = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    is_superseded = F.count_if(F.col("event.kind") != "delta").over(later_events) > 0
    is_duplicate = F.col("event").eqNullSafe(F.lag("event").over(newest_first))
    events_by_message = (
        valid_events.repartition(*_PART_KEYS)
        .withColumn("effective", F.when(~is_superseded & ~is_duplicate, F.col("event")))
        .groupBy(*message_keys)
        .agg(
            F.sort_array(F.collect_list("effective")).alias("effective"),
            F.max(
                F.when(
                    F.col("event.role").isNotNull(), F.struct("event.seq", "event.role")
                )
            ).alias("named"),
        )
    )
    return events_by_message.filter(F.col("effective")[0]["kind"] != "delete").select(
        *message_keys,
        F.coalesce("named.role", F.lit("")).alias("role"),
        F.array_join("effective.text", "").alias("text"),
    )


def render_messages(messages: DataFrame) -> DataFrame:
    """Apply the chat template to the output of `fold_events`, ordered by turn (nulls last), role and text.

    `loss_spans` holds the code-point range (`start`, exclusive `end`) of each assistant text in `formatted`.
    """
    role = F.col("role")
    opener = F.concat(F.lit(ROLE_OPENER), escape_control_tokens(role), F.lit(ROLE_TEXT))
    closer = F.lit(ROLE_CLOSER)
    for role_name, (role_opener, role_closer) in TURN_MARKERS.items():
        opener = F.when(role == role_name, role_opener).otherwise(opener)
        closer = F.when(role == role_name, role_closer).otherwise(closer)
    turns = messages.withColumns(
        {
            "opener": opener,
            "body": escape_control_tokens(F.col("text")),
            "closer": closer,
        }
    )

    rendered = F.concat("opener", "body", "closer")
    turn_window = Window.partitionBy(*_PART_KEYS).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    turn_end = len(BOS_TOKEN) + F.sum(F.length(rendered)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    turns_with_spans = turns.withColumn("end", turn_end - F.length("closer")).select(
        *_PART_KEYS,
        F.struct(
            F.struct((F.col("end") - F.length("body")).alias("start"), "end").alias(
                "span"
            ),
            (role == TRAINED_ROLE).alias("trained"),
            rendered.alias("rendered"),
        ).alias("turn"),
    )
    turns_by_part = turns_with_spans.groupBy(*_PART_KEYS).agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    return turns_by_part.select(
        *_PART_KEYS,
        F.concat(F.lit(BOS_TOKEN), F.array_join("turns.rendered", "")).alias(
            "formatted"
        ),
        F.filter("turns", lambda turn: turn["trained"])["span"].alias("loss_spans"),
    )


def escape_control_tokens(text: Column) -> Column:
    """Insert a backslash after each control token's opening bracket. Tokens that look escaped get an extra one."""
    return F.regexp_replace(
        text, rf"([<\[])(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", r"$1\\"
    )


def unescaped(text: Column) -> Column:
    """Reverse `escape_control_tokens`."""
    return F.regexp_replace(
        text, rf"([<\[])\\(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", "$1"
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a rendered conversation into an array of (`role`, `text`) structs."""
    opener_pattern = rf"(?s)\A(?:{_OPENING_MARKER_PATTERN})"

    def parse_turn(turn: Column) -> Column:
        role = unescaped(F.regexp_extract(turn, opener_pattern, 1))
        for role_name, (role_opener, _) in TURN_MARKERS.items():
            role = F.when(turn.startswith(role_opener), role_name).otherwise(role)
        return F.struct(
            role.alias("role"),
            unescaped(F.regexp_replace(turn, opener_pattern, "")).alias("text"),
        )

    turns = F.split(
        F.substr(formatted, F.lit(len(BOS_TOKEN) + 1)),
        "|".join(map(re.escape, _CLOSING_MARKERS)),
    )
    return F.transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return F.array_join(F.transform(texts, unescaped), "")

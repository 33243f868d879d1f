"""Chat formatting: every participant's view of a dialogue as a training text.

For each participant the dialogue is rendered once more, with that speaker as the
assistant and the others as named users. Only the assistant's own words are to be learned;
`learn` holds their character ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
#: A rendered text holds so many turn numbers; longer dialogues go on in the next part.
TURNS_PER_PART = 256


def _message(speaker: Column, view: Column, text: Column) -> tuple[Column, Column]:
    """The opening and the words of one message, seen by `view`."""
    name = F.regexp_replace(F.coalesce(speaker, F.lit("unknown")), r"[\s<>|]+", "_")
    opening = (
        F.when(speaker.eqNullSafe(F.lit(SYSTEM)), "<|system|>\n")
        .when(speaker.eqNullSafe(view), "<|assistant|>\n")
        .otherwise(F.concat(F.lit("<|user "), name, F.lit("|>\n")))
    )
    # Text that looks like a marker must not open a message.
    return opening, F.concat(F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |")), F.lit("<|end|>\n"))


def rotate_perspectives(conversations: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render each dialogue for each of its participants.

    `conversations` has conv_id, turn, role (the speaker) and text. Returns conv_id,
    speaker, part, n_messages, text and learn: an array of (start, end) character
    positions, the end not included. The parts of a view, joined in order, are the whole
    dialogue, so a dialogue of any length is spread over rows of bounded size.

    System messages stay system messages; a dialogue of nothing else has no view. A null
    role is a participant called "unknown", a null text an empty message. Messages with
    the same turn are ordered by role and text, those without a turn come first, and
    repeated rows are repeated messages. A row without conv_id is a dialogue of its own.
    An empty table gives an empty result; further columns are ignored.
    """
    rows = conversations.select(
        "conv_id",
        F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).alias("lone"),
        "turn",
        "role",
        "text",
        F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).cast("long").alias("part"),
    )
    key = F.struct("conv_id", "lone").alias("dialogue")
    views = rows.where(~F.col("role").eqNullSafe(F.lit(SYSTEM))).select(key, F.col("role").alias("speaker")).distinct()
    opening, words = _message(F.col("role"), F.col("speaker"), F.col("text"))
    said = rows.withColumn("dialogue", key).join(views, "dialogue").select(
        "dialogue",
        "speaker",
        "part",
        F.struct("turn", "role", "text", opening.alias("opening"), words.alias("words")).alias("message"),
    )
    parts = said.groupBy("dialogue", "speaker", "part").agg(F.sort_array(F.collect_list("message")).alias("messages"))
    empty = "cast(array() as array<struct<start: int, end: int>>)"
    ranges = F.expr(
        f"""aggregate(messages, named_struct('at', 0, 'found', {empty}), (s, m) -> named_struct(
            'at', s.at + length(m.opening) + length(m.words),
            'found', if(m.role <=> speaker, array_append(s.found, named_struct(
                'start', s.at + length(m.opening), 'end', s.at + length(m.opening) + length(m.words))), s.found)
        )).found"""
    )
    return parts.select(
        "dialogue.conv_id",
        F.coalesce("speaker", F.lit("unknown")).alias("speaker"),
        "part",
        F.size("messages").alias("n_messages"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["opening"], m["words"])), "").alias("text"),
        ranges.alias("learn"),
    )

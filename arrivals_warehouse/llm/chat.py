"""Chat formatting: turn order, control strings and loss flags from a declarative template.

A template states how turns are marked, which role may follow which, and whose texts
are learned. Formatting gives segments of text, each with a flag that tells
whether a model's loss counts there. Control strings inside texts are escaped, so no text can
end its own turn or open another, and every text can be read back.

All of it is column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written. All marks begin with <| and end with |>."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    start: str = "start"
    final: tuple[str, ...] = ("assistant",)
    #: For each state the roles that may come next; a role's name is the state after it.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )


def escaped(text: Column) -> Column:
    """One exclamation mark more in every <|, <!|, <!!| and so on, so that no <| is left."""
    return F.regexp_replace(text, r"<(!*)\|", r"<!$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<!(!*)\|", r"<$1|")


def role_name(role: Column) -> Column:
    """A role as it stands in a mark: percent signs, line ends and < are percent-encoded."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def role_read(name: Column) -> Column:
    return F.replace(F.replace(F.replace(name, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def turns_in_order(turns: Column, template: ChatTemplate) -> Column:
    """Run the roles through the template's states: true if each may follow and the last may end."""
    steps = F.create_map(*(F.lit(x) for state, roles in template.follows.items() for role in roles for x in (f"{state}\n{role}", role)))
    last = F.aggregate(turns, F.lit(template.start), lambda state, turn: F.coalesce(steps[F.concat(state, F.lit("\n"), turn["role"])], F.lit("")))
    return last.isin(*template.final)


def format_conversations(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation with its segments in order.

    Returns conv_id, n_turns, in_order (the roles follow the template) and segments, an array
    of text and learn. Turns are ordered by turn, equal ones by role and text; null
    roles and texts are empty. Conversations out of order are formatted like the others.
    """
    template = template or ChatTemplate()
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    def segments(turn: Column) -> Column:
        parts = (
            (F.concat(F.lit(template.opening), role_name(turn["role"]), F.lit("\n")), F.lit(False)),
            (escaped(turn["text"]), turn["role"].isin(*template.learned)),
            (F.lit(template.closing + "\n"), F.lit(False)),
        )
        return F.array(*(F.struct(text.alias("text"), learn.alias("learn")) for text, learn in parts))

    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        turns_in_order(F.col("turns"), template).alias("in_order"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text on which a loss counts, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescaped(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    template = template or ChatTemplate()
    parts = F.split(formatted, template.opening.replace("|", r"\|"))
    end = len(template.closing) + 1

    def turn(part: Column) -> Column:
        name = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.char_length(name) + 2, F.char_length(part) - F.char_length(name) - 1 - end)
        return F.struct(role_read(name).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of all turns and of the learned text."""
    texts = format_conversations(conversations).withColumns({"formatted": formatted_text(F.col("segments")), "learned": learned_text(F.col("segments"))})
    turns = texts.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )

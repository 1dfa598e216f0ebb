"""Format conversations into marked text with a loss flag per segment.

A template declares, per role, the control strings around a turn and whether
its text is learned, and which role may follow which.  A finite-state machine
over the roles checks the order of the turns.  Control strings that occur
inside a text are escaped by a backslash after their first character, plus one
for every backslash already there, so the marked text can be read back exactly.

Everything is a built-in expression; no Python runs on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Turn(NamedTuple):
    opening: str
    closing: str
    learned: bool = False


class Template(NamedTuple):
    """``role_end`` closes the role name that turns of undeclared roles carry."""

    turns: Mapping[str, Turn]
    other: Turn
    role_end: str
    may_follow: Mapping[str, tuple[str, ...]]

    def controls(self) -> list[str]:
        marks = [mark for turn in [*self.turns.values(), self.other] for mark in (turn.opening, turn.closing)]
        return list(dict.fromkeys([*marks, self.role_end]))


START = "start"
INSTRUCTIONS = Template(
    turns={
        "system": Turn("[SYS]", "[/SYS]"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("[ANS]", "</s>", learned=True),
    },
    other=Turn("[TURN]", "[/TURN]"),
    role_end="[TEXT]",
    may_follow={START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)


def _escapable(template: Template) -> list[tuple[str, str]]:
    """Patterns of the first character and of the rest of the control strings, by first character."""
    rests: dict[str, list[str]] = {}
    for mark in template.controls():
        rests.setdefault(re.escape(mark[0]), []).append(re.escape(mark[1:]))
    return [(first, "|".join(rest)) for first, rest in rests.items()]


def escape(text: Column, template: Template) -> Column:
    for first, rest in _escapable(template):
        text = F.regexp_replace(text, f"({first})(\\\\*)({rest})", r"$1\\$2$3")
    return text


def unescape(text: Column, template: Template) -> Column:
    for first, rest in _escapable(template):
        text = F.regexp_replace(text, f"({first})\\\\(\\\\*)({rest})", "$1$2$3")
    return text


def turn_segments(role: Column, text: Column, template: Template) -> Column:
    """The segments of one turn: opening, text and closing, each with its loss flag."""
    segment = lambda value, learned: F.struct(value.alias("text"), F.lit(learned).alias("learned"))
    marked = lambda opening, turn: F.array(segment(opening, False), segment(escape(text, template), turn.learned), segment(F.lit(turn.closing), False))
    other = marked(F.concat(F.lit(template.other.opening), escape(role, template), F.lit(template.role_end)), template.other)
    return reduce(lambda rest, item: F.when(role == item[0], marked(F.lit(item[1].opening), item[1])).otherwise(rest), template.turns.items(), other)


def turns_until_fault(roles: Column, template: Template) -> Column:
    """How many turns the state machine accepts before the first that may not follow."""
    allowed = F.create_map(*[F.lit(x) for state, nexts in template.may_follow.items() for role in nexts for x in (f"{state}>{role}", role)])
    step = lambda at, role: F.struct(
        F.when(at["state"].isNotNull(), F.try_element_at(allowed, F.concat(at["state"], F.lit(">"), role))).alias("state"), at["seen"].alias("seen")
    )
    count = lambda at: F.struct(at["state"].alias("state"), (at["seen"] + at["state"].isNotNull().cast("int")).alias("seen"))
    start = F.struct(F.lit(START).alias("state"), F.lit(0).alias("seen"))
    return F.aggregate(roles, start, lambda at, role: count(step(at, role)), lambda at: at["seen"])


def format_conversations(rows: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row per conversation: its segments in turn order and how far the turn order is valid.

    ``rows`` has conv_id, turn, role and text; other columns take no part.
    Null roles and texts count as empty.  Rows without a turn number come
    first; rows that share one are ordered by role and text; repeated rows all
    stay.  Rows without a conv_id form one conversation.  Texts are escaped
    and marked before the rows of a conversation are brought together.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turns = rows.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("key"), turn_segments(role, text, template).alias("segments"))
    ordered = F.sort_array(F.collect_list(F.struct("key", "segments")))
    return (
        turns.groupBy("conv_id")
        .agg(ordered.alias("turns"))
        .select(
            "conv_id",
            F.flatten("turns.segments").alias("segments"),
            F.size("turns").alias("n_turns"),
            turns_until_fault(F.col("turns.key.role"), template).alias("n_valid_turns"),
        )
    )


def read_turns(formatted: Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns (role, text) of a marked text, unescaped."""
    shape = lambda turn: f"{re.escape(turn.opening)}.*?{re.escape(turn.closing)}"
    pieces = F.regexp_extract_all(formatted, F.lit(f"(?s){'|'.join(map(shape, [*template.turns.values(), template.other]))}"), F.lit(0))

    def inner(piece: Column, opening: Column | str, closing: str) -> Column:
        skipped = F.length(opening) if isinstance(opening, Column) else F.lit(len(opening))
        return F.substring(piece, skipped + 1, F.length(piece) - skipped - len(closing))

    def turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), unescape(text, template).alias("text"))

    def read(piece: Column) -> Column:
        header = F.concat(F.substring_index(piece, template.role_end, 1), F.lit(template.role_end))
        other = turn(unescape(inner(header, template.other.opening, template.role_end), template), inner(piece, header, template.other.closing))
        return reduce(
            lambda rest, item: F.when(piece.startswith(item[1].opening), turn(F.lit(item[0]), inner(piece, item[1].opening, item[1].closing))).otherwise(rest),
            template.turns.items(),
            other,
        )

    return F.transform(pieces, read)


def digest_formatted(conversations: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Read formatted conversations back and digest their turns and their learned text."""
    joined = lambda parts: F.array_join(parts, "")
    learned = F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"], template))
    return (
        conversations.select("conv_id", "n_valid_turns", joined(F.col("segments.text")).alias("formatted"), joined(learned).alias("learned"))
        .select("*", read_turns(F.col("formatted"), template).alias("turns"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "n_valid_turns",
        )
    )

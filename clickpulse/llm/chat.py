"""Chat formatting by a finite-state machine over roles.

A template says declaratively how each role's turns are marked, which may follow which,
and which are learned from.  The machine's state is the role of the last turn.  Each
turn becomes segments of text, each with a flag that says whether training counts its
loss.  Control strings inside a turn's text are escaped, so a text can't end its own
turn or start another, and everything can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"
SEGMENTS = "array<struct<text:string,loss:boolean>>"


@dataclass(frozen=True)
class ChatTemplate:
    """``follows`` gives, for each state, the roles that may come next."""

    open: str = "<|im_start|>"
    close: str = "<|im_end|>"
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "tool"), "tool": ("assistant", "tool")})
    learned: tuple[str, ...] = ("assistant",)

    def escape(self, text: str) -> str:
        """Put a backslash behind the first character of each control string, and one more where there are some."""
        return self.inner(r"\\*").sub(lambda m: m[1] + "\\" + m[0][1:], text)

    def unescape(self, text: str) -> str:
        return self.inner(r"\\+").sub(lambda m: m[1] + m[0][2:], text)

    def inner(self, slashes: str) -> re.Pattern:
        """A control string whose first character has backslashes behind it."""
        marks = "|".join(f"(?={re.escape(m[0])}{slashes}{re.escape(m[1:])}){re.escape(m[0])}" for m in (self.open, self.close))
        return re.compile(f"({marks}){slashes}")

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The pieces of one turn, with their loss flags."""
        return [(f"{self.open}{self.escape(role)}\n", False), (self.escape(text), role in self.learned), (f"{self.close}\n", False)]

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """(role, text) of each turn in formatted text."""
        turns = []
        for turn in formatted.split(f"{self.close}\n")[:-1]:
            role, _, text = turn.removeprefix(self.open).partition("\n")
            turns.append((self.unescape(role), self.unescape(text)))
        return turns


def format_turns(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format every turn of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, position (from 0), role, segments (text and loss flag) and in_order:
    whether the template lets the turn follow the one before it.  Turns out of order are
    formatted too, so a caller can drop or keep them.  Null texts and roles are empty; a
    line break in a role is a space.  Turns with the same number go by role, then text;
    null numbers come first, and rows without a conv_id are one conversation.  Other
    columns are not read.

    The turns of a conversation pass through one task in order, one at a time, so a long
    one takes time but no memory.
    """
    template = template or ChatTemplate()

    def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, position = object(), START, 0
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conv_id != conversation:
                    conversation, state, position = conv_id, START, 0
                out.append((conv_id, position, role, [{"text": t, "loss": x} for t, x in template.segments(role, text)],
                            role in template.follows.get(state, ())))
                state, position = role, position + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*out, strict=True)) or [()] * 5, (
                    pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])), pa.bool_()), strict=True)],
                ["conv_id", "position", "role", "segments", "in_order"])

    return in_turn(turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                                F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"), F.coalesce("text", F.lit("")).alias("text")),
                   "turn", "role", "text").drop("turn").mapInArrow(
        advance, f"conv_id long, position long, role string, segments {SEGMENTS}, in_order boolean")


def in_turn(df: DataFrame, *order: str) -> DataFrame:
    """Each conversation's rows together in one partition, in order."""
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order)

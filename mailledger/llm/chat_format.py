"""Renders conversations as training text that parses back into the same turns.

A template puts a pair of control strings around each turn.  Texts may hold such strings
themselves, so every turn makes a round trip:

1. it is rendered as it is;
2. a deterministic parser reads it back;
3. if what comes back is not the one turn that went in, the control strings in its text are
   escaped by one more backslash each, and it is rendered again, until both are identical.

In a finished text a control string without a backslash before it is therefore always
the template's own, and :meth:`Template.turns` recovers roles and texts exactly.

Turns are dealt by conversation and sorted, and each task writes them out as they come: a
conversation is never held whole.  One that is longer than ``PIECE`` characters goes on in
further rows.

Null texts and roles count as empty.  Turns with the same number stand in the order of
role and text; null numbers come first.  Repeated rows are turns of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailledger.session import ship_package

#: Characters after which a conversation goes on in another row, at the next turn.
PIECE = 1 << 20
#: Rows that a task hands on at once.
ROWS = 256


@dataclass(frozen=True)
class Turn:
    """A turn read back from a formatted text; ``start`` and ``end`` are where its text stands, escapes included."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class Template:
    """Control strings before and after a turn of each role; other roles are named in the turn, before ``says``.

    Control strings must not hold blanks or backslashes.
    """

    roles: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
    )
    other: tuple[str, str] = ("[TURN]", "[/TURN]")
    says: str = "[SAYS]"

    @cached_property
    def _controls(self) -> re.Pattern[str]:
        """A control string and the backslashes before it."""
        marks = {mark for pair in (*self.roles.values(), self.other) for mark in pair} | {self.says}
        return re.compile(r"(\\*)(" + "|".join(map(re.escape, sorted(marks, key=len, reverse=True))) + ")")

    @cached_property
    def _openers(self) -> dict[str, tuple[str | None, str]]:
        """Role and closing string by opening string."""
        return {a: (role, b) for role, (a, b) in self.roles.items()} | {self.other[0]: (None, self.other[1])}

    def escape(self, text: str) -> str:
        return self._controls.sub(r"\\\1\2", text)

    def unescape(self, text: str) -> str:
        return self._controls.sub(lambda m: m[1][1:] + m[2], text)

    def _rendered(self, role: str, text: str) -> str:
        if role in self.roles:
            before, after = self.roles[role]
            return f"{before} {text} {after}"
        return f"{self.other[0]} {role} {self.says} {text} {self.other[1]}"

    def turns(self, formatted: str) -> list[Turn] | None:
        """The turns of a formatted text, or None if it isn't one."""
        marks = ((m.start(), m.end(), m[2]) for m in self._controls.finditer(formatted) if not m[1])
        found, at = [], 0
        for start, end, mark in marks:
            if start != at or mark not in self._openers:
                return None
            role, closer = self._openers[mark]
            if role is None:
                name, (start, after, mark) = end, next(marks, (0, 0, ""))
                if mark != self.says or start < name + 2:
                    return None
                role, end = self.unescape(formatted[name + 1 : start - 1]), after
            start, at, mark = next(marks, (0, 0, ""))
            # A blank on either side keeps the text apart from the control strings.
            if mark != closer or start < end + 2 or formatted[end] != " " or formatted[start - 1] != " ":
                return None
            found.append(Turn(role, self.unescape(formatted[end + 1 : start - 1]), end + 1, start - 1))
        return found if at == len(formatted) else None

    def format(self, role: str, text: str) -> tuple[str, int, int]:
        """A turn that parses back into itself, and where its text stands in it."""
        own_role, own_text = role, text
        for _ in range(3):
            formatted = self._rendered(own_role, own_text)
            back = self.turns(formatted)
            if back and len(back) == 1 and (back[0].role, back[0].text) == (role, text):
                return formatted, back[0].start, back[0].end
            own_role, own_text = role if role in self.roles else self.escape(own_role), self.escape(own_text)
        raise ValueError(f"the template can't hold a turn of role {role!r}")


FORMATTED = "piece int, n_turns bigint, formatted string, loss array<struct<start:int,end:int>>"


def formatted_conversations(
    turns: DataFrame,
    template: Template | None = None,
    learned: tuple[str, ...] = ("assistant",),
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """A row per conversation: ``id``, ``piece``, ``n_turns``, ``formatted`` and ``loss``.

    ``loss`` has the places (from, to, in characters) of the texts that a model learns to write,
    those of the ``learned`` roles.  Rows of a conversation stand together, in order of
    ``piece``, from 0; only one longer than ``PIECE`` has several.
    """
    spark = turns.sparkSession
    ship_package(spark)
    template = template or Template()
    own = turns.select(
        F.col(id).alias("id"), F.col(turn).alias("turn"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    kind = own.schema["id"].dataType.simpleString()
    dealt = own.repartition("id").sortWithinPartitions("id", "turn", "role", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: dict[str, list] = {name: [] for name in ("id", "piece", "n_turns", "formatted", "loss")}
        now, piece, parts, loss, size, kept = None, 0, [], [], 0, 0
        schema = None

        def close() -> None:
            nonlocal piece, parts, loss, size, kept
            if parts:
                for name, value in zip(done, (now, piece, len(parts), "".join(parts), loss), strict=True):
                    done[name].append(value)
                kept += size
                piece, parts, loss, size = piece + 1, [], [], 0

        def handed() -> pa.RecordBatch:
            nonlocal kept
            batch = pa.RecordBatch.from_pydict(done, schema=schema)
            kept = 0
            for column in done.values():
                column.clear()
            return batch

        for batch in batches:
            schema = schema or pa.schema([
                ("id", batch.schema.field("id").type), ("piece", pa.int32()), ("n_turns", pa.int64()), ("formatted", pa.string()),
                ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ])
            for key, who, said in zip(*(batch[name].to_pylist() for name in ("id", "role", "text")), strict=True):
                if key != now or size >= PIECE:
                    close()
                    if len(done["id"]) >= ROWS or kept >= PIECE:
                        yield handed()
                if key != now:
                    now, piece = key, 0
                formatted, start, end = template.format(who, said)
                if who in learned:
                    loss.append({"start": size + start, "end": size + end})
                parts.append(formatted)
                size += len(formatted)
        close()
        if done["id"]:
            yield handed()

    return dealt.mapInArrow(write, f"id {kind}, {FORMATTED}").withColumnRenamed("id", id)

"""Digests of formatted conversations, worked out from what a parser reads back from them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from mailledger.llm.chat_format import Template, formatted_conversations

DIGESTS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


class _Digest:
    """Running digest of one conversation, piece by piece."""

    def __init__(self, id: object):
        self.id, self.turns, self.loss_chars, self.chars = id, 0, 0, 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, template: Template, formatted: str, loss: list[dict[str, int]]) -> None:
        turns = template.turns(formatted)
        if turns is None:
            raise ValueError(f"conversation {self.id} does not parse back")
        for turn in turns:
            self.said.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in loss:
            text = template.unescape(formatted[span["start"] : span["end"]])
            self.loss.update(text.encode())
            self.loss_chars += len(text)
        self.turns += len(turns)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.id, self.turns, self.said.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """A row per conversation of ``turns``: digests of its turns, and of the text under the loss mask, as read back."""
    template = template or Template()
    formatted = formatted_conversations(turns, template)
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Digest | None = None
        for batch in batches:
            done = []
            for id, piece, text, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "piece", "formatted", "loss")), strict=True):
                if piece == 0:
                    done += [now.row()] if now else []
                    now = _Digest(id)
                now.add(template, text, loss)
            yield _table(done, batch.schema.field("conv_id").type)
            last = batch.schema.field("conv_id").type
        if now:
            yield _table([now.row()], last)

    # Pieces of a conversation stand together in order, so no shuffle is needed.
    return formatted.mapInArrow(digest, f"conv_id {kind}, {DIGESTS}")


def _table(rows: list[tuple], id: pa.DataType) -> pa.RecordBatch:
    types = [id, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)

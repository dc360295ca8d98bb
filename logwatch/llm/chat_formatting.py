"""Format a table of conversation turns for training and summarize the result.

Turns are formatted where they are read, each on its own, and only then
brought into order.  The ordered turns of a conversation stream through one
task without being gathered, so a conversation of any length takes constant
memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

from logwatch.llm.arrow import SLICE_ROWS, int64, map_slices, text_array
from logwatch.llm.chat_template import CHAT, ChatTemplate, read_turn, unescape

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def format_turns(turns: DataFrame, template: str = CHAT) -> DataFrame:
    """`conv_id, turn, formatted, learned` for every row of `turns(conv_id, turn, role, text)`.

    `formatted`, in order of `turn`, is the conversation's training text, but
    for what the template writes around all turns.  `learned` lists the parts
    of `formatted` under the loss mask.  Null roles and texts count as empty;
    other columns are not read.
    """
    ChatTemplate(template)  # a fault in the template shows here, not in a task

    def make():
        compiled = ChatTemplate(template)

        def apply(ids, numbers, roles, texts):
            formatted, learned = [], []
            for role, text in zip(roles, texts, strict=True):
                at, spans = 0, []
                written = compiled.turn_spans(role, text)
                for span in written:
                    if span.learned:
                        spans.append({"start": at, "end": at + len(span.text)})
                    at += len(span.text)
                formatted.append("".join(span.text for span in written))
                learned.append(spans)
            return {"conv_id": int64(ids), "turn": int64(numbers), "formatted": text_array(formatted),
                    "learned": pa.array(learned, SPANS)}
        return apply

    return map_slices(turns.select("conv_id", "turn", "role", "text"), make,
                      "conv_id long, turn long, formatted string, "
                      "learned array<struct<start: long, end: long>>")


class Summary:
    """Running digests of one conversation, read back from its formatted turns."""

    def __init__(self, conv_id: int | None, around: int):
        self.conv_id, self.turns, self.learned_chars, self.chars = conv_id, 0, 0, around
        self.all, self.learned = sha256(), sha256()

    def add(self, formatted: str, spans: list[dict]) -> None:
        role, text = read_turn(formatted)
        self.all.update(f"{role}\n{text}\n".encode())
        self.turns += 1
        self.chars += len(formatted)
        for span in spans:
            text = unescape(formatted[span["start"]:span["end"]])
            self.learned.update(text.encode())
            self.learned_chars += len(text)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.learned_chars, self.learned.hexdigest(),
                self.chars)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns`, formatted with the template `CHAT`.

    `turns_sha256` covers every turn's role and text, `loss_sha256` the text
    under the loss mask, both read back from the formatted text.  Turns with
    equal numbers are ordered by their formatted text, null numbers come
    first, repeated rows count each, and rows without a `conv_id` form one
    conversation.  An empty table gives an empty result.
    """
    template = ChatTemplate(CHAT)
    around = len(template.before) + len(template.after)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one, done = None, []
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                for conv_id, _, formatted, spans in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    if open_one is None or open_one.conv_id != conv_id:
                        done += [open_one.row()] if open_one else []
                        open_one = Summary(conv_id, around)
                    open_one.add(formatted, spans)
                yield table(done)
                done = []
        yield table([open_one.row()] if open_one else [])

    ordered = (format_turns(turns).repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "formatted"))
    return ordered.mapInArrow(summarize, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")

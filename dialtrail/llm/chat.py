"""Training conversations from the event log of a chat service.

A log tells how messages came about: an answer is streamed in pieces, a message is
edited later, an answer is thrown away and generated again. Events are dealt out by
conversation and message, put in order and folded into each message's final text.
Messages are then rendered as turns::

    <turn user>
    What is a call?
    </turn>

A text may hold the template's own marks. Each gets one more backslash before it,
which reading back takes away again; all other text stays as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtrail.session import ship_package

KINDS = ("message", "delta", "edit", "regenerate")
MARK = r"(?<!\\)\\*+</?turn"
ESCAPED_MARK = re.compile(r"(?<!\\)\\(\\*+</?turn)")
TURN = re.compile(r"<turn ([^\n]*)>\n(.*?)\n</turn>\n", re.DOTALL)


def final_messages(events: DataFrame) -> DataFrame:
    """The messages that a log leaves behind: conv_id, message_id, place, role and text.

    ``events`` has conv_id, message_id, seq, kind, role and text. ``message`` opens a message,
    ``delta`` adds to its text, ``edit`` replaces it and ``regenerate`` throws it away. A message
    has the place (seq) and role of its first event. Events delivered twice count once, null texts are
    empty, other kinds of events change nothing, and other columns are not read.
    """
    known = events.filter(F.col("kind").isin(*KINDS))
    own = known.groupBy("conv_id", "message_id").agg(
        F.min(F.struct("seq", "role")).alias("first"), F.sort_array(F.collect_set(F.struct("seq", "kind", "text"))).alias("events")
    )
    # The text starts anew with the last event that is not a delta.
    begun = F.array_max(F.transform("events", lambda e, i: F.when(e["kind"] != "delta", i)))
    told = F.slice("events", F.coalesce(begun, F.lit(0)) + 1, F.size("events"))
    text = F.array_join(F.transform(told, lambda e: e["text"]), "")
    return own.select("conv_id", "message_id", F.col("first.seq").alias("place"), F.coalesce("first.role", F.lit("")).alias("role"), text.alias("text"))


def format_turns(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """Every message as its part of the conversation's training text.

    Returns conv_id, place, message_id, text, and loss_start and loss_end: the code points of
    ``text`` to learn from, null unless the role is ``learned``. The parts of a conversation joined by place (then message_id)
    are its training text; they stay apart, so that no conversation has to fit in one row.
    """
    role = F.replace(F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head, body = F.concat(F.lit("<turn "), role, F.lit(">\n")), F.regexp_replace("text", MARK, r"\\$0")
    parts = messages.select("conv_id", "place", "message_id", head.alias("head"), body.alias("body"), (F.col("role") == learned).alias("learned"))
    start = F.when(F.col("learned"), F.length("head"))
    return parts.select(
        "conv_id", "place", "message_id", F.concat("head", "body", F.lit("\n</turn>\n")).alias("text"),
        start.alias("loss_start"), (start + F.length("body")).alias("loss_end"),
    )


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a training text."""
    role = lambda r: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], r)
    return [(role(m[1]), plain(m[2])) for m in TURN.finditer(text)]


def plain(text: str) -> str:
    return ESCAPED_MARK.sub(r"\1", text)


class _Reader:
    """Sums up one conversation, part by part."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss = conv_id, sha256(), sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, text: str, start: int | None, end: int | None) -> None:
        for role, said in read_turns(text):
            self.n_turns += 1
            self.turns.update(f"{role}\n{said}\n".encode())
        if start is not None:
            learned = plain(text[start:end])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())
        self.chars += len(text)

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


SUMMARY = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def summarise(turns: DataFrame) -> DataFrame:
    """Read formatted turns back and sum up each conversation, to compare it with its source.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for each turn), loss_chars and loss_sha256
    (all text to learn from, as it was before formatting) and formatted_chars. A conversation passes through its task part by part.
    """
    ship_package(turns.sparkSession)
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = [field.split()[0] for field in SUMMARY.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            done = []
            for conv_id, *part in zip(*(c.to_pylist() for c in batch.columns)):
                if reader is None or reader.conv_id != conv_id:
                    done += [reader.row()] if reader else []
                    reader = _Reader(conv_id)
                reader.add(*part)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*done)) or [[]] * len(types), types)], names)
        if reader:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(reader.row(), types)], names)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "message_id")
    return ordered.select(F.col("conv_id").cast("long"), "text", "loss_start", "loss_end").mapInArrow(read, SUMMARY)

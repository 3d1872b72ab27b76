r"""Rebuild conversations from their event logs and format them for training.

A log row is an event on a message: ``message`` brings a whole message,
``delta`` adds streamed text to it, ``edit`` replaces its text, and
``regenerate`` empties it for a new answer. Events are dealt to tasks by
conversation and sorted there; one pass folds them into final messages and
writes each in the template. A task holds one message at a time, so a
conversation may be of any length.

The template is ``<|role|>\ntext<|end|>\n``. Inside roles and texts a backslash goes before
every ``\`` and ``|``, so no text can pass for a mark and ``read_message`` gives
every text back unchanged. The loss mask covers the text of assistant messages.

Null roles and texts are empty. Events that tie are taken in order of their
kind, role and text; repeated ``message`` events are separate messages.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
_MARKED = re.compile(r"[\\|]")
_ESCAPED = re.compile(r"\\(.)", re.S)
_MESSAGE = re.compile(r"<\|((?:[^\\|]|\\.)*)\|>\n((?:[^\\|]|\\.)*)<\|end\|>\n", re.S)


def write_message(role: str, text: str) -> tuple[str, int, int]:
    """A message in the template, and where its text starts and ends there."""
    head = f"<|{_MARKED.sub(r'\\\g<0>', role)}|>\n"
    body = _MARKED.sub(r"\\\g<0>", text)
    return f"{head}{body}<|end|>\n", len(head), len(head) + len(body)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_message(formatted: str) -> tuple[str, str]:
    """Role and text of a message in the template."""
    role, text = _MESSAGE.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, characters: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded text, so that a long conversation is never held whole."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, str))
        if size > characters:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def fold(events: Iterator[tuple]) -> Iterator[tuple]:
    """Final messages ``(conversation, role, text)`` of sorted events ``(conversation, message, seq, kind, role, text)``."""
    at, role, text = None, None, []
    for conversation, message, _, kind, who, what in events:
        if at is not None and (kind == "message" or at != (conversation, message)):
            yield at[0], role, "".join(text)
            at = None
        if at is None:
            at, role, text = (conversation, message), "", []
        role = who or role
        if kind in ("edit", "regenerate"):
            text = []
        if kind != "regenerate":
            text.append(what or "")
    if at is not None:
        yield at[0], role, "".join(text)


def format_conversations(events: DataFrame) -> DataFrame:
    """Formatted messages, in order within each conversation.

    ``events`` has ``conversation`` and ``message`` (long), ``seq`` (long),
    ``kind``, ``role`` and ``text``. Returned are ``conversation``,
    ``position`` (from 0), ``formatted``, and the loss mask ``loss_start``, ``loss_end``
    within it, equal where nothing is trained on.
    """
    schema = pa.schema([("conversation", pa.int64()), ("position", pa.int64()), ("formatted", pa.string()),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def messages():
            last, position = object(), 0
            for conversation, role, text in fold(rows_of(batches)):
                position = position + 1 if conversation == last else 0
                last = conversation
                formatted, start, end = write_message(role, text)
                yield conversation, position, formatted, start, end if role == TRAINED_ROLE else start

        return in_batches(messages(), schema)

    columns = ["conversation", "message", "seq", "kind", "role", "text"]
    dealt = events.select(*columns).repartition("conversation").sortWithinPartitions(*columns)
    return dealt.mapInArrow(run, "conversation long, position long, formatted string, loss_start long, loss_end long")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Per conversation, what reading its formatted messages back gives: counts and digests.

    ``formatted`` comes from ``format_conversations`` and is read in its order,
    without another shuffle. ``turns_sha256`` covers role, newline, text, newline of
    each message; ``loss_sha256`` the unescaped text under the loss mask.
    """
    schema = pa.schema([("conversation", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations():
            last = None
            for conversation, position, text, start, end in rows_of(batches):
                if position == 0:
                    if last:
                        yield last[0], last[1], turns.hexdigest(), last[2], loss.hexdigest(), last[3]
                    last, turns, loss = [conversation, 0, 0, 0], hashlib.sha256(), hashlib.sha256()
                role, said = read_message(text)
                trained = unescape(text[start:end])
                turns.update(f"{role}\n{said}\n".encode())
                loss.update(trained.encode())
                last[1] += 1
                last[2] += len(trained)
                last[3] += len(text)
            if last:
                yield last[0], last[1], turns.hexdigest(), last[2], loss.hexdigest(), last[3]

        return in_batches(conversations(), schema)

    return formatted.select("conversation", "position", "formatted", "loss_start", "loss_end").mapInArrow(
        run, "conversation long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def turns_as_events(conversations: DataFrame) -> DataFrame:
    """The log of finished conversations: each row ``(conv_id, turn, role, text)`` is a whole message."""
    return conversations.select(F.col("conv_id").alias("conversation"), F.col("turn").alias("message"),
                                F.lit(0).cast("long").alias("seq"), F.lit("message").alias("kind"), "role", "text")

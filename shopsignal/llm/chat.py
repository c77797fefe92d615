"""Chat examples for training: one for every assistant turn, with the turns before it as context."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: A control string inside a text gets one more backslash after its first character.
_ESCAPE = re.compile(r"([<\[])(\\*)(?=/?(?:s>|INST\]|ROLE\b))")
_UNESCAPE = re.compile(r"([<\[])\\(\\*)(?=/?(?:s>|INST\]|ROLE\b))")

_TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|\[ROLE (?P<role>(?:[^\]\\]|\\.)*)\] (?P<other>.*?) \[/ROLE\]|(?P<reply>.*?)</s>", re.DOTALL)

#: Characters of formatted text handed on together.
GROUP_CHARS = 4_000_000

EXAMPLE_COLUMNS = ["example", "text", "loss_start", "loss_end"]


def escape(text: str) -> str:
    """Make every control string in a text ordinary text."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _UNESCAPE.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> str:
    """A turn between its marks: users in [INST], assistants up to </s>, any other role named in [ROLE]."""
    if role == "user":
        return f"[INST] {escape(text)} [/INST]"
    if role == "assistant":
        return f"{escape(text)}</s>"
    name = re.sub(r"([\]\\])", r"\\\1", role)
    return f"[ROLE {name}] {escape(text)} [/ROLE]"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = []
    for found in _TURN.finditer(formatted):
        if found["user"] is not None:
            turns.append(("user", unescape(found["user"])))
        elif found["role"] is not None:
            turns.append((re.sub(r"\\(.)", r"\1", found["role"], flags=re.DOTALL), unescape(found["other"])))
        else:
            turns.append(("assistant", unescape(found["reply"])))
    return turns


def chat_examples(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Expand conversations (``turn``, ``role``, ``text``) into examples.

    Every assistant turn gives one example: all turns before it and the reply, of which only the reply's
    text is trained on: characters ``loss_start`` up to ``loss_end`` of ``text``, in code points. Turns
    after the last reply come in one more example without trained text, so no turn is lost. ``example``
    counts from 0 within a conversation, whose examples lie together and in order in one partition.

    Turns are taken in the order of ``turn`` (null first), then of role and text, so repeated turns all
    stay. A null role or text is an empty one; rows without a conversation id are one conversation.
    Examples are written as they are formed: a task holds one conversation, never all its examples.
    """
    rows = turns.select(
        F.col(id_column).alias("id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    id_type = rows.schema["id"].dataType.simpleString()
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        size, current, context, number, open_turns = 0, object(), "", 0, False

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [ids_type, pa.int64(), pa.string(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], ["id", *EXAMPLE_COLUMNS])

        ids_type = pa.int64()
        for batch in batches:
            ids_type = batch.column(0).type
            for conversation, role, text in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if conversation != current:
                    if open_turns:
                        found.append((current, number, context, len(context), len(context)))
                    current, context, number, open_turns = conversation, "", 0, False
                start = len(context)
                context += format_turn(role, text)
                open_turns = role != "assistant"
                if not open_turns:
                    found.append((current, number, context, start, len(context) - len("</s>")))
                    number += 1
                    size += len(context)
                if size > GROUP_CHARS:
                    yield batch_of(found)
                    found, size = [], 0
        if open_turns:
            found.append((current, number, context, len(context), len(context)))
        if found:
            yield batch_of(found)

    schema = f"id {id_type}, example long, text string, loss_start long, loss_end long"
    return ordered.mapInArrow(expand, schema).withColumnRenamed("id", id_column)


def conversation_digests(examples: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Read examples back: per conversation its turns and the text trained on, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, line break, text and line break of every turn; ``loss_sha256`` the
    trained text of all examples in order, ``loss_chars`` its code points. ``formatted_chars`` counts
    the code points of all examples. ``examples`` must come straight from ``chat_examples``, whose
    order within partitions is relied on.
    """
    from hashlib import sha256

    id_type = examples.schema[id_column].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, last, trained, chars, formatted = object(), None, sha256(), 0, 0

        def row() -> tuple:
            turns = read_turns(last)
            told = "".join(f"{role}\n{text}\n" for role, text in turns)
            return current, len(turns), sha256(told.encode("utf-8", "replace")).hexdigest(), chars, trained.hexdigest(), formatted

        for batch in batches:
            found = []
            for conversation, _, text, start, end in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if conversation != current:
                    if last is not None:
                        found.append(row())
                    current, trained, chars, formatted = conversation, sha256(), 0, 0
                reply = unescape(text[start:end])
                trained.update(reply.encode("utf-8", "replace"))
                last, chars, formatted = text, chars + len(reply), formatted + len(text)
            if found:
                yield digests(found, batch.column(0).type)
            kind = batch.column(0).type
        if last is not None:
            yield digests([row()], kind)

    def digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    schema = f"id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return examples.select(id_column, *EXAMPLE_COLUMNS).mapInArrow(digest, schema).withColumnRenamed("id", id_column)

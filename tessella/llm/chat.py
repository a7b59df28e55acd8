"""Chat formatting: conversations as one training text each, with the spans the loss covers.

A turn reads ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a newline. Control
strings inside roles and texts, those of other common templates too, get a
backslash after their first character, which :func:`read_back` takes out again.

All conversations of an Arrow batch are put together at once: the lengths of the
segments give offsets, the offsets give the places of every byte, and headers
and contents are copied into one preallocated buffer that backs the column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What may follow the opening character of a control string.
_CONTROL = {"<": r"\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>", r"\[": r"/?INST\]"}


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string.

    A control string that already has backslashes there gets one more, so
    the step can always be undone.
    """
    for first, rest in _CONTROL.items():
        text = F.regexp_replace(text, rf"({first})(\\*)(?={rest})", r"$1$2\\")
    return text


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    for first, rest in _CONTROL.items():
        text = F.regexp_replace(text, rf"({first})(\\*)\\(?={rest})", "$1$2")
    return text


def _parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column without nulls."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = batch.column("turns")
        rows = turns.flatten()
        first = np.concatenate([[0], np.cumsum(turns.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        n = len(rows)
        assistant = rows.field("assistant").to_numpy(zero_copy_only=False).astype(bool)
        fixed = [np.frombuffer(x.encode(), np.uint8) for x in (START, SEPARATOR, END + "\n")]
        role, role_at = _parts(rows.field("role"))
        text, text_at = _parts(rows.field("text"))

        # Five segments a turn: start, role, separator, text, end.
        length = np.empty((n, 5), np.int64)
        length[:, 0], length[:, 2], length[:, 4] = map(len, fixed)
        length[:, 1], length[:, 3] = np.diff(role_at), np.diff(text_at)
        begin = np.concatenate([[0], np.cumsum(length.ravel())])
        place = begin[:-1].reshape(n, 5)
        out = np.empty(begin[-1], np.uint8)
        for k, part in zip((0, 2, 4), fixed):
            out[place[:, k, None] + np.arange(len(part))] = part
        for k, data, at in ((1, role, role_at), (3, text, text_at)):
            shift = np.repeat(place[:, k] - at[:-1], length[:, k])
            out[np.arange(at[0], at[-1]) + shift] = data[at[0]:at[-1]]

        starts = begin[::5][first]
        formatted = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(turns), [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(out)]).cast(pa.string())
        # Spans count characters: bytes that continue a character don't add.
        chars = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
        conv = np.repeat(np.arange(len(turns)), np.diff(first))[assistant]
        origin = chars[starts[conv]]
        span = pa.StructArray.from_arrays(
            [pa.array(chars[place[assistant, 3]] - origin), pa.array(chars[place[assistant, 4]] - origin)], ["first", "past"])
        spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(conv, np.arange(len(turns) + 1)), pa.int32()), span)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), formatted, spans], ["conv_id", "formatted", "loss"])


def format_chats(conversations: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss)``: one text per conversation of ``(conv_id, turn, role, text)``.

    Turns follow ``turn``, then role and text where a number repeats; repeated
    rows all stay. A null role or text is empty. ``loss`` lists the character
    spans ``[first, past)`` of the assistant's texts. A conversation is one
    output row, so its turns meet in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), text.alias("text"))
    return (
        conversations.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
        .select("conv_id", F.transform("t", lambda t: F.struct(
            escape(t["role"]).alias("role"), escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("assistant"))).alias("turns"))
        .mapInArrow(_assemble, "conv_id long, formatted string, loss array<struct<first: long, past: long>>")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse the output of :func:`format_chats`: adds ``turns (role, text)`` and ``loss_text``, both unescaped."""
    pieces = F.split("formatted", r"<\|im_start\|>")
    pieces = F.slice(pieces, 2, F.size(pieces))

    def turn(piece: Column) -> Column:
        at = F.instr(piece, SEPARATOR)
        past = at + len(SEPARATOR)
        return F.struct(
            unescape(F.substring(piece, F.lit(1), at - 1)).alias("role"),
            unescape(F.substring(piece, past, F.length(piece) - len(END) - past)).alias("text"))

    covered = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), (s["first"] + 1).cast("int"), (s["past"] - s["first"]).cast("int"))))
    return formatted.select("*", F.transform(pieces, turn).alias("turns"), F.array_join(covered, "").alias("loss_text"))

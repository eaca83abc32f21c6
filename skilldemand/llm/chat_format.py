"""Format conversations for training and find each turn in the formatted text.

The template is a black box: a function from turns to text. Each prefix of a
conversation is rendered, and consecutive outputs are compared. What a turn adds
is its span; a template whose output for more turns doesn't begin with its
output for fewer has rewritten history, which is reported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
# Renders turns (role, text). With a role as second argument, a further turn of
# that role is begun and left open, as when a model is asked to go on.
Template = Callable[[list[Turn], str | None], str]

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings: those of this template, and of others that models know.
CONTROL = [TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>"]
_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_READ = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    r"""Put a ``\`` after the first character of each control string, escaped or not."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(lambda m: m[0][0], text)


def default_template(turns: list[Turn], opened: str | None = None) -> str:
    """Marks each turn's role, text and end; control strings inside them are escaped."""
    done = "".join(f"{TURN}{escape(role)}{TEXT}{escape(text)}{END}\n" for role, text in turns)
    return done if opened is None else f"{done}{TURN}{escape(opened)}{TEXT}"


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``default_template`` has rendered."""
    return [(unescape(role), unescape(text)) for role, text in _READ.findall(formatted)]


def locate(turns: list[Turn], template: Template = default_template) -> tuple[str, list[tuple[int, int]], list[int]]:
    """Render ``turns``; returns the output, each text's span in it, and the turns that rewrote history.

    A turn whose text can't be told from its surroundings, or that a later turn
    has rewritten, has the span (0, 0).
    """
    before, spans, rewriting = template([], None), [], []
    for index, (role, _) in enumerate(turns):
        now = template(turns[: index + 1], None)
        if not now.startswith(before):
            rewriting.append(index)
            same = next((i for i, (a, b) in enumerate(zip(before, now, strict=False)) if a != b), min(len(before), len(now)))
            spans = [(a, b) if b <= same else (0, 0) for a, b in spans]
        head = template(turns[:index], role)
        tail = len(template([*turns[:index], (role, "")], None)) - len(head)
        known = now.startswith(head) and tail >= 0 and len(head) + tail <= len(now)
        spans.append((len(head), len(now) - tail) if known else (0, 0))
        before = now
    return before, spans, rewriting


def format_conversations(rows: DataFrame, template: Template = default_template) -> DataFrame:
    """One formatted text per conversation, from one row per turn.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered
    by ``turn``, equal ones by role and text, and repeated rows are turns too. A
    null role or text is empty. Returns ``conv_id``, ``formatted``, ``turns``
    (role, and the text's start and end in ``formatted``) and ``rewriting``
    (turns at which the template changed earlier output).
    """

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, said in zip(batch.column("conv_id"), batch.column("said").to_pylist(), strict=True):
                turns = [(x["role"], x["text"]) for x in said]
                formatted, spans, rewriting = locate(turns, template)
                places = [{"role": role, "start": a, "end": b} for (role, _), (a, b) in zip(turns, spans, strict=True)]
                columns = [pa.array([conv_id.as_py()], pa.int64()), pa.array([formatted])]
                columns += [pa.array([places], _PLACES), pa.array([rewriting], pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "formatted", "turns", "rewriting"])

    blank = F.lit("")
    said = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    grouped = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    grouped = grouped.agg(F.sort_array(F.collect_list(said)).alias("said"))
    schema = "conv_id long, formatted string, turns array<struct<role:string,start:int,end:int>>, rewriting array<int>"
    return grouped.mapInArrow(rendered, schema)


_PLACES = pa.list_(pa.struct([("role", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests read back from the output of ``format_conversations``.

    ``turns_sha256`` covers role, line end, text and line end of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the assistant's texts, the part a
    model is trained to produce.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column("formatted").to_pylist(), batch.column("turns").to_pylist(), strict=True):
                turns = read_turns(text)
                loss = "".join(unescape(text[p["start"] : p["end"]]) for p in places if p["role"] == "assistant")
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), sha256(whole.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(text)))
            columns = [batch.column("conv_id"), *map(pa.array, zip(*rows, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(read, schema)

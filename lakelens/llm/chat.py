"""Formatting conversations as training text with a chat template.

Turns come in the order of ``turn``; ties follow role and text. The default format
wraps each turn in ``<turn role>`` and ``</turn>`` and escapes angle brackets inside
roles and texts, so no text can pass for a marker and the turns can be read back
exactly. Only what assistants say is marked for learning.

Rows are sorted within Spark's partitions and read as a stream, one conversation at
a time; a conversation is one value of the result, so the longest must fit a task.

Defined cases: null roles and texts are empty; rows without a conversation id form
one conversation; repeated rows are turns of their own; an empty table gives an
empty result; other columns are ignored."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelens.llm.templates import compile_template, unescape

TURNS = ("{% for message in messages %}<turn {{ message.role | escape }}>"
         "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
         "{% else %}{{ message.text | escape }}{% endif %}</turn>\n{% endfor %}")

TURN = re.compile(r"<turn ([^<>]*)>([^<>]*)</turn>\n")


def format_conversations(conversations: DataFrame, template: str = TURNS) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``learn``, the spans
    (code points, end exclusive) that the template marks for learning."""
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), (
        "learn", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        done, held = [], 0
        for conv_id, turns in groupby(rows(batches), lambda r: r["conv_id"]):
            text, spans = render(turns)
            done.append({"conv_id": conv_id, "formatted": text, "learn": [{"start": a, "end": b} for a, b in spans]})
            held += len(text)
            if held > 4 << 20:
                yield pa.RecordBatch.from_pylist(done, schema)
                done, held = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    turns = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, "conv_id long, formatted string, learn array<struct<start:long,end:long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn of a text in the default format."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and read them back: per conversation the number and
    a digest of its turns, the length and a digest of what is to be learned, and the
    formatted length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                turns = read_turns(row["formatted"])
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                learned = "".join(unescape(row["formatted"][s["start"]:s["end"]]) for s in row["learn"])
                out.append((row["conv_id"], len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                            hashlib.sha256(learned.encode()).hexdigest(), len(row["formatted"])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return format_conversations(conversations).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

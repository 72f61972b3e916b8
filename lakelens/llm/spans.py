"""Places of regular-expression matches in a text, as Spark expressions.

Spark's functions return what a pattern matches but not where. The places follow
from the pieces between the matches: cutting a text at a pattern gives every gap,
and gaps and matches laid end to end give all positions. Positions count code
points from 0; ends are exclusive. All functions are JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Running positions are summed in blocks, so that a text with very many matches
# does not copy its whole list for each of them.
BLOCK = 256

# Characters kept before a match, for judging it by its context.
CONTEXT = 40

MATCH = "struct<start:bigint,end:bigint,text:string,before:string>"


def matches(text: Column, pattern: str, needs: str = "") -> Column:
    """Every leftmost non-overlapping match as ``{start, end, text, before}``;
    a null text has none. ``before`` is the text ahead of the match, at most 40 characters. ``needs`` is a string that every
    match holds; texts without it skip the slower pattern."""
    pieces = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(pieces, found, lambda gap, m: F.struct(
        F.length(gap).cast("long").alias("gap"), m.alias("text"), F.right(gap, F.lit(CONTEXT)).alias("before")))
    none = F.array().cast(f"array<{MATCH}>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.length(part["text"])
        # A short gap is preceded by the end of what came before it.
        before = F.right(F.concat(state["tail"], part["before"]), F.lit(CONTEXT))
        return F.struct(F.array_append(state["out"], F.struct(
            start.alias("start"), end.alias("end"), part["text"].alias("text"), before.alias("before"))).alias("out"),
            end.alias("at"), F.right(F.concat(state["tail"], part["before"], part["text"]), F.lit(CONTEXT)).alias("tail"))

    def add_block(states: Column, block: Column) -> Column:
        last = F.element_at(states, -1)
        begin = F.struct(none.alias("out"), last["at"].alias("at"), last["tail"].alias("tail"))
        return F.array_append(states, F.aggregate(block, begin, add))

    blocks = F.transform(F.array(parts), lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / BLOCK).cast("int")),
        lambda i: F.slice(all_, i * BLOCK + 1, F.lit(BLOCK))))[0]
    first = F.array(F.struct(none.alias("out"), F.lit(0).cast("long").alias("at"), F.lit("").alias("tail")))
    placed = F.flatten(F.transform(F.aggregate(blocks, first, add_block), lambda s: s["out"]))
    # The last piece has no match behind it.
    return F.when(text.contains(needs) & text.rlike(pattern), F.filter(placed, lambda m: m["text"].isNotNull())).otherwise(none)


def labelled(found: Column, kind: str, order: int, score: Column | None = None) -> Column:
    """Matches as ``{start, order, kind, end, text, score}``, which sort by start
    and then by the order of their kinds."""
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), m["end"].alias("end"),
        m["text"].alias("text"), (m["score"] if score is None else score).cast("double").alias("score")))


def listing(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with every span, in order of start, replaced by ``mask``;
    overlapping spans become one mask."""
    start = F.struct(F.array().cast("array<string>").alias("out"), F.lit(0).cast("long").alias("at"))

    def cut(state: Column, s: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        return F.when(s["start"] >= state["at"], F.struct(
            F.concat(state["out"], F.array(gap, F.lit(mask))).alias("out"), s["end"].alias("at"))
        ).otherwise(F.struct(state["out"].alias("out"), F.greatest(state["at"], s["end"]).alias("at")))

    def join(state: Column) -> Column:
        return F.concat(F.array_join(state["out"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, join)).otherwise(text)

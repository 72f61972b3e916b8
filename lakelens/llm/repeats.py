"""Removing passages that documents share, keeping each where it occurs first.

A passage is a run of at least ``size`` words (20). Any text of that length
contains its anchor: the 8-word phrase with the smallest hash inside it. Two
equal passages have equal anchors, so phrases found to recur across the corpus
confirm where passages can recur at all. Each block of documents compiles its
recurring phrases into an Aho-Corasick automaton and streams all its texts
through it, which locates every occurrence. Only the passages around these places
are then compared across the corpus, and every one that starts earlier elsewhere
is removed, word by word.

Documents come in the order of their ids, rows without an id last, and equal ids
in the order of their texts. Blocks exchange sorted hashes with shards of the hash
range; a passage in very many documents costs each block one entry.

Defined cases: null and empty texts have no words; texts under ``size`` words keep
all; of repeated rows one keeps its words; an empty table gives an empty result;
other columns are ignored."""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.llm.words import Words, distinct_places, split_words, window_hashes
from lakelens.session import shared_root
from lakelens.sources.tables import read_table

SIZE, PHRASE = 20, 8
BLOCK_BYTES = 6 << 20
NO_ID = np.iinfo(np.int64).max


def in_order(table: pa.Table) -> pa.Table:
    """The documents of a block in the order that decides which passage is first."""
    return table.take(pc.sort_indices(table, sort_keys=[("doc_id", "ascending"), ("text", "ascending")]))


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, by doubling."""
    done, low = 1, values
    while done < width:
        step = min(done, width - done)
        low = np.minimum(low[:len(low) - step], low[step:])
        done += step
    return low


class Passages:
    """Every passage of a block's texts: its first word, hash, and anchor."""

    def __init__(self, words: Words, size: int):
        self.hash, self.at = window_hashes(words, size)
        phrase, start = window_hashes(words, PHRASE)
        each = np.full(len(words.hash), np.iinfo(np.uint64).max, np.uint64)
        each[start] = phrase
        self.phrase = each
        self.anchor = smallest(each, size - PHRASE + 1)[self.at] if len(self.at) else np.zeros(0, np.uint64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """(anchor, whether this block alone shows that its passages may recur)."""
        values = np.unique(self.anchor)
        # Neighbouring passages share one occurrence of their anchor.
        new = np.ones(len(self.at), bool)
        new[1:] = (self.anchor[1:] != self.anchor[:-1]) | (np.diff(self.at) != 1)
        return values, np.bincount(np.searchsorted(values, self.anchor[new]), minlength=len(values)) > 1


def located(words: Words, passages: Passages, recurring: np.ndarray) -> np.ndarray:
    """Which words begin an occurrence of a recurring phrase: an automaton of
    the phrases' words reads the block's whole text."""
    begins = np.zeros(len(words.hash), bool)
    if not len(recurring):
        return begins
    order = np.argsort(passages.phrase, kind="stable")
    first = order[np.minimum(np.searchsorted(passages.phrase, recurring, sorter=order), len(order) - 1)]
    # Each word is spelled as a number of fixed length in letters of one byte:
    # nodes of the automaton search their branches one by one and must stay narrow.
    distinct, number, _ = distinct_places(words.hash)
    length = -(-len(distinct).bit_length() // 8)
    letters = number.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :length]
    spelled = letters.tobytes().decode("latin-1")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for at in (first * length).tolist():
        automaton.add_word(spelled[at:at + PHRASE * length])
    automaton.make_automaton()
    ends = np.fromiter((end for end, _ in automaton.iter(spelled)), np.int64) + 1
    begins[ends[ends % length == 0] // length - PHRASE] = True
    return begins


def by_range(values: np.ndarray, shards: int) -> list[tuple[int, slice]]:
    """(shard, its part) of sorted hashes, each shard holding an equal range."""
    edges = [(s << 64) // shards for s in range(1, shards)]
    cuts = [0, *np.searchsorted(values, np.array(edges, np.uint64)).tolist(), len(values)]
    return [(s, slice(a, b)) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]


def numbers_of(rows: list[dict], name: str, kind: type = np.uint64) -> list[np.ndarray]:
    return [np.frombuffer(r[name], kind) for r in rows]


def remove_repeats(documents: DataFrame, size: int = SIZE) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    words left, joined by single spaces."""
    if size < PHRASE:
        raise ValueError(f"passages need at least {PHRASE} words")
    shared_root(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = blocks = int(total // BLOCK_BYTES) + 1
    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("hash", pa.binary()), ("doc", pa.binary())])
    reply_schema = pa.schema([("block", pa.int32()), ("hash", pa.binary())])

    def ask_anchors(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        values, _ = Passages(split_words(table["text"]), size).anchors()
        return pa.Table.from_pylist([{"shard": s, "block": block, "hash": values[part].tobytes(), "doc": b""}
                                     for s, part in by_range(values, shards)], schema)

    def shared_anchors(table: pa.Table) -> pa.Table:
        """For each block, those of its anchors that other blocks hold too."""
        rows = table.to_pylist()
        asked = numbers_of(rows, "hash")
        values, count = np.unique(np.concatenate(asked), return_counts=True)
        common = values[count > 1]
        return pa.Table.from_pylist([{"block": r["block"], "hash": np.intersect1d(own, common, True).tobytes()}
                                     for r, own in zip(rows, asked)], reply_schema)

    def ask_passages(table: pa.Table, replies: pa.Table) -> pa.Table:
        table = in_order(table)
        block = table["block"][0].as_py()
        words = split_words(table["text"])
        passages = Passages(words, size)
        values, repeated = passages.anchors()
        shared = np.concatenate([values[repeated], *numbers_of(replies.to_pylist(), "hash")])
        begins = located(words, passages, np.unique(shared))
        # A passage may recur if a located phrase inside it is its anchor.
        marked = np.where(begins, passages.phrase, np.iinfo(np.uint64).max)
        inside = smallest(marked, size - PHRASE + 1)[passages.at] if len(passages.at) else passages.anchor
        may = np.flatnonzero(inside == passages.anchor)
        hashes, first = np.unique(passages.hash[may], return_index=True)
        ids = pc.fill_null(table["doc_id"], NO_ID).to_numpy()
        doc = ids[np.searchsorted(words.first, passages.at[may[first]], side="right") - 1]
        return pa.Table.from_pylist([{"shard": s, "block": block, "hash": hashes[part].tobytes(), "doc": doc[part].tobytes()}
                                     for s, part in by_range(hashes, shards)], schema)

    def earlier_elsewhere(table: pa.Table) -> pa.Table:
        """For each block, those of its passages that an earlier document of another block holds."""
        rows = table.sort_by("block").to_pylist()
        asked, docs = numbers_of(rows, "hash"), numbers_of(rows, "doc", np.int64)
        hashes, doc = np.concatenate(asked), np.concatenate(docs)
        row = np.repeat(np.arange(len(rows)), [len(a) for a in asked])
        order = np.lexsort((row, doc, hashes))
        later = order[1:][hashes[order][1:] == hashes[order][:-1]]
        return pa.Table.from_pylist([{"block": r["block"], "hash": np.sort(part).tobytes()} for r, part in zip(
            rows, np.split(hashes[np.sort(later)], np.searchsorted(row[np.sort(later)], np.arange(1, len(rows)))))],
            reply_schema)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        table = in_order(table)
        words = split_words(table["text"])
        hashes, at = window_hashes(words, size)
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *numbers_of(replies.to_pylist(), "hash")]))
        again = np.ones(len(hashes), bool)
        again[np.unique(hashes, return_index=True)[1]] = False  # first in this block
        if len(known):
            again |= known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
        change = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(change, at[again], 1)
        np.add.at(change, at[again] + size, -1)
        removed = np.cumsum(change[:-1]) > 0
        n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first])
        data = words.data.tobytes()
        kept = []
        for low, high, some in zip(words.first[:-1].tolist(), words.first[1:].tolist(), n_removed.tolist()):
            if some:
                left = np.flatnonzero(~removed[low:high]) + low
                kept.append(b" ".join([data[a:b] for a, b in zip(words.start[left].tolist(), words.end[left].tolist())]))
            else:
                kept.append(b" ".join(data[words.start[low]:words.end[high - 1]].split()) if high > low else b"")
        return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(words.first).astype(np.int64),
                         "n_removed": n_removed.astype(np.int64), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    key = F.coalesce("doc_id", F.xxhash64("text"))
    dealt = documents.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")).repartition("block")
    asked, reply = "shard int, block int, hash binary, doc binary", "block int, hash binary"
    anchors = dealt.groupBy("block").applyInArrow(ask_anchors, asked).groupBy("shard").applyInArrow(shared_anchors, reply)
    passages = (dealt.groupBy("block").cogroup(anchors.groupBy("block")).applyInArrow(ask_passages, asked)
                .groupBy("shard").applyInArrow(earlier_elsewhere, reply))
    return dealt.groupBy("block").cogroup(passages.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once repeated passages of 20 words are gone."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

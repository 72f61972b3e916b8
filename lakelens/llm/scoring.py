"""Scoring texts with an n-gram language model learned from the same corpus.

Words are lower-cased (A to Z); every text ends with an end token. The model
mixes how often a word follows the word before it with how often it occurs at
all, so an unseen pair still has a probability and every context's
probabilities add up to one.

Neither the model nor the corpus passes through one machine. Documents are dealt
into blocks of a few megabytes. A block sends each distinct pair of words it
holds, with its count in the learning documents, to the shard that keeps this
part of the model. The shard adds up what all blocks sent, builds its part of
the trie and answers every block from it. Shards are ranges of about equally many
pairs, cut inside a word's successors where one word precedes very many others.

Defined cases: a null or empty text is just its end token; repeated rows are
scored each and learned from each; documents with a null id are learned from; an
empty table gives an empty result; other columns are ignored."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.llm.trie import Trie, decode_count
from lakelens.llm.words import distinct_places, gathered, mix, split_words
from lakelens.session import shared_root
from lakelens.sources.tables import read_table

# Text bytes per block of documents, and sampled pairs each shard reports for
# cutting the pairs into equal ranges.
BLOCK_BYTES = 6 << 20
SAMPLES = 256

END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0xFFFFFFFFFFFFFFFF)


def narrow(values: np.ndarray) -> bytes:
    """Counts as the smallest unsigned type that holds them, named in the first byte."""
    kind = np.min_scalar_type(int(values.max()) if len(values) else 0)
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def widen(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


def shorten(successor: np.ndarray) -> bytes:
    """The leading 40 bits of each hash, enough to tell one word's successors apart."""
    return np.ascontiguousarray(successor.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:]).tobytes()


def lengthen(data: bytes) -> np.ndarray:
    full = np.zeros((len(data) // 5, 8), np.uint8)
    full[:, 3:] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return full.view("<u8").ravel()


class Block:
    """The tokens of some documents, as places in sorted lists of distinct words
    and distinct pairs of neighbours."""

    def __init__(self, table: pa.Table):
        words = split_words(table["text"], lower=True)
        counts = np.diff(words.first)
        self.first = words.first[:-1] + np.arange(len(counts))  # a text's first token
        self.size = counts + 1
        tokens = np.full(len(words.hash) + len(counts), END)
        tokens[np.arange(len(words.hash)) + words.text_of_word()] = words.hash
        learn = np.repeat(table["learn"].to_numpy().astype(bool), self.size)
        self.words, self.word, _ = distinct_places(tokens)
        self.word_count = np.bincount(self.word, learn, len(self.words)).astype(np.int64)
        before = np.concatenate([[0], self.word[:-1]])
        before[self.first] = len(self.words)  # nothing precedes a text
        pairs, self.pair, _ = distinct_places(before * len(self.words) + self.word)
        self.pair_count = np.bincount(self.pair, learn, len(pairs)).astype(np.int64)
        self.before = before
        self.context = np.append(self.words, START)[pairs // max(1, len(self.words))]
        self.successor = self.words[pairs % max(1, len(self.words))]

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(context, successor, count): words follow the root context 0, then all pairs."""
        return (np.concatenate([np.zeros(len(self.words), np.uint64), self.context]),
                np.concatenate([self.words, self.successor]),
                np.concatenate([self.word_count, self.pair_count]))


def place(context: np.ndarray, successor: np.ndarray) -> np.ndarray:
    """One number that orders pairs by context and then by successor, as far as
    their leading bits tell."""
    return ((context >> np.uint64(33)) << np.uint64(31) | successor >> np.uint64(33)).astype(np.int64)


def split_by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, places of its keys in order)."""
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(shard[part[0]]), part


def corpus_totals(documents: DataFrame, shards: int) -> tuple[int, int, int, list[int]]:
    """(tokens, distinct tokens, texts) of the learning documents, and bounds
    that cut the corpus's word pairs into ``shards`` ranges of similar size."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches, "text", BLOCK_BYTES):
            block = Block(table)
            learned = block.words[block.word_count > 0]
            key = place(*block.keys()[:2])
            sample = key[mix(key.astype(np.uint64)) % np.uint64(257) == 0]
            shard = (learned >> np.uint64(40)).astype(np.int64) * shards >> 24
            rows = [{"shard": s, "words": learned[part].tobytes(), "sample": sample[s::shards].tobytes(),
                     "tokens": 0, "texts": 0} for s, part in split_by_shard(shard)]
            if rows:
                rows[0] |= {"tokens": int(block.word_count.sum()), "texts": int(table["learn"].to_numpy().sum())}
                yield pa.RecordBatch.from_pylist(rows, schema)

    def merge(table: pa.Table) -> pa.Table:
        words = np.unique(np.frombuffer(b"".join(table["words"].to_pylist()), np.uint64))
        sample = np.frombuffer(b"".join(table["sample"].to_pylist()), np.int64)
        sample = np.random.default_rng(0).permutation(np.sort(sample))[:SAMPLES]
        return pa.Table.from_pylist([{
            "words": len(words), "sample": sample.tolist(), "tokens": sum(table["tokens"].to_pylist()),
            "texts": sum(table["texts"].to_pylist())}], totals_schema)

    totals_schema = pa.schema([("words", pa.int64()), ("sample", pa.list_(pa.int64())), ("tokens", pa.int64()), ("texts", pa.int64())])
    schema = pa.schema([("shard", pa.int32()), ("words", pa.binary()), ("sample", pa.binary()),
                        ("tokens", pa.int64()), ("texts", pa.int64())])
    sent = documents.select("text", "learn").mapInArrow(
        local, "shard int, words binary, sample binary, tokens long, texts long")
    # One short row per shard reaches the driver.
    rows = sent.groupBy("shard").applyInArrow(
        merge, "words long, sample array<long>, tokens long, texts long").collect()
    sample = np.sort(np.concatenate([np.asarray(r.sample, np.int64) for r in rows] or [np.zeros(0, np.int64)]))
    bounds = sample[np.arange(1, shards) * len(sample) // shards] if len(sample) else sample
    return (sum(r.tokens for r in rows), sum(r.words for r in rows), sum(r.texts for r in rows),
            np.unique(bounds).tolist())


def score_texts(documents: DataFrame, learn: Column, pair_weight: float = 0.2) -> DataFrame:
    """One row per document: ``doc_id``, ``learned`` (whether the model learned from
    it), ``n_tokens``, ``n_known`` (tokens that occur in the learning documents),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word frequencies
    alone) and ``score`` (log10 probability by the model).

    ``learn`` says which documents to learn from; ``pair_weight`` is the part of a
    word's probability that its predecessor decides."""
    shared_root(documents.sparkSession)
    documents = documents.select("doc_id", "text", F.coalesce(learn, F.lit(True)).alias("learn"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = blocks = int(size // BLOCK_BYTES) + 1
    n_tokens, n_words, n_texts, bounds = corpus_totals(documents, shards)
    bounds = np.asarray(bounds, np.int64)

    def shard_of(context: np.ndarray, successor: np.ndarray) -> np.ndarray:
        return np.searchsorted(bounds, place(context, successor), side="right")

    def ask(table: pa.Table) -> pa.Table:
        block = Block(table)
        context, successor, count = block.keys()
        number = table["block"][0].as_py()
        rows = []
        for shard, part in split_by_shard(shard_of(context, successor)):
            own = context[part]
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            single = int(np.searchsorted(part, len(block.words)))  # single words come first
            rows.append({"shard": shard, "block": number, "context": own[first].tobytes(),
                         "fan": narrow(np.diff(np.append(first, len(own)))),
                         "word": successor[part[:single]].tobytes(), "successor": shorten(successor[part[single:]]), "count": narrow(count[part])})
        return pa.Table.from_pylist(rows, pa.schema([
            ("shard", pa.int32()), ("block", pa.int32()), ("context", pa.binary()), ("fan", pa.binary()),
            ("word", pa.binary()), ("successor", pa.binary()), ("count", pa.binary())]))

    def answer(table: pa.Table) -> pa.Table:
        asked = [(r["block"], np.frombuffer(r["context"], np.uint64), widen(r["fan"]),
                  np.concatenate([np.frombuffer(r["word"], np.uint64), lengthen(r["successor"])]), widen(r["count"])) for r in table.to_pylist()]
        context = np.concatenate([np.repeat(c, fan) for _, c, fan, _, _ in asked])
        successor = np.concatenate([s for _, _, _, s, _ in asked])
        count = np.concatenate([n for _, _, _, _, n in asked])
        order = np.lexsort((successor, context))
        context, successor, count = context[order], successor[order], count[order]
        new = np.flatnonzero(np.concatenate([[True], (context[1:] != context[:-1]) | (successor[1:] != successor[:-1])]))
        context, successor, count = context[new], successor[new], np.add.reduceat(count, new)
        learned = count > 0
        context, successor, count = context[learned], successor[learned], count[learned]
        trie = Trie(context, successor, count)
        words = int(np.searchsorted(context, 0, side="right"))  # exact counts of single words
        rows = []
        for block, c, fan, s, _ in asked:
            single = int(fan[0]) if len(c) and c[0] == 0 else 0
            at = np.minimum(np.searchsorted(successor[:words], s[:single]), max(words - 1, 0))
            exact = np.where(successor[at] == s[:single], count[at], 0) if words else np.zeros(single, np.int64)
            rows.append({"block": block, "shard": table["shard"][0].as_py(), "exact": narrow(exact),
                         "code": trie.find(c, fan, s)[single:].tobytes()})
        return pa.Table.from_pylist(rows, pa.schema([
            ("block", pa.int32()), ("shard", pa.int32()), ("exact", pa.binary()), ("code", pa.binary())]))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table)
        context, successor, _ = block.keys()
        found = np.zeros(len(context))
        replies = {r["shard"]: r for r in answers.to_pylist()}
        for shard, part in split_by_shard(shard_of(context, successor)):
            reply = replies[shard]
            found[part] = np.concatenate([widen(reply["exact"]), decode_count(np.frombuffer(reply["code"], np.uint16))])
        single, pair = found[:len(block.words)], found[len(block.words):]
        alone = ((single + 0.5) / (n_tokens + 0.5 * (n_words + 1)))[block.word]
        seen = np.append(single, n_texts)[block.before]
        follows = np.minimum(pair[block.pair] / np.maximum(seen, 1), 1.0)
        mixed = np.where(seen > 0, pair_weight * follows + (1 - pair_weight) * alone, alone)
        totals = [np.add.reduceat(x, block.first) for x in (np.log10(alone), np.log10(mixed), (single > 0)[block.word].astype(np.int64))]
        return pa.table({
            "doc_id": table["doc_id"], "learned": table["learn"], "n_tokens": block.size.astype(np.int64),
            "n_known": totals[2], "train_tokens": np.full(len(table), n_tokens, np.int64),
            "base_score": totals[0], "score": totals[1]})

    dealt = documents.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")).repartition("block")
    replies = (dealt.groupBy("block").applyInArrow(
        ask, "shard int, block int, context binary, fan binary, word binary, successor binary, count binary")
        .groupBy("shard").applyInArrow(answer, "block int, shard int, exact binary, code binary"))
    return dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model of four fifths of them; the others,
    chosen by a checksum of their id, are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")

"""Vector codes and the trie of conversation openings against direct versions, and
held-out accuracy of the toxicity models, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakelens.llm import prefix_trie, toxicity, vector_codes


def codes_by_hand(vectors, parts=4, entries=256, rounds=4):
    """Codes and errors of usable vectors [(id, components)], comparing all with all."""
    whole = np.floor(np.array([v for _, v in vectors]) * 1024).astype(np.int64)
    pieces, codes, error = np.split(whole, parts, 1), [], 0
    for piece in pieces:
        book = piece[:entries].copy()

        def distances():
            return ((piece[:, None] - book[None]) ** 2).sum(2)

        for _ in range(rounds):
            chosen = distances().argmin(1)
            for entry in set(chosen.tolist()):
                members = piece[chosen == entry]
                book[entry] = members.sum(0) // len(members)
        codes.append(distances().argmin(1))
        error = error + distances().min(1)
    return {v[0]: ("".join(f"{c[i]:02x}" for c in codes), int(error[i])) for i, v in enumerate(vectors)}


@pytest.mark.parametrize("spread", [0.002, 1.0])
def test_vector_codes_match_all_distances(spark, spread):
    rng = np.random.default_rng(5)
    usable = [(i, [float(np.float32(x)) for x in rng.normal(0, spread, 8)]) for i in range(700)]
    usable[400:420] = [(i, usable[3][1]) for i in range(400, 420)]  # equal vectors
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("-inf")] + [0.0] * 7), (904, [0.5] * 3)]
    rows = [(i, v, None if i % 7 == 0 else i % 3, "x") for i, v in usable + odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")
    got = vector_codes.compress_vectors(table).collect()
    want = codes_by_hand(usable)
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    label = {i: lab for i, _, lab, _ in rows}
    assert all(r.label_error == sum(e for i, (_, e) in want.items() if label[i] == label[r.vec_id]) for r in got)
    assert vector_codes.compress_vectors(table.limit(0)).count() == 0
    assert vector_codes.compress_vectors(table.where("vec_id >= 900 and vec_id < 904")).count() == 0


def test_equal_rows_of_vectors_count_each(spark):
    table = spark.createDataFrame([(1, [0.1, 0.2, 0.3, 0.4], 1)] * 3, "vec_id long, embedding array<double>, label int")
    assert [(r.error, r.code) for r in vector_codes.compress_vectors(table).collect()] == [(0, "00000000")] * 3


def trie_by_hand(paths):
    """All nodes of {conversation: [(role, text), ...]}, by (smallest conversation, depth)."""
    under, ends = {}, {}
    for conv, turns in paths.items():
        ends.setdefault(tuple(turns), []).append(conv)
        for depth in range(len(turns) + 1):
            under.setdefault(tuple(turns[:depth]), []).append(conv)

    def below(node):
        children = [n for n in under if len(n) == len(node) + 1 and n[:-1] == node]
        inner = [below(c) for c in children]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        return (len(children), sum(i[1] for i in inner) or 1,
                (len(under[node]) - 1) * words + sum(i[2] for i in inner))

    return {(min(convs), len(node)): (
        min(under[node[:-1]]) if node else None, len(convs), *below(node),
        hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()) for node, convs in under.items()}


def trie_rows(df):
    rows = df.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
             for r in rows}
    assert len(found) == len(rows)
    return found


def test_prefix_trie_matches_direct_version(spark):
    rng = random.Random(3)
    said = ["", "one", "two words", "é 😀 z", "one\ttwo\n three"]  # made-up turns
    rows = [(conv, turn, rng.choice(["user", "assistant"]), rng.choice(said))
            for conv in range(300) for turn in range(rng.choice([1, 2, 3, 5]))]
    rows += [(conv, turn, "user", "copy") for conv in range(5000, 9000, 7) for turn in range(2)]
    rows += [(400, None, None, None), (400, 1, "user", "b"), (400, 1, "user", "a"), (400, 1, "user", "a"), (None, 1, "user", "x")]
    rows += [(401, turn, "user", f"long {turn}") for turn in range(300)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, path string")
    turns: dict = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv is not None:
            turns.setdefault(conv, []).append((role or "", text or ""))
    assert trie_rows(prefix_trie.prefix_trie(prefix_trie.turn_lists(table))) == trie_by_hand(turns)
    shared = {c: turns.get(c - c % 20, [])[:zlib.crc32(str(c).encode()) % 4] + t[zlib.crc32(str(c).encode()) % 4:]
              for c, t in turns.items()}
    assert trie_rows(prefix_trie.prefix_trie(prefix_trie.with_shared_openings(prefix_trie.turn_lists(table)))) == trie_by_hand(shared)


def test_prefix_trie_without_conversations_or_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turns array<string>")
    assert prefix_trie.prefix_trie(none).count() == 0
    silent = spark.createDataFrame([(3, []), (2, [])], "conv_id long, turns array<string>")
    assert trie_rows(prefix_trie.prefix_trie(silent)) == trie_by_hand({3: [], 2: []})


def test_toxic_texts_are_told_apart_from_ordinary_ones(spark):
    rng = random.Random(11)
    ordinary = ["".join(rng.choice("aeiourstnl") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    rude = ["xidiot", "zfool", "qscum"]  # stand-ins for insults, made up for the test

    def text(toxic):
        words = [rng.choice(ordinary) for _ in range(rng.randint(30, 200))]
        for _ in range(len(words) // 25 + 1 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(rude) + rng.choice(["", "s", "ish"]))
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), i % 4 == 0) for i in range(1200)]
    odd = [(2000, None), (2001, ""), (2002, " \n"), (2003, "x" * 300_000), (2003, "x" * 300_000)]
    documents = spark.createDataFrame([(i, t, 0.5) for i, t in [(i, t) for i, t, _ in rows] + odd], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(toxic), "x") for i, _, toxic in rows] + [(2000, 1, "x"), (7777, 1, "x"), (2001, None, "x")],
                                   "doc_id long, toxic int, text string")
    scored = toxicity.score_toxicity(documents, labels, F.col("doc_id") % 5 != 0).collect()
    assert len(scored) == len(rows) + len(odd)
    score = {r.doc_id: r.score for r in scored}
    held_out = [(score[i] >= 0.5) == toxic for i, _, toxic in rows if i % 5 == 0]
    assert sum(held_out) >= 0.97 * len(held_out)
    assert score[2000] == score[2001] == score[2002] == 0.0 and 0 <= score[2003] <= 1
    untaught = toxicity.score_toxicity(documents, labels.where("toxic = 0"), F.lit(True))
    assert untaught.agg(F.max("score")).first()[0] == 0.0
    assert toxicity.score_toxicity(documents.limit(0), labels, F.lit(True)).count() == 0

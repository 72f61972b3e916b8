"""The operators that compare documents with each other against brute force, on
made-up rows with nulls, repeated ids, repeated rows and short texts."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakelens.llm import eliasfano, embeddings, near_duplicates, repeats, scoring


def corpus(seed=1, n=60):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = rng.choices(words, k=45)
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(0, 80))
        if i % 4 == 0:
            text[3:3] = shared[:rng.randint(10, 45)]
        rows.append((i, " ".join(text)))
    for i in range(0, 30, 3):  # near copies: one word changed
        copy = rows[i][1].split(" ")
        copy[len(copy) // 2] = "changed"
        rows.append((100 + i, "  ".join(copy)))
    return [*rows, rows[5], rows[5], (200, None), (None, rows[7][1]), (None, None), (201, " \n"), (5, "one two"), (202, "one two")]


@pytest.fixture
def small_parts(monkeypatch):
    """Several blocks and shards even for a few rows."""
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 4000)


def test_repeated_passages(spark, small_parts):
    rows = corpus()
    seen, expected = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or "")):
        words = (text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            passage = tuple(words[i:i + 20])
            if passage in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(passage)
        expected.append((doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert any(r.n_removed for r in got)


def test_scores_follow_the_counts(spark, small_parts):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = scoring.score_texts(docs, F.col("doc_id") % 5 != 1).collect()
    count, after = collections.Counter(), collections.Counter()
    for doc_id, text in rows:
        if doc_id is None or doc_id % 5 != 1:
            words = [*(text or "").split(), None]
            count.update(words)
            after.update(zip(["^", *words], words))
    total, distinct = sum(count.values()), len(count)
    starts = count[None]

    def expected(text):
        words, base, score = [*(text or "").split(), None], 0.0, 0.0
        for before, word in zip(["^", *words], words):
            alone = (count[word] + 0.5) / (total + 0.5 * (distinct + 1))
            seen = starts if before == "^" else count[before]
            base += math.log10(alone)
            score += math.log10(0.2 * after[before, word] / seen + 0.8 * alone if seen else alone)
        return len(words), sum(count[w] > 0 for w in words), round(base, 6), score

    found = sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6), r.score) for r in got)
    right = sorted((str(d), *expected(t)) for d, t in rows)
    assert [r[:4] for r in found] == [r[:4] for r in right]
    # Stored frequencies are rounded to 0.05%.
    assert [r[4] for r in found] == pytest.approx([r[4] for r in right], abs=0.05)


@pytest.mark.parametrize("bucket_rows", [4, 512])
def test_near_duplicates(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(near_duplicates, "COMPARED_ROWS", bucket_rows)
    rows = corpus()
    sets = []
    for _, text in rows:
        words = (text or "").split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [sum(1 for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)) for i, a in enumerate(sets)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.n_links) for r in got) == sorted((str(d), n) for (d, _), n in zip(rows, links))
    left = near_duplicates.drop_near_duplicates(docs).collect()
    kept = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for r in left if (w := (r.text or "").split())]
    assert not [1 for i, a in enumerate(kept) for b in kept[:i] if len(a & b) >= 0.8 * len(a | b)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "SHARD_ROWS", 60)
    rng = np.random.default_rng(0)
    centre = rng.normal(size=(20, 8))
    rows = [(i, [float(np.float32(x)) for x in centre[i % 20] + rng.normal(size=8) * 0.12], i % 2) for i in range(200)]
    odd = [(300, None, 1), (301, [0.0] * 8, 1), (302, [None, 1.0], 1), (303, [float("nan")] * 8, 1), (304, rows[0][1], None), rows[3]]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()
    good = [*rows, rows[3]]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    alike = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    assert sorted((r.vec_id, r.n_links) for r in got) == sorted(
        [*((r[0], int(n) - 1) for r, n in zip(good, alike.sum(1))), *((r[0], 0) for r in odd[:-1])])


def link_counts(spark, vectors):
    """Links per vector, found by the operator and by comparing all pairs."""
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors.astype(np.float32))]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return [r.n_links for r in sorted(got)], ((unit @ unit.T >= 0.93).sum(1) - 1).tolist()


def test_vectors_in_large_groups_of_near_copies(spark):
    rng = np.random.default_rng(0)
    group = rng.permutation(np.arange(500) % 10)
    got, expected = link_counts(spark, rng.normal(size=(10, 64))[group] + rng.normal(size=(500, 64)) * 0.05)
    assert min(expected) == 49 and got == expected


def test_small_group_beside_a_large_one(spark):
    rng = np.random.default_rng(85)
    small = rng.permutation(500) < 49
    got, expected = link_counts(spark, rng.normal(size=(2, 64))[small.astype(int)] + rng.normal(size=(500, 64)) * 0.05)
    assert set(expected) == {48, 450} and got == expected


def test_elias_fano_round_trip():
    values = np.sort(np.random.default_rng(2).integers(0, 100_000, 3000))
    assert (eliasfano.EliasFano(values).get(np.arange(3000)) == values).all()
    assert (eliasfano.EliasFano(np.zeros(5)).get(np.arange(5)) == 0).all()

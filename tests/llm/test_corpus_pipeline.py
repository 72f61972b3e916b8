"""The corpus pipeline as a whole, on a small corpus whose columns are named like those
that the stages use themselves."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, "
           "of_id long, of_key long, _secrets string, doc string, size long, passes int, mix_pass string, bad_id long")
SECRET = "password = hunter2hunter2"  # made up for the test


def sentence(rng, words, n=60):
    return " ".join(rng.choice(words) for _ in range(n))


def corpus():
    """Documents in two made-up languages: clean, copied, contaminated, secret and odd ones."""
    rng = random.Random(1)
    one = ["".join(rng.choice("aeioulmn") for _ in range(rng.randint(3, 8))) for _ in range(300)]
    two = ["".join(rng.choice("kzwxstrg") for _ in range(rng.randint(3, 8))) for _ in range(300)]
    clean = [(sentence(rng, one if i % 2 else two), "one" if i % 2 else "two") for i in range(120)]
    item = sentence(rng, one, 30)
    texts = clean + [(clean[0][0], "two")] * 3 + [(clean[1][0] + " end", "one")]
    texts += [(item + " " + sentence(rng, one, 20), "one"), (sentence(rng, one) + " " + SECRET, "one")]
    texts += [(None, None), ("", "one"), ("12 34 !!", "two")]
    return [(i, text, lang, None if i % 5 == 0 else f"s{i % 3}", len(text or "")) for i, (text, lang) in enumerate(texts)], item


def run(spark, folder, rows, item):
    extra = (0.5, "x", 1, 2, "x", "x", 3, 4, "x", 5)
    spark.createDataFrame([(*r, *extra) for r in rows], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_stages_take_effect_and_keep_columns(spark, tmp_path):
    rows, item = corpus()
    rows.append(rows[7])  # a repeated row
    mixed = run(spark, tmp_path, rows, item)
    assert mixed.columns == [c.split()[0] for c in COLUMNS.split(", ") if c != "mix_pass string"] + ["mix_pass", "mix_words"]
    got = mixed.collect()
    ids = {r.doc_id for r in got}
    assert len({(r.doc_id, r.mix_pass) for r in got}) == len(got)
    assert not ids & {120, 121, 122, 123, 124, 126, 127, 128}
    assert ids <= {*range(120), 125} and len(ids) > 90
    assert not any("hunter2" in r.text for r in got)
    assert all(0 < r.mix_words <= len(r.text.split()) and r.n_chars == len(r.text) for r in got)
    words = {i: len(t.split()) for i, t, *_ in rows[:120]}
    total = sum(words.values())
    assert abs(sum(r.mix_words for r in got) - 1.5 * total) < 0.05 * total


def test_empty_corpus_gives_an_empty_mix(spark, tmp_path):
    assert run(spark, tmp_path, [], "some benchmark text").count() == 0

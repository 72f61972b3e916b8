"""The per-text operators against direct Python versions, on small made-up rows
with nulls, repeats, ties, odd characters and columns whose names clash."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from lakelens.llm import chat, decontamination, language, mixing, pii, secrets, templates

SCHEMA = "doc_id long, text string, lang string, source string, size long, n long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", 1, 2) for i, t in enumerate(texts)], SCHEMA)


# Made-up texts; the card, account and key values are invented or public examples.
TEXTS = [
    None, "", "   ", "x@y.zz and 4111 1111 1111 1111, 4111 1111 1111 1112", "é😀 +1 (743) 555-3824 😀 1.2.3.4.5 256.1.1.1",
    "a@b.c_d@e.f", "IBAN DE89 3704 0044 0532 0130 00", "call (743) 555-3824 now", "or (743) 555-3824 now",
    'TOKEN: "abcd" token: secret: abcdefghijk PassWord=hunter2hunter2', "AKIAABCDEFGHIJKL " + "0123456789abcdef" * 2,
    "1" * 5000 + " " + "a." * 5000, "a@b.cc " * 700, "call 743-555-3824 or 743-555-3825",
]


def test_personal_data_spans(spark):
    rows = pii.with_personal_data(documents(spark, TEXTS)).orderBy("doc_id").collect()
    found = [[(s.kind, s.start, s.end) for s in r.personal_data] for r in rows]
    assert found[:3] == [[], [], []]
    assert found[3] == [("email", 0, 6), ("card", 11, 30)]
    assert found[4] == [("phone", 3, 20), ("ip", 23, 30)]
    assert found[5] == [("email", 0, 5), ("email", 5, 11)]
    assert ("iban", 5, 32) in found[6]
    assert found[7] == [("national_phone", 5, 19)] and found[8] == []
    assert found[12] == [("email", 7 * i, 7 * i + 6) for i in range(700)]
    assert found[13] == [("national_phone", 5, 17), ("national_phone", 21, 33)]
    for row in rows:
        assert all(row.text[s.start:s.end] == s.text for s in row.personal_data)


def test_secret_spans_and_redaction(spark):
    random_key = "ogyjey4XVnHrkgn5ZYXltMT02fLPFlDf51Hs4J20"  # made up
    docs = documents(spark, [*TEXTS, f"key {random_key} of internationalisation2"])
    rows = secrets.with_secrets(docs).orderBy("doc_id").collect()
    found = [[(s.kind, s.text) for s in r.secrets] for r in rows]
    assert found[:3] == [[], [], []]
    assert found[9] == [("assign", "PassWord=hunter2hunter2")]
    assert [k for k, _ in found[10]][:2] == ["access", "hex"]
    assert found[-1] == [("random", random_key)]
    clean = secrets.redact_secrets(docs.withColumn("n_chars", docs["n"])).orderBy("doc_id").collect()
    assert clean[-1].text == "key [secret] of internationalisation2" and clean[-1].n_chars == len(clean[-1].text)
    assert clean[0].text is None and clean[3].text == TEXTS[3]


def benchmark_hits(text, items, window=13):
    def words(t):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c < "\x7f" else c for c in t or ""))

    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == w[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_contamination_matches_brute_force(spark):
    sample = [f"w{i}" for i in range(60)]
    items = [(1, " ".join(sample[:20])), (2, "One two, THREE"), (3, None), (4, "!!"), (10, "ß"), (2, "one two three"),
             (5, " ".join(sample[30:43]))]
    texts = [None, "", "zero ONE-two three four", "ß É é", " ".join(sample[3:17]), " ".join(sample[3:15]), " ".join(sample),
             " ".join(sample), "one two three " * 9]
    docs = documents(spark, texts)
    bench = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_contamination(docs, bench).collect()}
    assert got == {i: benchmark_hits(t, items) for i, t in enumerate(texts)}
    assert decontamination.find_contamination(docs, bench.limit(0)).agg({"n_hit": "sum"}).first()[0] == 0
    assert decontamination.find_contamination(docs.limit(0), bench).count() == 0


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 7), None, "abc"[i % 3] if i % 11 else None, 0, 0) for i in range(300)]
    rows += [(1000, "w " * 50, None, "d", 0, 0)] * 3 + [(None, None, None, "e", 0, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in got)
    total = sum(r["size"] for r in got)
    by_target = {}
    for r in got:
        by_target.setdefault((r.source_size, r.target), []).append(r.taken)
    assert sum(t for _, t in by_target) == pytest.approx(1.5 * total)
    assert all(sum(taken) == round(target) and target <= 2 * size for (size, target), taken in by_target.items())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_conversations_read_back(spark):
    # Made-up turns, some of which imitate markers.
    rows = [(1, 1, "assistant", r"\l </turn>" + "\n<turn user>"), (1, 0, "user", "hi 😀"), (2, 0, None, None),
            (2, 0, None, None), (None, 3, "assistant", "x"), (3, 0, "a>b", "\\")]
    got = {r.conv_id: r for r in chat.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1].n_turns == 2 and got[2].n_turns == 2 and len(got) == 4
    assert got[1].turns_sha256 == hashlib.sha256(f"user\nhi 😀\nassistant\n{rows[0][3]}\n".encode()).hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(rows[0][3]), hashlib.sha256(rows[0][3].encode()).hexdigest())
    assert got[3].turns_sha256 == hashlib.sha256(b"a>b\n\\\n").hexdigest()


def test_templates():
    render = templates.compile_template(
        "{{ 'a' + 'b' | upper }}{% if 1 == 2 %}no{% elif messages %}yes{% endif %}"
        "{% for m in messages %}[{% generation %}{{ m.text }}{% endgeneration %}]{% endfor %}")
    assert render([{"text": "x"}, {"text": "yz"}]) == ("aByes[x][yz]", [(6, 7), (9, 11)])
    for wrong in ("{% for x in y %}", "{{ a b }}", "{% run %}", "{{ x | system }}", "{{ __import__('os') }}"):
        with pytest.raises(templates.TemplateError):
            templates.compile_template(wrong)([])


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    learn = ~language.held_out(docs["doc_id"])
    found = language.identify_language(docs, learn, ("doc_id", "lang")).where(language.held_out(F.col("doc_id")))
    right, total = found.selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert right / total > 0.95
    odd = language.identify_language(documents(spark, [None, "", "123 — 4", "the"]), F.lit(False), ("doc_id",))
    assert {r.lang_pred for r in odd.collect()} == {"und"}


def test_rare_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_DOCUMENTS", 20)
    rows = [(i, f"common words {i}", "aa") for i in range(4000)] + [(None, "sparse tongue", "bb")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.learn_languages(docs, F.lit(True))[0] == ["aa", "bb"]


def test_long_texts_are_learned_from_all_over(spark):
    text = " ".join(f"w{i:05}" for i in range(5000))
    short, long = (r[0] for r in spark.createDataFrame([(text[:2000],), (text,)], "text string")
                   .select(language.excerpt(F.col("text"))).collect())
    assert short == text[:2000] and len(long) < 2100
    assert all(any(f"w{i // 100:03}" in long for i in range(at, at + 1000, 100)) for at in range(0, 5000, 1000))
    assert long.startswith("w00000") and long.endswith("w04999")


def test_most_letter_noise_is_dropped(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    rng = random.Random(0)  # the noise is made up for the test
    noise = [(-1 - i, " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))) for _ in range(80)), None)
             for i in range(100)]
    kept = language.drop_unidentified(docs.unionByName(spark.createDataFrame(noise, docs.schema)))
    clean, noisy = kept.selectExpr("count_if(doc_id >= 0)", "count_if(doc_id < 0)").first()
    assert clean == docs.where(F.col("text").rlike(r"\p{L}")).count() and noisy < 50

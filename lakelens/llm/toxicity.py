"""Scoring texts for toxicity with one language model per class.

Two Kneser-Ney models, one of toxic and one of ordinary documents, give the probability
of each letter of a word after the letters before it. Counts are of different settings: a
word counts once for each different word in front of it, so copies of a text count once.
Each count gives up a discount, and what is given up goes to letters by the counts that
both classes share. A rare expression therefore says little until one class has used it
in several settings and the other has not.

A toxic text is mostly ordinary language. Its words are taken to come from the toxic
model now and then and from the ordinary one otherwise, and the difference of the two
log-likelihoods per word is the text's measure, so long and short texts compare alike. A
logistic curve turns it into a probability; it is fitted on documents measured with
models that did not learn from them.

The models learn from a bounded sample: equally many documents of both classes, and of a
long document pieces from all over it. All documents are scored, in whole.

Defined cases: a null or empty text, and any text without a word, scores 0; labels
without a document, or with neither 0 nor 1, are ignored; repeated labels and rows count
each; with fewer than two documents of a class to learn from, all score 0; an empty table
gives an empty result; other columns are ignored."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.llm.language import excerpt
from lakelens.llm.words import Words, distinct_places, gathered, hash_spans, mix, split_words
from lakelens.sources.tables import read_table

# Documents of each class to learn from, and characters read of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 1500, 4000
# Letters that the models look at together, and what smoothing takes off every count.
ORDER, DISCOUNT = 6, 2.0
# Share of a letter that neither class has used, in counts.
UNSEEN = 0.5
# Share of toxic expressions among the words of a toxic text.
TOXIC_WORDS = 0.02

TABLE_BYTES = 4 << 20
BLOCK = 1 << 18
START = np.uint64(0x2545F4914F6CDD1D)
LETTER = np.uint64(0x9FB21C651E98DF25)


def letters(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(word, context, context with letter) for every byte and the end of each word, in
    blocks. A context is what stands before a byte in its word, ``ORDER - 1`` bytes at most."""
    order = np.argsort(start)  # neighbouring words are hashed together
    start, end = start[order], end[order]
    upto = np.cumsum(end - start + 1)
    total = int(upto[-1]) if len(upto) else 0
    for low in range(0, total, BLOCK):
        place = np.arange(low, min(low + BLOCK, total))
        word = np.searchsorted(upto, place, side="right")
        at = end[word] + 1 + place - upto[word]
        begin = np.maximum(start[word], at - ORDER + 1)
        first = int(begin.min())
        context = hash_spans(data[first:int(at.max())], begin - first, at - first)
        context ^= np.where(begin == start[word], START, np.uint64(0))
        letter = np.where(at == end[word], 256, data[np.minimum(at, len(data) - 1)]).astype(np.uint64)
        yield order[word], context, mix(context + (letter + np.uint64(1)) * LETTER)


def look_up(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


class ClassModels:
    """How much likelier a word is in texts of class 1 than in those of class 0, from
    the logarithms of the ratio for each known letter in its context and, for letters
    never seen in a known context, for the context."""

    def __init__(self, texts: list[str], classes: np.ndarray):
        words = split_words(pa.array(texts, pa.string()), lower=True)
        before = np.concatenate([[START], words.hash])[:-1]
        before[words.first[:-1][np.diff(words.first) > 0]] = START
        of_class = classes[words.text_of_word()]
        setting = mix(mix(words.hash + before * LETTER) + of_class.astype(np.uint64))
        new = np.unique(setting, return_index=True)[1]
        distinct, place, first = distinct_places(words.hash)
        settings = np.stack([np.bincount(place[new[of_class[new] == c]], minlength=len(distinct)) for c in (0, 1)])

        context, gram, times = zip(*[(context, gram, settings[:, word]) for word, context, gram in letters(
            words.data, words.start[first], words.end[first])])
        self.grams, one, gram = np.unique(np.concatenate(gram), return_index=True, return_inverse=True)
        self.contexts, lead = np.unique(np.concatenate(context), return_inverse=True)
        lead = lead[one]

        def by_context(values: np.ndarray) -> np.ndarray:
            return np.stack([np.bincount(lead, v, minlength=len(self.contexts)) for v in values])

        seen = np.stack([np.bincount(gram, t, minlength=len(self.grams)) for t in np.concatenate(times, 1)])
        kept, total = np.maximum(seen - DISCOUNT, 0), by_context(seen)
        # Without any count a class follows the shared ones alone.
        given_up = np.where(total > 0, (total - by_context(kept)) / np.maximum(total, 1), 1.0)
        shared = seen.min(0) + UNSEEN
        shared = shared / (by_context(shared[None])[0] + UNSEEN)[lead]
        likely = kept / np.maximum(total, 1)[:, lead] + given_up[:, lead] * shared
        self.of_gram = np.log(likely[1] / likely[0]).astype(np.float32)
        self.of_context = np.log(given_up[1] / given_up[0]).astype(np.float32)

    def measure(self, words: Words) -> np.ndarray:
        """Per text, the mean over its words of the difference in log-likelihood."""
        distinct, place, first = distinct_places(words.hash)
        ratio = np.zeros(len(distinct))
        for word, context, gram in letters(words.data, words.start[first], words.end[first]):
            at, known = look_up(self.grams, gram)
            value = self.of_gram[at]
            lead, seen = look_up(self.contexts, context[~known])
            value[~known] = np.where(seen, self.of_context[lead], 0)
            ratio += np.bincount(word, value, minlength=len(distinct))
        likelier = np.log(1 - TOXIC_WORDS + TOXIC_WORDS * np.exp(np.minimum(ratio, 100)))
        total = np.concatenate([[0], np.cumsum(likelier[place])])
        return np.diff(total[words.first]) / np.maximum(1, np.diff(words.first))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small penalty on the slope."""
    scale = float(x.std()) or 1.0
    design, at = np.stack([x / scale, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        gradient = design.T @ (y - p) - np.array([0.01, 0.0]) * at
        curvature = (design * (p * (1 - p))[:, None]).T @ design + np.diag([0.01, 1e-9])
        step = np.clip(np.linalg.solve(curvature, gradient), -2, 2)
        at += step
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0] / scale), float(at[1])


def draw_sample(documents: DataFrame, labels: DataFrame, learn: Column) -> tuple[list[str], np.ndarray]:
    """Texts and classes of equally many labelled documents of both classes. Labels are
    drawn first, so that the documents are read once and never shuffled."""
    draw = F.xxhash64("doc_id")
    drawn = [labels.where(learn & (F.col("toxic") == c)).select("doc_id", "toxic").orderBy(draw, "doc_id").limit(
        SAMPLE_DOCUMENTS) for c in (0, 1)]
    rows = (documents.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
            .where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .select("toxic", excerpt(F.col("text"), SAMPLE_CHARS).alias("text"), draw.alias("draw")).collect())
    rows.sort(key=lambda r: (r.draw, r.toxic, r.text))
    least = min(sum(r.toxic == c for r in rows) for c in (0, 1))
    taken = [r for c in (0, 1) for r in [r for r in rows if r.toxic == c][:least]]
    return [r.text for r in taken], np.array([r.toxic for r in taken], np.int64)


def learn_toxicity(texts: list[str], classes: np.ndarray) -> tuple[ClassModels, float, float] | None:
    """The models and the curve's slope and offset; None when there is too little to learn from."""
    if classes.sum() < 2 or (1 - classes).sum() < 2:
        return None
    half, measured = np.arange(len(texts)) % 2, np.zeros(len(texts))
    for h in (0, 1):
        models = ClassModels([t for t, part in zip(texts, half) if part == h], classes[half == h])
        others = pa.array([t for t, part in zip(texts, half) if part != h], pa.string())
        measured[half != h] = models.measure(split_words(others, lower=True))
    return ClassModels(texts, classes), *fit_curve(measured, classes)


def score_toxicity(documents: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """``doc_id`` and ``score`` of every document: the probability that it is toxic.
    Labels (``doc_id``, ``toxic``) are learned from where ``learn`` holds."""
    learned = learn_toxicity(*draw_sample(documents, labels, learn))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches, "text", TABLE_BYTES):
            score = np.zeros(len(table))
            if learned is not None:
                models, slope, offset = learned
                words = split_words(table["text"], lower=True)
                curve = 1 / (1 + np.exp(-np.clip(slope * models.measure(words) + offset, -30, 30)))
                score = np.where(np.diff(words.first) > 0, curve, 0.0)
            yield from table.select(["doc_id"]).append_column("score", pa.array(score)).combine_chunks().to_batches()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def score_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents, labels = [read_table(spark, tables_dir, name) for name in ("documents", "labels")]
    return score_toxicity(documents, labels, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

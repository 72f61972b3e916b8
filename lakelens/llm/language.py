"""Language identification with a recurrent network over bytes.

The network reads each word and gives language probabilities at every byte; a
document's probabilities are their mean over all bytes of its words that hold a
letter. A word that occurs many times in a batch is read once. The network learns
from a bounded sample of labelled documents, drawn for each language by itself.

Defined cases: a null text, and a text without a letter, is ``und`` with score 0;
documents without a language are never learned from; when there is nothing to learn
from, all are ``und``; repeated rows are judged each; an empty table gives an empty
result; other columns are ignored or, when filtering, kept."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakelens.llm.network import ByteNetwork
from lakelens.llm.words import distinct_places, split_words
from lakelens.sources.tables import read_table

# The sample for learning: documents of all languages together, documents of each
# language at least (if it has them), and characters read of each document.
SAMPLE_DOCUMENTS, LEAST_DOCUMENTS, SAMPLE_CHARS = 2000, 50, 2000
# A longer text is read in this many pieces, spread evenly from its start to its end.
SAMPLE_PIECES = 10
# Longer words are read in pieces of this many bytes.
PIECE = 24
# Text bytes read at once.
TABLE_BYTES = 6 << 20
UNKNOWN = "und"
# How far a recognisable text scores above chance (0: every language alike, 1: certain).
# Held-out documents score 0.2 or more, nineteen of twenty texts of random letters below 0.14.
RECOGNISED = 0.15

LETTER_BYTES = np.zeros(256, bool)
LETTER_BYTES[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def excerpt(text: Column, chars: int = SAMPLE_CHARS) -> Column:
    """At most about ``chars`` characters from all over a text."""
    size, piece = F.length(text), chars // SAMPLE_PIECES
    starts = [(1 + (size - piece) * (i / (SAMPLE_PIECES - 1))).cast("int") for i in range(SAMPLE_PIECES)]
    return F.when(size <= chars, text).otherwise(
        F.concat_ws(" ", *[F.substr(text, start, F.lit(piece)) for start in starts]))


def draw_sample(labelled: DataFrame) -> list[Row]:
    """``lang`` and ``text`` of equally many documents of each language, or of all that
    a rarer language has. Repeated rows count once."""
    draw = F.xxhash64("doc_id", "lang", "text")
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct(draw).alias("size")).collect()
    if not sizes:
        return []
    each = max(LEAST_DOCUMENTS, SAMPLE_DOCUMENTS // len(sizes))
    # A draw by hash thins each language's rows first, so that few more than the sample are collected.
    odds = F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, int(r.size / (1.2 * each)) or 1)])
    drawn = (labelled.where(F.pmod(draw, odds[F.col("lang")]) == 0)
             .select("lang", excerpt(F.col("text")).alias("text"), draw.alias("draw"))
             .dropDuplicates(["lang", "draw"]).collect())
    taken, sample = Counter(), []
    for row in sorted(drawn, key=lambda r: (r.draw, r.lang)):
        taken[row.lang] += 1
        if taken[row.lang] <= each:
            sample.append(row)
    return sample


def learn_languages(documents: DataFrame, learn: Column) -> tuple[list[str], ByteNetwork | None]:
    """The languages and a network fitted on a bounded sample of the documents in
    ``learn`` that have a language."""
    sample = draw_sample(documents.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    languages = sorted({r.lang for r in sample})
    if not languages:
        return [], None
    counts: dict[bytes, Counter] = {}
    for row in sample:
        for word in row.text.encode().split():
            for at in range(0, len(word), PIECE):
                counts.setdefault(word[at:at + PIECE], Counter())[row.lang] += 1
    batches, rng = [], np.random.default_rng(0)
    total = {lang: sum(c[lang] for c in counts.values()) for lang in languages}
    for length in range(1, PIECE + 1):
        words = sorted(w for w in counts if len(w) == length)
        words = [words[i] for i in rng.permutation(len(words))]
        for at in range(0, len(words), 256):
            part = words[at:at + 256]
            target = np.array([[counts[w][lang] / total[lang] for lang in languages] for w in part], np.float32)
            codes = np.frombuffer(b"".join(part), np.uint8).reshape(-1, length).T
            batches.append((codes, target / target.sum(1, keepdims=True)))
    network = ByteNetwork(len(languages))
    network.fit(batches)
    return languages, network


def word_sums(network: ByteNetwork, data: np.ndarray, start: np.ndarray, end: np.ndarray, classes: int) -> np.ndarray:
    """Language probabilities added up over the bytes of each word."""
    pieces = -(-(end - start) // PIECE)
    word = np.repeat(np.arange(len(start)), pieces)
    begin = start[word] + PIECE * (np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    length = np.minimum(end[word] - begin, PIECE)
    total = np.zeros((len(start), classes))
    for size in np.unique(length).tolist():
        some = np.flatnonzero(length == size)
        for part in np.array_split(some, -(-len(some) // 8192)):
            codes = data[begin[part] + np.arange(size)[:, None]]
            np.add.at(total, word[part], network.probabilities(codes).sum(0))
    return total


def language_of(text: Column, languages: list[str], network: ByteNetwork | None, above_chance: float = 0.0) -> Column:
    """``{lang_pred, score}`` of a text column: the likeliest language and its pooled
    probability. Only the texts go to Python; other columns of the table stay behind."""
    chance = 1 / max(1, len(languages))
    least = chance + above_chance * (1 - chance) if len(languages) > 1 and above_chance > 0 else 0.0
    names = np.array([*languages, UNKNOWN], object)

    def judged(texts: pa.Array, lettered_text: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        distinct, place, first = distinct_places(words.hash)
        start, end = words.start[first], words.end[first]
        letters = np.zeros(len(words.data) + 1, np.int32)
        np.cumsum(LETTER_BYTES[words.data], out=letters[1:])
        lettered = letters[end] > letters[start]
        sums = np.zeros((len(distinct), max(1, len(languages))))
        if network is not None and lettered.any():
            sums[lettered] = word_sums(network, words.data, start[lettered], end[lettered], len(languages))
        pooled = np.stack([np.diff(np.concatenate([[0], np.cumsum(column[place])])[words.first]) for column in sums.T], 1)
        total, best = pooled.sum(1), pooled.max(1)
        known = lettered_text.to_numpy(zero_copy_only=False) & (total > 0) & (best >= least * total)
        score = np.where(known, best / np.where(total > 0, total, 1), 0.0)
        chosen = names[np.where(known, pooled.argmax(1), len(languages))]
        return pa.StructArray.from_arrays([pa.array(chosen, pa.string()), pa.array(np.clip(score, 0, 1))], ["lang_pred", "score"])

    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lettered in batches:
            step = max(1, len(texts) * TABLE_BYTES // max(1, texts.nbytes))
            parts = [judged(texts[at:at + step], lettered[at:at + step]) for at in range(0, len(texts), step)]
            yield pa.concat_arrays(parts) if parts else judged(texts, lettered)
        pa.default_memory_pool().release_unused()  # a task's process lives on after it

    # Spark reads the kind of function from its types, which must be real types here.
    judge.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(judge, "lang_pred string, score double")(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def identify_language(documents: DataFrame, learn: Column, keep: tuple[str, ...] = ("doc_id",),
                      above_chance: float = 0.0) -> DataFrame:
    """One row per document: the columns in ``keep``, ``lang_pred`` and ``score``, learned
    from the documents in ``learn``. A text that scores less than ``above_chance`` of the way from chance to
    certainty is ``und`` with score 0."""
    found = language_of(F.col("text"), *learn_languages(documents, learn), above_chance)
    return documents.select(*keep, found["lang_pred"].alias("lang_pred"), found["score"].alias("score"))


def held_out(doc_id: Column, parts: int = 3) -> Column:
    """A fixed third of the documents, chosen by a checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == 1, F.lit(False))


def drop_unidentified(documents: DataFrame, above_chance: float = RECOGNISED) -> DataFrame:
    """The documents in a recognisable language; columns stay as they are. With a
    single language there is nothing to compare with, and every text with a letter stays."""
    found = language_of(F.col("text"), *learn_languages(documents, F.lit(True)), above_chance)
    return documents.where(found["lang_pred"] != UNKNOWN)


def identify_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = read_table(spark, tables_dir, "documents")
    found = identify_language(documents, ~held_out(F.col("doc_id")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

"""Finding benchmark passages inside training documents.

Texts are lower-cased (A to Z) and cut into words of letters, digits and all
characters beyond ASCII. A benchmark item is covered by windows of 13
consecutive words; an item of fewer words is one window. A document word is hit
when it lies inside an occurrence of a window.

Looking up every document position would hash each word 13 times. Instead each
document is cut into consecutive blocks of 7 words: a window of 13 words always
contains one whole block, so looking up the blocks among all 7-word runs of the
benchmark misses nothing. A matching block only proposes windows, which are then
compared word by word with the document. Shorter windows use shorter blocks.

Defined cases: a null text and a text without words have no words and are
clean; an item without words occurs nowhere; repeated rows are judged each;
an empty benchmark or corpus gives no hits; other columns are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.session import shared_root
from lakelens.sources.tables import read_table

WINDOW = 13

# Characters that separate words once A to Z are lower-cased.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The lookup table of benchmark runs is broadcast up to this many rows (about
# 500 bytes each); a larger one is joined by shuffling.
BROADCAST_ROWS = 200_000

# Contaminated documents are named to every task up to this many (16 bytes each).
BROADCAST_DOCUMENTS = 1_000_000


def word_list(text: Column) -> Column:
    """The normalised words of a text; null gives an empty list."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BREAKS), "")


def block_size(window: int) -> int:
    """The longest block of which every run of ``window`` words holds a whole
    one, when blocks are laid end to end."""
    return (window + 1) // 2


def benchmark_runs(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(size, run, lead, words, items): for every block-sized run inside a
    distinct window, its hash, the number of window words before it, the
    window's words and the items that hold the window."""
    items = benchmark.select("item_id", word_list(F.col("text")).alias("w")).where(F.size("w") > 0)
    width = F.least(F.size("w"), F.lit(window))
    windows = (items.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - width + 1), lambda i: F.slice("w", i, width))).alias("words"))
        .groupBy("words").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    size = F.floor((F.size("words") + 1) / 2).cast("int")
    return (windows.withColumn("size", size)
            .withColumn("lead", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))))
            .select("size", F.xxhash64(F.slice("words", F.col("lead") + 1, F.col("size"))).alias("run"),
                    "lead", "words", "items"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence of a benchmark window), ``items`` (sorted ids, as text, of the
    items with occurring windows) and ``text_key``, a hash that tells apart
    documents sharing an id."""
    shared_root(documents.sparkSession)
    runs = benchmark_runs(benchmark, window).checkpoint()
    sizes = sorted(r.size_ for r in runs.select(F.col("size").alias("size_")).distinct().collect())
    sizes = sizes or [block_size(window)]  # at most one per window length

    def blocks(size: int) -> Column:
        """Whole blocks of a document: (block size, hash, start, words around it).
        A window reaches at most one block's size past either side of its block."""
        last = F.floor(F.size("w") / size).cast("int") - 1
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.struct(
            F.lit(size).alias("size"), F.xxhash64(F.slice("w", i * size + 1, F.lit(size))).alias("run"),
            (i * size).alias("start"),
            F.slice("w", F.greatest(i * size - size, F.lit(0)) + 1, F.lit(3 * size)).alias("near")))
        ).otherwise(F.array().cast("array<struct<size:int,run:bigint,start:int,near:array<string>>>"))

    # A marker of size 0 carries each document through the join, with its word
    # count in place of a start: a column beside the blocks would keep the whole
    # word list in every row.
    marker = F.array(F.struct(F.lit(0).alias("size"), F.lit(0).cast("long").alias("run"),
                              F.size("w").alias("start"), F.array().cast("array<string>").alias("near")))
    cut = (documents.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), word_list(F.col("text")).alias("w"))
           .select("doc_id", "text_key", F.explode(F.concat(marker, *[blocks(s) for s in sizes])).alias("b"))
           .select("doc_id", "text_key", "b.*"))
    if runs.count() <= BROADCAST_ROWS:
        runs = F.broadcast(runs)
    at = F.col("start") - F.col("lead")  # where the proposed window starts in the document
    within = at - F.greatest(F.col("start") - F.col("size"), F.lit(0)) + 1
    found = (at >= 0) & (F.slice("near", F.greatest(within, F.lit(1)), F.size("words")) == F.col("words"))
    hits = (cut.join(runs, ["size", "run"], "left").where((F.col("size") == 0) | found)
            .select("doc_id", "text_key", "start", "size", at.alias("at"), F.size("words").alias("length"), "items"))
    per_text = hits.groupBy("doc_id", "text_key").agg(
        F.max(F.when(F.col("size") == 0, F.col("start"))).alias("n_words"), F.count_if(F.col("size") == 0).alias("rows"),
        F.collect_set(F.when(F.col("size") > 0, F.struct("at", "length"))).alias("places"),
        F.collect_set("items").alias("items"))
    # Hit words: each occurrence, in order, adds what reaches past those before it.
    zero = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("upto"))
    covered = F.aggregate(F.array_sort("places"), zero, lambda a, p: F.struct(
        (a["hit"] + F.greatest(F.lit(0), p["at"] + p["length"] - F.greatest(a["upto"], p["at"]))).cast("long").alias("hit"),
        F.greatest(a["upto"], p["at"] + p["length"]).alias("upto")))
    return (per_text.select(
        "doc_id", "text_key", F.col("n_words").cast("long").alias("n_words"), covered["hit"].alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("_row")).drop("_row"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words is benchmark text."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without contaminated ones; columns stay as they are. The list of
    those that go is short as a rule and then sent to every task, so texts stay where they are."""
    found = find_contamination(documents, benchmark).where(is_contaminated(F.col("n_hit"), F.col("n_words")))
    bad = found.select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key")).distinct().checkpoint()
    if bad.count() <= BROADCAST_DOCUMENTS:
        bad = F.broadcast(bad)
    same = F.col("doc.doc_id").eqNullSafe(F.col("bad_id")) & (F.xxhash64("doc.doc_id", "doc.text") == F.col("bad_key"))
    return documents.select(F.struct("*").alias("doc")).join(bad, same, "left_anti").select("doc.*")


def benchmark_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words in every document, and whether it counts as contaminated."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))

"""Mixing document sources to target weights.

A mix asks each source for a share of words in proportion to its weight, but
repeats no source more than ``max_epochs`` times: a source that would need more
is clamped there, and what it leaves is shared out among the others by weight
until no source is above its limit (capped water-filling). Within a source the
target is met by whole passes over all its documents plus one partial pass over
a seeded random selection.

Defined cases: a null text has no words and gives none; documents with a null
source form one source, ordered last; repeated rows count each for themselves;
an empty table gives an empty mix; other columns are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelens.session import shared_root
from lakelens.sources.tables import read_table

# A word of a text: a run of characters other than space and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# Each source's documents are dealt over this many parts by a seeded hash, so
# that even a source that holds most of the corpus is summed by many tasks.
PARTS = 1024

# Sources (one short row each) that are sent to every task; more are joined by shuffling.
BROADCAST_SOURCES = 500_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _ticket(seed: int) -> Column:
    """A document's place in the random order of its source."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _part(ticket: Column) -> Column:
    return F.pmod(F.shiftright(ticket, 40), F.lit(PARTS)).cast("int")


def _weighted(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give each source (one row each) the weight at its place in code-point
    order, repeating the list. Places are counted per range partition and
    shifted by the sizes of the partitions before it."""
    spark = sources.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col("source").asc_nulls_last()
    ranged = (sources.repartitionByRange(parts, order)
              .withColumn("range", F.spark_partition_id()).checkpoint())
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranged.groupBy("range").count().select(
        "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    place = F.col("shift") + F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return (ranged.join(F.broadcast(shifts), "range")  # at most one row per range partition
            .select("source", "source_size", F.get(listed, (place % len(weights)).cast("int")).alias("weight")))


def water_level(sources: DataFrame, budget: float, max_epochs: float) -> float | None:
    """The words per unit of weight at which the capped targets add up to
    ``budget``; None when every source is at its limit. Each round clamps all
    sources that the current level overfills and raises the level for the rest."""
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = limit < F.col("weight") * F.lit(level)
        row = sources.agg(F.sum(F.when(full, limit)).alias("fixed"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not row.open:
            return None
        raised = (budget - (row.fixed or 0.0)) / row.open
        if raised <= level * (1 + 1e-12):
            return level
        level = raised


def _mixed(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """What the mix takes from every document, with the document's place in its
    source's partial pass (``part``, ``ticket``, ``doc_id``, ``size``)."""
    spark = documents.sparkSession
    shared_root(spark)
    ticket = _ticket(seed)
    sized = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), ticket.alias("ticket"),
        _part(ticket).alias("part")).checkpoint()

    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sources = _weighted(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")),
                        weights).checkpoint()
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources, share * total, max_epochs)
    limit = F.col("source_size") * F.lit(float(max_epochs))
    target = limit if level is None else F.least(limit, F.col("weight") * F.lit(level))
    passes = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size"))).otherwise(F.lit(0))
    plan = (sources.withColumn("target", target.cast("double")).withColumn("passes", passes)
            .select(F.col("source").alias("of_source"), "source_size", "target", "passes",
                    (F.round(F.col("target")).cast("long") - F.col("passes") * F.col("source_size")).alias("extra")))

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.withColumn("offset", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
               .join(plan, F.col("source").eqNullSafe(F.col("of_source")))
               .select(F.col("source").alias("of_source"), F.col("part").alias("of_part"), "offset",
                       "source_size", "target", "passes", "extra"))
    running = Window.partitionBy("source", "part").orderBy("ticket", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ahead = F.col("offset") + F.col("running") - F.col("size")
    partial = F.greatest(F.lit(0), F.least(F.col("size"), F.col("extra") - ahead))
    return (sized.withColumn("running", F.sum("size").over(running))
            .join(offsets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part")))
            .select("source", "part", "ticket", "doc_id", "size", "source_size", "target", "passes",
                    partial.cast("long").alias("partial"),
                    (F.col("passes") * F.col("size") + partial).cast("long").alias("taken")))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (its words), ``source_size``
    and ``target`` (words its source holds and should give), and ``taken``, the
    words the mix reads from it with repeats counted.

    ``share`` is the size of the mix relative to the corpus. The last document
    of a source's partial pass may be read in part, which makes the words taken
    from each source equal its target to the nearest word."""
    return _mixed(documents, weights, share, max_epochs, seed).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                    max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """The mix itself: every document once per pass that reads it, with all its columns,
    ``mix_pass`` (from 0) and ``mix_words``, how many of its words that pass reads.

    A source's partial pass ends at one document, so that place and the whole passes are
    all that is needed per source: texts are never shuffled. Rows that are equal at that
    place are all read as far. Columns named like the two new ones are replaced."""
    place = F.struct("part", "ticket", "doc_id", "size")
    plan = (_mixed(documents, weights, share, max_epochs, seed).groupBy("source").agg(
        F.first("passes").alias("passes"), F.max(F.when(F.col("partial") > 0, F.struct(place.alias("place"), "partial"))).alias("last"))
        .select(F.col("source").alias("of_source"), "passes", "last").checkpoint())
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    kept = [c for c in documents.columns if c not in ("mix_pass", "mix_words")]
    ticket = _ticket(seed)
    sized = documents.select(F.struct(*kept).alias("doc"), F.struct(
        _part(ticket).alias("part"), ticket.alias("ticket"), "doc_id", word_count(F.col("text")).alias("size")).alias("at"))
    partial = (F.when(F.col("at") < F.col("last.place"), F.col("at.size"))
               .when(F.col("at") == F.col("last.place"), F.col("last.partial")).otherwise(F.lit(0)))
    reads = F.concat(F.array_repeat(F.col("at.size"), F.col("passes").cast("int")), F.array(partial))
    return (sized.join(plan, F.col("doc.source").eqNullSafe(F.col("of_source")))
            .select("doc", F.posexplode(reads).alias("mix_pass", "mix_words")).where("mix_words > 0")
            .select("doc.*", "mix_pass", "mix_words"))


def mix_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents at 150% of the corpus, sources weighing 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, tables_dir, "documents"))

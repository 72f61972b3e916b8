"""The most similar sets of each set, by shared items over all items of both (Jaccard).

Comparing all sets that share an item grows with the square of a common item's use.
Instead, every set is filed under its single items, its pairs and its triples of items, and
under all of them together; each file keeps only its smallest sets. That loses nothing for partners
that share up to three items: whoever pushes a set out of a file is smaller and shares at
least as much, so it is at least as similar. Partners that share more are found in the
files of triples, unless many smaller sets fill all of those. Work grows with the number
of sets, however common an item is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Pairs and triples are made of a set's rarest items, so a large set has a bounded number.
RAREST = 12


def _files(items: F.Column, rare: F.Column) -> F.Column:
    """Keys of the files that a set belongs to. Sets whose keys collide only meet in vain."""
    def after(i: F.Column) -> F.Column:
        return F.slice(rare, i + 2, F.size(rare))

    single = F.transform(items, lambda x: F.xxhash64(x))
    pairs = F.flatten(F.transform(rare, lambda x, i: F.transform(after(i), lambda y: F.xxhash64(x, y))))
    triples = F.flatten(F.flatten(F.transform(rare, lambda x, i: F.transform(
        after(i), lambda y, j: F.transform(after(i + j + 1), lambda z: F.xxhash64(x, y, z))))))
    return F.array_distinct(F.concat(single, pairs, triples, F.array(F.xxhash64(F.array_join(items, "\0")))))


def most_similar_sets(pairs: DataFrame, k: int) -> DataFrame:
    """``pairs`` has one row per (id, item); repeated rows count once and null items not at
    all. Returns up to ``k`` rows per id: ``id``, ``similar_id`` and ``similarity``, which is
    exact and above 0. Ties go to the lower id."""
    distinct = pairs.where("id is not null and item is not null").distinct()
    uses = distinct.groupBy("item").agg(F.count(F.lit(1)).alias("uses"))
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("uses", "item"))), 1, RAREST)["item"]
    sets = (distinct.join(uses, "item").groupBy("id")
            .agg(F.array_sort(F.collect_list("item")).alias("items"), F.array_sort(rarest).alias("rare")))
    filed = sets.select("id", "items", F.explode(_files(F.col("items"), F.col("rare"))).alias("file"))
    smallest = Window.partitionBy("file").orderBy(F.size("items"), "id")
    files = (filed.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
             .select("file", F.col("id").alias("similar_id"), F.col("items").alias("others")))
    shared = F.size(F.array_intersect("items", "others"))
    similarity = shared / (F.size("items") + F.size("others") - shared)
    met = (filed.join(files, "file").where((F.col("id") != F.col("similar_id")) & (shared > 0))
           .select("id", "similar_id", similarity.alias("similarity")).distinct())
    best = Window.partitionBy("id").orderBy(F.col("similarity").desc(), "similar_id")
    return met.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")

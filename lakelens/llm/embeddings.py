"""Near-duplicate vectors by cosine similarity within each label.

Two vectors with the same label are linked when their cosine, in double precision,
is at least 0.93. A label's vectors are split into shards, and every pair of shards is
compared in full, tile by tile, so no link is missed however rare or crowded it is.
Links join vectors into components.

Equal vectors are compared once and count as many. Each pair of shards reports a
number of links per vector and one edge towards the smallest vector it reaches,
never the links themselves.

Defined cases: vectors that are null, empty, zero or hold null or non-finite
components, and vectors without a label, link with nothing; vectors of different
length do not link; repeated rows are equal vectors; an empty table gives an empty
result; other columns are ignored."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.operators.graph import connected_components
from lakelens.session import shared_root
from lakelens.sources.tables import read_table

SIMILARITY = 0.93
SHARD_ROWS = 50_000
# Vectors on each side of a tile.
TILE = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, safe from overflow."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(1, keepdims=True)
    return wide / np.sqrt((wide * wide).sum(1, keepdims=True))


def linked(a: np.ndarray, b: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place in ``a``, place in ``b``) of all links, a tile at a time. Within one
    shard (``b`` is ``a``) each pair comes once, and no vector with itself."""
    for i in range(0, len(a), TILE):
        for j in range(i if b is a else 0, len(b), TILE):
            alike = a[i:i + TILE] @ b[j:j + TILE].T >= similarity
            left, right = np.nonzero(np.triu(alike, 1) if b is a and i == j else alike)
            if len(left):
                yield left + i, right + j


def components(vertex: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest vertex that each place reaches over the links."""
    label = vertex.copy()
    while True:
        low = label.copy()
        np.minimum.at(low, left, label[right])
        np.minimum.at(low, right, label[left])
        if (low == label).all():
            return label
        label = low


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable by links) and ``kept`` (whether it
    is that vector)."""
    shared_root(vectors.sparkSession)
    value = F.col("embedding")
    usable = F.coalesce(F.col("label").isNotNull() & F.exists(value, lambda x: x != 0) & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    keyed = vectors.select("vec_id", "label", F.when(usable, value).alias("embedding"), *[
        F.when(usable, F.xxhash64(F.lit(i), "label", "embedding")).alias(f"key{i}") for i in (1, 2)])
    distinct = (keyed.where("key1 is not null").groupBy("key1", "key2").agg(
        F.min("vec_id").alias("vertex"), F.count(F.lit(1)).alias("copies"),
        F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .withColumn("vertex", F.coalesce("vertex", "key1")).withColumn("length", F.size("embedding")).checkpoint())
    sizes = distinct.groupBy("label", "length").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).cast("int").alias("shards"))

    def pack(table: pa.Table) -> pa.Table:
        """One shard as one row: its vectors in one piece."""
        table = table.sort_by("vertex")
        data = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float32)
        return pa.table({"label": table["label"][:1].cast(pa.string()), "length": table["length"][:1], "shard": table["shard"][:1],
                         "vertex": [table["vertex"].to_numpy().tobytes()], "copies": [table["copies"].to_numpy().tobytes()],
                         "data": [data.tobytes()]})

    shards = (distinct.join(sizes, ["label", "length"])
              .withColumn("shard", F.pmod(F.xxhash64("vertex"), F.col("shards")).cast("int"))
              .select("label", "length", "shard", "vertex", "copies", "embedding")
              .groupBy("label", "length", "shard")
              .applyInArrow(pack, "label string, length int, shard int, vertex binary, copies binary, data binary").checkpoint())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b = (unit(np.frombuffer(row[name], np.float32).reshape(-1, row["length"])) for name in ("data", "data2"))
                vertex = np.concatenate([np.frombuffer(row["vertex"], np.int64), np.frombuffer(row["vertex2"], np.int64)])
                copies = np.concatenate([np.frombuffer(row["copies"], np.int64), np.frombuffer(row["copies2"], np.int64)])
                shift = len(a)
                if row["shard"] == row["shard2"]:
                    b, shift, vertex, copies = a, 0, vertex[:len(a)], copies[:len(a)]
                links, places = np.zeros(len(vertex), np.int64), np.arange(len(vertex))
                group = places
                for left, right in linked(a, b, similarity):
                    right = right + shift
                    np.add.at(links, left, copies[right])
                    np.add.at(links, right, copies[left])
                    apart = group[left] != group[right]
                    if apart.any():
                        group = components(places, group[left[apart]], group[right[apart]])[group]
                root = vertex.copy()
                np.minimum.at(root, group, vertex)
                some = links > 0
                yield pa.RecordBatch.from_pydict({
                    "vertex": vertex[some], "links": links[some], "root": root[group][some]})

    other = shards.select("label", "length", *[F.col(c).alias(f"{c}2") for c in ("shard", "vertex", "copies", "data")])
    pairs = shards.join(other, ["label", "length"]).where("shard <= shard2")
    spread = pairs.repartition(pairs.sparkSession.sparkContext.defaultParallelism * 2, "label", "length", "shard", "shard2")
    found = spread.mapInArrow(search, "vertex long, links long, root long").checkpoint()
    groups = connected_components(found.select(F.col("vertex").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("vertex").agg(F.sum("links").alias("links"))
    result = (distinct.select("key1", "key2", "vertex", "copies").join(groups, "vertex", "left").join(links, "vertex", "left")
              .select("key1", "key2", F.coalesce("component", "vertex").alias("component"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    component = F.coalesce("component", "vec_id")
    return keyed.select("vec_id", "key1", "key2").join(result, ["key1", "key2"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))

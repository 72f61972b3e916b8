"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A document is the set of its runs of five words (lower-cased A to Z); a shorter
text is one run. Documents with equal sets form a class. Two classes are linked
when their sets' Jaccard similarity reaches 0.8, and links join documents into
groups.

Linked classes are found by a chosen-path join. Every set samples some of its
shingles by a hash that all sets share, more likely the fewer shingles it has, so
that two similar sets sample many of the same ones and unlike sets hardly any.
Sets meet in buckets, one per sampled shingle. A bucket that stays too large is
split again on further shingles sampled by its members, as long as that helps; a
bucket of sets that are truly alike does not split and is compared in blocks, each
its own task. Inside a bucket all pairs are compared exactly. The sampling repeats
``RUNS`` times; a linked pair then shares fewer than ``SHARED`` samples about once in
ten thousand.

No pair of documents is ever written as a row: a bucket reports how many documents
each class links to, counting every pair only in the first bucket that holds both,
and one edge per class towards the smallest class it reaches. Before any shingle set
is sent, the short lists of buckets tell which classes have nobody new to meet in a
bucket; their sets do not go there.

Defined cases: null and empty texts have no words, link with nothing and stay;
repeated rows are equal documents; rows without an id take part; an empty table
gives an empty result; other columns are ignored or, when filtering, kept."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from lakelens.llm.words import distinct_places, gathered, mix, split_words, window_hashes
from lakelens.operators.graph import connected_components
from lakelens.session import shared_root
from lakelens.sources.tables import read_table

SHINGLE, SIMILARITY = 5, 0.8

# Sampling: runs, samples per run for a set (one over the similarity), samples that
# a class must share with others to be looked at, and buckets it then joins.
RUNS, SHARED, BUCKETS = 16, 4, 6
PER_RUN = 1 / SIMILARITY

# Classes in a bucket above which it is split on further shingles, and how often.
BUCKET_ROWS, MAX_DEPTH = 512, 3
# Classes compared at once, two blocks of a bucket that stays larger.
COMPARED_ROWS = 1024
# Members on which a split is tried first.
TRIED = 64

# Text bytes read at once, which bounds the working memory of their sets.
TABLE_BYTES = 1 << 20


# Lists of classes or documents (about 50 bytes a row) are broadcast up to this many rows.
BROADCAST_ROWS = 500_000


def small(rows: DataFrame) -> DataFrame:
    """A checkpointed list, broadcast if its counted size allows, else joined by shuffling."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


class Sets:
    """The shingle sets of some texts: 48-bit hashes, sorted within each text."""

    def __init__(self, column: pa.ChunkedArray):
        words = split_words(column, lower=True)
        count = np.diff(words.first)
        shingle, at = window_hashes(words, SHINGLE)
        text = words.text_of_word()[at]
        for size in range(1, SHINGLE):  # short texts are one run of all their words
            short = np.flatnonzero(count == size)
            if len(short):
                whole = sum(mix(words.hash[words.first[short] + i] + np.uint64(i)) for i in range(size))
                shingle, text = np.concatenate([shingle, mix(whole)]), np.concatenate([text, short])
        packed = np.sort(text.astype(np.uint64) << np.uint64(48) | shingle >> np.uint64(16))
        new = np.ones(len(packed), bool)
        new[1:] = packed[1:] != packed[:-1]
        packed = packed[new]
        self.hash = packed & np.uint64((1 << 48) - 1)
        self.text = (packed >> np.uint64(48)).astype(np.int64)
        self.first = np.searchsorted(self.text, np.arange(len(count) + 1))
        self.size = np.diff(self.first)

    def keys(self) -> list[bytes | None]:
        """128 bits that equal sets share; None for texts without words."""
        sums = []
        for salt in (0x1D8E4E27C47D124F, 0xEB44ACCAB455D165):
            total = np.concatenate([[np.uint64(0)], np.cumsum(mix(self.hash ^ np.uint64(salt)), dtype=np.uint64)])
            sums.append(total[self.first[1:]] - total[self.first[:-1]])
        data = np.stack(sums, 1).tobytes()
        return [data[i * 16:i * 16 + 16] if n else None for i, n in enumerate(self.size.tolist())]

    def sampled(self, salt: np.ndarray | int, runs: float) -> tuple[np.ndarray, np.ndarray]:
        """(place of the text, bucket) of shingles sampled ``runs`` times ``PER_RUN`` a text."""
        bucket = mix(self.hash ^ np.asarray(salt, np.uint64))
        size = self.size[self.text]
        chosen = mix(bucket).astype(np.float64) / 2.0**64 * size < runs * PER_RUN
        return self.text[chosen], bucket[chosen].view(np.int64)


def packed(hashes: np.ndarray) -> bytes:
    """The six bytes that a shingle's hash fills."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The hashes that were packed."""
    full = np.zeros((len(data) // 6, 8), np.uint8)
    full[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return full.reshape(-1).view("<u8")


def lists(place: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """One list of values for each place, which come in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(place, np.arange(n + 1)), pa.int32()), pa.array(values))


def sketch(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, key, buckets) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches, "text", TABLE_BYTES):
            sets = Sets(table["text"])
            yield from pa.table({"doc_id": table["doc_id"], "text_key": table["text_key"], "key": pa.array(sets.keys(), pa.binary()),
                                 "buckets": lists(*sets.sampled(0, RUNS), len(table))}).to_batches()

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        run, "doc_id long, text_key long, key binary, buckets array<long>")


def sets_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(vertex, hashes) for every class in ``wanted``, from one document of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches, "text", TABLE_BYTES):
            sets = Sets(table["text"])
            data, cuts = packed(sets.hash), (sets.first * 6).tolist()
            yield from pa.table({"key": pa.array(sets.keys(), pa.binary()), "vertex": table["vertex"], "wanted": table["wanted"],
                                 "hashes": pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())}).to_batches()

    found = (documents.select("doc_id", "text").join(wanted, documents["doc_id"].eqNullSafe(wanted["of_doc"]))
             .select("text", "vertex", F.col("key").alias("wanted"))
             .mapInArrow(run, "key binary, vertex long, wanted binary, hashes binary"))
    return found.where(F.col("key") == F.col("wanted")).dropDuplicates(["vertex"]).select("vertex", "hashes")


def split_large(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(vertex, bucket, n): the buckets of at least two classes, large ones split
    on further sampled shingles where that at least halves the comparisons.

    A split is first tried on about ``TRIED`` members of each bucket, so that a
    bucket of sets that are truly alike is not split only to be put back. The trial
    decides how sets are compared, never which."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [unpacked(h) for h in batch.column("hashes").to_pylist()]
            size = np.array([len(h) for h in hashes], np.int64)
            place = np.repeat(np.arange(len(batch)), size)
            parent = batch.column("bucket").to_numpy()
            bucket = mix(np.concatenate([*hashes, np.zeros(0, np.uint64)]) ^ mix(parent.view(np.uint64))[place])
            chosen = mix(bucket).astype(np.float64) / 2.0**64 * size[place] < 3 * PER_RUN
            yield pa.RecordBatch.from_pydict({"vertex": batch.column("vertex").to_numpy()[place[chosen]],
                                              "parent": parent[place[chosen]], "bucket": bucket[chosen].view(np.int64)})

    def counted(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        return rows.join(sizes, "bucket")

    def parts_of(rows: DataFrame) -> DataFrame:
        return counted(sets.join(small(rows), "vertex").select("vertex", "bucket", "hashes")
                       .mapInArrow(run, "vertex long, parent long, bucket long")).checkpoint()

    def better(parts: DataFrame, whole: DataFrame) -> DataFrame:
        """Buckets that their parts serve better. Comparisons in a bucket of n: n for each member."""
        return (parts.groupBy("parent").agg(F.sum("n").alias("after"))
                .join(whole.groupBy("bucket").agg(F.sum("n").alias("now")), F.col("parent") == F.col("bucket"), "right")
                .where(F.coalesce("after", F.lit(0)) * 2 < F.col("now")).select(F.col("bucket").alias("split")))

    done, current = None, counted(members).checkpoint()
    for _ in range(MAX_DEPTH):
        large = current.where(F.col("n") > BUCKET_ROWS)
        if large.isEmpty():
            break
        tried = counted(large.where(F.pmod(F.xxhash64("vertex"), F.ceil(F.col("n") / TRIED)) == 0)
                        .select("vertex", "bucket")).checkpoint()
        promising = better(parts_of(tried), tried)
        large = large.join(promising, F.col("bucket") == F.col("split"), "left_semi").checkpoint()
        parts = parts_of(large)
        split = better(parts, large).checkpoint()
        kept = current.join(split, F.col("bucket") == F.col("split"), "left_anti")
        done = kept if done is None else done.unionByName(kept)
        current = (parts.join(split, F.col("parent") == F.col("split"), "left_semi")
                   .select("bucket", "vertex", "n").checkpoint())
    return (current if done is None else done.unionByName(current)).select("vertex", "bucket", "n")


def common(rows: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sorted distinct lists share."""
    values, place, _ = distinct_places(np.concatenate(rows))
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    shared = np.bincount(place, minlength=len(values)) > 1
    column, owner = (np.cumsum(shared) - 1)[place], owner[shared[place]]
    column = column[shared[place]]
    total = np.zeros((len(rows), len(rows)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = 4096
    for low in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        held = np.zeros((len(rows), width), np.float32)
        held[owner[part], column[part] - low] = 1
        total += held @ held.T
    return total


def reached(alike: np.ndarray, vertex: np.ndarray) -> np.ndarray:
    """The smallest vertex that each one reaches over links of this bucket."""
    label = vertex.copy()
    while True:
        low = np.minimum(label, np.where(alike, label[None, :], np.iinfo(np.int64).max).min(1))
        if (low == label).all():
            return label
        label = low


def units(table: pa.Table) -> tuple[pa.Table, list[tuple[int, int]]]:
    """The rows by bucket and pair of its blocks, and where each such unit of two or more begins and ends."""
    table = table.sort_by([("bucket", "ascending"), ("low", "ascending"), ("high", "ascending"), ("vertex", "ascending")])
    unit = np.stack([table[c].to_numpy() for c in ("bucket", "low", "high")])
    edges = np.flatnonzero(np.concatenate([[True], (unit[:, 1:] != unit[:, :-1]).any(0), [True]])).tolist()
    return table, [(a, b) for a, b in zip(edges, edges[1:]) if b - a > 1]


def facing(block: np.ndarray, low: int, high: int) -> np.ndarray:
    """Which members of a unit are compared there: those of one block with those of the other."""
    one, other = block == low, block == high
    return one[:, None] & other[None, :] | other[:, None] & one[None, :]


def meetings(table: pa.Table) -> pa.Table:
    """The rows whose class meets another one here that it met in no earlier bucket."""
    table, parts = units(table)
    bucket, block, low, high = (table[c].to_numpy() for c in ("bucket", "block", "low", "high"))
    lists, wanted = table["buckets"].combine_chunks(), np.zeros(len(table), bool)
    first, met = lists.offsets.to_numpy(), lists.values.to_numpy()
    for a, b in parts:
        earlier = [(x := met[first[i]:first[i + 1]])[x < bucket[i]].view(np.uint64) for i in range(a, b)]
        if not any(map(len, earlier)):
            wanted[a:b] = True
            continue
        new = facing(block[a:b], low[a], high[a]) & (common(earlier) == 0)
        np.fill_diagonal(new, False)
        wanted[a:b] = new.any(1)
    return table.drop(["buckets", "task"]).filter(pa.array(wanted))


def compare(table: pa.Table) -> pa.Table:
    """Exact links inside each bucket or pair of its blocks: (vertex, links, root)."""
    table, parts = units(table)
    bucket_of, low, high = (table[c].to_numpy() for c in ("bucket", "low", "high"))
    vertex, block, copies = (table[c].to_numpy() for c in ("vertex", "block", "copies"))
    hashes, buckets = table["hashes"], table["buckets"]
    out = []
    for a, b in parts:
        sets = [unpacked(h) for h in hashes.slice(a, b - a).to_pylist()]
        size = np.array([len(s) for s in sets], np.float64)
        both = common(sets)
        alike = np.stack([row >= SIMILARITY * (n + size - row) - 1e-6 for row, n in zip(both, size)])
        alike &= facing(block[a:b], low[a], high[a])
        np.fill_diagonal(alike, False)
        some = np.flatnonzero(alike.any(1))
        if not len(some):
            continue
        alike = alike[np.ix_(some, some)]
        ids, weight = vertex[a:b][some], copies[a:b][some]
        bucket = bucket_of[a]
        earlier = [np.asarray([x for x in buckets[a + int(i)].as_py() if x < bucket], np.int64).view(np.uint64) for i in some]
        counted = alike & (common(earlier) == 0) if any(map(len, earlier)) else alike
        out.append((ids, counted @ weight, reached(alike, ids)))
    columns = [np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*out)] or [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("vertex", "links", "root"), columns)))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key`` (a hash of its text),
    ``group_id`` (smallest doc_id of its group), ``n_links`` (other documents it is
    linked to) and ``kept`` (whether it stands for its group)."""
    shared_root(documents.sparkSession)
    sketched = sketch(documents).checkpoint()
    classes = (sketched.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("of_doc"), F.any_value("buckets").alias("buckets"))
        .withColumn("vertex", F.xxhash64("key")).checkpoint())

    sampled = classes.select("vertex", F.size("buckets").alias("samples"), F.explode("buckets").alias("bucket"))
    crowded = sampled.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    near = (sampled.join(crowded, "bucket").groupBy("vertex", "samples").agg(F.sort_array(F.collect_list("bucket")).alias("met"))
            .where(F.size("met") >= F.least(F.lit(SHARED), F.ceil(F.col("samples") / 3)))
            .select("vertex", F.slice("met", 1, BUCKETS).alias("met")).checkpoint())
    wanted = classes.join(near, "vertex", "left_semi").select("key", "vertex", "of_doc").checkpoint()
    sets = sets_of(documents, small(wanted)).checkpoint()
    members = split_large(near.select("vertex", F.explode("met").alias("bucket")), sets).checkpoint()

    # A bucket above the limit is cut into blocks, and each two blocks meet in one task.
    blocks = F.ceil(F.col("n") * 2 / COMPARED_ROWS).cast("int")
    row = (members.withColumn("blocks", F.when(F.col("n") > COMPARED_ROWS, blocks).otherwise(1))
           .withColumn("block", F.pmod(F.xxhash64("vertex", "bucket"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("vertex", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    lists_of = members.groupBy("vertex").agg(F.collect_list("bucket").alias("buckets")).checkpoint()

    def by_task(rows: DataFrame, about: DataFrame, size: int) -> GroupedData:
        """Whole units dealt to tasks of about ``size`` rows."""
        tasks = int(rows.count() // size) + 1
        return (rows.join(about, "vertex").withColumn("task", F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(tasks)))
                .groupBy("task"))

    row = (by_task(row, lists_of, 64 * BUCKET_ROWS)
           .applyInArrow(lambda t: meetings(t), "vertex long, bucket long, block int, low int, high int").checkpoint())
    about = lists_of.join(classes.select("vertex", "copies"), "vertex").join(sets, "vertex")
    found = (by_task(row, about, 4 * BUCKET_ROWS)
             .applyInArrow(lambda t: compare(t), "vertex long, links long, root long").checkpoint())

    groups = connected_components(found.select(F.col("vertex").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("vertex").agg(F.sum("links").alias("links"))
    grouped = (classes.select("key", "copies", "vertex", "of_doc").join(groups, "vertex", "left").join(links, "vertex", "left")
               .withColumn("component", F.coalesce("component", "vertex")))
    # The document that stands for a group: smallest id, ids before none.
    first = F.struct(F.col("of_doc").isNull(), "of_doc", "key")
    stands = grouped.groupBy("component").agg(F.min(first).alias("first"))
    result = grouped.join(stands, "component").select(
        F.col("key").alias("of_key"), F.col("first.of_doc").alias("group_id"), F.col("first.key").alias("group_key"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (sketched.select("doc_id", "text_key", "key").join(result, F.col("key") == F.col("of_key"), "left")
            .select("doc_id", "text_key", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    (F.col("key").isNull() | ((F.col("key") == F.col("group_key")) & F.col("doc_id").eqNullSafe(F.col("group_id"))))
                    .alias("kept")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without all but one of each group; columns stay as they are."""
    found = (near_duplicates(documents).groupBy(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"))
             .agg(F.bool_and("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where(~F.col("kept") | (F.col("n") > 1)).checkpoint())
    # As one value, a document's columns can't clash with those of the list.
    whole = documents.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("of_id")) & (F.xxhash64("doc.text") == F.col("of_key"))
    # Only rows that occur several times need comparing with each other.
    single = whole.join(small(found), same, "left_anti")
    repeated = (whole.join(small(found.where("kept")), same, "left_semi")
                .withColumn("id", F.col("doc.doc_id")).withColumn("text_key", F.xxhash64("doc.text"))
                .dropDuplicates(["id", "text_key"]).select("doc"))
    return single.unionByName(repeated).select("doc.*")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with each document's number of links."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_key")

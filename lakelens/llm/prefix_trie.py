"""The trie of conversation openings: how many conversations begin alike, and how many
words a cache of shared openings saves.

A node is a distinct sequence of first turns (role and text). Each conversation is a
path: 20 bytes for every turn, a hash of role and text and the text's number of words.
Paths are range-partitioned and sorted, so all conversations under a node lie next to
each other, and a task that reads its shard in order finishes a node as soon as the paths
leave it, holding only the nodes on the current path and their finished children.

Only nodes that reach over the edge of a shard can't be finished there. They are the
openings that the last path of one shard shares with the first path of the next: the
skeleton, a trie with at most one such opening per shard. Every task gets the skeleton
and reports, for its nodes, what its own shard holds below them; these partial figures
are reduced by node and folded along the skeleton.

Conversations that are exact copies are one path. Their ids are gathered in ranges of
4,096, so a group of any size is spread over many tasks before its ids, in order, are
run through one digest.

Defined cases: null roles and texts are empty; turns come in the order of ``turn``, nulls
first, ties by role and text (by its first 64 characters and then a hash); rows without a
conversation id are left out; repeated rows are turns of their own; an empty table gives
an empty result; other columns are ignored. A path must fit a task: 20 bytes a turn."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.llm.mixing import word_count
from lakelens.session import shared_root
from lakelens.sources.tables import read_table

TURN_BYTES = 20
ID_RANGE_BITS = 12
# Paths per shard, if the session doesn't ask for more shards.
SHARD_PATHS = 50_000
# Finished nodes written at once.
BATCH = 20_000
NOTHING = hashlib.sha256(b"").hexdigest()

# How many of a conversation's first turns come from the first one of its block.
BLOCK, BORROWED = 20, 4

NODE = ("node int, parent_node int, conv_id long, depth int, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def turn_lists(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``: for every turn, in order, 40 hexadecimal digits."""
    role, text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    said = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.concat(F.left(said, F.lit(32)), F.lpad(F.hex(word_count(text)), 8, "0"))
    order = (F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"), role.alias("role"),
             F.left(text, F.lit(64)).alias("begins"))
    return (conversations.where(F.col("conv_id").isNotNull())
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*order, turn.alias("digits")))).alias("turns"))
            .select("conv_id", F.col("turns.digits").alias("turns")))


def with_shared_openings(turns: DataFrame) -> DataFrame:
    """Let conversations share openings: each takes as many first turns as a checksum of
    its id says (0 to 3) from the first conversation of its block of 20 ids."""
    first = (turns.where(F.col("conv_id") % BLOCK == 0)
             .select(F.col("conv_id").alias("first_id"), F.slice("turns", 1, BORROWED - 1).alias("opening")))
    borrowed = (F.crc32(F.col("conv_id").cast("string")) % BORROWED).cast("int")
    own = F.slice("turns", borrowed + 1, F.greatest(F.size("turns") - borrowed, F.lit(0)))
    opening = F.slice(F.coalesce("opening", F.array().cast("array<string>")), F.lit(1), borrowed)
    return (turns.join(first, F.col("conv_id") - F.col("conv_id") % BLOCK == F.col("first_id"), "left")
            .select("conv_id", F.concat(opening, own).alias("turns")))


def sorted_shards(turns: DataFrame) -> DataFrame:
    """Distinct paths in shards by range, each with the conversations that take it."""
    ids = F.array_sort(F.collect_list("conv_id"))
    paths = (turns.select("conv_id", F.unhex(F.array_join("turns", "")).alias("path"))
             .groupBy("path", F.shiftright("conv_id", ID_RANGE_BITS).alias("ids_from"))
             .agg(F.count(F.lit(1)).alias("convs"), F.min("conv_id").alias("first_id"),
                  F.array_join(ids.cast("array<string>"), ",").alias("ids")).checkpoint())
    shards = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), paths.count() // SHARD_PATHS + 1)
    return (paths.repartitionByRange(shards, "path").sortWithinPartitions("path", "ids_from")
            .withColumn("shard", F.spark_partition_id()).checkpoint())


def turns_of(path: bytes) -> list[bytes]:
    return [path[at:at + TURN_BYTES] for at in range(0, len(path), TURN_BYTES)]


def common(a: list[bytes], b: list[bytes]) -> int:
    """How many first turns two paths share."""
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(a, b)))


def words_of(turn: bytes) -> int:
    return int.from_bytes(turn[16:], "big")


class Skeleton:
    """The openings shared across shard edges. Node 0 is the root; every other node
    comes after its parent."""

    def __init__(self) -> None:
        self.child: dict[tuple[int, bytes], int] = {}
        self.parent, self.turn, self.depth = [-1], [b""], [0]

    def add(self, turns: list[bytes]) -> None:
        node = 0
        for turn in turns:
            if (node, turn) not in self.child:
                self.child[node, turn] = len(self.parent)
                self.parent.append(node)
                self.turn.append(turn)
                self.depth.append(self.depth[node] + 1)
            node = self.child[node, turn]


def skeleton_of(shards: DataFrame) -> Skeleton:
    """Two paths per shard reach the driver, which keeps what neighbours share."""
    skeleton, last = Skeleton(), None
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    for row in sorted(ends.collect(), key=lambda r: r.shard):
        if last is not None:
            first = turns_of(bytes(row["first"]))
            skeleton.add(first[:common(last, first)])
        last = turns_of(bytes(row["last"]))
    return skeleton


class Node:
    """An open node: what its shard holds below it so far."""

    __slots__ = ("turn", "part", "conv_id", "convs", "children", "leaves", "saved", "digest", "finished")

    def __init__(self, turn: bytes, part: int | None):
        self.turn, self.part, self.conv_id, self.digest = turn, part, None, None
        self.convs = self.children = self.leaves = self.saved = 0
        self.finished: list[tuple] = []

    def hold(self, conv_id: int, convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(conv_id, self.conv_id)
        self.convs += convs

    def end(self, conv_id: int, convs: int, ids: str) -> None:
        """Conversations that end here; their ids come in order."""
        self.hold(conv_id, convs)
        if self.digest is None:
            self.digest = hashlib.sha256(ids.encode())
        else:
            self.digest.update(f",{ids}".encode())

    def add_child(self, child: Node) -> None:
        self.hold(child.conv_id, child.convs)
        self.children += 1
        self.leaves += child.leaves
        self.saved += child.saved


def walk(rows: Iterator[dict], skeleton: Skeleton) -> Iterator[tuple]:
    """Finished nodes, and partial figures of skeleton nodes, of paths in order. A node
    is written when its parent closes, which then knows its smallest conversation."""
    path = [Node(b"", 0)]

    def close() -> Iterator[tuple]:
        node, depth = path.pop(), len(path)
        digest = node.digest.hexdigest() if node.digest else None
        if node.part is not None:
            yield (node.part, None, node.conv_id, depth, None, node.convs, node.children, node.leaves, node.saved, digest)
            return
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * words_of(node.turn)
        for child in node.finished:
            yield (None, None, child[0], depth + 1, node.conv_id, *child[1:])
        parent = path[-1]
        parent.add_child(node)
        row = (node.conv_id, node.convs, node.children, node.leaves, node.saved, digest or NOTHING)
        if parent.part is None:
            parent.finished.append(row)
        else:
            yield (None, parent.part, row[0], depth, None, *row[1:])

    for row in rows:
        turns = turns_of(row["path"])
        shared = common([node.turn for node in path[1:]], turns)
        while len(path) > shared + 1:
            yield from close()
        for turn in turns[shared:]:
            above = path[-1].part
            path.append(Node(turn, None if above is None else skeleton.child.get((above, turn))))
        path[-1].end(row["first_id"], row["convs"], row["ids"])
    if path[0].convs or path[1:]:
        while path:
            yield from close()


def fold(partial: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """Finished skeleton nodes from partial figures, reduced by node."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    reduced = partial.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("digest"))
    nodes = [Node(turn, i) for i, turn in enumerate(skeleton.turn)]
    digests: dict[int, str] = {}
    for r in reduced.collect():
        node = nodes[r.node]
        node.conv_id, node.convs, node.children, node.leaves, node.saved = r[1:6]
        digests[r.node] = r.digest
    for i in range(len(nodes) - 1, -1, -1):  # children before their parents
        node = nodes[i]
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * words_of(node.turn)
        if i:
            nodes[skeleton.parent[i]].add_child(node)
    return [(i, None, n.conv_id, skeleton.depth[i], nodes[skeleton.parent[i]].conv_id if i else None, n.convs,
             n.children, n.leaves, n.saved, digests.get(i) or NOTHING) for i, n in enumerate(nodes) if n.convs]


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id`` and the list of its turns):
    smallest conversation under it, depth, that of its parent, conversations, children,
    leaves below, words saved by storing shared openings once, and a digest of the ids of
    the conversations that end there."""
    spark = turns.sparkSession
    shared_root(spark)
    shards = sorted_shards(turns)
    skeleton = skeleton_of(shards)
    schema = pa.schema([(name, {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}[kind])
                        for name, kind in (c.split() for c in NODE.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, done = (row for batch in batches for row in batch.to_pylist()), []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)

        for node in walk(rows, skeleton):
            done.append(node)
            if len(done) == BATCH:
                yield packed()
                done = []
        if done:
            yield packed()

    walked = shards.select("path", "convs", "first_id", "ids").mapInArrow(run, NODE).checkpoint()
    finished = spark.createDataFrame(fold(walked.where("node is not null"), skeleton), NODE)
    above = F.broadcast(finished.select(F.col("node").alias("above"), F.col("conv_id").alias("above_id")))
    local = (walked.where("node is null").join(above, F.col("parent_node") == F.col("above"), "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_id")).drop("above", "above_id"))
    return local.unionByName(finished).drop("node", "parent_node")


def prefix_trie_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, with openings shared within blocks of ids."""
    shared_root(spark)
    turns = turn_lists(read_table(spark, tables_dir, "conversations")).checkpoint()
    return prefix_trie(with_shared_openings(turns))

"""Compressing vectors into short codes, one codebook entry per part.

Vectors become integers (1024 steps to one) and are cut into equal consecutive
parts. Every part position has its own codebook, whose entries start as the parts of
the first vectors and then move to the mean of the parts nearest to them, for a few
rounds. A vector's code names the nearest entry of each part.

Distances are computed along a trie. Distinct parts in lexicographic order are the
leaves of a trie with one level per dimension. A depth-first walk keeps, for each node,
the distances of all codebook entries over the dimensions so far, so parts that begin
alike share that work; at the leaves the least distance names the entry, and the part
counts there as often as it occurs. Spark groups and sorts the parts; each task walks
the parts it holds, and only sums per codebook entry leave it.

Defined cases: vectors that are null or hold null or non-finite components are left
out, and so are vectors of another length than the first one; components beyond 32,768
count as 32,768; a length that parts do not divide is filled up with zeros; repeated rows
count each; fewer vectors than entries make a smaller codebook; an empty table gives an
empty result; columns other than id, vector and label are ignored."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.session import shared_root
from lakelens.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
STEPS = 1024
# Larger components are cut to this many steps, which keeps squared distances exact.
MOST_STEPS = 1 << 25
# A subtree of so few leaves is finished in one go.
BUNDLE = 64

Codebooks = list[np.ndarray]  # per part position: entries x dimensions


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``steps``: the components of every usable vector as whole steps."""
    def usable(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def step(x):
        return F.floor(F.greatest(F.least(x.cast("double") * STEPS, F.lit(MOST_STEPS)), F.lit(-MOST_STEPS))).cast("int")

    return (vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", usable))
            .select("vec_id", "label", F.transform("embedding", step).alias("steps")))


def squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every part to every entry."""
    return (parts * parts).sum(1)[:, None] - 2 * (parts @ entries.T) + (entries * entries).sum(1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the nearest entry, squared distance) of distinct parts in
    lexicographic order; ties go to the lower index."""
    count, width = parts.shape
    most = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    if width * (2 * most) ** 2 < 1 << 53:  # floating-point numbers hold all these integers, and multiply faster
        parts, entries = parts.astype(np.float64), entries.astype(np.float64)
    index, distance = np.zeros(count, np.int64), np.zeros(count, np.int64)

    def finish(leaves: slice | np.ndarray, depth: int, so_far: np.ndarray) -> None:
        total = so_far + squares(parts[leaves, depth:], entries[:, depth:])
        index[leaves] = total.argmin(1)
        distance[leaves] = total.min(1)

    # Subtrees still to visit: their leaves, the depth of their top, and its distances.
    waiting = [(0, count, 0, np.zeros(len(entries), parts.dtype))] if count else []
    while waiting:
        low, high, depth, so_far = waiting.pop()
        if high - low <= BUNDLE:
            finish(slice(low, high), depth, so_far)
            continue
        # All leaves share the dimensions in which the first and the last agree.
        split = depth + int((parts[low, depth:] != parts[high - 1, depth:]).argmax())
        if split > depth:
            so_far = so_far + squares(parts[low:low + 1, depth:split], entries[:, depth:split])[0]
        column = parts[low:high, split]
        edges = np.concatenate([[0], np.flatnonzero(column[1:] != column[:-1]) + 1, [high - low]]) + low
        sizes = np.diff(edges)
        single = edges[:-1][sizes == 1]
        if len(single):
            finish(single, split, so_far)
        for i in np.flatnonzero(sizes > 1)[::-1].tolist():
            gap = parts[edges[i], split] - entries[:, split]
            waiting.append((int(edges[i]), int(edges[i + 1]), split + 1, so_far + gap * gap))
    return index, distance


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of integers as rows."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def moved(parts: DataFrame, codebooks: Codebooks) -> Codebooks:
    """One round: every entry moves to the rounded-down mean of the parts nearest to
    it. ``parts`` has distinct parts, sorted within Spark's partitions, with counts."""
    width = codebooks[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(book), width + 1), np.int64) for book in codebooks]
        for batch in batches:
            place, values, times = batch["place"].to_numpy(), matrix(batch["part"]), batch["times"].to_numpy()
            for i, book in enumerate(codebooks):
                here = place == i
                index, _ = nearest(values[here], book)
                counted = np.concatenate([np.ones((len(index), 1), np.int64), values[here]], 1) * times[here][:, None]
                np.add.at(sums[i], index, counted)
        used = [(i, entry) for i, total in enumerate(sums) for entry in np.flatnonzero(total[:, 0]).tolist()]
        yield pa.RecordBatch.from_pydict({
            "place": pa.array([i for i, _ in used], pa.int32()), "entry": pa.array([e for _, e in used], pa.int32()),
            "total": pa.array([sums[i][e].tolist() for i, e in used], pa.list_(pa.int64()))})

    totals = parts.mapInArrow(run, "place int, entry int, total array<long>").groupBy("place", "entry").agg(
        F.array(*[F.sum(F.col("total")[i]) for i in range(width + 1)]).alias("total"))
    after = [book.copy() for book in codebooks]
    for row in totals.collect():  # one row for each codebook entry at most
        total = np.array(row.total, np.int64)
        after[row.place][row.entry] = total[1:] // total[0]
    return after


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks fitted on all vectors; ``[]`` when there is no usable vector."""
    shared_root(vectors.sparkSession)
    whole = whole_vectors(vectors)
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "steps").limit(entries).collect()
    if not first or not first[0].steps:
        return []
    length = len(first[0].steps)
    width = -(-length // parts)
    start = np.zeros((sum(len(r.steps) == length for r in first), width * parts), np.int64)
    start[:, :length] = [r.steps for r in first if len(r.steps) == length]
    codebooks = [start[:, i * width:(i + 1) * width].copy() for i in range(parts)]

    filled = F.concat("steps", F.array_repeat(F.lit(0), width * parts - length))
    cut = F.array(*[F.slice(filled, i * width + 1, width) for i in range(parts)])
    distinct = (whole.where(F.size("steps") == length).select(F.posexplode(cut).alias("place", "part"))
                .groupBy("place", "part").agg(F.count(F.lit(1)).alias("times"))
                .sortWithinPartitions("place", "part").checkpoint())
    for _ in range(rounds):
        codebooks = moved(distinct, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hexadecimal digits per part) and ``error``,
    the squared distance between the vector and its code, in steps."""
    whole = whole_vectors(vectors)
    schema = "vec_id long, label int, code string, error long"
    if not codebooks:
        return whole.where("false").select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    width = codebooks[0].shape[1]
    length = F.size("steps")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = matrix(batch["steps"])
            code, error = np.zeros((len(batch), len(codebooks)), np.uint8), np.zeros(len(batch), np.int64)
            for i, book in enumerate(codebooks):
                part = values[:, i * width:(i + 1) * width]
                order = np.lexsort(part.T[::-1])
                ordered = part[order]
                new = np.ones(len(ordered), bool)
                new[1:] = (ordered[1:] != ordered[:-1]).any(1)
                index, distance = nearest(ordered[new], book)
                leaf = np.cumsum(new) - 1
                code[order, i] = index[leaf]
                error[order] += distance[leaf]
            digits, step = code.tobytes().hex(), 2 * len(codebooks)
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"], batch["label"], pa.array([digits[at:at + step] for at in range(0, len(digits), step)]),
                pa.array(error)], ["vec_id", "label", "code", "error"])

    total = width * len(codebooks)
    padded = F.concat("steps", F.array_repeat(F.lit(0), F.lit(total) - length))
    fits = (length > total - len(codebooks)) & (length <= total)
    return (whole.where(fits).select(F.col("vec_id").cast("long"), F.col("label").cast("int"), padded.alias("steps"))
            .mapInArrow(run, schema))


def codebook_digest(codebooks: Codebooks) -> str:
    """SHA-256 of all entries' components by part, entry and dimension, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Fit codebooks on all vectors and encode them: ``vec_id``, ``code``, ``error``,
    ``label_error`` (the error of all vectors with that label) and a digest of the codebooks."""
    codebooks = fit_codebooks(vectors)
    coded = encode_vectors(vectors, codebooks).checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))


def compress_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all vectors of the ``embeddings`` table."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))

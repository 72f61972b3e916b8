"""Top-k, top-n per group and ranks with deterministic tie-breaks.

Every ordering ends with a unique key so that a limit or ``row_number`` never
picks arbitrarily between equal rows. Spark plans ``orderBy().limit(k)`` as a
per-partition top-k followed by a merge (TakeOrderedAndProject) and a
``row_number() <= n`` filter as a partial WindowGroupLimit before the shuffle,
so neither sorts the whole input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (which must end with a unique
    or tie-breaking key)."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str | None = None) -> DataFrame:
    """At most ``n`` rows per group, numbered 1, 2, ... in ``order``; the number
    is kept as ``rank_col`` when given."""
    numbered = df.withColumn("_row", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    kept = numbered.where(F.col("_row") <= n)
    if rank_col:
        return kept.withColumnRenamed("_row", rank_col)
    return kept.drop("_row")


def best_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one whole row per group: the first in ``order``."""
    return top_n_per_group(df, keys, order, 1)


def competition_rank(df: DataFrame, metric: str, rank_col: str) -> DataFrame:
    """Rank over the whole table by ``metric`` descending, NULL after every
    number: 1 + the number of rows with a strictly greater value, so ties share
    a rank and leave gaps.

    Exact and distributed, with no step that gathers the table into one task:
    rows are first counted per distinct value (partial aggregation absorbs a
    value held by a large share of rows); the distinct values are
    range-partitioned on the metric; each partition sums the counts ahead of
    each value, and a partition's offset is the number of rows in the
    partitions before it (one small row per partition, broadcast). The ranked
    values are joined back to the rows on the metric. The range-partitioned
    values are checkpointed to the session's checkpoint folder so that offsets
    and local sums see the same partition layout even if a stage is rerun."""
    spark = df.sparkSession
    from lakelens.session import shared_root
    shared_root(spark)
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    order = F.col(metric).desc_nulls_last()
    values = df.groupBy(metric).agg(F.count(F.lit(1)).alias("_n"))
    ranged = (values.repartitionByRange(n_parts, order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    offsets = (ranged.groupBy("_part").agg(F.sum("_n").alias("_size"))
               .select("_part", F.coalesce(
                   F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset")))
    ahead = F.sum("_n").over(Window.partitionBy("_part").orderBy(order)
                             .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (ranged.withColumn("_ahead", F.coalesce(ahead, F.lit(0)))
             .join(F.broadcast(offsets), "_part")
             .select(F.col(metric).alias("_value"),
                     (F.col("_offset") + F.col("_ahead") + 1).cast("int").alias(rank_col)))
    return (df.join(ranks, df[metric].eqNullSafe(ranks["_value"]), "inner").drop("_value"))

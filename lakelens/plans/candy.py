"""Candy counts: one row per counted bag, with its state, colour and pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.sources.tables import read_table


def candy_all_state_totals(candy: DataFrame) -> DataFrame:
    """Bags and total pieces per (state, colour) as written. Identical rows
    are separate bags. A state holding a large share of bags is absorbed by
    partial aggregation before the shuffle."""
    return candy.groupBy("state", "color").agg(
        F.count(F.lit(1)).alias("bags"), F.sum("pieces").alias("total"))


def candy_state_totals(candy: DataFrame, state: str = "CA") -> DataFrame:
    """Total pieces per colour in one state (matched exactly), largest first."""
    return (candy.where(F.col("state") == state).groupBy("state", "color")
            .agg(F.sum("pieces").alias("total"))
            .orderBy(F.col("total").desc_nulls_last(), F.col("color").asc()))


def candy_state_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candy_state_totals(read_table(spark, tables_dir, "candy_counts"))


def candy_all_state_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candy_all_state_totals(read_table(spark, tables_dir, "candy_counts"))


# Reference SQL (DuckDB) over the input tables, stating what the queries return.

CANDY_ALL_STATE_TOTALS_SQL = """
SELECT state, color, count(*) AS bags, CAST(sum(pieces) AS BIGINT) AS total FROM candy_counts GROUP BY 1, 2
"""

CANDY_STATE_TOTALS_SQL = """
SELECT state, color, CAST(sum(pieces) AS BIGINT) AS total FROM candy_counts WHERE state = 'CA'
GROUP BY 1, 2 ORDER BY total DESC NULLS LAST, color
"""

"""JSON text cells holding one-to-many attributes, and equal allocation of a
measure over the elements of such a cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.functions import parse_json_array, safe_divide


def unnest_json(df: DataFrame, column: str, element: T.StructType, alias: str = "element",
                keep: list[str] | None = None) -> DataFrame:
    """One row per element of the JSON array in ``column`` (a lone object is
    one element; NULL, empty or unparsable text gives no row)."""
    keep = keep if keep is not None else [c for c in df.columns if c != column]
    return df.select(*keep, F.explode(parse_json_array(column, element)).alias(alias))


def quarantine_cells(df: DataFrame, key: str, raw_columns: list[str],
                     parsed: dict[str, Column]) -> DataFrame:
    """(key, column, raw_text) for every non-NULL raw cell whose parsed value
    is NULL, i.e. text that does not parse."""
    bad = [F.when(F.col(c).isNotNull() & parsed[c].isNull(),
                  F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_text")))
           for c in raw_columns]
    return (df.select(F.col(key), F.explode(F.filter(F.array(*bad), lambda x: x.isNotNull())).alias("q"))
            .select(key, "q.column", "q.raw_text"))


def allocate_equally(df: DataFrame, measure: str, column: str, element: T.StructType,
                     alias: str = "element") -> DataFrame:
    """Split ``measure`` equally over the k elements of a JSON array cell: one
    row per element with ``share = measure / k`` (NULL measure gives NULL)."""
    parsed = df.withColumn("_items", parse_json_array(column, element))
    return parsed.select(
        F.explode("_items").alias(alias),
        safe_divide(F.col(measure), F.size("_items")).alias("share"))

"""Loading feed records strictly by type: a record is loaded if every field has its type,
and otherwise quarantined as JSON text with the fields that don't fit.

Records are read as VARIANT values, which keep the JSON type of everything in them, so one
pass decides about a record and gives its values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelens.plans import feed_api
from lakelens.session import shared_root
from lakelens.sources import lake, rest

LOADED, QUARANTINE = "feed_records_typed", "feed_records_quarantine"


def json_kind(value: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``; NULL for no value at all."""
    name = F.schema_of_variant(value)
    return (F.when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array").when(name == "VOID", "null")
            .when(name.isin("STRING", "BOOLEAN"), F.lower(name)).when(name.isNotNull(), "number"))


def is_whole(value: Column) -> Column:
    """A number without a fraction, in any notation."""
    number = F.try_variant_get(value, "$", "double")
    return (json_kind(value) == "number") & (number == F.floor(number))


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda value: json_kind(value) == kind


def _whole_list(value: Column) -> Column:
    items = F.try_variant_get(value, "$", "array<variant>")
    return (json_kind(value) == "array") & F.forall(items, lambda x: x.isNull() | (json_kind(x) == "null") | is_whole(x))


# Each field with the type it is loaded as and what fits it.
FIELDS = {
    "id": ("bigint", is_whole), "title": ("string", _of_kind("string")), "original_title": ("string", _of_kind("string")),
    "original_language": ("string", _of_kind("string")), "release_date": ("string", _of_kind("string")),
    "popularity": ("double", _of_kind("number")), "vote_count": ("bigint", is_whole),
    "vote_average": ("double", _of_kind("number")), "genre_ids": ("array<int>", _whole_list),
    "adult": ("boolean", _of_kind("boolean")), "video": ("boolean", _of_kind("boolean")),
    "overview": ("string", _of_kind("string")),
}
PLACE = ("feed", "snapshot_date", "page", "position")


def judge_records(fetched: DataFrame) -> DataFrame:
    """Every record of the kept pages of fetched runs, as a VARIANT, with ``reasons``: the
    fields that don't fit and what was found there."""
    kept = feed_api.judge_pages(feed_api.parse_pages(fetched.withColumn("answer", F.col("body")))).where("kept")
    elements = F.try_variant_get(F.try_parse_json("answer"), "$.results", "array<variant>")
    records = kept.select("feed", F.col("run_date").alias("snapshot_date"), "page", F.posexplode(elements).alias("position", "record"))

    def reason(field: str, found: Column, fits: Column) -> Column:
        return F.when(~F.coalesce(fits, F.lit(False)), F.struct(F.lit(field).alias("field"), found.alias("found")))

    kind = F.coalesce(json_kind(F.col("record")), F.lit("null"))
    values = {name: F.try_variant_get("record", f"$.{name}", "variant") for name in FIELDS}
    fields = [reason(name, json_kind(values[name]), values[name].isNull() | (json_kind(values[name]) == "null") | fits(values[name]))
              for name, (_, fits) in FIELDS.items()]
    whole = F.array(reason("record", kind, F.lit(False)))
    return records.withColumn("reasons", F.when(kind == "object", F.array_compact(F.array(*fields))).otherwise(whole))


def load_typed_records(fetched: DataFrame, root: str) -> DataFrame:
    """Store the records that fit as a typed table and the others in a quarantine, both
    by feed and day under ``root``; returns one row per quarantined record and reason.
    A rerun replaces the days it covers."""
    spark = fetched.sparkSession
    shared_root(spark)
    judged = judge_records(fetched).checkpoint()
    typed = [F.try_variant_get("record", f"$.{name}", dtype).alias(name) for name, (dtype, _) in FIELDS.items()]
    lake.write_days(judged.where(F.size("reasons") == 0).select(*PLACE, *typed), root, lake.USAGE, LOADED, "parquet", PLACE[:2])
    bad = judged.where(F.size("reasons") > 0).select(*PLACE, F.coalesce(F.to_json("record"), F.lit("null")).alias("record"), "reasons")
    lake.write_days(bad, root, lake.USAGE, QUARANTINE, "parquet", PLACE[:2])
    # A covered day that has no such record now loses those of an earlier run.
    days = judged.groupBy(*PLACE[:2]).agg(F.count_if(F.size("reasons") == 0).alias("good"), F.count_if(F.size("reasons") > 0).alias("bad"))
    for day in days.where("good = 0 or bad = 0").collect():
        name, rows = (LOADED, judged.select("page", "position", *typed)) if not day.good else (QUARANTINE, bad.drop(*PLACE[:2]))
        lake.empty_days(spark, root, lake.USAGE, lake.feed_part(name, day.feed), "parquet", rows.schema, {day.snapshot_date})
    path = lake.dataset_path(root, lake.USAGE, QUARANTINE)
    schema = "page int, position int, record string, reasons array<struct<field: string, found: string>>, feed string, snapshot_date date"
    stored = spark.read.schema(schema).parquet(path) if lake.exists(spark, path) else spark.createDataFrame([], schema)
    return stored.select(*PLACE, F.explode("reasons").alias("reason")).select(*PLACE, "reason.field", "reason.found")


def fetch_typed_records(runs: DataFrame, ask: Callable[[str, str, int, int], rest.Answer], root: str, **limits: int) -> DataFrame:
    """Fetch every run of ``runs`` (feed, run_date) and load its records by type."""
    shared_root(runs.sparkSession)
    return load_typed_records(rest.fetch_runs(runs, ask, **limits).checkpoint(), root)

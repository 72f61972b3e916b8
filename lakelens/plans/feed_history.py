"""Every version of each day's feed snapshot.

Retries and late fetches correct a run date's snapshot days after it was first landed.
This job keeps all of its states, so that any past one can be read again:

* every fetched page is parsed and stored once, whichever versions it belongs to;
* a version is the list of pages (and of the fetches they come from) that a snapshot was
  made of from some UTC day on. It costs no more than that list, however many records it has.

Both are written in whole runs, pages first, so readers see whole versions only. A rerun
parses and stores nothing that is already there. Where fetches turn up that change the past,
the run date's whole history is written again and replaces the earlier one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.plans import feed
from lakelens.plans.api_documents import utc_date
from lakelens.session import fresh_folder
from lakelens.sources import lake, runs
from lakelens.sources.tables import read_table

PAGES, VERSIONS = "feed_fetched_pages", "feed_snapshot_versions"
PAGE_SCHEMA = T.StructType([
    T.StructField("page", T.IntegerType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("records", T.IntegerType()),  # 0: the page is not good
    T.StructField("results", T.ArrayType(feed.RECORD_JSON)),
    T.StructField("run_date", T.DateType()),
])
KEPT_PAGE = T.StructType([T.StructField("page", T.IntegerType()), T.StructField("fetch_id", T.LongType()),
                          T.StructField("records", T.IntegerType())])
VERSION_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("landed_on", T.DateType()),
    T.StructField("pages", T.ArrayType(KEPT_PAGE)),
])


def store_pages(feed_pages: DataFrame, path: str) -> None:
    """Parse and store the fetches that the store under ``path`` lacks, by run date.
    They are dealt by fetch for parsing, so a day's bodies are read by many tasks."""
    stored = runs.read_runs(feed_pages.sparkSession, path, PAGE_SCHEMA).select("run_date", "fetch_id")
    new = feed_pages.join(stored, ["run_date", "fetch_id"], "left_anti")
    if new.isEmpty():
        return
    parsed = new.dropDuplicates(["fetch_id"]).withColumn(
        "results", F.when(F.col("http_status") == 200, feed.parse_results(F.col("body"))))
    records = F.when(F.col("results").isNull(), 0).otherwise(F.size("results"))
    runs.write_run(parsed.withColumn("records", records).select(*PAGE_SCHEMA.names), path, "run_date")


def snapshot_versions(pages: DataFrame, start_page: int = feed.START_PAGE) -> DataFrame:
    """All versions of every run date's snapshot, made from its stored pages.

    A page is in force from the day of its fetch until the next day on which it was fetched
    again. On each day with a fetch, the snapshot holds the good pages in force from
    ``start_page`` on without a gap; a version arises where that list changes. Version 0
    stands for the time before the first fetch, when no page was kept.

    Only page numbers and ids are shuffled, by run date. A run date has a bounded number of
    pages and is fetched on a few days, so no group grows with the data."""
    fetch = F.struct("page", "fetch_id", "records")
    daily = pages.groupBy("run_date", "page", utc_date("requested_at").alias("day")).agg(
        F.max_by(fetch, F.struct("requested_at", "fetch_id")).alias("fetch"))
    again = F.lead("day").over(Window.partitionBy("run_date", "page").orderBy("day"))
    in_force = daily.withColumn("until", again).withColumnRenamed("day", "since")
    days = daily.select("run_date", "day").distinct()
    good = F.sort_array(F.collect_list(F.when(F.col("fetch.records") > 0, F.col("fetch"))))
    by_day = Window.partitionBy("run_date").orderBy("day")
    none = F.array().cast(T.ArrayType(KEPT_PAGE))
    states = (in_force.join(days, "run_date")
              .where((F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until"))))
              .groupBy("run_date", "day").agg(good.alias("good"))
              .withColumn("pages", F.filter("good", lambda page, place: page["page"] == place + start_page)))
    changes = (states.withColumn("before", F.coalesce(F.lag("pages").over(by_day), none)).where("pages <> before")
               .select(F.col("run_date").alias("snapshot_date"), F.row_number().over(by_day).alias("version"),
                       F.col("day").alias("landed_on"), "pages"))
    first = pages.select(F.col("run_date").alias("snapshot_date")).distinct().select(
        "snapshot_date", F.lit(0).alias("version"), F.lit(None).cast("date").alias("landed_on"), none.alias("pages"))
    return first.unionByName(changes)


def stored_versions(spark: SparkSession, root: str, feed_name: str = feed.DEFAULT_FEED) -> DataFrame:
    """The versions that the lake under ``root`` holds of one feed's snapshots."""
    path = lake.dataset_path(root, lake.RAW, lake.feed_part(VERSIONS, feed_name))
    return runs.newest_of(runs.read_runs(spark, path, VERSION_SCHEMA), "snapshot_date")


def feed_snapshot_history(feed_pages: DataFrame, root: str, feed_name: str = feed.DEFAULT_FEED,
                          start_page: int = feed.START_PAGE, end_page: int = feed.END_PAGE) -> DataFrame:
    """Bring the history of one feed's snapshots up to date, and return it: one row per
    version with the day it arose and its number of pages and records, both 0 where a later
    fetch emptied the snapshot. Run dates that never kept a page have no rows. A lake keeps
    a feed's history for one range of pages."""
    spark = feed_pages.sparkSession
    pages_path = lake.dataset_path(root, lake.RAW, lake.feed_part(PAGES, feed_name))
    store_pages(feed_pages.where((F.col("feed") == feed_name) & F.col("page").between(start_page, end_page)), pages_path)
    versions = snapshot_versions(runs.read_runs(spark, pages_path, PAGE_SCHEMA), start_page).checkpoint()
    stored = stored_versions(spark, root, feed_name)
    changed = versions.exceptAll(stored).unionByName(stored.exceptAll(versions)).select("snapshot_date").distinct().checkpoint()
    if not changed.isEmpty():
        runs.write_run(versions.join(changed, "snapshot_date", "left_semi"),
                       lake.dataset_path(root, lake.RAW, lake.feed_part(VERSIONS, feed_name)))
    total = F.aggregate("pages", F.lit(0).cast("long"), lambda sum_, page: sum_ + page["records"])
    return stored_versions(spark, root, feed_name).where("version > 0").select(
        "snapshot_date", "version", "landed_on", F.size("pages").alias("pages_kept"), total.alias("records"))


def read_snapshots(spark: SparkSession, root: str, as_of: dt.date | str | None = None,
                   feed_name: str = feed.DEFAULT_FEED) -> DataFrame:
    """The raw records of every run date's newest version, or of the one that stood at the
    end of the UTC day ``as_of``. An emptied snapshot has no records."""
    versions = stored_versions(spark, root, feed_name).where("version > 0")
    if as_of is not None:
        versions = versions.where(F.col("landed_on") <= F.lit(as_of).cast("date"))
    kept = (versions.groupBy("snapshot_date").agg(F.max_by("pages", "version").alias("pages"))
            .select(F.col("snapshot_date").alias("run_date"), F.explode("pages.fetch_id").alias("fetch_id")))
    path = lake.dataset_path(root, lake.RAW, lake.feed_part(PAGES, feed_name))
    return feed.records_of_pages(runs.read_runs(spark, path, PAGE_SCHEMA).join(kept, ["run_date", "fetch_id"], "left_semi"))


def feed_snapshot_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole history of the default feed, in a fresh lake."""
    return feed_snapshot_history(read_table(spark, tables_dir, "feed_pages"), fresh_folder(spark, "lake"))


# Reference SQL (DuckDB): the snapshot is worked out anew for every day with a fetch.
FEED_SNAPSHOT_HISTORY_SQL = """
WITH fetches AS (
    SELECT *, CAST(timezone('UTC', requested_at) AS DATE) AS day FROM feed_pages
    WHERE feed = 'movie/popular' AND page BETWEEN 1 AND 500),
latest AS (
    SELECT d.run_date, d.day, f.page, f.fetch_id, f.http_status, f.body
    FROM (SELECT DISTINCT run_date, day FROM fetches) d JOIN fetches f ON f.run_date = d.run_date AND f.day <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.run_date, d.day, f.page ORDER BY f.requested_at DESC, f.fetch_id DESC) = 1),
judged AS (
    SELECT run_date, day, page, fetch_id,
        CASE WHEN http_status IS DISTINCT FROM 200 OR body IS NULL OR NOT json_valid(body) THEN 0
             WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.results'), 'NONE') <> 'ARRAY' THEN 0
             ELSE json_array_length(body, '$.results') END AS records
    FROM latest),
placed AS (
    SELECT *, row_number() OVER days AS place, min(records) OVER days AS fewest
    FROM judged WINDOW days AS (PARTITION BY run_date, day ORDER BY page)),
states AS (
    SELECT run_date, day, coalesce(string_agg(page || ':' || fetch_id, ',' ORDER BY page) FILTER (page = place AND fewest > 0), '') AS pages,
        count(*) FILTER (page = place AND fewest > 0) AS pages_kept,
        coalesce(sum(records) FILTER (page = place AND fewest > 0), 0) AS records
    FROM placed GROUP BY ALL),
changes AS (
    SELECT * FROM states
    QUALIFY pages <> coalesce(lag(pages) OVER (PARTITION BY run_date ORDER BY day), ''))
SELECT run_date AS snapshot_date, CAST(row_number() OVER (PARTITION BY run_date ORDER BY day) AS INTEGER) AS version,
    day AS landed_on, CAST(pages_kept AS INTEGER) AS pages_kept, CAST(records AS BIGINT) AS records
FROM changes
"""

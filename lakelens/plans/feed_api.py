"""The whole feed job: fetch every run's pages from the API, land the raw records and
publish the per-year tables, for all feeds and days at once.

Runs stand on their own. One that gets no answer for a page it needs, or keeps no page,
lands and publishes nothing and leaves what the lake holds for its day; it doesn't stop
the others. A report tells what became of each run. The lake's tables are partitioned by
feed and day, and a rerun replaces only the partitions of runs that succeed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.plans import feed
from lakelens.session import shared_root
from lakelens.sources import lake, rest

RECORDS, RUNS = "feed_records", "feed_runs"
MOVIES_PER_YEAR, TOP_MOVIE_PER_YEAR = "feeds_movies_per_year", "feeds_top_movie_per_year"
RUN_DAY = ("feed", "snapshot_date")
RECORD_SCHEMA = T.StructType([T.StructField("feed", T.StringType()), *feed.RECORD_SCHEMA.fields])


def parse_pages(fetched: DataFrame) -> DataFrame:
    """Fetched pages with their parsed ``results`` instead of their bodies."""
    results = F.when(F.col("http_status") == 200, feed.parse_results(F.col("body")))
    return fetched.withColumn("results", results).drop("body")


def judge_pages(parsed: DataFrame) -> DataFrame:
    """Whether each page is ``kept`` and its run ``failed``. A run keeps the pages before its
    first bad one, and none if it failed. A run has few pages, so its window is small."""
    run = Window.partitionBy("feed", "run_date")
    first_bad = F.min(F.when(~F.coalesce(F.size("results") > 0, F.lit(False)), F.col("page"))).over(run)
    failed = F.bool_or(F.col("http_status").isNull()).over(run)
    return (parsed.withColumn("failed", failed).withColumn("first_bad", first_bad)
            .withColumn("kept", ~F.col("failed") & F.coalesce(F.col("page") < F.col("first_bad"), F.lit(True))))


def run_report(pages: DataFrame) -> DataFrame:
    """One row per run: whether it landed, was empty or failed, with pages and records
    kept, the page it stopped at and the error there."""
    kept = F.sum(F.col("kept").cast("int"))
    return pages.groupBy("feed", F.col("run_date").alias("snapshot_date")).agg(
        F.when(F.bool_or("failed"), "failed").when(kept == 0, "empty").otherwise("landed").alias("state"),
        kept.cast("int").alias("pages_kept"),
        F.sum(F.when(F.col("kept"), F.size("results")).otherwise(0)).cast("long").alias("records"),
        F.min("first_bad").alias("stop_page"), F.max("error").alias("error"))


def land_runs(pages: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Land the records of judged pages and report on their runs; returns report and records."""
    report = run_report(pages)
    lake.write_days(report, root, lake.USAGE, RUNS, "parquet", RUN_DAY)
    records = feed.records_of_pages(pages.where("kept"), ("feed",))
    lake.write_days(records, root, lake.RAW, RECORDS, "json", RUN_DAY)
    return report, records


def publish_runs(fetched: DataFrame, root: str) -> DataFrame:
    """Land and publish fetched runs (rows of :func:`rest.fetch_runs`) in the lake under
    ``root``; returns what the lake has published, both per-year tables joined."""
    spark = fetched.sparkSession
    shared_root(spark)
    # Bodies are parsed where they were fetched.
    report, records = land_runs(judge_pages(parse_pages(fetched)).checkpoint(), root)
    landed = report.where("state = 'landed'").select(*RUN_DAY)
    for name, rows in ((MOVIES_PER_YEAR, feed.feed_movies_per_year(records, RUN_DAY)),
                       (TOP_MOVIE_PER_YEAR, feed.feed_top_movie_per_year(records, RUN_DAY))):
        rows = rows.checkpoint()
        lake.write_days(rows, root, lake.USAGE, name, "parquet", RUN_DAY)
        # A landed day without a valid release date loses what an earlier run published.
        for run in landed.join(rows.select(*RUN_DAY).distinct(), [*RUN_DAY], "left_anti").collect():
            lake.empty_days(spark, root, lake.USAGE, lake.feed_part(name, run.feed), "parquet",
                            rows.drop(*RUN_DAY).schema, {run.snapshot_date})
    return read_published_runs(spark, root)


def read_published_runs(spark: SparkSession, root: str) -> DataFrame:
    """Movies per release year and each year's most-voted movie, of all feeds and days."""
    def table(name: str, columns: str) -> DataFrame:
        schema = f"{columns}, feed string, snapshot_date date"
        path = lake.dataset_path(root, lake.USAGE, name)
        return spark.read.schema(schema).parquet(path) if lake.exists(spark, path) else spark.createDataFrame([], schema)

    per_year = table(MOVIES_PER_YEAR, "year int, total_movies long")
    top = table(TOP_MOVIE_PER_YEAR, "year int, original_language string, vote_count long, popularity double")
    return per_year.join(top, [*RUN_DAY, "year"]).select(
        *RUN_DAY, "year", "total_movies", "original_language", "vote_count", "popularity")


def feed_api_publish(runs: DataFrame, ask: Callable[[str, str, int, int], rest.Answer], root: str, **limits: int) -> DataFrame:
    """Fetch, land and publish every run of ``runs`` (feed, run_date). The answers are kept
    in the shared checkpoint folder first, so no page is asked for twice. ``limits`` are
    those of :func:`rest.fetch_runs`."""
    shared_root(runs.sparkSession)
    return publish_runs(rest.fetch_runs(runs, ask, **limits).checkpoint(), root)


# Reference SQL (DuckDB) over ``feed_answers``, which holds the API's answer to every try.
# ``answered`` has one row per page, with the status of its first answer within six tries.
FEED_API_PUBLISH_SQL = r"""
WITH answered AS (
    SELECT feed, run_date, page, arg_min(http_status, attempt) AS http_status, arg_min_null(body, attempt)
        FILTER (http_status IS NOT NULL) AS body
    FROM feed_answers WHERE attempt <= 6 GROUP BY ALL),
parsed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
        THEN json_extract(body, '$.results[*]') ELSE [] END AS results FROM answered),
stops AS (
    SELECT feed, run_date, coalesce(min(page) FILTER (len(results) = 0 OR page <> place), max(page) + 1) AS stop
    FROM (SELECT *, row_number() OVER (PARTITION BY feed, run_date ORDER BY page) AS place FROM parsed) GROUP BY ALL),
records AS (
    SELECT feed, run_date AS snapshot_date, page, unnest(results) AS r, generate_subscripts(results, 1) AS position
    FROM parsed p JOIN stops s USING (feed, run_date)
    WHERE page < stop AND NOT EXISTS (
        FROM parsed f WHERE f.feed = p.feed AND f.run_date = p.run_date AND f.page = s.stop AND f.http_status IS NULL)),
typed AS (
    SELECT feed, snapshot_date, page, position,
        CASE WHEN json_type(r, '$.id') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(CAST(r->>'id' AS DOUBLE) AS BIGINT) END AS id,
        CASE WHEN json_type(r, '$.vote_count') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN CAST(CAST(r->>'vote_count' AS DOUBLE) AS BIGINT) END AS vote_count,
        CASE WHEN json_type(r, '$.popularity') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(r->>'popularity' AS DOUBLE) END AS popularity,
        CASE WHEN json_type(r, '$.original_language') = 'VARCHAR' THEN r->>'original_language' END AS original_language,
        CASE WHEN json_type(r, '$.release_date') = 'VARCHAR' AND regexp_full_match(r->>'release_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN year(TRY_CAST(r->>'release_date' AS DATE)) END AS year
    FROM records)
SELECT feed, snapshot_date, CAST(year AS INT) AS year, count(id) AS total_movies,
    arg_min_null(original_language, (vote_count IS NULL, -vote_count, id IS NULL, id, page, position)) AS original_language,
    arg_min_null(vote_count, (vote_count IS NULL, -vote_count, id IS NULL, id, page, position)) AS vote_count,
    arg_min_null(popularity, (vote_count IS NULL, -vote_count, id IS NULL, id, page, position)) AS popularity
FROM typed WHERE year IS NOT NULL GROUP BY ALL
"""

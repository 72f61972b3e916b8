"""Popular-movies feed: from fetched pages to dated raw records and daily
per-year tables.

A scheduled run fetches pages 1, 2, ... of a paginated REST feed. The fetches
land in ``feed_pages`` (one row per HTTP fetch; retries and late fetches
included). For each run date the snapshot is made of the pages before the
first page that is missing or bad, using the latest fetch of every page. The
records of the kept pages are the raw snapshot; the analyses below count and
rank them per snapshot day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.functions import strict_date
from lakelens.functions.parsing import parse_json_field
from lakelens.operators.reuse import sql_over
from lakelens.plans.genres import GENRE_DIMENSION_CURRENT_SQL
from lakelens.sources.tables import read_table

DEFAULT_FEED = "movie/popular"
START_PAGE = 1
END_PAGE = 500

# Integral fields are read as doubles so that a number written in any notation
# (1.2E3, 1200.0) still reads as a number while a quoted number or any other
# JSON type gives NULL; whole values are exact up to 2^53.
_WHOLE = T.DoubleType()
RECORD_JSON = T.StructType([
    T.StructField("id", _WHOLE),
    T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_count", _WHOLE),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("genre_ids", T.ArrayType(_WHOLE)),
    T.StructField("adult", T.BooleanType()),
    T.StructField("video", T.BooleanType()),
    T.StructField("overview", T.StringType()),
])


def parse_results(body: F.Column) -> F.Column:
    """The ``results`` array of a page body (other keys are not parsed); a field
    whose JSON value has another type than the field is NULL."""
    return parse_json_field(body, "results", RECORD_JSON)


# The landed record: the declared schema of the raw zone.
RECORD_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("genre_ids", T.ArrayType(T.IntegerType())),
    T.StructField("adult", T.BooleanType()),
    T.StructField("video", T.BooleanType()),
    T.StructField("overview", T.StringType()),
])
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def page_cutoff(feed_pages: DataFrame, feed: str = DEFAULT_FEED,
                start_page: int = START_PAGE, end_page: int = END_PAGE) -> DataFrame:
    """One row per (run_date, page) fetched in the page range, with the latest
    fetch's parsed results, why the page is bad (NULL when good), whether it is
    kept, and the run date's stop page and reason.

    A page is good when its latest fetch (latest ``requested_at``, then larger
    ``fetch_id``) has status 200 and a body that is a JSON object with a
    non-empty ``results`` array. A run date keeps pages ``start_page``,
    ``start_page + 1``, ... up to, not including, the first page that is absent
    or bad; ``stop_page`` is NULL when every page up to ``end_page`` is good.

    Plan: the fetches are dealt by run date and page, so that many tasks parse the
    bodies of one day. Only the latest fetch of a page is parsed, and only if it
    returned 200. The parsed pages are then gathered by run date, which holds at most
    ``end_page - start_page + 1`` of them, so no window partition grows with the
    data."""
    fetches = feed_pages.where((F.col("feed") == feed)
                               & F.col("page").between(start_page, end_page))
    newest_first = Window.partitionBy("run_date", "page").orderBy(
        F.col("requested_at").desc(), F.col("fetch_id").desc())
    ok_status = F.coalesce(F.col("http_status") == 200, F.lit(False))
    latest = (fetches.repartition("run_date", "page")
              .withColumn("_newest", F.row_number().over(newest_first))
              .where(F.col("_newest") == 1)
              .select("run_date", "page", "fetch_id", "http_status",
                      F.when(ok_status, parse_results(F.col("body"))).alias("results"),
                      ok_status.alias("_ok")))
    reason = (F.when(~F.col("_ok"), F.lit("status"))
              .when(F.col("results").isNull(), F.lit("malformed"))
              .when(F.size("results") == 0, F.lit("empty")))
    by_page = Window.partitionBy("run_date").orderBy("page")
    whole_day = Window.partitionBy("run_date")
    flagged = (latest.withColumn("reason", reason)
               .withColumn("_contiguous", F.col("page") - start_page + 1 == F.row_number().over(by_page)))
    first_bad = F.min(F.when(F.col("_contiguous") & F.col("reason").isNotNull(),
                             F.struct("page", "reason"))).over(whole_day)
    contiguous_pages = F.sum(F.col("_contiguous").cast("int")).over(whole_day)
    with_stop = (flagged.withColumn("_first_bad", first_bad)
                 .withColumn("_stop", F.least(F.col("_first_bad.page"), F.lit(start_page) + contiguous_pages)))
    stop_page = F.when(F.col("_stop") <= end_page, F.col("_stop"))
    stop_reason = (F.when(stop_page.isNull(), F.lit(None).cast("string"))
                   .when(F.col("_first_bad.page") == F.col("_stop"), F.col("_first_bad.reason"))
                   .otherwise(F.lit("absent")))
    return with_stop.select(
        "run_date", "page", "fetch_id", "http_status", "results", "reason",
        (F.col("_contiguous") & (F.col("page") < F.col("_stop"))).alias("kept"),
        stop_page.cast("int").alias("stop_page"), stop_reason.alias("stop_reason"))


def records_of_pages(kept_pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``results`` of each page, typed as the raw zone, after the
    columns named in ``keep``."""
    exploded = kept_pages.select(*keep, F.col("run_date").alias("snapshot_date"), "page",
                                 F.posexplode("results").alias("position", "r"))
    return exploded.select(
        *keep, "snapshot_date", "page", F.col("position").cast("int").alias("position"),
        F.col("r.id").try_cast("bigint").alias("id"),
        F.col("r.title").alias("title"),
        F.col("r.original_title").alias("original_title"),
        F.col("r.original_language").alias("original_language"),
        F.col("r.release_date").alias("release_date"),
        F.col("r.popularity").alias("popularity"),
        F.col("r.vote_count").try_cast("bigint").alias("vote_count"),
        F.col("r.vote_average").alias("vote_average"),
        F.col("r.genre_ids").try_cast("array<int>").alias("genre_ids"),
        F.col("r.adult").alias("adult"),
        F.col("r.video").alias("video"),
        F.col("r.overview").alias("overview"))


def feed_raw_ingest(feed_pages: DataFrame, feed: str = DEFAULT_FEED,
                    start_page: int = START_PAGE, end_page: int = END_PAGE) -> DataFrame:
    """The raw snapshot: every record of every kept page, per run date.
    Records are never deduplicated; run dates without a kept page give none."""
    cut = page_cutoff(feed_pages, feed, start_page, end_page)
    return records_of_pages(cut.where("kept"))


def feed_page_cutoff_report(feed_pages: DataFrame, feed: str = DEFAULT_FEED,
                            start_page: int = START_PAGE, end_page: int = END_PAGE) -> DataFrame:
    """Per run date of the feed: pages and records kept, the stop page and why
    ingestion stopped there, and how many distinct fetches the run made."""
    fetches = (feed_pages.where(F.col("feed") == feed)
               .groupBy("run_date").agg(F.countDistinct("fetch_id").alias("fetches")))
    cut = page_cutoff(feed_pages, feed, start_page, end_page)
    per_day = cut.groupBy("run_date").agg(
        F.sum(F.col("kept").cast("int")).alias("pages_kept"),
        F.sum(F.when(F.col("kept"), F.size("results")).otherwise(0)).alias("records_kept"),
        F.first("stop_page").alias("stop_page"),
        F.first("stop_reason").alias("stop_reason"))
    # A run date whose fetches all fall outside the page range stops at once.
    return fetches.join(per_day, "run_date", "left").select(
        "run_date",
        F.coalesce("pages_kept", F.lit(0)).cast("int").alias("pages_kept"),
        F.coalesce("records_kept", F.lit(0)).cast("bigint").alias("records_kept"),
        F.when(F.col("pages_kept").isNull(), F.lit(start_page)).otherwise(F.col("stop_page"))
         .cast("int").alias("stop_page"),
        F.when(F.col("pages_kept").isNull(), F.lit("absent")).otherwise(F.col("stop_reason"))
         .alias("stop_reason"),
        F.col("fetches").cast("bigint").alias("fetches"))


def with_release_year(records: DataFrame) -> DataFrame:
    """Keep records whose release_date reads strictly as yyyy-MM-dd, adding
    its calendar ``year``."""
    return (records.withColumn("year", F.year(strict_date("release_date")))
            .where(F.col("year").isNotNull()))


def feed_movies_per_year(records: DataFrame, by: tuple[str, ...] = ("snapshot_date",)) -> DataFrame:
    """Records per (snapshot day, release year); a NULL id is not counted,
    a repeated id counts each time."""
    return (with_release_year(records).groupBy(*by, "year")
            .agg(F.count("id").alias("total_movies")))


def feed_max_votes_by_language(records: DataFrame) -> DataFrame:
    """Highest vote count per (snapshot day, release year, original language)."""
    return (with_release_year(records)
            .groupBy("snapshot_date", "year", "original_language")
            .agg(F.max("vote_count").alias("max_vote_count")))


def top_record_key() -> F.Column:
    """Ordering where the smallest value is the most-voted record: NULL votes
    last, then lowest id (NULL id last), then lowest (page, position)."""
    return F.struct(F.col("vote_count").isNull(), -F.col("vote_count"),
                    F.col("id").isNull(), F.col("id"), F.col("page"), F.col("position"))


def feed_top_movie_per_year(records: DataFrame, by: tuple[str, ...] = ("snapshot_date",)) -> DataFrame:
    """The single most-voted record of each (snapshot day, release year).

    ``min_by`` is a grouped aggregate, so each task keeps one candidate per
    group before the shuffle; a year holding most records costs no more than
    any other."""
    best = F.min_by(F.struct("original_language", "vote_count", "popularity"), top_record_key())
    return (with_release_year(records).groupBy(*by, "year")
            .agg(best.alias("top"))
            .select(*by, "year", "top.original_language", "top.vote_count", "top.popularity"))


def feed_language_share_daily(records: DataFrame) -> DataFrame:
    """Share of each original language among each snapshot day's records."""
    counts = records.groupBy("snapshot_date", "original_language").agg(F.count(F.lit(1)).alias("records"))
    day_total = F.sum("records").over(Window.partitionBy("snapshot_date"))
    return counts.withColumn("share", F.col("records") / day_total)


def latest_sighting_key() -> F.Column:
    """Ordering where the greatest value is the newest sighting: latest day,
    then lowest page, then lowest position."""
    return F.struct(F.col("snapshot_date"), -F.col("page"), -F.col("position"))


def feed_unknown_movies(records: DataFrame, movies: DataFrame) -> DataFrame:
    """Movie ids seen in the feed that the catalogue lacks.

    Sightings are aggregated per id first (partial aggregation absorbs ids that
    appear on a large share of pages), then anti-joined with the catalogue ids,
    so the join sees one row per id."""
    seen = (records.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.max_by("title", latest_sighting_key()).alias("title")))
    return seen.join(movies.select("id"), "id", "left_anti")


def feed_movie_stays(records: DataFrame) -> DataFrame:
    """Each movie's unbroken stays in the feed: first and last landed day, number of landed
    days, and whether the stay reaches the last landed day of all. Days that never landed
    don't break a stay.

    Landed days are numbered; within a stay, a day's number less its place among the
    movie's days stays the same. There is one row per landed day, so numbering them in one
    task is cheap however many records they hold."""
    sightings = records.select("id", "snapshot_date").distinct()
    numbered = sightings.select("snapshot_date").distinct().select("snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("number"),
                           (F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).isNull()).alias("latest"))
    seen = sightings.where(F.col("id").isNotNull()).join(numbered, "snapshot_date")
    stay = F.col("number") - F.row_number().over(Window.partitionBy("id").orderBy("snapshot_date"))
    return (seen.withColumn("stay", stay).groupBy("id", "stay").agg(
        F.min("snapshot_date").alias("first_day"), F.max("snapshot_date").alias("last_day"),
        F.count(F.lit(1)).alias("days"), F.bool_or("latest").alias("ongoing")).drop("stay"))


def feed_genre_popularity(records: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Records and mean popularity per (snapshot day, genre id), with the
    genre's current name (``genre_names``: genre_id, genre_name)."""
    pairs = records.select("snapshot_date", "popularity", F.explode("genre_ids").alias("genre_id"))
    stats = pairs.groupBy("snapshot_date", "genre_id").agg(
        F.count(F.lit(1)).alias("records"), F.avg("popularity").alias("avg_popularity"))
    names = genre_names.select(F.col("genre_id").try_cast("int").alias("genre_id"), "genre_name")
    return stats.join(names, "genre_id", "left").select(
        "snapshot_date", "genre_id", "genre_name", "records", "avg_popularity")


def feed_genre_popularity_daily_delta(records: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Change of each genre's record count and mean popularity from one snapshot
    day to the next, for every genre of either day. A genre that is absent on a
    day has no records and no mean then; the first day has no changes.

    Each day's figures are written down twice, as that day's and as the next
    day's previous ones, so one grouping brings both together."""
    # One row per calendar day, so the ordering over all of them stays small.
    days = records.select("snapshot_date").distinct().select(
        "snapshot_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("previous_date"))
    stats = feed_genre_popularity(records, genre_names)
    now = stats.withColumns({"records_before": F.lit(None).cast("bigint"), "popularity_before": F.lit(None).cast("double")})
    before = (stats.withColumnRenamed("snapshot_date", "previous_date")
              .join(days, "previous_date").select(
                  "snapshot_date", "genre_id", "genre_name", F.lit(None).cast("bigint").alias("records"),
                  F.lit(None).cast("double").alias("avg_popularity"), F.col("records").alias("records_before"),
                  F.col("avg_popularity").alias("popularity_before")))
    figures = ("records", "avg_popularity", "records_before", "popularity_before")
    both = (now.unionByName(before).groupBy("snapshot_date", "genre_id", "genre_name")
            .agg(*[F.max(c).alias(c) for c in figures]).join(days, "snapshot_date"))
    count = F.coalesce("records", F.lit(0))
    return both.select(
        "snapshot_date", "genre_id", "genre_name", "previous_date", count.cast("bigint").alias("records"),
        F.when(F.col("previous_date").isNotNull(), count - F.coalesce("records_before", F.lit(0)))
         .cast("bigint").alias("records_change"),
        "avg_popularity", (F.col("avg_popularity") - F.col("popularity_before")).alias("popularity_change"))


CATALOGUE_COVERAGE = """
SELECT m.year, count(*) AS movies, count(s.id) AS seen, count(s.id) / count(*) AS share
FROM (SELECT DISTINCT year(release_date) AS year, id FROM movies WHERE id IS NOT NULL) m
LEFT JOIN (SELECT DISTINCT id FROM feed_records) s ON m.id = s.id
GROUP BY m.year
"""


def feed_catalogue_coverage(records: DataFrame, movies: DataFrame) -> DataFrame:
    """How many of each release year's catalogue movies ever appeared in the feed,
    asked in SQL over the tables ``feed_records`` and ``movies``."""
    return sql_over(records.sparkSession, CATALOGUE_COVERAGE, feed_records=records, movies=movies)


def feed_approx_distinct_movies(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Records and an estimate of distinct movie ids per original language.

    Uses a mergeable HLL sketch (relative standard error about 0.8% at
    ``lg_config_k=14``); for small groups the sketch keeps exact coupons, so
    counts up to a few hundred come out exact. Per-day sketches could be stored
    and unioned instead of rescanning every day."""
    return records.groupBy("original_language").agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k)).alias("approx_movies"))


def feed_rank_changes(records: DataFrame, page_size: int = 20) -> DataFrame:
    """How each movie moved in the feed between consecutive snapshot days it
    appears on: its best rank per day (``(page - 1) * page_size + position +
    1``, the first sighting) and the change since its previous day (positive
    = moved up; NULL on its first day).

    Ranks are reduced to one row per (day, id) by a grouped minimum before the
    window, so ids repeated across many pages cost one row per day; the
    window then holds one row per day an id was seen."""
    best = (records.where(F.col("id").isNotNull())
            .groupBy("snapshot_date", "id")
            .agg(F.min((F.col("page") - 1) * page_size + F.col("position") + 1).alias("rank")))
    by_id = Window.partitionBy("id").orderBy("snapshot_date")
    return best.select(
        "snapshot_date", "id", F.col("rank").cast("int").alias("rank"),
        F.lag("snapshot_date").over(by_id).alias("previous_date"),
        (F.lag("rank").over(by_id) - F.col("rank")).cast("int").alias("rank_change"))


# Jobs over an input folder -------------------------------------------------

def load_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_raw_ingest(read_table(spark, tables_dir, "feed_pages"))


def feed_raw_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every run date into a fresh raw zone, store where each one stopped
    beside it, and return the landed records."""
    from lakelens.plans.feed_lake import land_raw_feed, read_raw_feed
    from lakelens.session import fresh_folder
    root = fresh_folder(spark, "lake")
    land_raw_feed(load_records(spark, tables_dir), root)
    feed_page_cutoff_report_job(spark, tables_dir).write.parquet(f"{root}/page_cutoff_report")
    return read_raw_feed(spark, root)


def feed_page_cutoff_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_page_cutoff_report(read_table(spark, tables_dir, "feed_pages"))


def feed_movies_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_movies_per_year(load_records(spark, tables_dir))


def feed_catalogue_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_catalogue_coverage(load_records(spark, tables_dir), read_table(spark, tables_dir, "movies"))


def feed_max_votes_by_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_max_votes_by_language(load_records(spark, tables_dir))


def feed_top_movie_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_top_movie_per_year(load_records(spark, tables_dir))


def feed_language_share_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_language_share_daily(load_records(spark, tables_dir))


def feed_unknown_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_unknown_movies(load_records(spark, tables_dir), read_table(spark, tables_dir, "movies"))


def feed_genre_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lakelens.plans.genres import genre_dimension_current
    names = genre_dimension_current(read_table(spark, tables_dir, "genre_docs"))
    return feed_genre_popularity(load_records(spark, tables_dir), names)


def feed_genre_popularity_daily_delta_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lakelens.plans.genres import genre_dimension_current
    names = genre_dimension_current(read_table(spark, tables_dir, "genre_docs"))
    return feed_genre_popularity_daily_delta(load_records(spark, tables_dir), names)


def feed_rank_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_rank_changes(load_records(spark, tables_dir))


def feed_movie_stays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_movie_stays(load_records(spark, tables_dir))


def feed_approx_distinct_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_approx_distinct_movies(load_records(spark, tables_dir))


# Reference SQL (DuckDB) over the input tables, stating what the queries return.

def _json_field(doc: str, key: str, kind: str) -> str:
    """DuckDB expression for one record field, NULL when the JSON type differs."""
    path = f"'$.{key}'"
    if kind == "text":
        return f"CASE WHEN json_type({doc}, {path}) = 'VARCHAR' THEN json_extract_string({doc}, {path}) END"
    if kind == "whole":
        return (f"CASE WHEN json_type({doc}, {path}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
                f"THEN CAST(trunc(CAST(json_extract({doc}, {path}) AS DOUBLE)) AS BIGINT) END")
    if kind == "number":
        return (f"CASE WHEN json_type({doc}, {path}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
                f"THEN CAST(json_extract({doc}, {path}) AS DOUBLE) END")
    if kind == "flag":
        return f"CASE WHEN json_type({doc}, {path}) = 'BOOLEAN' THEN CAST(json_extract({doc}, {path}) AS BOOLEAN) END"
    return f"CASE WHEN json_type({doc}, {path}) = 'ARRAY' THEN CAST(json_extract({doc}, {path}) AS INTEGER[]) END"


_RECORD_KINDS = [("id", "whole"), ("title", "text"), ("original_title", "text"),
                 ("original_language", "text"), ("release_date", "text"), ("popularity", "number"),
                 ("vote_count", "whole"), ("vote_average", "number"), ("genre_ids", "ints"),
                 ("adult", "flag"), ("video", "flag"), ("overview", "text")]

PAGE_CUTOFF_SQL = """
WITH latest AS (
    SELECT * FROM feed_pages
    WHERE feed = 'movie/popular' AND page BETWEEN 1 AND 500
    QUALIFY row_number() OVER (PARTITION BY run_date, page ORDER BY requested_at DESC, fetch_id DESC) = 1
), judged AS (
    SELECT run_date, page, body,
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'status'
             WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
             WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
             WHEN coalesce(json_type(body, '$.results'), 'NONE') <> 'ARRAY' THEN 'malformed'
             WHEN json_array_length(body, '$.results') = 0 THEN 'empty' END AS reason
    FROM latest
), numbered AS (
    SELECT *, page = row_number() OVER (PARTITION BY run_date ORDER BY page) AS contiguous FROM judged
), stops AS (
    SELECT run_date,
        least(coalesce(min(page) FILTER (WHERE contiguous AND reason IS NOT NULL), 1000000000),
              1 + sum(CAST(contiguous AS INTEGER))) AS stop
    FROM numbered GROUP BY run_date
)
SELECT n.*, s.stop, n.contiguous AND n.page < s.stop AS kept
FROM numbered n JOIN stops s USING (run_date)
"""

FEED_RECORDS_SQL = f"""
WITH cut AS ({PAGE_CUTOFF_SQL}),
elements AS (
    SELECT run_date, page, position, json_extract(body, '$.results[' || position || ']') AS r
    FROM (SELECT run_date, page, body,
                 unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS position
          FROM cut WHERE kept)
)
SELECT run_date AS snapshot_date, page, CAST(position AS INTEGER) AS position,
    {", ".join(f"{_json_field('r', k, kind)} AS {k}" for k, kind in _RECORD_KINDS)}
FROM elements
"""

FEED_PAGE_CUTOFF_REPORT_SQL = f"""
WITH cut AS ({PAGE_CUTOFF_SQL}),
per_day AS (
    SELECT run_date,
        count(*) FILTER (WHERE kept) AS pages_kept,
        coalesce(sum(json_array_length(body, '$.results')) FILTER (WHERE kept), 0) AS records_kept,
        min(stop) AS stop,
        max(reason) FILTER (WHERE page = stop AND contiguous) AS stop_page_reason
    FROM cut GROUP BY run_date
), fetches AS (
    SELECT run_date, count(DISTINCT fetch_id) AS fetches FROM feed_pages
    WHERE feed = 'movie/popular' GROUP BY run_date
)
SELECT f.run_date,
    CAST(coalesce(p.pages_kept, 0) AS INTEGER) AS pages_kept,
    CAST(coalesce(p.records_kept, 0) AS BIGINT) AS records_kept,
    CAST(CASE WHEN p.run_date IS NULL THEN 1 WHEN p.stop <= 500 THEN p.stop END AS INTEGER) AS stop_page,
    CASE WHEN p.run_date IS NULL THEN 'absent' WHEN p.stop > 500 THEN NULL
         ELSE coalesce(p.stop_page_reason, 'absent') END AS stop_reason,
    CAST(f.fetches AS BIGINT) AS fetches
FROM fetches f LEFT JOIN per_day p USING (run_date)
"""

_DATED_RECORDS = f"""
records AS ({FEED_RECORDS_SQL}),
dated AS (
    SELECT *, CAST(year(try_cast(release_date AS DATE)) AS INTEGER) AS year FROM records
    WHERE regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND try_cast(release_date AS DATE) IS NOT NULL
)"""

FEED_MOVIES_PER_YEAR_SQL = f"""
WITH {_DATED_RECORDS}
SELECT snapshot_date, year, count(id) AS total_movies FROM dated GROUP BY snapshot_date, year
"""

FEED_MAX_VOTES_BY_LANGUAGE_SQL = f"""
WITH {_DATED_RECORDS}
SELECT snapshot_date, year, original_language, max(vote_count) AS max_vote_count
FROM dated GROUP BY snapshot_date, year, original_language
"""

FEED_TOP_MOVIE_PER_YEAR_SQL = f"""
WITH {_DATED_RECORDS}
SELECT snapshot_date, year, original_language, vote_count, popularity FROM dated
QUALIFY row_number() OVER (PARTITION BY snapshot_date, year
    ORDER BY vote_count DESC NULLS LAST, id ASC NULLS LAST, page, position) = 1
"""

FEED_LANGUAGE_SHARE_DAILY_SQL = f"""
WITH records AS ({FEED_RECORDS_SQL}),
counts AS (SELECT snapshot_date, original_language, count(*) AS records FROM records GROUP BY ALL)
SELECT snapshot_date, original_language, records,
    records / sum(records) OVER (PARTITION BY snapshot_date) AS share
FROM counts
"""

FEED_UNKNOWN_MOVIES_SQL = f"""
WITH records AS ({FEED_RECORDS_SQL})
SELECT id, count(*) AS sightings, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
    arg_max_null(title, (snapshot_date, -page, -position)) AS title
FROM records WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM movies)
GROUP BY id
"""

FEED_MOVIE_STAYS_SQL = f"""
WITH records AS ({FEED_RECORDS_SQL}),
days AS (SELECT snapshot_date, dense_rank() OVER (ORDER BY snapshot_date) AS number FROM records GROUP BY snapshot_date),
placed AS (
    SELECT id, snapshot_date, number - row_number() OVER (PARTITION BY id ORDER BY number) AS stay
    FROM (SELECT DISTINCT id, snapshot_date FROM records WHERE id IS NOT NULL) JOIN days USING (snapshot_date))
SELECT id, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day, count(*) AS days,
    max(snapshot_date) = (SELECT max(snapshot_date) FROM days) AS ongoing
FROM placed GROUP BY id, stay
"""

FEED_APPROX_DISTINCT_MOVIES_SQL = f"""
WITH records AS ({FEED_RECORDS_SQL})
SELECT original_language, count(*) AS records, count(DISTINCT id) AS approx_movies
FROM records GROUP BY original_language
"""

FEED_RANK_CHANGES_SQL = f"""
WITH records AS ({FEED_RECORDS_SQL}),
best AS (SELECT snapshot_date, id, min((page - 1) * 20 + position + 1) AS rank FROM records
         WHERE id IS NOT NULL GROUP BY ALL)
SELECT snapshot_date, id, CAST(rank AS INTEGER) AS rank,
    lag(snapshot_date) OVER (PARTITION BY id ORDER BY snapshot_date) AS previous_date,
    CAST(lag(rank) OVER (PARTITION BY id ORDER BY snapshot_date) - rank AS INTEGER) AS rank_change
FROM best
"""

FEED_GENRE_POPULARITY_SQL = f"""
WITH records AS ({FEED_RECORDS_SQL}),
pairs AS (SELECT snapshot_date, popularity, unnest(genre_ids) AS genre_id FROM records),
stats AS (SELECT snapshot_date, CAST(genre_id AS INTEGER) AS genre_id, count(*) AS records,
                 avg(popularity) AS avg_popularity FROM pairs GROUP BY ALL),
names AS ({GENRE_DIMENSION_CURRENT_SQL})
SELECT s.snapshot_date, s.genre_id, n.genre_name, s.records, s.avg_popularity
FROM stats s LEFT JOIN names n ON s.genre_id = n.genre_id
"""

FEED_CATALOGUE_COVERAGE_SQL = f"""
WITH seen AS (SELECT DISTINCT id FROM ({FEED_RECORDS_SQL}))
SELECT year(release_date) AS year, count(DISTINCT id) AS movies,
    count(DISTINCT id) FILTER (WHERE id IN (SELECT id FROM seen WHERE id IS NOT NULL)) AS seen,
    count(DISTINCT id) FILTER (WHERE id IN (SELECT id FROM seen WHERE id IS NOT NULL)) / count(DISTINCT id) AS share
FROM movies WHERE id IS NOT NULL GROUP BY 1
"""

FEED_GENRE_POPULARITY_DAILY_DELTA_SQL = f"""
WITH stats AS ({FEED_GENRE_POPULARITY_SQL}),
days AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
         FROM (SELECT DISTINCT snapshot_date FROM ({FEED_RECORDS_SQL}))),
present AS (
    SELECT d.snapshot_date, d.previous_date, s.genre_id, any_value(s.genre_name) AS genre_name
    FROM days d JOIN stats s ON s.snapshot_date IN (d.snapshot_date, d.previous_date) GROUP BY ALL)
SELECT p.snapshot_date, p.genre_id, p.genre_name, p.previous_date, coalesce(a.records, 0) AS records,
    CASE WHEN p.previous_date IS NOT NULL THEN coalesce(a.records, 0) - coalesce(b.records, 0) END AS records_change,
    a.avg_popularity, a.avg_popularity - b.avg_popularity AS popularity_change
FROM present p
LEFT JOIN stats a ON a.snapshot_date = p.snapshot_date AND a.genre_id IS NOT DISTINCT FROM p.genre_id
LEFT JOIN stats b ON b.snapshot_date = p.previous_date AND b.genre_id IS NOT DISTINCT FROM p.genre_id
"""

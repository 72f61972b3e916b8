"""Keeping the movie catalogue: refreshing it from the popular-movies feed, and splitting
its nested lists into reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.functions import strict_date
from lakelens.plans import feed_lake, movies
from lakelens.session import fresh_folder, shared_root
from lakelens.sources import runs
from lakelens.sources.tables import read_table

CATALOGUE, LINKS, REFERENCES = "catalogue", "movie_references", "references"
REFERENCE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("ref", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("names", T.LongType()),
    T.StructField("movies", T.LongType()),
])
REFRESHED = ["id", "title", "original_language", "release_date", "popularity", "vote_count", "last_seen"]


def refresh_catalogue(catalogue: DataFrame, current: DataFrame) -> DataFrame:
    """The catalogue with the feed's newest values (``current``: one row per id, see
    :func:`feed_lake.feed_movie_upsert`) and when the feed last showed each movie.

    Known movies take popularity and vote count where the feed has them, in each of their
    rows; movies new to the catalogue are added with what the feed says of them. All other
    columns and rows stay as they are. One join does both, on the movie's id."""
    seen = current.select("id", F.struct(
        "title", "original_language", strict_date("release_date").alias("release_date"),
        "popularity", "vote_count", "last_seen").alias("_seen"))
    known = catalogue.drop("last_seen").withColumn("_known", F.lit(True))
    joined = known.join(seen, "id", "full")
    newest = {c: F.coalesce(f"_seen.{c}", c) for c in ("popularity", "vote_count")}
    of_new = {c: F.when(F.col("_known"), F.col(c)).otherwise(F.col(f"_seen.{c}"))
              for c in ("title", "original_language", "release_date")}
    return joined.withColumns({**newest, **of_new, "last_seen": F.col("_seen.last_seen")}).drop("_seen", "_known")


def catalogue_feed_refresh(catalogue: DataFrame, feed_pages: DataFrame, root: str) -> DataFrame:
    """Merge the feed into the current-state table under ``root``, refresh the catalogue from
    it and store the result whole; returns the distinct rows of the refreshed columns.
    :func:`runs.read_last_run` reads the stored catalogue with all its columns."""
    current = feed_lake.feed_movie_upsert(feed_pages, f"{root}/feed_movies")
    runs.write_run(refresh_catalogue(catalogue, current), f"{root}/{CATALOGUE}")
    return runs.read_last_run(catalogue.sparkSession, f"{root}/{CATALOGUE}").select(*REFRESHED).distinct()


def catalogue_feed_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue_feed_refresh(read_table(spark, tables_dir, "movies"), read_table(spark, tables_dir, "feed_pages"),
                                  fresh_folder(spark, "catalogue"))


def list_elements(catalogue: DataFrame, credits: DataFrame) -> DataFrame:
    """Every element of the nested lists of both tables, each once per movie: its kind, its
    reference (an id, or a country's code), the name it goes by there, and the movie.
    Elements without a reference are left out."""
    def elements(column: str, kind: str, ref: str = "id") -> F.Column:
        return F.transform(column, lambda e: F.struct(
            F.lit(kind).alias("kind"), e[ref].cast(T.StringType()).alias("ref"), e["name"].alias("name")))

    def listed(rows: DataFrame, movie: str, *lists: F.Column) -> DataFrame:
        present = [F.coalesce(found, F.array()) for found in lists]
        return rows.select(F.col(movie).alias("movie_id"), F.explode(F.array_distinct(F.concat(*present))).alias("e"))

    both = listed(movies.movies_catalogue_load(catalogue), "id", elements("genres", "genre"),
                  elements("keywords", "keyword"), elements("production_companies", "company"),
                  elements("production_countries", "country", "iso_3166_1")).unionByName(
        listed(movies.credits_load(credits), "movie_id", elements("cast", "person"), elements("crew", "person")))
    return both.where("e.ref IS NOT NULL").select("e.kind", "e.ref", "e.name", "movie_id").distinct()


def reference_tables(elements: DataFrame) -> DataFrame:
    """One row per reference: the name under which most movies list it (ties: the first in
    code point order), how many names it goes by and how many movies list it.

    Movies are counted per name first, so a genre that most movies share reaches the last
    step as a few rows; a movie that lists a reference under several names counts once."""
    by_name = elements.where("name IS NOT NULL").groupBy("kind", "ref", "name").agg(F.count(F.lit(1)).alias("n"))
    named = by_name.groupBy("kind", "ref").agg(
        F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("name"), F.count(F.lit(1)).alias("names"))
    listed = elements.select("kind", "ref", "movie_id").distinct().groupBy("kind", "ref").agg(
        F.count(F.lit(1)).alias("movies"))
    return listed.join(named, ["kind", "ref"], "left").select(
        "kind", "ref", "name", F.coalesce("names", F.lit(0).cast("long")).alias("names"), "movies")


def catalogue_reference_tables(catalogue: DataFrame, credits: DataFrame, root: str) -> DataFrame:
    """Write the links between movies and references, each once, and one reference table per
    kind (``kind=genre``, ``keyword``, ``company``, ``country``, ``person``) under ``root``;
    returns all of the reference tables' rows."""
    spark = catalogue.sparkSession
    shared_root(spark)
    elements = list_elements(catalogue, credits).checkpoint()
    # Most links are of people, so the rows of a kind aren't gathered into one task.
    runs.write_run(elements.select("kind", "ref", "movie_id").distinct(), f"{root}/{LINKS}", "kind", gather=False)
    runs.write_run(reference_tables(elements), f"{root}/{REFERENCES}", "kind", gather=False)
    return runs.read_last_run(spark, f"{root}/{REFERENCES}", REFERENCE_SCHEMA)


def catalogue_reference_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue_reference_tables(read_table(spark, tables_dir, "movies"), read_table(spark, tables_dir, "credits"),
                                      fresh_folder(spark, "references"))


# Reference SQL (DuckDB) over the input tables.

CATALOGUE_FEED_REFRESH_SQL = f"""
WITH seen AS ({feed_lake.FEED_MOVIE_UPSERT_SQL})
SELECT DISTINCT coalesce(m.id, s.id) AS id,
    CASE WHEN m.id IS NULL THEN s.title ELSE m.title END AS title,
    CASE WHEN m.id IS NULL THEN s.original_language ELSE m.original_language END AS original_language,
    CASE WHEN m.id IS NOT NULL THEN m.release_date
         WHEN regexp_full_match(s.release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(s.release_date AS DATE)
         END AS release_date,
    coalesce(s.popularity, m.popularity) AS popularity, coalesce(s.vote_count, m.vote_count) AS vote_count, s.last_seen
FROM movies m FULL JOIN seen s ON m.id = s.id
"""

CATALOGUE_REFERENCE_TABLES_SQL = f"""
WITH catalogue AS ({movies.MOVIES_CATALOGUE_LOAD_SQL}), people AS ({movies.CREDITS_LOAD_SQL}),
lists AS (
    SELECT 'genre' AS kind, id AS movie_id, CAST(e.id AS VARCHAR) AS ref, e.name AS name FROM catalogue, unnest(genres) t(e)
    UNION SELECT 'keyword', id, CAST(e.id AS VARCHAR), e.name FROM catalogue, unnest(keywords) t(e)
    UNION SELECT 'company', id, CAST(e.id AS VARCHAR), e.name FROM catalogue, unnest(production_companies) t(e)
    UNION SELECT 'country', id, e.iso_3166_1, e.name FROM catalogue, unnest(production_countries) t(e)
    UNION SELECT 'person', movie_id, CAST(e.id AS VARCHAR), e.name FROM people, unnest("cast") t(e)
    UNION SELECT 'person', movie_id, CAST(e.id AS VARCHAR), e.name FROM people, unnest(crew) t(e)),
per_name AS (SELECT kind, ref, name, count(DISTINCT movie_id) AS n FROM lists WHERE name IS NOT NULL GROUP BY ALL)
SELECT l.kind, l.ref, (SELECT p.name FROM per_name p WHERE p.kind = l.kind AND p.ref = l.ref ORDER BY n DESC, p.name LIMIT 1) AS name,
    count(DISTINCT l.name) AS names, count(DISTINCT l.movie_id) AS movies
FROM lists l WHERE l.ref IS NOT NULL GROUP BY l.kind, l.ref
"""

"""Movie catalogue and credits: typed loading of the CSV exports (whose
one-to-many attributes are JSON text cells) and the catalogue analyses.

``movies`` holds one row per catalogue record and ``credits`` one row per
credits record; both are used as they are unless a job says otherwise
(repeated rows count). JSON cells are parsed with ``from_json`` against a
schema that declares only the fields an analysis needs, so the parser skips
everything else."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.functions import parse_json_array, safe_divide
from lakelens.operators.nested import allocate_equally, quarantine_cells, unnest_json
from lakelens.operators.ranking import competition_rank, top_k, top_n_per_group
from lakelens.operators.similar_sets import most_similar_sets
from lakelens.sources.files import read_table_copy, write_table
from lakelens.sources.tables import read_table


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields.items()])


NAMED = _struct(name=T.StringType())
ID_NAME = _struct(id=T.LongType(), name=T.StringType())
COUNTRY = _struct(iso_3166_1=T.StringType(), name=T.StringType())
CREW_JOB = _struct(name=T.StringType(), job=T.StringType())
CAST_MEMBER = _struct(cast_id=T.IntegerType(), character=T.StringType(), gender=T.IntegerType(),
                      id=T.LongType(), name=T.StringType(), order=T.IntegerType())
CREW_MEMBER = _struct(department=T.StringType(), gender=T.IntegerType(), id=T.LongType(),
                      job=T.StringType(), name=T.StringType())

CATALOGUE_JSON = {
    "genres": ID_NAME,
    "keywords": ID_NAME,
    "production_companies": ID_NAME,
    "production_countries": COUNTRY,
}
CREDITS_JSON = {"cast": CAST_MEMBER, "crew": CREW_MEMBER}


# Loading ------------------------------------------------------------------

def movies_catalogue_load(movies: DataFrame) -> DataFrame:
    """Typed catalogue: exact repeats dropped, JSON cells parsed into arrays of
    structs (unparsable text becomes NULL; see :func:`catalogue_quarantine`)."""
    distinct = movies.dropDuplicates()
    return distinct.select(*[
        parse_json_array(c, CATALOGUE_JSON[c]).alias(c) if c in CATALOGUE_JSON else F.col(c)
        for c in distinct.columns])


def catalogue_quarantine(movies: DataFrame) -> DataFrame:
    """(id, column, raw_text) for every catalogue JSON cell that does not parse."""
    parsed = {c: parse_json_array(c, s) for c, s in CATALOGUE_JSON.items()}
    return quarantine_cells(movies.dropDuplicates(), "id", list(CATALOGUE_JSON), parsed)


def credits_load(credits: DataFrame) -> DataFrame:
    """Typed credits: exact repeats dropped, cast and crew parsed."""
    distinct = credits.dropDuplicates()
    return distinct.select(
        "movie_id", "title",
        parse_json_array("cast", CAST_MEMBER).alias("cast"),
        parse_json_array("crew", CREW_MEMBER).alias("crew"))


def credits_quarantine(credits: DataFrame) -> DataFrame:
    """(movie_id, column, raw_text) for every cast or crew cell that does not parse."""
    parsed = {c: parse_json_array(c, s) for c, s in CREDITS_JSON.items()}
    return quarantine_cells(credits.dropDuplicates(), "movie_id", list(CREDITS_JSON), parsed)


def write_typed(df: DataFrame, quarantine: DataFrame, path: str) -> None:
    """Write a typed table and its quarantine as Parquet under ``path``."""
    df.write.mode("overwrite").parquet(f"{path}/table")
    quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")


# Budgets and revenue -------------------------------------------------------

def movies_top_budget(movies: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest budgets, ordered as 64-bit numbers."""
    order = [F.col("budget").desc_nulls_last(), F.col("id").asc()]
    return top_k(movies, order, n).select("budget", "original_title")


def movies_top_budget_until(movies: DataFrame, until: str | dt.date = "2012-12-31",
                            n: int = 20) -> DataFrame:
    """The ``n`` largest budgets among movies released on or before ``until``."""
    released = movies.where(F.col("release_date") <= F.lit(until).cast("date"))
    order = [F.col("budget").desc_nulls_last(), F.col("id").asc()]
    return top_k(released, order, n).select("budget", "original_title", "release_date")


def movies_revenue_by_language(movies: DataFrame, min_revenue: int = 100_000_000,
                               n: int = 5) -> DataFrame:
    """Languages with the largest total revenue among movies grossing strictly
    more than ``min_revenue``."""
    per_language = (movies.where(F.col("revenue") > min_revenue)
                    .groupBy("original_language").agg(
                        F.count("original_title").alias("nb_movies"),
                        F.sum("revenue").alias("tot_revenue"),
                        F.avg("revenue").alias("avg_revenue")))
    order = [F.col("tot_revenue").desc_nulls_last(), F.col("original_language").asc_nulls_last()]
    return top_k(per_language, order, n)


def movies_budget_by_country(movies: DataFrame, n: int = 30) -> DataFrame:
    """Each budget split equally over the movie's production countries, summed
    per country code; the ``n`` largest totals."""
    shares = allocate_equally(movies, "budget", "production_countries", COUNTRY, "c")
    totals = (shares.groupBy(F.col("c.iso_3166_1").alias("country"))
              .agg(F.sum("share").alias("total_budget")))
    order = [F.col("total_budget").desc_nulls_last(), F.col("country").asc_nulls_last()]
    return top_k(totals, order, n)


def movies_budget_by_company(movies: DataFrame) -> DataFrame:
    """Each budget split equally over the movie's production companies, summed
    per company name as written."""
    shares = allocate_equally(movies, "budget", "production_companies", ID_NAME, "c")
    return (shares.groupBy(F.col("c.name").alias("production_company"))
            .agg(F.count(F.lit(1)).alias("movies"), F.sum("share").alias("total_budget")))


def movies_roi_by_year(movies: DataFrame, n: int = 30) -> DataFrame:
    """Per release year (NULL dates form one year): titled movies, total
    revenue and budget, and ROI as a ratio of sums (NULL for a zero budget)."""
    per_year = movies.groupBy(F.year("release_date").alias("year")).agg(
        F.count("original_title").alias("nb_movies"),
        F.sum("revenue").alias("tot_revenue"),
        F.sum("budget").alias("tot_budget"))
    with_roi = per_year.withColumn("roi", safe_divide("tot_revenue", "tot_budget"))
    return top_k(with_roi, [F.col("year").desc_nulls_last()], n)


def movies_roi_by_genre(movies: DataFrame) -> DataFrame:
    """Per genre name (as written): movies carrying it, total revenue and
    budget, and ROI as a ratio of sums (NULL when the total budget is 0)."""
    pairs = unnest_json(movies.select("revenue", "budget", "genres"), "genres", NAMED, "g",
                        keep=["revenue", "budget"])
    per_genre = pairs.groupBy(F.col("g.name").alias("genre")).agg(
        F.count(F.lit(1)).alias("nb_movies"),
        F.sum("revenue").alias("tot_revenue"), F.sum("budget").alias("tot_budget"))
    return per_genre.withColumn("roi", safe_divide("tot_revenue", "tot_budget"))


def movies_avg_releases_by_month(movies: DataFrame) -> DataFrame:
    """Mean titled releases per calendar month, over the years having a
    release in that month; undated movies form one NULL month."""
    per_month_year = movies.groupBy(
        F.month("release_date").alias("month_of_year"), F.year("release_date").alias("year")
    ).agg(F.count("original_title").alias("nb"))
    return (per_month_year.groupBy("month_of_year").agg(F.avg("nb").alias("avg_nb_movies"))
            .orderBy(F.col("month_of_year").asc_nulls_first()))


# Popularity ----------------------------------------------------------------

def _released_since(movies: DataFrame, since: int) -> DataFrame:
    # A date range (not year() >= since) so the filter reaches the Parquet scan.
    return movies.where(F.col("release_date") >= F.lit(dt.date(since, 1, 1)))


def movies_popular_since(movies: DataFrame, since: int = 2013, n: int = 30) -> DataFrame:
    """The ``n`` most popular movies released from ``since`` on."""
    order = [F.col("popularity").desc_nulls_last(), F.col("id").asc()]
    return (top_k(_released_since(movies, since), order, n)
            .select("original_title", "popularity", F.year("release_date").alias("year")))


def movies_popular_per_year(movies: DataFrame, since: int = 2013, k: int = 5) -> DataFrame:
    """The ``k`` most popular movies of each release year from ``since`` on."""
    with_year = _released_since(movies, since).withColumn("year", F.year("release_date"))
    order = [F.col("popularity").desc_nulls_last(), F.col("id").asc()]
    ranked = top_n_per_group(with_year, ["year"], order, k, rank_col="popularity_rank")
    return (ranked.select("original_title", "popularity", "year", "popularity_rank")
            .orderBy(F.col("year").desc(), F.col("popularity").desc_nulls_last(),
                     F.col("popularity_rank").asc()))


# Companies, genres, keywords ----------------------------------------------

def movies_production_companies(movies: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` distinct production company names, ascending by code
    point (NULL first)."""
    names = (unnest_json(movies, "production_companies", ID_NAME, "c", keep=[])
             .select(F.col("c.name").alias("production_company")).distinct())
    return top_k(names, [F.col("production_company").asc_nulls_first()], n)


def movies_top_genres_by_month(movies: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` genres with most titled movies in each release month."""
    pairs = unnest_json(movies.select("release_date", "original_title", "genres"),
                        "genres", NAMED, "g", keep=["release_date", "original_title"])
    counts = pairs.groupBy(F.month("release_date").alias("month_of_year"),
                           F.col("g.name").alias("genre")).agg(
        F.count("original_title").alias("nb_movies"))
    order = [F.col("nb_movies").desc(), F.col("genre").asc_nulls_last()]
    ranked = top_n_per_group(counts, ["month_of_year"], order, k, rank_col="genre_rank")
    return ranked.orderBy(F.col("month_of_year").asc_nulls_first(), "genre_rank")


def movies_top_keywords(movies: DataFrame, n: int = 10) -> DataFrame:
    """Keywords by the number of distinct original titles carrying them (a
    NULL title is one value); the ``n`` most frequent."""
    pairs = unnest_json(movies.select("original_title", "keywords"), "keywords", NAMED, "kw",
                        keep=["original_title"])
    distinct_pairs = pairs.select(F.col("kw.name").alias("keyword"), "original_title").distinct()
    counts = distinct_pairs.groupBy("keyword").agg(F.count(F.lit(1)).alias("nb_occurences"))
    order = [F.col("nb_occurences").desc(), F.col("keyword").asc_nulls_last()]
    return top_k(counts, order, n)


def movies_approx_keyword_frequency(movies: DataFrame) -> DataFrame:
    """Occurrences of every keyword name across the catalogue.

    The count is a distributed hash aggregation: each task pre-aggregates its
    rows, and the shuffle carries one row per (task, keyword). Its state is
    split over all executors by keyword, so it stays within memory as the
    catalogue grows, and the counts are exact, which satisfies any
    overestimate bound a frequency sketch would give."""
    pairs = unnest_json(movies.select("keywords"), "keywords", NAMED, "kw", keep=[])
    return pairs.groupBy(F.col("kw.name").alias("keyword")).agg(F.count(F.lit(1)).alias("approx_count"))


def movie_recommendations(movies: DataFrame, k: int = 10) -> DataFrame:
    """For every movie id, up to ``k`` other movies with the most similar keywords. The
    keywords of all rows of an id count together, each name once."""
    named = unnest_json(movies.select("id", "keywords"), "keywords", NAMED, "kw", keep=["id"])
    similar = most_similar_sets(named.select("id", F.col("kw.name").alias("item")), k)
    return similar.select(F.col("id").alias("movie_id"), "similar_id", "similarity")


# Catalogue joined with credits ---------------------------------------------

def movies_with_credits(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Inner join on id = movie_id; repeated rows on either side multiply."""
    c = credits.select("movie_id", F.col("title").alias("credits_title"), "cast", "crew")
    return movies.join(c, movies["id"] == c["movie_id"], "inner")


def movies_actor_averages(full: DataFrame, name: str = "Ilvana Roskett") -> DataFrame:
    """Mean popularity and vote over joined rows whose raw cast text contains
    ``name`` (case-sensitive substring). Always one row."""
    return (full.where(F.col("cast").contains(name))
            .agg(F.avg("popularity").alias("avg_popularity"), F.avg("vote_average").alias("avg_vote")))


def movies_per_actor(full: DataFrame, n: int = 20) -> DataFrame:
    """Cast entries per actor name on titled movies; the ``n`` largest."""
    pairs = unnest_json(full.select("original_title", "cast"), "cast", NAMED, "a", keep=["original_title"])
    counts = pairs.groupBy(F.col("a.name").alias("actor")).agg(F.count("original_title").alias("nb_movies"))
    order = [F.col("nb_movies").desc(), F.col("actor").asc_nulls_last()]
    return top_k(counts, order, n)


def _director_pairs(full: DataFrame, job: str, keep: list[str]) -> DataFrame:
    crew = unnest_json(full.select(*keep, "crew"), "crew", CREW_JOB, "p", keep=keep)
    return crew.where(F.col("p.job") == job).select(*keep, F.col("p.name").alias("director"))


def movies_top_directors(full: DataFrame, job: str = "Director", k: int = 5) -> DataFrame:
    """Directors in the top ``k`` by mean revenue or by mean popularity, each
    with both true ranks over all directors (ties share a rank)."""
    pairs = _director_pairs(full, job, ["popularity", "revenue"])
    per_director = pairs.groupBy("director").agg(
        F.avg("popularity").alias("avg_popularity"), F.avg("revenue").alias("avg_revenue"))
    # One row per director, materialised once for both rank passes.
    from lakelens.session import shared_root
    shared_root(full.sparkSession)
    per_director = per_director.checkpoint(eager=True)
    ranked = competition_rank(per_director, "avg_revenue", "revenue_rank")
    ranked = competition_rank(ranked, "avg_popularity", "popularity_rank")
    return (ranked.where((F.col("revenue_rank") <= k) | (F.col("popularity_rank") <= k))
            .select("director", "avg_popularity", "avg_revenue", "revenue_rank", "popularity_rank"))


def movies_director_genre_revenue(full: DataFrame, job: str = "Director") -> DataFrame:
    """Films and mean positive revenue per (director, genre) over the joined
    rows; every (row, director, genre) triple counts."""
    pairs = _director_pairs(full, job, ["revenue", "genres"])
    triples = unnest_json(pairs, "genres", NAMED, "g", keep=["revenue", "director"])
    return triples.groupBy("director", F.col("g.name").alias("genre")).agg(
        F.count(F.lit(1)).alias("films"),
        F.avg(F.when(F.col("revenue") > 0, F.col("revenue"))).alias("avg_revenue"))


# Jobs over an input folder -------------------------------------------------

def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


def _full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_with_credits(_movies(spark, tables_dir), read_table(spark, tables_dir, "credits"))


def movies_catalogue_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the catalogue, store it and its quarantine as Parquet, and return
    the stored table."""
    from lakelens.session import fresh_folder
    movies = _movies(spark, tables_dir)
    path = fresh_folder(spark, "catalogue")
    write_typed(movies_catalogue_load(movies), catalogue_quarantine(movies), path)
    return spark.read.parquet(f"{path}/table")


def credits_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the credits, store them and their quarantine as Parquet, and
    return the stored table."""
    from lakelens.session import fresh_folder
    credits = read_table(spark, tables_dir, "credits")
    path = fresh_folder(spark, "credits")
    write_typed(credits_load(credits), credits_quarantine(credits), path)
    return spark.read.parquet(f"{path}/table")


def catalogue_csv_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the catalogue and the credits as quoted CSV, load both from those files
    alone, store them and their quarantines as Parquet, and return the catalogue."""
    from lakelens.session import fresh_folder
    path = fresh_folder(spark, "csv-catalogue")
    for name, load, quarantine in (("movies", movies_catalogue_load, catalogue_quarantine),
                                   ("credits", credits_load, credits_quarantine)):
        table = read_table(spark, tables_dir, name)
        write_table(table, f"{path}/export/{name}", "csv")
        exported = read_table_copy(spark, f"{path}/export/{name}", "csv", table.schema)
        write_typed(load(exported), quarantine(exported), f"{path}/{name}")
    return spark.read.parquet(f"{path}/movies/table")


def movies_top_budget_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_top_budget(_movies(spark, tables_dir))


def movies_top_budget_until_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_top_budget_until(_movies(spark, tables_dir))


def movies_revenue_by_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_revenue_by_language(_movies(spark, tables_dir))


def movies_budget_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_budget_by_country(_movies(spark, tables_dir))


def movies_budget_by_company_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_budget_by_company(_movies(spark, tables_dir))


def movies_roi_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_roi_by_year(_movies(spark, tables_dir))


def movies_roi_by_genre_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_roi_by_genre(_movies(spark, tables_dir))


def movies_avg_releases_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_avg_releases_by_month(_movies(spark, tables_dir))


def movies_popular_since_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_popular_since(_movies(spark, tables_dir))


def movies_popular_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_popular_per_year(_movies(spark, tables_dir))


def movies_production_companies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_production_companies(_movies(spark, tables_dir))


def movies_top_genres_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_top_genres_by_month(_movies(spark, tables_dir))


def movies_top_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_top_keywords(_movies(spark, tables_dir))


def movies_approx_keyword_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_approx_keyword_frequency(_movies(spark, tables_dir))


def movie_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_recommendations(_movies(spark, tables_dir))


def movies_with_credits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _full(spark, tables_dir)


def movies_actor_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_actor_averages(_full(spark, tables_dir))


def movies_per_actor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_per_actor(_full(spark, tables_dir))


def movies_top_directors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_top_directors(_full(spark, tables_dir))


def movies_director_genre_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_director_genre_revenue(_full(spark, tables_dir))


# Reference SQL (DuckDB) over the input tables, stating what the queries return.

def _duck_json_array(cell: str, spec: str) -> str:
    """DuckDB expression: JSON text -> list of structs; a lone object is one
    element, NULL or unparsable text is NULL."""
    return (f"(CASE WHEN json_valid({cell}) THEN CASE json_type({cell}) "
            f"WHEN 'ARRAY' THEN from_json({cell}, '[{spec}]') "
            f"WHEN 'OBJECT' THEN [from_json({cell}, '{spec}')] END END)")


_NAMED_SPEC = '{"name": "VARCHAR"}'
_ID_NAME_SPEC = '{"id": "BIGINT", "name": "VARCHAR"}'
_COUNTRY_SPEC = '{"iso_3166_1": "VARCHAR", "name": "VARCHAR"}'
_CREW_SPEC = '{"name": "VARCHAR", "job": "VARCHAR"}'

MOVIES_TOP_BUDGET_SQL = """
SELECT budget, original_title FROM movies ORDER BY budget DESC NULLS LAST, id LIMIT 20
"""

MOVIES_TOP_BUDGET_UNTIL_SQL = """
SELECT budget, original_title, release_date FROM movies WHERE release_date <= DATE '2012-12-31'
ORDER BY budget DESC NULLS LAST, id LIMIT 20
"""

MOVIES_REVENUE_BY_LANGUAGE_SQL = """
SELECT original_language, count(original_title) AS nb_movies, CAST(sum(revenue) AS BIGINT) AS tot_revenue,
    avg(revenue) AS avg_revenue
FROM movies WHERE revenue > 100000000 GROUP BY original_language
ORDER BY tot_revenue DESC NULLS LAST, original_language ASC NULLS LAST LIMIT 5
"""

MOVIES_BUDGET_BY_COUNTRY_SQL = f"""
WITH parsed AS (SELECT budget, {_duck_json_array('production_countries', _COUNTRY_SPEC)} AS items FROM movies),
shares AS (SELECT unnest(items) AS c, budget / len(items) AS share FROM parsed WHERE len(items) > 0)
SELECT c.iso_3166_1 AS country, sum(share) AS total_budget FROM shares GROUP BY 1
ORDER BY total_budget DESC NULLS LAST, country ASC NULLS LAST LIMIT 30
"""

MOVIES_BUDGET_BY_COMPANY_SQL = f"""
WITH parsed AS (SELECT budget, {_duck_json_array('production_companies', _ID_NAME_SPEC)} AS items FROM movies),
shares AS (SELECT unnest(items) AS c, budget / len(items) AS share FROM parsed WHERE len(items) > 0)
SELECT c.name AS production_company, count(*) AS movies, sum(share) AS total_budget FROM shares GROUP BY 1
"""

MOVIES_ROI_BY_YEAR_SQL = """
SELECT CAST(year(release_date) AS INTEGER) AS year, count(original_title) AS nb_movies,
    CAST(sum(revenue) AS BIGINT) AS tot_revenue, CAST(sum(budget) AS BIGINT) AS tot_budget,
    sum(revenue) / nullif(sum(budget), 0) AS roi
FROM movies GROUP BY 1 ORDER BY year DESC NULLS LAST LIMIT 30
"""

MOVIES_ROI_BY_GENRE_SQL = f"""
WITH pairs AS (SELECT revenue, budget, unnest({_duck_json_array('genres', _NAMED_SPEC)}).name AS genre
               FROM movies)
SELECT genre, count(*) AS nb_movies, CAST(sum(revenue) AS BIGINT) AS tot_revenue,
    CAST(sum(budget) AS BIGINT) AS tot_budget, sum(revenue) / nullif(sum(budget), 0) AS roi
FROM pairs GROUP BY genre
"""

MOVIES_WITH_CREDITS_SQL = """
SELECT m.*, c.movie_id, c.title AS credits_title, c."cast", c.crew
FROM movies m JOIN credits c ON m.id = c.movie_id
"""

MOVIES_AVG_RELEASES_BY_MONTH_SQL = """
WITH per AS (SELECT month(release_date) AS m, year(release_date) AS y, count(original_title) AS nb
             FROM movies GROUP BY 1, 2)
SELECT CAST(m AS INTEGER) AS month_of_year, avg(nb) AS avg_nb_movies FROM per GROUP BY m
ORDER BY month_of_year NULLS FIRST
"""

MOVIES_POPULAR_SINCE_SQL = """
SELECT original_title, popularity, CAST(year(release_date) AS INTEGER) AS year FROM movies
WHERE release_date >= DATE '2013-01-01' ORDER BY popularity DESC NULLS LAST, id LIMIT 30
"""

MOVIES_POPULAR_PER_YEAR_SQL = """
WITH ranked AS (
    SELECT original_title, popularity, CAST(year(release_date) AS INTEGER) AS year,
        CAST(row_number() OVER (PARTITION BY year(release_date)
                                ORDER BY popularity DESC NULLS LAST, id) AS INTEGER) AS popularity_rank
    FROM movies WHERE release_date >= DATE '2013-01-01')
SELECT * FROM ranked WHERE popularity_rank <= 5
ORDER BY year DESC, popularity DESC NULLS LAST, popularity_rank
"""

MOVIES_PRODUCTION_COMPANIES_SQL = f"""
WITH names AS (SELECT DISTINCT unnest({_duck_json_array('production_companies', _ID_NAME_SPEC)}).name
               AS production_company FROM movies)
SELECT production_company FROM names ORDER BY production_company COLLATE "binary" ASC NULLS FIRST LIMIT 100
"""

_FULL = """full_rows AS (
    SELECT m.*, c.movie_id, c.title AS credits_title, c."cast", c.crew
    FROM movies m JOIN credits c ON m.id = c.movie_id)"""

MOVIES_ACTOR_AVERAGES_SQL = f"""
WITH {_FULL}
SELECT avg(popularity) AS avg_popularity, avg(vote_average) AS avg_vote FROM full_rows
WHERE contains("cast", 'Ilvana Roskett')
"""

MOVIES_PER_ACTOR_SQL = f"""
WITH {_FULL},
pairs AS (SELECT original_title, unnest({_duck_json_array('"cast"', _NAMED_SPEC)}).name AS actor FROM full_rows)
SELECT actor, count(original_title) AS nb_movies FROM pairs GROUP BY actor
ORDER BY nb_movies DESC, actor ASC NULLS LAST LIMIT 20
"""

MOVIES_TOP_GENRES_BY_MONTH_SQL = f"""
WITH pairs AS (SELECT release_date, original_title,
                      unnest({_duck_json_array('genres', _NAMED_SPEC)}).name AS genre FROM movies),
counts AS (SELECT CAST(month(release_date) AS INTEGER) AS month_of_year, genre,
                  count(original_title) AS nb_movies FROM pairs GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY month_of_year
                          ORDER BY nb_movies DESC, genre ASC NULLS LAST) AS INTEGER) AS genre_rank FROM counts)
SELECT * FROM ranked WHERE genre_rank <= 3 ORDER BY month_of_year NULLS FIRST, genre_rank
"""

MOVIES_TOP_DIRECTORS_SQL = f"""
WITH {_FULL},
people AS (SELECT popularity, revenue, unnest({_duck_json_array('crew', _CREW_SPEC)}) AS p FROM full_rows),
per AS (SELECT p.name AS director, avg(popularity) AS avg_popularity, avg(revenue) AS avg_revenue
        FROM people WHERE p.job = 'Director' GROUP BY 1),
ranked AS (SELECT *,
    CAST(rank() OVER (ORDER BY avg_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
    CAST(rank() OVER (ORDER BY avg_popularity DESC NULLS LAST) AS INTEGER) AS popularity_rank FROM per)
SELECT * FROM ranked WHERE revenue_rank <= 5 OR popularity_rank <= 5
"""

MOVIES_TOP_KEYWORDS_SQL = f"""
WITH pairs AS (SELECT DISTINCT unnest({_duck_json_array('keywords', _NAMED_SPEC)}).name AS keyword,
                      original_title FROM movies)
SELECT keyword, count(*) AS nb_occurences FROM pairs GROUP BY keyword
ORDER BY nb_occurences DESC, keyword ASC NULLS LAST LIMIT 10
"""

MOVIES_APPROX_KEYWORD_FREQUENCY_SQL = f"""
WITH kw AS (SELECT unnest({_duck_json_array('keywords', _NAMED_SPEC)}).name AS keyword FROM movies)
SELECT keyword, count(*) AS approx_count FROM kw GROUP BY keyword
"""

MOVIES_DIRECTOR_GENRE_REVENUE_SQL = f"""
WITH {_FULL},
people AS (SELECT revenue, genres, unnest({_duck_json_array('crew', _CREW_SPEC)}) AS p FROM full_rows),
directed AS (SELECT revenue, genres, p.name AS director FROM people WHERE p.job = 'Director'),
triples AS (SELECT revenue, director, unnest({_duck_json_array('genres', _NAMED_SPEC)}).name AS genre
            FROM directed)
SELECT director, genre, count(*) AS films, avg(CASE WHEN revenue > 0 THEN revenue END) AS avg_revenue
FROM triples GROUP BY director, genre
"""


# Co-starring graph -----------------------------------------------------------

CAST_ID = _struct(id=T.LongType())


def actor_costar_components(credits: DataFrame) -> DataFrame:
    """Connected components of the co-starring graph: actors are linked when
    they appear in the same credits row.

    Instead of every pair in a cast (quadratic in its size), each actor is
    linked to the smallest actor id of the same row, a star with the same
    connectivity and one edge per cast entry. The edges come from a row-local
    projection, so no shuffle is needed to build them."""
    from lakelens.operators.graph import connected_components
    ids = F.filter(F.transform(parse_json_array("cast", CAST_ID), lambda x: x["id"]), lambda i: i.isNotNull())
    stars = (credits.select(ids.alias("ids")).where(F.size("ids") > 0)
             .select(F.explode("ids").alias("src"), F.array_min("ids").alias("dst")))
    components = connected_components(stars).withColumnRenamed("vertex", "actor_id")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select("actor_id", "component", "component_size")


def actor_costar_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actor_costar_components(read_table(spark, tables_dir, "credits"))

MOVIES_CATALOGUE_LOAD_SQL = f"""
SELECT id, title, original_title, original_language, budget, revenue, release_date, runtime, popularity,
    vote_average, vote_count, status, tagline, overview,
    {_duck_json_array('genres', _ID_NAME_SPEC)} AS genres,
    {_duck_json_array('keywords', _ID_NAME_SPEC)} AS keywords,
    {_duck_json_array('production_companies', _ID_NAME_SPEC)} AS production_companies,
    {_duck_json_array('production_countries', _COUNTRY_SPEC)} AS production_countries
FROM (SELECT DISTINCT * FROM movies)
"""

_CAST_SPEC = ('{"cast_id": "INTEGER", "character": "VARCHAR", "gender": "INTEGER", "id": "BIGINT", '
              '"name": "VARCHAR", "order": "INTEGER"}')
_CREW_MEMBER_SPEC = ('{"department": "VARCHAR", "gender": "INTEGER", "id": "BIGINT", "job": "VARCHAR", '
                     '"name": "VARCHAR"}')

CREDITS_LOAD_SQL = f"""
SELECT movie_id, title, {_duck_json_array('"cast"', _CAST_SPEC)} AS "cast",
    {_duck_json_array('crew', _CREW_MEMBER_SPEC)} AS crew
FROM (SELECT DISTINCT * FROM credits)
"""

"""The catalogue refreshed from the feed, and its reference tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakelens.plans import catalogue
from lakelens.sources import runs
from lakelens.sources.tables import read_table
from tests.compare import _key, _norm, assert_same


def rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (catalogue.catalogue_feed_refresh_job, catalogue.CATALOGUE_FEED_REFRESH_SQL),
    (catalogue.catalogue_reference_tables_job, catalogue.CATALOGUE_REFERENCE_TABLES_SQL)])
def test_matches_reference_sql(spark, data_root, tables, job, sql):
    tables_dir = f"{data_root}/{tables}"
    assert assert_same(job(spark, tables_dir), tables_dir, sql)


def test_refreshing_again_changes_nothing(spark, data_root, tmp_path):
    movies, pages = (read_table(spark, f"{data_root}/sf0.01", name) for name in ("movies", "feed_pages"))
    path = f"{tmp_path}/{catalogue.CATALOGUE}"
    first = rows(catalogue.catalogue_feed_refresh(movies, pages, str(tmp_path)))
    stored = runs.read_last_run(spark, path)
    assert set(stored.columns) == {*movies.columns, "last_seen"}
    assert rows(catalogue.catalogue_feed_refresh(stored, pages, str(tmp_path))) == first
    assert rows(runs.read_last_run(spark, path).select(*stored.columns)) == rows(stored)


def test_reference_names_and_links(spark, tmp_path):
    films = [(1, '[{"id": 5, "name": "B"}, {"id": 5, "name": "B"}, {"name": "lost"}]'), (2, '[{"id": 5, "name": "A"}]'),
             (3, '{"id": 6}'), (3, '{"id": 6}'), (4, "[{"), (5, None)]
    lists = ["keywords", "production_companies", "production_countries"]
    movies = spark.createDataFrame(films, "id long, genres string").withColumns({c: F.lit(None).cast("string") for c in lists})
    credits = spark.createDataFrame([(1, "t", '[{"id": 5, "name": "P"}]', '[{"id": 5, "name": "Q"}]')],
                                    "movie_id long, title string, cast string, crew string")
    got = rows(catalogue.catalogue_reference_tables(movies, credits, str(tmp_path)))
    assert got == rows(spark.createDataFrame([("genre", "5", "A", 2, 2), ("genre", "6", None, 0, 1), ("person", "5", "P", 2, 1)],
                                             "kind string, ref string, name string, names long, movies long"))
    links = runs.read_last_run(spark, f"{tmp_path}/{catalogue.LINKS}")
    assert sorted((r.kind, int(r.ref), r.movie_id) for r in links.collect()) == \
        [("genre", 5, 1), ("genre", 5, 2), ("genre", 6, 3), ("person", 5, 1)]
    none = catalogue.catalogue_reference_tables(movies.limit(0), credits.limit(0), str(tmp_path / "none"))
    assert rows(none) == []

"""Known results on small made-up rows: ratio-of-sums ROI, the NULL month of
undated titled movies, and edition-to-edition rating arithmetic."""

from __future__ import annotations

import datetime as dt

from lakelens.plans import movies, players

MOVIE_COLUMNS = ("id BIGINT, original_title STRING, budget BIGINT, revenue BIGINT, release_date DATE, "
                 "popularity DOUBLE")


def test_roi_is_a_ratio_of_sums_and_null_for_zero_budget(spark):
    rows = [(1, "A", 4753140000, 14461156948, dt.date(2015, 5, 1), 1.0),
            (2, "B", 0, 0, dt.date(2016, 5, 1), 1.0),
            (3, None, 0, 0, None, 1.0)]
    got = {r.year: r for r in movies.movies_roi_by_year(spark.createDataFrame(rows, MOVIE_COLUMNS)).collect()}
    assert got[2015].roi == 3.0424428794439042
    assert got[2015].tot_revenue == 14461156948 and got[2015].nb_movies == 1
    assert got[2016].roi is None and got[None].roi is None and got[None].nb_movies == 0


def test_undated_titled_movie_is_the_null_month(spark):
    rows = [(1, "Undated", 10, 10, None, 1.0), (2, "Jan", 10, 10, dt.date(2015, 1, 3), 1.0),
            (3, "Jan too", 10, 10, dt.date(2015, 1, 9), 1.0), (4, None, 10, 10, dt.date(2016, 1, 9), 1.0)]
    got = [tuple(r) for r in movies.movies_avg_releases_by_month(spark.createDataFrame(rows, MOVIE_COLUMNS))
           .collect()]
    assert got == [(None, 1.0), (1, 1.0)]


def test_evolution_arithmetic(spark):
    schema = "sofifa_id BIGINT, edition INT, short_name STRING, overall INT, potential INT"
    rows = [(7, 15, "P. Seven", 50, 55), (7, 22, "P. Seven", 80, 82), (8, 15, "Gone", 60, 70)]
    got = players.players_evolution(spark.createDataFrame(rows, schema)).collect()
    assert [(r.sofifa_id, r.evolution, r.potential_vs_actual) for r in got] == [(7, 30, 25)]

"""The revenue model: its error on recent movies, and that it never sees their revenue."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from lakelens.plans.revenue_model import movie_revenue_model
from lakelens.sources.tables import read_table

RECENT = "release_date >= DATE'2015-01-01'"


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_mean_log_error_of_recent_movies(spark, data_root, tables):
    movies = read_table(spark, f"{data_root}/{tables}", "movies")
    predicted = {r.id: r.predicted_revenue for r in movie_revenue_model(movies).collect()}
    recent = movies.where(RECENT)
    assert predicted.keys() == {r.id for r in recent.select("id").collect()}
    assert all(value > 0 and math.isfinite(value) for value in predicted.values())
    known = recent.where("revenue > 0").select("id", "revenue").distinct().collect()
    errors = [abs(math.log(predicted[r.id]) - math.log(r.revenue)) for r in known]
    assert len(errors) < 50 or statistics.mean(errors) <= 1.15


def test_revenue_of_recent_movies_is_not_used(spark, data_root):
    movies = read_table(spark, f"{data_root}/sf0.01", "movies")
    changed = movies.withColumn("revenue", F.when(F.expr(RECENT), F.col("revenue") * 10 + 1).otherwise(F.col("revenue")))
    a, b = ({r.id: r.predicted_revenue for r in movie_revenue_model(m).collect()} for m in (movies, changed))
    assert a and a.keys() == b.keys() and all(a[i] == pytest.approx(b[i], rel=1e-9) for i in a)


def test_nothing_to_learn_from(spark, data_root):
    movies = read_table(spark, f"{data_root}/sf0.001", "movies")
    assert movie_revenue_model(movies.limit(0)).count() == 0
    with pytest.raises(ValueError):
        movie_revenue_model(movies.where(RECENT))

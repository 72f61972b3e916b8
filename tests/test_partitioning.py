"""Results do not depend on how many shuffle partitions the session uses."""

from __future__ import annotations

import pytest

from lakelens.plans import feed, movies, players
from tests.compare import _key, _norm

JOBS = [feed.feed_raw_ingest_job, feed.feed_top_movie_per_year_job, movies.movies_top_directors_job,
        movies.actor_costar_components_job, movies.movies_popular_per_year_job,
        players.player_club_changes_job]


def rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_for_any_partition_count(spark, data_root, job):
    tables = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows(job(spark, tables)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]

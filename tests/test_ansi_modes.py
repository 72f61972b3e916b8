"""Results do not depend on ANSI mode: parsing uses try_* expressions and
regex guards rather than casts that throw (ANSI on) or wrap (ANSI off)."""

from __future__ import annotations

import pytest

from lakelens.plans import feed, movies, players
from tests.compare import assert_same

CASES = [
    (feed.feed_movies_per_year_job, feed.FEED_MOVIES_PER_YEAR_SQL),
    (movies.movies_roi_by_year_job, movies.MOVIES_ROI_BY_YEAR_SQL),
    (movies.movies_budget_by_country_job, movies.MOVIES_BUDGET_BY_COUNTRY_SQL),
    (players.players_wage_by_country_job, players.PLAYERS_WAGE_BY_COUNTRY_SQL),
    (players.players_money_validation_job, players.PLAYERS_MONEY_VALIDATION_SQL),
    (players.players_high_earner_count_job, players.PLAYERS_HIGH_EARNER_COUNT_SQL),
]


@pytest.fixture
def ansi_off(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_rows_with_ansi_off(ansi_off, data_root, job, sql):
    tables = f"{data_root}/odd"
    assert_same(job(ansi_off, tables), tables, sql)

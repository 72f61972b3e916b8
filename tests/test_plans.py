"""Physical plan shapes: the analyses stay in the JVM, push filters to the
scan, and use the partial top-k operators."""

from __future__ import annotations

import pytest

from lakelens.plans import  feed, movies, players


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_take_ordered(spark, data_root):
    assert "TakeOrderedAndProject" in plan(movies.movies_top_budget_job(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan(players.players_top_value_job(spark, f"{data_root}/sf0.001"))


def test_top_n_per_group_limits_before_the_shuffle(spark, data_root):
    text = plan(movies.movies_popular_per_year_job(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_filters_reach_the_scan(spark, data_root):
    text = plan(players.players_top_overall_job(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(edition), EqualTo(edition,22)]" in text
    text = plan(movies.movies_popular_since_job(spark, f"{data_root}/sf0.001"))
    assert "GreaterThanOrEqual(release_date," in text


def test_feed_bodies_are_shuffled_once_and_parsed_before_a_day_is_gathered(spark, data_root):
    df = feed.feed_raw_ingest(spark.read.parquet(f"{data_root}/sf0.001/feed_pages.parquet"))
    gathered, dealt = plan(df).split("Exchange hashpartitioning(")[1:]
    assert dealt.startswith("run_date") and "page" in dealt.split(")")[0]
    assert gathered.startswith("run_date") and "page" not in gathered.split(")")[0]
    assert "from_json" in gathered and "from_json" not in dealt

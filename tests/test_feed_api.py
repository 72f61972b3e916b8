"""Fetching, landing and publishing runs of several feeds, and importing snapshot files,
on a few made-up pages."""

from __future__ import annotations

import datetime as dt
import json
from lakelens.sources import rest

DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def body(*ids, date="2020-05-01"):
    return json.dumps({"results": [{"id": i, "release_date": date, "vote_count": i, "title": f"t{i}"} for i in ids]})


def runs(spark, *feeds):
    return spark.createDataFrame([(f, d) for f in feeds for d in DAYS], "feed string, run_date date")


def api(pages):
    """Answers ``{(feed, day, page): [answer to each try]}``; None is no connection."""
    def ask(feed, run_date, page, attempt):
        tries = pages.get((feed, run_date, page))
        if tries is None:
            return 404, None, "not found"
        answer = tries[min(attempt, len(tries)) - 1]
        if answer is None:
            raise ConnectionError("no route to http://api/x?api_key=hidden")  # an invented key
        return answer[0], answer[1], None

    return ask


def published(df):
    return {(r.feed, str(r.snapshot_date), r.year, r.total_movies, r.vote_count) for r in df.collect()}


def test_runs_ask_only_for_the_pages_they_need(spark):
    pages = {("a", "2024-01-01", 1): [None, None, (200, body(1))], ("a", "2024-01-01", 2): [(200, '{"results": []}')],
             ("a", "2024-01-01", 3): [(200, body(1))], ("a", "2024-01-02", 1): [None]}
    rows = rest.fetch_runs(runs(spark, "a"), api(pages), attempts=4).collect()
    assert {(str(r.run_date), r.page, r.attempts, r.http_status) for r in rows} == {
        ("2024-01-01", 1, 3, 200), ("2024-01-01", 2, 1, 200), ("2024-01-02", 1, 4, None)}

"""What REST documents say: weather per city and day, and team records. All
payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from lakelens.plans.api_documents import api_documents_landing, team_match_records, weather_city_daily

SCHEMA = ("request_id bigint, source string, url string, requested_at timestamp, http_status int, "
          "payload string, error string")


def documents(spark, source, payloads):
    start = dt.datetime(2024, 5, 1)
    return spark.createDataFrame([
        (i, source, "https://example.org/x?key=made-up", start + dt.timedelta(hours=i), 200,
         p if isinstance(p, str) else json.dumps(p), None) for i, p in enumerate(payloads)], SCHEMA)


def test_weather_by_day_of_observation(spark):
    docs = documents(spark, "weather", [
        {"name": "Oslo", "dt": 86399, "main": {"temp": 1.5}}, {"name": "Oslo", "dt": 0, "main": {"temp": "cold"}},
        {"name": "Oslo", "dt": 86400, "main": 3}, [{"name": "Oslo"}], {"name": 5}, "no json"])
    got = {(r.city, r.day): (r.observations, r.avg_temp, r.min_temp, r.max_temp)
           for r in weather_city_daily(api_documents_landing(docs)).collect()}
    assert got == {("Oslo", dt.date(1970, 1, 1)): (2, 1.5, 1.5, 1.5), ("Oslo", dt.date(1970, 1, 2)): (1, None, None, None),
                   (None, None): (2, None, None, None)}


def match(id_, home, away, home_goals, away_goals):
    return {"id": id_, "homeTeam": {"name": home}, "awayTeam": {"name": away},
            "score": {"fullTime": {"home": home_goals, "away": away_goals}}}


def test_newest_listing_of_a_match_counts(spark):
    league = {"code": "L"}
    docs = documents(spark, "matches", [
        {"competition": league, "matches": [match(1, "A", "B", 0, 5), match(2, "A", "C", 1, 1)]},
        {"competition": league, "matches": [match(1, "A", "B", 9, 9), "text", match(1, "A", "B", 2, 1), match(3, "B", "C", None, 1)]},
        {"competition": league, "matches": [match(4, "C", "B", 3, 0), match(None, "A", "B", 1, 0)]}])
    got = {tuple(r) for r in team_match_records(docs.union(docs)).collect()}
    assert got == {("L", "A", 2, 1, 1, 0, 3, 2), ("L", "B", 2, 0, 0, 2, 1, 5), ("L", "C", 2, 1, 1, 0, 4, 1)}

"""Requests of the paged REST source, with made-up parameters and answers."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from lakelens.sources import rest

OPTIONS = {"url": "https://api.invalid/feed", "run_date": "2024-01-02", "end_page": "2", "query": json.dumps({"appId": "made-up"})}


def test_parameter_names_keep_their_case(monkeypatch):
    asked = []
    monkeypatch.setattr(rest, "http_get", lambda url: asked.append(url) or (200, "{}", None))
    reader = rest.FeedRestReader(OPTIONS)
    assert len([row for part in reader.partitions() for row in reader.read(part)]) == 2
    assert asked == [f"https://api.invalid/feed?appId=made-up&page={page}" for page in (1, 2)]


def test_no_answer_stops_the_fetch(monkeypatch):
    monkeypatch.setattr(rest, "http_get", lambda url: (None, None, "URLError: refused"))
    reader = rest.FeedRestReader(OPTIONS)
    with pytest.raises(ConnectionError, match="page 1"):
        list(reader.read(reader.partitions()[0]))


def test_many_run_dates_share_a_bounded_number_of_tasks(monkeypatch):
    monkeypatch.setattr(rest, "http_get", lambda url: (200, "{}", None))
    days = [str(dt.date(1950, 1, 1) + dt.timedelta(days=i)) for i in range(2500)]
    reader = rest.FeedRestReader({**OPTIONS, "run_date": ",".join(days)})
    parts = reader.partitions()
    assert len(parts) <= rest.MOST_PARTITIONS
    asked = [(str(row[2]), row[3]) for part in parts for row in reader.read(part)]
    assert asked == [(day, page) for day in days for page in (1, 2)]

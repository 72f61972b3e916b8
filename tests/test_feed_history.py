"""The history of feed snapshots: versions, past states, reruns and interrupted writes."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from lakelens.plans import feed, feed_history
from lakelens.sources import runs
from lakelens.sources.tables import read_table
from tests.compare import _key, _norm, assert_same

DAY = dt.date(2024, 3, 1)


def rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def fetch(fetch_id, page, day, ids=None, status=200):
    """A made-up fetch of one page, ``day`` days after the run date."""
    body = None if ids is None else json.dumps({"results": [{"id": i} for i in ids]})
    at = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    return fetch_id, feed.DEFAULT_FEED, DAY, page, at, status, body


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_matches_reference_sql(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    assert assert_same(feed_history.feed_snapshot_history_job(spark, tables_dir), tables_dir,
                       feed_history.FEED_SNAPSHOT_HISTORY_SQL)


def test_newest_versions_hold_the_records_of_the_batch_ingest(spark, data_root, tmp_path):
    pages = read_table(spark, f"{data_root}/odd", "feed_pages")
    feed_history.feed_snapshot_history(pages, str(tmp_path))
    assert rows(feed_history.read_snapshots(spark, str(tmp_path))) == rows(feed.feed_raw_ingest(pages))


def test_unfinished_runs_are_not_read(spark, tmp_path):
    path = str(tmp_path / "table")
    numbers = spark.range(10).selectExpr("id", "id % 2 AS part")
    runs.write_run(numbers, path, "part")
    name = runs.write_run(numbers.selectExpr("id + 100 AS id", "part").where("part = 1"), path, "part")
    newest = runs.read_newest_parts(spark, path, numbers.schema, "part")
    assert sorted(r.id for r in newest.collect()) == [0, 2, 4, 6, 8, 101, 103, 105, 107, 109]
    os.remove(f"{path}/run={name}/_SUCCESS")
    assert rows(runs.read_newest_parts(spark, path, numbers.schema, "part")) == rows(numbers)
    assert rows(runs.read_runs(spark, path, numbers.schema).select("id", "part")) == rows(numbers)

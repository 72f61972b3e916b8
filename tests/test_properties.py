"""Property tests: the parsing expressions agree with plain-Python readings
of the same rules on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakelens.functions import parse_number, strict_date

# Surrounding whitespace is ASCII whitespace, as for SQL trimming.
NUMBER = re.compile(r"[ \t\n\x0b\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0b\f\r]*")


def python_number(text):
    if text is None:
        return None
    m = NUMBER.fullmatch(text)
    if not m:
        return None
    return float(m.group(1))


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


money_text = st.one_of(
    st.none(),
    st.from_regex(r"[ \t]{0,2}[+-]?[0-9]{1,9}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?[ \t]{0,2}", fullmatch=True),
    st.text(alphabet="0123456789.eE+- xNaInfd,", max_size=8))

date_text = st.one_of(
    st.none(),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 9999), st.integers(0, 13),
              st.integers(0, 32)),
    st.text(alphabet="0123456789-/ ", max_size=11))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(money_text, min_size=50, max_size=200), st.lists(date_text, min_size=50, max_size=200))
def test_parsers_match_python(spark, numbers, dates):
    got = [r[0] for r in spark.createDataFrame([(x,) for x in numbers], "t STRING")
           .select(parse_number("t")).collect()]
    assert got == [python_number(x) for x in numbers]
    got_dates = [r[0] for r in spark.createDataFrame([(x,) for x in dates], "t STRING")
                 .select(strict_date("t")).collect()]
    assert got_dates == [python_date(x) for x in dates]


def _brute_cutoff(fetches, end_page):
    """The cut-off rule written directly: latest fetch per page, keep pages
    from 1 until the first absent or bad one."""
    import json
    out = {}
    for day in {f[2] for f in fetches}:
        latest = {}
        for f in fetches:
            if f[2] == day and 1 <= f[3] <= end_page:
                key = (f[4], f[0])
                if f[3] not in latest or key > latest[f[3]][0]:
                    latest[f[3]] = (key, f)
        kept, records, stop, reason = 0, 0, None, None
        for p in range(1, end_page + 1):
            if p not in latest:
                stop, reason = p, "absent"
                break
            f = latest[p][1]
            if f[5] != 200:
                stop, reason = p, "status"
                break
            try:
                doc = json.loads(f[6]) if f[6] is not None else None
            except json.JSONDecodeError:
                doc = None
            results = doc.get("results") if isinstance(doc, dict) else None
            if not isinstance(results, list):
                stop, reason = p, "malformed"
                break
            if not results:
                stop, reason = p, "empty"
                break
            kept, records = kept + 1, records + len(results)
        out[day] = (kept, records, stop, reason, len({f[0] for f in fetches if f[2] == day}))
    return out


_BODIES = [None, "not json", '{"results": []}', '{"results": [{"id": 1}]}',
           '{"results": [{"id": 1}, {"id": 2}, {"id": 3}]}', '{"page": 1}']

fetch_sets = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 6), st.integers(0, 3),
                                st.sampled_from([200, 200, 200, 500]), st.sampled_from(_BODIES)),
                      min_size=1, max_size=40)


edge_lists = st.lists(st.tuples(st.integers(1, 30), st.integers(1, 30)), min_size=1, max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(edge_lists)
def test_components_match_union_find(spark, edges):
    from lakelens.operators.graph import connected_components
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {v: find(v) for v in list(parent)}
    df = spark.createDataFrame(edges, "src long, dst long")
    assert {r.vertex: r.component for r in connected_components(df).collect()} == want


record_sets = st.lists(st.tuples(st.integers(2000, 2002), st.one_of(st.none(), st.integers(1, 4)),
                                 st.one_of(st.none(), st.integers(0, 3)), st.integers(1, 3), st.integers(0, 4),
                                 st.sampled_from(["en", "fr", None])),
                       min_size=1, max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(record_sets)
def test_top_movie_matches_direct_rule(spark, drawn):
    from lakelens.plans import feed
    day = dt.date(2024, 1, 1)
    seen, rows = set(), []
    for year, rid, votes, page, pos, lang in drawn:
        if (page, pos) in seen:
            continue
        seen.add((page, pos))
        rows.append((day, page, pos, rid, f"{year}-01-01", votes, lang, float(pos)))
    records = spark.createDataFrame(rows, "snapshot_date DATE, page INT, position INT, id BIGINT, "
                                          "release_date STRING, vote_count BIGINT, original_language STRING, "
                                          "popularity DOUBLE")
    want = {}
    for r in sorted(rows, key=lambda r: (r[5] is None, -(r[5] or 0), r[3] is None, r[3] or 0, r[1], r[2])):
        want.setdefault(int(r[4][:4]), (r[6], r[5], r[7]))
    got = {r.year: (r.original_language, r.vote_count, r.popularity)
           for r in feed.feed_top_movie_per_year(records).collect()}
    assert got == want

"""Operators and approximate analyses against brute force on small inputs."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from lakelens.functions import parse_number
from lakelens.operators.ranking import competition_rank
from lakelens.plans import feed, movies, players
from lakelens.sources.tables import read_table


def test_competition_rank_matches_brute_force(spark):
    rnd = random.Random(3)
    # Made-up values with many ties, NULLs and one value held by a third of rows.
    values = [rnd.choice([None, 1.5, 2.0, 2.0, 3.25]) for _ in range(200)] + [7.0] * 100
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k INT, m DOUBLE")
    got = {r.k: r.r for r in competition_rank(df, "m", "r").collect()}
    for i, v in enumerate(values):
        ahead = sum(1 for w in values if w is not None and (v is None or w > v))
        assert got[i] == 1 + ahead


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_approx_distinct_within_bounds(spark, data_root, tables):
    records = feed.feed_raw_ingest(read_table(spark, f"{data_root}/{tables}", "feed_pages"))
    exact = {r.original_language: r.n for r in records.groupBy("original_language")
             .agg(F.countDistinct("id").alias("n")).collect()}
    for r in feed.feed_approx_distinct_movies(records).collect():
        n = exact[r.original_language]
        if n <= 100:
            assert r.approx_movies == n
        else:
            assert abs(r.approx_movies - n) <= 0.05 * n


def test_wage_quantiles_ranks(spark, data_root):
    p = read_table(spark, f"{data_root}/sf0.1", "players")
    wages = {}
    for r in p.where("edition = 22").select("nationality_name", parse_number("wage_eur").alias("w")).collect():
        if r.w is not None:
            wages.setdefault(r.nationality_name, []).append(r.w)
    got = players.players_wage_quantiles(p).collect()
    assert {r.nationality_name for r in got} == set(wages)
    for r in got:
        ws = sorted(wages[r.nationality_name])
        assert r.wages == len(ws)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, w in enumerate(ws) if w == v]
            target, slack = math.ceil(q * len(ws)), math.ceil(0.01 * len(ws))
            assert any(abs(k - target) <= slack for k in ranks)


def test_keyword_frequency_is_exact(spark, data_root):
    m = read_table(spark, f"{data_root}/odd", "movies")
    counts = {}
    for r in m.select("keywords").collect():
        try:
            items = json.loads(r.keywords) if r.keywords else None
        except json.JSONDecodeError:
            continue
        items = [items] if isinstance(items, dict) else items
        for it in items or []:
            counts[it.get("name")] = counts.get(it.get("name"), 0) + 1
    got = {r.keyword: r.approx_count for r in movies.movies_approx_keyword_frequency(m).collect()}
    assert got == counts


def test_describe_money_matches_python(spark, data_root):
    p = read_table(spark, f"{data_root}/odd", "players")
    got = {r.summary: r for r in players.players_describe_money(p).collect()}
    raw = p.where("edition = 22").select("value_eur", "wage_eur").collect()
    for col in ("value_eur", "wage_eur"):
        cells = [getattr(r, col) for r in raw if getattr(r, col) is not None]
        nums = []
        for c in cells:
            try:
                nums.append(float(c.strip()))
            except ValueError:
                pass
        mean = sum(nums) / len(nums)
        sd = math.sqrt(sum((x - mean) ** 2 for x in nums) / (len(nums) - 1))
        assert getattr(got["count"], col) == str(len(cells))
        assert float(getattr(got["mean"], col)) == pytest.approx(mean, rel=1e-9)
        assert float(getattr(got["stddev"], col)) == pytest.approx(sd, rel=1e-9)
        assert getattr(got["min"], col) == min(cells) and getattr(got["max"], col) == max(cells)


def test_catalogue_quarantine_lists_unparsable_cells(spark, data_root):
    m = read_table(spark, f"{data_root}/odd", "movies")
    want = set()
    for r in m.dropDuplicates().collect():
        for c in movies.CATALOGUE_JSON:
            text = getattr(r, c)
            if text is None:
                continue
            try:
                json.loads(text)
            except json.JSONDecodeError:
                want.add((r.id, c, text))
    got = {tuple(r) for r in movies.catalogue_quarantine(m).collect()}
    assert got == want and got


def test_large_country_variant_counts_named_players(spark, data_root):
    p = read_table(spark, f"{data_root}/sf0.1", "players")
    got = players.players_score_by_large_country(p, min_count=50, count_col="short_name")
    assert got.columns == ["nationality_name", "overall_avg", "nb_players"]
    e22 = p.where("edition = 22").collect()
    for r in got.collect():
        named = [x for x in e22 if x.nationality_name == r.nationality_name and x.short_name is not None]
        assert r.nb_players == len(named) > 50


def test_unparsable_money_counts(spark, data_root):
    p = read_table(spark, f"{data_root}/odd", "players")
    want = {}
    for r in p.dropDuplicates(["sofifa_id", "edition"]).collect():
        for col in ("value_eur", "wage_eur"):
            text = getattr(r, col)
            if text is None or not text.strip():
                continue
            try:
                float(text.strip())
            except ValueError:
                want[(r.edition, col)] = want.get((r.edition, col), 0) + 1
    got = {}
    for r in players.unparsable_money(p).collect():
        for col in ("value_eur", "wage_eur"):
            if getattr(r, f"{col}_unparsable"):
                got[(r.edition, col)] = getattr(r, f"{col}_unparsable")
    assert got == want

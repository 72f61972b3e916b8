"""Most similar sets against comparing all pairs."""

from __future__ import annotations

import json
import random

import pytest

from lakelens.operators.similar_sets import most_similar_sets
from lakelens.plans import movies
from lakelens.sources.tables import read_table


def check(rows, sets, k):
    """Rows hold exact similarities; returns their sum as a share of the best possible sum."""
    seen, total, count = set(), 0.0, {}
    for i, j, similarity in rows:
        assert i != j and (i, j) not in seen
        assert similarity == pytest.approx(len(sets[i] & sets[j]) / len(sets[i] | sets[j])) and similarity > 0
        seen.add((i, j))
        count[i] = count.get(i, 0) + 1
        total += similarity
    assert max(count.values()) <= k
    best = 0.0
    for i, items in sets.items():
        best += sum(sorted((len(items & s) / len(items | s) for j, s in sets.items() if j != i and items & s), reverse=True)[:k])
    return total / best


def test_common_items_and_large_sets(spark):
    rng = random.Random(2)
    sets = {i: {"common"} | {f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.choice([0, 1, 3, 8, 30]))} for i in range(500)}
    sets |= {i: set(sets[i - 500]) for i in range(500, 520)}
    rows = [(i, w) for i, items in sets.items() for w in items]
    pairs = spark.createDataFrame([*rows, *rows[:50], (9999, None), (None, "common"), (9998, "alone")], "id long, item string")
    found = most_similar_sets(pairs, 5).collect()
    assert not {r.id for r in found} & {9998, 9999, None}
    assert check(found, sets, 5) >= 0.95
    assert most_similar_sets(pairs.limit(0), 5).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "sf0.1"])
def test_recommendations_are_nearly_the_best(spark, data_root, tables):
    sets: dict = {}
    catalogue = read_table(spark, f"{data_root}/{tables}", "movies")
    for row in catalogue.select("id", "keywords").collect():
        try:
            listed = json.loads(row.keywords or "[]")
        except ValueError:
            listed = []
        for item in listed if isinstance(listed, list) else [listed]:
            if isinstance(item, dict) and isinstance(item.get("name"), str):
                sets.setdefault(row.id, set()).add(item["name"])
    assert check(movies.movie_recommendations(catalogue).collect(), sets, 10) >= 0.95

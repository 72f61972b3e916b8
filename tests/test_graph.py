"""Connected components against a union-find over the same links."""

from __future__ import annotations

import json

import pytest

from lakelens.operators.graph import connected_components
from lakelens.plans.movies import actor_costar_components
from lakelens.sources.tables import read_table


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_chain_and_isolated_vertices(spark):
    # A long chain needs several rounds; 100 is alone; 70-71 is a second component.
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100), (70, 71)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == union_find(edges)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_costar_components_match_union_find(spark, data_root, tables):
    credits = read_table(spark, f"{data_root}/{tables}", "credits")
    pairs = []
    for row in credits.select("cast").collect():
        try:
            cast = json.loads(row.cast) if row.cast else None
        except json.JSONDecodeError:
            continue
        if isinstance(cast, dict):
            cast = [cast]
        if not isinstance(cast, list):
            continue
        ids = [c.get("id") for c in cast if isinstance(c, dict) and isinstance(c.get("id"), int)]
        pairs += [(i, ids[0]) for i in ids]
    want = union_find(pairs)
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.actor_id: (r.component, r.component_size) for r in actor_costar_components(credits).collect()}
    assert got == {v: (c, sizes[c]) for v, c in want.items()}

"""Connected components through shared link values, against union-find."""

from __future__ import annotations

import random

from payfacts.operators.components import connected_components


def _union_find(vertices, links):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    by_link = {}
    for v, link in links:
        by_link.setdefault(link, []).append(v)
    for members in by_link.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    vertices = [f"card{i:03d}" for i in range(80)]
    links = [(rng.choice(vertices), f"fp{rng.randint(0, 60)}") for _ in range(70)]
    # one link value shared by many vertices, and a chain that needs several rounds
    links += [(v, "shared-mailbox") for v in vertices[:15]]
    links += [(vertices[60 + i], f"chain{i}") for i in range(10)] + [(vertices[61 + i], f"chain{i}") for i in range(10)]
    v_df = spark.createDataFrame([(v,) for v in vertices], "vertex string")
    l_df = spark.createDataFrame(links, "vertex string, link string")
    got = {r.vertex: r.component for r in connected_components(v_df, l_df).collect()}
    assert got == _union_find(vertices, links)


def test_long_chain_folds_in_few_rounds(spark, monkeypatch):
    from payfacts.operators import components

    saved, real = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda df: saved.append(1) or real(df))
    order = list(range(1000))
    random.Random(5).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "a long, b long")
    labels = {r.vertex: r.component for r in components.component_labels(edges).collect()}
    assert labels == dict.fromkeys(range(1, 1000), 0)
    assert len(saved) <= 20

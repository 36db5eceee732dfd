"""The friend graph's fixed point against a dense solve, and neighbours against all pairs."""

import math
import random

import numpy as np
import pytest

from revstar.operators import graph
from revstar.operators.graph import user_influence
from revstar.operators.places import nearby_competitors
from revstar.plans import analytics as A
from revstar.plans.inputs import ReviewTables


def solved(edges):
    nodes = sorted({x for e in edges for x in e})
    at = {x: i for i, x in enumerate(nodes)}
    moves = np.zeros((len(nodes), len(nodes)))
    for a, b in set(edges):
        if a != b:
            moves[at[b], at[a]] = 1
    sums = moves.sum(axis=0)
    moves = np.where(sums > 0, moves / np.maximum(sums, 1), 1 / len(nodes))
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * moves, np.full(len(nodes), 0.15 / len(nodes)))))


def assert_solution(found, edges):
    exact = solved(edges)
    assert found.keys() == exact.keys() and abs(sum(found.values()) - 1) < 1e-9
    assert max(abs(found[x] / exact[x] - 1) for x in exact) < 1e-3


@pytest.mark.parametrize("edges", [
    [(str(i), str(i + 1)) for i in range(9)],  # a chain that ends in silence
    [(str(i), "hub") for i in range(60)] + [("0", "0"), ("hub", "1"), ("hub", "1"), ("x", "x"), ("hub", "y")]])
def test_influence_solves_the_equations(spark, edges):
    rows = user_influence(spark.createDataFrame(edges, "user1_id string, user2_id string")).collect()
    assert_solution({r.user_id: r.influence for r in rows}, edges)


def test_influence_of_all_users(spark, data_root):
    source = f"{data_root}/sf0.001"
    edges = [tuple(r) for r in ReviewTables(spark, source).edges.collect()]
    assert_solution({r.user_id: r.influence for r in A.user_influence(spark, source).collect()}, edges)


def test_no_edges_give_no_users(spark):
    assert user_influence(spark.createDataFrame([], "user1_id string, user2_id string")).count() == 0


def distance(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(half))


@pytest.mark.parametrize("block", [1000, 3])  # 3 cuts crowded cubes into many blocks
def test_neighbours_equal_all_pairs(spark, block):
    pick = random.Random(4)
    centres = [(43.6, -79.4), (0.0, 180.0), (89.99, 10.0), (-33.9, 151.2)]
    rows, links = [], []
    for i in range(160):
        lat, lon = pick.choice(centres)
        lat, lon = min(lat + pick.uniform(-0.03, 0.03), 90.0), lon + pick.uniform(-0.03, 0.03) * (40 if lat > 80 else 1)
        rows.append((f"b{i}", lat, lon - 360 if lon > 180 else lon, pick.randint(2, 10) / 2, int(i % 9 > 0)))
        links += [(f"b{i}", c) for c in pick.choices(range(5), k=pick.randint(0, 4))]  # repeats occur
    rows += [("zero", 0.0, 0.0, 3.0, 1), ("unknown", None, None, 3.0, 1)]
    links += [("zero", 1), ("unknown", 1)]
    found = nearby_competitors(spark.createDataFrame(rows, "business_id string, latitude double, longitude double, stars double, is_open int"),
                               spark.createDataFrame(links, "business_id string, category_id int"), cell_block=block)
    own = {r[0]: {c for b, c in links if b == r[0]} for r in rows}
    taken = [r for r in rows if r[4] and r[0] != "zero"]
    expected = {}
    for a in taken:
        stars = [b[3] for b in taken if a[0] != b[0] and None not in (a[1], b[1]) and own[a[0]] & own[b[0]] and distance(a[1:3], b[1:3]) <= 2]
        expected[a[0]] = (a[3], len(stars), sum(stars) / len(stars) if stars else None)
    assert sum(x[1] for x in expected.values()) > 100
    assert {r.business_id: tuple(r)[1:] for r in found.collect()} == expected


def test_influence_rounds_carry_numbers_only(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(graph, "materialize", lambda df, keep=graph.materialize: stored.append(df) or keep(df))
    user_influence(spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "user1_id string, user2_id string"))
    assert stored and not [kind for df in stored for _, kind in df.dtypes if kind == "string"]

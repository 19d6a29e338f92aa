"""Nearest neighbours, against all cosines."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from payhist.llm import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, node string, score string"


def made_up_vectors() -> list[tuple]:
    """Vectors around common centres, many copies of one of them, and odd ones."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 12))
    rows = [centres[i % 20] + rng.normal(size=12) * 0.4 for i in range(3000)]
    rows += [rows[0]] * 800 + [np.zeros(12), [float("nan")] * 12, [1.0, None], None, [], [float("inf")] + [0.0] * 11]
    rows += [[1.0, 0.0], [2.0, 0.0], [0.0, 5.0], [-1.0, 0.0], [7.0]]
    return [(3 * i, None if v is None else [None if x is None else float(x) for x in v], "clash", "clash") for i, v in enumerate(rows)]


def brute_force(k: int) -> dict[int, list[tuple]]:
    usable = [(i, np.array(v)) for i, v, *_ in made_up_vectors() if v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for i, v in usable:
        if i % 50 == 0 or len(v) < 12:
            others = [(j, w) for j, w in usable if j != i and len(w) == len(v)]
            near = sorted((-float(np.round(v @ w / np.linalg.norm(v) / np.linalg.norm(w), 12)), j) for j, w in others)
            out[i] = [(j, -c) for c, j in near[:k]]
    return {i: n for i, n in out.items() if n}


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(made_up_vectors(), SCHEMA).repartition(4)


def found(df) -> dict[int, list[tuple]]:
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 12)))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def asks():
    return (F.col("vec_id") % 50 == 0) | (F.size("embedding") < 12)


@pytest.mark.parametrize("shard", [200, 8_000])
def test_factor_one_is_exact(table, monkeypatch, shard):
    monkeypatch.setattr(nearest_vectors, "SHARD", shard)
    monkeypatch.setattr(nearest_vectors, "QUERIES", 30)
    monkeypatch.setattr(nearest_vectors, "LEAF", 32)
    assert found(nearest_vectors.nearest_vectors(table, asks(), factor=1.0)) == brute_force(5)


def test_fitted_factor_finds_nearly_all(table, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "SHARD", 200)
    monkeypatch.setattr(nearest_vectors, "LEAF", 32)
    got, want = found(nearest_vectors.nearest_vectors(table, asks())), brute_force(5)
    assert got.keys() == want.keys()
    hits = sum(len(set(got[i]) & set(want[i])) for i in want)
    assert hits >= 0.95 * sum(map(len, want.values()))


def test_larger_factors_visit_fewer_leaves():
    points = nearest_vectors.unit(np.random.default_rng(1).normal(size=(5000, 4)))
    tree = nearest_vectors.build_tree(points, 50)
    bound = nearest_vectors.bounds_from_own_leaf(tree, points, points[:200], 6)
    visits = [sum(len(rows) for _, rows, _ in tree.reached(points[:200], bound, f)) for f in (0.0, 1.0, 3.0)]
    assert visits[0] == 200 * len(tree.leaves) and visits[0] > 3 * visits[1] > 3 * visits[2]


def test_no_vectors(table):
    assert nearest_vectors.nearest_vectors(table.limit(0), asks()).count() == 0
    assert nearest_vectors.nearest_vectors(table, F.lit(False)).count() == 0
    assert nearest_vectors.nearest_vectors(table.where("vec_id = 0"), F.lit(True)).count() == 0

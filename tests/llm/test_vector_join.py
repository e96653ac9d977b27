"""The vector join against cosines of all pairs."""

import numpy as np
import pytest

from tierline.llm import vector_join
from tierline.llm.vector_join import cell_plan, collision_rule, count_collisions, vector_links, verify

VECTORS = "vec_id long, embedding array<float>, label int"


def vectors():
    draw = np.random.default_rng(4)
    rows = []
    for centre in range(60):
        v = draw.normal(size=24)
        for _ in range(1 + centre % 7):
            rows.append((v + draw.normal(size=24) * draw.choice([0, 0.1, 0.3])).astype(np.float32).tolist())
    rows = [(i, v, i % 2) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] * 24, rows[0][1][:5]]
    n = len(rows)
    return [*rows, *((n + i, v, 0) for i, v in enumerate(odd)), (n + 90, rows[0][1], None), (n + 91, rows[0][1], 0)]


def brute_force(rows):
    links = {i: set() for i, _, _ in rows}
    sound = [(i, np.array(v, float), l) for i, v, l in rows if v and l is not None and None not in v]
    sound = [(i, v, l) for i, v, l in sound if np.isfinite(v).all() and v.any()]
    for i, a, label in sound:
        for j, b, other in sound:
            if i < j and label == other and len(a) == len(b):
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93:
                    links[i].add(j)
                    links[j].add(i)
    low = {i: i for i in links}
    for _ in links:
        low = {i: min([low[i], *(low[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), low[i]) for i in links}


@pytest.mark.parametrize(("block", "plan"), [(2000, (0, 1)), (20, (0, 1)), (20, (2, 14))])
def test_links_equal_brute_force(spark, monkeypatch, block, plan):
    monkeypatch.setattr(vector_join, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_join, "cell_plan", lambda largest, recall: plan)
    rows = vectors()
    found = vector_links(spark.createDataFrame(rows, VECTORS))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == brute_force(rows)


@pytest.mark.parametrize("members", [1, 70, 70_000])
def test_collisions_are_members_in_the_window(members):
    draw = np.random.default_rng(5)
    left, right = draw.normal(size=(40, 6)).round(1), draw.normal(size=(members, 6)).round(1)
    counts = sum(abs(a[:, None] - b) <= 0.75 for a, b in zip(left.T, right.T, strict=True))
    assert (count_collisions(left, right, 0.75) == counts).all()


def test_only_candidates_are_verified():
    draw = np.random.default_rng(6)
    v = draw.normal(size=(50, 8))
    v /= np.linalg.norm(v, axis=1)[:, None]
    candidates = draw.random((50, 50)) < 0.3
    wanted = candidates & (v @ v.T >= 0.4)
    verify(candidates, v, v, 0.4)
    assert (candidates == wanted).all()


def test_cells_of_a_large_label_keep_the_recall():
    """Near pairs of one label of 20 million vectors: how many share a cell in any table and enough windows."""
    plan = depth, tables = cell_plan(20_000_000, 0.9999)
    assert depth > 0, plan
    draw = np.random.default_rng(7)
    a = draw.normal(size=(2000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    off = draw.normal(size=a.shape)
    off -= (off * a).sum(axis=1)[:, None] * a
    off /= np.linalg.norm(off, axis=1)[:, None]
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * off  # at the threshold, where recall is lowest
    width = vector_join.CELL_WIDTH * np.sqrt(2 - 2 * 0.93)
    along = vector_join._directions(64, depth * tables, 1)
    shift = vector_join._directions(1, depth * tables, 2)[0] * 10
    same = np.floor(a @ along / width + shift) == np.floor(b @ along / width + shift)
    met = same.reshape(len(a), tables, depth).all(axis=2).any(axis=1)
    window, least = collision_rule(0.93, 0.9999)
    along = vector_join._directions(64, vector_join.PROJECTIONS, 3)
    counted = (np.abs(a @ along - b @ along) <= window).sum(axis=1) >= least
    assert (met & counted).mean() >= 0.99


def test_cells_reach_far_fewer_vectors_in_large_labels():
    for largest in (5_000, 10**6, 10**9):
        depth, tables = cell_plan(largest, 0.9999)
        assert tables * largest / 2.2**depth <= largest
    assert tables * 10**9 / 2.2**depth < 10**6


def test_no_vectors(spark):
    assert vector_links(spark.createDataFrame([], VECTORS)).count() == 0


def test_plans_follow_recall_and_size():
    assert collision_rule(0.93, 0.9999)[1] < collision_rule(0.93, 0.9)[1]
    assert cell_plan(10, 0.999) == (0, 1)
    assert cell_plan(10**9, 0.999)[1] < 10**4

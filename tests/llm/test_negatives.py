"""Hard negatives against a search through all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillpoint.llm import negatives

VECTORS = "vec_id long, embedding array<float>, label int, item int"


def expected(rows):
    """All rows of the result, from the scores of every pair of rows."""
    usable = {(i, label, tuple(x)) for i, x, label, _ in rows if None not in (i, x, label) and x and None not in x and np.isfinite(x).all()}
    items = [(i, label, np.floor(np.array(x, np.float32).astype(float) * 256).astype(int)) for i, label, x in usable]
    out = []
    for a, label, x in items:
        if a % 5 == 0:
            near = sorted((-int(x @ y), i, other) for i, other, y in items if len(y) == len(x) and i != a)
            for s, p, _ in [n for n in near if n[2] == label][:5]:
                window = [(n, -t) for t, n, other in near if other != label and -50 * s <= -100 * t <= -95 * s]
                out += [(a, p, k + 1, n, -s, t) for k, (n, t) in enumerate(window[:3])]
    return sorted(out)


def found(spark, rows):
    df = negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0)
    assert df.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def rows():
    """Clusters of vectors, with ties, copies, and rows that must take no part."""
    r = random.Random(3)
    centres = [[r.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [c + r.gauss(0, 0.3) for c in r.choice(centres)], r.randrange(4), 0) for i in range(220)]
    rows += [(300 + i, rows[5][1], i % 2, 0) for i in range(30)]  # one vector many times
    rows += rows[:9]
    rows += [(5, [0.5] * 6, 1, 0), (400, [0.0] * 6, 1, 0), (401, [0.3, 0.4], 1, 0), (405, [0.3, 0.3], 1, 0), (402, [0.3, 0.35], 2, 0)]
    return rows + [(None, [0.5] * 6, 1, 0), (410, None, 1, 0), (415, [0.5] * 6, None, 0), (420, [0.5, None] * 3, 1, 0),
                   (425, [float("nan")] * 6, 1, 0), (430, [float("inf")] * 6, 1, 0), (435, [], 1, 0), (440, [0.5] * 7, 9, 0)]


def test_equals_a_search_through_all_pairs(spark, rows):
    assert found(spark, rows) == expected(rows)


def test_blocks_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(negatives, "ITEM_BLOCK", 60)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 15)
    assert found(spark, rows) == expected(rows)


def test_no_vectors_and_no_anchors(spark, rows):
    assert found(spark, []) == [] and found(spark, [r for r in rows if r[0] in (1, 2, 3)]) == []


def test_bounds_leave_out_most_items():
    r = np.random.default_rng(1)
    x = np.floor(256 * (np.repeat(np.eye(20) * 3, 50, axis=0) + r.normal(0, 0.02, (1000, 20))))
    parent, edge = negatives.spanning_tree(x[::10])
    scored = {node: (at, scores) for node, at, scores in negatives.tree_scores(
        x[::10], parent, edge, x, lambda node, least, most: most >= 300_000)}
    for node, (at, scores) in scored.items():
        exact = x @ x[10 * node]
        assert set(np.flatnonzero(exact >= 300_000)) <= set(at) and np.array_equal(scores, exact[at])
    assert np.median([len(at) for at, _ in scored.values()]) < 200

"""Hard negatives against a full scan, on random vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import hard_negatives
from barwise.llm.hard_negatives import HyperplaneTree, distances, on_sphere, scaled

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def frame(spark, rows):
    table = spark.createDataFrame([(i, label, v, "x") for i, label, v in rows], SCHEMA)
    return table.select("vec_id", "label", scaled("embedding").alias("vector"), "score")


def full_scan(rows, every):
    kept = [(i, lb, np.floor(256 * np.array(v))) for i, lb, v in rows if lb is not None and v and None not in v]
    kept = [r for r in kept if np.isfinite(r[2]).all()]
    found = set()
    for a, label, anchor in (r for r in kept if r[0] % every == 0):
        scored = sorted((-int(anchor @ v), i, lb) for i, lb, v in kept if i != a)
        for ps, p, _ in [r for r in scored if r[2] == label][:5]:
            fit = [r for r in scored if r[2] != label and 30 * -ps <= 100 * -r[0] <= 90 * -ps][:10]
            found |= {(a, p, n + 1, i, -ps, -s) for n, (s, i, _) in enumerate(fit)}
    return found


@pytest.mark.parametrize("clustered", [False, True])
def test_results_equal_a_full_scan(spark, monkeypatch, clustered):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 25)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 6)) * (8 if clustered else 0)
    rows = [(i, int(rng.integers(3)), (centres[i % 9] + rng.normal(size=6)).round(2).tolist()) for i in range(600)]
    rows += [(600 + i, i % 3, rows[40][2]) for i in range(60)]  # copies: equal scores
    rows += [(700, None, [1.0] * 6), (710, 1, None), (720, 1, [None] * 6), (730, 1, [float("nan")] * 6)]
    found = hard_negatives.hard_negatives(frame(spark, rows), F.col("vec_id") % 20 == 0, block_anchors=12)
    assert {tuple(r) for r in found.collect()} == full_scan(rows, 20)


def test_odd_tables(spark):
    anchors = F.col("vec_id") % 2 == 0
    assert hard_negatives.hard_negatives(frame(spark, []), anchors).count() == 0
    assert hard_negatives.hard_negatives(frame(spark, [(1, 1, [1.0])]), anchors).count() == 0
    rows = [(2, 1, [1.0, 0.0]), (2, 1, [1.0, 0.0]), (4, 1, [1.0]), (5, 2, [0.5])]  # a repeated row, shorter vectors
    found = {tuple(r) for r in hard_negatives.hard_negatives(frame(spark, rows), F.col("vec_id") == 2).collect()}
    assert found == {(2, 4, 1, 5, 65536, 32768)}


def test_the_tree_rules_out_far_branches_only():
    rng = np.random.default_rng(5)
    rows = np.concatenate([c + rng.normal(size=(200, 4)) for c in rng.normal(size=(6, 4)) * 30])
    square = (rows * rows).sum(axis=1).max()
    points, tree = on_sphere(rows, square), HyperplaneTree()
    tree.grow(points[::5], 20)
    leaf = tree.place(points)
    gap = distances(points[:50], points)
    inner, outer = np.sort(gap)[:, 2], np.sort(gap)[:, 30]
    reached = tree.reached(points[:50], inner, outer)
    wanted = (gap >= inner[:, None]) & (gap <= outer[:, None])
    assert all(reached[leaf[row], anchor] for anchor, row in zip(*np.nonzero(wanted), strict=True))
    assert reached.mean() < 0.5

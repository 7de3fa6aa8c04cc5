"""Cover trees and hard negatives against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm import hard_negatives
from podium.llm.cover_tree import CoverTree


def clustered(count: int, seed: int = 0) -> np.ndarray:
    """Vectors around a few centres, among them copies and the zero vector."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, 6)) * 2
    points = centres[draw.integers(0, 12, count)] + draw.normal(size=(count, 6)) / 10
    points[: count // 10] = points[0]
    points[-1] = 0
    return points


@pytest.mark.parametrize("high", [math.inf, 900])
def test_tree_finds_the_largest_products(high):
    vectors = np.floor(clustered(3000) * 16)
    ids, labels = np.random.default_rng(1).permutation(3000), np.arange(3000) % 7
    tree = CoverTree.of(ids, labels, vectors)
    assert sorted(tree.ids) == list(range(3000))
    for query in vectors[::97]:
        scores = vectors @ query
        fits = np.flatnonzero((labels != 3) & (scores <= high))
        order = fits[np.lexsort((ids[fits], -scores[fits]))][:5]
        found = tree.search(query, tree.labels != 3, 5, high=high)
        assert list(found[0]) == list(ids[order]) and list(found[1]) == list(scores[order])


def test_search_passes_over_far_nodes():
    tree = CoverTree.of(np.arange(3000), np.zeros(3000, int), np.floor(clustered(3000) * 16))
    read = []

    class Counted(list):
        def __getitem__(self, node):
            read.append(node)
            return super().__getitem__(node)

    tree.below = Counted(tree.below)
    tree.search(tree.vectors[0], np.ones(3000, bool), 5)
    assert len(set(read)) < len(tree.below) / 3


def test_negatives_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    vectors = clustered(500, seed=2)
    rows = [(n, n % 4, vector.tolist(), "clash") for n, vector in enumerate(vectors)]
    odd = [(600, None, [1.0] * 6), (700, 1, None), (800, 1, [math.nan] * 6), (900, 1, [None] * 6), (1000, 1, [1.0]), (None, 1, [1.0] * 6)]
    table = spark.createDataFrame(rows + [(*r, "clash") for r in odd] + rows[:50], "vec_id long, label int, embedding array<double>, block string")
    whole = np.floor(vectors * 256).astype(np.int64)
    expected = []
    for anchor in range(0, 500, 100):
        scores = whole @ whole[anchor]
        order = sorted(range(500), key=lambda n: (-scores[n], n))
        for positive in [n for n in order if n % 4 == anchor % 4 and n != anchor][:5]:
            high = scores[positive]
            negatives = [n for n in order if n % 4 != anchor % 4 and 80 * high <= 100 * scores[n] <= 100 * high][:5]
            expected += [(anchor, positive, k, n, high, scores[n]) for k, n in enumerate(negatives, 1)]
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 100 == 0)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected) and expected
    assert hard_negatives.hard_negatives(table.where("false"), F.lit(True)).count() == 0

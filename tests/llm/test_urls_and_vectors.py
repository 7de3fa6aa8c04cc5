"""Url lists and nearest neighbours, against plain loops on small tables."""

from __future__ import annotations

import numpy as np

from podium.llm.neighbours import nearest_neighbours
from podium.llm.url_filter import judge_urls

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")]


def test_longest_rule_decides(spark):
    expected = {
        "http://www.EXAMPLE.com/en/x?q": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "unlisted"),
        "example.com/en/": ("", "", None, "unlisted"),
        None: ("", "", None, "unlisted"),
    }
    pages = spark.createDataFrame([(url, "clash") for url in expected], "url string, host string")
    found = judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string"), default="unlisted").collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == expected


def test_membership_is_exact_for_many_keys(spark):
    rules = spark.range(3000).selectExpr("concat('h', id, '.org/') AS rule", "'block' AS verdict")
    pages = spark.range(9000).selectExpr("id", "concat('http://h', id, '.org/x') AS url")
    assert judge_urls(pages, rules).where("(verdict = 'block') != (id < 3000)").count() == 0
    assert judge_urls(pages.where("false"), rules).count() == 0


def test_neighbours_equal_all_distances(spark):
    draw = np.random.default_rng(0)
    vectors = {n: draw.normal(size=8).tolist() for n in range(300)}
    vectors |= {n: vectors[0] for n in range(300, 330)}  # many copies of one
    odd = {400: None, 401: [0.0] * 8, 402: [float("nan")] * 8, 403: [None] * 8, 404: [1.0]}
    table = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in sorted(nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    for query in (0, 100, 200, 300):
        order = sorted((float(np.sqrt(((np.array(v) - vectors[query]) ** 2).sum())), n) for n, v in vectors.items() if n != query)
        assert found[query] == [n for _, n in order[:10]]
    assert set(found) == {0, 100, 200, 300}
    assert nearest_neighbours(table.where("false"), table).count() == 0


def test_recall_when_few_cells_are_visited(spark):
    """Vectors around many centres; a twentieth of them is compared."""
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(60, 16))
    vectors = centres[draw.integers(0, 60, 4000)] + draw.normal(size=(4000, 16)) / 8
    rows = [(n, v.tolist(), "clash") for n, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell string")
    found = nearest_neighbours(table, table.where("vec_id % 40 = 0"), gathered=0.05, least_gathered=20).collect()
    hits = 0
    for query in range(0, 4000, 40):
        away = ((vectors - vectors[query]) ** 2).sum(1)
        away[query] = np.inf
        hits += len(set(np.argsort(away)[:10]) & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 1000 and hits >= 900

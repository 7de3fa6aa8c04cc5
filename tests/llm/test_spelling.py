"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from podium.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


def made_up_words() -> Counter:
    """Random words over few letters, so that many are one edit apart."""
    draw = np.random.default_rng(3)
    words = ["".join(draw.choice(list("abé"), draw.integers(6, 9))) for _ in range(400)]
    return Counter({w: int(draw.integers(5, 200)) for w in words} | {"a" * 3000: 5, "a" * 3001: 30})


def found(spark, counts: Counter) -> set[tuple]:
    rows = spark.createDataFrame(list(counts.items()), "word string, times int")
    words = rows.selectExpr("explode(array_repeat(word, times)) AS word", "times AS n")
    return {tuple(r) for r in spelling.spelling_variants(words).collect()}


def test_equals_all_pairs(spark):
    counts = made_up_words()
    assert found(spark, counts) == expected(counts)


def test_long_lists_are_cut(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LIST_WORDS", 3)
    counts = made_up_words()
    assert found(spark, counts) == expected(counts)


def test_forms_lead_to_a_root(spark):
    counts = Counter({"colour": 900, "colouur": 100, "colouuur": 10, "single": 7, "rarely": 4})
    rows = {r[0]: r[1:3] for r in found(spark, counts)}
    assert rows == {
        "colour": (None, "colour"), "colouur": ("colour", "colour"), "colouuur": ("colouur", "colour"), "single": (None, "single"),
    }


def test_words_of_texts(spark):
    texts = ["Häuser, ÀB x1y", None, "", "don't STOP" + "!" * 10_000]
    table = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id long, text string, word string")
    upper = str.maketrans(spelling.UPPER, spelling.LOWER)
    pairs = [(n, w.translate(upper)) for n, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted((r.doc_id, r.word) for r in spelling.word_rows(table).collect()) == sorted(pairs)
    assert spelling.spelling_variants(spelling.word_rows(table.where("false"))).count() == 0

"""The index of text digests, over several deliveries."""

from __future__ import annotations

import hashlib
import re
import uuid

import pytest

from podium.llm.exact_dedup import DigestIndex
from podium.llm.storage import new_folder

TEXTS = ["a b", "a \n\t b", " a b", None, "", "x" * 100_000, "x" * 100_000, "é b", "a b", "é b", "a b"]


@pytest.fixture()
def index(spark):
    return DigestIndex(spark, f"digests_{uuid.uuid4().hex}", new_folder(spark, "digests"), buckets=4)


def delivery(spark, rows):
    return spark.createDataFrame([(n, t, "clash") for n, t in rows], "doc_id long, text string, digest string")


def answers(found):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()), key=str)


def test_equals_a_loop(spark, index):
    groups: dict[str, list[int]] = {}
    for n, text in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(n)
    found = {r.doc_id: r for r in index.add(delivery(spark, enumerate(TEXTS))).collect()}
    assert len(found) == len(TEXTS)
    for text, ids in groups.items():
        for n in ids:
            row = found[n]
            assert (row.keep_id, row.group_size, row.kept) == (ids[0], len(ids), n == ids[0])
            assert row.digest == hashlib.sha256(text.encode()).digest()


def test_later_deliveries_bring_only_new_texts(spark, index):
    first, second = delivery(spark, [(5, "a"), (6, "b")]), delivery(spark, [(1, "a"), (7, "c"), (8, "c")])
    assert answers(index.add(first)) == [(5, 5, 1, True), (6, 6, 1, True)]
    expected = [(1, 5, 1, False), (7, 7, 2, True), (8, 7, 2, False)]
    assert answers(index.add(second)) == expected
    assert answers(index.add(second)) == expected  # taken in again, as after a failure
    assert index.known().count() == 3


def test_the_index_outlives_the_catalog(spark):
    folder = new_folder(spark, "digests")
    old = DigestIndex(spark, f"digests_{uuid.uuid4().hex}", folder, buckets=4)
    old.add(delivery(spark, [(1, "a")]))
    new = DigestIndex(spark, f"digests_{uuid.uuid4().hex}", folder, buckets=4)
    assert answers(new.add(delivery(spark, [(2, "a")]))) == [(2, 1, 1, False)]


def test_repeated_rows_and_missing_ids(spark, index):
    rows = [(3, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b")]
    kept = [r for r in index.add(delivery(spark, rows)).collect() if r.kept]
    assert sorted((r.doc_id, r.group_size) for r in kept if r.doc_id) == [(3, 3)]
    assert len(kept) == 2
    assert index.add(delivery(spark, [])).count() == 0

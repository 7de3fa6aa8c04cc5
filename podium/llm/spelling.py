"""Spelling variants: words that are one edit away from a far more common word.

The vocabulary is cut into sorted lists of words that share their beginning or
their end. Each list is scanned once for every word in it: the rows of the edit
matrix are kept for the part that two neighbours in the list share, and all
words whose shared beginning is already more than one edit away are skipped.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.storage import stored

LEAST_LENGTH = 6
# Longer lists are cut into shorter ones.
LIST_WORDS = 2000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LAST = "\U0010ffff"
PIECE = ["word", "n", "size", "head", "tail", "low", "high"]
FOUND = "word string, n_near long, near_n long, near string"


def word_rows(texts: DataFrame, text_column: str = "text", least_length: int = 1) -> DataFrame:
    """One row for each run of letters (A-Z, a-z, U+00C0 to U+00FF) in a text:
    ``word``, with A-Z lower-cased, beside the text's other columns. Shorter
    runs are left out. A null text has no words."""
    runs = F.regexp_extract_all(text_column, F.lit(f"[A-Za-zÀ-ÿ]{{{least_length},}}"), F.lit(0))
    others = [c for c in texts.columns if c not in (text_column, "word")]
    ascii_only = F.octet_length("word") == F.char_length("word")
    lowered = F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER))
    return texts.select(*others, F.explode(runs).alias("word")).withColumn("word", lowered)


def _cut(pieces: DataFrame) -> DataFrame:
    """Each word once in a list of those with the same beginning, and once in a
    list of those with the same end.

    ``size`` is the length of the longer word of a pair. Words one edit apart
    share the first or the last half of what isn't yet fixed. ``low`` and
    ``high`` bound their common beginning, so a pair counts in one list only.
    """
    half = F.floor((F.col("size") - F.col("head") - F.col("tail")) / 2).cast("int")
    begin = F.struct((F.col("head") + half).alias("head"), "tail", (F.col("head") + half).alias("low"), "high")
    end = F.struct("head", (F.col("tail") + half).alias("tail"), "low", (F.col("head") + half).alias("high"))
    return pieces.select("word", "n", "size", F.explode(F.array(begin, end)).alias("cut")).select("word", "n", "size", "cut.*")


def _lists(words: DataFrame) -> DataFrame:
    """All lists, none with more than LIST_WORDS words but those whose words
    differ in one place only, which the alphabet bounds."""
    length = F.char_length("word")
    sizes = F.explode(F.array(length, length + 1)).alias("size")
    ends = [F.lit(0).alias("head"), F.lit(0).alias("tail"), F.lit(0).alias("low"), F.lit(2**31 - 1).alias("high")]
    key = F.concat_ws("\n", *PIECE[2:], F.expr("left(word, head)"), F.expr("right(word, tail)")).alias("key")
    waiting, done = words.select("word", "n", sizes, *ends), None
    while True:
        pieces = stored(_cut(waiting).select(*PIECE, key), "lists")
        long = stored(pieces.groupBy("key").count().where(F.col("count") > LIST_WORDS), "long-lists")
        divisible = F.col("size") - F.col("head") - F.col("tail") > 1
        short = pieces.join(long, "key", "left_anti").unionByName(pieces.join(long, "key", "left_semi").where(~divisible))
        done = short if done is None else done.unionByName(short)
        if long.isEmpty():
            return done
        waiting = pieces.join(long, "key", "left_semi").where(divisible)


def _next_row(row: tuple, depth: int, letter: str, query: str) -> tuple:
    """The edit matrix one letter further: distances of the word's first
    ``depth`` letters to the query's first depth - 1, depth and depth + 1."""
    before, same, after = row
    end = len(query)
    left = min(before + (letter != query[depth - 2]), same + 1) if 1 < depth <= end + 1 else same + 1
    middle = min(same + (letter != query[depth - 1]), after + 1, left + 1) if depth <= end else 9
    right = min(after + (letter != query[depth]), middle + 1) if depth < end else 9
    return left, middle, right


def one_edit_away(query: str, words: list[str], shared: list[int]) -> Iterator[int]:
    """Places in the sorted ``words`` of those exactly one inserted, deleted or
    replaced code point away; ``shared`` has the length of the beginning that
    each word shares with the one before it."""
    rows, place = [(9, 0, 1)], 0
    while place < len(words):
        word = words[place]
        del rows[shared[place] + 1 :]
        for depth in range(len(rows), len(word) + 1):
            row = _next_row(rows[-1], depth, word[depth - 1], query)
            if min(row) > 1:
                place = bisect_left(words, word[:depth] + LAST, place)
                break
            rows.append(row)
        else:
            beyond = len(query) - len(word) + 1
            if 0 <= beyond <= 2 and rows[len(word)][beyond] == 1:
                yield place
            place += 1


def _common(a: str, b: str) -> int:
    return len(os.path.commonprefix((a, b)))


def _near(rows: list[dict]) -> Iterator[tuple]:
    """For each word of a list, how many are near it and the most common one."""
    head, tail, low, high = (rows[0][c] for c in ("head", "tail", "low", "high"))
    rows = sorted(rows, key=lambda r: r["word"][head : len(r["word"]) - tail])
    words = [r["word"][head : len(r["word"]) - tail] for r in rows]
    shared = [0, *(_common(a, b) for a, b in zip(words, words[1:], strict=False))]
    for row, query in zip(rows, words, strict=True):
        near = [rows[k] for k in one_edit_away(query, words, shared)]
        near = [
            r for r in near
            if low <= _common(r["word"], row["word"]) < high and max(len(r["word"]), len(row["word"])) == row["size"]
        ]
        if near:
            best = min(near, key=lambda r: (-r["n"], r["word"]))
            yield row["word"], len(near), best["n"], best["word"]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    found: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [()] * 4
        types = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "n_near", "near_n", "near"]
        )

    for _, group in groupby(rows, key=lambda r: r["key"]):
        listed = list(group)
        if len(listed) > 1:
            found.extend(_near(listed))
        if len(found) > 10_000:
            yield batch()
            found.clear()
    yield batch()


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where following forms from the word ends."""
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(
            roots.join(further, "root", "left").select(
                "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
            ),
            "roots",
        )
    return roots.select("word", "root")


def spelling_variants(words: DataFrame, word_column: str = "word", least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The vocabulary with the usual form of each word.

    ``words`` has a row for each occurrence. Words of at least LEAST_LENGTH code
    points and ``least_count`` occurrences (n) are returned, with n_near, the
    number of others one edit away; form, the most common of these (ties: the
    first in code-point order) if it is ``ratio`` times as common, else null;
    form_n, its occurrences; and root, where following forms ends, which is the
    word itself if it has none. Nulls and other columns are ignored; no words
    give no rows.
    """
    counted = words.select(F.col(word_column).alias("word")).where(F.char_length("word") >= LEAST_LENGTH)
    vocabulary = stored(counted.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "vocabulary")
    lists = _lists(vocabulary)
    found = lists.repartition("key").sortWithinPartitions("key").mapInArrow(_search, FOUND)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    usual = F.col("n") * ratio <= -F.col("best.order")
    judged = stored(
        vocabulary.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n"),
        ),
        "forms",
    )
    return judged.join(_roots(judged.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

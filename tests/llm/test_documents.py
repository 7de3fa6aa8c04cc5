"""Operators on documents, against plain loops and round trips on small tables."""

from __future__ import annotations

import os
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from podium.llm import fingerprints, jaccard, language, licences, packing, quality, segmentation, token_files
from podium.llm.pieces import PieceEncoder
from podium.llm.shingles import word_hashes
from podium.llm.tokens import TextEncoder

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES = os.path.join(FOLDER, "byte_bpe_50k.json")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")

# Texts made up for the test: near copies, exact copies, odd white space, nulls.
WORDS = [f"w{n}" for n in range(60)]
TEXTS = [
    " ".join(WORDS), " ".join(WORDS[:57] + ["x", "y", "z"]), " ".join(WORDS).upper(), " ".join(WORDS[10:]), " ".join(WORDS[20:]),
    None, "", " \n\t ", "one two", "ONE  two", "one two three four five", "a  b\n\nc  ", "naïve ☃ 中文\r\n", "x" * 5000, " ".join(WORDS * 60),
]


@pytest.fixture()
def documents(spark):
    return spark.createDataFrame([(n, t, "clash") for n, t in enumerate(TEXTS)], "doc_id long, text string, node string")


def empty(documents):
    return documents.where("false")


def test_near_duplicates_equal_all_pairs(documents):
    sets = {}
    for n, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[n] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {n: n for n in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {n: new if r == old else r for n, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(documents).collect()}
    assert found == {n: (len(sets[n]), root[n]) for n in sets}


def test_near_duplicates_of_nothing(documents):
    assert jaccard.near_duplicates(empty(documents)).count() == 0


def test_packing_keeps_every_id_once(documents):
    tokenizer = Tokenizer.from_file(BYTES)
    rows = packing.pack_documents(documents, BYTES, end_id=1, length=64).collect()
    for n, text in enumerate(TEXTS):
        pieces = sorted((r.start, bytes(r.ids), r.doc_tokens) for r in rows if r.doc_id == n)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p[1] for p in pieces), "<u4").tolist() == ids
        assert {p[2] for p in pieces} == {len(ids)}
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for parts in sequences.values():
        ends = np.cumsum([size for _, size in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(empty(documents), BYTES, end_id=1).count() == 0


def test_encoder_equals_the_tokenizer_on_odd_white_space():
    # Made-up texts; one spells out a special token.
    texts = ["a  b", " a", "a ", "\n", "a \nb\u00a0c", "\u2003 x", "it's\tso \u200b", "b \u2003<|endoftext|>c", "a b\n\nc", None, ""]
    tokenizer = Tokenizer.from_file(BYTES)
    found = [ids.tolist() for ids in TextEncoder(BYTES).encode(pa.array(texts))]
    assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_token_files_round_trip(documents):
    tokenizer = Tokenizer.from_file(BYTES)
    files = token_files.write_token_files(documents, BYTES, end_id=2, vocabulary=50_257)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    start = 0
    for n, (text, row) in enumerate(zip(TEXTS, found, strict=True)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (n, start, ids)
        start += len(ids)
    nothing = token_files.write_token_files(empty(documents), BYTES, end_id=2, vocabulary=50_257)
    assert token_files.read_token_files(nothing).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bits_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001).astype(np.uint32)
    assert (token_files.unpack_bits(token_files.pack_bits(ids, bits), bits, len(ids)) == ids).all()


def test_best_segmentations_equal_all(documents):
    encoder = PieceEncoder(PIECES, 4)

    def every(text):
        if not text:
            return [0.0]
        starts = [(encoder._pieces[text[:k]][0], text[k:]) for k in range(1, len(text) + 1) if text[:k] in encoder._pieces]
        return [score + more for score, rest in starts for more in every(rest)]

    for text in ("the cat", "a a", "hello  to"):
        best = sorted(every("▁" + text.replace(" ", "▁")), reverse=True)[:4]
        assert [score for score, _ in encoder.encode(text)] == pytest.approx(best)
    rows = segmentation.segmentations(documents, PIECES).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    assert all(r.decoded == (TEXTS[r.doc_id] or "") for r in rows)


def test_new_words_of_several_texts_are_solved_together(monkeypatch):
    texts = ["the cat sat\non a wooden chair", None, "another unusual sentence, with signs", "über 1212 $$$$ \0 漢字 " + "ab" * 40]
    encoder, searched = PieceEncoder(PIECES, 3), []
    search = encoder._segmentations
    monkeypatch.setattr(encoder, "_segmentations", lambda word: searched.append(word) or search(word))
    list(encoder.encode_all(texts[:3]))
    assert not searched
    list(encoder.encode_all(texts))
    for word, place in encoder._places.items():
        assert list(encoder._solved[place]) == search(word)


def test_forgotten_words_are_solved_again(monkeypatch):
    texts = ["the cat sat on a chair", "another cat sat there", "", "the chair is another one"]
    expected = [[(score, ids.tolist()) for score, ids in ways] for ways in PieceEncoder(PIECES, 2).encode_all(texts)]
    monkeypatch.setattr("podium.llm.pieces.REMEMBERED", 6)
    encoder = PieceEncoder(PIECES, 2)
    for text, ways in zip(texts, expected, strict=True):
        assert [(score, ids.tolist()) for score, ids in encoder.encode(text)] == ways
        assert len(encoder._places) <= 6


def test_fingerprints_survive_shifts(spark):
    draw = np.random.default_rng(1)
    text = " ".join("".join(chr(97 + c) for c in draw.integers(0, 26, 6)) for _ in range(400))
    rows = [(text, "added words " + text), (text, text), (text, text[::-1]), ("", None), (text, "")]
    pairs = spark.createDataFrame(rows, "a string, b string").withColumns({c: fingerprints.fingerprint(c) for c in "ab"})
    near = [row[0] for row in pairs.select(fingerprints.likeness("a", "b")).collect()]
    assert near[0] > 0.9 and near[1:] == [1.0, 0.0, 1.0, 0.0]


# Sentences made up for the test; most of their words are common ones.
SENTENCES = {
    "en": "the house and the garden were quiet when they came back with some bread",
    "de": "das Haus und der Garten waren still als sie mit etwas Brot wieder kamen",
    "fr": "la maison et le jardin étaient calmes quand ils revinrent avec du pain",
    "es": "la casa y el jardín estaban tranquilos cuando volvieron con algo de pan",
}


def mixed(language_, seed):
    words = SENTENCES[language_].split()
    return " ".join(np.random.default_rng(seed).permutation(words))


def test_languages_of_unseen_texts(spark):
    rows = [(n, mixed(name, n), name) for n in range(30) for name in SENTENCES]
    model = language.fit_language_model(spark.createDataFrame([*rows, (0, None, "en"), (0, "x", None)], "id long, text string, lang string"))
    asked = [(mixed(name, 1000), name) for name in SENTENCES] + [(None, "und"), ("", "und"), ("12 + 3", "und")]
    found = spark.createDataFrame(asked, "text string, lang string").select("lang", language.language_of(model)("text").alias("f")).collect()
    assert [row.f.language for row in found] == [row.lang for row in found]
    assert all(0 <= row.f.score <= 1 for row in found)


def most_memory(run):
    """The most bytes that Python objects and arrays held at once."""
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_models_are_fitted_in_little_memory(spark):
    count = 800
    rows = [(mixed(name, n), name) for n in range(count // 4) for name in SENTENCES]
    texts = spark.createDataFrame(rows, "text string, lang string")
    # Wide numbers of all rows once, and little more.
    assert most_memory(lambda: language.fit_language_model(texts)) < 1.7 * 8 * count * language.SIZE
    width = quality.SIZE + quality.BINS * len(quality.RULES) + 1
    assert most_memory(lambda: quality.fit_quality_model(texts)) < 1.7 * 8 * count * width


def test_quality_tells_faulty_texts(spark):
    names = list(SENTENCES)
    good = [mixed(names[n % 4], n).capitalize() + "." for n in range(200)]
    poor = [" ".join(f"{w}$$$ {w}%%%" for w in t.split()) for t in good[:40]] + [t.upper().replace(" ", "!! ") for t in good[:40]]
    texts = spark.createDataFrame([(t,) for t in [*good, *poor, None, " "]], "text string")
    score = quality.quality_of(quality.fit_quality_model(texts))
    kept = [row[0] >= quality.KEEP for row in texts.select(score("text")).collect()]
    assert kept == [True] * len(good) + [False] * (len(poor) + 2)


def test_quality_tells_junk_without_odd_signs(spark):
    # Junk made up for the test: number tables, keyword lists, random letters, one line again and again.
    draw = np.random.default_rng(3)
    names = list(SENTENCES)
    good = ["\n".join(mixed(names[n % 4], 9 * n + k).capitalize() + "." for k in range(4)) for n in range(400)]
    keys = "cheap shoes,red boots,best price,leather bag,winter coat,garden chair,phone case,blue jeans".split(",")
    poor = []
    for n in range(12):
        poor += [
            "\n".join(" ".join(f"{x:.2f}" for x in draw.random(6) * 100) for _ in range(20)),
            ", ".join(draw.choice(keys, 50)),
            " ".join("".join(chr(97 + c) for c in draw.integers(0, 26, draw.integers(3, 9))) for _ in range(80)),
            (mixed("en", n) + ".\n") * 12,
        ]
    texts = spark.createDataFrame([(t,) for t in [*good, *poor]], "text string")
    score = quality.quality_of(quality.fit_quality_model(texts))
    kept = [row[0] >= quality.KEEP for row in texts.select(score("text")).collect()]
    assert kept == [True] * len(good) + [False] * len(poor)


def test_quality_learns_from_every_text(spark):
    texts = spark.createDataFrame([(f"{'common' if n % 2 else 'usual'} x{n} 7",) for n in range(300)] * 2, "text string")
    data = np.frombuffer(b"common usual", np.uint8)
    words, _ = word_hashes(data, np.array([0, len(data)]))
    assert quality.fit_quality_model(texts, sample_rows=20).frequent.tolist() == sorted(words.tolist())

    # Faulty texts made up for the test, most of them outside the few that fit in memory.
    names = list(SENTENCES)
    good = [mixed(names[n % 4], n).capitalize() + "." for n in range(600)]
    poor = [" ".join(f"{w}$$$ {w}%%%" for w in t.split()) for t in good[:150]]
    texts = spark.createDataFrame([(t, t in poor) for t in [*good, *poor]], "text string, poor boolean")

    def loss(sample_rows: int) -> float:
        score = quality.quality_of(quality.fit_quality_model(texts, sample_rows=sample_rows))
        return -sum(np.log(1 - row[0] if row.poor else row[0]) for row in texts.select(score("text"), "poor").collect())

    whole, few = loss(10_000), loss(60)
    assert few < 2 * whole + 1, (whole, few)


def test_licence_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0 (the License)."
    texts = [mixed("en", n) for n in range(300)] + [f"{mixed('en', 1)}\n{notice}\nend", None, "", "my licence to drive"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.licence_notices(documents, licences.fit_licence_model(documents)).collect()
    assert [(r.doc_id, r.line, r.family, r.paragraph) for r in found] == [(300, 1, "apache", notice)]


def test_licence_families_are_told_apart(spark):
    # Notices in their usual words; the licences of the unknown ones are made up.
    notices = {
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "Licensed under CC BY-SA 4.0.": "cc-by-sa",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Licensed under CC BY-ND 4.0.": "cc-by-nd",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
        "it under the terms of the GNU Lesser General Public License as published by": "lgpl",
        "it under the terms of the GNU Affero General Public License as published by": "agpl",
        "it under the terms of the GNU General Public License as published by": "gpl",
        "Permission to use, copy, modify, and/or distribute this software for any purpose": "isc",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "SPDX-License-Identifier: CC0-1.0": "cc0",
        "SPDX-License-Identifier: BSD-2-Clause": "bsd",
        "This work is licensed under the Quiet Garden Public License, version 3.": "unknown",
        "Released under the Breadmaker License.": "unknown",
    }
    texts = [mixed("en", n) for n in range(300)] + list(notices) + ["The film was released under another title.", "a licence to drive"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.licence_notices(documents, licences.fit_licence_model(documents)).collect()
    assert {r.paragraph: r.family for r in found} == notices


def test_wrapped_headers_are_one_notice(spark):
    # The usual file header of a licence in lines of its own, and two others in a row.
    header = (
        "Licensed under the Apache License, Version 2.0 (the License);\nyou may not use this file except in compliance with the License.\n"
        "Unless required by applicable law or agreed to in writing, software\ndistributed under the License is distributed on an AS IS BASIS"
    )
    pair = ["Released under the MIT License.", "SPDX-License-Identifier: MPL-2.0"]
    texts = [mixed("en", n) for n in range(300)] + [f"{mixed('en', 1)}\n\n{header}\n\n{mixed('en', 2)}", "\n".join(pair)]
    documents = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id long, text string, doc string")
    model = licences.fit_licence_model(documents)
    found = [(r.doc_id, r.line, r.family, r.paragraph) for r in licences.licence_notices(documents, model).collect()]
    assert found == [(300, 2, "apache", header), (301, 0, "mit", pair[0]), (301, 1, "mpl", pair[1])]
    assert licences.licence_notices(documents.where("false"), licences.fit_licence_model(documents.where("false"))).count() == 0

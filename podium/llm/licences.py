"""Licence notices in texts, and the licence family of each.

Every line first passes a logistic regression on hashed words and word pairs that
tells notices from other text. Neighbouring lines that pass make up a paragraph,
which ends at a blank line. A second regression, with a class for each family,
one for other licences and one for other text, identifies the paragraph's
licence. Notices of made-up licences that it wasn't fitted on set how sure it
must be of a family; below that, the family is `unknown`. It is `unknown` too if
the paragraph doesn't confirm the family by sharing enough word pairs with one of
its notices. Pairs count by how few families use them, so that a licence's name
outweighs the phrases around it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.features import text_blocks
from podium.llm.linear import class_chances, fit_classes, fit_logistic
from podium.llm.shingles import mix, word_hashes

UNKNOWN = "unknown"
TERMS = {
    "by": "Attribution",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-sa": "Attribution-ShareAlike",
}
# Names and SPDX identifiers of each family.
NAMES = {
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0-or-later", "AGPL-3.0-only", "AGPLv3"),
    "apache": ("Apache License, Version 2.0", "Apache License", "Apache 2.0 license", "Apache-2.0"),
    "artistic": ("Artistic License 2.0", "Artistic-2.0"),
    "boost": ("Boost Software License, Version 1.0", "BSL-1.0"),
    "bsd": (
        "BSD License", "3-Clause BSD License", "2-Clause BSD License", "BSD-style license", "New BSD License", "BSD-3-Clause",
        "BSD-2-Clause", "0BSD",
    ),
    "cc0": ("CC0", "CC0 1.0 Universal", "CC0-1.0", "Creative Commons Zero"),
    "epl": ("Eclipse Public License 2.0", "Eclipse Public License", "EPL-2.0"),
    "eupl": ("European Union Public Licence", "EUPL-1.2"),
    "gfdl": ("GNU Free Documentation License", "GFDL-1.3-or-later"),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL-3.0-or-later", "GPL-2.0-only", "GPLv2", "GPLv3"),
    "isc": ("ISC License", "ISC"),
    "lgpl": (
        "GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPLv3",
    ),
    "mit": ("MIT License", "MIT"),
    "mpl": ("Mozilla Public License, Version 2.0", "Mozilla Public License", "MPL 2.0", "MPL-2.0"),
    "unlicense": ("Unlicense", "The Unlicense"),
    "wtfpl": ("Do What The Fuck You Want To Public License", "WTFPL"),
    "zlib": ("zlib License", "zlib/libpng license", "Zlib"),
    **{
        f"cc-{code}": (
            f"CC {code} 4.0", f"CC {code} license", f"Creative Commons {words} License",
            f"Creative Commons {words} 4.0 International License", f"Creative Commons {words} 3.0 Unported License",
        )
        for code, words in TERMS.items()
    },
}
# How a notice names its licence.
FRAMES = (
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under a {}",
    "This program is distributed under the terms of the {}, version 3",
    "SPDX-License-Identifier: {}",
)
# Sentences of the licences' usual headers.
HEADERS = {
    "agpl": ("you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",),
    "apache": (
        "you may not use this file except in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
    ),
    "boost": ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
        "This software is provided by the copyright holders and contributors as is and any express or implied warranties are disclaimed",
    ),
    "cc0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",),
    "epl": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",),
    "gfdl": ("Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License",),
    "gpl": ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "lgpl": ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The software is provided as is, without warranty of any kind, express or implied",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
    ),
    "unlicense": ("This is free and unencumbered software released into the public domain",),
    "zlib": (
        "This software is provided 'as-is', without any express or implied warranty",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    ),
}
NOTICES = {
    family: (*(frame.format(name) for name in names for frame in FRAMES), *HEADERS.get(family, ()))
    for family, names in NAMES.items()
}
# Sentences made up to use the words of notices without being one.
NEAR_MISSES = (
    "The film was released under another title",
    "She got her driving licence in {}",
    "The terms of the {} were published under his own name",
    "All copies of the {} were distributed by hand",
    "You can use this {} for any purpose at home",
    "The work is available in {} under the table",
    "Permission to enter the {} is granted by the owner",
    "a {} without a licence",
    "The software of the {} was changed by general agreement",
    "a public {} covered by snow",
    "his licence to {}",
    "my {} licence",
    "our {} was sold under licence",
    "he has a licence for the {}",
    "all rights to the {} were reserved",
    "the terms of use of the {} are published here",
)
SIZE = 1 << 12
# Changed forms of each notice that the model learns.
VARIANTS = 2
# Words in a line of a licence's header, about.
LINE_WORDS = 12
# Notices of made-up licences, for those that have no family here; half of them
# are held back to set how sure of a family the model must be.
MADE_UP = 400
# Paragraphs of the corpus that stand for all that is no notice, about.
SAMPLE_ROWS = 1000
LEAST_LIKELIHOOD = 0.5
LEAST_OVERLAP = 0.6
# Weight that the shared pairs must have; a pair that only one family uses has 1.
LEAST_SHARED = 0.5

_WORDS = np.full(256, 32, np.uint8)
_WORDS[128:] = np.arange(128, 256)
_WORDS[[c for c in range(128) if chr(c).isalnum()]] = [c for c in range(128) if chr(c).isalnum()]


def _lines(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the lines of several texts begin, and the end."""
    return np.union1d(bounds, np.flatnonzero(data == 10) + 1)


def _grams(data: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, pairs with the word before (0 for a line's first word), and where
    each line's words begin."""
    words, starts = word_hashes(_WORDS[data], lines)
    cuts = np.searchsorted(starts, lines)
    pairs = np.zeros_like(words)
    pairs[1:] = mix(words[:-1] * np.uint64(3) + words[1:])
    pairs[cuts[:-1][cuts[:-1] < len(words)]] = 0
    return words, pairs, cuts


def _line_sets(lines: list[str]) -> Iterator[np.ndarray]:
    """The distinct word pairs of each line."""
    for line in lines:
        data = np.frombuffer(line.encode(), np.uint8)
        yield np.unique(_grams(data, np.array([0, len(data)]))[1][1:])


def _vectors(lines: list[str], once: bool = False) -> np.ndarray:
    """Hashed words and pairs of each line, each counted ``once`` or as often as
    it stands there."""
    rows = np.zeros((len(lines), SIZE), np.float32)
    for row, line in zip(rows, lines, strict=True):
        data = np.frombuffer(line.encode(), np.uint8)
        words, pairs, _ = _grams(data, np.array([0, len(data)]))
        grams = np.unique(np.concatenate((words, pairs))) if once else np.concatenate((words, pairs))
        np.add.at(row, (grams % np.uint64(SIZE)).astype(int), 1 / np.sqrt(max(len(grams), 1)))
    return rows


def _naming_words() -> set[str]:
    """Words that the notices of a single family use, its name as a rule."""
    used = Counter(word for lines in NOTICES.values() for word in set(" ".join(lines).split()))
    return {word for word, families in used.items() if families == 1}


def _variants(notice: str, naming: set[str], others: np.ndarray, draw: np.random.Generator) -> Iterator[str]:
    """The notice as people change it: broken into lines if it is long, words
    missing (but for ``naming`` ones), other words around it. Long ones have
    more forms."""
    words = notice.split()
    for _ in range(VARIANTS * max(len(words) // LINE_WORDS * 4, 1)):
        start = int(draw.integers(0, max(len(words) - LINE_WORDS, 0) + 1))
        part = words[start : start + LINE_WORDS] if draw.random() < 0.5 else words
        kept = [w for w in part if w in naming or draw.random() > 0.1]
        around = draw.choice(others, 8).tolist() if len(others) else []
        cut = int(draw.integers(0, 5))
        yield " ".join(around[:cut] + kept + around[cut : cut + int(draw.integers(0, 4))])


class Templates:
    """The notices' word pairs, weighted by how few families use each."""

    def __init__(self, notices: dict[str, tuple[str, ...]]) -> None:
        self.families = np.array([name for name, lines in notices.items() for _ in lines])
        sets = [pairs for lines in notices.values() for pairs in _line_sets(list(lines))]
        self.pairs = np.unique(np.concatenate(sets))
        used = np.stack([np.isin(self.pairs, pairs) for pairs in sets], axis=1)
        self.weights = 1 / sum(used[:, self.families == name].any(1).astype(float) for name in notices)
        self.shares = used * self.weights[:, None]

    def confirm(self, own: np.ndarray, family: str) -> bool:
        """Whether the distinct pairs of a paragraph are like a notice of the family."""
        at = np.minimum(np.searchsorted(self.pairs, own), len(self.pairs) - 1)
        at = at[self.pairs[at] == own]
        theirs = self.shares[:, self.families == family]
        shared = theirs[at].sum(0)
        whole = self.weights[at].sum() + len(own) - len(at)
        least = LEAST_OVERLAP * np.minimum(theirs.sum(0), whole)
        return bool(np.any((shared >= LEAST_SHARED) & (shared >= least)))


@dataclass
class LicenceModel:
    """``weights`` tell notices from other text, from a likelihood of ``least``
    on; ``classes`` are the families, then other licences, then other text.

    Held-back notices of made-up licences set the last two: of a hundred, one at
    most is more likely than ``sure`` to be of a family that its words confirm,
    and one is more likely than ``doubt`` to be other text."""

    templates: Templates
    weights: np.ndarray
    least: float
    families: list[str]
    classes: np.ndarray
    sure: float
    doubt: float

    def family(self, paragraph: str) -> tuple[str | None, float]:
        """Family and its likelihood; None for a paragraph that is no notice."""
        chances = class_chances(_vectors([paragraph], once=True) @ self.classes)[0]
        best = int(chances[:-2].argmax())
        own = next(_line_sets([paragraph]))
        if chances[-1] < 0.5 and chances[best] > max(self.sure, chances[-2]) and self.templates.confirm(own, self.families[best]):
            return self.families[best], float(chances[best])
        return UNKNOWN if chances[-1] <= self.doubt else None, float(1 - chances[-1])

    def paragraphs(self, lines: list[tuple[int, str]]) -> Iterator[tuple[int, str, float, str]]:
        """(line, family, likelihood, paragraph) of each notice among the lines
        that passed, given with their numbers. A line that names another family
        than those before it begins a notice of its own."""
        held: tuple[int, str, float, str] | None = None
        last = -2
        for number, line in lines:
            family, likelihood = self.family(line)
            if held and number == last + 1:
                whole = f"{held[3]}\n{line}"
                joined, chance = self.family(whole)
                if joined and (joined == held[1] or held[1] == UNKNOWN) and family in (UNKNOWN, joined):
                    held, last = (held[0], joined, chance, whole), number
                    continue
            if family:
                if held:
                    yield held
                held, last = (number, family, likelihood, line), number
        if held:
            yield held

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, str, float, str]]:
        """(text, line from 0, family, likelihood, paragraph) of each notice."""
        before = 0
        for data, bounds in text_blocks(texts):
            lines = _lines(data, bounds)
            words, pairs, cuts = _grams(data, lines)
            full = np.flatnonzero(cuts[1:] > cuts[:-1])
            passed: dict[int, list[tuple[int, str]]] = {}
            if len(full):
                sums = sum(np.add.reduceat(self.weights[(g % np.uint64(SIZE)).astype(np.int32)], cuts[full]) for g in (words, pairs))
                scores = 1 / (1 + np.exp(-np.clip(sums / np.sqrt(2 * (cuts[full + 1] - cuts[full])), -30, 30)))
                for line in full[scores >= self.least]:
                    text = int(np.searchsorted(bounds, lines[line], "right")) - 1
                    number = int(line - np.searchsorted(lines, bounds[text]))
                    content = data[lines[line] : lines[line + 1]].tobytes().decode(errors="replace").rstrip("\n")
                    passed.setdefault(text, []).append((number, content))
            for text, found in passed.items():
                for notice in self.paragraphs(found):
                    yield before + text, *notice
            before += len(bounds) - 1


def _fitted(others: list[str]) -> LicenceModel:
    templates = Templates(NOTICES)
    others = [x for x, pairs in zip(others, _line_sets(others), strict=True) if np.isin(pairs, templates.pairs).sum() * 2 <= len(pairs)]
    draw = np.random.default_rng(0)
    around = np.unique([w for x in others for w in x.split()])
    around = draw.permutation(around)[: 10 * SAMPLE_ROWS] if len(around) else np.array(["thing"])
    families, naming = list(NOTICES), _naming_words()

    def made_up(n: int) -> str:
        name = " ".join(draw.choice(around, int(draw.integers(1, 4))).tolist())
        return FRAMES[n % len(FRAMES)].format(f"{name} {('License', 'Public License', 'Licence', 'License 2.0')[n % 4]}")

    unlisted = [made_up(n) for n in range(MADE_UP)]
    others += [x.format(draw.choice(around)) for x in NEAR_MISSES for _ in range(VARIANTS * 5)]
    labelled = [(notice, k) for k, name in enumerate(families) for notice in NOTICES[name]]
    labelled += [(notice, len(families)) for notice in unlisted[::2]]
    labelled = [(x, k) for notice, k in labelled for x in (notice, *_variants(notice, naming, around, draw))]
    vectors = _vectors([*(x for x, _ in labelled), *others])
    labels = np.array([*(k for _, k in labelled), *[len(families) + 1] * len(others)])

    weights = fit_logistic(vectors, labels <= len(families), 1e-5)
    chances = 1 / (1 + np.exp(-(vectors[len(labelled) :] @ weights)))
    least = max(LEAST_LIKELIHOOD, float(np.quantile(chances, 0.999)))
    classes = fit_classes(_vectors([*(x for x, _ in labelled), *others], once=True), labels, len(families) + 2)
    held_back = class_chances(_vectors(unlisted[1::2], once=True) @ classes)
    taken = [
        row.max() * templates.confirm(own, families[int(row.argmax())])
        for row, own in zip(held_back[:, :-2], _line_sets(unlisted[1::2]), strict=True)
    ]
    sure, doubt = (float(np.quantile(x, 0.99)) for x in (taken, held_back[:, -1]))
    return LicenceModel(templates, weights.astype(np.float32), least, families, classes, sure, min(doubt, 0.5))


def fit_licence_model(documents: DataFrame, text_column: str = "text", sample_rows: int = SAMPLE_ROWS) -> LicenceModel:
    """Fit on the notices and on one line of each of ``sample_rows`` distinct texts."""
    texts = documents.select(F.col(text_column).alias("text")).where("text IS NOT NULL")
    lines = F.split("text", "\n")
    line = F.element_at(lines, (F.pmod(F.xxhash64("text", F.lit(1)), F.size(lines)) + 1).cast("int"))
    drawn = texts.select(F.xxhash64("text").alias("order"), line.alias("line")).groupBy("order").agg(F.min("line").alias("line"))
    return _fitted(sorted(row.line for row in drawn.orderBy("order").limit(sample_rows).collect()))


def _notices(model: LicenceModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(model.find(batch.column(1)))
            text, line, family, likelihood, paragraph = zip(*found, strict=True) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text, pa.int64())), pa.array(line, pa.int32()), pa.array(family, pa.string()),
                 pa.array(likelihood, pa.float64()), pa.array(paragraph, pa.string())],
                ["doc", "line", "family", "likelihood", "paragraph"],
            )

    return run


def licence_notices(documents: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per notice: the document's id, first line (from 0), family
    (`unknown` for a licence that isn't listed), likelihood and the whole
    paragraph. Texts without a notice, null and empty ones give no row, as does an
    empty table. Repeated rows are scanned one by one; other columns are ignored."""
    docs = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text"))
    return docs.mapInArrow(
        _notices(model), "doc long, line int, family string, likelihood double, paragraph string"
    ).withColumnRenamed("doc", id_column)

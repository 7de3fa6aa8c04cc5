"""Language identification in two steps.

Support vector machines first tell language families apart, then the languages
of the chosen family, one against one at both steps. They see character n-grams
of letters; digits, signs and white space count as one separator.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.features import ngram_vectors, packed, sorted_vectors
from podium.llm.linear import fit_svm

UNKNOWN = "und"
SIZE = 1 << 12
LONGEST = 3
# Rows of each language that the model is fitted on, about.
ROWS_PER_LANGUAGE = 600
# Lengths that are told apart, as powers of two of different n-grams.
LENGTHS = SIZE.bit_length()
# Held-out texts of a length that a bound for it needs, the share of them that
# may lie beyond it, and how far beyond them a text may still lie.
LEAST_HELD_OUT = 20
STRAYS = 0.002
MARGIN = 0.05
# Families by ISO 639-1 code; a language that isn't named is its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]


@dataclass
class OneAgainstOne:
    """Linear machines for each pair of names."""

    names: list[str]
    weights: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(cls, vectors: np.ndarray, labels: Sequence[str]) -> OneAgainstOne:
        names, labels = sorted(set(labels)), np.array(labels)
        weights = {}
        for i, j in combinations(range(len(names)), 2):
            rows = (labels == names[i]) | (labels == names[j])
            weights[i, j] = fit_svm(vectors[rows], labels[rows] == names[i])
        return cls(names, weights)

    def predict(self, vector: np.ndarray) -> tuple[str, float]:
        """The name that wins most pairs, and how clearly it wins them."""
        wins = np.zeros(len(self.names))
        for (i, j), weights in self.weights.items():
            chance = 1 / (1 + np.exp(-4 * float(vector @ weights)))
            wins[i] += chance
            wins[j] += 1 - chance
        best = int(np.argmax(wins))
        return self.names[best], float(wins[best]) / max(len(self.names) - 1, 1) if self.weights else 1.0


@dataclass
class Profiles:
    """Mean vectors of the languages, and how near to one of them a text of some
    length must be. The number of different n-grams stands for the length."""

    means: np.ndarray
    least: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, labels: Sequence[str]) -> Profiles:
        """Every fifth row is held out, to see how near clean texts are."""
        labels, held_out = np.array(labels), np.arange(len(vectors)) % 5 == 0
        rows = [(labels == name) & ~held_out for name in sorted(set(labels.tolist()))]
        profiles = cls(np.array([vectors[x].astype(np.float64).mean(0) for x in rows if x.any()]).reshape(-1, SIZE), np.zeros(LENGTHS))
        near, lengths = profiles.nearness(vectors[held_out].astype(np.float64))
        for length in range(LENGTHS):
            found = near[lengths == length]
            if len(found) >= LEAST_HELD_OUT:
                profiles.least[length] = np.quantile(found, STRAYS) - MARGIN
        # Longer texts are nearer, so they must be as near as shorter ones at least.
        profiles.least = np.maximum.accumulate(profiles.least)
        return profiles

    def nearness(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's likeness (0 to 1) to the nearest language, and its length."""
        lengths = np.log2(np.maximum((vectors > 0).sum(1), 1)).astype(int)
        if not len(self.means):
            return np.ones(len(vectors)), lengths
        return (vectors @ (self.means / np.linalg.norm(self.means, axis=1, keepdims=True)).T).max(1), lengths

    def cover(self, vectors: np.ndarray) -> np.ndarray:
        """Whether each row is as near to a language as its length asks for."""
        near, lengths = self.nearness(vectors)
        return near >= self.least[lengths]


@dataclass
class LanguageModel:
    families: OneAgainstOne
    languages: dict[str, OneAgainstOne]
    profiles: Profiles

    def predict(self, texts: pa.Array) -> Iterator[tuple[str, float]]:
        """Language and score (0 to 1) of each text."""
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
        for known, vector in zip(lettered, ngram_vectors(texts, _LETTERS, LONGEST, SIZE), strict=True):
            if known and self.families.names:
                family, sure = self.families.predict(vector)
                name, score = self.languages[family].predict(vector)
                yield name, sure * score
            else:
                yield UNKNOWN, 0.0


def _family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [packed(v.astype(np.float16)) for v in ngram_vectors(batch.column(1), _LETTERS, LONGEST, SIZE)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["language", "vector"])


def fit_language_model(
    labelled: DataFrame, text_column: str = "text", language_column: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Fit on about ``rows_per_language`` rows of each language, chosen by the
    text's hash. Rows without text or language are left out; without any
    rows, the model knows no language."""
    rows = labelled.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).dropna()
    counts = dict(rows.groupBy("language").count().collect())
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col("language") == language, rows_per_language / count).otherwise(share)
    sample = (
        rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
        .mapInArrow(_vectors, "language string, vector binary").toArrow()
    )
    # They stay as small as they came; each fit widens only the rows that it needs.
    vectors, labels = sorted_vectors(sample, np.float16, SIZE, np.float16)
    families = np.array([_family(x) for x in labels])
    return LanguageModel(
        OneAgainstOne.fit(vectors, families.tolist()),
        {f: OneAgainstOne.fit(vectors[families == f], [x for x in labels if _family(x) == f]) for f in set(families.tolist())},
        Profiles.fit(vectors, labels),
    )


def language_of(model: LanguageModel) -> Callable[[Column | str], Column]:
    """A function that makes, of a text column, a struct of ``language`` (`und`
    for a text that is null or has no letter) and ``score``."""

    @F.arrow_udf("language string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores = zip(*model.predict(texts), strict=True) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return predicted


def in_known_language(model: LanguageModel) -> Callable[[Column | str], Column]:
    """A function that tells, of a text column, whether each text has letters and
    is about as near to a learned language as labelled texts of its length are."""

    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
        vectors = ngram_vectors(texts, _LETTERS, LONGEST, SIZE)
        return pa.array([x and bool(model.profiles.cover(v[None])[0]) for x, v in zip(lettered, vectors, strict=True)], pa.bool_())

    return known

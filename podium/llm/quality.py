"""Text quality learned without labels.

Simple rules vote on each text. Each looks for one fault and calls the text poor
or has no opinion; one more calls it fine if no fault is near. As rules overlap,
expectation-maximisation finds from all texts' votes how far each rule can be
trusted, and how likely each pattern of votes means a poor text. These
likelihoods are the labels of a linear scorer on hashed features, which also
sees what lies between the rules.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.features import ngram_vectors, packed, small_batches, sorted_vectors, text_blocks
from podium.llm.linear import fit_logistic, logistic_excess
from podium.llm.shingles import mix, run_hashes, word_hashes
from podium.llm.storage import stored

# Each rule's measure, up to where no fault is near and from where it is poor.
RULES = {
    "signs": (0.04, 0.05),  # share of characters that are rare signs
    "capitals": (0.4, 0.5),  # share of ASCII letters that are upper case
    "repeats": (0.06, 0.08),  # share of words that equal the one before
    "columns": (0.02, 0.03),  # vertical bars by character
    "shouts": (0.02, 0.03),  # exclamation marks by character
    "sameness": (0.7, 0.75),  # share of words seen before, by the text's length
    "digits": (0.3, 0.35),  # share of characters that are digits
    "strangers": (0.8, 0.88),  # share of words that aren't frequent in the corpus
    "commas": (0.25, 0.35),  # commas by word
    "endless": (0.3, 0.4),  # share of words that sentence ends are missing for
    "lengths": (0.3, 0.5),  # share of words of one byte or of more than 20
    "lines": (0.35, 0.5),  # share of lines seen before
    "phrases": (0.35, 0.5),  # share of runs of three words seen before
}
ABSTAIN = 2
# Characters added to every text's length, so that one sign doesn't condemn a
# short text.
LENIENCE = 20
# Words up to the end of a long sentence.
SENTENCE = 60
SIZE = 1 << 11
LONGEST = 3
BINS = 16
# Texts below this quality are clearly poor; above it, doubt is in their favour.
KEEP = 0.1
# Texts, about, whose features are held in memory while the scorer is fitted.
SAMPLE_ROWS = 4000
# Words that are counted together in a task before their counts are passed on.
BLOCK_WORDS = 1 << 20
# Frequent words at most, and the least share of texts that hold each.
FREQUENT_WORDS = 5000
LEAST_TEXTS = 0.001

_KINDS = np.arange(256, dtype=np.uint8)
_KINDS[128:] = ord("a")
_KINDS[[*range(48, 58)]] = ord("0")
_KINDS[[*range(65, 91)]] = ord("A")
_KINDS[[*range(97, 123)]] = ord("a")
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".?!"]] = True
_COMMON = np.zeros(256, bool)
_COMMON[[ord(c) for c in " \t\r\n.,;:!?'\"()-|0aA"]] = True


@dataclass
class QualityModel:
    """Weights of the scorer, and sorted hashes of the corpus's frequent words."""

    weights: np.ndarray
    frequent: np.ndarray


def _seen(values: np.ndarray) -> float:
    """Share of values that repeat another."""
    return 1 - len(np.unique(values)) / max(len(values), 1) if len(values) else 0.0


def measures(texts: pa.Array, frequent: np.ndarray) -> Iterator[np.ndarray]:
    """The rules' measures of each text, from 0 to 1. ``frequent`` holds the
    sorted hashes of the corpus's frequent words."""
    for data, bounds in text_blocks(texts):
        kinds = _KINDS[data]
        marks = (
            ~_COMMON[kinds], kinds == 65, (kinds == 65) | ((data > 96) & (data < 123)), data == 124, data == 33, kinds == 48,
            data == 44, _ENDS[data],
        )
        signs, capitals, letters, bars, shouts, digits, commas, ends = (np.diff(np.concatenate(([0], np.cumsum(m)))[bounds]) for m in marks)
        chars = np.diff(bounds) + LENIENCE
        words, starts = word_hashes(data, bounds)
        cuts = np.searchsorted(starts, bounds)
        same = np.concatenate(([False], words[1:] == words[:-1]))
        known = frequent[np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)] == words if len(frequent) else np.ones(len(words), bool)
        room = np.diff(np.append(starts, len(data)))
        odd = (room <= 2) | (room > 21)
        strange, odd = (np.diff(np.concatenate(([0], np.cumsum(m)))[cuts]) for m in (~known, odd))
        firsts = np.unique(np.searchsorted(starts, np.union1d(bounds, np.flatnonzero(data == 10) + 1)))
        lines = run_hashes(words, firsts[:-1], firsts[1:])
        line_cuts = np.searchsorted(firsts, cuts)
        runs = mix(words[:-2] * np.uint64(3) + mix(words[1:-1] * np.uint64(3) + words[2:]))
        for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            count = max(b - a, 1)
            more = count + LENIENCE / 4
            yield np.array([
                signs[n] / chars[n], capitals[n] / (letters[n] + LENIENCE), same[a + 1 : b].sum() / more,
                bars[n] / chars[n], shouts[n] / chars[n], (_seen(words[a:b]) if count > 1 else 0.0) / (1 + np.log10(count) / 5),
                digits[n] / chars[n], strange[n] / more, min(commas[n] / more, 1.0), max(1 - (ends[n] + 1) * SENTENCE / count, 0.0),
                odd[n] / more, _seen(lines[line_cuts[n] : line_cuts[n + 1]]), _seen(runs[a : max(b - 2, a)]),
            ])


def _votes(found: np.ndarray) -> int:
    """All votes as digits of base 3: 0 fine, 1 poor, 2 no opinion."""
    fine, poor = np.array(list(RULES.values())).T
    code = 0 if (found <= fine).all() else ABSTAIN
    for vote in np.where(found >= poor, 1, ABSTAIN).tolist():
        code = code * 3 + vote
    return code


def _features(texts: pa.Array, found: list[np.ndarray]) -> np.ndarray:
    """Hashed n-grams of character kinds, each measure's bin, and a constant."""
    rows = np.zeros((len(found), SIZE + BINS * len(RULES) + 1), np.float32)
    for row, vector, values in zip(rows, ngram_vectors(texts, _KINDS, LONGEST, SIZE), found, strict=True):
        row[:SIZE] = vector
        bins = np.minimum(np.sqrt(values) * BINS, BINS - 1).astype(int)
        row[SIZE + np.arange(len(RULES)) * BINS + bins] = 0.5
        row[-1] = 0.5
    return rows


def poor_likelihoods(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """For each pattern of votes (rows of 0, 1 and 2), seen ``counts`` times,
    the likelihood that it means a poor text."""
    poor = ((votes == 1).sum(1) > 0) * 0.8 + 0.1
    for _ in range(rounds):
        log = np.zeros((2, len(votes)))
        for side, weight in enumerate((counts * (1 - poor), counts * poor)):
            log[side] = np.log(weight.sum() + 1) - np.log(counts.sum() + 2)
            for rule in votes.T:
                chance = np.array([weight[rule == v].sum() for v in range(3)]) + 0.1
                log[side] += np.log(chance / chance.sum())[rule]
        poor = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return poor


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the words that begin with a letter, and how many texts hold
    each; the null word stands for the texts themselves."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        words, found = np.unique(np.concatenate(held), return_counts=True)
        columns = [pa.array([*words.view(np.int64), None], pa.int64()), pa.array(np.append(found, len(held)))]
        return pa.RecordBatch.from_arrays(columns, ["word", "found"])

    held: list[np.ndarray] = []
    size = 0
    for batch in batches:
        for data, bounds in text_blocks(batch.column(0)):
            words, starts = word_hashes(data, bounds)
            lettered, cuts = np.isin(_KINDS[data[starts]], (65, 97)), np.searchsorted(starts, bounds)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                held.append(np.unique(words[a:b][lettered[a:b]]))
                size += len(held[-1])
            if size > BLOCK_WORDS:
                yield counted(held)
                held, size = [], 0
    if held:
        yield counted(held)


def frequent_words(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that most distinct texts hold."""
    counted = texts.distinct().mapInArrow(_words, "word long, found long").groupBy("word").agg(F.sum("found").alias("found"))
    # No word is in more texts than there are, so their number comes first.
    found = counted.orderBy(F.desc("found"), F.asc_nulls_first("word")).limit(FREQUENT_WORDS + 1).toArrow()
    if not len(found):
        return np.zeros(0, np.uint64)
    words, counts = found.column(0)[1:].to_numpy(), found.column(1).to_numpy()
    return np.sort(words[counts[1:] >= max(LEAST_TEXTS * counts[0], 2)].view(np.uint64))


def _survey(share: float, frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, chosen = batch.column(0), np.flatnonzero(batch.column(1).to_numpy() < share * 1_000_000)
            found = list(measures(texts, frequent))
            vectors = [None] * len(found)
            for n, row in zip(chosen, _features(texts.take(pa.array(chosen)), [found[n] for n in chosen]), strict=True):
                vectors[n] = packed(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_votes(x) for x in found], pa.int32()), pa.array(vectors, pa.binary())], ["votes", "vector"]
            )

    return run


def _slopes(
    weights: np.ndarray, frequent: np.ndarray, likelihood: dict[int, float]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The scorer's gradient at ``weights``, summed over a task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(weights))
        for batch in small_batches(batches):
            found = list(measures(batch.column(0), frequent))
            x = _features(batch.column(0), found)
            total += logistic_excess(x @ weights, np.array([likelihood[_votes(v)] for v in found])) @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "slope"])

    return run


def fit_quality_model(documents: DataFrame, text_column: str = "text", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Find the frequent words and the scorer's weights from all texts. Nulls count as empty.

    The scorer is first fitted on about ``sample_rows`` texts, chosen by their
    hash. The gradient over all texts at these weights then corrects the fit.
    """
    texts = documents.select(F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    rows = documents.count()
    share = sample_rows / max(rows, 1)
    frequent = frequent_words(texts)
    surveyed = stored(
        texts.select("text", F.pmod(F.xxhash64("text"), F.lit(1_000_000)).alias("draw"))
        .mapInArrow(_survey(share, frequent), "votes int, vector binary"),
        "votes",
    )
    patterns = surveyed.groupBy("votes").count().orderBy("votes").collect()
    codes, counts = np.array([tuple(row) for row in patterns], np.int64).reshape(-1, 2).T
    digits = codes[:, None] // 3 ** np.arange(len(RULES) + 1)[::-1] % 3
    likelihood = dict(zip(codes.tolist(), poor_likelihoods(digits, counts), strict=True))
    sample = surveyed.where("vector is not null").toArrow()
    size = SIZE + BINS * len(RULES) + 1
    if not len(sample):
        return QualityModel(np.zeros(size), frequent)
    x, votes = sorted_vectors(sample, np.float32, size, np.float64)
    labels = np.array([likelihood[v] for v in votes])
    weights = fit_logistic(x, labels)
    if len(x) < rows:
        slopes = texts.mapInArrow(_slopes(weights, frequent, likelihood), "cell long, slope double")
        summed = slopes.groupBy("cell").agg(F.sum("slope").alias("slope")).toArrow().sort_by("cell")
        # Rounded, as the order in which tasks are summed isn't fixed.
        tilt = np.round(summed.column(1).to_numpy() / rows - logistic_excess(x @ weights, labels) @ x / len(x), 9)
        weights = fit_logistic(x, labels, tilt=tilt)
    return QualityModel(weights, frequent)


def quality_of(model: QualityModel) -> Callable[[Column | str], Column]:
    """A function that makes, of a text column, its quality from 0 (poor) to 1.
    A text that is null or has no words gets 0."""

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        scores = []
        for start in range(0, len(texts), 1000):
            part = texts.slice(start, 1000)
            rows = _features(part, list(measures(part, model.frequent)))
            good = 1 / (1 + np.exp(np.clip(rows @ model.weights, -30, 30)))
            blank = np.array([not (t and t.strip()) for t in part.to_pylist()])
            scores += np.where(blank, 0.0, good).tolist()
        return pa.array(scores, pa.float64())

    return quality

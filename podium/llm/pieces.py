"""Several best segmentations of texts into the pieces of a SentencePiece model.

A forward pass over a word's lattice of pieces gives the best score up to each
character. A* search from the end, with these scores as its exact estimate of
what is left, then yields segmentations from best to worst. No piece spans the
start of a word, so words are solved on their own, once each, and a text's best
segmentations combine those of its words. The new words of several texts are
first solved together, which takes far less time; the search is left with the
words that this doesn't settle.
"""

from __future__ import annotations

import functools
import heapq
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from podium.llm.lattice import WordLattice

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
REMEMBERED = 300_000


def _words(text: str) -> list[str]:
    """The text's words, each with the spaces before it."""
    return WORD.findall(SPACE + text.replace("\0", "�").replace(SPACE, "\0").replace(" ", SPACE))


class PieceEncoder:
    """Encodes and decodes with the pieces and scores of one model file.

    Characters that no piece holds are written as byte pieces, as is a `▁` that
    the text itself holds; these cost more than any other piece.
    """

    def __init__(self, model_path: str, best: int) -> None:
        model = SentencePieceProcessor(model_file=model_path)
        self._best = best
        texts = [model.id_to_piece(n) for n in range(len(model))]
        self._bytes = {int(texts[n][1:-1], 16): n for n in range(len(model)) if model.is_byte(n)}
        usable = [
            n for n in range(len(model))
            if not (model.is_byte(n) or model.is_control(n) or model.is_unknown(n) or model.is_unused(n))
            and SPACE not in texts[n].lstrip(SPACE)
        ]
        self._pieces = {texts[n]: (model.get_score(n), n) for n in usable}
        self._byte_score = min(score for score, _ in self._pieces.values()) - 1
        # The pieces, and None for what only begins one.
        self._begun = dict.fromkeys(text[:k] for text in self._pieces for k in range(1, len(text)))
        self._begun |= {text: (score, (n,)) for text, (score, n) in self._pieces.items()}
        single = {chr(b): (self._byte_score, (self._bytes[b],)) for b in range(1, 128) if not self._begun.get(chr(b))}
        self._lattice = WordLattice(self._begun | single, best)
        written = [text.replace(SPACE, " ").encode() for text in texts]
        for value, n in self._bytes.items():
            written[n] = bytes([value])
        self._written = pa.array(written, pa.binary())
        self._forget()

    def _forget(self) -> None:
        """Of each word seen: its place in the lists, its segmentations, the best
        score, and what the second best loses."""
        self._places: dict[str, int] = {}
        self._solved: list[tuple[tuple[float, bytes], ...]] = []
        self._scores, self._losses = array("d"), array("d")

    def _segmentations(self, word: str) -> list[tuple[float, bytes]]:
        """The word's best segmentations: score and ids, best first."""
        size, begun = len(word), self._begun.get
        best = [0.0] + [-np.inf] * size
        edges: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
        for start, letter in enumerate(word):
            before = best[start]
            if not begun(letter):
                ids = tuple(self._bytes[b] for b in (SPACE if letter == "\0" else letter).encode(errors="replace"))
                edges[start + 1].append((start, self._byte_score * len(ids), ids))
                best[start + 1] = max(best[start + 1], before + self._byte_score * len(ids))
            for end in range(start + 1, size + 1):
                found = begun(word[start:end], False)
                if found:
                    score, ids = found
                    edges[end].append((start, score, ids))
                    if before + score > best[end]:
                        best[end] = before + score
                elif found is False:
                    break
        most = self._best
        # What a way from the end loses against the best one is known at each
        # step. No place is passed more often than ways are asked for. The ids
        # so far are linked pairs, so that a step costs the same in long words.
        agenda, solved, passed, steps = [(0.0, size, 0, None)], [], [0] * (size + 1), 0
        while agenda and len(solved) < most:
            lost, end, _, ids = heapq.heappop(agenda)
            if passed[end] == most:
                continue
            passed[end] += 1
            top = best[end]
            if not end:
                joined: list[int] = []
                while ids:
                    own, ids = ids
                    joined += own
                solved.append((best[size] - lost, np.array(joined, "<u4").tobytes()))
            for start, score, own in edges[end]:
                steps += 1
                heapq.heappush(agenda, (lost + (top - (best[start] + score)), start, steps, (own, ids)))
        return solved

    def _learn(self, texts: list[list[str]]) -> None:
        """Give the new words of all texts places in the lists, and solve them together."""
        places, learned = self._places, []
        for text in texts:
            new = set(text).difference(places)
            places.update(zip(new, range(len(places), len(places) + len(new)), strict=True))
            learned += new
        if len(places) > REMEMBERED and len(learned) < len(places):
            self._forget()
            return self._learn(texts)
        together = self._lattice.solve(learned)
        ways = [together.get(word) or tuple(self._segmentations(word)) for word in learned]
        self._solved += ways
        self._scores.extend([way[0][0] for way in ways])
        self._losses.extend([way[0][0] - way[1][0] if len(way) > 1 else np.inf for way in ways])

    def encode(self, text: str | None) -> list[tuple[float, np.ndarray]]:
        """The text's best segmentations, best first; fewer if it has fewer. A
        null or empty text has one, without pieces."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: list[str | None]) -> Iterator[list[tuple[float, np.ndarray]]]:
        """The best segmentations of each text. New words of all texts are solved together."""
        split = [_words(text) if text else [] for text in texts]
        self._learn(split)
        yield from map(self._encode, split)

    def _encode(self, text: list[str]) -> list[tuple[float, np.ndarray]]:
        if not text:
            return [(0.0, np.zeros(0, "<u4"))]
        words = list(map(self._places.__getitem__, text))
        solved, places = self._solved, np.array(words)
        losses, others = np.frombuffer(self._losses)[places], self._best - 1
        # Only the places where another choice loses least can change.
        nearest = np.flatnonzero(losses < np.inf)
        if 0 < others < len(nearest):
            nearest = np.flatnonzero(losses <= np.partition(losses, others - 1)[others - 1])
        several, first = np.unique(places[nearest], return_index=True)
        several = several[np.argsort(losses[nearest][first], kind="stable")[:others]]
        nearest = nearest[np.isin(places[nearest], several)]
        changing = nearest[np.argsort(losses[nearest], kind="stable")[:others]].tolist()
        options: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        for n in changing:
            choices = [(solved[words[n]][0][0] - score, k) for k, (score, _) in enumerate(solved[words[n]])]
            options = heapq.nsmallest(self._best, ((lost + loss, (*chosen, (n, k))) for lost, chosen in options for loss, k in choices))
        total, parts = float(np.frombuffer(self._scores)[places].sum()), [solved[w][0][1] for w in words]
        found = []
        for lost, chosen in options:
            for n, k in chosen:
                parts[n] = solved[words[n]][k][1]
            found.append((total - lost, np.frombuffer(b"".join(parts), "<u4")))
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for."""
        written = self._written.take(pa.array(ids))
        first, last = np.frombuffer(written.buffers()[1], np.int32)[[written.offset, written.offset + len(written)]] if len(ids) else (0, 0)
        return bytes(written.buffers()[2][first:last]).decode(errors="replace")[1:] if last else ""


@functools.cache
def piece_encoder(model_path: str, best: int) -> PieceEncoder:
    """The encoder of this process for a model file, which every executor must
    find at this path."""
    return PieceEncoder(model_path, best)

"""Best segmentations of many short words at once.

All words walk through the tree of pieces together, from each of their characters.
Words of one length then keep the best ways up to each character, side by side.
"""

from __future__ import annotations

import numpy as np

LONGEST_WORD = 32
WORDS_PER_STEP = 1 << 13
# Ways whose scores differ by no more count as equally good.
TIE = 1e-6
_CODES = 1 << 21


class WordLattice:
    """The tree of pieces. ``begun`` gives the score and ids of each piece, and
    None for what only begins one."""

    def __init__(self, begun: dict[str, tuple[float, tuple[int, ...]] | None], best: int) -> None:
        self._best = best
        places = {text: n for n, text in enumerate(begun, 1)} | {"": 0}
        steps = np.array([places[text[:-1]] * _CODES + ord(text[-1]) for text in begun], np.int64)
        self._order = np.argsort(steps)
        self._steps = steps[self._order]
        # Where the pieces that begin with a character stand, for the first step; 0: nowhere.
        self._first = np.zeros(_CODES, np.int32)
        self._first[[ord(text) for text in begun if len(text) == 1]] = [n for text, n in places.items() if len(text) == 1]
        self._scores = np.array([found[0] if found else -np.inf for found in begun.values()])
        self._ids = np.array([found[1][0] if found else 0 for found in begun.values()], np.uint32)

    def solve(self, words: list[str]) -> dict[str, tuple[tuple[float, bytes], ...]]:
        """Score and ids of each word's best segmentations, best first. Words that are
        long, hold characters that are no pieces or have equally good ways are left out."""
        solved: dict[str, tuple[tuple[float, bytes], ...]] = {}
        words = sorted((w for w in words if 0 < len(w) <= LONGEST_WORD), key=len)
        for first in range(0, len(words), WORDS_PER_STEP):
            self._solve(words[first : first + WORDS_PER_STEP], solved)
        return solved

    def _solve(self, words: list[str], solved: dict[str, tuple[tuple[float, bytes], ...]]) -> None:
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        last = np.repeat(ends, sizes)
        # For each length, the pieces that begin at each character (-1: none).
        node = self._first[codes].astype(np.int64)
        found = [node - 1]
        at = np.flatnonzero((node > 0) & (np.arange(1, len(codes) + 1) < last))
        node = node[at]
        while len(at):
            step = node * _CODES + codes[at + len(found)]
            place = np.minimum(np.searchsorted(self._steps, step), len(self._steps) - 1)
            known = self._steps[place] == step
            at, node = at[known], self._order[place[known]]
            found.append(np.full(len(codes), -1))
            found[-1][at] = node
            inside = at + len(found) < last[at]
            at, node = at[inside], node[inside] + 1
        for size in np.unique(sizes).tolist():
            a, b = np.searchsorted(sizes, [size, size + 1])
            start = ends[a] - size
            self._solve_equal(words[a:b], size, [f[start : ends[b - 1]].reshape(-1, size).T for f in found[:size]], solved)

    def _solve_equal(self, words: list[str], size: int, found: list[np.ndarray], solved: dict[str, tuple[tuple[float, bytes], ...]]) -> None:
        """Words of one length; ``found`` has a row for each character."""
        kept, count, every = self._best + 1, len(words), np.arange(len(words))
        scores = [np.where(f < 0, -np.inf, self._scores[f]) for f in found]
        top = np.full((size + 1, kept, count), -np.inf)
        top[0, 0] = 0
        # The length of each way's last piece, and its rank before that piece.
        back = np.zeros((size + 1, kept, count), np.int64)
        for end in range(1, size + 1):
            lengths = [k for k in range(1, min(end, len(found)) + 1) if scores[k - 1][end - k].max() > -np.inf]
            if not lengths:
                continue
            # So many ways lead to a character at most.
            ranks = {k: min(kept, 2 ** max(end - k - 1, 0)) for k in lengths}
            ways = np.concatenate([top[end - k, : ranks[k]] + scores[k - 1][end - k] for k in lengths])
            origin = np.array([k * kept + rank for k in lengths for rank in range(ranks[k])])
            for rank in range(min(kept, len(ways))):
                best = ways.argmax(0)
                top[end, rank], back[end, rank] = ways[best, every], origin[best]
                ways[best, every] = -np.inf
        totals = top[size]
        with np.errstate(invalid="ignore"):
            clear = ~(totals[:-1] - totals[1:] <= TIE).any(0) & (scores[0] > -np.inf).all(0)
        pieces, written = np.stack(found), []
        for rank in range(self._best):
            ids, filled = np.zeros((count, size), np.uint32), np.full(count, size)
            end, ranks, on = np.full(count, size), np.full(count, rank), every[totals[rank] > -np.inf]
            while len(on):
                length, ranks[on] = np.divmod(back[end[on], ranks[on], on], kept)
                end[on] -= length
                filled[on] -= 1
                ids[on, filled[on]] = self._ids[pieces[length - 1, end[on], on]]
                on = on[end[on] > 0]
            data, row = ids.tobytes(), 4 * size
            written.append([data[n * row + 4 * f : (n + 1) * row] for n, f in enumerate(filled.tolist())])
        ways = [list(zip(scores, ids, strict=True)) for scores, ids in zip(totals[:-1].tolist(), written, strict=True)]
        for word, sure, *found_ways in zip(words, clear.tolist(), *ways, strict=True):
            if sure:
                # Ways that a word doesn't have are empty and come last.
                solved[word] = tuple(found_ways if found_ways[-1][1] else [way for way in found_ways if way[1]])

"""Token ids of whole texts, encoded once per distinct word and Arrow batch.

The tokenizer file must hold a byte-level BPE with the usual split at white
space, where no token spans the step from a word to the space after it. A text
is cut at these places, each distinct piece is encoded once, and the ids are
put together again; the result equals encoding the text as a whole.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Characters that some library counts as white space, for Arrow's expressions.
SPACES = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# Texts in which white space isn't single, or that start with it, are cut by
# PIECE. Those with UNCLEAR characters, which libraries disagree on, stay whole,
# as do those that spell out one of the tokenizer's special tokens.
UNEVEN = rf"^{SPACES}|{SPACES}{SPACES}|[\x1c-\x1f\x{{180e}}\x{{200b}}]"
UNCLEAR = "[\x1c-\x1f\u180e\u200b]"
PIECE = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# Pieces that can't be joined with others: those of one character, those that
# don't start with a space or line break, and those with white space within.
ALONE = rf"(?s)^.$|^[^ \n]|.{SPACES}"
PIECES_PER_CALL = 200
WORDS_PER_STEP = 1 << 16
BYTES_PER_STEP = 1 << 22


class TextEncoder:
    """Encodes Arrow arrays of texts with one tokenizer file."""

    def __init__(self, tokenizer_path: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._newline = self._whole("\n")
        special = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._unclear = re.compile("|".join([UNCLEAR, *special]))
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level vocabularies write a space as \u0120 and a line break as \u010a.
        self._begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self._begins[[n for token, n in vocabulary.items() if token[:1] in ("\u0120", "\u010a")]] = True

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers; none for a null."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        first = 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            last = max(int(np.searchsorted(ends, before + BYTES_PER_STEP, "right")), first + 1)
            yield from self._encode_step(texts.slice(first, last - first))
            first = last

    def _encode_step(self, texts: pa.Array) -> Iterator[np.ndarray]:
        even = pc.invert(pc.match_substring_regex(texts, UNEVEN))
        common = self._even_texts(texts.filter(even))
        for ok, text in zip(even.to_pylist(), texts, strict=True):
            yield next(common) if ok else self._uneven_text(text.as_py())

    def _even_texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each word with the space or line break before it is one piece."""
        if not len(texts):
            return
        start, nothing = (pa.scalar(x, pa.large_string()) for x in ("\n", ""))
        marked = pc.binary_join_element_wise(start, pc.replace_substring(texts, "\n", " \n"), nothing)
        words = pc.split_pattern(marked, " ")
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        codes = coded.indices.to_numpy()
        spaced = pc.binary_join_element_wise(nothing, coded.dictionary, pa.scalar(" ", pa.large_string()))
        ids, starts, lengths = self._pieces(pc.if_else(pc.starts_with(coded.dictionary, "\n"), coded.dictionary, spaced))
        first = 0
        while first < len(texts):
            last = max(int(np.searchsorted(bounds, bounds[first] + WORDS_PER_STEP, "right")) - 1, first + 1)
            part = codes[bounds[first] : bounds[last]]
            ends = np.concatenate(([0], np.cumsum(lengths[part])))
            joined = ids[np.repeat(starts[part] - ends[:-1], lengths[part]) + np.arange(ends[-1])]
            cuts = ends[bounds[first : last + 1] - bounds[first]]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                yield joined[start + len(self._newline) : end]
            first = last

    def _uneven_text(self, text: str) -> np.ndarray:
        if self._unclear.search(text):
            return self._whole(text)
        pieces = PIECE.findall(text)
        places = {piece: n for n, piece in enumerate(dict.fromkeys(pieces))}
        ids, starts, lengths = self._pieces(pa.array(list(places), pa.large_string()))
        return np.concatenate([ids[:0], *(ids[starts[n] : starts[n] + lengths[n]] for n in map(places.get, pieces))])

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all pieces, joined; where each piece begins; its length.

        Most pieces begin with their only white space. Many of them are encoded
        in one call, and cut where an id begins with white space again.
        """
        alone = pc.match_substring_regex(pieces, ALONE).to_numpy(zero_copy_only=False)
        joint = pieces.filter(pa.array(~alone))
        ends = np.append(np.arange(0, len(joint), PIECES_PER_CALL), len(joint))
        calls = pc.binary_join(pa.LargeListArray.from_arrays(ends, joint), pa.scalar("", pa.large_string())).to_pylist()
        found = [e.ids for e in self._tokenizer.encode_batch_fast(calls, add_special_tokens=False)]
        found = np.fromiter(chain.from_iterable(found), np.uint32)
        others = [self._whole(piece) for piece in pieces.filter(pa.array(alone)).to_pylist()]
        begins = np.flatnonzero(self._begins[found])
        if len(begins) != len(joint):
            raise ValueError("the tokenizer joins words over white space")
        cuts = np.concatenate((begins, len(found) + np.cumsum([0, *map(len, others)])))
        order = np.argsort(np.concatenate((np.flatnonzero(~alone), np.flatnonzero(alone))))
        return np.concatenate((found, *others)), cuts[:-1][order], np.diff(cuts)[order]


@functools.cache
def text_encoder(tokenizer_path: str) -> TextEncoder:
    """The encoder of this process for a tokenizer file; the path must lead to
    the file on every executor."""
    return TextEncoder(tokenizer_path)

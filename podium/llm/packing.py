"""Packing of tokenised documents into training sequences of one length.

Each task keeps a fixed number of windows open. A document goes whole into the
open window that it fills best. Where it fits nowhere, the fullest window takes
its beginning and is given out full, and the rest is placed again; so only
windows still open at the end of a task have room left. Those of many tasks are
then merged, and each merging task leaves at most one sequence to be padded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.storage import stored
from podium.llm.tokens import text_encoder

LENGTH = 2048
OPEN_WINDOWS = 64
# Tokens of open windows that one merging task takes.
MERGED_TOKENS = 1 << 22
ROWS_PER_BATCH = 1000

SCHEMA = "doc long, start long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean"
MERGED = 1 << 62


class Packer:
    """Places pieces (doc, start, ids, doc_tokens) into windows and collects
    the rows of those that are full."""

    def __init__(self, length: int, windows: int, first_sequence: int) -> None:
        self._length, self._windows, self._next = length, windows, first_sequence
        self._open: list[tuple[list[tuple], int]] = []
        self.rows: list[tuple] = []

    def add(self, doc: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        while len(ids):
            if len(ids) >= self._length:
                room, window = self._length, ([], 0)
            else:
                fits = [(self._length - used, n) for n, (_, used) in enumerate(self._open) if self._length - used >= len(ids)]
                if fits:
                    room, window = min(fits)[0], self._open.pop(min(fits)[1])
                elif len(self._open) < self._windows:
                    room, window = self._length, ([], 0)
                else:
                    fullest = max(range(len(self._open)), key=lambda n: self._open[n][1])
                    window = self._open.pop(fullest)
                    room = self._length - window[1]
            pieces, used = window
            pieces.append((doc, start, ids[:room].tobytes(), doc_tokens, used))
            used += min(room, len(ids))
            start, ids = start + room, ids[room:]
            if used == self._length:
                self._give_out(pieces, False)
            else:
                self._open.append((pieces, used))

    def close(self) -> None:
        for pieces, _ in self._open:
            self._give_out(pieces, True)
        self._open = []

    def _give_out(self, pieces: list[tuple], still_open: bool) -> None:
        self.rows += [(*piece[:4], self._next, piece[4], still_open) for piece in pieces]
        self._next += 1

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [()] * 7
        self.rows = []
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _packed(
    pieces: Callable[[pa.RecordBatch], Iterator[tuple]], length: int, windows: int, base: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, windows, base + (TaskContext.get().partitionId() << 36))
        for batch in batches:
            for piece in pieces(batch):
                packer.add(*piece)
                if len(packer.rows) >= ROWS_PER_BATCH:
                    yield packer.batch()
        packer.close()
        yield packer.batch()

    return run


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut and place every document's ids, closed by ``end_id``.

    One row per piece: the document's id, start (its ids before the piece), ids
    (little-endian unsigned 32-bit), doc_tokens (all of its ids), sequence_id
    and offset in that sequence. A null text counts as empty and gives the end
    id alone. Rows are packed one by one, also where they repeat an id; other
    columns are ignored, and an empty table gives no rows.
    """

    def encoded(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc, ids in zip(batch.column(0).to_pylist(), text_encoder(tokenizer_path).encode(batch.column(1)), strict=True):
            ids = np.append(ids, np.uint32(end_id))
            yield doc, 0, ids, len(ids)

    def opened(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc, start, ids, doc_tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield doc, start, np.frombuffer(ids, np.uint32), doc_tokens

    docs = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text"))
    first = stored(docs.mapInArrow(_packed(encoded, length, OPEN_WINDOWS, 0), SCHEMA), "packed")
    unfilled = first.where("open").select("doc", "start", "ids", "doc_tokens")
    tokens = unfilled.agg(F.sum(F.length("ids") / 4)).first()[0] or 0
    merged = (
        unfilled.repartition(int(tokens // MERGED_TOKENS) + 1, "doc", "start").sortWithinPartitions("doc", "start")
        .mapInArrow(_packed(opened, length, 1, MERGED), SCHEMA)
    )
    return first.where("not open").unionByName(merged).select(
        F.col("doc").alias(id_column), "start", "ids", "doc_tokens", "sequence_id", "offset"
    )

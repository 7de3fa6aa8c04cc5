"""Token ids in bit-packed files, for training jobs that read at random.

A file holds blocks of ids, each id in the fewest bits that the vocabulary
needs and each block from a whole byte on; then, as little-endian arrays, the
documents' ids (signed 64-bit, 0 where null), where each document ends (counted
in token ids) and where each block begins (in bytes); then the trailer with
their counts. Numpy unpacks a block at once, and any range of ids is found
through the block offsets.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.storage import new_folder, stored
from podium.llm.tokens import text_encoder

BLOCK_IDS = 1 << 16
TRAILER = struct.Struct("<QQQII8s")
MAGIC = b"TOKBITS1"
IDS_PER_BATCH = 1 << 20


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Each id's lowest ``bits`` bits, one after the other."""
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of ``pack_bits``."""
    spread = np.zeros((count, 32), np.uint8)
    spread[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(spread, axis=1, bitorder="little").view("<u4").ravel()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and path[6:8] != "//" else path)


class TokenWriter:
    """Appends documents to one file."""

    def __init__(self, path: str, bits: int) -> None:
        system, name = _open(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        self._file, self._bits = system.open_output_stream(name), bits
        self._waiting: list[np.ndarray] = []
        self._docs: list[int] = []
        self._ends: list[int] = []
        self._blocks = [0]
        self._held = self.ids = 0

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._held += len(ids)
        self.ids += len(ids)
        self._docs.append(doc or 0)
        self._ends.append(self.ids)
        if self._held >= BLOCK_IDS:
            self._write(False)

    def _write(self, last: bool) -> None:
        ids = np.concatenate([np.empty(0, np.uint32), *self._waiting])
        whole = len(ids) if last else len(ids) // BLOCK_IDS * BLOCK_IDS
        for k in range(0, whole, BLOCK_IDS):
            data = pack_bits(ids[k : min(k + BLOCK_IDS, whole)], self._bits)
            self._file.write(data)
            self._blocks.append(self._blocks[-1] + len(data))
        self._waiting, self._held = [ids[whole:]], len(ids) - whole

    def close(self) -> None:
        self._write(True)
        for values in (self._docs, self._ends, self._blocks):
            self._file.write(np.array(values, "<i8").tobytes())
        self._file.write(TRAILER.pack(len(self._docs), self.ids, len(self._blocks), self._bits, BLOCK_IDS, MAGIC))
        self._file.close()


class TokenFile:
    """Reads documents, or any range of ids, from one file."""

    def __init__(self, path: str) -> None:
        system, name = _open(path)
        self._file = system.open_input_file(name)
        size = self._file.size()
        docs, self.n_ids, blocks, self._bits, self._block_ids, magic = TRAILER.unpack(self._read(size - TRAILER.size, TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        index = np.frombuffer(self._read(size - TRAILER.size - 8 * (2 * docs + blocks), 8 * (2 * docs + blocks)), "<i8")
        self.docs, self.ends, self._blocks = index[:docs], index[docs : 2 * docs], index[2 * docs :]

    def _read(self, start: int, length: int) -> bytes:
        self._file.seek(start)
        return self._file.read(length)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` up to ``end``."""
        if start >= end:
            return np.empty(0, np.uint32)
        found = []
        for k in range(start // self._block_ids, (end - 1) // self._block_ids + 1):
            count = min(self._block_ids, self.n_ids - k * self._block_ids)
            data = self._read(int(self._blocks[k]), int(self._blocks[k + 1] - self._blocks[k]))
            found.append(unpack_bits(data, self._bits, count))
        first = start // self._block_ids * self._block_ids
        return np.concatenate(found)[start - first : end - first]


def _writer(folder: str, tokenizer_path: str, end_id: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, path = TaskContext.get().partitionId(), None, ""
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), text_encoder(tokenizer_path).encode(batch.column(1)), strict=True):
                if writer is None:
                    path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tokens"
                    writer = TokenWriter(path, bits)
                writer.add(doc, np.append(ids, np.uint32(end_id)))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "n_ids": [writer.ids]})

    return run


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    vocabulary: int,
    folder: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write every document's ids, closed by ``end_id``, in ascending id order.

    Returns the list of files: part, path, n_ids and start (ids in the files
    before it). A task that is run again writes a file of its own, and only
    listed files count. ``vocabulary`` is one more than the largest id. Null
    ids come first and null texts count as empty; other columns are ignored. An
    empty table gives an empty list.
    """
    folder = folder or new_folder(documents.sparkSession, "token-files")
    bits = max(int(max(vocabulary - 1, end_id)).bit_length(), 1)
    docs = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text"))
    files = stored(
        docs.repartitionByRange("doc").sortWithinPartitions("doc")
        .mapInArrow(_writer(folder, tokenizer_path, end_id, bits), "part int, path string, n_ids long"),
        "file-list",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            file = TokenFile(path)
            first = 0
            while first < len(file.docs):
                begin = int(file.ends[first - 1]) if first else 0
                last = max(int(np.searchsorted(file.ends, begin + IDS_PER_BATCH, "right")), first + 1)
                bounds = np.concatenate(([begin], file.ends[first:last])) - begin
                ids = file.ids(begin, begin + int(bounds[-1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.docs[first:last]),
                        pa.array(start + begin + bounds[:-1]),
                        pa.array([ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                    ],
                    ["doc", "start", "ids"],
                )
                first = last


def read_token_files(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, start, ids) per document from a list of files; start counts all ids
    before it, ids are little-endian unsigned 32-bit."""
    tasks = max(files.count(), 1)
    return (
        files.select("path", "start").repartitionByRange(tasks, "start")
        .mapInArrow(_documents, "doc long, start long, ids binary").withColumnRenamed("doc", id_column)
    )

"""Segmentation of a table's texts into SentencePiece pieces."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.pieces import piece_encoder

BEST = 2
ROWS_PER_BATCH = 500


def segmentations(
    documents: DataFrame, model_path: str, best: int = BEST, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The ``best`` segmentations of every text: its id, rank (from 1), score,
    ids (little-endian unsigned 32-bit) and the text decoded from them.

    A text has fewer rows if it has fewer segmentations; a null or empty one has
    one without pieces. Repeated rows are encoded one by one; other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path, best)
        for batch in batches:
            for first in range(0, len(batch), ROWS_PER_BATCH):
                part = batch.slice(first, ROWS_PER_BATCH)
                encoded = encoder.encode_all(part.column(1).to_pylist())
                rows = [
                    (doc, rank, score, ids.tobytes(), encoder.decode(ids))
                    for doc, ways in zip(part.column(0).to_pylist(), encoded, strict=True)
                    for rank, (score, ids) in enumerate(ways, 1)
                ]
                types = [pa.int64(), pa.int32(), pa.float64(), pa.binary(), pa.string()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "rank", "score", "ids", "decoded"])

    docs = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text"))
    schema = "doc long, rank int, score double, ids binary, decoded string"
    return docs.mapInArrow(run, schema).withColumnRenamed("doc", id_column)

"""Hard negatives: vectors of another label that score almost as high as a positive.

All vectors lie in blocks, each with a cover tree over it. Anchors meet the
blocks that hold their label to find their positives, then all blocks to find
the negatives just below each of these.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.cover_tree import CoverTree
from podium.llm.storage import stored

# Vectors in a block, and anchors that meet it at a time, about.
BLOCK_ROWS = 8192

FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _prepared(vectors: DataFrame, id_column: str, label_column: str, vector_column: str, anchor: Column, scale: int) -> DataFrame:
    """Whole-number vectors with a label, one row for each id."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(finite & F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("is_anchor"),
    )
    first = F.min(F.struct("label", "vector", "is_anchor")).alias("first")
    rows = stored(usable.groupBy("id").agg(first).select("id", "first.*"), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (lengths.length if lengths else 0))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One tree for every BLOCK_ROWS rows, with the labels in it."""
    held: list[pa.RecordBatch] = []

    def tree() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        ids, labels = (rows.column(k).to_numpy() for k in (0, 1))
        made = CoverTree.of(ids, labels, _matrix(rows.column(2).combine_chunks()))
        columns = [pa.array([np.unique(labels)], pa.list_(pa.int64())), pa.array([pickle.dumps(made)], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["labels", "tree"])

    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            held.append(batch.slice(start, BLOCK_ROWS))
            if sum(map(len, held)) >= BLOCK_ROWS:
                yield tree()
                held.clear()
    if sum(map(len, held)):
        yield tree()


def _searched(find: Callable[[CoverTree, pd.Series], Iterator[tuple]]) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """What ``find`` gives for each anchor that meets the block's tree."""

    def run(anchors: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor_id", "positive_id", "positive_score", "id", "score"]
        rows = []
        for packed in trees["tree"] if len(anchors) else ():
            tree = pickle.loads(packed)
            for anchor in anchors.itertuples():
                rows.extend(find(tree, anchor))
        return pd.DataFrame(rows, columns=columns)

    return run


def _best(found: DataFrame, top: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
    id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    Components are multiplied by ``scale`` and rounded down, so that scores,
    the inner products with the anchor, are whole numbers and the same on every
    machine. An anchor is a row for which ``anchor`` is true. Its positives are
    the highest rows of its own label; a positive's negatives are the highest
    rows of other labels from ``least_percent`` of its score up to it. Ties go
    to the smaller id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score; a positive without such rows has none.

    Rows with a null id, label or vector, a component that is null or not
    finite, or another length than most take no part. Of rows that share an id,
    one counts. Other columns are ignored; no rows give no rows.
    """
    rows = _prepared(vectors, id_column, label_column, vector_column, anchor, scale)
    made = rows.select("id", "label", "vector").repartitionByRange("label", "id").sortWithinPartitions("label", "id")
    trees = stored(made.mapInArrow(_trees, "labels array<long>, tree binary").withColumn("number", F.monotonically_increasing_id()), "trees")
    blocks = max(trees.count(), 1)
    block = F.pmod(F.xxhash64("number"), F.lit(blocks)).cast("int").alias("block")
    asked = rows.where("is_anchor").select(F.col("id").alias("anchor_id"), F.col("label").alias("own"), "vector")
    groups = asked.count() // BLOCK_ROWS + 1
    part = F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int").alias("part")
    dealt = trees.select(block, "tree", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))

    def meet(pairs: DataFrame, find: Callable[[CoverTree, pd.Series], Iterator[tuple]]) -> DataFrame:
        return (
            pairs.groupBy("block", "part").cogroup(dealt.groupBy("block", "part"))
            .applyInPandas(_searched(find), FOUND)
        )

    def same_label(tree: CoverTree, row: pd.Series) -> Iterator[tuple]:
        wanted = (tree.labels == row.own) & (tree.ids != row.anchor_id)
        for found, score in zip(*tree.search(np.asarray(row.vector, float), wanted, positives), strict=True):
            yield row.anchor_id, None, None, int(found), int(score)

    def other_labels(tree: CoverTree, row: pd.Series) -> Iterator[tuple]:
        wanted, query = tree.labels != row.own, np.asarray(row.vector, float)
        for positive in row.found:
            high = positive["score"]
            low = -(-least_percent * high // 100)
            for found, score in zip(*tree.search(query, wanted, negatives, low, high), strict=True):
                yield row.anchor_id, positive["id"], high, int(found), int(score)

    own_blocks = trees.select(block, F.explode("labels").alias("own")).distinct()
    near = _best(meet(asked.join(own_blocks, "own").select("*", part), same_label), positives, "anchor_id")
    found = stored(near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("found")), "positives")
    everywhere = asked.join(found, "anchor_id").select("*", part, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    return _best(meet(everywhere, other_labels), negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

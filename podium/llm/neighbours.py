"""Approximate nearest neighbours with an inverted multi-index.

Each half of the vectors has its own centroids, and a pair of them is a cell of
the index. A query visits cells in order of the two summed distances until they
hold enough vectors, and these are ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType

from podium.llm.storage import stored

CENTROIDS = 64
# Vectors that the centroids are fitted on, about.
SAMPLE_ROWS = 10_000
# Share of all vectors that a query's cells hold together, at least. Vectors
# without clear clusters need much; fewer do where there are such.
GATHERED = 0.5
LEAST_GATHERED = 2000
# Vectors, and queries, that one task compares at a time, about.
BLOCK_ROWS = 4000


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(1)[:, None] - 2 * vectors @ centroids.T + (centroids**2).sum(1)


def _centroids(vectors: np.ndarray, count: int, rounds: int = 20) -> np.ndarray:
    """k-means on distinct starting points."""
    points = np.unique(vectors, axis=0)
    found = points[np.random.default_rng(0).permutation(len(points))[:count]]
    for _ in range(rounds):
        nearest = _distances(vectors, found).argmin(1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, vectors)
        counts = np.bincount(nearest, minlength=len(found))[:, None]
        found = np.where(counts > 0, sums / np.maximum(counts, 1), found)
    return found


@dataclass
class MultiIndex:
    """Centroids of both halves, and how many vectors each cell holds."""

    halves: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray

    def _both(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.halves[0].shape[1]
        return _distances(vectors[:, :cut], self.halves[0]), _distances(vectors[:, cut:], self.halves[1])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = self._both(vectors)
        return a.argmin(1) * len(self.halves[1]) + b.argmin(1)

    def visits(self, vectors: np.ndarray, gathered: float) -> Iterator[np.ndarray]:
        """For each query, which cells it visits: the nearest, until they hold
        enough."""
        for a, b in zip(*self._both(vectors), strict=True):
            rows, columns = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
            heap, seen, held = [(a[rows[0]] + b[columns[0]], 0, 0)], {(0, 0)}, 0
            found = np.zeros(len(self.counts), bool)
            while heap and held < gathered:
                _, i, j = heapq.heappop(heap)
                cell = int(rows[i]) * len(columns) + int(columns[j])
                found[cell] = True
                held += self.counts[cell]
                for x, y in ((i + 1, j), (i, j + 1)):
                    if x < len(rows) and y < len(columns) and (x, y) not in seen:
                        seen.add((x, y))
                        heapq.heappush(heap, (a[rows[x]] + b[columns[y]], x, y))
            yield found


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest(top: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if queries.empty or entries.empty:
            return pd.DataFrame(columns=columns)
        every, cells, vectors = entries["vec_id"].to_numpy(), entries["cell"].to_numpy(), np.stack(entries["vector"])
        parts = []
        for query, vector, visited in zip(queries["query_id"], queries["vector"], queries["cells"], strict=True):
            near = np.flatnonzero(np.unpackbits(np.frombuffer(visited, np.uint8))[cells] & (every != query))
            ids, scores = every[near], np.sqrt(((vectors[near] - vector) ** 2).sum(1))
            best = np.lexsort((ids, scores))[:top]
            parts.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(parts)

    return run


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, top: int = 10, id_column: str = "vec_id", vector_column: str = "embedding",
    gathered: float = GATHERED, least_gathered: int = LEAST_GATHERED,
) -> DataFrame:
    """The ``top`` nearest vectors found for each query, other than the one with
    the query's own id: query_id, rank (from 1), vec_id and score (Euclidean).

    A query is compared with the vectors of the cells nearest to it, which hold
    the share ``gathered`` of all vectors and ``least_gathered`` at least; a table
    of no more than that is searched whole.

    Ties go to the smaller id. Vectors that are null, zero, of another length
    than most, or hold a null or a value that isn't finite take no part; of equal
    vectors, only the ids that can be among the results are compared. Other
    columns are ignored. Without usable vectors the result is empty.
    """

    def prepared(frame: DataFrame, name: str) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        return frame.select(F.col(id_column).cast("long").alias(name), vector.alias("vector")).where(usable(F.col("vector")))

    entries, asked = prepared(vectors, "vec_id"), prepared(queries, "query_id")
    lengths = entries.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length, rows = (lengths.n, lengths["count"]) if lengths else (0, 1)
    entries, asked = (x.where(F.size("vector") == length) for x in (entries, asked))
    order = Window.partitionBy("vector").orderBy("vec_id")
    entries = entries.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= top + 1).drop("copy")

    drawn = F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < SAMPLE_ROWS / rows * 1_000_000
    sample = entries.where(drawn).select("vector").toArrow().column(0).combine_chunks()
    if not len(sample):
        sample = entries.select("vector").limit(CENTROIDS).toArrow().column(0).combine_chunks()
    points = _matrix(sample) if len(sample) else np.zeros((1, 2))
    cut = max(points.shape[1] // 2, 1)
    halves = _centroids(points[:, :cut], CENTROIDS), _centroids(points[:, cut:], CENTROIDS)
    index = MultiIndex(halves, np.zeros(len(halves[0]) * len(halves[1]), np.int64))

    @F.arrow_udf(IntegerType())
    def cell_of(found: pa.Array) -> pa.Array:
        return pa.array(index.cells(_matrix(found)) if len(found) else [], pa.int32())

    entries = stored(entries.withColumn("cell", cell_of("vector")), "index")
    for cell, count in entries.groupBy("cell").count().collect():
        index.counts[cell] = count

    enough = max(gathered * index.counts.sum(), least_gathered, top + 1)

    @F.arrow_udf(BinaryType())
    def cells_to_visit(found: pa.Array) -> pa.Array:
        visited = index.visits(_matrix(found), enough) if len(found) else []
        return pa.array([np.packbits(cells).tobytes() for cells in visited], pa.binary())

    visits = stored(asked.withColumn("cells", cells_to_visit("vector")), "visits")
    blocks, parts = int(index.counts.sum()) // BLOCK_ROWS + 1, visits.count() // BLOCK_ROWS + 1

    def dealt(frame: DataFrame, key: str, own: str, size: int, others: str, other_size: int) -> DataFrame:
        """Each row in one block of its side, once for every block of the other."""
        return frame.withColumns({
            own: F.pmod(F.xxhash64(key), F.lit(size)), others: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_size - 1).cast("long"))),
        })

    found = (
        dealt(visits, "query_id", "part", parts, "block", blocks).groupBy("block", "part")
        .cogroup(dealt(entries, "vec_id", "block", blocks, "part", parts).groupBy("block", "part"))
        .applyInPandas(_nearest(top), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")

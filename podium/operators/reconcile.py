"""Comparing the figures of two jobs, group by group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.rules import GROUP_KEYS

FIGURES = {"results": "n_results", "avg_height": "avg_height", "avg_weight": "avg_weight"}


def reconciled(stream: DataFrame, batch: DataFrame) -> DataFrame:
    """One row for each group of either side, with both sides' figures.

    Both sides hold the group keys, n_results and the rounded averages. NULL
    keys match. A side without the group counts 0 results and has NULL
    averages. ``status``: ``stream_only``, ``batch_only``, ``equal`` when both
    averages agree, whatever the counts, else ``different``.
    """

    def side(rows: DataFrame, name: str) -> DataFrame:
        keys = [F.col(k).alias(f"{name}_{k}") for k in GROUP_KEYS]
        return rows.select(*keys, *[F.col(c).alias(f"{name}_{f}") for f, c in FIGURES.items()])

    same = reduce(lambda a, b: a & b, [F.col(f"stream_{k}").eqNullSafe(F.col(f"batch_{k}")) for k in GROUP_KEYS])
    both = side(stream, "stream").join(side(batch, "batch"), same, "full_outer")
    agree = [F.col(f"stream_{m}").eqNullSafe(F.col(f"batch_{m}")) for m in ("avg_height", "avg_weight")]
    status = (
        F.when(F.col("batch_results").isNull(), "stream_only")
        .when(F.col("stream_results").isNull(), "batch_only")
        .when(agree[0] & agree[1], "equal").otherwise("different")
    )
    return both.select(
        *[F.coalesce(f"stream_{k}", f"batch_{k}").alias(k) for k in GROUP_KEYS],
        *[F.coalesce(f"{s}_results", F.lit(0)).cast("long").alias(f"{s}_results") for s in ("stream", "batch")],
        *[f"{s}_{m}" for m in ("avg_height", "avg_weight") for s in ("stream", "batch")],
        status.alias("status"),
    )

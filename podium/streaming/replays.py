"""Removal of replayed messages, micro-batch by micro-batch.

A message is a copy when an earlier kept message carries the same non-NULL
value (byte for byte) at most the window before it. What is kept depends on the
order of publish times, but messages may come late. There are two ways out:

* :class:`BatchReplayFilter` decides for good as a batch passes, for sinks that
  can't take anything back: of two messages within the window, whichever
  arrived first counts.
* :class:`KeptMessages` keeps a table that a later batch may correct, so that it
  ends the same however the topic was cut into batches.

Payloads are compared by their SHA-256. State lasts for the window and the
allowed lateness, measured back from the newest publish time.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.history import drop_replays
from podium.operators.joins import broadcast_if_small
from podium.sinks.lake import overwrite_table, written_so_far
from podium.streaming.enrich import BATCH_ID
from podium.streaming.state import BatchState, NewestTime
from podium.workspace import cut_lineage

MESSAGE = "payload binary, t long, partition int, offset long"
COLUMNS = ["payload", "t", "partition", "offset"]
# Distinct publish times of one payload above which they are not passed over
# in one task.
HOT_TIMES = 100_000


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def _timed(messages: DataFrame) -> DataFrame:
    payload = F.unhex(F.sha2("value", 256)).alias("payload")
    return messages.select(payload, F.unix_micros("timestamp").alias("t"), "partition", "offset")


def _firsts(rows: DataFrame) -> DataFrame:
    """The first message for each payload and time; the others there are copies."""
    first = F.min(F.struct("partition", "offset")).alias("first")
    valued = rows.where(F.col("payload").isNotNull() & F.col("t").isNotNull())
    return valued.groupBy("payload", "t").agg(first).select("payload", "t", "first.*")


def _without_near(rows: DataFrame, kept: DataFrame, window_us: int) -> DataFrame:
    """Rows whose payload was not kept within the window before or after them."""
    part = F.floor(F.col("t") / window_us)
    around = kept.select(F.col("payload").alias("_p"), F.col("t").alias("_t"), F.explode(F.array(part - 1, part, part + 1)).alias("_part"))
    near = (F.col("payload") == F.col("_p")) & (F.col("part") == F.col("_part")) & (F.abs(F.col("t") - F.col("_t")) <= window_us)
    return rows.withColumn("part", part).join(around, near, "left_anti").drop("part")


def _passed(window_us: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Keep each time more than the window after the payload's last kept one;
    rows come sorted by payload and time."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, last = None, None
        for rows in batches:
            kept = []
            for payload, t in zip(rows["payload"], rows["t"], strict=True):
                if payload != current:
                    current, last = payload, None
                kept.append(last is None or t - last > window_us)
                if kept[-1]:
                    last = t
            yield rows[kept]

    return keep


def first_copies(rows: DataFrame, window_us: int, hot_times: int = HOT_TIMES) -> DataFrame:
    """The rows that stay when each payload's times are taken in order.

    Payloads with very many times go through the distributed replay removal.
    """
    hot = rows.groupBy("payload").count().where(F.col("count") > hot_times).select("payload")
    hot = broadcast_if_small(cut_lineage(hot))
    usual = rows.join(hot, "payload", "left_anti").repartition("payload").sortWithinPartitions("payload", "t")
    kept = usual.select(COLUMNS).mapInPandas(_passed(window_us), MESSAGE)
    if hot.isEmpty():
        return kept
    rest = rows.join(hot, "payload", "left_semi")
    times = rest.select("payload", F.timestamp_micros("t").alias("timestamp"))
    long = drop_replays(times, window_us / 1e6, value_cols=("payload",), time_col="timestamp")
    long = long.select("payload", F.unix_micros("timestamp").alias("t")).join(rest, ["payload", "t"])
    return kept.unionByName(long.select(COLUMNS))


class BatchReplayFilter:
    """Drops messages whose payload was kept within the window of them, in this
    or an earlier batch, before or after.

    Calling it with (batch, batch_id) returns the batch's kept messages. No
    message is dropped for being late: one whose payload has been forgotten by
    then stays.
    """

    def __init__(
        self, state_dir: str, window_seconds: float = 600.0, lateness_seconds: float = 0.0, hot_times: int = HOT_TIMES
    ):
        self.window_us, self.hot_times = _micros(window_seconds), hot_times
        self.keep_us = self.window_us + _micros(lateness_seconds)
        self.kept = BatchState(os.path.join(state_dir, "kept"), "payload binary, t long")
        self.newest = NewestTime(os.path.join(state_dir, "newest"))

    def __call__(self, batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        firsts, before = cut_lineage(_firsts(_timed(batch))), self.kept.before(spark, batch_id)
        chosen = cut_lineage(first_copies(_without_near(firsts, before, self.window_us), self.window_us, self.hot_times))
        newest = self.newest.after(spark, batch_id, self.newest.before(spark, batch_id), firsts.agg(F.max("t")).first()[0])
        known = before.unionByName(chosen.select("payload", "t"))
        self.kept.after(known.where(F.col("t") + self.keep_us >= F.lit(newest or 0)), batch_id)
        never_copies = batch.where(F.col("value").isNull() | F.col("timestamp").isNull())
        return batch.join(chosen.select("partition", "offset"), ["partition", "offset"], "left_semi").unionByName(never_copies)


class KeptMessages:
    """The topic's messages without copies, as a table that stays right while
    late messages still come in.

    Used as a ``foreachBatch`` function. Messages older than the newest one by
    more than the allowed lateness are settled: their rows are final and lie
    under their batch. All later ones are judged anew in each batch together
    with what has arrived since, and their rows replace those of the batch
    before. A message that is later than allowed is not dropped for that; it is
    compared with what is still known.
    """

    def __init__(self, folder: str, window_seconds: float = 600.0, lateness_seconds: float = 48 * 3600.0, hot_times: int = HOT_TIMES):
        self.window_us, self.lateness_us, self.hot_times = _micros(window_seconds), _micros(lateness_seconds), hot_times
        self.settled = os.path.join(folder, "settled")
        self.open = BatchState(os.path.join(folder, "open"), MESSAGE)
        self.pending = BatchState(os.path.join(folder, "pending"), "t long, partition int, offset long")
        self.last_kept = BatchState(os.path.join(folder, "last-kept"), "payload binary, t long")
        self.newest = NewestTime(os.path.join(folder, "newest"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, _timed(batch)
        firsts = cut_lineage(_firsts(rows.unionByName(self.open.before(spark, batch_id))))
        last = self.last_kept.before(spark, batch_id)
        kept = cut_lineage(first_copies(_without_near(firsts, last, self.window_us), self.window_us, self.hot_times))
        newest = self.newest.after(spark, batch_id, self.newest.before(spark, batch_id), firsts.agg(F.max("t")).first()[0])
        limit = (newest or 0) - self.lateness_us

        final = kept.where(F.col("t") < limit)
        never_copies = rows.where(F.col("payload").isNull() | F.col("t").isNull())
        done = final.unionByName(never_copies).select("t", "partition", "offset", F.lit(batch_id).cast("long").alias(BATCH_ID))
        overwrite_table(done, self.settled, (BATCH_ID,))
        self.pending.after(kept.where(F.col("t") >= limit), batch_id)
        self.open.after(firsts.where(F.col("t") >= limit), batch_id)
        last = last.unionByName(final.select("payload", "t")).groupBy("payload").agg(F.max("t").alias("t"))
        self.last_kept.after(last.where(F.col("t") >= limit - self.window_us), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """partition, offset and timestamp of every kept message so far."""
        settled = written_so_far(spark, self.settled, f"t long, partition int, offset long, {BATCH_ID} long")
        rows = settled.drop(BATCH_ID).unionByName(self.pending.latest(spark))
        return rows.select("partition", "offset", F.timestamp_micros("t").alias("timestamp"))


def run_batches(messages: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand each micro-batch to ``each`` until the input present at start is done."""
    query = (
        messages.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

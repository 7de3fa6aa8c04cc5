"""Bursts of traffic in a topic: runs of messages with no pause between them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.sinks.lake import overwrite_table, written_so_far
from podium.streaming.enrich import BATCH_ID
from podium.streaming.state import BatchState, NewestTime
from podium.workspace import cut_lineage

PARTITION = ("topic", "partition")
BURST = "topic string, partition int, first_us long, last_us long, n_messages long, n_bytes long"


def _summed() -> list[Column]:
    return [F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
            F.sum("n_messages").alias("n_messages"), F.sum("n_bytes").alias("n_bytes")]


def short_runs(messages: DataFrame, pause_us: int) -> DataFrame:
    """Messages summed over spans of half a pause.

    Within such a span no pause fits, so its messages are in one burst. This
    leaves few rows for each partition, however busy it is.
    """
    time = F.unix_micros("timestamp")
    single = messages.where("timestamp IS NOT NULL").select(
        *PARTITION, time.alias("first_us"), time.alias("last_us"), F.lit(1).alias("n_messages"),
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("n_bytes"),
    )
    span = F.floor(F.col("first_us") / max(pause_us // 2, 1)).alias("span")
    return single.groupBy(*PARTITION, span).agg(*_summed()).drop("span")


def joined_runs(runs: DataFrame, pause_us: int) -> DataFrame:
    """Runs of each partition put together where less than a pause lies between."""
    order = Window.partitionBy(*PARTITION).orderBy("first_us", "last_us")
    before = F.max("last_us").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(before.isNull() | (F.col("first_us") - before >= pause_us), 1).otherwise(0)
    numbered = runs.withColumn("starts", starts).withColumn("burst", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*PARTITION, "burst").agg(*_summed()).drop("burst")


class Bursts:
    """The bursts of a topic so far, as a ``foreachBatch`` function.

    Bursts that a message within the allowed lateness could still reach are
    kept as state and may grow or join. All others are final and lie under the
    batch that closed them. A message that is later than allowed is left out.
    """

    def __init__(self, folder: str, pause_seconds: float = 120.0, lateness_seconds: float = 48 * 3600.0):
        self.pause_us, self.lateness_us = int(pause_seconds * 1e6), int(lateness_seconds * 1e6)
        self.closed, self.open = os.path.join(folder, "closed"), BatchState(os.path.join(folder, "open"), BURST)
        self.newest = NewestTime(os.path.join(folder, "newest"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, time = batch.sparkSession, F.unix_micros("timestamp")
        before = self.newest.before(spark, batch_id)
        newest = self.newest.after(spark, batch_id, before, batch.agg(F.max(time)).first()[0])
        in_time = batch if before is None else batch.where(time >= before - self.lateness_us)
        runs = short_runs(in_time, self.pause_us).unionByName(self.open.before(spark, batch_id))
        bursts = cut_lineage(joined_runs(runs, self.pause_us))
        out_of_reach = F.col("last_us") <= (newest or 0) - self.lateness_us - self.pause_us
        closed = bursts.where(out_of_reach).withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        overwrite_table(closed, self.closed, (BATCH_ID,))
        self.open.after(bursts.where(~out_of_reach), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every burst so far, those still open included."""
        closed = written_so_far(spark, self.closed, f"{BURST}, {BATCH_ID} long").drop(BATCH_ID)
        return closed.unionByName(self.open.latest(spark)).select(
            *PARTITION, F.timestamp_micros("first_us").alias("first_ts"), F.timestamp_micros("last_us").alias("last_ts"),
            "n_messages", "n_bytes",
        )

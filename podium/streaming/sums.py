"""Group averages over a whole stream, from sums that grow batch by batch.

Each micro-batch is collapsed per athlete before it meets the bio table, so an
athlete with a large share of the messages doesn't load one task. Its sums are
added to those so far. The groups that it touched are written under its id, and
a group's last row there holds its figures over the whole stream.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.pairs import weighted_pairs
from podium.operators.prepare import valid_bio
from podium.operators.sums import SUMS, merged_sums, pair_sums, rounded_means
from podium.rules import GROUP_KEYS, STREAM, Rules
from podium.sinks.lake import overwrite_table, written_so_far
from podium.streaming.enrich import BATCH_ID, decoded_results
from podium.streaming.state import BatchState, NewestTime
from podium.workspace import cut_lineage

DAY_US = 86_400_000_000


class RunningSums:
    """Sums per sport, medal, sex and country over all messages so far, as a
    ``foreachBatch`` function."""

    keys = GROUP_KEYS
    key_types = "sport string, medal string, sex string, country_noc string"

    def __init__(self, folder: str, bio_loader: Callable[[], DataFrame], rules: Rules = STREAM):
        self.updates, self.bio_loader, self.rules = os.path.join(folder, "updates"), bio_loader, rules
        self.state = BatchState(os.path.join(folder, "state"), f"{self.key_types}, {SUMS}")

    def results(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """athlete_id and the keys that messages have, of each valid message."""
        return decoded_results(batch, self.rules)

    def live(self, sums: DataFrame) -> DataFrame:
        """The groups that later batches may still add to."""
        return sums

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self.state.before(batch.sparkSession, batch_id)
        pairs = weighted_pairs(self.results(batch, batch_id), valid_bio(self.bio_loader(), self.rules))
        both = before.withColumn("new", F.lit(False)).unionByName(pair_sums(pairs, self.keys).withColumn("new", F.lit(True)))
        sums = cut_lineage(merged_sums(both, self.keys, F.max("new").alias("new")))
        touched = sums.where("new").drop("new").withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        overwrite_table(touched, self.updates, (BATCH_ID,))
        self.state.after(self.live(sums.drop("new")), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The keys, n_results and rounded averages of every group."""
        rows = written_so_far(spark, self.updates, f"{self.key_types}, {SUMS}, {BATCH_ID} long")
        last = rows.groupBy(*self.keys).agg(F.max(F.struct(BATCH_ID, "n_results", "height", "weight")).alias("last"))
        means = rounded_means(last.select(*self.keys, "last.*"), *self.keys, "n_results", places=self.rules.places)
        return means.select(*self.keys, "n_results", "avg_height", "avg_weight")


class DailySums(RunningSums):
    """Sums per UTC day of publishing and sport.

    A message is left out only if it is older than the newest one of earlier
    batches by more than the allowed lateness. Days beyond that are dropped
    from the state; their rows stay in the output.
    """

    keys = ("window_start", "sport")
    key_types = "window_start timestamp, sport string"

    def __init__(self, folder: str, bio_loader: Callable[[], DataFrame], rules: Rules = STREAM, lateness_hours: float = 48.0):
        super().__init__(folder, bio_loader, rules)
        self.lateness_us = int(lateness_hours * 3_600_000_000)
        self.newest, self.limit = NewestTime(os.path.join(folder, "newest")), None

    def results(self, batch: DataFrame, batch_id: int) -> DataFrame:
        spark, time = batch.sparkSession, F.unix_micros("timestamp")
        before = self.newest.before(spark, batch_id)
        newest = self.newest.after(spark, batch_id, before, batch.agg(F.max(time)).first()[0])
        self.limit = None if newest is None else newest - self.lateness_us
        in_time = batch if before is None else batch.where(time >= before - self.lateness_us)
        day = F.timestamp_micros((F.floor(time / DAY_US) * DAY_US).cast("long")).alias("window_start")
        return decoded_results(in_time, self.rules, keep=("timestamp",)).select("athlete_id", "sport", day)

    def live(self, sums: DataFrame) -> DataFrame:
        if self.limit is None:
            return sums
        return sums.where(F.unix_micros("window_start") + DAY_US > self.limit)

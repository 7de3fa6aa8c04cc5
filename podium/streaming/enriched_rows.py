"""Enriched rows: the results topic joined to valid bio rows, message by message."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.prepare import measures_as_numbers, valid_bio, valid_measure_condition
from podium.operators.versions import as_of
from podium.rules import STREAM, Rules
from podium.sinks.lake import overwrite_table, written_so_far
from podium.streaming.enrich import BATCH_ID, decoded_results

ENRICHED = (
    "partition int, offset long, athlete_id long, sport string, medal string, "
    "sex string, country_noc string, height double, weight double"
)


class EnrichedRows:
    """Writes each micro-batch's enriched rows under its id, as a
    ``foreachBatch`` function.

    The join runs inside the batch, where Spark splits the share of an athlete
    who holds many of the messages. The bio table is read anew each time.
    """

    columns = ENRICHED

    def __init__(self, path: str, bio_loader: Callable[[], DataFrame], rules: Rules = STREAM):
        self.path, self.bio_loader, self.rules = path, bio_loader, rules

    def enriched(self, batch: DataFrame) -> DataFrame:
        decoded = decoded_results(batch, self.rules, keep=("partition", "offset"))
        return decoded.join(valid_bio(self.bio_loader(), self.rules), "athlete_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.enriched(batch).withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        overwrite_table(rows, self.path, (BATCH_ID,))

    def read(self, spark: SparkSession) -> DataFrame:
        rows = written_so_far(spark, self.path, f"{self.columns}, {BATCH_ID} long")
        return rows.drop(BATCH_ID)


class RowsAsOfMessage(EnrichedRows):
    """Enriched rows with the bio record in force when the message was published.

    The loader gives all versions of the records, with valid_from and valid_to.
    Where no row of the version in force has valid measurements the message
    drops; another version doesn't step in.
    """

    columns = f"{ENRICHED}, valid_from timestamp"

    def enriched(self, batch: DataFrame) -> DataFrame:
        decoded = decoded_results(batch, self.rules, keep=("partition", "offset", "timestamp"))
        versions = measures_as_numbers(self.bio_loader(), self.rules, "valid_from", "valid_to")
        rows = as_of(decoded, versions.where(valid_measure_condition(self.rules)), "athlete_id", "timestamp")
        return rows.drop("timestamp", "valid_to")

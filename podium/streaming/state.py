"""A table that ``foreachBatch`` carries from one micro-batch to the next."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sinks.lake import written_so_far
from podium.streaming.enrich import BATCH_ID

# False in the one row that marks a state as written, even if it is empty.
HELD = "_held"


class BatchState:
    """State of a stream, kept in two folders that take turns.

    A batch reads what the batch before it wrote and replaces what the one
    before that wrote. A batch that is run again after a crash therefore starts
    from the same state as the first time. Use one folder per stream, next to
    its checkpoint.
    """

    def __init__(self, folder: str, schema: str):
        self.folder, self.schema = folder, schema
        self.stored = f"{schema}, {HELD} boolean, {BATCH_ID} long"

    def _rows(self, stored: DataFrame) -> DataFrame:
        return stored.where(HELD).drop(HELD, BATCH_ID)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows as they were when ``batch_id`` began."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        turn = os.path.join(self.folder, f"turn-{(batch_id - 1) % 2}")
        return self._rows(spark.read.schema(self.stored).parquet(turn))

    def after(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows that the next batch starts from."""
        spark = rows.sparkSession
        columns = spark.createDataFrame([], self.schema).columns
        mark = spark.range(1).select(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in columns], F.lit(False).alias(HELD))
        tagged = rows.select(*columns, F.lit(True).alias(HELD)).unionByName(mark).withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        tagged.write.mode("overwrite").parquet(os.path.join(self.folder, f"turn-{batch_id % 2}"))

    def latest(self, spark: SparkSession) -> DataFrame:
        """The rows after the last batch; none before the first one."""
        stored = written_so_far(spark, os.path.join(self.folder, "turn-*"), self.stored)
        last = stored.agg(F.max(BATCH_ID)).first()[0]
        return self._rows(stored.where(F.col(BATCH_ID) == last))


class NewestTime:
    """The newest publish time (in microseconds) seen up to each batch."""

    def __init__(self, folder: str):
        self.state = BatchState(folder, "newest long")

    def before(self, spark: SparkSession, batch_id: int) -> int | None:
        return self.state.before(spark, batch_id).agg(F.max("newest")).first()[0]

    def after(self, spark: SparkSession, batch_id: int, *times: int | None) -> int | None:
        """Store and return the newest of ``times``."""
        newest = max((t for t in times if t is not None), default=None)
        self.state.after(spark.createDataFrame([(newest,)], "newest long"), batch_id)
        return newest

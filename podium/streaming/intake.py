"""The lake fed from the results topic: messages to bronze, bronze to silver.

Two streams run one after the other, each with its own checkpoint. The first
writes every message once, decoded (bronze) or with its raw value (quarantine).
The second cleans the bronze rows and lets each distinct row through once,
however far apart its copies lie. What it has seen is state on the executors'
disks, one digest for each row, with a copy in the checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StructField, StructType

from podium.functions.codec import decode_value, value_text
from podium.functions.text import clean_text_columns
from podium.operators.merge import row_digest
from podium.sources.landing import RESULTS_LANDING_SCHEMA
from podium.sources.topic import Topic, stream_topic

COLUMNS = RESULTS_LANDING_SCHEMA.fieldNames()
RECEIVED_SCHEMA = StructType(
    [
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("value", BinaryType(), True),
        *RESULTS_LANDING_SCHEMA.fields,
        StructField("readable", BooleanType(), True),
    ]
)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state on disk instead of in memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def received(messages: DataFrame) -> DataFrame:
    """Each message's partition, offset and results row; one whose value isn't
    exactly one JSON object in UTF-8 keeps its value and is not ``readable``."""
    text = value_text("value")
    row = F.when(F.is_valid_utf8(text), decode_value("value", RESULTS_LANDING_SCHEMA))
    return (
        messages.select("partition", "offset", "value", row.alias("row"))
        .withColumn("readable", F.col("row").isNotNull())
        .select("partition", "offset", F.when(~F.col("readable"), F.col("value")).alias("value"), "row.*", "readable")
    )


def distinct_rows(bronze: DataFrame) -> DataFrame:
    """Cleaned rows of a stream, each once. Copies within a topic partition go
    first, so that no task gets all copies of a very common row."""
    cleaned = clean_text_columns(bronze.select("partition", *COLUMNS), [c for c, kind in bronze.select(COLUMNS).dtypes if kind == "string"])
    keyed = cleaned.withColumn("_row", row_digest(COLUMNS))
    return keyed.dropDuplicates(["partition", "_row"]).dropDuplicates(["_row"]).select(COLUMNS)


class TopicLake:
    """Bronze, quarantine and silver tables of one topic, below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.messages, self.silver_path = os.path.join(root, "messages"), os.path.join(root, "silver")
        self.checkpoints = os.path.join(root, "checkpoints")

    def _run(self, rows: DataFrame, path: str, *partitions: str) -> None:
        writer = rows.writeStream.format("parquet").partitionBy(*partitions) if partitions else rows.writeStream.format("parquet")
        checkpoint = os.path.join(self.checkpoints, os.path.basename(path))
        writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path).awaitTermination()

    def take_in(self, source: Topic, max_files_per_batch: int | None = None) -> None:
        """Bring all tables up to what the topic holds now. After a stop, the
        next call goes on where the last one left off."""
        messages = received(stream_topic(self.spark, source, max_files_per_batch=max_files_per_batch))
        self._run(messages, self.messages, "readable")
        reader = self.spark.readStream.schema(RECEIVED_SCHEMA)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
        with state_on_disk(self.spark):
            self._run(distinct_rows(reader.parquet(self.messages).where("readable")), self.silver_path)

    def _received(self) -> DataFrame:
        return self.spark.read.schema(RECEIVED_SCHEMA).parquet(self.messages)

    def bronze(self) -> DataFrame:
        """partition, offset and the results row of every readable message."""
        return self._received().where("readable").select("partition", "offset", *COLUMNS)

    def quarantine(self) -> DataFrame:
        """partition, offset and raw value of every other message."""
        return self._received().where(~F.col("readable")).select("partition", "offset", "value")

    def silver(self) -> DataFrame:
        """Every distinct cleaned row."""
        return self.spark.read.schema(RESULTS_LANDING_SCHEMA).parquet(self.silver_path)

"""Message topics: Kafka, or a folder of Kafka-shaped Parquet files.

Both kinds yield the same columns as Spark's Kafka source (key, value, topic,
partition, offset, timestamp, timestampType), so every decode, validation and
enrichment step is written once against that shape. The file-backed kind
serves local runs and replays of captured topics; it is read with Spark's
file source, batch or streaming, and honours the same start/limit options
where files allow.

Kafka needs the `spark-sql-kafka` package on the session's classpath.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of a message as Spark's Kafka source delivers it.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)


def kafka_options(
    bootstrap_servers: list[str] | str,
    security_protocol: str | None = None,
    sasl_mechanism: str | None = None,
    username: str | None = None,
    password: str | None = None,
) -> dict[str, str]:
    """Connection options for Spark's Kafka source and sink (SASL/PLAIN aware)."""
    servers = bootstrap_servers if isinstance(bootstrap_servers, str) else ",".join(bootstrap_servers)
    opts = {"kafka.bootstrap.servers": servers}
    if security_protocol:
        opts["kafka.security.protocol"] = security_protocol
    if sasl_mechanism:
        opts["kafka.sasl.mechanism"] = sasl_mechanism
    if username is not None:
        opts["kafka.sasl.jaas.config"] = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="{username}" password="{password}";'
        )
    return opts


@dataclass(frozen=True)
class Topic:
    """Where a topic's messages live.

    name: the topic name. kafka: connection options; when set, the topic is a
    Kafka topic. path / file_glob: otherwise, the folder of Parquet message
    files (and an optional file name filter inside it).
    """

    name: str
    kafka: dict[str, str] | None = None
    path: str | None = None
    file_glob: str | None = None

    @property
    def is_kafka(self) -> bool:
        return self.kafka is not None


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Batch read of everything the topic holds, earliest to latest offset."""
    if topic.is_kafka:
        return (
            spark.read.format("kafka")
            .options(**topic.kafka)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
    reader = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
    if topic.file_glob:
        reader = reader.option("pathGlobFilter", topic.file_glob)
    return reader.parquet(topic.path)


def stream_topic(
    spark: SparkSession,
    topic: Topic,
    max_messages_per_batch: int | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming read from the earliest offset (a restart resumes from the
    query's checkpoint instead). Limits cap each micro-batch: messages for
    Kafka, files for a file-backed topic."""
    if topic.is_kafka:
        reader = (
            spark.readStream.format("kafka")
            .options(**topic.kafka)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
        )
        if max_messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", str(max_messages_per_batch))
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
    if topic.file_glob:
        reader = reader.option("pathGlobFilter", topic.file_glob)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(topic.path)
